"""Tests that catalog views match their models, reflect table updates and are isolated by namespace."""

import uuid

import pytest

from gradyield import Warehouse, schemas
from gradyield.plans.build import publish_views
from gradyield.sql_definitions import statement
from tests.support import make_listings


def test_views_reflect_table_updates_only_in_their_own_namespace(
    spark, warehouse, tmp_path
):
    other_warehouse = Warehouse(
        spark, str(tmp_path / "other"), f"test_{uuid.uuid4().hex}"
    )
    for wh in (warehouse, other_warehouse):
        publish_views(wh, ["stg_jobs"])
    for num_rows in (1, 3):
        jobs_df = make_listings(spark, [{"job_id": str(i)} for i in range(num_rows)])
        warehouse.table(schemas.JOB_LISTINGS).replace(jobs_df)
        counts = [
            spark.table(f"{wh.namespace}.stg_jobs").count()
            for wh in (warehouse, other_warehouse)
        ]
        assert counts == [num_rows, 0]
