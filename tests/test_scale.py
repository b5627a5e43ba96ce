"""Tests for the physical plan properties that performance at scale depends on."""

import re

import pytest
from pyspark.sql import functions as F

from gradyield.analytics import institutions
from gradyield.feeds import jobs
from gradyield.models import staging
from gradyield.operators.joins import attach
from gradyield.operators.merge import upsert
from gradyield.quality.statistics import job_quality_summary
from gradyield.schemas import JOB_LISTINGS
from tests.support import make_date, get_executed_plan, make_listings, settings

# Disable broadcast joins and lower the AQE thresholds so a few thousand rows count as skew.
TINY_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame in which a third of the rows share one key."""
    with settings(spark, TINY_CLUSTER_CONF):
        yield spark.range(30_000).selectExpr(
            "nullif(IF(id % 3 = 0, 0, id), 1) AS k", "id AS v"
        )


def test_attach_uses_skew_join_for_group_aggregates(lopsided):
    assert "skew=true" in get_executed_plan(
        attach(lopsided, lopsided.groupBy("k").count(), ["k"])
    )


def test_upsert_uses_skew_join_for_skewed_target(spark, lopsided):
    source_df = spark.range(100).selectExpr("id AS k", "id AS v")
    assert "skew=true" in get_executed_plan(upsert(lopsided, source_df, ["k"]))


def test_extract_scans_pages_exactly_twice(small):
    assert get_executed_plan(jobs.extract(small["job_pages"])).count("FileScan") == 2


def test_extract_deduplicates_pages_before_shuffle(spark, small):
    with settings(spark, TINY_CLUSTER_CONF):
        plan = get_executed_plan(jobs.extract(small["job_pages"]))
    assert re.search(r"Exchange hashpartitioning.*\n.*partial_first\(body", plan)


def test_transform_runs_one_arrow_udf_pass_after_one_shuffle(small):
    plan = get_executed_plan(jobs.transform_extractions(small["job_extracts"]))
    assert re.findall(r"\w+EvalPython|Exchange", plan) == [
        "ArrowEvalPython",
        "Exchange",
    ]


def test_top_n_applies_window_group_limit_before_shuffle(small):
    plan = get_executed_plan(
        institutions.rank_top_by_state(staging.stg_institution(small))
    )
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_single_day_summary_prunes_partitions(spark, warehouse):
    listings_df = (
        warehouse.table(JOB_LISTINGS)
        .replace(make_listings(spark, [{"job_id": "a"}]))
        .read()
    )
    plan = get_executed_plan(
        job_quality_summary(listings_df, make_date(1)).filter(
            F.col("total_records") > 0
        )
    )
    assert re.search(r"PartitionFilters: \[.*load_date#\d+ = 2025-03-01", plan)
