"""Tests for warehouse tables: atomic writes, partition overwrites and catalog registration."""

import pytest
from pyspark.sql import functions as F

from gradyield import Dataset, Warehouse
from gradyield.errors import ConcurrentWriteError, EmptyDataError, TooManyRowsError
from gradyield.schemas import JOB_LISTINGS, Field, TableSpec
from gradyield.session import collect_bounded, create_scratch_path
from gradyield.sources.versions import VersionedFolder
from tests.support import assert_same_rows, make_date, make_listings, collect_tuples

NUMBERS = TableSpec("numbers", "Some numbers", (Field("id", "bigint"),))


def make_listings_by_day(spark, **day_by_job_id):
    return make_listings(
        spark,
        [
            {"job_id": job_id, "load_date": make_date(day)}
            for job_id, day in day_by_job_id.items()
        ],
    )


def test_register_creates_empty_table_with_schema_and_comments(spark, warehouse):
    warehouse.table(JOB_LISTINGS).register()
    table_name = f"{warehouse.namespace}.job_listings"
    assert spark.catalog.getTable(table_name).description == JOB_LISTINGS.comment
    columns = {
        c.name: (c.dataType, c.description)
        for c in spark.catalog.listColumns(table_name)
    }
    assert columns == {
        field.name: (field.type, field.comment) for field in JOB_LISTINGS.fields
    }
    assert spark.table(table_name).isEmpty() and warehouse["job_listings"].isEmpty()


def test_partition_overwrite_replaces_adds_and_clears_only_affected_partitions(
    spark, warehouse
):
    listings_table = warehouse.table(JOB_LISTINGS).replace(
        make_listings_by_day(spark, a=1, b=2, c=3)
    )
    unchanged_files = listings_table.read([str(make_date(1))]).inputFiles()
    snapshot_df = listings_table.read()
    listings_table.replace(
        make_listings_by_day(spark, x=2, y=4), [str(make_date(2)), str(make_date(3))]
    )

    expected = [("a", make_date(1)), ("x", make_date(2)), ("y", make_date(4))]
    for df in (
        warehouse["job_listings"],
        spark.table(f"{warehouse.namespace}.job_listings"),
        Dataset(spark, warehouse.path)["job_listings"],
    ):
        assert_same_rows(df.select("job_id", "load_date"), expected)
    assert listings_table.read([str(make_date(1))]).inputFiles() == unchanged_files
    assert_same_rows(snapshot_df.select("job_id"), [("a",), ("b",), ("c",)])


def test_failed_and_rejected_writes_leave_table_unchanged(spark, warehouse):
    warehouse.table(NUMBERS).replace(spark.range(3), progress={"first": 1})
    failing_df = spark.range(100).select(
        F.expr("IF(id < 99, id, raise_error('lost')) AS id")
    )
    with pytest.raises(Exception, match="lost"):
        warehouse.table(NUMBERS).replace(failing_df, progress={"second": 1})
    with pytest.raises(EmptyDataError):
        warehouse.table(NUMBERS).replace(spark.range(0), allow_empty=False)

    numbers_table = warehouse.table(NUMBERS)
    assert (numbers_table.read().count(), numbers_table.progress) == (3, {"first": 1})
    assert spark.table(f"{warehouse.namespace}.numbers").count() == 3
    numbers_table.replace(numbers_table.read().union(spark.range(1)))
    assert spark.table(f"{warehouse.namespace}.numbers").count() == 4
    assert len(warehouse.unused_versions()) == 3


def test_catalog_reflects_schema_evolution(spark, warehouse):
    snapshot_df = warehouse.table(NUMBERS).replace(spark.range(1)).read()
    evolved_spec = NUMBERS.variant("numbers", "With names", Field("name"))
    warehouse.table(evolved_spec).replace(snapshot_df.withColumn("name", F.lit("zero")))
    assert collect_tuples(spark.table(f"{warehouse.namespace}.numbers")) == [
        (0, "zero")
    ]
    assert collect_tuples(snapshot_df) == [(0,)]


def test_second_concurrent_writer_fails(spark, warehouse):
    first_writer = warehouse.table(NUMBERS)
    second_writer = warehouse.table(NUMBERS)
    first_writer.replace(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.replace(spark.range(2))
    assert collect_tuples(warehouse.table(NUMBERS).read()) == [(0,)]


def test_versioned_folder_resolves_latest_pointer(spark, tmp_path):
    for pointer_number in range(20):
        folder = VersionedFolder(spark, str(tmp_path))
        assert folder.pointer.number == pointer_number
        folder.publish(folder.new_version(), [])


def test_register_rejects_catalog_table_owned_by_another_warehouse(
    spark, warehouse, tmp_path
):
    warehouse.table(NUMBERS).register()
    with pytest.raises(ValueError, match="another namespace"):
        Warehouse(spark, str(tmp_path / "other"), warehouse.namespace).table(
            NUMBERS
        ).register()


def test_scratch_path_is_under_checkpoint_dir(spark):
    path = create_scratch_path(spark, "x")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert path.startswith(checkpoint_dir)


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(4), 3, "things")
