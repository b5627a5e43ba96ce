"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradyield.operators.joins import attach
from gradyield.session import materialize, scratch_directory

MAX_BROADCAST_VALUES = 1_000_000

_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
_ARROW_BATCH_SIZE_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring it on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def workspace(spark: SparkSession, dictionaries: bool = True) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to shared storage and reads it back.

    Checkpoints truncate lineage and survive executor loss. They are deleted on exit, so any result
    needed afterwards must be materialized inside the context. While it is active, Spark cleans up
    each step's shuffle files as soon as the step is written, and sends text to Python in small
    Arrow batches. ``dictionaries`` controls Parquet dictionary encoding; disable it to write tables
    of hashes faster.
    """
    with (
        setting(spark, *_SHUFFLE_CLEANUP_CONF),
        setting(spark, *_ARROW_BATCH_SIZE_CONF),
        scratch_directory(spark) as scratch_dir,
    ):

        def checkpoint(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.option("parquet.enable.dictionary", dictionaries).parquet(path)
            return spark.read.schema(df.schema).parquet(path)

        yield checkpoint


def broadcast_if_small(df: DataFrame, n_values: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if it is small enough.

    Larger tables are left to be shuffled. ``n_values`` is the total number of values in the table.
    It defaults to rows times columns, so it must be provided if the table has array columns.
    """
    n_values = df.count() * len(df.columns) if n_values is None else n_values
    return F.broadcast(df) if n_values <= MAX_BROADCAST_VALUES else df


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Inside an array function, Spark would otherwise recompute or copy a binary value per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content_col`` per key.

    The duplicate check reads only the key column, and full rows are not shuffled if keys are unique.
    """
    df = df.filter(F.col(key).isNotNull())
    if df.select(key).groupBy(key).count().filter("count > 1").isEmpty():
        return df
    packed = df.select(key, F.struct("*").alias("row"))
    sort_key = F.struct(F.col("row")[content_col], F.to_json("row"))
    return (
        packed.groupBy(key).agg(F.max_by("row", sort_key).alias("row")).select("row.*")
    )


def encode_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its text as UTF-8 ``bytes`` (empty for null text)."""
    return deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).cast("binary").alias("bytes"),
    )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is not in ``rejected``."""
    with setting(docs.sparkSession, *_ARROW_BATCH_SIZE_CONF):
        ids = materialize(rejected.select("doc_id"), "rejected")
    return docs.join(
        broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], "left_anti"
    )


def add_prefix_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    **amounts: Column,
) -> DataFrame:
    """Add an exclusive prefix sum column for each of ``amounts``, per ``group_by`` group.

    Rows are range-partitioned, summed within each partition, and offset by the totals of preceding
    partitions, so a group can span any number of tasks. ``order_by`` must not have ties.
    """
    partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(partitioned, "ranges")
    keys = [*group_by, "_range"]

    def sum_preceding(
        amount: Column, partition_cols: Sequence[str], sort_cols: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum(amount).over(window), F.lit(0))

    totals = partitioned.groupBy(*keys).agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    offsets = totals.withColumns(
        {x: sum_preceding(F.col(x), group_by, ["_range"]) for x in amounts}
    )
    sums = {
        name: F.col(name) + sum_preceding(amount, keys, order_by)
        for name, amount in amounts.items()
    }
    return attach(partitioned, offsets, keys).withColumns(sums).drop("_range")
