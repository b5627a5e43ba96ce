"""SparkSession setup, shared scratch storage and helpers for running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from gradyield.errors import TooManyRowsError
from gradyield.sources.filesystem import FileSystem

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state is never evicted, so keep it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Loads, streams and solvers run the same plans repeatedly, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes wide plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("gradyield")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks can access the driver's filesystem."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gradyield-"))
    return sc.getCheckpointDir()


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in a new folder under ``spark.checkpoint.dir``.

    The new folder, and nothing else, is removed when the application exits.
    """
    scratch_dir = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/gradyield-{uuid.uuid4().hex}"
    )
    FileSystem(spark, scratch_dir).make_temporary_folder(scratch_dir)
    return f"{scratch_dir}/{label}"


def scratch_directory(spark: SparkSession) -> AbstractContextManager[str]:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the ``with`` block."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    return FileSystem(spark, checkpoint_dir).temporary_folder(checkpoint_dir)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage as Parquet and return a scan of the result.

    Unlike caching, this survives executor loss and truncates the lineage. Unlike ``checkpoint()``,
    it allows column pruning downstream and gives the planner size statistics for join selection.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising instead of truncating if it exceeds ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooManyRowsError(f"more than {limit:,} {description}")
    return rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
