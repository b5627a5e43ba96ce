"""Helpers for writing a stream to warehouse tables with ``foreachBatch``."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gradyield.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """A single micro-batch. Spark may replay the most recent one after a restart."""

    rows: DataFrame
    stream_id: str
    number: int

    def write_once(self, table: Table, df: DataFrame, partitions: list[str]) -> None:
        """Overwrite partitions unless this batch is already committed; for non-idempotent updates."""
        if table.progress.get(self.stream_id, -1) < self.number:
            table.replace(
                df, partitions, {**table.progress, self.stream_id: self.number}
            )


def run_available_batches(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> None:
    """Pass all available unprocessed data to ``batch_handler`` in micro-batches, then return.

    For a stateful stream, ``batch_handler`` must fully evaluate each batch exactly once.
    """
    spark = warehouse.spark
    view_name = f"{name}_{uuid.uuid4().hex}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The streaming query's session disables AQE, and with it skew join handling. A global
        # temp view exposes the batch to the warehouse's session without copying the data.
        batch_df.createOrReplaceGlobalTempView(view_name)
        try:
            stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_handler(
                MicroBatch(spark.table(f"global_temp.{view_name}"), stream_id, batch_id)
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
