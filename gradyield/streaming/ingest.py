"""Streaming ingestion of landed data into the warehouse tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.feeds import layoffs
from gradyield.operators.checks import any_null
from gradyield.operators.merge import upsert
from gradyield.plans import job_merge, snapshot
from gradyield.plans.batches import count_loads, only_loads
from gradyield.plans.crawls import CrawlLog
from gradyield.schemas import JOB_LISTINGS, LAYOFF_EVENTS, TableSpec
from gradyield.session import materialize
from gradyield.sources.warehouse import Warehouse
from gradyield.streaming.runner import MicroBatch, run_available_batches

NOTICE_LOADS = TableSpec(
    "layoff_notice_loads",
    "The latest streamed load of each layoff notice",
    tuple(
        f
        for f in LAYOFF_EVENTS.fields
        if f.name in (*LAYOFF_EVENTS.key, "load_timestamp")
    ),
    listed=False,
)


def ingest_jobs(
    warehouse: Warehouse, extracts: DataFrame, name: str = "ingest_jobs"
) -> DataFrame:
    """Clean and merge job extracts, and return the job listings table.

    Extracts may arrive out of order, but each must arrive within a single micro-batch. Every source
    of extracts needs its own checkpoint ``name``.
    """

    def process_batch(batch: MicroBatch) -> None:
        job_merge.merge_extractions(warehouse, batch.rows)

    run_available_batches(warehouse, name, extracts, process_batch)
    return warehouse[JOB_LISTINGS.name]


def ingest_layoffs(warehouse: Warehouse, raw_layoffs: DataFrame) -> DataFrame:
    """Upsert each layoff load exactly once, and return the layoff events table.

    Loads may arrive out of order, but each must arrive within a single micro-batch. The stream is
    stateless: a narrow table tracks the latest load of each notice, so a late load cannot overwrite
    a newer one, and the layoff table records which loads have been applied.
    """
    key_cols = list(LAYOFF_EVENTS.key)

    def process_batch(batch: MicroBatch) -> None:
        target = warehouse.table(LAYOFF_EVENTS)
        latest_loads = warehouse.table(NOTICE_LOADS)
        load_counts = count_loads(batch.rows, "load_timestamp")
        pending_loads = {
            load: count
            for load, count in load_counts.items()
            if load not in target.progress
        }
        if not pending_loads:
            return
        transformed_df = layoffs.transform(
            only_loads(batch.rows, "load_timestamp", pending_loads)
        )
        updates = materialize(layoffs.rows_to_merge(transformed_df), "layoff-batch")
        loads_by_key = (
            latest_loads.read()
            .unionByName(NOTICE_LOADS.conform(updates).dropna())
            .groupBy(*key_cols)
        )
        latest_loads.replace(
            loads_by_key.agg(F.max("load_timestamp").alias("load_timestamp"))
        )
        latest_updates = updates.join(
            latest_loads.read(), NOTICE_LOADS.columns, "left_semi"
        )
        merged_df = upsert(
            target.read(),
            latest_updates.unionByName(updates.filter(any_null(key_cols))),
            key_cols,
        )
        target.replace(merged_df, progress={**target.progress, **pending_loads})

    run_available_batches(warehouse, "ingest_layoff_loads", raw_layoffs, process_batch)
    return warehouse[LAYOFF_EVENTS.name]


def ingest_institution_history(
    warehouse: Warehouse, pages: DataFrame, initial_df: DataFrame
) -> DataFrame:
    """Snapshot each daily load of institution pages, and return the history.

    Days must arrive complete and in order. The history is seeded with ``initial_df``. An empty page
    excludes all higher-numbered pages of its crawl, whether they arrive in earlier or later batches.
    """

    def process_batch(batch: MicroBatch) -> None:
        load_counts = count_loads(batch.rows, "load_date")
        CrawlLog(warehouse).add(batch.rows, load_counts)
        snapshot.snapshot_loads(warehouse, load_counts)

    CrawlLog(warehouse).begin(initial_df)
    snapshot.begin_history(warehouse, initial_df)
    run_available_batches(warehouse, "ingest_institution_history", pages, process_batch)
    return snapshot.read_history(warehouse)
