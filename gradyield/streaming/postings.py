"""Streaming jobs that track individual postings.

There are far too many postings to keep state in executor memory, so the output table serves as the
state store, and each micro-batch rewrites only the partitions it can affect.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.feeds.jobs import is_complete
from gradyield.operators.dedup import deduplicate_keep_first
from gradyield.operators.intervals import assign_island_ids
from gradyield.operators.merge import replace_by_key
from gradyield.schemas import Field, TableSpec
from gradyield.session import materialize
from gradyield.sources.warehouse import Warehouse
from gradyield.streaming.runner import MicroBatch, run_available_batches

KNOWN_IDS = TableSpec(
    "known_posting_ids",
    "The distinct ids of the postings that were known when detection began, by a hash of the id",
    (Field("job_id"), Field("bucket", "int")),
    partition="bucket",
    listed=False,
)

_BUCKET_SQL = "pmod(hash(job_id), 32) AS bucket"


def detect_new_postings(
    warehouse: Warehouse, extracts: DataFrame, known_df: DataFrame
) -> DataFrame:
    """Return the first raw record for each ``job_id`` that is not in ``known_df``.

    First means lowest ``record_id``: a late-arriving record with a lower id replaces the stored
    one. ``known_df`` is read only on the first call, to persist its distinct ids in hash buckets.
    Each micro-batch then reads only the buckets that its own ids hash to.
    """
    known_ids = warehouse.table(KNOWN_IDS)
    if not known_ids.folder.pointer.number:
        known_ids.replace(
            known_df.select("job_id").distinct().selectExpr("job_id", _BUCKET_SQL)
        )
    records = extracts.filter(is_complete()).select(
        "job_id",
        "record_id",
        "load_date",
        "extracted_at",
        "job_title",
        "company",
        "category",
    )
    table = warehouse.table(
        TableSpec.of(
            "new_postings", "Postings never seen before", records, partition="load_date"
        )
    )

    def upsert_batch(batch: MicroBatch) -> None:
        existing_df = table.read().selectExpr(
            "job_id", "record_id AS rival", "load_date AS rival_date"
        )
        buckets = known_ids.partitions_of(batch.rows.selectExpr(_BUCKET_SQL))
        updates_df = materialize(
            deduplicate_keep_first(batch.rows, ["job_id"], ["record_id"])
            .join(known_ids.read(buckets), "job_id", "left_anti")
            .join(existing_df, "job_id", "left")
            .filter("rival IS NULL OR record_id < rival"),
            "first-records",
        )
        affected_days = table.partitions_of(
            updates_df.selectExpr(
                "explode(array_compact(array(load_date, rival_date))) AS load_date"
            )
        )
        if affected_days:
            table.replace(
                replace_by_key(table.read(affected_days), updates_df, ["job_id"]),
                affected_days,
            )

    run_available_batches(warehouse, "new_postings", records, upsert_batch)
    return table.read()


def track_spells(
    warehouse: Warehouse, jobs: DataFrame, max_gap_days: int = 3
) -> DataFrame:
    """Return each posting's spells (continuous active periods); a late row may merge two spells.

    Spells are partitioned by the week in which they end. Partitions too far before a micro-batch's
    earliest date cannot change and are pruned.
    """
    ending_week = F.trunc("spell_end", "week")
    observations = jobs.selectExpr(
        "job_id",
        "load_date AS spell_start",
        "load_date AS spell_end",
        "1L AS sightings",
        "salary_avg AS max_salary",
    ).withColumn("ending_week", ending_week)
    table = warehouse.table(
        TableSpec.of(
            "posting_spells", "Live periods", observations, partition="ending_week"
        )
    )

    def merge_batch(batch: MicroBatch) -> None:
        batch_weeks = table.partitions_of(batch.rows)
        if not batch_weeks:
            return
        cutoff_date = date.fromisoformat(batch_weeks[0]) - timedelta(
            weeks=1, days=max_gap_days
        )
        affected_weeks = [
            week for week in table.partitions() if week > cutoff_date.isoformat()
        ]
        intervals = table.read(affected_weeks).unionByName(batch.rows)
        spells = (
            assign_island_ids(
                intervals, ["job_id"], "spell_start", "spell_end", max_gap_days
            )
            .groupBy("job_id", "island")
            .agg(
                F.min("spell_start").alias("spell_start"),
                F.max("spell_end").alias("spell_end"),
                F.sum("sightings").alias("sightings"),
                F.max("max_salary").alias("max_salary"),
            )
            .withColumn("ending_week", ending_week)
        )
        batch.write_once(table, spells, affected_weeks)

    run_available_batches(warehouse, "posting_spells", observations, merge_batch)
    return table.read().drop("ending_week")
