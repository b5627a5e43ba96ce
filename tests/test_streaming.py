"""Tests that streaming matches batch results despite out-of-order data, micro-batching, a crash and restarts."""

import json
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gradyield import Dataset, schemas
from gradyield.sources.warehouse import Table
from gradyield.streaming import alerts, ingest, postings
from tests.support import (
    assert_same_rows,
    make_date,
    make_df,
    make_listings,
    make_timestamp,
    collect_tuples,
    table,
)

NUM_BATCHES = 3

# Rows with the same values in these columns always arrive in the same file.
ARRIVAL_GROUP_KEYS = {
    "jobs": ["load_date", "extracted_at"],
    "layoffs": ["load_timestamp"],
    "institution-history": ["load_date"],
}

INITIAL_TABLES = {
    "jobs": [schemas.JOB_LISTINGS],
    "layoffs": [schemas.LAYOFF_EVENTS],
    "institution-history": [schemas.INSTITUTIONS],
    "group-outlook": [
        schemas.LAYOFF_EVENTS,
        schemas.EMPLOYMENT_PROJECTIONS,
        *schemas.LOOKUP_TABLES,
    ],
    "new-postings": [schemas.JOB_LISTINGS],
}


def split_into_batches(
    rows: pa.Table, group_cols: list[str] | None, in_order: bool
) -> list[pa.Table]:
    row_keys = (
        list(zip(*rows.select(group_cols).to_pydict().values()))
        if group_cols
        else range(len(rows))
    )
    distinct_keys = sorted(set(row_keys))
    if not in_order:
        random.Random(6).shuffle(distinct_keys)
    batch_by_key = {
        key: i * NUM_BATCHES // len(distinct_keys)
        for i, key in enumerate(distinct_keys)
    }
    return [
        rows.filter([batch_by_key[key] == batch_id for key in row_keys])
        for batch_id in range(NUM_BATCHES)
    ]


def write_landing_file(landing_dir, table_name: str, rows: pa.Table) -> None:
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def test_late_arriving_row_merges_two_spells(spark, warehouse, tmp_path):
    def ingest_batch(*days):
        listings_df = make_listings(
            spark,
            [{"load_date": make_date(n), "salary_avg": n} for n in days],
            job_id="a",
        )
        write_landing_file(tmp_path, "job_listings", listings_df.toArrow())
        stream_df = Dataset(spark, str(tmp_path)).stream("job_listings")
        return postings.track_spells(warehouse, stream_df)

    assert ingest_batch(1, 9, 15, 30).count() == 4
    expected = [(1, 1, 1), (9, 15, 3), (30, 30, 1)]
    assert_same_rows(
        ingest_batch(12),
        [
            ("a", make_date(start), make_date(end), n, float(end))
            for start, end, n in expected
        ],
    )


def test_later_batches_ignore_pages_after_end_of_crawl(spark, warehouse, tmp_path):
    def ingest_batch(batch_id: int, *bodies):
        pages = [
            {"page": 2 * batch_id + i, "body": body} for i, body in enumerate(bodies)
        ]
        common_values = {
            "load_date": make_date(batch_id),
            "fetched_at": make_timestamp(batch_id),
        }
        pages = table(
            spark,
            schemas.INSTITUTION_PAGES,
            pages,
            crawl_id=1,
            status=200,
            **common_values,
        )
        write_landing_file(tmp_path, "institution_pages", pages.toArrow())
        stream_df = Dataset(spark, str(tmp_path)).stream("institution_pages")
        return ingest.ingest_institution_history(
            warehouse, stream_df, warehouse["institutions"]
        )

    ingest_batch(1, '{"results": [{"id": 1}]}', '{"results": []}')
    assert collect_tuples(
        ingest_batch(2, '{"results": [{"id": 2}]}'), "institution_id"
    ) == [(1,)]


def test_alert_range_join_matches_within_thirty_days_across_bin_boundaries(spark):
    hiring_df = make_df(
        spark,
        alerts.HIRING_DAYS.ddl,
        [("a", "Ohio", make_date(n), 1) for n in range(200)],
    )
    layoffs_df = make_df(
        spark,
        alerts.LAYOFF_DAYS.ddl,
        [("a", "Ohio", make_date(n)) for n in range(50, 120)],
    )
    joined_df = alerts.join_hiring_to_layoffs(hiring_df, layoffs_df, 30).select(
        "layoff_date", "load_date"
    )
    assert_same_rows(
        joined_df,
        [
            (make_date(n), make_date(n + offset))
            for n in range(50, 120)
            for offset in range(-30, 31)
        ],
    )
