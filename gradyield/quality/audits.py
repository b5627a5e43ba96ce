"""Data quality audits for fetched pages and stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.models import marts, staging
from gradyield.operators.checks import any_null, build_row_rules
from gradyield.operators.joins import union_by_name
from gradyield.schemas import FEED_TABLES, TableSpec
from gradyield.sources.dataset import TableProvider
from gradyield.sources.pages import PaginationConfig, classify_pages


def audit_pages(
    pages: DataFrame, pagination: PaginationConfig, by: Sequence[str]
) -> DataFrame:
    """Count pages by outcome, and the records used or cut off by an earlier empty page."""
    return (
        classify_pages(pages, pagination, by)
        .groupBy(*by)
        .agg(
            F.count("*").alias("pages"),
            *(
                F.expr(f"count_if(outcome = '{outcome}') AS {outcome}_pages")
                for outcome in ("failed", "empty", "cut_off", "used")
            ),
            *(
                F.expr(
                    f"sum(IF(outcome = '{outcome}', records, 0)) AS records_{outcome}"
                )
                for outcome in ("used", "cut_off")
            ),
        )
    )


def check_feed_freshness(jobs: DataFrame) -> DataFrame:
    """Count total and late-arriving rows for every day from the first run to the last.

    A row is late if it was extracted after its load date. A day with ``job_rows`` of 0 had no run.
    """
    delay_days = F.datediff("extracted_at", "load_date")
    daily_stats = jobs.groupBy("load_date").agg(
        F.count("*").alias("job_rows"),
        F.count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("max_delay_days"),
    )
    date_range = jobs.agg(
        F.sequence(F.min("load_date"), F.max("load_date")).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("load_date"))
    return date_spine.join(daily_stats, "load_date", "left").fillna(
        0, ["job_rows", "late_rows"]
    )


def check_constraints(
    df: DataFrame, spec: TableSpec, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows violating each not-null, length and uniqueness constraint, per ``by`` group.

    All constraints share one aggregation by key, so ``df`` is computed only once.
    """
    rules = [
        f"count_if({is_violated}), '{name}', '{rule}'"
        for name, rule, is_violated in build_row_rules(spec)
    ]
    key_columns = ", ".join(spec.key)
    duplicate_count = f"IF(count(*) > 1, count({key_columns}), 0)"
    rules.append(f"{duplicate_count}, '{key_columns}', 'unique'")
    violation_counts = F.expr(
        f"array({', '.join(f'struct({rule})' for rule in rules)})"
    )
    return (
        df.groupBy(*by, *spec.key)
        .agg(violation_counts.alias("findings"))
        .select(*by, F.inline("findings").alias("violations", "column_name", "rule"))
        .filter("violations > 0")
        .groupBy(*by, "column_name", "rule")
        .agg(F.sum("violations").alias("violations"))
    )


def check_stored_constraints(tables: TableProvider) -> DataFrame:
    """Report constraint violations in the four feed tables, since Parquet does not enforce them."""
    violation_dfs = (
        check_constraints(tables[spec.name], spec).selectExpr(
            f"'{spec.name}' AS table_name", "*"
        )
        for spec in FEED_TABLES
    )
    return union_by_name(*violation_dfs)


def merge_key_audit(tables: TableProvider) -> DataFrame:
    """Count null and duplicate merge keys in each feed table."""

    def audit_table(spec: TableSpec) -> DataFrame:
        key_counts = tables[spec.name].groupBy(*spec.key).agg(F.count("*").alias("n"))
        return key_counts.withColumn("has_null", any_null(spec.key)).selectExpr(
            f"'{spec.name}' AS table_name",
            "zeroifnull(sum(n)) AS total_rows",
            "zeroifnull(sum(n) FILTER (WHERE has_null)) AS null_key_rows",
            "count_if(n > 1 AND NOT has_null) AS repeated_keys",
            "zeroifnull(sum(n - 1) FILTER (WHERE NOT has_null)) AS surplus_rows",
        )

    passed = F.expr("null_key_rows = 0 AND repeated_keys = 0")
    return union_by_name(*map(audit_table, FEED_TABLES)).withColumn("passed", passed)


def get_row_counts(tables: TableProvider) -> DataFrame:
    """Return row counts for each feed table, its staging model and the main mart."""
    relations = [(spec.name, "raw", tables[spec.name]) for spec in FEED_TABLES]
    relations += [
        (name, "staging", model(tables))
        for name, model in staging.MODELS.items()
        if name != "stg_lookups"
    ]
    relations.append(("degree_roi_outlook", "mart", marts.degree_roi_outlook(tables)))
    counts = (
        df.selectExpr(
            f"'{name}' AS relation_name",
            f"'{layer}' AS layer",
            "count(*) AS row_count",
            "count(*) > 0 AS non_empty",
        )
        for name, layer, df in relations
    )
    return union_by_name(*counts)
