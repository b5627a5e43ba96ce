"""Staging models that cast and enrich the source tables and map them to occupation groups."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.functions.numbers import parse_whole_amount, round_to_long
from gradyield.functions.places import state_name
from gradyield.models.taxonomy import add_occupation_group
from gradyield.schemas import (
    CATEGORY_LOOKUP,
    INDUSTRY_LOOKUP,
    OCCUPATION_LOOKUP,
    PROJECTION_MEASURES,
)
from gradyield.sources.dataset import TableProvider

LOOKUP_TYPES = {
    "CATEGORY": CATEGORY_LOOKUP,
    "INDUSTRY": INDUSTRY_LOOKUP,
    "OCCUPATION_TITLE": OCCUPATION_LOOKUP,
}

ROI_METRICS_SQL = {
    "roi_in_state": "IF(tuition_in_state > 0, earnings_10yrs - tuition_in_state, NULL)",
    "roi_out_of_state": "IF(tuition_out_of_state > 0, earnings_10yrs - tuition_out_of_state, NULL)",
    "debt_to_earnings_ratio": "IF(earnings_10yrs > 0, median_debt / earnings_10yrs, NULL)",
    "value_index": "earnings_10yrs - avg_net_price",
}
RETURN_MEASURES = tuple(ROI_METRICS_SQL)


def add_return_measures(institutions: DataFrame) -> DataFrame:
    """Expand state codes to full names and add the four ROI metrics.

    The two ``roi`` metrics and ``value_index`` are differences, not ratios: annual earnings ten
    years after entry, minus one year's tuition or net price.
    """
    roi_columns = {name: F.expr(sql) for name, sql in ROI_METRICS_SQL.items()}
    return institutions.withColumns({"state": state_name("state"), **roi_columns})


def stg_institution(tables: TableProvider) -> DataFrame:
    """Return institutions with full state names and ROI metrics."""
    return add_return_measures(tables["institutions"])


def stg_jobs(tables: TableProvider) -> DataFrame:
    """Return job listings from all load dates with integer salaries and occupation groups."""
    salary = round_to_long(F.col("salary_avg")).alias("salary_avg")
    jobs_df = tables["job_listings"].select(
        "job_id", "state", "city", "category", salary, "posting_date", "load_date"
    )
    return add_occupation_group(jobs_df, tables["lookup_job_categories"])


def stg_layoffs(tables: TableProvider) -> DataFrame:
    """Return layoff notices with the occupation group of their industry."""
    notices_df = tables["layoff_events"].select(
        "state", "city", "industry", "number_of_workers", "effective_date"
    )
    return add_occupation_group(notices_df, tables["lookup_industries"])


def stg_projections(tables: TableProvider) -> DataFrame:
    """Return projections with integer measures and occupation groups, still at job title grain."""
    projections_df = tables["employment_projections"].select(
        "occupation_title",
        "occupation_code",
        *(parse_whole_amount(name).alias(name) for name in PROJECTION_MEASURES),
        "typical_entry_level_education",
        "load_timestamp",
    )
    return add_occupation_group(projections_df, tables["lookup_occupations"])


def stg_lookups(tables: TableProvider) -> DataFrame:
    """Union the three lookup tables, tagging each row with its ``lookup_type``."""
    lookup_dfs = (
        tables[spec.name].selectExpr(
            f"'{lookup_type}' AS lookup_type",
            f"{spec.key[0]} AS raw_value",
            "occupation_group",
        )
        for lookup_type, spec in LOOKUP_TYPES.items()
    )
    return reduce(DataFrame.unionByName, lookup_dfs)


MODELS = {
    "stg_institution": stg_institution,
    "stg_jobs": stg_jobs,
    "stg_layoffs": stg_layoffs,
    "stg_projections": stg_projections,
    "stg_lookups": stg_lookups,
}
