"""Tests for model builds and data quality checks on a small, hand-written dataset."""

import json

import pytest
from pyspark.sql import functions as F

from gradyield import schemas
from gradyield.models import staging
from gradyield.operators.checks import find_unaccepted_values
from gradyield.plans.build import build_models, run_model_tests
from gradyield.quality import audits, lookups
from tests.support import (
    assert_same_rows,
    make_date,
    make_df,
    make_listings,
    make_timestamp,
    collect_tuples,
    table,
    tables,
)


@pytest.fixture(scope="module")
def source(spark):
    def to_dicts(columns, *rows):
        return [dict(zip(columns.split(), row)) for row in rows]

    institutions = to_dicts(
        "institution_id institution_name state tuition_in_state tuition_out_of_state "
        "avg_net_price earnings_10yrs median_debt",
        (1, "Alder", "CA", 10000, 30000, 15000, 60000, 15000),
        (2, "Birch", "DC", 0, None, 12000, 40000, None),
        (3, "Cedar", "TX", 5000, 9000, 4000, 0, 8000),
    )
    jobs = to_dicts(
        "job_id load_date category salary_avg state",
        ("j1", make_date(1), "it-jobs", 100000.5, "CA"),
        ("j1", make_date(2), "it-jobs", 100000.5, "California"),
        ("j2", make_date(2), "it-jobs", 70001, "Texas"),
        ("j3", make_date(2), "unknown", None, None),
    )
    layoffs = to_dicts(
        "company industry number_of_workers",
        ("a", "Software", 120),
        ("b", "Software", 30),
        ("c", "Hospitals", 40),
    )
    projections = to_dicts(
        "occupation_code occupation_title job_title employment_2024 employment_2034 "
        "employment_percent_change_2024_2034 median_annual_wage_2024",
        ("1", "Developers", "Coder", "1,000.4", "1,200.5", "20.0", "120,000"),
        ("1", "Developers", "Programmer", "1,000.4", "1,200.5", "20.0", "120,000"),
        ("2", "Analysts", "Analyst", "400", "418.4", "4.6", "90,000"),
        ("3", "Nurses", "Nurse", "3,000", "3,150", "5.0", ">=239,200"),
    )
    categories = [("it-jobs", "Computing"), ("legal-jobs", "Legal")]
    industries = [("Software", "Computing"), ("Hospitals", "Health")]
    occupations = [
        ("Developers", "Computing"),
        ("Analysts", "Computing"),
        ("Nurses", "Health"),
    ]
    defaults = {"load_timestamp": make_timestamp(1)}
    return tables(
        spark,
        institutions=table(spark, schemas.INSTITUTIONS, institutions),
        job_listings=make_listings(spark, jobs),
        layoff_events=table(
            spark, schemas.LAYOFF_EVENTS, layoffs, state="California", **defaults
        ),
        employment_projections=table(
            spark, schemas.EMPLOYMENT_PROJECTIONS, projections, **defaults
        ),
        lookup_job_categories=make_df(spark, schemas.CATEGORY_LOOKUP.ddl, categories),
        lookup_industries=make_df(spark, schemas.INDUSTRY_LOOKUP.ddl, industries),
        lookup_occupations=make_df(spark, schemas.OCCUPATION_LOOKUP.ddl, occupations),
    )


def test_failed_rebuild_preserves_existing_mart(spark, warehouse, source):
    warehouse.import_tables(source, [schemas.LAYOFF_EVENTS, schemas.INDUSTRY_LOOKUP])
    build_models(warehouse, ["staging", "degree_roi_outlook"], source)
    assert spark.table(f"{warehouse.namespace}.stg_layoffs").count() == 3
    failing_df = source["institutions"].withColumn(
        "institution_name", F.raise_error("unreadable")
    )
    with pytest.raises(Exception, match="unreadable"):
        build_models(
            warehouse, ["degree_roi_outlook"], source | {"institutions": failing_df}
        )
    assert spark.table(f"{warehouse.namespace}.degree_roi_outlook").count() == 9


def test_find_unaccepted_values_ignores_nulls(spark):
    tags = make_df(spark, "tag string", [("A",), ("b",), ("b",), (None,)])
    assert collect_tuples(find_unaccepted_values(tags, "tag", ["A", "B"])) == [("b", 2)]


def test_constraint_violations_are_counted(spark, source):
    assert audits.check_stored_constraints(source).isEmpty()
    rows = [{"job_id": "a"}, {"job_id": "a", "state": "x" * 101}, {}, {}]
    violations = audits.check_stored_constraints(
        source | {"job_listings": make_listings(spark, rows)}
    )
    assert_same_rows(
        violations,
        [
            ("job_listings", "job_id", "not_null", 2),
            ("job_listings", "state", "max_length", 1),
            ("job_listings", "job_id, load_date", "unique", 2),
        ],
    )


def test_suggestions_come_from_the_same_lookup_only(spark, source):
    industries = (" SOFTWARE", " SOFTWARE", "Nurses", "Mining", None)
    layoffs = table(
        spark, schemas.LAYOFF_EVENTS, [{"industry": name} for name in industries]
    )
    suggestions = lookups.suggest_lookup_mappings(source | {"layoff_events": layoffs})
    assert collect_tuples(suggestions) == [
        ("INDUSTRY", " SOFTWARE", 2, "Software", "Computing", 1.0)
    ]
