"""Tests that reports on a small synthetic dataset match hand-calculated results."""

from datetime import date, datetime

import pytest

from gradyield import schemas
from gradyield.cli import REPORTS
from gradyield.models.taxonomy import UNMAPPED
from tests.support import assert_same_rows, make_date, make_timestamp, table

JOB_COLUMNS = (
    "job_id load_date company category state city salary_min salary_max salary_avg"
)
JOBS = [
    ("a", make_date(1), "Acme", "it", "Ohio", "Kent", 0.0, 20.0, 10.0),
    ("b", make_date(1), "acme", "it", "Ohio", "Kent", 20.0, 40.0, 30.0),
    ("a", make_date(8), "Acme", "it", "Ohio", "Kent", 10.0, 20.0, 15.0),
    ("c", make_date(8), "Acme", "it", "Ohio", None, 50.0, None, None),
    ("d", make_date(8), "Acme", "law", None, None, None, None, None),
]
NOTICE_COLUMNS = (
    "company state industry number_of_workers warn_received_date effective_date"
)
NOTICES = [
    ("Acme", "Ohio", "Tech", 10, datetime(2024, 1, 1, 23), datetime(2024, 1, 11)),
    ("Acme", "Ohio", "Tech", 5, datetime(2024, 1, 13), datetime(2024, 1, 11)),
    (None, "Ohio", "Tech", None, datetime(2024, 1, 1), datetime(2024, 3, 1)),
]
COLLEGE_COLUMNS = (
    "institution_id state ownership student_size tuition_in_state avg_net_price earnings_10yrs"
    " median_debt"
)
COLLEGES = [
    (1, "OH", 1, 30, 10.0, 20.0, 50.0, 25.0),
    (2, "OH", 2, 10, 0.0, 10.0, 80.0, None),
    (3, None, 1, 99, None, None, None, None),
]
OCCUPATION_COLUMNS = (
    "occupation_code occupation_title job_title employment_2024 employment_2034"
    " median_annual_wage_2024"
)
OCCUPATIONS = [
    ("11", "Clerks", "clerk", "1", "1,024", "45"),
    ("11", "Clerks", "Typist", "1", "1,024", "45"),
    ("22", "Cooks", None, "3", "3", "5"),
]

EXPECTED = {
    "skill_demand_index": [
        ("it", make_date(1), 2, 2, 20.0, 20.0, 0.0, 40.0, 2),
        ("it", make_date(8), 2, 1, 15.0, 15.0, 10.0, 20.0, 1),
        ("law", make_date(8), 1, 1, None, None, None, None, 0),
    ],
    "job_market_by_location": [
        ("Ohio", "Kent", make_date(1), 2, 1, 2, 20.0),
        ("Ohio", "Kent", make_date(8), 1, 1, 1, 15.0),
        ("Ohio", None, make_date(8), 1, 1, 1, None),
    ],
    "company_hiring_trends": [
        ("Acme", make_date(1), 1, 1, 10.0, 1),
        ("acme", make_date(1), 1, 1, 30.0, 1),
        ("Acme", make_date(8), 3, 2, 15.0, 1),
    ],
    "job_load_stats": [
        (make_date(1), 2, 2, 2, 1, make_date(0), make_date(0), 10.0, 30.0, 2),
        (make_date(8), 3, 3, 1, 2, make_date(0), make_date(0), 30.0, 20.0, 2),
    ],
    "job_quality_summary": [
        (make_date(8), 3, 3, make_date(0), make_date(0), 30.0, 20.0)
    ],
    "job_feed_freshness": [
        (make_date(1), 2, 2, 7),
        *((make_date(day), 0, 0, None) for day in range(2, 8)),
        (make_date(8), 3, 0, 0),
    ],
    "layoff_stats": [(3, 1, 1, 1, 15, datetime(2024, 1, 11), datetime(2024, 3, 1))],
    "institution_profile": [
        (3, 0, 3, 1, 0.0, 10.0, 5.0, 50.0, 80.0, 65.0, 25.0, 25.0, 25.0)
    ],
    "merge_key_audit": [
        ("job_listings", 5, 0, 0, 0, True),
        ("institutions", 3, 0, 0, 0, True),
        ("employment_projections", 3, 1, 0, 0, False),
        ("layoff_events", 3, 1, 1, 1, False),
    ],
    "warehouse_row_counts": [
        ("job_listings", "raw", 5, True),
        ("institutions", "raw", 3, True),
        ("employment_projections", "raw", 3, True),
        ("layoff_events", "raw", 3, True),
        ("stg_institution", "staging", 3, True),
        ("stg_jobs", "staging", 6, True),
        ("stg_layoffs", "staging", 3, True),
        ("stg_projections", "staging", 3, True),
        ("degree_roi_outlook", "mart", 9, True),
    ],
    "lookup_coverage": [
        ("CATEGORY", "law", "repeated", 1, 2),
        ("OCCUPATION_TITLE", "Cooks", "missing", 1, 0),
    ],
    "demand_moving_average": [
        ("it", make_date(1), 2, 2.0, 1.0, None),
        ("it", make_date(8), 2, 2.0, 2 / 3, 0.0),
        ("law", make_date(1), 0, 0.0, 0.0, None),
        ("law", make_date(8), 1, 1.0, 1 / 3, None),
    ],
    "skill_term_demand": [("it", "sql", 1, 3, 0.75, 22.5)],
    "employer_concentration": [("Ohio", "it", 3, 2, 5 / 9, "Acme", 2 / 3)],
    "posted_vs_projected_wage": [("11", "Clerks", 4, 22.5, 45.0, 0.5)],
    "posting_salary_changes": [
        ("a", make_date(8), "Acme", make_date(1), 10.0, 15.0, 50.0)
    ],
    "posting_survival": [("it", 1, 1, 0, 1.0), ("law", 1, 1, 0, 1.0)],
    "monthly_layoff_trends": [
        ("Office", date(2024, 1, 1), 2, 15, 15, None),
        ("Office", date(2024, 2, 1), 0, 0, 15, None),
        ("Office", date(2024, 3, 1), 1, 0, 15, None),
    ],
    "layoff_notice_lead_time": [("Ohio", 2024, 3, 10.0, 2, 15, 1)],
    "roi_rollup": [
        ("state_ownership", "Ohio", 1, 1, 40.0, 0.5, 30.0),
        ("state_ownership", "Ohio", 2, 1, None, None, 70.0),
        ("state_ownership", None, 1, 1, None, None, None),
        ("state", "Ohio", None, 2, 40.0, 0.5, 40.0),
        ("state", None, None, 1, None, None, None),
        ("total", None, None, 3, 40.0, 0.5, 40.0),
    ],
    "top_institutions_by_state": [
        ("Ohio", 1, 2, None, 70.0, None, None),
        ("Ohio", 2, 1, None, 30.0, 40.0, 0.5),
    ],
    "outlook_by_entry_education": [(None, 2, 4.0, 1027.0, None, 256.75, 15.0)],
    "employment_yearly_path": [
        *(
            ("Office", 2024 + year_offset, 1, 2.0**year_offset)
            for year_offset in range(11)
        ),
        *((UNMAPPED, 2024 + year_offset, 1, 3.0) for year_offset in range(11)),
    ],
    "projection_revisions": [("11", make_timestamp(2), "median_wage", 40.0, 1045.0)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")

    def write_table(spec, columns, rows, **common_values):
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        table(spark, spec, records, **common_values).coalesce(1).write.parquet(
            f"{path}/{spec.name}.parquet"
        )

    posting_defaults = {
        "job_title": "Clerk",
        "description": "SQL, sql or C",
        "posting_date": make_date(0),
    }
    write_table(
        schemas.JOB_LISTINGS,
        JOB_COLUMNS,
        JOBS,
        extracted_at=make_timestamp(8),
        **posting_defaults,
    )
    write_table(
        schemas.LAYOFF_EVENTS, NOTICE_COLUMNS, NOTICES, load_timestamp=make_timestamp(1)
    )
    write_table(
        schemas.INSTITUTIONS,
        COLLEGE_COLUMNS,
        COLLEGES,
        load_timestamp=make_timestamp(1),
    )
    write_table(
        schemas.EMPLOYMENT_PROJECTIONS,
        OCCUPATION_COLUMNS,
        OCCUPATIONS,
        load_timestamp=make_timestamp(1),
    )
    write_table(
        schemas.PROJECTION_LINES,
        "line_id load_timestamp median_annual_wage_2024",
        [
            (1, make_timestamp(1), "40"),
            (2, make_timestamp(2), "41"),
            (3, make_timestamp(2), "1,045"),
        ],
        occupation_code="11",
        employment_2024="1",
    )
    categories = [("it", "Office"), ("law", "Legal"), ("law", "Legal")]
    write_table(schemas.CATEGORY_LOOKUP, "category occupation_group", categories)
    write_table(
        schemas.INDUSTRY_LOOKUP, "industry occupation_group", [("Tech", "Office")]
    )
    write_table(
        schemas.OCCUPATION_LOOKUP,
        "occupation_title occupation_group",
        [("Clerks", "Office")],
    )
    return str(path)


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(spark, folder, name):
    assert_same_rows(REPORTS[name](spark, folder), EXPECTED[name])
