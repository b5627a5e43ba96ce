"""Tests for relevance scores and ROI forecasts on a dataset small enough to verify by hand."""

import pytest

from gradyield import schemas
from gradyield.analytics.relevance import score_degree_job_relevance
from gradyield.analytics.returns import (
    RoiAssumptions,
    compute_group_prospects,
    forecast_roi,
)
from tests.support import (
    assert_same_rows,
    make_date,
    make_df,
    make_listings,
    make_timestamp,
    table,
    tables,
)


@pytest.fixture(scope="module")
def market(spark):
    def make_occupation(code, title, education, openings, wage, projected_employment):
        return {
            "occupation_code": code,
            "occupation_title": title,
            "job_title": title,
            "education_code": education,
            "occupational_openings_2024_2034_annual_avg": openings,
            "median_annual_wage_2024": wage,
            "employment_2024": "1",
            "employment_2034": projected_employment,
            "load_timestamp": make_timestamp(1),
        }

    occupations = [
        make_occupation("1", "Coder", "3", "3", "80,000", "2"),
        make_occupation("2", "Tester", "4", "1", "80,000", "2"),
        make_occupation("3", "Cashier", "7", "5", "20,000", "1"),
        make_occupation("4", "Stocker", "n/a", "5", "20,000", "1"),
    ]
    groups = [
        ("Coder", "Tech"),
        ("Tester", "Tech"),
        ("Cashier", "Shop"),
        ("Stocker", "Shop"),
    ]
    institutions = [
        {
            "school_type": 3,
            "completion_rate": 0.8,
            "earnings_6yrs": 50000,
            "avg_net_price": 10000,
        },
        {
            "school_type": 2,
            "earnings_10yrs": 40000,
            "tuition_in_state": 3000,
            "median_debt": 1000,
        },
        {},
    ]
    institutions = [
        row | {"institution_id": i} for i, row in enumerate(institutions, 1)
    ]
    layoff = {
        "industry": "Stores",
        "number_of_workers": 200,
        "effective_date": make_timestamp(1),
    }
    return tables(
        spark,
        institutions=table(spark, schemas.INSTITUTIONS, institutions),
        employment_projections=table(
            spark, schemas.EMPLOYMENT_PROJECTIONS, occupations
        ),
        job_listings=make_listings(
            spark, [{"job_id": "1", "job_title": "TESTER"}, {"job_id": "2"}]
        ),
        layoff_events=table(
            spark, schemas.LAYOFF_EVENTS, [layoff] * 2, load_timestamp=make_timestamp(1)
        ),
        lookup_occupations=make_df(spark, schemas.OCCUPATION_LOOKUP.ddl, groups),
        lookup_job_categories=make_df(
            spark, schemas.CATEGORY_LOOKUP.ddl, [("it-jobs", "Tech")]
        ),
        lookup_industries=make_df(
            spark, schemas.INDUSTRY_LOOKUP.ddl, [("Stores", "Shop")]
        ),
    )


def test_relevance_reflects_education_level_match_and_completion_rate(market):
    scores = score_degree_job_relevance(market).drop(
        "institution_name", "school_type", "completion_rate"
    )
    assert_same_rows(
        scores,
        [
            (1, "Tech", 0.875, 0.5, 55.0, 1),
            (1, "Shop", 0.0625, None, 5.0, 2),
            (2, "Tech", 0.25, 1.0, 50.0, 1),
            (2, "Shop", 0.125, None, 10.0, 2),
            (3, "Tech", None, None, None, None),
            (3, "Shop", None, None, None, None),
        ],
    )


def test_roi_forecast_matches_sum_of_discounted_annual_earnings(market):
    def present_value(starting_salary, growth):
        return sum(
            starting_salary * ((1 + growth) / 1.03) ** year for year in range(10)
        )

    loan_payment = 1000 * 0.05 / (1 - 1.05**-10)
    institutions = {
        1: (50000, 40000.0),
        2: (40000 / 1.02**4, 6000 + 10 * loan_payment - 1000),
    }
    groups = {"Tech": (2.0, 0.02 + 0.3 * (2**0.1 - 1), 0.0), "Shop": (0.5, 0.02, 0.1)}
    expected = []
    for group, (premium, growth, risk) in groups.items():
        expected.append((3, group, None, None, growth, risk, None, None, None, None))
        for institution_id, (base_salary, cost) in institutions.items():
            starting_salary = base_salary * premium**0.5
            earnings = present_value(starting_salary, growth) * (1 - risk / 2)
            returns = (
                earnings - cost,
                earnings / cost - 1,
                earnings - cost - present_value(20000, 0.02),
            )
            expected.append(
                (
                    institution_id,
                    group,
                    cost,
                    starting_salary,
                    growth,
                    risk,
                    earnings,
                    *returns,
                )
            )
    assert_same_rows(forecast_roi(market).drop("institution_name"), expected)


def test_trend_prior_controls_shrinkage_of_salary_trend(spark):
    rising_salary_rows = [
        {
            "job_id": str(i),
            "load_date": make_date(i),
            "salary_avg": 50000 * 1.1 ** (i / 365.25),
        }
        for i in range(0, 1000, 10)
    ]
    source_tables = tables(spark, job_listings=make_listings(spark, rising_salary_rows))

    def estimate_growth(prior):
        assumptions = RoiAssumptions(wage_growth=0.0, trend_prior=prior)
        return (
            compute_group_prospects(source_tables, assumptions).first().earnings_growth
        )

    assert estimate_growth(1e-4) == pytest.approx(0, abs=1e-3)
    assert estimate_growth(10.0) == pytest.approx(0.0953, abs=1e-3)
