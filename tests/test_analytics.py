"""Boundary tests for report ranges and thresholds, which generated data rarely covers."""

from gradyield import schemas
from gradyield.analytics import demand, employers, pay, postings
from tests.support import (
    assert_same_rows,
    make_date,
    make_listings,
    make_timestamp,
    collect_tuples,
    table,
)


def make_listings_seen_on(spark, **job_days):
    rows = [
        {"job_id": job_id, "load_date": make_date(n)}
        for job_id, days in job_days.items()
        for n in days
    ]
    return make_listings(spark, rows)


def test_days_without_a_run_are_not_counted_as_missed_runs(spark):
    jobs = make_listings_seen_on(spark, steady=[1, 2, 5], gappy=[1, 5], brief=[1])
    lifetimes = postings.compute_posting_lifetimes(jobs)
    assert_same_rows(
        lifetimes.select("job_id", "span_days", "runs_missed", "still_open"),
        [("steady", 5, 0, True), ("gappy", 5, 1, True), ("brief", 1, 0, False)],
    )
    assert_same_rows(
        postings.compute_daily_churn(jobs).drop("category"),
        [
            (make_date(1), 3, 3, 0, 0, 0),
            (make_date(2), 1, 0, 1, 0, 2),
            (make_date(5), 2, 0, 1, 1, 0),
        ],
    )


def test_repost_chains_allow_a_gap_of_at_most_seven_days(spark):
    chains = postings.build_repost_chains(
        make_listings_seen_on(spark, b=[1, 3], a=[1], c=[10], d=[18])
    )
    assert_same_rows(
        chains.select("job_id", "chain_id", "chain_size"),
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
    )


def test_forecast_is_clamped_at_zero_and_constant_for_a_single_run(spark):
    declining = demand.forecast_demand(
        make_listings_seen_on(spark, a=[1, 3], b=[1]), days_ahead=3
    )
    assert_same_rows(declining.select("forecast_jobs"), [(0.5,), (0.0,), (0.0,)])
    assert set(
        collect_tuples(
            demand.forecast_demand(make_listings_seen_on(spark, a=[1])), "forecast_jobs"
        )
    ) == {(1.0,)}


def test_salary_at_the_iqr_bound_is_not_an_outlier(spark):
    salaries = [-5.0, 10.0, 15.0, 20.0, 35.5]
    jobs = make_listings(spark, [{"job_id": str(s), "salary_avg": s} for s in salaries])
    assert collect_tuples(pay.find_salary_outliers(jobs), "salary_avg", "side") == [
        (35.5, "high")
    ]


def test_counts_postings_in_ninety_day_windows_before_and_after_layoff(spark):
    offsets = [-91, -90, -1, 0, 0, 89, 90]
    rows = [
        {"job_id": str(i), "posting_date": make_date(n)} for i, n in enumerate(offsets)
    ]
    notices = [{"company": name} for name in ("ACME, Inc.", "acme", "&", None)]
    layoffs = table(
        spark, schemas.LAYOFF_EVENTS, notices, effective_date=make_timestamp(0, 23)
    )
    result = employers.count_postings_around_layoffs(
        layoffs, make_listings(spark, rows)
    )
    assert collect_tuples(result) == [("acme", make_date(0), 2, None, 2, 3)]


def test_dominant_employer_threshold_is_inclusive(spark):
    jobs = spark.range(20_000).selectExpr(
        "IF(id % 200 = 0, 'Big', string(id)) AS company"
    )
    assert collect_tuples(employers.find_dominant_employers(jobs)) == [
        ("Big", 100, 20_000)
    ]
