"""Entry points that run each report on a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from gradyield.analytics import (
    commute,
    demand,
    employers,
    institutions,
    layoffs,
    occupations,
    pay,
    postings,
    relevance,
    returns,
)
from gradyield.models.staging import stg_institution, stg_layoffs
from gradyield.sources.dataset import Dataset


def posting_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each posting's lifetime in the feed."""
    return postings.compute_posting_lifetimes(Dataset(spark, folder)["job_listings"])


def posting_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of postings in each category."""
    return postings.posting_survival(Dataset(spark, folder)["job_listings"])


def daily_posting_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, continued, returned and dropped postings per category and run."""
    return postings.compute_daily_churn(Dataset(spark, folder)["job_listings"])


def posting_salary_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return every salary change made while a posting was active."""
    return postings.detect_salary_changes(Dataset(spark, folder)["job_listings"])


def repost_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Group postings that re-advertise the same vacancy under new IDs."""
    return postings.build_repost_chains(Dataset(spark, folder)["job_listings"])


def demand_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 7-day moving average and week-over-week growth of demand per category."""
    return demand.compute_moving_average(Dataset(spark, folder)["job_listings"])


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each category's open postings for the next two weeks from its linear trend."""
    return demand.forecast_demand(Dataset(spark, folder)["job_listings"])


def approx_rolling_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct postings and employers per category over a trailing 28-day window."""
    return demand.estimate_rolling_reach(Dataset(spark, folder)["job_listings"])


def skill_term_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most distinctive description terms per category."""
    return demand.find_distinctive_terms(Dataset(spark, folder)["job_listings"])


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return postings whose salary is an outlier for their category by the IQR rule."""
    return pay.find_salary_outliers(Dataset(spark, folder)["job_listings"])


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate salary percentiles per category and overall."""
    return pay.estimate_salary_quantiles(Dataset(spark, folder)["job_listings"])


def posted_vs_projected_wage(spark: SparkSession, folder: str) -> DataFrame:
    """Compare advertised pay with each occupation's median wage."""
    dataset = Dataset(spark, folder)
    return pay.compare_posted_to_projected_pay(
        dataset["job_listings"], dataset["employment_projections"]
    )


def employer_pay_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Return observed and fitted pay per employer and category from a fixed effects model."""
    return pay.fit_employer_pay_effects(Dataset(spark, folder)["job_listings"])


def employer_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Return employer concentration (Herfindahl-Hirschman index) per state and category."""
    return employers.compute_employer_concentration(
        Dataset(spark, folder)["job_listings"]
    )


def approx_dominant_employers(spark: SparkSession, folder: str) -> DataFrame:
    """Return employers that account for at least 0.5% of all job rows."""
    return employers.find_dominant_employers(Dataset(spark, folder)["job_listings"])


def hiring_around_layoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Count an employer's postings in the 90 days before and after each layoff."""
    dataset = Dataset(spark, folder)
    return employers.count_postings_around_layoffs(
        dataset["layoff_events"], dataset["job_listings"]
    )


def employer_name_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Map each company name to its employer group."""
    dataset = Dataset(spark, folder)
    return employers.group_employer_names(
        dataset["job_listings"], dataset["layoff_events"]
    )


def outlook_by_entry_education(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate jobs, growth, openings and wages by entry-level education."""
    return occupations.outlook_by_entry_education(
        Dataset(spark, folder)["employment_projections"]
    )


def employment_yearly_path(spark: SparkSession, folder: str) -> DataFrame:
    """Return employment per occupation group for each year of the projection period."""
    dataset = Dataset(spark, folder)
    return occupations.project_yearly_employment(
        dataset["employment_projections"], dataset["lookup_occupations"]
    )


def projection_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return revisions to each occupation's metrics between monthly files."""
    return occupations.detect_revisions(Dataset(spark, folder)["projection_lines"])


def occupation_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group occupations into families linked by shared job titles."""
    return occupations.group_occupation_families(
        Dataset(spark, folder)["employment_projections"]
    )


def title_occupation_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match each posting title to the most similar projections job title and its occupation."""
    dataset = Dataset(spark, folder)
    return occupations.match_titles(
        dataset["job_listings"], dataset["employment_projections"]
    )


def monthly_layoff_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly layoffs per occupation group, with trailing-year and prior-year values."""
    return layoffs.compute_monthly_trends(stg_layoffs(Dataset(spark, folder)))


def layoff_notice_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize layoff notice lead times per state and year."""
    return layoffs.compute_notice_lead_time(Dataset(spark, folder)["layoff_events"])


def top_institutions_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 institutions per state by value index."""
    return institutions.rank_top_by_state(stg_institution(Dataset(spark, folder)))


def institution_peer_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each institution's in-state ROI percentile within its peer group."""
    return institutions.compute_peer_percentiles(
        stg_institution(Dataset(spark, folder))
    )


def roi_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate ROI and debt burden by state and ownership, with subtotals and a grand total."""
    return institutions.roi_rollup(stg_institution(Dataset(spark, folder)))


def degree_job_relevance(spark: SparkSession, folder: str) -> DataFrame:
    """Score the relevance of each institution's degrees to each occupation group's jobs."""
    return relevance.score_degree_job_relevance(Dataset(spark, folder))


def roi_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast ten-year ROI per institution and occupation group."""
    return returns.forecast_roi(Dataset(spark, folder))


def institution_nearby_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize postings, employers and pay within 50 km of each institution."""
    dataset = Dataset(spark, folder)
    return commute.summarize_nearby_jobs(
        dataset["institutions"], dataset["job_listings"]
    )
