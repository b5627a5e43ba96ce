"""Advertised salary reports: quantiles, outliers, wage comparisons and fixed effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.models.entities import get_current_occupations, get_latest_postings
from gradyield.operators.fixed_effects import fit_two_way_fixed_effects
from gradyield.operators.joins import attach
from gradyield.operators.quantiles import exact_quantiles

PERCENTILES = (10, 25, 50, 75, 90)


def find_salary_outliers(jobs: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return postings with a salary over ``iqr_multiplier`` IQRs outside their category's Q1-Q3."""
    with_salary = get_latest_postings(jobs, "category", "salary_avg").filter(
        "salary_avg IS NOT NULL"
    )
    probabilities = {"q1_salary": 0.25, "q3_salary": 0.75}
    quartiles = exact_quantiles(with_salary, ["category"], "salary_avg", probabilities)
    salary = F.col("salary_avg")
    q1 = F.col("q1_salary")
    q3 = F.col("q3_salary")
    margin = iqr_multiplier * (q3 - q1)
    outlier_side = F.when(salary < q1 - margin, "low").when(
        salary > q3 + margin, "high"
    )
    return (
        attach(with_salary, quartiles, ["category"])
        .select(
            "job_id",
            "category",
            "salary_avg",
            *probabilities,
            outlier_side.alias("side"),
        )
        .filter("side IS NOT NULL")
    )


def estimate_salary_quantiles(jobs: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return approximate salary percentiles per category, plus an overall row (null category)."""
    probabilities = [percent / 100 for percent in PERCENTILES]
    measures = (
        F.count("*").alias("salaries"),
        F.percentile_approx("salary_avg", probabilities, round(1 / rank_error)).alias(
            "cuts"
        ),
    )
    with_salary = jobs.filter("salary_avg IS NOT NULL")
    percentile_cols = (
        F.get("cuts", i).alias(f"p{percent}") for i, percent in enumerate(PERCENTILES)
    )
    return (
        with_salary.groupBy("category")
        .agg(*measures)
        .unionByName(with_salary.agg(*measures), allowMissingColumns=True)
        .select("category", "salaries", *percentile_cols)
    )


def compare_posted_to_projected_pay(
    jobs: DataFrame, projections: DataFrame
) -> DataFrame:
    """Compare advertised pay with each occupation's median wage, joining on lowercase job title."""
    title_stats = (
        get_latest_postings(jobs, "job_title", "salary_avg")
        .groupBy(F.lower("job_title").alias("title"))
        .agg(
            F.count("*").alias("postings"),
            F.sum("salary_avg").alias("salary_sum"),
            F.count("salary_avg").alias("salaries"),
        )
    )
    reference_titles = projections.select(
        "occupation_code", F.lower("job_title").alias("title")
    )
    occupation_stats = (
        attach(reference_titles.dropna().distinct(), title_stats, ["title"])
        .groupBy("occupation_code")
        .agg(
            F.sum("postings").alias("postings"),
            F.try_divide(F.sum("salary_sum"), F.sum("salaries")).alias(
                "avg_posted_salary"
            ),
        )
    )
    return occupation_stats.join(
        get_current_occupations(projections), "occupation_code"
    ).selectExpr(
        "occupation_code",
        "occupation_title",
        "postings",
        "avg_posted_salary",
        "median_wage",
        "IF(median_wage > 0, avg_posted_salary / median_wage, NULL) AS wage_ratio",
    )


def fit_employer_pay_effects(jobs: DataFrame) -> DataFrame:
    """Fit employer and category fixed effects on log salary and return observed and fitted pay."""
    group_means = (
        get_latest_postings(jobs, "company", "category", "salary_avg")
        .filter("salary_avg > 0")
        .groupBy("company", "category")
        .agg(
            F.count("*").alias("postings"),
            F.avg(F.ln("salary_avg")).alias("log_salary"),
        )
    )
    return fit_two_way_fixed_effects(
        group_means, "company", "category", "postings", "log_salary"
    ).selectExpr(
        "company",
        "category",
        "postings",
        "exp(log_salary) AS geometric_mean_salary",
        "exp(fitted) AS fitted_salary",
    )
