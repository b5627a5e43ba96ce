"""Occupation reports: employment outlook, revisions, families and job title matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.functions.nulls import nullify_csv_tokens
from gradyield.functions.numbers import parse_amount, weighted_mean
from gradyield.functions.text import words
from gradyield.models.entities import OCCUPATION_METRICS, get_current_occupations
from gradyield.models.taxonomy import add_distinct_occupation_groups
from gradyield.operators.components import group_by_shared_key
from gradyield.operators.dedup import deduplicate_keep_last
from gradyield.operators.history import changed_values
from gradyield.operators.joins import attach
from gradyield.operators.similarity import find_best_matches
from gradyield.session import materialize, run_concurrently

BASE_YEAR, TARGET_YEAR = 2024, 2034


def outlook_by_entry_education(projections: DataFrame) -> DataFrame:
    """Aggregate jobs, growth, openings and employment-weighted wage by entry-level education."""
    sum_cols = ("employment_2024", "employment_2034", "annual_openings")
    return (
        get_current_occupations(projections)
        .filter("employment_2024 > 0 AND employment_2034 IS NOT NULL")
        .groupBy("entry_education")
        .agg(
            F.count("*").alias("occupations"),
            *(F.sum(name).alias(name) for name in sum_cols),
            (F.sum("employment_2034") / F.sum("employment_2024")).alias(
                "growth_factor"
            ),
            weighted_mean(F.col("median_wage"), F.col("employment_2024")).alias(
                "weighted_wage"
            ),
        )
    )


def project_yearly_employment(projections: DataFrame, lookup: DataFrame) -> DataFrame:
    """Project employment per group and year, assuming a constant growth rate per occupation."""
    base = F.col("employment_2024")
    target = F.col("employment_2034")
    elapsed_fraction = (F.col("forecast_year") - BASE_YEAR) / (TARGET_YEAR - BASE_YEAR)
    return (
        add_distinct_occupation_groups(get_current_occupations(projections), lookup)
        .filter((base > 0) & (target > 0))
        .withColumn(
            "forecast_year", F.explode(F.sequence(F.lit(BASE_YEAR), F.lit(TARGET_YEAR)))
        )
        .groupBy("occupation_group", "forecast_year")
        .agg(
            F.count("*").alias("occupations"),
            F.sum(base * F.pow(target / base, elapsed_fraction)).alias("employment"),
        )
    )


def detect_revisions(projection_lines: DataFrame) -> DataFrame:
    """Return metrics that changed since the previous monthly file containing the occupation."""
    metrics = projection_lines.select(
        nullify_csv_tokens("occupation_code").alias("occupation_code"),
        F.col("load_timestamp").alias("valid_from"),
        "line_id",
        *(
            parse_amount(raw_col).alias(name)
            for name, raw_col in OCCUPATION_METRICS.items()
        ),
    ).filter("occupation_code IS NOT NULL")
    deduplicated = deduplicate_keep_last(
        metrics, ["occupation_code", "valid_from"], ["line_id"]
    )
    return changed_values(deduplicated, ["occupation_code"], list(OCCUPATION_METRICS))


def group_occupation_families(projections: DataFrame) -> DataFrame:
    """Group occupation codes into connected components linked by shared job titles."""
    components = group_by_shared_key(projections, "occupation_code", "job_title")
    members = (
        projections.select("occupation_code")
        .dropna()
        .distinct()
        .join(components, "occupation_code", "left")
        .withColumn("component", F.coalesce("component", "occupation_code"))
    )
    families = members.groupBy("component").agg(
        F.min("occupation_code").alias("family_id"), F.count("*").alias("family_size")
    )
    return attach(members, families, ["component"]).drop("component")


def match_titles(
    jobs: DataFrame, projections: DataFrame, min_similarity: float = 0.6
) -> DataFrame:
    """Match each posting title to the most similar projections job title by word overlap."""
    posting_titles = jobs.selectExpr("job_title AS text").distinct()
    reference_titles = (
        projections.dropna(subset=["job_title", "occupation_code"])
        .groupBy(F.col("job_title").alias("text"))
        .agg(F.min("occupation_code").alias("occupation_code"))
    )
    probes, candidates = run_concurrently(
        jobs.sparkSession,
        lambda: materialize(
            posting_titles.withColumn("words", words("text")), "posted-titles"
        ),
        lambda: materialize(
            reference_titles.withColumn("words", words("text")), "listed-titles"
        ),
    )
    codes = candidates.selectExpr("text AS match", "occupation_code")
    return attach(
        find_best_matches(probes, candidates, min_similarity), codes, ["match"]
    ).selectExpr(
        "text AS job_title", "match AS matched_title", "occupation_code", "similarity"
    )
