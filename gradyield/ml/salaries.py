"""Impute missing salaries in job postings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradyield.functions.places import state_name
from gradyield.functions.text import words
from gradyield.ml.holdout import PredictionResult, evaluate, recency_split
from gradyield.ml.regression import fit_log_linear, build_categorical_tokens
from gradyield.models.entities import get_latest_postings
from gradyield.operators.joins import attach
from gradyield.session import materialize

CATEGORICAL_FEATURES = ("category", "state", "contract_type", "contract_time")

_PRIOR_STRENGTH = 3.0


def impute_salaries(jobs: DataFrame) -> PredictionResult:
    """Predict every posting's salary from its title, category, state, contract terms and employer.

    Employer cardinality is too high to fit a coefficient for each. Instead, each employer's effect
    is its weighted mean residual, shrunk towards zero and joined back onto the postings.
    """
    salary = F.col("salary_avg")
    postings_df = (
        get_latest_postings(
            jobs, "job_title", "company", "salary_avg", *CATEGORICAL_FEATURES
        )
        .withColumn("state", state_name("state"))
        .select(
            "job_id",
            "company",
            "salary_avg",
            recency_split(jobs, salary > 0, "impute").alias("split"),
            F.concat(
                words("job_title"), build_categorical_tokens(*CATEGORICAL_FEATURES)
            ).alias("tokens"),
        )
    )
    fit = fit_log_linear(
        materialize(postings_df, "postings"), "salary_avg", _PRIOR_STRENGTH
    )
    employer_effects_df = (
        fit.rows.filter("split = 'train'")
        .groupBy("company")
        .agg(
            F.expr(
                f"sum(weight * residual) / (sum(weight) + {_PRIOR_STRENGTH}) AS markup"
            )
        )
    )
    predicted_salary = F.exp(F.col("log_estimate") + F.zeroifnull("markup"))
    predictions_df = attach(fit.rows, employer_effects_df, ["company"], "left").select(
        "job_id", "split", "salary_avg", predicted_salary.alias("predicted_salary")
    )
    return evaluate(
        materialize(predictions_df, "salary-estimates"),
        "mean absolute error",
        score=F.avg(F.abs(salary - F.col("predicted_salary"))),
        baseline=F.avg(F.abs(salary - fit.train_median)),
    )
