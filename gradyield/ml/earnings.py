"""Predict graduate earnings from institution features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.ml.holdout import PredictionResult, evaluate
from gradyield.ml.regression import fit_log_linear, build_categorical_tokens

CATEGORICAL_FEATURES = ("state", "school_type", "ownership")
NUMERIC_FEATURES = (
    "student_size",
    "admission_rate",
    "tuition_in_state",
    "tuition_out_of_state",
    "avg_net_price",
    "median_debt",
    "completion_rate",
)

# Institutions whose ID is divisible by this value are held out as the test set.
HOLDOUT_MODULUS = 5

_L2_PENALTY = 0.3


def predict_earnings(institutions: DataFrame) -> PredictionResult:
    """Predict ten-year earnings for every institution, whether or not it reports them."""
    earnings = F.col("earnings_10yrs")
    is_holdout = F.col("institution_id") % HOLDOUT_MODULUS == 0
    split = F.when(
        earnings > 0, F.when(is_holdout, "test").otherwise("train")
    ).otherwise("impute")
    features = institutions.withColumns(
        {
            "state": F.upper("state"),
            "student_size": F.log1p("student_size"),
            "split": split,
        }
    ).withColumn("tokens", build_categorical_tokens(*CATEGORICAL_FEATURES))
    fit = fit_log_linear(features, "earnings_10yrs", _L2_PENALTY, NUMERIC_FEATURES)

    def rmse(prediction: Column) -> Column:
        return F.sqrt(F.avg((earnings - prediction) ** 2))

    return evaluate(
        fit.rows.selectExpr(
            "institution_id",
            "split",
            "earnings_10yrs",
            "exp(log_estimate) AS predicted_earnings",
        ),
        "root mean squared error",
        score=rmse(F.col("predicted_earnings")),
        baseline=rmse(F.lit(fit.train_mean)),
    )
