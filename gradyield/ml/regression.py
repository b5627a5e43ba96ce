"""Log-linear ridge regression for monetary targets with multiplicative effects and large outliers.

Tokens are encoded with feature hashing. All training rows are used, without sampling.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizer, HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.session import materialize

log = logging.getLogger(__name__)

# Scale the hash space with the vocabulary size to keep collisions rare.
_HASH_BUCKETS_PER_TOKEN = 64
_MAX_HASH_BUCKETS = 2**22

# Labels more than this many interquartile ranges from the median are sharply downweighted.
_OUTLIER_THRESHOLD_SPREADS = 2.0
_MIN_LOG_SPREAD = 0.5
# Z-scores are soft-clipped to this limit so that a data entry error cannot overflow a prediction.
_Z_SCORE_LIMIT = 20.0


@dataclass(frozen=True)
class LogLinearFit:
    """All input ``rows`` with ``log_estimate``; training rows also have ``residual`` and ``weight``."""

    rows: DataFrame
    train_mean: float | None
    train_median: float | None


def build_categorical_tokens(*columns: str) -> Column:
    """Build one token per categorical column, e.g. 'state=Ohio'. Null is its own category."""
    return F.expr(
        f"""array({", ".join(f"concat_ws('=', '{c}', {c})" for c in columns)})"""
    )


def fit_log_linear(
    df: DataFrame, target_col: str, l2_penalty: float, numeric_cols: Sequence[str] = ()
) -> LogLinearFit:
    """Regress ln(``target_col``) on ``tokens`` and ``numeric_cols``, fitting on the 'train' split.

    ``l2_penalty`` acts as a count of pseudo-observations that shrink each coefficient towards zero.
    Null numeric values do not contribute to a prediction, and neither do unseen tokens unless
    their hash collides with a training token.
    """
    df = df.withColumn("label", F.when(F.col("split") == "train", F.ln(target_col)))
    stats_df = df.filter("label IS NOT NULL").selectExpr(
        "count(*) AS n",
        f"avg({target_col}) AS mean",
        "percentile_approx(label, array(0.25, 0.5, 0.75)) AS quartiles",
        "stddev_pop(label) AS deviation",
        *(
            f"array(zeroifnull(avg({c})), zeroifnull(stddev_pop({c}))) AS {c}"
            for c in numeric_cols
        ),
    )
    train_stats = stats_df.withColumn("median", F.exp(F.get("quartiles", 1))).first()
    if not train_stats.n:
        log.warning("there are no rows to learn %s from", target_col)
        null_columns = dict.fromkeys(
            ["log_estimate", "residual", "weight"], F.lit(None).cast("double")
        )
        return LogLinearFit(df.withColumns(null_columns), None, None)

    q1, median, q3 = train_stats.quartiles
    outlier_threshold = _OUTLIER_THRESHOLD_SPREADS * max(q3 - q1, _MIN_LOG_SPREAD)
    weight = 1 / (1 + ((F.col("label") - median) / outlier_threshold) ** 6)
    scaled_columns = {
        f"z_{name}": _standardize(name, *train_stats[name]) for name in numeric_cols
    }
    assembler = VectorAssembler(
        inputCols=["present", *scaled_columns], outputCol="features"
    )
    features_df = _add_token_vector(
        df.withColumns({**scaled_columns, "weight": weight})
    )
    features_df = assembler.transform(features_df) if scaled_columns else features_df
    features_col = "features" if scaled_columns else "present"
    # Materialize so that the bucket vocabulary is not shipped with every solver iteration's tasks.
    train_df = features_df.filter("label IS NOT NULL").select(
        features_col, "label", "weight"
    )
    train_df = materialize(train_df, "examples")
    # MLlib averages the loss over the rows and divides the penalty by the label's standard deviation.
    model = LinearRegression(
        featuresCol=features_col,
        weightCol="weight",
        solver="l-bfgs",
        standardization=False,
        regParam=l2_penalty * train_stats.deviation / train_stats.n,
        tol=1e-5,
    ).fit(train_df)

    predictions_df = model.transform(features_df).withColumns(
        {"log_estimate": F.col("prediction"), "residual": F.expr("label - prediction")}
    )
    return LogLinearFit(predictions_df, train_stats.mean, train_stats.median)


def _add_token_vector(df: DataFrame) -> DataFrame:
    """Add ``present``, a binary vector of the hash buckets of each row's ``tokens``.

    Each solver iteration collects the full gradient on one node, and nearly all buckets are empty.
    The vector is therefore limited to buckets seen in training; the others would get a zero
    coefficient anyway.
    """
    vocab_size = (
        df.filter("label IS NOT NULL").select(F.explode("tokens")).distinct().count()
    )
    num_buckets = min(
        2 ** (_HASH_BUCKETS_PER_TOKEN * vocab_size).bit_length(), _MAX_HASH_BUCKETS
    )
    hashed_df = HashingTF(
        inputCol="tokens", outputCol="slots", numFeatures=num_buckets
    ).transform(df)
    hashed_df = hashed_df.withColumn(
        "slots", F.unwrap_udt("slots")["indices"].cast("array<string>")
    )
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="present", vocabSize=num_buckets, binary=True
    )
    return (
        vectorizer.fit(hashed_df.filter("label IS NOT NULL"))
        .transform(hashed_df)
        .drop("slots")
    )


def _standardize(column: str, mean: float, stddev: float) -> Column:
    z_score = F.zeroifnull((F.col(column) - mean) / (stddev or 1))
    return _Z_SCORE_LIMIT * F.tanh(z_score / _Z_SCORE_LIMIT)
