"""Classify postings into occupation groups by their text, to cover gaps in the lookup table."""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradyield.functions.text import terms, words
from gradyield.ml.holdout import PredictionResult, evaluate, recency_split
from gradyield.models.entities import get_latest_postings
from gradyield.models.taxonomy import get_unambiguous_mappings
from gradyield.operators.joins import attach
from gradyield.session import materialize

log = logging.getLogger(__name__)

_SMOOTHING = 0.1


def classify_postings(jobs: DataFrame, lookup: DataFrame) -> PredictionResult:
    """Predict each posting's occupation group from its title and description using naive Bayes.

    Postings whose category maps to exactly one group in the lookup are the labelled examples.
    """
    labels = get_unambiguous_mappings(lookup).withColumnRenamed(
        "occupation_group", "known_group"
    )
    title_tokens = F.transform(
        words("job_title"), lambda word: F.concat(F.lit("title="), word)
    )
    postings = materialize(
        get_latest_postings(jobs, "job_title", "description", "category")
        .transform(attach, labels, ["category"], "left")
        .select(
            "job_id",
            recency_split(jobs, F.isnotnull("known_group"), "unlabelled").alias(
                "split"
            ),
            "known_group",
            F.concat(title_tokens, terms("description")).alias("tokens"),
        ),
        "postings",
    )
    classified, majority_group = _fit_and_predict(postings)
    predictions = classified.select("job_id", "split", "known_group", "predicted_group")
    label = F.col("known_group")
    return evaluate(
        predictions,
        "accuracy",
        score=F.avg((label == F.col("predicted_group")).cast("double")),
        baseline=F.avg((label == majority_group).cast("double")),
    )


def _fit_and_predict(postings: DataFrame) -> tuple[DataFrame, str | None]:
    """Return the postings with a ``predicted_group``, and the training set's most frequent group.

    The model is a table with one row per token, joined back to the postings, so it scales to any
    vocabulary size. Only the totals for the lookup's few groups are collected to the driver.
    """
    train = postings.filter("split = 'train'")
    totals = train.groupBy("known_group").agg(
        F.count("*").alias("n"), F.sum(F.size("tokens"))
    )
    group_stats = totals.orderBy(F.desc("n"), "known_group").collect()
    if not group_stats:
        log.warning("there are no postings to learn groups from")
        return postings.withColumn("predicted_group", F.lit(None).cast("string")), None
    group_names = [name for name, _, _ in group_stats]
    counts_per_group = F.array(
        *(F.count_if(F.col("known_group") == name) for name in group_names)
    )
    train_tokens = train.select("known_group", F.explode("tokens").alias("token"))
    token_counts = materialize(
        train_tokens.groupBy("token").agg(counts_per_group.alias("counts")),
        "token-counts",
    )
    smoothing_total = _SMOOTHING * max(token_counts.count(), 1)

    def joint_log_likelihood(
        group_idx: int, num_examples: int, num_tokens: int
    ) -> Column:
        token_prob = (F.col("counts")[group_idx] + _SMOOTHING) / (
            num_tokens + smoothing_total
        )
        return F.zeroifnull(F.sum(F.ln(token_prob))) + math.log(num_examples)

    scored = (
        postings.select(
            "job_id", "split", "known_group", F.explode_outer("tokens").alias("token")
        )
        .join(token_counts, "token", "left")
        .groupBy("job_id", "split", "known_group")
        .agg(
            F.array(
                *(
                    joint_log_likelihood(i, *stats)
                    for i, (_, *stats) in enumerate(group_stats)
                )
            ).alias("scores")
        )
    )
    best_position = F.expr("int(array_position(scores, array_max(scores)))")
    predictions = scored.withColumn(
        "predicted_group", F.element_at(F.lit(group_names), best_position)
    )
    return materialize(predictions.drop("scores"), "predicted-groups"), group_names[0]
