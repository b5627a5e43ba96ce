"""Train/test splitting and holdout evaluation."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)

TEST_DAYS = 7


@dataclass(frozen=True)
class PredictionResult:
    """Predictions for all rows, with test scores for the model and a constant baseline.

    The scores are None if the test set is empty. If the training set is empty, the predictions are
    null as well.
    """

    predictions: DataFrame
    metric: str
    score: float | None
    baseline: float | None


def recency_split(jobs: DataFrame, is_labelled: Column, unlabelled_name: str) -> Column:
    """Return a ``split`` column that holds out postings first seen in the table's last week."""
    latest_load_date = jobs.agg(F.max("load_date")).scalar()
    is_recent = F.datediff(latest_load_date, "first_seen") < TEST_DAYS
    return F.when(is_labelled, F.when(is_recent, "test").otherwise("train")).otherwise(
        unlabelled_name
    )


def evaluate(
    predictions: DataFrame, metric: str, score: Column, baseline: Column
) -> PredictionResult:
    """Compute and log the ``score`` and ``baseline`` aggregates on the test set."""
    scores = predictions.filter("split = 'test'").agg(score, baseline).first()
    log.info("test %s: %s, baseline: %s", metric, *scores)
    return PredictionResult(predictions, metric, *scores)
