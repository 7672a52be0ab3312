"""Scorers that compute one ``score`` per ``fold`` from predictions. Undefined scores are null."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.ml.evaluation import Evaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.experiments.significance import (
    compute_rank_sums,
    probability_of_superiority,
)
from tallyglass.session import create_local_df, run_concurrently

Scorer = Callable[[DataFrame], DataFrame]

# Clip the true class's probability to this minimum so that log loss is defined when a model predicts zero.
_MIN_PROBABILITY = 1e-15


def mean_loss(loss: Callable[[Column, Column], Column]) -> Scorer:
    """Create a scorer that averages the per-row ``loss(label, prediction)`` within each fold."""

    def score(predictions: DataFrame) -> DataFrame:
        mean = F.avg(loss(F.col("label"), F.col("prediction")))
        return predictions.groupBy("fold").agg(mean.alias("score"))

    return score


def from_evaluator(evaluator: Evaluator) -> Scorer:
    """Create a scorer from a Spark ML evaluator that reads ``label`` and ``prediction``."""

    def score(predictions: DataFrame) -> DataFrame:
        def evaluate_fold(fold: int) -> tuple[int, float]:
            return fold, evaluator.copy().evaluate(
                predictions.filter(F.col("fold") == fold)
            )

        spark = predictions.sparkSession
        folds = predictions.agg(F.collect_set("fold")).first()[0]
        scores = run_concurrently(
            spark, *[partial(evaluate_fold, fold) for fold in folds]
        )
        return create_local_df(spark, scores, "fold int, score double")

    return score


def roc_area(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC: the probability that a positive ranks above a negative, counting ties as half."""
    samples = predictions.select(
        "fold",
        F.col("prediction").alias("value"),
        (F.col("label") == 0).alias("in_control"),
        (F.col("label") == 1).alias("in_treatment"),
    )
    return compute_rank_sums(samples, ["fold"]).select(
        "fold", probability_of_superiority().alias("score")
    )


@mean_loss
def mean_squared_error(label: Column, prediction: Column) -> Column:
    return (label - prediction) * (label - prediction)


@mean_loss
def mean_absolute_error(label: Column, prediction: Column) -> Column:
    return F.abs(label - prediction)


@mean_loss
def log_loss(label: Column, probability: Column) -> Column:
    true_class_probability = F.when(label == 1, probability).otherwise(1 - probability)
    return -F.log(F.greatest(true_class_probability, F.lit(_MIN_PROBABILITY)))
