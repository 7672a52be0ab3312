"""Learners that produce an out-of-fold prediction for every example."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from typing import Protocol

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.operators.validation.conjugate_gradients import fit_ridge_cg
from tallyglass.operators.validation.features import has_vectors
from tallyglass.operators.validation.folds import Folds, Subset
from tallyglass.operators.validation.moments import Moments
from tallyglass.session import materialize, new_run_dir, run_concurrently

logger = logging.getLogger(__name__)

# A feature is treated as constant or collinear if its relative variation is within rounding error.
_TOLERANCE = 1e-12


class Learner(Protocol):
    def predict_out_of_fold(self, folds: Folds, fit_on: Subset) -> DataFrame:
        """Return the examples with a ``prediction`` column, which is null for folds with no training data."""


def as_learner(estimator: Learner | Estimator) -> Learner:
    return SparkLearner(estimator) if isinstance(estimator, Estimator) else estimator


@dataclass(frozen=True)
class LeastSquares:
    """Linear regression with an unpenalized intercept. All folds, subsets and penalties share one training pass.

    Minimizes the mean squared error plus ``penalty`` times the squared L2 norm of the weights, with
    features standardized on the training rows. Collinear features share their weight.
    """

    penalty: float = 0.0

    def predict_out_of_fold(self, folds: Folds, fit_on: Subset) -> DataFrame:
        return folds.rows.withColumn("prediction", self.prediction(folds, fit_on))

    def prediction(self, folds: Folds, fit_on: Subset) -> Column:
        return folds.prediction(_fit_from_moments(folds, fit_on, self._weights))

    def _weights(self, moments: Moments) -> np.ndarray:
        covariance = moments.scatter / moments.n
        stddev = np.sqrt(np.diag(covariance)[:-1])
        has_variance = stddev > _TOLERANCE * np.abs(moments.means[:-1])
        scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=has_variance)
        system = covariance[:-1, :-1] * np.outer(scale, scale) + self.penalty * np.eye(
            len(scale)
        )
        return (
            np.linalg.lstsq(system, covariance[:-1, -1] * scale, _TOLERANCE)[0] * scale
        )


@dataclass(frozen=True)
class Ridge:
    """Ridge regression with an unpenalized intercept on any number of features, such as hashed features.

    Minimizes the sum of squared errors plus ``penalty`` times the squared L2 norm of the weights. Features are
    not standardized, so rare ones get small weights. If the Gram matrices fit in memory, all folds and subsets
    share one pass. Otherwise, the same equations are solved by conjugate gradients in a few dozen passes.
    """

    penalty: float

    def __post_init__(self) -> None:
        if not self.penalty > 0:
            raise ValueError(f"the penalty must be positive, not {self.penalty}")

    def predict_out_of_fold(self, folds: Folds, fit_on: Subset) -> DataFrame:
        if folds.has_room_for_moments:
            models = _fit_from_moments(folds, fit_on, self._weights)
        else:
            models = fit_ridge_cg(folds, fit_on, self.penalty)
        return folds.rows.withColumn("prediction", folds.prediction(models))

    def _weights(self, moments: Moments) -> np.ndarray:
        gram = moments.scatter[:-1, :-1]
        rhs = moments.scatter[:-1, -1]
        return np.linalg.solve(gram + self.penalty * np.eye(len(gram)), rhs)


@dataclass(frozen=True)
class SparkLearner:
    """Adapter for any Spark ML estimator that reads ``features`` and ``label``. Folds are fitted concurrently.

    If ``probability`` is set, the prediction is the probability of class 1 instead of the predicted class.
    """

    estimator: Estimator
    probability: bool = False

    def predict_out_of_fold(self, folds: Folds, fit_on: Subset) -> DataFrame:
        examples, spark = folds.rows, folds.rows.sparkSession
        if not has_vectors(examples):
            examples = examples.withColumn("features", array_to_vector("features"))
        passthrough_columns = [
            column for column in examples.columns if column != "features"
        ]
        prediction = (
            vector_to_array("probability")[1]
            if self.probability
            else F.col("prediction")
        )

        def predict_fold(fold: int) -> DataFrame:
            held_out = examples.filter(F.col("fold") == fold)
            if not folds.count_outside(fit_on, fold):
                return held_out.select(
                    *passthrough_columns, F.lit(None).cast("double").alias("prediction")
                )
            training = examples.filter((F.col("fold") != fold) & fit_on.condition())
            model = _strip_training_summary(spark, self.estimator.copy().fit(training))
            return model.transform(held_out).select(
                *passthrough_columns, prediction.alias("prediction")
            )

        fold_jobs = [partial(predict_fold, fold) for fold in range(folds.n_folds)]
        return materialize(
            reduce(DataFrame.unionByName, run_concurrently(spark, *fold_jobs))
        )


def _fit_from_moments(
    folds: Folds, fit_on: Subset, solve: Callable[[Moments], np.ndarray]
) -> np.ndarray:
    """Return one row per held-out fold: the weights followed by the intercept, or NaN if no model can be fitted."""
    models = np.full((folds.n_folds, folds.n_features + 1), np.nan)
    for held_out in range(folds.n_folds):
        training_moments = [
            moments
            for stratum, moments in zip(folds.strata, folds.moments, strict=True)
            if stratum.fold != held_out and fit_on.includes(stratum.masked)
        ]
        if not all(np.isfinite(part.scatter).all() for part in training_moments):
            logger.warning(
                "no model for fold %d: the squares of its training values overflow",
                held_out,
            )
        elif training_moments:
            merged = reduce(Moments.merge, training_moments)
            models[held_out] = merged.with_intercept(solve(merged))
    return models


def _strip_training_summary(spark: SparkSession, model: Transformer) -> Transformer:
    """Drop the model's training summary by saving and reloading the model.

    A summary would serialize the session into tasks, which fails once any ``Observation`` has been used.
    """
    if getattr(model, "hasSummary", False):
        model.save(model_dir := new_run_dir(spark))
        return model.load(model_dir)
    if hasattr(model, "bestModel"):
        return _strip_training_summary(spark, model.bestModel)
    for submodels in (getattr(model, "stages", []), getattr(model, "models", [])):
        submodels[:] = [
            _strip_training_summary(spark, submodel) for submodel in submodels
        ]
    return model
