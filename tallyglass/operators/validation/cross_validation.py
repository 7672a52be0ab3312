"""Masked cross-validation: fit on all rows and score a subset, or fit on a subset and score all."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.validation.folds import Folds, Subset
from tallyglass.operators.validation.learners import Learner, LeastSquares, as_learner
from tallyglass.operators.validation.scorers import Scorer
from tallyglass.session import create_local_df

_FOLD_SIZES_SCHEMA = (
    "fold int, n_rows bigint, n_masked bigint, n_fit bigint, n_scored bigint"
)


def cross_validate(
    folds: Folds,
    estimator: Learner | Estimator,
    scorers: Mapping[str, Scorer],
    fit_on: Subset = Subset.ALL,
    score_on: Subset = Subset.ALL,
) -> DataFrame:
    """Return one row per fold with the training and scoring row counts and a column for each scorer."""
    predictions = as_learner(estimator).predict_out_of_fold(folds, fit_on)
    return score_folds(folds, predictions, scorers, fit_on, score_on)


def score_folds(
    folds: Folds,
    predictions: DataFrame,
    scorers: Mapping[str, Scorer],
    fit_on: Subset = Subset.ALL,
    score_on: Subset = Subset.ALL,
) -> DataFrame:
    """Score precomputed out-of-fold predictions, producing the same output as ``cross_validate``."""
    totals = folds.count(), folds.count(Subset.MASKED)
    sizes = [
        (fold, *totals, folds.count_outside(fit_on, fold), folds.count(score_on, fold))
        for fold in range(folds.n_folds)
    ]
    result = create_local_df(predictions.sparkSession, sizes, _FOLD_SIZES_SCHEMA)
    scored = predictions.filter(score_on.condition() & F.col("prediction").isNotNull())
    for name, scorer in scorers.items():
        result = result.join(
            scorer(scored).withColumnRenamed("score", name), "fold", "left"
        )
    return result


def search_penalties(
    folds: Folds, penalty_pcts: Sequence[int], score_on: Subset = Subset.MASKED
) -> DataFrame:
    """Compute the out-of-fold mean squared error of ridge regression for each training subset and penalty.

    All candidates share one pass to fit and one to score. Ties for ``is_best`` are broken in favour
    of fitting on all rows, then of the lower penalty.
    """
    candidates = [
        F.struct(
            F.avg(
                (F.col("label") - LeastSquares(pct / 100).prediction(folds, fit_on))
                ** 2
            ).alias("score"),
            F.lit(fit_on.value).alias("fit_on"),
            F.lit(pct).alias("penalty_pct"),
        )
        for fit_on in Subset
        for pct in penalty_pcts
    ]
    scores = folds.rows.filter(score_on.condition()).agg(
        F.array(*candidates).alias("candidates")
    )
    best = F.array_min(
        F.filter("candidates", lambda candidate: candidate["score"].isNotNull())
    )
    return scores.select(
        F.explode("candidates").alias("candidate"), best.alias("best")
    ).select(
        "candidate.fit_on",
        "candidate.penalty_pct",
        F.lit(folds.count(Subset.MASKED)).cast("long").alias("n_masked"),
        "candidate.score",
        F.col("candidate").eqNullSafe(F.col("best")).alias("is_best"),
    )
