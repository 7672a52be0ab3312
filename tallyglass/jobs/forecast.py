"""Train and cross-validate models that forecast each user's likes from raw event history."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.jobs.validation import cross_validate_full_and_masked
from tallyglass.operators.validation.cross_validation import score_folds
from tallyglass.operators.validation.features import indicator_vector
from tallyglass.operators.validation.folds import N_FOLDS, Folds, Subset
from tallyglass.operators.validation.learners import Learner, LeastSquares, Ridge
from tallyglass.operators.validation.scorers import Scorer, mean_squared_error
from tallyglass.periods import WEEK, Period, start_of_day
from tallyglass.session import materialize
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

_FEATURES = ("likes", "views", "messages")


def forecast_likes(
    warehouse: Warehouse,
    store: Store,
    period: Period,
    n_folds: int = N_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Generate out-of-fold predictions of ``ln(1 + next_likes)`` for each feed user active in ``period``.

    Features are the user's log-transformed event counts in that period. Folds are stratified by messenger
    usage. Writes each fold's mean squared error on messenger users.
    """
    in_feature_window = period.contains("event_time")
    activity = warehouse.feed_activity(
        Period(period.start, period.end + WEEK)
    ).unionByName(warehouse.message_activity(period), allowMissingColumns=True)
    users = activity.groupBy("user_id").agg(
        *[
            _conditional_sum(column, in_feature_window).alias(column)
            for column in (*_FEATURES, "feed_rows")
        ],
        _conditional_sum("likes", ~in_feature_window).alias("next_likes"),
    )
    examples = materialize(users.filter("feed_rows > 0")).withColumns(
        {"features": F.array(*map(F.log1p, _FEATURES)), "label": F.log1p("next_likes")}
    )
    folds = Folds.split(
        examples, len(_FEATURES), "user_id", F.col("messages") > 0, n_folds, seed
    )
    predictions = LeastSquares().predict_out_of_fold(folds, Subset.ALL)
    fold_errors = score_folds(
        folds, predictions, {"mse": mean_squared_error}, score_on=Subset.MASKED
    )
    store.replace("likes_forecast_errors", fold_errors)
    return predictions.select(
        "user_id", *_FEATURES, "next_likes", "masked", "fold", "prediction"
    )


def forecast_likes_from_posts(
    warehouse: Warehouse,
    store: Store,
    forecast_from: date,
    n_features: int = 1024,
    estimator: Learner | Estimator = Ridge(penalty=100),
    scorer: Scorer = mean_squared_error,
    n_folds: int = N_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Predict each feed user's ``ln(1 + likes)`` from ``forecast_from`` onward, using posts viewed before that date.

    Posts are hashed into binary features by ``post_id`` modulo ``n_features``. The mask selects users who sent
    a message before that date, and both masked modes are cross-validated.
    """
    history = Period.until(start_of_day(forecast_from))
    in_feature_window = history.contains("event_time")
    feature_index = F.when(
        in_feature_window & (F.col("views") > 0),
        F.pmod("post_id", n_features).cast("int"),
    )
    activity = warehouse.needing("post_id").feed_activity()
    users = (
        activity.unionByName(
            warehouse.message_activity(history), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            F.collect_set(feature_index).alias("viewed"),
            F.log1p(_conditional_sum("likes", ~in_feature_window)).alias("label"),
            *[
                _conditional_sum(column, in_feature_window).alias(column)
                for column in ("feed_rows", "messages")
            ],
        )
    )
    examples = users.filter("feed_rows > 0").select(
        "user_id",
        (F.col("messages") > 0).alias("masked"),
        F.size("viewed").alias("n_nonzero"),
        "label",
        indicator_vector(F.col("viewed"), n_features).alias("features"),
    )
    return cross_validate_full_and_masked(
        materialize(examples),
        store,
        n_features,
        estimator,
        scorer,
        "user_id",
        "masked",
        n_folds,
        seed,
    )


def _conditional_sum(column: str, condition: Column) -> Column:
    return F.sum(F.when(condition, F.col(column)).otherwise(0))
