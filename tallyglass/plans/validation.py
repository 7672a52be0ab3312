"""Cross-validation on the training set, whose mask column marks the subset of interest."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.jobs.forecast import forecast_likes, forecast_likes_from_posts
from tallyglass.operators.validation import scorers
from tallyglass.operators.validation.cross_validation import (
    cross_validate,
    search_penalties,
)
from tallyglass.operators.validation.folds import N_FOLDS, Folds, Subset, assign_folds
from tallyglass.operators.validation.learners import Learner, LeastSquares, SparkLearner
from tallyglass.plans.scenario import AA_WEEK, FORECAST_FROM
from tallyglass.session import run_concurrently
from tallyglass.sources.schemas import TRAINING_SET
from tallyglass.sources.store import Store
from tallyglass.sources.warehouse import Warehouse

N_FEATURES = 6
PENALTY_PCTS = (0, 1, 10, 100, 1000)

# Cost of overpredicting usage by one minute, relative to underpredicting it by one minute.
OVERESTIMATE_COST = 3


@scorers.mean_loss
def planning_loss(label: Column, prediction: Column) -> Column:
    return F.greatest(OVERESTIMATE_COST * (prediction - label), label - prediction)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to one of five shuffled, equal-sized folds."""
    return assign_folds(_examples(spark, data_dir)).select("id", "fold")


def stratified_kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each example to one of five shuffled folds, stratified by the mask."""
    return assign_folds(_examples(spark, data_dir), mask="mask").select(
        "id", "masked", "fold"
    )


def cv_score_subset(
    spark: SparkSession,
    data_dir: str,
    estimator: Learner | Estimator = LeastSquares(),
    scorer: scorers.Scorer = scorers.mean_squared_error,
    mask: Column | str = "mask",
    n_folds: int = N_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Fit on all training rows and score on the masked test rows."""
    folds = Folds.split(
        _examples(spark, data_dir), N_FEATURES, "id", mask, n_folds, seed
    )
    return cross_validate(folds, estimator, {"score": scorer}, score_on=Subset.MASKED)


def cv_fit_subset(
    spark: SparkSession,
    data_dir: str,
    estimator: Learner | Estimator = LeastSquares(),
    scorer: scorers.Scorer = scorers.mean_squared_error,
    mask: Column | str = "mask",
    n_folds: int = N_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Fit on the masked training rows and score on all test rows."""
    folds = Folds.split(
        _examples(spark, data_dir), N_FEATURES, "id", mask, n_folds, seed
    )
    return cross_validate(folds, estimator, {"score": scorer}, fit_on=Subset.MASKED)


def cv_unmasked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate least squares regression on all rows and report MSE and MAE."""
    folds = Folds.split(_examples(spark, data_dir), N_FEATURES)
    metrics = {"mse": scorers.mean_squared_error, "mae": scorers.mean_absolute_error}
    return cross_validate(folds, LeastSquares(), metrics).drop("n_masked", "n_fit")


def cv_out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each example's out-of-fold predictions from models fitted on all rows and on the masked subset."""
    folds = Folds.split(_examples(spark, data_dir), N_FEATURES, mask="mask")
    predictions = [
        LeastSquares().prediction(folds, subset).alias(f"prediction_{subset}")
        for subset in Subset
    ]
    return folds.rows.select("id", "label", "masked", "fold", *predictions)


def cv_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the training subset and regularization strength for the best score on the masked rows."""
    folds = Folds.split(_examples(spark, data_dir), N_FEATURES, mask="mask")
    return search_penalties(folds, PENALTY_PCTS)


def cv_classifier_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a logistic regression for retention, fitting on all rows and scoring on the masked rows."""
    retained = F.when(F.col("retained").isin(0, 1), F.col("retained").cast("double"))
    examples = _examples(spark, data_dir).withColumn("label", retained)
    folds = Folds.split(examples, N_FEATURES, mask="mask")
    learner = SparkLearner(LogisticRegression(family="binomial"), probability=True)
    metrics = {"auc": scorers.roc_area, "log_loss": scorers.log_loss}
    return cross_validate(folds, learner, metrics, score_on=Subset.MASKED).drop(
        "n_rows", "n_fit"
    )


def cv_custom_estimator(
    spark: SparkSession,
    data_dir: str,
    estimator: Learner | Estimator | None = None,
    scorer: scorers.Scorer = planning_loss,
) -> DataFrame:
    """Run both masking modes on the same folds with any estimator and scorer. Defaults to gradient-boosted trees."""
    estimator = estimator or GBTRegressor(seed=0)
    folds = Folds.split(_examples(spark, data_dir), N_FEATURES, mask="mask")

    def evaluate_mode(fit_on: Subset, score_on: Subset) -> DataFrame:
        scores = cross_validate(folds, estimator, {"score": scorer}, fit_on, score_on)
        mode_cols = [
            F.lit(fit_on.value).alias("fit_on"),
            F.lit(score_on.value).alias("score_on"),
        ]
        return scores.select(*mode_cols, "*")

    actions = [
        partial(evaluate_mode, Subset.ALL, Subset.MASKED),
        partial(evaluate_mode, Subset.MASKED, Subset.ALL),
    ]
    return reduce(DataFrame.unionByName, run_concurrently(spark, *actions))


def cv_likes_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold forecasts of each user's likes in the test week, based on the previous week."""
    return forecast_likes(Warehouse(spark, data_dir), Store.scratch(spark), AA_WEEK)


def cv_sparse_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-fold forecasts of each user's future likes from their viewed posts, in both masking modes."""
    return forecast_likes_from_posts(
        Warehouse(spark, data_dir), Store.scratch(spark), FORECAST_FROM
    )


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table(TRAINING_SET)
