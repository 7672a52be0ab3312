"""Cross-validation with full and masked training sets, for any dataset, estimator and scorer."""

from __future__ import annotations

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.validation.cross_validation import score_folds
from tallyglass.operators.validation.folds import N_FOLDS, Folds, Subset
from tallyglass.operators.validation.learners import Learner, as_learner
from tallyglass.operators.validation.scorers import Scorer, mean_squared_error
from tallyglass.sources.store import Store


def cross_validate_full_and_masked(
    examples: DataFrame,
    store: Store,
    n_features: int,
    estimator: Learner | Estimator,
    scorer: Scorer = mean_squared_error,
    id_column: str = "id",
    mask: Column | str = "mask",
    n_folds: int = N_FOLDS,
    seed: int = 0,
) -> DataFrame:
    """Write out-of-fold predictions from models trained on all rows and on masked rows, using the same folds.

    ``features`` may be arrays or vectors, dense or sparse. Two scores per fold are also written:
    the full model's score on the masked rows, and the masked model's score on all rows.
    """
    folds = Folds.split(examples, n_features, id_column, mask, n_folds, seed)
    learner = as_learner(estimator)
    combined = folds.rows.drop("features")
    for fit_on in Subset:
        predictions = learner.predict_out_of_fold(folds, fit_on)
        combined = combined.join(
            predictions.select(
                id_column, F.col("prediction").alias(f"prediction_{fit_on}")
            ),
            id_column,
        )
    stored = store.replace("cv_predictions", combined)
    for fit_on, score_on in ((Subset.ALL, Subset.MASKED), (Subset.MASKED, Subset.ALL)):
        model_predictions = stored.withColumn(
            "prediction", F.col(f"prediction_{fit_on}")
        )
        store.replace(
            f"cv_scores_fit_on_{fit_on}",
            score_folds(folds, model_predictions, {"score": scorer}, fit_on, score_on),
        )
    return stored
