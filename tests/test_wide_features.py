import math

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglass.jobs.forecast import forecast_likes_from_posts
from tallyglass.operators.validation import moments
from tallyglass.operators.validation.features import indicator_vector
from tallyglass.operators.validation.folds import Folds, Subset
from tallyglass.operators.validation.learners import LeastSquares, Ridge, as_learner
from tallyglass.plans.scenario import FORECAST_FROM
from tallyglass.plans.validation_sql import VIEWED_POST_EXAMPLES
from tallyglass.session import create_local_df
from tallyglass.sources.warehouse import Warehouse
from tests.comparing import assert_tables_equal, run_sql
from tests.stopping import read_stored_rows


def predict_ridge_out_of_fold(features, labels, folds, subset_mask, penalty):
    """Compute out-of-fold ridge predictions using the dual form, independently of the library's solver."""
    predictions = np.full(len(labels), np.nan)
    for fold in set(folds):
        if (train_mask := subset_mask & (folds != fold)).any():
            centred = features - features[train_mask].mean(axis=0)
            label_mean = labels[train_mask].mean()
            kernel = centred @ centred[train_mask].T
            dual_coef = np.linalg.solve(
                kernel[train_mask] + penalty * np.eye(train_mask.sum()),
                labels[train_mask] - label_mean,
            )
            predictions[folds == fold] = kernel[folds == fold] @ dual_coef + label_mean
    return predictions


def multi_hot_encode(index_lists, width):
    return np.array(
        [np.isin(np.arange(width), indices or []) for indices in index_lists], float
    ).reshape(-1, width)


@pytest.mark.parametrize(
    ("tables", "width"),
    [("sample_dir", 1024), ("awkward_dir", 16), ("empty_dir", 1024)],
)
def test_hashed_post_forecasts_match_numpy_for_both_training_subsets(
    request, spark, store, tables, width
):
    data_dir = request.getfixturevalue(tables)
    result = forecast_likes_from_posts(
        Warehouse(spark, data_dir), store, FORECAST_FROM, width
    ).toArrow()
    examples = run_sql(VIEWED_POST_EXAMPLES, data_dir).sort_by("user_id")
    assert_tables_equal(
        *(table.select(["user_id", "masked", "label"]) for table in (result, examples))
    )

    users = result.sort_by("user_id").to_pandas()
    features = multi_hot_encode(
        [
            [post % width for post in posts or []]
            for posts in examples["posts"].to_pylist()
        ],
        width,
    )
    assert list(users.n_nonzero) == list(features.sum(axis=1))
    all_rows_mask = users.masked | True
    for fit_on, train_mask, score_mask in (
        ("all", all_rows_mask, users.masked),
        ("masked", users.masked, all_rows_mask),
    ):
        expected = predict_ridge_out_of_fold(
            features, users.label.values, users.fold.values, train_mask.values, 100
        )
        np.testing.assert_allclose(users[f"prediction_{fit_on}"], expected, atol=1e-9)
        expected_mse = (
            ((users.label - expected) ** 2)[score_mask]
            .groupby(users.fold)
            .mean()
            .to_dict()
        )
        scores = {
            row["fold"]: row["score"]
            for row in read_stored_rows(store, f"cv_scores_fit_on_{fit_on}")
        }
        assert scores == pytest.approx(dict.fromkeys(range(5)) | expected_mse)


def test_tree_aggregated_gram_matrices_are_numerically_stable_with_large_mean(
    spark, monkeypatch
):
    monkeypatch.setattr(moments, "_VALUES_PER_PART", 3 * 30)
    monkeypatch.setattr(moments, "_FAN_IN", 3)
    matrix = np.random.default_rng(0).normal(1e7, 1, (40, 31))
    rows = [(row_id, row[:-1], row[-1]) for row_id, row in enumerate(matrix.tolist())]
    folds = Folds.split(
        create_local_df(spark, rows, "id long, features array<double>, label double"),
        30,
        n_folds=2,
    )
    merged = moments.Moments.merge(*folds.moments)
    np.testing.assert_allclose(merged.scatter / 39, np.cov(matrix.T), atol=1e-7)


def test_iterative_ridge_matches_numpy_when_gram_matrix_is_too_large(spark):
    width = 50_000
    indices = F.array_distinct(
        F.array(F.col("id") % 3, F.col("id") % 4 * 16_000).cast("array<int>")
    )
    examples = spark.range(60).select(
        "id", indices.alias("indices"), F.sin("id").alias("label")
    )
    examples = examples.withColumn(
        "features", indicator_vector(F.col("indices"), width)
    )
    folds = Folds.split(examples, width, mask=F.col("id") < 40, n_folds=3)
    assert not folds.has_room_for_moments

    result = (
        Ridge(2)
        .predict_out_of_fold(folds, Subset.MASKED)
        .drop("features")
        .toArrow()
        .to_pandas()
    )
    features = multi_hot_encode(map(list, result["indices"]), width)
    expected = predict_ridge_out_of_fold(
        features, result.label.values, result.fold.values, result.masked.values, 2
    )
    np.testing.assert_allclose(result.prediction, expected, atol=1e-8)


def test_estimators_accept_mixed_sparse_and_dense_vectors(spark):
    points = np.random.default_rng(1).normal(size=(30, 3)).tolist()
    vectors = [
        Vectors.dense(x, 0, y) if x > y else Vectors.sparse(3, [0, 2], [x, y])
        for x, y, _ in points
    ]
    invalid_vectors = [
        None,
        Vectors.dense(1, 2),
        Vectors.sparse(4, [0], [1]),
        Vectors.sparse(3, [1], [math.nan]),
    ]
    rows = [
        (n, vector, points[n % 30][2])
        for n, vector in enumerate(vectors + invalid_vectors)
    ]
    schema = (
        StructType()
        .add("id", "long")
        .add("features", VectorUDT())
        .add("label", "double")
    )
    folds = Folds.split(spark.createDataFrame(rows, schema), 3, n_folds=2)
    assert folds.n_unusable == 4
    learners = map(
        as_learner, (LeastSquares(), LinearRegression(solver="normal", tol=1e-12))
    )
    least_squares_df, spark_ml_df = (
        learner.predict_out_of_fold(folds, Subset.ALL).select("id", "prediction")
        for learner in learners
    )
    assert dict(least_squares_df.collect()) == pytest.approx(
        dict(spark_ml_df.collect()), abs=1e-6
    )
