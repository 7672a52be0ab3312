import logging

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallyglass.jobs.forecast import forecast_likes
from tallyglass.operators.validation import scorers
from tallyglass.operators.validation.cross_validation import cross_validate
from tallyglass.operators.validation.folds import Folds, Subset, assign_folds
from tallyglass.operators.validation.learners import LeastSquares
from tallyglass.plans import validation as queries, validation_sql
from tallyglass.plans.experiments import plain_log_job
from tallyglass.plans.scenario import AA_WEEK
from tallyglass.session import create_local_df
from tallyglass.sources.schemas import TRAINING_SET
from tallyglass.sources.warehouse import Warehouse
from tests.comparing import assert_tables_equal, rows_of, run_sql
from tests.stopping import read_stored_rows


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def to_sorted_pandas(df, sort_col: str) -> pd.DataFrame:
    return df.orderBy(sort_col).toArrow().to_pandas()


def get_usable_examples(spark, data_dir, label="label", mask="mask") -> pd.DataFrame:
    """Return the examples that pass validation in plain Python, with their fold assignments."""
    training_df = Warehouse(spark, data_dir).table(TRAINING_SET)
    usable_ids = [
        row.id
        for row in training_df.collect()
        if len(row.features or []) == 6
        and np.isfinite(np.array([*row.features, row[label]], float)).all()
        and (label == "label" or row[label] in (0, 1))
    ]
    usable_df = training_df.join(
        create_local_df(spark, zip(usable_ids), "id bigint"), "id"
    ).withColumn("label", F.col(label))
    return to_sorted_pandas(assign_folds(usable_df, mask=mask), "id")


def ridge(x, y, penalty):
    regularizer = np.sqrt(penalty * len(y)) * np.eye(x.shape[1])[1:]
    return np.linalg.lstsq(
        np.vstack([x, regularizer]), np.append(y, np.zeros(len(regularizer)))
    )[0]


def logistic(x, y, _):
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    return weights


def predict_out_of_fold(
    examples, only_masked=False, penalty=0.0, fit=ridge
) -> np.ndarray:
    features = np.stack(examples.features)
    predictions = np.zeros(len(examples))
    for fold in range(5):
        train_mask = (examples.fold != fold) & (examples.masked | (not only_masked))
        standardized = (features - features[train_mask].mean(axis=0)) / features[
            train_mask
        ].std(axis=0)
        x = np.column_stack([np.ones(len(features)), standardized])
        weights = fit(x[train_mask], examples.label[train_mask].to_numpy(), penalty)
        predictions[examples.fold == fold] = x[examples.fold == fold] @ weights
    return predictions


@pytest.mark.parametrize(
    ("n_masked", "n_others", "n_folds"),
    [(5, 15, 5), (3, 3, 5), (1, 0, 2), (613, 1388, 7)],
)
def test_folds_are_balanced_and_stratified_by_mask(spark, n_masked, n_others, n_folds):
    df = spark.range(n_masked + n_others).withColumn(
        "mask", F.when(F.col("id") < n_masked, True)
    )
    folds = to_sorted_pandas(assign_folds(df, mask="mask", n_folds=n_folds), "id")
    assert list(folds.masked) == [True] * n_masked + [False] * n_others
    for subset in (folds, folds[folds.masked], folds[~folds.masked]):
        sizes = np.bincount(subset.fold, minlength=n_folds)
        assert len(sizes) == n_folds and np.ptp(sizes) <= 1


@pytest.mark.parametrize(
    "query", [queries.kfold_assign, queries.stratified_kfold_assign]
)
def test_folds_cover_all_rows_and_are_shuffled(spark, larger_dir, query):
    folds = to_sorted_pandas(query(spark, larger_dir), "id")
    assert list(zip(folds.id)) == rows_of(
        run_sql("SELECT id FROM training_set", larger_dir)
    )
    assert (np.diff(folds.fold) == 0).mean() == pytest.approx(
        0.2, abs=2 / np.sqrt(len(folds))
    )


def test_folds_depend_on_seed_not_row_order_or_partitioning(spark):
    df = spark.range(500)
    assert_tables_equal(
        assign_folds(df.orderBy(F.desc("id")).repartition(11)), assign_folds(df)
    )
    assert rows_of(assign_folds(df, seed=1)) != rows_of(assign_folds(df))


def test_linear_queries_match_per_fold_fits(spark, data_dir):
    examples = get_usable_examples(spark, data_dir)
    expected_all = predict_out_of_fold(examples)
    expected_masked = predict_out_of_fold(examples, only_masked=True)

    predictions = to_sorted_pandas(
        queries.cv_out_of_fold_predictions(spark, data_dir), "id"
    )
    assert predictions.iloc[:, :4].equals(examples[["id", "label", "masked", "fold"]])
    np.testing.assert_allclose(
        predictions.iloc[:, 4:],
        np.column_stack([expected_all, expected_masked]),
        atol=1e-6,
    )

    all_rows_mask = examples.masked | True
    for query, predicted, train_mask, score_mask in (
        (queries.cv_score_subset, expected_all, all_rows_mask, examples.masked),
        (queries.cv_fit_subset, expected_masked, examples.masked, all_rows_mask),
    ):
        for row in query(spark, data_dir).collect():
            in_fold = examples.fold == row.fold
            sizes = (
                len(examples),
                examples.masked.sum(),
                (train_mask & ~in_fold).sum(),
                (score_mask & in_fold).sum(),
            )
            mse = ((examples.label - predicted)[score_mask & in_fold] ** 2).mean()
            assert row[1:] == pytest.approx((*sizes, mse))


def test_unmasked_cross_validation_reports_mae_and_mse(spark, data_dir):
    examples = get_usable_examples(spark, data_dir, mask=None)
    errors = (examples.label - predict_out_of_fold(examples)).abs()
    scores = to_sorted_pandas(queries.cv_unmasked(spark, data_dir), "fold")
    np.testing.assert_allclose(
        scores.mae, errors.groupby(examples.fold).mean(), rtol=1e-6
    )
    np.testing.assert_allclose(
        scores.mse, (errors**2).groupby(examples.fold).mean(), rtol=1e-6
    )


def test_penalty_search_matches_per_candidate_fits(spark, data_dir):
    examples = get_usable_examples(spark, data_dir)
    candidates = queries.cv_penalty_search(spark, data_dir).collect()
    for row in candidates:
        errors = examples.label - predict_out_of_fold(
            examples, row.fit_on == "masked", row.penalty_pct / 100
        )
        assert row.score == pytest.approx((errors[examples.masked] ** 2).mean())
    assert [row for row in candidates if row.is_best] == [
        min(candidates, key=lambda row: row.score)
    ]


def test_spark_estimators_work_after_export_job_and_observation(
    spark, awkward_dir, sample_dir
):
    plain_log_job(spark, awkward_dir).collect()
    spark.range(3).observe(Observation(), F.count("*")).collect()
    assert queries.cv_classifier_subset(spark, awkward_dir).count() == 5
    pipeline = Pipeline(stages=[LinearRegression(solver="normal")])
    assert_tables_equal(
        *(
            queries.cv_fit_subset(spark, sample_dir, estimator, n_folds=2)
            for estimator in (pipeline, LeastSquares())
        )
    )


def test_classifier_scores_match_newtons_method_and_pairwise_auc(spark, data_dir):
    examples = get_usable_examples(spark, data_dir, label="retained")
    examples["margin"] = predict_out_of_fold(examples, fit=logistic)
    for row in queries.cv_classifier_subset(spark, data_dir).collect():
        scored = examples[examples.masked & (examples.fold == row.fold)]
        margin_diffs = np.subtract.outer(
            *(scored.margin[scored.label == label].to_numpy() for label in (1, 0))
        )
        loss = np.logaddexp(0, scored.margin * (1 - 2 * scored.label)).mean()
        assert row.n_scored == len(scored)
        assert (row.auc, row.log_loss) == pytest.approx(
            ((margin_diffs > 0).mean(), loss), abs=1e-3
        )


def test_supports_spark_estimators_and_evaluators(spark, sample_dir):
    evaluator = scorers.from_evaluator(RegressionEvaluator(metricName="mse"))
    estimator = LinearRegression(solver="normal")
    spark_ml_scores = queries.cv_fit_subset(
        spark, sample_dir, estimator, evaluator, n_folds=3
    )
    assert_tables_equal(
        spark_ml_scores, queries.cv_fit_subset(spark, sample_dir, n_folds=3)
    )


def test_boosted_trees_beat_constant_baseline_on_held_out_rows(spark, larger_dir):
    labels = get_usable_examples(spark, larger_dir).label
    baseline_loss = np.maximum(
        3 * (labels.mean() - labels), labels - labels.mean()
    ).mean()
    scores = queries.cv_custom_estimator(spark, larger_dir).collect()
    assert {(row.fit_on, row.score_on) for row in scores} == {
        ("all", "masked"),
        ("masked", "all"),
    }
    assert len(scores) == 10 and all(0 < row.score < baseline_loss for row in scores)


def test_least_squares_handles_collinear_and_constant_features(spark):
    features = "array(id * 1d, id * 2d, 0.1d, 0d) AS features"
    examples = spark.range(50).selectExpr("id", features, "7d - id AS label")
    scores = cross_validate(
        Folds.split(examples, 4), LeastSquares(), {"mse": scorers.mean_squared_error}
    )
    assert [row.mse for row in scores.collect()] == pytest.approx([0] * 5, abs=1e-18)


@pytest.mark.parametrize("make_estimator", [LeastSquares, LinearRegression])
def test_fold_without_training_rows_has_null_score(spark, make_estimator):
    examples = spark.range(20).selectExpr(
        "id", "array(id * 1d) AS features", "id * 1d AS label"
    )
    folds = Folds.split(examples, 1, mask=F.col("id") == 3)
    scores = cross_validate(
        folds, make_estimator(), {"mse": scorers.mean_squared_error}, Subset.MASKED
    )
    assert (
        sorted((row.n_fit, row.mse is None) for row in scores.collect())
        == [(0, True)] + [(1, False)] * 4
    )


def test_overflowing_fit_has_null_score(spark, caplog):
    examples = spark.range(20).selectExpr(
        "id", "array(if(id = 3, 1e200, id)) AS features", "1d AS label"
    )
    scores = cross_validate(
        Folds.split(examples, 1), LeastSquares(), {"mae": scorers.mean_absolute_error}
    )
    assert (
        [row.mae for row in scores.collect()].count(None)
        == caplog.text.count("values overflow")
        == 4
    )


def test_unusable_rows_are_reported(awkward, caplog):
    with caplog.at_level(logging.WARNING):
        assert Folds.split(awkward.table(TRAINING_SET), 6).n_unusable == 10
    assert "10 of 400 examples are unusable" in caplog.text


def test_validation_queries_handle_empty_input(spark, empty_dir):
    for query in (
        queries.cv_score_subset,
        queries.cv_unmasked,
        queries.cv_classifier_subset,
    ):
        assert {
            row.fold: row[-1] for row in query(spark, empty_dir).collect()
        } == dict.fromkeys(range(5))
    candidates = queries.cv_penalty_search(spark, empty_dir).collect()
    assert [(row.score, row.is_best) for row in candidates] == [(None, False)] * 10
    assert queries.cv_likes_forecast(spark, empty_dir).count() == 0


def test_likes_forecast_end_to_end(spark, data_dir, store):
    result = forecast_likes(Warehouse(spark, data_dir), store, AA_WEEK)
    assert_tables_equal(
        result.drop("fold", "prediction"),
        run_sql(validation_sql.FORECAST_EXAMPLES, data_dir),
    )

    users = to_sorted_pandas(result, "user_id")
    users["features"] = list(np.log1p(users[["likes", "views", "messages"]].to_numpy()))
    users["label"] = np.log1p(users.next_likes)
    np.testing.assert_allclose(users.prediction, predict_out_of_fold(users), atol=1e-9)
    expected_mse = (
        ((users.label - users.prediction) ** 2)[users.masked].groupby(users.fold).mean()
    )
    stored_mse = {
        row["fold"]: row["mse"]
        for row in read_stored_rows(store, "likes_forecast_errors")
    }
    assert stored_mse == pytest.approx(expected_mse.to_dict())
