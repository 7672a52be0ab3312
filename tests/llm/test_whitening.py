import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyglass.llm import queries, queries_sql
from tallyglass.llm.whitening import FixedPoint, Whitening, identity_error
from tallyglass.session import create_local_df
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpus import with_conflicting_columns


def make_embeddings_df(spark, vectors):
    return create_local_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    )


def exact_covariance(points):
    means = [Fraction(sum(column), len(points)) for column in zip(*points)]
    centred = np.array(points, object) - means
    return (centred.T @ centred / len(points)).astype(float)


def exact_deviations(points):
    totals = [sum(column) for column in zip(*points)]
    return [
        sum((len(points) * x - total) ** 2 for x, total in zip(point, totals))
        for point in points
    ]


def test_query_matches_numpy_svd_and_reference_sql(spark, sample_dir):
    result = queries.whitened_embeddings(spark, sample_dir)
    assert_tables_equal(
        result.select("vec_id", "n", "deviation").distinct(),
        run_sql(queries_sql.GRID_DEVIATIONS, sample_dir),
    )

    vectors = run_sql("SELECT embedding FROM embeddings ORDER BY vec_id", sample_dir)[
        0
    ].to_pylist()
    centred = np.floor(1024 * np.array(vectors))
    centred -= centred.mean(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(centred, full_matrices=False)
    actual = result.orderBy("vec_id", "component").toArrow()
    whitened = actual["whitened"].to_numpy().reshape(-1, 8)
    expected = left_vectors[:, :8] * math.sqrt(len(centred))
    np.testing.assert_allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-9
    )
    np.testing.assert_allclose(
        actual["explained"][:8], singular_values[:8] ** 2 / (singular_values**2).sum()
    )
    assert max(actual["identity_error"].to_pylist()) < 1e-12


@pytest.mark.parametrize(("spread", "offset"), [(3, 0), (3, 2**52), (2**40, -(2**45))])
def test_covariance_and_deviations_are_exact_at_large_offsets_and_beyond_int64(
    spark, spread, offset
):
    points = (
        np.random.default_rng(0).integers(-spread, spread, (40, 5)) + offset
    ).tolist()
    df = make_embeddings_df(spark, np.array(points, float).tolist())
    model = Whitening.fit(df.repartition(7), FixedPoint(scale=1, zero_point=100_000))
    covariance = exact_covariance(points)
    np.testing.assert_allclose(
        model.axes * model.variances @ model.axes.T,
        covariance,
        atol=covariance.max() * 1e-14,
    )
    whitened = model.transform(df)
    assert [
        row.deviation for row in whitened.orderBy("vec_id").collect()
    ] == exact_deviations(points)
    assert identity_error(whitened, 5) < 1e-12

    refitted = Whitening.fit(df.orderBy(F.desc("vec_id")).coalesce(1), model.grid)
    assert (refitted.axes == model.axes).all() and (
        refitted.variances == model.variances
    ).all()


def test_identity_error_is_computed_from_input_rows(spark):
    df = create_local_df(
        spark, [([5.0, 1.0],), ([1.0, -1.0],), (None,)], "whitened array<double>"
    )
    assert identity_error(df, 2) == 3


def test_pads_short_vectors_and_returns_null_for_invalid_vectors(spark):
    valid_vectors = [[1.0, 2.0, 0.0], [1.0, 2.0, 0.0], [0.0, 0.0, 0.0], [-3.0], []]
    invalid_vectors = [
        None,
        [None, 1.0, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0, 1.0],
    ]
    df = with_conflicting_columns(
        make_embeddings_df(spark, valid_vectors + invalid_vectors),
        "whitened",
        "deviation",
        "cell",
    )
    df = df.withColumn("order", F.col("vec_id")).withColumn(
        "vec_id", F.lit(None).cast("long")
    )
    model = Whitening.fit(df, FixedPoint(scale=1))
    assert (model.n, model.rank) == (5, 2)

    result = model.transform(df, 8).orderBy("order").collect()
    padded = [[int(x) for x in (*vector, 0, 0, 0)][:3] for vector in valid_vectors]
    assert [row.deviation for row in result] == exact_deviations(padded) + [None] * 4
    assert [row.whitened and len(row.whitened) for row in result] == [2] * 5 + [
        None
    ] * 4
    assert result[0].whitened == result[1].whitened and result[0].cell == "extra"


def test_whitening_handles_equal_variances(spark):
    df = make_embeddings_df(spark, np.vstack([np.eye(3), -np.eye(3)]).tolist())
    model = Whitening.fit(df)
    assert model.explained.tolist() == pytest.approx([1 / 3] * 3)
    assert identity_error(model.transform(df), 3) < 1e-12


@pytest.mark.parametrize(
    ("vectors", "n_rows"), [([], 0), ([None], 0), ([[0.5, 2.0]] * 3, 6)]
)
def test_zero_variance_input_has_no_whitened_values(spark, tmp_path, vectors, n_rows):
    make_embeddings_df(spark, vectors).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    result = queries.whitened_embeddings(spark, str(tmp_path)).collect()
    assert [(row.deviation, row.whitened, row.explained) for row in result] == [
        (0, None, 0)
    ] * n_rows


def test_encode_raises_on_integer_overflow():
    with pytest.raises(ValueError, match="too large"):
        FixedPoint().encode(np.array([[1e300]]))
