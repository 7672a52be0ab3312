import sys
from importlib.machinery import PathFinder

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import functions as F

from tallyglass.arrays import from_list_array
from tallyglass.tasks import (
    SLICE_BYTES,
    map_partitions,
    sum_arrays,
    with_computed_columns,
)


def test_large_batches_are_processed_in_bounded_slices_and_preserve_order(spark):
    def compute_sizes(texts):
        sizes = pc.binary_length(texts)
        return sizes, [pc.sum(sizes[1:], min_count=0).as_py()] * len(texts)

    size = (
        F.when(F.col("id") == 5, 2 * SLICE_BYTES)
        .otherwise(F.col("id") * 20_000)
        .cast("int")
    )
    docs_df = spark.range(40, numPartitions=1).select(
        size.alias("expected"), F.repeat(F.lit("x"), size).alias("text")
    )
    rows = (
        with_computed_columns(
            docs_df, F.col("text"), compute_sizes, "size long, others long"
        )
        .drop("text")
        .collect()
    )
    assert len(rows) == 40
    assert all(row.size == row.expected and row.others <= SLICE_BYTES for row in rows)


def test_workers_can_import_package_from_zip_distributed_by_spark(spark):
    def find_package_path(batches):
        archives = [entry for entry in sys.path if entry.endswith(".zip")]
        yield [[PathFinder.find_spec("tallyglass", archives).origin]]

    assert (
        ".zip/tallyglass/"
        in map_partitions(
            spark.range(1, numPartitions=1), find_package_path, "path string"
        )
        .first()
        .path
    )


def test_arrays_are_summed_across_partitions(spark):
    def compute_gram_matrix(batch):
        matrix = from_list_array(batch["values"])[0].reshape(-1, 3)
        return matrix.T @ matrix

    df = spark.range(4, numPartitions=7).selectExpr("array(id * 1d, 1d, 0d) AS values")
    np.testing.assert_array_equal(
        sum_arrays(df, "values", compute_gram_matrix, (3, 3)),
        [[14, 6, 0], [6, 4, 0], [0, 0, 0]],
    )
    assert not sum_arrays(df.limit(0), "values", compute_gram_matrix, (3, 3)).any()
