"""Helpers for feature matrices of any width, stored as arrays or as dense or sparse Spark ML vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglass.arrays import from_list_array, parent_indices
from tallyglass.tasks import ship_library


def has_vectors(examples: DataFrame) -> bool:
    return isinstance(examples.schema["features"].dataType, VectorUDT)


def indicator_vector(indices: Column, width: int) -> Column:
    """Build a sparse vector with ones at the distinct ``indices``. The JSON round trip avoids a Python UDF."""
    ones = F.array_repeat(F.lit(1.0), F.size(indices))
    fields = {
        "type": F.lit(0),
        "size": F.lit(width),
        "indices": F.sort_array(indices),
        "values": ones,
    }
    vector_json = F.to_json(
        F.struct(
            F.struct(*[field.alias(name) for name, field in fields.items()]).alias(
                "vector"
            )
        )
    )
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def feature_parts(examples: DataFrame) -> tuple[Column, Column, Column]:
    """Extract ``width``, ``indices`` and ``values`` from the ``features`` column. Dense rows have null indices."""
    if has_vectors(examples):
        vector = F.unwrap_udt("features")
        width = vector["size"]
        indices = vector["indices"]
        values = vector["values"]
    else:
        width = F.lit(None)
        indices = F.lit(None).cast("array<int>")
        values = F.col("features").cast("array<double>")
    return (
        F.coalesce(width, F.array_size(values)).alias("width"),
        indices.alias("indices"),
        values.alias("values"),
    )


def linear_prediction(
    examples: DataFrame, models: np.ndarray, model_index: Column
) -> Column:
    """Predict with the row of ``models`` at ``model_index``, which holds the weights followed by the intercept."""
    ship_library(examples.sparkSession)

    def predict(
        model_indices: pa.Array, indices: pa.Array, values: pa.Array
    ) -> pa.Array:
        entries = SparseEntries.of(indices, values)
        model_rows = model_indices.to_numpy()
        products = entries.values * models[model_rows[entries.rows], entries.columns]
        return pa.array(
            np.bincount(entries.rows, products, entries.n_rows) + models[model_rows, -1]
        )

    return F.arrow_udf(predict, "double")(model_index, *feature_parts(examples)[1:])


@dataclass(frozen=True)
class SparseEntries:
    """A task-local batch of feature rows in coordinate (COO) format."""

    n_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, indices: pa.Array, values: pa.Array) -> SparseEntries:
        flat_values, offsets = from_list_array(values)
        rows = parent_indices(offsets)
        columns = np.arange(len(flat_values)) - offsets[rows]
        columns[indices.is_valid().to_numpy(zero_copy_only=False)[rows]] = (
            from_list_array(indices)[0]
        )
        return cls(len(values), rows, columns, flat_values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        return np.bincount(self.columns, self.values * row_weights[self.rows], width)

    def dense(self, width: int) -> np.ndarray:
        matrix = np.zeros((self.n_rows, width))
        matrix[self.rows, self.columns] = self.values
        return matrix
