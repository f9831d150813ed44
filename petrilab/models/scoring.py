"""Batch inference with a pretrained model over a DataFrame of vectors."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchModel = Callable[[np.ndarray], dict[str, np.ndarray]]


def score_batches(
    df: DataFrame,
    vector_col: str,
    dimensions: int,
    load_model: Callable[[], BatchModel],
    result_schema: str,
) -> DataFrame:
    """Replace ``vector_col`` with the model's output columns.

    ``load_model`` runs once per task. The model it returns, from any framework, takes a matrix of
    doubles with one vector per row and returns an array for each column of ``result_schema``.
    Rows without exactly ``dimensions`` finite elements are not scored and get null outputs.
    """
    result_struct = StructType.fromDDL(result_schema)
    arrow_schema = to_arrow_schema(result_struct)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model()
        for batch in batches:
            valid_indices, matrix = _extract_finite_vectors(
                batch[vector_col], dimensions
            )
            outputs = (
                model(matrix)
                if len(matrix)
                else {name: [] for name in arrow_schema.names}
            )
            output_indices = pc.index_in(np.arange(len(batch)), pa.array(valid_indices))
            for field in arrow_schema:
                values = pa.array(outputs[field.name]).cast(field.type)
                batch = batch.append_column(field, values.take(output_indices))
            yield batch.drop_columns(vector_col)

    input_df = df.withColumn(vector_col, col(vector_col).cast("array<double>"))
    return input_df.mapInArrow(
        score_partition, StructType([*df.drop(vector_col).schema, *result_struct])
    )


@dataclass(frozen=True)
class DenseNetwork:
    """A fully connected classifier with ReLU hidden activations and a softmax output.

    Layer ``i`` computes ``inputs @ weights[i] + biases[i]``, matching the layout that common
    frameworks export.
    """

    weights: Sequence[np.ndarray]
    biases: Sequence[np.ndarray]

    RESULT_SCHEMA = "predicted_class int, probability double"

    def __call__(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        for weights, bias in zip(self.weights, self.biases):
            logits = inputs @ weights + bias
            inputs = np.maximum(logits, 0)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return {
            "predicted_class": logits.argmax(axis=1),
            "probability": 1 / exp_logits.sum(axis=1),
        }

    def to_bytes(self) -> bytes:
        """Serialize the weights, followed by the biases, as a NumPy ``.npz`` archive."""
        buffer = io.BytesIO()
        np.savez(buffer, *self.weights, *self.biases)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> DenseNetwork:
        with np.load(io.BytesIO(data)) as archive:
            arrays = list(archive.values())
        n_layers = len(arrays) // 2
        return cls(arrays[:n_layers], arrays[n_layers:])


def _extract_finite_vectors(
    vectors: pa.Array, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the finite vectors of length ``dimensions``, and their matrix."""
    indices = np.flatnonzero(
        pc.list_value_length(vectors).fill_null(0).to_numpy() == dimensions
    )
    elements = pc.list_flatten(vectors.take(indices)).to_numpy(zero_copy_only=False)
    matrix = elements.reshape(len(indices), dimensions)
    is_finite = np.isfinite(matrix).all(axis=1)
    return indices[is_finite], matrix[is_finite]
