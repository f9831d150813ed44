"""Lossless TF-IDF vector encoding that is cheap to shuffle, at two or three bytes per term.

Term IDs are assigned by descending document frequency. A ``vector`` holds its ``norm`` and its
``counts``: each term's delta-encoded ID and ``tf``, stored as varints with seven bits per byte.
Weights are recomputed on demand, since a term's ID determines its IDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from petrilab.operators.ordering import add_row_numbers
from petrilab.operators.tiles import sparse_cosines
from petrilab.workspace import materialize

# The high bit marks the first byte of a varint.
_FIRST_BYTE = 128


def build_vocabulary(weights: DataFrame) -> DataFrame:
    """Return each ``word`` in TF-IDF ``weights`` with ``df``, ``idf`` and term ID (``number``)."""
    words = weights.groupBy("word", "df").agg(
        F.max(col("weight") / col("tf")).alias("idf")
    )
    return materialize(add_row_numbers(words, [desc("df"), "word"], "number"))


def pack_term_counts(numbers: Column, tfs: Column) -> Column:
    """Encode a document's arrays of term IDs (``numbers``) and ``tfs`` as binary ``counts``."""
    return arrow_udf(_pack_counts, "binary")(numbers, tfs)


@dataclass(frozen=True)
class IdfLookup:
    """Range lookup from term ID to IDF: ``idfs[i]`` applies from ``first_numbers[i]`` onward.

    There is one entry per distinct ``df``, so ``n`` weights need fewer than ``sqrt(2 * n)``.
    """

    first_numbers: np.ndarray
    idfs: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> IdfLookup:
        """Build the lookup from the output of :func:`build_vocabulary`."""
        ranges = vocabulary.groupBy("df").agg(
            F.min("number").alias("from"), F.max("idf").alias("idf")
        )
        table = ranges.toArrow().sort_by("from")
        return cls(table["from"].to_numpy(), table["idf"].to_numpy())

    def cosines(
        self, vectors: pa.Array, queries: np.ndarray, members: np.ndarray
    ) -> np.ndarray:
        """Compute query-member cosine similarities of packed vectors; self-pairs are not valid."""
        return sparse_cosines(self.unit_vectors(vectors), queries, members)

    def unit_vectors(self, vectors: pa.Array) -> pa.Array:
        """Decode packed vectors into normalized lists of ``(term, weight)``."""
        integers, offsets = _decode(vectors.field("counts"))
        deltas = integers[::2]
        tfs = integers[1::2]
        offsets = offsets // 2
        lengths = np.diff(offsets)
        delta_sums = _prefix_sums(deltas)
        term_ids = delta_sums[1:] - np.repeat(delta_sums[offsets[:-1]], lengths)
        encoded_ids = pa.array(term_ids).dictionary_encode()
        range_indices = (
            np.searchsorted(
                self.first_numbers, encoded_ids.dictionary.to_numpy(), "right"
            )
            - 1
        )
        idfs = self.idfs[range_indices][encoded_ids.indices.to_numpy()]
        weights = tfs * idfs / np.repeat(vectors.field("norm").to_numpy(), lengths)
        entries = pa.StructArray.from_arrays([term_ids, weights], ["term", "weight"])
        return pa.ListArray.from_arrays(offsets, entries)


def _pack_counts(numbers: pa.Array, tfs: pa.Array) -> pa.Array:
    lengths = numbers.value_lengths().to_numpy()
    offsets = _prefix_sums(lengths)
    term_ids = numbers.flatten().to_numpy()
    order = np.lexsort((term_ids, np.repeat(np.arange(len(lengths)), lengths)))
    sorted_ids = term_ids[order]
    document_starts = offsets[:-1][lengths > 0]
    deltas = np.diff(sorted_ids, prepend=0)
    deltas[document_starts] = sorted_ids[document_starts]
    return _encode(
        np.column_stack([deltas, tfs.flatten().to_numpy()[order]]).ravel(), 2 * offsets
    )


def _encode(integers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode non-negative ``integers`` into one binary value per ``offsets`` slice."""
    sizes = 1 + np.searchsorted(1 << 7 * np.arange(1, 9), integers, "right")
    starts = _prefix_sums(sizes)
    byte_positions = np.arange(starts[-1]) - np.repeat(starts[:-1], sizes)
    data = (np.repeat(integers, sizes) >> 7 * byte_positions).astype(
        np.uint8
    ) % _FIRST_BYTE
    data[starts[:-1]] += _FIRST_BYTE
    buffers = [None, pa.py_buffer(starts[offsets].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _decode(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), np.uint8)
    starts = np.flatnonzero(data >= _FIRST_BYTE)
    byte_positions = np.arange(len(data)) - np.repeat(
        starts, np.diff(starts, append=len(data))
    )
    integers = np.add.reduceat(
        (data % _FIRST_BYTE).astype(np.int64) << 7 * byte_positions, starts
    )
    return integers, np.searchsorted(
        starts, _prefix_sums(pc.binary_length(values).to_numpy())
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values`` with a leading 0."""
    return np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
