"""Topic models for documents with a non-empty ``words`` array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrays_zip,
    arrow_udf,
    broadcast,
    desc,
    inline,
    unwrap_udt,
)

from petrilab.models.features import make_count_vectorizer, make_term_hasher
from petrilab.operators.selection import first_per_key
from petrilab.sources.literals import create_literal_df
from petrilab.workspace import materialize, scratch_scope

# Document frequency bounds: rarer or more common words do not help distinguish topics.
MIN_DOC_FREQUENCY = 3
MAX_DOC_FRACTION = 0.3
# Concentration of the Dirichlet priors on the document-topic and topic-term distributions.
CONCENTRATION = 1.1

# Number of updates to a document's topic mixture in each training pass, and at inference time.
_TRAINING_STEPS = 5
_INFERENCE_STEPS = 50
# Initialize topics almost identically, so that the data separates them rather than random noise.
_INIT_NOISE = 1e-4
# Approximate number of term counts processed per block.
_COUNTS_PER_BLOCK = 2**13
_BLOCK_FIELDS = ("lengths", "terms", "counts")

# The number of distinct terms per document, then the concatenated term indices and counts.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_topical_vocabulary(documents: DataFrame, binary: bool = False) -> PipelineModel:
    """Fit a pipeline that vectorizes ``words`` into ``counts``, filtered by document frequency.

    Falls back to the unfiltered vocabulary if the corpus is too small or too uniform for any word
    to pass the filter.
    """
    hasher = make_term_hasher()
    vectorizer = make_count_vectorizer("counts").setBinary(binary)
    terms_df = hasher.transform(documents)
    max_doc_freq = MAX_DOC_FRACTION * documents.count()
    if max_doc_freq >= MIN_DOC_FREQUENCY:
        model = (
            vectorizer.copy()
            .setMinDF(MIN_DOC_FREQUENCY)
            .setMaxDF(max_doc_freq)
            .fit(terms_df)
        )
        if model.vocabulary:
            return PipelineModel([hasher, model])
    return PipelineModel([hasher, vectorizer.fit(terms_df)])


@dataclass(frozen=True)
class TopicTermCounts:
    """Expected term counts, stored in ``uses`` with one row per topic and one column per term."""

    uses: np.ndarray

    def topicsMatrix(self) -> DenseMatrix:
        """Return the counts in MLlib's layout: one row per term and one column per topic."""
        return DenseMatrix(*self.uses.T.shape, self.uses.ravel())

    def chances(self) -> np.ndarray:
        """Return the MAP estimate of each topic's term distribution."""
        smoothed = self.uses + (CONCENTRATION - 1)
        return smoothed / smoothed.sum(axis=1, keepdims=True)

    def heaviest(self, n: int) -> Iterator[tuple[int, int, int, float]]:
        """Yield (topic, 1-based rank, term index, weight) for each topic's top ``n`` terms."""
        for topic, counts in enumerate(self.uses):
            for rank, term in enumerate(
                np.argsort(-counts, stable=True)[:n].tolist(), start=1
            ):
                yield topic, rank, term, float(counts[term] / counts.sum())


@dataclass(frozen=True)
class TopicModel:
    """Latent Dirichlet allocation, fitted by expectation maximisation (EM)."""

    vocabulary: PipelineModel
    topics: TopicTermCounts

    @classmethod
    def fit(
        cls, documents: DataFrame, k: int, passes: int = 25, seed: int = 0
    ) -> TopicModel:
        """Fit ``k`` topics in ``passes`` EM iterations, each of which reads every document once.

        Documents are never shuffled; an iteration shuffles only each task's per-term partial sums.
        """
        if k < 2:
            raise ValueError(f"a topic model needs at least 2 topics, not {k}")
        vocabulary = fit_topical_vocabulary(documents)
        # Equally frequent terms have a nondeterministic order, so initialize in sorted term order.
        _, ranks = np.unique(vocabulary.stages[-1].vocabulary, return_inverse=True)
        noise = np.random.default_rng(seed % 2**64).normal(
            1, _INIT_NOISE, (k, len(ranks))
        )
        topics = TopicTermCounts(noise.take(ranks, axis=1))
        counts_df = vocabulary.transform(documents).select(*_terms_and_counts())
        schema = ", ".join(f"{field} binary" for field in _BLOCK_FIELDS)
        with scratch_scope():
            blocks_df = materialize(counts_df.mapInArrow(_serialize_blocks, schema))
            for _ in range(passes):
                topics = _run_em_iteration(topics, blocks_df)
        return cls(vocabulary, topics)

    def mixes(self, documents: DataFrame) -> DataFrame:
        """Replace ``words`` with the ``topic_mix`` distribution and its argmax, ``top_topic``.

        A document with no in-vocabulary words gets a uniform distribution.
        """
        term_probs_bc = documents.sparkSession.sparkContext.broadcast(
            self.topics.chances()
        )

        @arrow_udf("array<double>")
        def infer_mix(terms: pa.Array, counts: pa.Array) -> pa.Array:
            block_counts = [
                _infer_topic_assignments(block, term_probs_bc.value, _INFERENCE_STEPS)[
                    1
                ]
                for block in _iter_blocks(terms, counts)
            ]
            proportions = np.hstack(block_counts).T + CONCENTRATION
            proportions /= proportions.sum(axis=1, keepdims=True)
            return pa.array(list(proportions), pa.list_(pa.float64()))

        top_topic = array_position("topic_mix", array_max("topic_mix")) - 1
        return (
            self.vocabulary.transform(documents)
            .select(
                *documents.drop("words").columns,
                infer_mix(*_terms_and_counts()).alias("topic_mix"),
            )
            .withColumn("top_topic", top_topic.cast("int"))
        )

    def heaviest_words(self, documents: DataFrame, n: int = 15) -> DataFrame:
        """Return the top ``n`` words per ``topic``, with ``place`` (rank), ``word`` and ``weight``.

        If several words hash to the same term, the most frequent one in ``documents`` labels it.
        """
        hasher, vectorizer = self.vocabulary.stages
        terms = vectorizer.vocabulary
        rows = [
            (topic, rank, terms[index], weight)
            for topic, rank, index, weight in self.topics.heaviest(n)
        ]
        schema = "topic int, place int, term string, weight double"
        word_counts_df = (
            hasher.transform(documents)
            .select(inline(arrays_zip("terms", "words")).alias("term", "word"))
            .join(
                broadcast(create_literal_df(documents.sparkSession, rows, schema)),
                "term",
            )
            .groupBy("topic", "place", "word", "weight")
            .count()
        )
        return first_per_key(
            word_counts_df, ["topic", "place"], [desc("count"), "word"]
        ).drop("count")


def _terms_and_counts() -> tuple[Column, Column]:
    sparse_vector = unwrap_udt("counts")
    return sparse_vector["indices"].alias("terms"), sparse_vector["values"].alias(
        "counts"
    )


def _iter_blocks(terms: pa.Array, counts: pa.Array) -> Iterator[Block]:
    """Yield blocks of whole documents, each exceeding the size limit by at most one document."""
    lengths = terms.value_lengths()
    _, starts = np.unique(
        np.cumsum(lengths.to_numpy()) // _COUNTS_PER_BLOCK, return_index=True
    )
    for start, stop in pairwise([*starts, len(terms)]):
        fields = (
            lengths[start:stop],
            terms[start:stop].flatten(),
            counts[start:stop].flatten(),
        )
        yield tuple(field.to_numpy().astype(np.int32) for field in fields)


def _serialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each block as one row of binary columns, which is cheap to read on every pass."""
    for batch in batches:
        for block in _iter_blocks(*batch.columns):
            yield pa.record_batch(
                [[field.tobytes()] for field in block], list(_BLOCK_FIELDS)
            )


def _infer_topic_assignments(
    block: Block, term_probs: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return expected topic counts per document-term pair and per document, one row per topic."""
    lengths, terms, counts = block
    nonzero_lengths = lengths[lengths > 0]
    starts = np.cumsum(nonzero_lengths) - nonzero_lengths
    likelihoods = term_probs.take(terms, axis=1)
    totals = np.zeros((len(term_probs), len(nonzero_lengths)))
    for _ in range(steps):
        assignments = np.repeat(totals + (CONCENTRATION - 1), nonzero_lengths, axis=1)
        assignments *= likelihoods
        assignments *= counts / assignments.sum(axis=0)
        totals = np.add.reduceat(assignments, starts, axis=1)
    doc_topic_counts = np.zeros((len(term_probs), len(lengths)))
    doc_topic_counts[:, lengths > 0] = totals
    return assignments, doc_topic_counts


def _run_em_iteration(topics: TopicTermCounts, blocks_df: DataFrame) -> TopicTermCounts:
    """Run one EM iteration: soft-assign term counts to ``topics``, then sum them per term."""
    shape = topics.uses.shape
    term_probs_bc = blocks_df.sparkSession.sparkContext.broadcast(topics.chances())
    topic_cols = [f"topic_{topic}" for topic in range(shape[0])]

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_counts = np.zeros(shape)
        for batch in batches:
            for row in zip(*batch.columns):
                block = tuple(
                    np.frombuffer(field.as_buffer(), np.int32) for field in row
                )
                assignments, _ = _infer_topic_assignments(
                    block, term_probs_bc.value, _TRAINING_STEPS
                )
                terms = block[1].astype(np.intp)
                for topic_counts, topic_assignments in zip(partial_counts, assignments):
                    np.add.at(topic_counts, terms, topic_assignments)
        seen_terms = np.flatnonzero(partial_counts.any(axis=0))
        yield pa.record_batch(
            [seen_terms, *partial_counts.take(seen_terms, axis=1)],
            ["term", *topic_cols],
        )

    schema = ", ".join(["term bigint", *(f"{name} double" for name in topic_cols)])
    terms, *sums = (
        blocks_df.mapInArrow(sum_partition, schema)
        .groupBy("term")
        .sum(*topic_cols)
        .toArrow()
        .columns
    )
    term_probs_bc.destroy()
    updated_counts = np.zeros(shape)
    updated_counts[:, terms.to_numpy()] = [column.to_numpy() for column in sums]
    return TopicTermCounts(updated_counts)
