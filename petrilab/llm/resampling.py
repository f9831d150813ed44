"""Select documents similar to a target corpus using importance resampling (Xie et al., 2023).

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
importance weight is its likelihood ratio under the two models. The method assumes fixed-length
examples, so each text's log ratio is normalized to ``EXAMPLE_NGRAMS`` n-grams; otherwise a small
per-n-gram bias would dominate in long texts. Adding Gumbel noise to the log weights and taking the
top k samples k documents without replacement, in proportion to their weights.

Tokens are lower-cased words and runs of punctuation. A token equal to the previous one is replaced
with a special token, so the models capture consecutive repetition regardless of the word.

Null, empty and blank texts get a null weight and are never kept. The noise is derived from the id and
text, so sampling is deterministic across runs and duplicate rows are kept or rejected together.
"""

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, ln, xxhash64

from petrilab.functions.draws import seeded_uniform
from petrilab.llm.batches import WordEncoder, slice_text_batches
from petrilab.llm.rows import DOC_KEY, with_doc_key, exclude_by_doc_key
from petrilab.operators.ordering import add_running_totals
from petrilab.operators.partitioning import repartition_small_scan
from petrilab.workspace import materialize

BUCKET_BITS = 16
# Additive smoothing for both models, at the target's scale, to limit the influence of rare n-grams.
PSEUDO_COUNT = 10.0
EXAMPLE_NGRAMS = 256
MAX_LABELLED = 200_000
# Cost of rejecting a good document, relative to keeping a bad one.
FALSE_REJECTION_COST = 3.0

_REPEATED_TOKEN_HASH = zlib.crc32(b"<same again>")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SCORED_SCHEMA = "doc bigint, digest bigint, doc_id bigint, log_weight double"


def importance_resample(
    docs: DataFrame, target: DataFrame, k: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``log_weight``, ``sampling_key`` and ``kept`` for every row of ``docs``.

    ``target`` must have a ``text`` column. The ``k`` rows with the highest sampling keys are kept,
    including ties at the cutoff. If the target has no text, all weights are equal.
    """
    return _gumbel_top_k(_compute_log_weights(docs, target), k, seed).drop(*DOC_KEY)


def resample_from_labels(
    docs: DataFrame, labels: DataFrame, seed: int = 0, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Run :func:`importance_resample` with the target and ``k`` derived from ``labels``.

    Up to ``max_labelled`` ids with a ``quality`` label are sampled by hash. Those never labelled bad
    or ``toxic`` form the target. ``k`` is the number of documents above the weight threshold that best
    separates good from bad in that sample, so a clean or unlabelled corpus is kept in full.
    """
    return _select_from_labels(docs, labels, seed, max_labelled).drop(*DOC_KEY)


def filter_by_resampling(
    docs: DataFrame, labels: DataFrame, seed: int = 0, max_labelled: int = MAX_LABELLED
) -> DataFrame:
    """Return the rows of ``docs`` selected by :func:`resample_from_labels`."""
    return exclude_by_doc_key(
        docs, _select_from_labels(docs, labels, seed, max_labelled).filter("NOT kept")
    )


def count_ngrams(docs: DataFrame) -> np.ndarray:
    """Count the n-grams in each hash bucket across all texts."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**BUCKET_BITS, np.int64)
        for _, buckets, _ in _hash_ngrams(batches):
            counts += np.bincount(buckets, minlength=len(counts))
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": nonzero, "count": counts[nonzero]})

    partial = repartition_small_scan(docs.select("text")).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    totals = partial.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()
    return np.bincount(
        totals["bucket"].to_numpy(), totals["count"].to_numpy(), 2**BUCKET_BITS
    )


def compute_log_ratios(target_counts: np.ndarray, raw_counts: np.ndarray) -> np.ndarray:
    """Compute each bucket's smoothed log-likelihood ratio of the target model to the raw model."""
    expected = raw_counts * (target_counts.sum() / max(raw_counts.sum(), 1))
    return np.log((target_counts + PSEUDO_COUNT) / (expected + PSEUDO_COUNT))


def _select_from_labels(
    docs: DataFrame, labels: DataFrame, seed: int, limit: int
) -> DataFrame:
    is_good = F.min("quality") == 1
    is_toxic = F.max("toxic").eqNullSafe(1)
    sampled_labels = materialize(
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(is_good.alias("is_good"), is_toxic.alias("is_toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    target_ids = sampled_labels.filter("is_good AND NOT is_toxic").select("doc_id")
    weighted = _compute_log_weights(
        docs, docs.join(broadcast(target_ids), "doc_id", "left_semi")
    )

    examples = (
        weighted.join(broadcast(sampled_labels), "doc_id")
        .select("log_weight", "is_good")
        .dropna()
    )
    threshold = _find_rejection_threshold(
        *(column.to_numpy() for column in examples.toArrow().columns)
    )
    return _gumbel_top_k(
        weighted, weighted.filter(col("log_weight") > threshold).count(), seed
    )


def _find_rejection_threshold(log_weights: np.ndarray, is_good: np.ndarray) -> float:
    """Return the log-weight threshold that minimizes misclassification cost, or ``-inf`` to reject nothing."""
    thresholds, threshold_idx = np.unique(log_weights, return_inverse=True)
    gains = np.cumsum(
        np.bincount(threshold_idx, np.where(is_good, -FALSE_REJECTION_COST, 1.0))
    )
    return float(thresholds[gains.argmax()]) if gains.max(initial=0) > 0 else -math.inf


def _compute_log_weights(docs: DataFrame, target: DataFrame) -> DataFrame:
    log_ratios = compute_log_ratios(count_ngrams(target), count_ngrams(docs))

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, buckets, row_idx in _hash_ngrams(batches):
            sums = np.bincount(row_idx, log_ratios[buckets], len(batch))
            counts = np.bincount(row_idx, minlength=len(batch))
            log_weights = pa.array(
                sums * EXAMPLE_NGRAMS / np.maximum(counts, 1), mask=counts == 0
            )
            yield batch.drop_columns("text").append_column("log_weight", log_weights)

    doc_id = col("row.doc_id").cast("long").alias("doc_id")
    texts = with_doc_key(repartition_small_scan(docs)).select(
        *DOC_KEY, doc_id, "row.text"
    )
    return materialize(texts.mapInArrow(score_batches, _SCORED_SCHEMA))


def _gumbel_top_k(weighted: DataFrame, k: int, seed: int) -> DataFrame:
    """Flag the top k rows by sampling key, using running totals so no task or driver collects them."""
    key = col("sampling_key")
    noise = -ln(-ln(seeded_uniform(*DOC_KEY, seed=seed)))
    perturbed = weighted.withColumn("sampling_key", col("log_weight") + noise)
    key_counts = perturbed.filter(key.isNotNull()).groupBy(key).count()
    ranked = add_running_totals(key_counts, {"so_far": "count"}, order_by=[key.desc()])
    cutoff = ranked.filter(col("so_far") - col("count") < k).agg(F.min(key)).first()[0]
    return perturbed.withColumn("kept", coalesce(key >= lit(cutoff), lit(False)))


def _hash_ngrams(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each batch slice with the hash bucket and row index of every n-gram in it."""
    tokenize = re.compile(r"\w+|[^\w\s]+").findall
    encode = WordEncoder(
        lambda word: [zlib.crc32(x.encode()) for x in tokenize(word.lower())]
    )
    for batch in slice_text_batches(batches):
        hashes, counts = encode(batch["text"])
        row_idx = np.repeat(np.arange(len(batch)), counts)
        is_bigram = row_idx[1:] == row_idx[:-1]
        tokens = hashes.copy()
        tokens[1:][is_bigram & (hashes[1:] == hashes[:-1])] = _REPEATED_TOKEN_HASH
        ngrams = np.concatenate(
            [tokens, (tokens[:-1] * _HASH_MULTIPLIER + tokens[1:])[is_bigram]]
        )
        buckets = (ngrams * _HASH_MULTIPLIER) >> (32 - BUCKET_BITS)
        yield batch, buckets, np.concatenate([row_idx, row_idx[1:][is_bigram]])
