"""Quality rules with adaptive thresholds per language and source.

Two base rules reject texts that are too short or too repetitive. Signals from the remaining texts
are summarized in quantile sketches per language and source. A text is kept if none of its signals is
an outlier for its group, i.e. more than ``iqr_multiplier`` interquartile ranges beyond a quartile
(Tukey's fences). This allows for symbols in source code and long words in German. Groups that are
too small fall back to the merged sketches for their language, then to those for the whole corpus.

Words are delimited by ASCII whitespace, and a null text has no words. A null language or source is
treated as an ordinary group value. Every row is evaluated, even if its id is null or duplicated.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    create_map,
    explode,
    greatest,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from petrilab.llm import sketches
from petrilab.llm.batches import split_words, slice_text_batches
from petrilab.llm.rows import DOC_KEY, with_doc_key, exclude_by_doc_key
from petrilab.operators.partitioning import salted_join, repartition_small_scan
from petrilab.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = r"[#*$%&|<>]"
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of two ``COUNT_COLUMNS``, flagged when too high or, if ``two_sided``, too low.

    ``min_spread`` is a lower bound on the interquartile range, so that a group in which most texts
    have the same value does not reject every other value.
    """

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return try_divide(self.numerator, self.denominator)


QUALITY_SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", min_spread=0.4, two_sided=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", min_spread=0.03),
    QualitySignal("duplicate_lines", "n_dup_lines", "n_lines", min_spread=0.12),
    QualitySignal("repeated_words", "n_repeat_words", "n_words", min_spread=0.12),
)


def apply_quality_rules(
    docs: DataFrame,
    signals: Sequence[QualitySignal] = QUALITY_SIGNALS,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
) -> DataFrame:
    """Return the :func:`compute_text_counts` columns plus ``outlying`` and ``kept`` for every row.

    ``outlying`` lists the signals outside the group's fences. A value equal to a fence is not an outlier.
    """
    text_counts = materialize(compute_text_counts(docs))
    fences = compute_outlier_fences(
        text_counts, signals, iqr_multiplier, min_group_size
    )
    limits = map_from_entries(collect_list(struct("signal", struct("low", "high"))))
    # Use a struct as a null-safe join key: unlike bare columns, null fields compare equal.
    group_key = struct("lang", "source").alias("group")
    group_limits = materialize(fences.groupBy(group_key).agg(limits.alias("limits")))

    def flag_outlier(signal: QualitySignal) -> Column:
        fence = col("limits")[signal.name]
        return when(
            (signal.value < fence.low) | (signal.value > fence.high), signal.name
        )

    return (
        salted_join(
            text_counts.select("*", group_key),
            group_limits,
            ["group"],
            "doc_id",
            "left",
        )
        .withColumn("outlying", array_compact(array(*map(flag_outlier, signals))))
        .withColumn("kept", ~col("base_failed") & (size("outlying") == 0))
        .select(*text_counts.columns, "outlying", "kept")
    )


def filter_by_quality_rules(docs: DataFrame, **options: object) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`apply_quality_rules` with the given ``options``."""
    return exclude_by_doc_key(
        docs, apply_quality_rules(docs, **options).filter("NOT kept")
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY``, ``doc_id``, ``lang``, ``source``, ``COUNT_COLUMNS`` and ``base_failed`` per row.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the ``SYMBOL_PATTERN`` matches.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    """

    def count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            counts = _compute_word_counts(batch["text"]) | _compute_line_counts(
                batch["text"]
            )
            metadata = {
                name: batch[name] for name in batch.column_names if name != "text"
            }
            yield pa.record_batch(
                metadata
                | {name: counts[name].astype(np.int64) for name in COUNT_COLUMNS}
            )

    text = coalesce("row.text", lit("")).alias("text")
    texts = with_doc_key(docs).select(
        *DOC_KEY, "row.doc_id", "row.lang", "row.source", text
    )
    schema = (
        texts.drop("text")
        .withColumns({x: lit(0).cast("long") for x in COUNT_COLUMNS})
        .schema
    )
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    return (
        repartition_small_scan(texts)
        .mapInArrow(count_batches, schema)
        .withColumn("base_failed", base_failed)
    )


def compute_outlier_fences(
    text_counts: DataFrame,
    signals: Sequence[QualitySignal],
    iqr_multiplier: float,
    min_group_size: int,
) -> DataFrame:
    """Compute the ``low`` and ``high`` Tukey fences of each ``signal`` per ``lang`` and ``source``."""
    signal_map = create_map(
        *[x for signal in signals for x in (lit(signal.name), signal.value)]
    )
    signal_values = text_counts.filter(~col("base_failed")).select(
        struct("lang").alias("language"),
        struct("source").alias("origin"),
        explode(signal_map).alias("signal", "value"),
    )
    grouping_sets = [
        ["signal", "language", "origin"],
        ["signal", "language"],
        ["signal"],
    ]
    group_sketches = materialize(
        sketches.build_quantile_sketch(signal_values, "value", grouping_sets[0])
    )

    def estimate_quartiles(keys: list[str], alias: str) -> DataFrame:
        quartiles = sketches.estimate_quantiles(
            sketches.merge(group_sketches, keys), keys, {"q1": 0.25, "q3": 0.75}
        )
        return quartiles.select(*keys, struct("count", "q1", "q3").alias(alias))

    stats = (
        when(col("own.count") >= min_group_size, col("own"))
        .when(col("of_language.count") >= min_group_size, col("of_language"))
        .otherwise(col("of_corpus"))
    )
    min_spread = coalesce(
        *[when(col("signal") == x.name, x.min_spread) for x in signals]
    )
    margin = iqr_multiplier * greatest(stats.q3 - stats.q1, min_spread)
    is_two_sided = col("signal").isin(
        [signal.name for signal in signals if signal.two_sided]
    )
    return (
        estimate_quartiles(grouping_sets[0], "own")
        .join(estimate_quartiles(grouping_sets[1], "of_language"), grouping_sets[1])
        .join(
            broadcast(estimate_quartiles(grouping_sets[2], "of_corpus")),
            grouping_sets[2],
        )
        .select(
            "language.lang",
            "origin.source",
            "signal",
            when(is_two_sided, stats.q1 - margin).alias("low"),
            (stats.q3 + margin).alias("high"),
        )
    )


def _compute_word_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    words, row_idx = split_words(texts)
    encoded = words.dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab = encoded.dictionary

    # Give identical trigrams within a text the same id: start from the row index and fold in each word.
    trigram_ids = row_idx[:-2]
    for next_word_ids in (word_ids[:-2], word_ids[1:-1], word_ids[2:]):
        trigram_ids = _dictionary_encode(
            pa.array(trigram_ids * len(vocab) + next_word_ids)
        )
    starts = np.flatnonzero(row_idx[:-2] == row_idx[2:])
    repeat_starts = starts[np.bincount(trigram_ids[starts])[trigram_ids[starts]] > 1]
    is_repeated = np.zeros(len(word_ids), bool)
    for offset in range(3):
        is_repeated[repeat_starts + offset] = True

    weights = {
        "n_words": None,
        "word_chars": pc.utf8_length(vocab).to_numpy()[word_ids],
        "n_symbols": pc.count_substring_regex(vocab, SYMBOL_PATTERN).to_numpy()[
            word_ids
        ],
        "n_repeat_words": is_repeated,
    }
    return {
        name: np.bincount(row_idx, word_weights, len(texts))
        for name, word_weights in weights.items()
    }


def _compute_line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim_whitespace(lines.flatten()), "")
    row_idx = pc.list_parent_indices(lines).filter(has_word).to_numpy()
    distinct_keys = np.unique(
        row_idx << 32 | _dictionary_encode(lines.flatten().filter(has_word))
    )
    n_lines = np.bincount(row_idx, minlength=len(texts))
    n_distinct = np.bincount(distinct_keys >> 32, minlength=len(texts))
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
