"""Detect benchmark contamination in training documents, tolerating word substitutions.

A spaced seed hashes the words at the 1 positions of a mask and ignores those at the 0 positions.
Seeds are generated at every position of the documents and benchmark items and used as the join key.
Each hit determines an alignment between a document and an item, which is verified by comparing the
surrounding words. Everything runs as Spark SQL functions.

Words are lower-cased runs of letters and numbers. Null and empty texts never match. Items with the
same words are deduplicated, keeping the smallest ``item_id``. Null ids are passed through, and
duplicate rows get the same result.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from petrilab.functions.expressions import prevent_pushdown
from petrilab.functions.text import words
from petrilab.llm.rows import DOC_KEY, join_on_doc_key, with_doc_key, exclude_by_doc_key
from petrilab.operators.partitioning import repartition_small_scan
from petrilab.workspace import materialize

# Benchmarks with up to this many seeds (about 100 MB) are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_SEEDS = 2_000_000


@dataclass(frozen=True)
class MatchConfig:
    """Defines an overlap as ``window`` consecutive words with at most ``substitutions`` replaced.

    To avoid false negatives, ``masks`` must leave at least one seed intact for every placement of
    the substitutions. An item shorter than the window must match in full, with at most as many
    substitutions as the masks tolerate at that length. Items shorter than ``min_words`` are ignored
    because they can match by chance.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("101111", "1110011", "110100011")
    min_words: int = 8

    def __post_init__(self) -> None:
        if (
            self.tolerance(self.window) < self.substitutions
            or self.tolerance(self.min_words) < 0
        ):
            raise ValueError(f"the masks would miss some overlaps of {self}")

    def tolerance(self, length: int) -> int:
        """Return the maximum substitutions in ``length`` words that always leave a seed intact."""
        seeds = [
            {start + offset for offset, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(self.substitutions + 1):
            for substituted in combinations(range(length), count):
                if not any(seed.isdisjoint(substituted) for seed in seeds):
                    return count - 1
        return self.substitutions


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and ``overlaps`` for each row of ``docs``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Each overlap contains the ``item_id``,
    the zero-based word offsets ``doc_start`` and ``item_start``, and ``n_words``. It spans the first
    to the last matching word in the passing windows of one alignment, and ``n_substituted`` counts
    the remaining words in that span.
    """
    overlap = struct("item_id", "doc_start", "item_start", "n_words", "n_substituted")
    overlaps_by_doc = (
        _find_overlaps(docs, benchmark, matching)
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(overlap)).alias("overlaps"))
    )
    return (
        with_doc_key(docs)
        .select(*DOC_KEY, "row.doc_id")
        .join(overlaps_by_doc, DOC_KEY, "left")
        .select(
            "doc_id",
            col("overlaps").isNotNull().alias("contaminated"),
            coalesce("overlaps", array()).alias("overlaps"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that do not overlap any ``benchmark`` item."""
    return exclude_by_doc_key(docs, _find_overlaps(docs, benchmark, matching))


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    items = materialize(
        benchmark.groupBy(_hash_tokens("text").alias("tokens"))
        .agg(F.min("item_id").alias("item_id"))
        .filter(F.size("tokens") >= matching.min_words)
        .withColumn("item", xxhash64("tokens"))
    )
    n_seeds = len(matching.masks) * (items.agg(F.sum(F.size("tokens"))).first()[0] or 0)
    item_seeds = _generate_seeds(items, ["item"], matching).withColumnRenamed(
        "at", "item_at"
    )
    hits = _find_seed_hits(docs, item_seeds, n_seeds <= MAX_BROADCAST_SEEDS, matching)
    if n_seeds <= MAX_BROADCAST_SEEDS:
        items = broadcast(items)

    shift = (col("at") - col("item_at")).alias("shift")
    start = greatest(col("at") - matching.window + 1, shift, lit(0))
    context = F.slice("tokens", start + 1, col("at") + matching.window - start)
    hit_contexts = hits.select(
        *DOC_KEY, "item", shift, start.alias("start"), context.alias("context")
    )
    n_words = F.max("at") - F.min("at") + 1
    return (
        _verify_candidates(hit_contexts.join(items, "item"), matching)
        .groupBy(*DOC_KEY, "item", "item_id", "shift")
        .agg(
            F.min("at").alias("doc_start"),
            (F.min("at") - col("shift")).alias("item_start"),
            n_words.alias("n_words"),
            (n_words - F.size(collect_set("at"))).alias("n_substituted"),
        )
    )


def _find_seed_hits(
    docs: DataFrame, item_seeds: DataFrame, use_broadcast: bool, matching: MatchConfig
) -> DataFrame:
    """Join document seeds to item seeds and return the hits with the document's ``tokens``.

    A small benchmark is broadcast. A large one is shuffle-joined to the seeds without their text,
    and the hits are then joined back to the documents.
    """
    texts = with_doc_key(repartition_small_scan(docs)).select(*DOC_KEY, "row.text")
    tokens = prevent_pushdown(_hash_tokens("text")).alias("tokens")
    seeds = _generate_seeds(
        texts.select(*DOC_KEY, tokens), [*DOC_KEY, "tokens"], matching
    )
    if use_broadcast:
        return seeds.join(broadcast(item_seeds), "seed")
    hit = struct("item", "at", "item_at")
    hits = (
        seeds.join(item_seeds, "seed")
        .groupBy(*DOC_KEY)
        .agg(collect_set(hit).alias("hits"))
    )
    with_tokens = join_on_doc_key(texts, hits, "inner").select(*DOC_KEY, "hits", tokens)
    return with_tokens.select(*DOC_KEY, "tokens", inline("hits"))


def _hash_tokens(text: str) -> Column:
    return transform(words(text), lambda word: xxhash64(word))


def _generate_seeds(df: DataFrame, keys: list[str], matching: MatchConfig) -> DataFrame:
    """Generate a ``seed`` per mask and position (``at``) in ``tokens``, null if it does not fit."""
    pos, length = col("at"), F.size("tokens")

    def hash_seed(mask_index: int, mask: str) -> Column:
        selected_tokens = [
            get("tokens", pos + offset) for offset, bit in enumerate(mask) if bit == "1"
        ]
        return when(
            pos + len(mask) <= length, xxhash64(lit(mask_index), *selected_tokens)
        )

    seeds = array(
        *[hash_seed(mask_index, mask) for mask_index, mask in enumerate(matching.masks)]
    )
    positions = df.withColumn("at", explode(sequence(lit(0), length)))
    return positions.select(*keys, "at", explode(seeds).alias("seed"))


def _verify_candidates(candidates: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the position (``at``) of each matching word in the passing windows of ``context``."""
    item_start = col("start") - col("shift")
    length = least(F.size("context"), F.size("tokens") - item_start)
    aligned = candidates.withColumns(
        {
            "context": F.slice("context", 1, length),
            "tokens": F.slice("tokens", item_start + 1, length),
            "window": least(F.size("tokens"), lit(matching.window)),
        }
    )
    token_matches = zip_with("context", "tokens", lambda a, b: a == b)
    window = col("window")
    max_mismatches = lit(
        [matching.tolerance(size) for size in range(matching.window + 1)]
    )[window]

    def window_passes(pos: Column) -> Column:
        n_mismatches = F.size(array_remove(F.slice("agrees", pos + 1, window), True))
        return (pos + window <= F.size("agrees")) & (n_mismatches <= max_mismatches)

    covered_positions = sequence(
        array_min("passing"), array_max("passing") + window - 1
    )
    return (
        aligned.withColumn("agrees", prevent_pushdown(token_matches))
        .withColumn(
            "passing",
            prevent_pushdown(
                F.filter(sequence(lit(0), F.size("agrees") - 1), window_passes)
            ),
        )
        .withColumn("place", explode(covered_positions))
        .filter(col("agrees")[col("place")])
        .withColumn("at", col("start") + col("place"))
    )
