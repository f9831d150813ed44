"""Remove blocks of lines that duplicate part of an earlier document.

A line is removed if and only if it belongs to a sufficiently long run of lines that also occurs in
an earlier document. Lines are compared by 64-bit hash, so no text is shuffled until the deletions
are applied.

1. For each line shared by several documents, compute its frequency and its first occurrence.
2. For each run of previously seen lines that is long enough to be a block, choose an anchor line
   and pair the document with the first document containing it (the "partner"). The anchor is the
   line whose first document is latest, since no earlier document can contain the whole run, with
   ties going to the rarest line. Anchors are chosen locally, so distinctive lines are preferred to
   boilerplate and no frequency cutoff is needed: a million copies produce a million pairs, each
   with the original.
3. Align the segments of both documents around the anchors with patience diff. Remove the aligned
   blocks from the later document, along with moved or repeated blocks. The cost of an excerpt
   therefore depends on its own length rather than the length of its source.
4. A run that is missing from the partner is a new ordering of previously seen lines. Hash it as a
   unit and remove it from all but the earliest document that contains it.

Lines are split on LF, and blank lines neither match nor interrupt a block. "Earlier" means a smaller
``doc_id``: null ids sort last, and rows with the same id are never deduplicated against each other.
All comparisons use the original input. Null and empty texts are unchanged, and duplicate rows get
the same result.
"""

import hashlib
from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    flatten,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from petrilab.functions.expressions import bind_once, prevent_pushdown
from petrilab.llm.patience import Match, align
from petrilab.llm.rows import DOC_KEY, join_on_doc_key, with_doc_key
from petrilab.llm.udfs import make_arrow_udf
from petrilab.operators.partitioning import salted_join, repartition_small_scan
from petrilab.workspace import materialize

MIN_BLOCK_CHARS = 100

# Runs further apart than this many lines are aligned separately, which keeps the work linear.
_MAX_GAP = 32

_LINE_COLUMNS = ["rank", "number", "hash", "chars"]
_BLOCK_COLUMNS = ["first_line", "last_line", "source_id", "source_line"]
_SEGMENTS_SCHEMA = """array<struct<
    partner: bigint, partner_digest: bigint, start: int, stop: int, first_rank: int, last_rank: int,
    runs: array<struct<start: int, stop: int>>
>>"""
_COMPARISON_SCHEMA = (
    "array<struct<first_line: int, last_line: int, source_line: int, lacking: binary>>"
)


class _CandidateMatch(NamedTuple):
    """A run of lines, with the first and last rank of its anchor line in the partner document."""

    start: int
    stop: int
    first_rank: int
    last_rank: int


def remove_common_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return every row of ``docs`` with duplicate blocks removed from its ``text``.

    A block has at least ``min_block_chars`` characters, excluding newlines. A document made up
    entirely of duplicate blocks is kept with an empty text.
    """
    updated_row = col("row").withField("text", _remaining_text())
    return (
        _attach_common_blocks(docs, min_block_chars)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_common_blocks(
    docs: DataFrame, min_block_chars: int = MIN_BLOCK_CHARS
) -> DataFrame:
    """Return ``doc_id``, the remaining ``text``, ``n_removed_lines`` and ``blocks`` for each row.

    Each block contains its zero-based ``first_line`` and ``last_line``, and the ``source_id`` and
    ``source_line`` that locate it in the earlier document. Blocks may overlap.
    """
    return _attach_common_blocks(docs, min_block_chars).select(
        "row.doc_id",
        _remaining_text().alias("text"),
        coalesce(array_size(_removed_line_numbers()), lit(0)).alias("n_removed_lines"),
        coalesce("blocks", F.array()).alias("blocks"),
    )


def _attach_common_blocks(docs: DataFrame, min_block_chars: int) -> DataFrame:
    if min_block_chars < 1:
        raise ValueError("a block has at least one character")
    lines = materialize(_explode_non_blank_lines(docs))
    pairs = materialize(
        _build_candidate_pairs(
            materialize(_find_duplicate_lines(lines)), min_block_chars
        )
    )
    partner_key = ["partner", "partner_digest"]
    sources = materialize(
        lines.join(
            pairs.select(*partner_key).toDF(*DOC_KEY).distinct(), DOC_KEY, "left_semi"
        )
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(struct(*_LINE_COLUMNS))))
        .toDF(*partner_key, "source")
    )
    start = greatest(col("first_rank") - size("lines"), lit(0))
    source_context = F.slice(
        "source", start + 1, col("last_rank") + size("lines") - start
    )
    compare_udf = make_arrow_udf(
        _compare_with_source, _COMPARISON_SCHEMA, min_chars=min_block_chars
    )
    comparisons = materialize(
        salted_join(pairs, sources, partner_key, "doc")
        .select(
            *DOC_KEY,
            "partner",
            "lines",
            "runs",
            prevent_pushdown(source_context).alias("around"),
        )
        .select(*DOC_KEY, "partner", inline(compare_udf("lines", "runs", "around")))
        .withColumnRenamed("partner", "source_id")
    )
    aligned = comparisons.filter(col("lacking").isNull()).select(
        *DOC_KEY, *_BLOCK_COLUMNS
    )
    blocks = aligned.union(_find_reordered_blocks(comparisons)).filter(
        col("source_id") < col("doc")
    )
    return join_on_doc_key(with_doc_key(docs), _drop_nested_blocks(blocks), "left")


def _find_reordered_blocks(comparisons: DataFrame) -> DataFrame:
    """Match each run that is missing from its partner to the earliest document containing it.

    That document also has the run listed as unmatched: if any of the lines had first occurred in
    it, it would have been the partner.
    """
    runs = comparisons.filter(col("lacking").isNotNull()).drop(
        "source_id", "source_line"
    )
    first_occurrence = F.min(struct("doc", "first_line"))
    run_stats = materialize(
        runs.groupBy("lacking")
        .agg(count("*"), first_occurrence.doc, first_occurrence.first_line)
        .toDF("lacking", "count", "source_id", "source_line")
        .filter(col("count") > 1)
    )
    return salted_join(
        runs, run_stats, ["lacking"], "doc", key_counts=run_stats
    ).select(*DOC_KEY, *_BLOCK_COLUMNS)


def _drop_nested_blocks(blocks: DataFrame) -> DataFrame:
    """Drop blocks contained in another and collect the rest as sorted ``blocks`` per document."""
    window = Window.partitionBy(*DOC_KEY).orderBy(
        "first_line", desc("last_line"), *_BLOCK_COLUMNS[2:]
    )
    prev_max_line = F.max("last_line").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks.withColumn("reach", coalesce(prev_max_line, lit(-1)))
        .filter(col("reach") < col("last_line"))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_list(struct(*_BLOCK_COLUMNS))).alias("blocks"))
    )


def _explode_non_blank_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, indexed by ``rank`` (skipping blanks) and ``number``."""
    numbered_lines = transform(
        split("row.text", "\n"),
        lambda text, i: struct(text.alias("text"), i.alias("number")),
    )
    non_blank_lines = F.filter(numbered_lines, lambda line: line.text.rlike(r"\S"))
    return (
        with_doc_key(repartition_small_scan(docs))
        .select(*DOC_KEY, posexplode(non_blank_lines).alias("rank", "line"))
        .select(
            *DOC_KEY, "rank", "line.number", xxhash64("line.text"), length("line.text")
        )
        .toDF(*DOC_KEY, *_LINE_COLUMNS)
    )


def _find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Collect each document's ``lines`` seen in an earlier one, with their first occurrence."""
    line_stats = materialize(
        lines.groupBy("hash", "chars")
        .agg(
            count("*").alias("count"),
            F.min(struct(*DOC_KEY, "rank")).alias("first"),
            (-F.min(struct(*DOC_KEY, (-col("rank")).alias("rank"))).rank).alias(
                "last_rank"
            ),
            F.max("doc").alias("last_doc"),
        )
        .filter(col("first.doc") < col("last_doc"))
    )
    line = struct(
        *_LINE_COLUMNS,
        col("count").alias("frequency"),
        col("first.doc").alias("holder"),
        col("first.digest").alias("holder_digest"),
        col("first.rank").alias("first_rank"),
        "last_rank",
    )
    return (
        salted_join(lines, line_stats, ["hash", "chars"], "doc", key_counts=line_stats)
        .filter(struct("first.doc", "first.digest") < struct(*DOC_KEY))
        .groupBy(*DOC_KEY)
        .agg(sort_array(collect_set(line)).alias("lines"))
    )


def _build_candidate_pairs(
    duplicate_lines: DataFrame, min_block_chars: int
) -> DataFrame:
    """Return one row per segment of ``lines``, with its ``partner`` and the ``runs`` to look up."""
    segments_udf = make_arrow_udf(
        _find_candidate_segments, _SEGMENTS_SCHEMA, min_chars=min_block_chars
    )
    return (
        duplicate_lines.filter(
            aggregate("lines.chars", lit(0), lambda acc, x: acc + x) >= min_block_chars
        )
        .select("*", inline(segments_udf("lines")))
        .withColumn(
            "lines", F.slice("lines", col("start") + 1, col("stop") - col("start"))
        )
    )


def _find_candidate_segments(lines: list[tuple], min_chars: int) -> list[tuple]:
    """Group nearby runs with the same partner into segments, with their rank range in it."""
    segments_by_partner = defaultdict(list)
    for start, stop in sorted(set(_find_minimal_blocks(lines, min_chars))):
        anchor = max(
            lines[start:stop], key=lambda x: (x.holder, x.holder_digest, -x.frequency)
        )
        segments = segments_by_partner[anchor.holder, anchor.holder_digest]
        if not segments or start > segments[-1][-1].stop + _MAX_GAP:
            segments.append([])
        segments[-1].append(
            _CandidateMatch(start, stop, anchor.first_rank, anchor.last_rank)
        )
    return [
        (*key, *_merge_candidates(seg))
        for key, segments in segments_by_partner.items()
        for seg in segments
    ]


def _merge_candidates(candidates: list[_CandidateMatch]) -> tuple:
    """Return the candidates' bounds in both documents, and their runs relative to the first."""
    starts, stops, first_ranks, last_ranks = zip(*candidates)
    runs = [(start - starts[0], stop - starts[0]) for start, stop in zip(starts, stops)]
    return starts[0], max(stops), min(first_ranks), max(last_ranks), runs


def _find_minimal_blocks(
    lines: list[tuple], min_chars: int
) -> Iterator[tuple[int, int]]:
    """Yield the shortest contiguous runs of at least ``min_chars`` starting or ending at each line."""
    prefix_sums = list(accumulate((line.chars for line in lines), initial=0))
    for _, indices in groupby(range(len(lines)), lambda i: lines[i].rank - i):
        run = list(indices)
        for i in run:
            stop = bisect_left(prefix_sums, prefix_sums[i] + min_chars)
            if stop <= run[-1] + 1:
                yield i, stop
            start = bisect_right(prefix_sums, prefix_sums[i + 1] - min_chars) - 1
            if run[0] <= start < i:
                yield start, i + 1


def _compare_with_source(
    lines: list[tuple], runs: list[tuple], source: list[tuple], min_chars: int
) -> list[tuple]:
    """Return the blocks found in ``source`` with their source line, and hashes of unmatched runs."""
    doc_hashes, source_hashes = (
        tuple(line.hash for line in side) for side in (lines, source)
    )
    blocks = _find_aligned_blocks(lines, align(doc_hashes, source_hashes), min_chars)
    aligned_until = {i: stop for start, stop, _ in blocks for i in range(start, stop)}
    unaligned = [run for run in runs if aligned_until.get(run.start, 0) < run.stop]
    source_offsets = (
        {source_hashes[a:b]: a for a, b in _find_minimal_blocks(source, min_chars)}
        if unaligned
        else {}
    )

    unmatched, match_stop = [], 0
    for start, stop in unaligned:
        if stop <= match_stop:
            continue
        if (source_start := source_offsets.get(doc_hashes[start:stop])) is None:
            run_digest = hashlib.md5(array("q", doc_hashes[start:stop])).digest()
            unmatched.append(
                (lines[start].number, lines[stop - 1].number, None, run_digest)
            )
            continue
        match_stop = stop
        max_stop = min(len(doc_hashes), len(source_hashes) - source_start + start)
        while (
            match_stop < max_stop
            and lines[match_stop].rank == lines[match_stop - 1].rank + 1
            and doc_hashes[match_stop]
            == source_hashes[source_start + match_stop - start]
        ):
            match_stop += 1
        blocks.append((start, match_stop, source_start))
    return unmatched + [
        (lines[start].number, lines[stop - 1].number, source[source_start].number, None)
        for start, stop, source_start in blocks
    ]


def _find_aligned_blocks(
    lines: list[tuple], matches: list[Match], min_chars: int
) -> list[tuple]:
    """Return (start, stop, source start) for each contiguous match of at least ``min_chars``."""
    indexed_matches = [
        (i, doc_index, source_index)
        for i, (doc_index, source_index) in enumerate(matches)
    ]
    blocks = []
    for _, run in groupby(
        indexed_matches,
        lambda match: (lines[match[1]].rank - match[0], match[2] - match[0]),
    ):
        _, doc_indices, source_indices = zip(*run)
        if sum(lines[i].chars for i in doc_indices) >= min_chars:
            blocks.append((doc_indices[0], doc_indices[-1] + 1, source_indices[0]))
    return blocks


def _removed_line_numbers() -> Column:
    line_numbers = transform(
        "blocks", lambda block: sequence(block.first_line, block.last_line)
    )
    return array_distinct(flatten(line_numbers))


def _remaining_text() -> Column:
    def join_remaining(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), _removed_line_numbers()
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    text = col("row.text")
    return when(col("blocks").isNull(), text).otherwise(
        bind_once(split(text, "\n"), join_remaining)
    )
