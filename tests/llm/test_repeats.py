"""Test maximal repeats and their removal against brute-force substring and window enumeration."""

import hashlib
import random
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from petrilab.llm import suffix_arrays
from petrilab.llm.passages import find_candidate_passages
from petrilab.llm.repeats import RepeatSearchConfig, remove_repeats, find_repeat_groups
from petrilab.llm.suffix_arrays import EnhancedSuffixArray
from tests.llm import brute_force
from tests.llm.corpora import make_documents, random_text


def assert_removal_matches_brute_force(spark, texts, config):
    def summarize_row(row):
        n_removed = sum(span.end - span.start for span in row.removed)
        digest = hashlib.sha256(row.kept).hexdigest()
        return row.doc_id, row.n_bytes, n_removed, len(row.removed), digest

    docs = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    rows = remove_repeats(make_documents(spark, texts), config).collect()
    assert sorted(map(summarize_row, rows)) == brute_force.repeated_spans(
        docs, config.min_length
    )


def groups(spark, texts, config):
    occurrences_by_group = defaultdict(set)
    for row in find_repeat_groups(make_documents(spark, texts), config).collect():
        text = texts[row.doc_id][row.start : row.start + row.length]
        occurrences_by_group[row.group_id, text].add((row.doc_id, row.start))
    assert len({group_id for group_id, _ in occurrences_by_group}) == len(
        occurrences_by_group
    )
    return {
        text: occurrences for (_, text), occurrences in occurrences_by_group.items()
    }


def make_overlapping_texts(seed, n_texts):
    rng = random.Random(seed)
    texts = [random_text(seed, 60)]
    for i in range(n_texts):
        parts = [random_text((seed, i), 6), "ab" * rng.randrange(90)]
        for source in rng.choices(texts, k=3):
            start = rng.randrange(len(source))
            parts.append(source[start : start + rng.randrange(150)])
        texts.append("".join(rng.sample(parts, len(parts))))
    return rng.sample(texts, len(texts))


@settings(max_examples=300)
@given(
    st.lists(st.text("ab\0", max_size=14).map(str.encode), min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_interval_tree_finds_all_maximal_repeats_and_occurrences(texts, min_length):
    index = EnhancedSuffixArray(texts, np.arange(len(texts)), min_length)
    actual = {}
    for length, start, stop, _ in index.maximal_repeats():
        occurrences = list(
            zip(index.passages[start:stop].tolist(), index.offsets[start:stop].tolist())
        )
        actual[texts[occurrences[0][0]][occurrences[0][1] :][:length]] = set(
            occurrences
        )
    assert actual == brute_force.maximal_repeats(texts, min_length)


def test_index_too_large_for_bit_packing_finds_same_repeats(monkeypatch):
    def compute_repeats():
        texts = [text.encode() for text in make_overlapping_texts(3, 20)]
        index = EnhancedSuffixArray(texts, np.arange(len(texts)), 20)
        return (
            index.passages.tolist(),
            index.offsets.tolist(),
            list(index.maximal_repeats()),
        )

    packed_result = compute_repeats()
    monkeypatch.setattr(suffix_arrays, "_WORD_BITS", 0)
    assert packed_result[-1] and compute_repeats() == packed_result


@pytest.mark.parametrize(
    "search",
    [
        RepeatSearchConfig(),
        RepeatSearchConfig(20, shard_bytes=3000, route_bytes=2**17),
        RepeatSearchConfig(21, shard_bytes=5000, route_bytes=2**10),
        RepeatSearchConfig(1),
    ],
)
def test_removal_matches_brute_force_across_routing_configs(spark, search):
    assert_removal_matches_brute_force(spark, make_overlapping_texts(1, 120), search)


def test_matches_require_fifty_bytes_and_respect_document_boundaries(spark):
    first = random_text(1, 30)
    second = random_text(2, 30)
    texts = [
        first,
        second,
        f"<{first[3:53]}>",
        f"[{first[60:109]}]",
        first[-30:] + second[:30],
    ]
    rows = remove_repeats(make_documents(spark, texts)).orderBy("doc_id").collect()
    assert [bytes(row.kept).decode() for row in rows] == [*texts[:2], "<>", *texts[3:]]


def test_long_text_is_matched_across_section_boundary(spark):
    long_text = random_text(1, 200_000)
    texts = [
        long_text[2**20 - 25 : 2**20 + 25],
        long_text,
        "é" + long_text[2**20 - 900 : 2**20 + 900],
    ]
    assert_removal_matches_brute_force(spark, texts, RepeatSearchConfig())


def test_long_periodic_texts_produce_few_distinct_passages(spark):
    docs_df = make_documents(
        spark, ["word " * 1_000_000, "a " + "word " * 900_000 + "end"]
    )
    texts_df = docs_df.selectExpr(
        "doc_id AS doc", "0L AS digest", "binary(text) AS data"
    )
    passages_df = find_candidate_passages(
        texts_df, *astuple(RepeatSearchConfig()), cuts_periodic=True
    )
    counts = [row["count"] for row in passages_df.groupBy("data").count().collect()]
    assert len(counts) < 20 and sum(counts) < 100_000
    assert remove_repeats(docs_df).filter("doc_id = 1").first().kept == b"aend"


@pytest.mark.parametrize("route_bytes", [2**22, 2**9, 2**7])
def test_groups_are_maximal_and_complete_regardless_of_routing(spark, route_bytes):
    passage = random_text(1, 40)
    other = random_text(2, 20)
    texts = [
        f"A{passage}B",
        f"CC{passage}D{other}E",
        f"{passage}F{passage}",
        f"G{other}",
        "alone",
    ]
    assert groups(spark, texts, RepeatSearchConfig(route_bytes=route_bytes)) == {
        passage: {(0, 1), (1, 2), (2, 0), (2, len(passage) + 1)},
        other: {(1, len(passage) + 3), (3, 1)},
    }


def test_groups_list_all_occurrences_and_cover_every_shared_window(spark):
    texts = make_overlapping_texts(2, 25)
    actual = groups(spark, texts, RepeatSearchConfig(shard_bytes=2000))

    def find_occurrences(repeat):
        starts = (
            (doc_id, i) for doc_id, text in enumerate(texts) for i in range(len(text))
        )
        return {
            (doc_id, i) for doc_id, i in starts if texts[doc_id].startswith(repeat, i)
        }

    assert all(
        occurrences == find_occurrences(repeat)
        for repeat, occurrences in actual.items()
    )
    windows = {text[i : i + 50] for text in texts for i in range(len(text) - 49)}
    shared_windows = {
        window for window in windows if sum(window in text for text in texts) > 1
    }
    assert {
        repeat[i : i + 50] for repeat in actual for i in range(len(repeat) - 49)
    } == shared_windows
