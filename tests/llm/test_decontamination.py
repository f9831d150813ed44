"""Tests that spaced seeds find all overlaps within the mismatch tolerance and verification rejects the rest."""

from itertools import combinations

import pytest

from petrilab.llm import decontamination
from petrilab.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import make_documents, random_text
from tests.support import assert_rows

BENCHMARK_ITEM = [f"w{i}" for i in range(30)]


def make_benchmark(spark, *items):
    return make_documents(spark, map(" ".join, items)).withColumnRenamed(
        "doc_id", "item_id"
    )


def replace_words(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


@pytest.mark.parametrize("max_broadcast", [0, 10**6])
def test_matches_with_three_substitutions_but_not_four(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_SEEDS", max_broadcast)
    cases = [*combinations(range(13), 3), *combinations(range(13), 4)]
    docs = make_documents(
        spark, [replace_words(BENCHMARK_ITEM[5:18], positions) for positions in cases]
    )
    result = find_contamination(docs, make_benchmark(spark, BENCHMARK_ITEM)).select(
        "doc_id", "contaminated"
    )
    assert_rows(result, [(i, len(positions) == 3) for i, positions in enumerate(cases)])


def test_locates_overlap_without_exact_five_gram_match(spark):
    text = f"{random_text(1, 7)} {replace_words(BENCHMARK_ITEM, range(4, 30, 5)).upper()}! {random_text(2, 5)}"
    rows = find_contamination(
        make_documents(spark, [text]), make_benchmark(spark, BENCHMARK_ITEM)
    ).collect()
    assert [tuple(overlap) for overlap in rows[0].overlaps] == [(0, 7, 0, 29, 5)]


def test_short_items_require_full_match_and_items_below_min_length_are_ignored(spark):
    items = make_benchmark(spark, BENCHMARK_ITEM[:9], BENCHMARK_ITEM[20:27])
    texts = [
        f"a {' '.join(BENCHMARK_ITEM[:9])} b",
        " ".join(BENCHMARK_ITEM[:7]),
        " ".join(BENCHMARK_ITEM[20:27]),
        None,
    ]
    assert_rows(
        drop_contaminated(make_documents(spark, texts), items),
        list(enumerate(texts))[1:],
    )


def test_long_item_in_long_document_yields_single_overlap(spark):
    words = random_text(1, 100_000).split()
    docs = make_documents(spark, [" ".join(words)])
    items = make_benchmark(spark, words[5000:20_000])
    overlaps = find_contamination(docs, items).first().overlaps
    assert list(map(tuple, overlaps)) == [(0, 5000, 0, 15_000, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        MatchConfig(masks=("11111",))
