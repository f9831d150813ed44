"""Tests for patience diff alignment and cross-document deduplication of line blocks."""

import random
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from petrilab.llm.line_dedup import find_common_blocks, remove_common_blocks
from petrilab.llm.patience import align
from petrilab.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import make_documents, random_text
from tests.support import assert_rows

A, B, C, D, E = (random_text(name, 30) for name in "abcde")


def assert_deduplicated(spark, cases, **options):
    inputs, expected = (
        [lines and "\n".join(lines) for lines in docs] for docs in zip(*cases)
    )
    assert_rows(
        remove_common_blocks(make_documents(spark, inputs), **options),
        enumerate(expected),
    )


def test_patience_diff_prefers_unique_elements_over_longer_repeated_run():
    assert align("U..", "..U") == [(0, 2)]
    assert align("aXbYc", "zXYbw") in ([(1, 1), (3, 2)], [(1, 1), (2, 3)])
    assert align("1aab2", "3aab4") == [(1, 1), (2, 2), (3, 3)]
    assert align("1aa2", "3aa4") == [(1, 1), (2, 2)]
    assert align("", "abc") == []


@given(st.text("abcdef", max_size=25), st.text("abcdef", max_size=25))
def test_alignment_is_strictly_increasing_with_no_common_elements_in_gaps(left, right):
    matches = align(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    for (a, b), (c, d) in pairwise([(-1, -1), *matches, (len(left), len(right))]):
        assert a < c and b < d
        assert not set(left[a + 1 : c]) & set(right[b + 1 : d])


def test_removes_aligned_blocks_from_later_document(spark):
    cases = [
        ([A, "menu", "", B, C], [A, "menu", "", B, C]),
        ([A, "menu", "", B, C], [""]),
        ([D, "menu", "own"], [D, "menu", "own"]),
        (["new", A, " ", "menu", "edited", C, ""], ["new", "edited", ""]),
        ([B, "between", D, E], ["between", E]),
        (None, None),
    ]
    assert_deduplicated(spark, cases)


def test_removes_short_lines_only_if_block_meets_min_length_in_both_documents(spark):
    cases = [
        (["one", "two", "six", "gap", "ten"], ["one", "two", "six", "gap", "ten"]),
        (["x", "one", "two", "six", "y"], ["x", "y"]),
        (["two", "six", "ten"], ["two", "six", "ten"]),
        (["one", "two"], ["one", "two"]),
    ]
    assert_deduplicated(spark, cases, min_block_chars=9)


def test_selects_source_by_rare_line_and_removes_all_duplicates(spark, as_if_large):
    page = "header\nrare\nfooter"
    docs = make_documents(spark, ["header\nfirst\nfooter", *[page] * 3000])
    rows = find_common_blocks(docs, min_block_chars=10).collect()
    assert sorted(row.doc_id for row in rows if row.text) == [0, 1]
    assert {tuple(block) for row in rows for block in row.blocks} == {(0, 2, 1, 0)}


def test_aligns_each_excerpt_of_long_document_to_its_source_line(spark, as_if_large):
    lines = [f"line {i:05}" for i in range(20_000)]
    excerpts = [f"own {i}\n{lines[i]}\n{lines[i + 1]}" for i in range(0, 20_000, 2)]
    result = find_common_blocks(
        make_documents(spark, ["\n".join(lines), *excerpts]), 20
    )
    actual = result.filter("doc_id > 0").select("text", "blocks.source_line")
    assert_rows(actual, [(f"own {i}", [i]) for i in range(0, 20_000, 2)])


def test_removes_reordered_and_repeated_blocks(spark):
    cases = [
        ([A, B, C], [A, B, C]),
        ([C, "x", B, "y", A], ["x", "y"]),
        ([A, "z", A, A], ["z"]),
    ]
    assert_deduplicated(spark, cases)


def test_removes_block_whose_lines_first_appear_in_separate_documents(spark):
    cases = [
        (["home", "x"], ["home", "x"]),
        (["y", "about"], ["y", "about"]),
        (["home", "about", "first"], ["home", "about", "first"]),
        (["second", "home", "", "about"], ["second"]),
    ]
    assert_deduplicated(spark, cases, min_block_chars=9)


@pytest.mark.parametrize(
    ("n_lines", "most_lines", "min_chars"), [(6, 12, 14), (400, 150, 7)]
)
def test_line_dedup_matches_brute_force_on_random_documents(
    spark, as_if_large, n_lines, most_lines, min_chars
):
    rng = random.Random(n_lines)
    lines = ["", *(str(i).ljust(rng.randint(1, 8), ".") for i in range(n_lines))]
    texts = [[]]
    for _ in range(120):
        new_lines = rng.choices(lines, k=rng.randint(0, most_lines))
        source_lines = rng.choice(texts)
        start = rng.randint(0, len(source_lines))
        texts.append(new_lines[::2] + source_lines[start : start + 8] + new_lines[1::2])
    docs = [(rng.randrange(80), "\n".join(text)) for text in texts]
    docs_df = create_literal_df(spark, docs + docs[:5], "doc_id bigint, text string")
    rows = remove_common_blocks(docs_df, min_chars).collect()
    expected = [
        (doc[0], x)
        for doc, x in zip(docs, brute_force.deduplicate_lines(docs, min_chars))
    ]
    assert sorted((row.doc_id, row.text.split()) for row in rows) == sorted(
        expected + expected[:5]
    )
