"""Tests for bin-packing lower bounds, cross-partition exchanges and the text-to-sequence round trip."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from petrilab.llm.bins import pack_best_fit, bin_count_lower_bound
from petrilab.llm.packing import pack_sequences
from petrilab.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from petrilab.sources.literals import create_literal_df
from tests.llm.corpora import make_documents, random_text
from tests.support import assert_rows, collect_tuples


def pieces(spark, lengths):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    return create_literal_df(spark, rows, "doc_id bigint, piece int, length bigint")


def optimal_bin_count(lengths, capacity):
    states = {()}
    for length in lengths:
        states = {
            tuple(sorted((*loads[:i], load + length, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        }
    return min(map(len, states))


@settings(max_examples=300)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8), st.integers(20, 23))
def test_lower_bound_never_exceeds_optimum(lengths, capacity):
    sorted_lengths = np.array(sorted(lengths, reverse=True))
    bins = pack_best_fit(sorted_lengths, capacity)
    assert np.bincount(bins, sorted_lengths).max() <= capacity
    volume_bound = -(-sum(lengths) // capacity)
    assert (
        volume_bound
        <= bin_count_lower_bound(sorted_lengths, capacity)
        <= optimal_bin_count(lengths, capacity)
        <= len(set(bins))
    )


def test_lower_bound_is_tighter_than_volume_bound():
    assert bin_count_lower_bound(np.full(30, 34), 100) == 15
    assert bin_count_lower_bound(np.array([70] * 10 + [40] * 10), 100) == 15


def test_exchanges_reduce_sequence_count_and_result_is_independent_of_partitioning(
    spark,
):
    rng = random.Random(3)
    pieces_df = pieces(spark, [rng.randint(15, 55) for _ in range(400)])
    baseline = pack_sequences(pieces_df, 100, pieces_per_partition=25, max_exchanges=0)
    improved = pack_sequences(pieces_df, 100, pieces_per_partition=25)

    def count_sequences(packing):
        return len({row.sequence_id for row in packing.pieces.collect()})

    certificates = improved.certificates.collect()
    assert sum(
        row.n_sequences for row in certificates if row.exchange == 0
    ) == count_sequences(baseline)
    assert all(row.lower_bound <= row.n_sequences for row in certificates)
    assert count_sequences(improved) < count_sequences(baseline)
    sequence_lengths = improved.pieces.groupBy("sequence_id").sum("length")
    assert max(length for _, length in collect_tuples(sequence_lengths)) <= 100
    repartitioned = pack_sequences(
        pieces_df.repartition(7), 100, pieces_per_partition=25
    )
    assert_rows(repartitioned.pieces, collect_tuples(improved.pieces))


@pytest.mark.parametrize("length", [0, 101, None])
def test_rejects_piece_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_sequences(pieces(spark, [5, length]), 100)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_document_tokens_round_trip_through_packed_sequences(spark, name):
    symbols = [
        *map(chr, range(0x250)),
        *"est .,'" * 60,
        "\u0301",
        "Σ",
        "中",
        "<|endoftext|>",
    ]
    texts = [
        random_text(1, 200),
        None,
        "".join(random.Random(0).choices(symbols, k=9000)),
        "It's ΟΔΟΣ",
    ]
    packing = pack_sequences(
        tokenize_into_pieces(
            make_documents(spark, texts), resolve_tokenizer_path(name), 1, 64
        ),
        64,
    )
    sequences = {
        x.sequence_id: np.frombuffer(x.ids, "<u4")
        for x in packing.sequences().collect()
    }
    restored = [[] for _ in texts]
    for row in packing.pieces.orderBy("doc_id", "piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert restored == [[*encoding.ids, 1] for encoding in encodings]
