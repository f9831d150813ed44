"""Test that SimHash tiling and bucketing preserve connectivity and components span long chains."""

import random
from itertools import pairwise

import numpy as np
import pytest

from petrilab.llm import components
from petrilab.llm.components import EDGE_SCHEMA, contract_to_stars, connected_components
from petrilab.llm.simhash import (
    SimHashConfig,
    find_near_duplicate_edges,
    drop_near_duplicates,
)
from petrilab.sources.literals import create_literal_df
from tests.llm import brute_force
from tests.llm.corpora import random_text
from tests.support import assert_rows


def non_root_members(roots):
    return [(node, root) for node, root in roots.items() if node != root]


@pytest.mark.parametrize(
    "text", ["", " \n", "A", "É b\x0bC", "a b c d", random_text(1, 40_000)], ids=len
)
def test_fingerprint_matches_reference(text):
    assert SimHashConfig().fingerprint(
        text.encode()
    ) % 2**64 == brute_force.fingerprint(text)


@pytest.mark.parametrize(
    "simhash",
    [
        SimHashConfig(tile_rows=4),
        SimHashConfig(tile_rows=2, bucket_rows=8),
        SimHashConfig(radius=1, bucket_rows=50),
        SimHashConfig(radius=7, bucket_rows=1),
    ],
)
def test_edges_yield_same_components_as_all_pairs_comparison(spark, simhash):
    rng = random.Random(1)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(500):
        flipped_bits = rng.sample(range(64), rng.randint(1, simhash.radius + 2))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = {value - 2**64 * (value >> 63) for value in fingerprints}
    df = create_literal_df(spark, zip(signed_fingerprints), "fingerprint bigint")
    expected = non_root_members(
        brute_force.hamming_components(signed_fingerprints, simhash.radius)
    )
    assert_rows(connected_components(find_near_duplicate_edges(df, simhash)), expected)


def test_connected_components_of_long_chain_and_large_star(spark, as_if_large):
    chain = random.Random(2).sample(range(1000), 1000)
    edges = [*pairwise(chain), *((9999, node) for node in range(2000, 4000))]
    edges_df = create_literal_df(
        spark, [sorted(edge, reverse=True) for edge in edges], EDGE_SCHEMA
    )
    nodes = {node for edge in edges for node in edge}
    assert_rows(
        connected_components(edges_df),
        non_root_members(brute_force.smallest_reachable(nodes, edges)),
    )


def test_star_contraction_preserves_connectivity_when_edge_buffer_is_full(monkeypatch):
    monkeypatch.setattr(components, "_LINKS_IN_MEMORY", 16)
    batches = np.random.default_rng(0).integers(0, 300, (40, 2, 5))
    star_edges = [
        tuple(row.values())
        for x in contract_to_stars(map(tuple, batches))
        for row in x.to_pylist()
    ]
    input_edges = [edge for batch in batches for edge in zip(*batch.tolist())]
    nodes = set(range(300))
    expected = brute_force.smallest_reachable(nodes, input_edges)
    assert brute_force.smallest_reachable(nodes, star_edges) == expected


def test_drop_near_duplicates_keeps_only_first_row_per_group(spark):
    text = random_text(1, 2000)
    expected = [
        (3, text + " more"),
        (3, "different"),
        (6, None),
        (None, "no id at all"),
    ]
    rows = [
        *expected,
        *expected,
        (None, text),
        (7, ""),
        *((i, text.upper()) for i in range(10, 300)),
    ]
    assert_rows(
        drop_near_duplicates(create_literal_df(spark, rows, "doc_id int, text string")),
        expected,
    )
