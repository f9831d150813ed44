"""Tests that compare each corpus job with brute-force results on sample, edge-case and empty data."""

import hashlib
import math
import os
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from zlib import crc32

from tokenizers import Tokenizer

from petrilab.llm import queries
from tests.llm import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_physical_plan,
    read_table_rows,
)


def collect_records(df):
    return df.toArrow().to_pylist()


def assert_row_per_document(rows, root):
    id_counts = Counter(doc["doc_id"] for doc in read_table_rows(root, "documents"))
    assert Counter(row["doc_id"] for row in rows) == id_counts


def test_line_dedup_removes_only_blocks_found_in_earlier_documents(spark, root):
    rows = collect_records(queries.aligned_line_dedup(spark, root))
    assert_row_per_document(rows, root)
    texts_by_id = defaultdict(list)
    for doc in read_table_rows(root, "documents"):
        texts_by_id[doc["doc_id"]].append(doc["text"])

    def get_non_blank_lines(text, start, stop=None):
        return [line for line in (text or "").split("\n")[start:stop] if line.strip()]

    def is_valid_dedup(text, row):
        removed_indices = set()
        for block in row["blocks"]:
            lines = get_non_blank_lines(
                text, block["first_line"], block["last_line"] + 1
            )
            sources = [
                get_non_blank_lines(x, block["source_line"])
                for x in texts_by_id[block["source_id"]]
            ]
            if sum(map(len, lines)) < 100 or lines not in [
                x[: len(lines)] for x in sources
            ]:
                return False
            assert block["source_id"] < brute_force.order_of(row)
            removed_indices.update(range(block["first_line"], block["last_line"] + 1))
        remaining_text = text and "\n".join(
            x for i, x in enumerate(text.split("\n")) if i not in removed_indices
        )
        return (remaining_text, len(removed_indices)) == (
            row["text"],
            row["n_removed_lines"],
        )

    assert all(
        any(is_valid_dedup(text, row) for text in texts_by_id[row["doc_id"]])
        for row in rows
    )
    ids_by_text = defaultdict(set)
    for row in rows:
        ids_by_text[row["text"] or ""].add(row["doc_id"])
    assert all(len(ids) == 1 for text, ids in ids_by_text.items() if len(text) > 200)


def test_contamination_matches_brute_force(spark, root):
    result = queries.benchmark_contamination(spark, root)
    min_id_by_text = {}
    for item in sorted(
        read_table_rows(root, "benchmark"), key=lambda x: x["item_id"] is None
    ):
        current_id = min_id_by_text.setdefault(item["text"], item["item_id"])
        min_id_by_text[item["text"]] = (
            current_id if item["item_id"] is None else min(current_id, item["item_id"])
        )

    def get_expected_overlaps(text):
        item_offsets = (
            (min_id_by_text[x], brute_force.find_overlap_offsets(text, x))
            for x in min_id_by_text
        )
        return frozenset(
            (item_id, offset) for item_id, offsets in item_offsets for offset in offsets
        )

    def get_actual_overlaps(row):
        assert row["contaminated"] == bool(row["overlaps"])
        return frozenset(
            (x["item_id"], x["doc_start"] - x["item_start"]) for x in row["overlaps"]
        )

    expected = Counter(
        (x["doc_id"], get_expected_overlaps(x["text"]))
        for x in read_table_rows(root, "documents")
    )
    assert (
        Counter(
            (row["doc_id"], get_actual_overlaps(row)) for row in collect_records(result)
        )
        == expected
    )


def test_packing_includes_every_token_once_with_near_optimal_sequence_count(
    spark, root
):
    result = queries.packed_sequences(spark, root)
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.TOKENIZER_FILE}"
    )
    expected = []
    for doc in read_table_rows(root, "documents"):
        token_ids = tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids
        expected += brute_force.pieces(doc["doc_id"], [*token_ids, 1], 4096)
    assert_rows(
        result.select("doc_id", "piece", "start", "length", "ids_crc32"), expected
    )

    sequences = defaultdict(list)
    for row in collect_records(result):
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert [*offsets, sum(lengths)] == list(accumulate(lengths, initial=0))
        assert sum(lengths) <= 4096
    assert len(sequences) <= math.ceil(sum(piece[3] for piece in expected) / 4096) + 1


def test_simhash_groups_match_brute_force(spark, root):
    expected = brute_force.simhash_groups(read_table_rows(root, "documents"))
    assert_rows(queries.simhash_groups(spark, root), expected)


def test_repeated_spans_match_brute_force(spark, root):
    expected = brute_force.repeated_spans(read_table_rows(root, "documents"))
    assert_rows(queries.repeated_spans(spark, root), expected)


def test_detects_licence_notices_without_false_positives(spark, root):
    keywords = {
        "Apache": "apache",
        "CC-BY-NC": "by-nc",
        "GPL": "general",
        "MIT": "released",
        "proprietary": "reserved",
    }
    result = queries.licence_notices(spark, root)
    expected = [
        (
            doc["doc_id"],
            [
                family
                for family, keyword in keywords.items()
                if keyword in (doc["text"] or "").lower()
            ],
        )
        for doc in read_table_rows(root, "documents")
    ]
    assert_rows(result.select("doc_id", "families"), expected)
    assert not any(
        operator in get_physical_plan(result)
        for operator in ("Python", "Arrow", "Pandas")
    )


def test_quality_counts_match_python_and_sql_references(spark, root):
    result = queries.quality_verdicts(spark, root)
    counts_df = result.drop("kept", "outlying")
    docs = read_table_rows(root, "documents")
    assert_rows(
        counts_df,
        [(doc["doc_id"], *brute_force.quality_counts(doc["text"])) for doc in docs],
    )
    sql = Path(queries.__file__).with_name("quality_counts.sql").read_text()
    assert_matches_sql(counts_df, sql, root)
    assert all(
        x["kept"] == (not x["base_failed"] and not x["outlying"])
        for x in collect_records(result)
    )


def test_quality_rules_agree_with_held_out_labels(spark, sample):
    is_high_quality = {
        label["doc_id"]: label["quality"] == 1
        for label in read_table_rows(sample, "labels")
    }
    rows = collect_records(
        queries.quality_verdicts(spark, sample).filter("NOT base_failed")
    )
    confusion_matrix = Counter(
        (is_high_quality[x["doc_id"]], x["kept"])
        for x in rows
        if x["doc_id"] in is_high_quality
    )
    assert confusion_matrix[True, False] <= 0.01 * confusion_matrix[True, True]
    assert confusion_matrix[False, True] <= 0.1 * confusion_matrix[False, False]


def test_importance_sample_keeps_highest_sampling_keys(spark, root):
    rows = collect_records(queries.importance_sample(spark, root))
    assert_row_per_document(rows, root)
    min_sampled_key = min(
        (row["sampling_key"] for row in rows if row["kept"]), default=math.inf
    )
    assert all(
        row["kept"] == ((row["sampling_key"] or -math.inf) >= min_sampled_key)
        for row in rows
    )
    n_blank = sum(
        not (doc["text"] or "").strip() for doc in read_table_rows(root, "documents")
    )
    assert sum(row["log_weight"] is None for row in rows) == n_blank


def test_shard_slots_are_contiguous_and_resharding_moves_rows_only_to_new_shard(
    spark, root
):
    result = queries.document_shards(spark, root)
    texts = [
        (doc["doc_id"], (doc["text"] or "").encode())
        for doc in read_table_rows(root, "documents")
    ]
    expected = [(doc_id, len(data) + 16, crc32(data), "key") for doc_id, data in texts]
    assert_rows(result.select("doc_id", "size", "text_crc32", "law"), expected)
    assert result.dtypes[4:] == [
        ("shard", "int"),
        ("slot", "bigint"),
        ("grown_shard", "int"),
    ]

    slots_by_shard = defaultdict(list)
    shard_by_id = {}
    for row in collect_records(result):
        slots_by_shard[row["shard"]].append(row["slot"])
        assert shard_by_id.setdefault(row["doc_id"], row["shard"]) == row["shard"]
        assert row["shard"] in range(40) and row["grown_shard"] in (row["shard"], 40)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
