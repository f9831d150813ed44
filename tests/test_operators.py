"""Tests for the operators' large-data code paths, forced to run on small tables."""

import csv
import gzip
import hashlib
import io
import random
import tarfile

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_first,
    desc_nulls_last,
    least,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from petrilab.functions.windows import running_sum, trailing_mean
from petrilab.operators import (
    apply,
    archives,
    bootstrap,
    contents,
    documents,
    neighbours,
    ordering,
)
from petrilab.operators.objects import ListingSpec, list_objects
from petrilab.operators.partitioning import salted_join
from petrilab.operators.phrases import merge_phrases
from petrilab.operators.profiles import profile_columns
from petrilab.operators.reshape import long_to_wide, wide_to_long
from petrilab.operators.term_vectors import IdfLookup, pack_term_counts
from petrilab.operators.terms import tf_idf
from petrilab.operators.tiles import sparse_cosines
from petrilab.sources.literals import create_literal_df
from tests import brute_force
from tests.support import (
    assert_rows,
    measure_shuffle_bytes,
    make_tar,
    make_tar_gz,
    collect_tuples,
)


@pytest.fixture(scope="module")
def long_series(spark):
    """Skewed data: many short series around one with two thirds of the rows and a long null run."""
    row_id = col("id")
    return spark.range(30_000).select(
        row_id,
        when(row_id % 3 > 0, 50).when(row_id % 99 > 0, row_id % 101).alias("series"),
        when(row_id % 2 == 0, 7).otherwise(row_id % 13).alias("time"),
        when((row_id % 13 > 3) & (row_id % 50 > 0), row_id % 17 - 8).alias("value"),
    )


def make_vector_df(spark, matrix):
    df = create_literal_df(
        spark, enumerate(matrix.tolist()), "id bigint, vector array<double>"
    )
    return df.repartition(3, "id")


def test_row_numbers_match_single_window(long_series):
    order_by = [desc_nulls_last("value"), "id"]
    expected = long_series.withColumn("n", row_number().over(Window.orderBy(*order_by)))
    assert_rows(
        ordering.add_row_numbers(long_series, order_by, "n", start=1),
        collect_tuples(expected),
    )


@pytest.mark.parametrize("by", [[], ["series"]])
def test_running_totals_match_single_window(long_series, by):
    expected_total = running_sum("value", Window.partitionBy(*by).orderBy("time", "id"))
    result_df = ordering.add_running_totals(
        long_series, {"total": "value"}, ["time", "id"], by
    )
    assert_rows(
        result_df, collect_tuples(long_series.withColumn("total", expected_total))
    )


def test_running_totals_support_descending_order_with_nulls(long_series):
    order_by = [desc_nulls_first("series"), "id"]
    expected_total = running_sum("value", Window.orderBy(*order_by))
    result_df = ordering.add_running_totals(long_series, {"total": "value"}, order_by)
    assert_rows(
        result_df, collect_tuples(long_series.withColumn("total", expected_total))
    )


@pytest.mark.parametrize(("by", "n"), [([], 7), (["series"], 3), ([], 1)])
def test_moving_averages_match_single_window(long_series, by, n):
    expected_mean = trailing_mean(
        "value", Window.partitionBy(*by).orderBy("time", "id"), n
    )
    result_df = ordering.add_moving_averages(
        long_series, {"mean": "value"}, ["time", "id"], n, by
    )
    assert_rows(
        result_df, collect_tuples(long_series.withColumn("mean", expected_mean))
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, long_series, how):
    lookup_df = spark.range(90).select(
        col("id").alias("series"), (-col("id")).alias("found")
    )
    joined_df = salted_join(
        long_series, lookup_df, ["series"], "id", how, rows_per_task=200
    )
    assert_rows(joined_df, collect_tuples(long_series.join(lookup_df, "series", how)))


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large):
    skewed_df = spark.range(30_000).withColumn("key", least("id", lit(99)))
    lookup_df = spark.range(100).withColumnRenamed("id", "key")
    joined_df = salted_join(skewed_df, lookup_df, ["key"], "id", rows_per_task=200)
    assert (
        max(
            n
            for _, n in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
        )
        < 20_000
    )


def test_wide_to_long_round_trip(spark):
    wide_df = create_literal_df(
        spark, [(1, 5, None), (2, 6, 7)], "id int, v_a bigint, v_b bigint"
    )
    long_df = wide_to_long(wide_df, ["id"], "level", ["a", "b"], ["v"])
    assert_rows(long_df, [(1, "a", 5), (1, "b", None), (2, "a", 6), (2, "b", 7)])
    assert_rows(
        long_to_wide(long_df, ["id"], "level", "v", {"v_a": "a"}, "rest"),
        collect_tuples(wide_df),
    )


def test_map_groups_keeps_groups_intact_across_arrow_batches(long_series):
    def summarize(group):
        return pd.DataFrame({"n": [len(group)], "ids": [group["id"].sum()]})

    summary_df = apply.map_groups(
        long_series, ["series"], summarize, "n bigint, ids bigint"
    )
    assert_rows(
        summary_df,
        collect_tuples(long_series.groupBy("series").agg(count("*"), F.sum("id"))),
    )


def test_listing_groups_nested_keys_by_common_prefix(spark):
    rows = [("a", key, 1) for key in ("x.txt", "d/y.txt", "d/e/z.txt", "d/e/w.txt")]
    objects_df = create_literal_df(
        spark, rows, "bucket_name string, object_key string, size_bytes bigint"
    )

    def list_entry_names(spec):
        return sorted(
            row.entry_name for row in list_objects(objects_df, [spec]).collect()
        )

    assert list_entry_names(ListingSpec()) == ["d/", "x.txt"]
    assert list_entry_names(ListingSpec("d/")) == ["d/e/", "d/y.txt"]
    assert list_entry_names(ListingSpec("d/e", is_recursive=True)) == [
        "d/e/w.txt",
        "d/e/z.txt",
    ]


def test_profile_distinct_count_ignores_sign_of_nan_and_zero(spark):
    values = [(0.0,), (-0.0,), (float("nan"),), (-float("nan"),), (None,)]
    assert_rows(
        profile_columns(create_literal_df(spark, values, "`a.b` double")),
        [("a.b", 5, 1, 2)],
    )


def test_csv_record_indexes_and_type_inference_span_all_chunks(spark, monkeypatch):
    monkeypatch.setattr(contents, "PIECE_BYTES", 1000)
    numbers = range(1, 3072)
    content = "other,n\n" + "".join(f'"a\nb",{number}\n' for number in numbers)
    files_df = create_literal_df(spark, [(content.encode(),)], "content binary")
    expected = [(0, "n", None), *[(number, str(number), None) for number in numbers]]
    assert_rows(documents.extract_csv_columns(files_df, ["n"]), expected)
    expected_types = [
        (0, "other", len(numbers), "text"),
        (1, "n", len(numbers), "integer"),
    ]
    assert_rows(documents.infer_column_types(files_df), expected_types)


def test_large_archives_are_streamed_in_batches(spark, monkeypatch):
    monkeypatch.setattr(archives, "KEPT_BYTES", 1000)
    monkeypatch.setattr(apply, "BATCH_BYTES", 1000)
    files = [(f"{number}.txt", bytes([number]) * 300) for number in range(50)]
    valid_archive = make_tar_gz(*files)
    # The second archive is deliberately truncated by one byte.
    archives_df = create_literal_df(
        spark,
        [("sound", valid_archive), ("cut", valid_archive[:-1])],
        "name string, content binary",
    )
    entries_df = archives.extract_archives(archives_df).select(
        "name", "member_name", "content"
    )
    assert_rows(
        entries_df, [("cut", None, None), *[("sound", *file) for file in files]]
    )


def test_oversized_entry_reports_size_and_is_not_marked_damaged(spark, monkeypatch):
    monkeypatch.setattr(archives, "MAX_VALUE_BYTES", 1000)
    payload = b"x" * 3_000_000
    archives_df = create_literal_df(
        spark, [(make_tar_gz(("small", b"1"), ("large", payload)),)], "content binary"
    )
    listing_df = archives.list_archives(archives_df).filter("member_index = 1")
    assert_rows(
        listing_df,
        [(1, "large", "file", len(payload), hashlib.md5(payload).hexdigest())],
    )
    entries_df = archives.extract_archives(archives_df).select(
        "kind", "content", "problem"
    )
    assert_rows(
        entries_df, [("file", b"1", None), ("file", None, archives.TOO_LARGE_ERROR)]
    )
    assert_rows(
        archives.archive_texts(archives_df).select("status", "texts"),
        [("too_large", None)],
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 200])
def test_csv_chunks_end_on_record_boundaries(spark, monkeypatch, piece_bytes):
    monkeypatch.setattr(contents, "PIECE_BYTES", piece_bytes)
    rng, buffer = random.Random(0), io.StringIO()
    values = ["".join(rng.choices('aé,"\n\r', k=rng.randrange(6))) for _ in range(300)]
    csv.writer(buffer).writerows([("long\nname", "value"), *enumerate(values)])
    content = ("\ufeff\n\r\n" + buffer.getvalue() + '300,un"quoted\n301,last').encode()

    chunks_df = contents.split_csv_files(
        create_literal_df(spark, [(content,)], "content binary")
    )
    assert (
        max(len(chunk.content) for chunk in chunks_df.collect()) < 2 * piece_bytes + 80
    )
    records_df = documents.extract_csv_columns(chunks_df, ["value"]).filter(
        "record_index > 0"
    )
    actual = [
        row.value for row in records_df.orderBy("piece", "record_index").collect()
    ]
    assert actual == [*values, 'un"quoted', "last"]


def test_overlapping_phrases_are_merged_left_to_right(spark):
    texts = [(0, list("aaaaab")), (1, list("xabab")), (2, [])]
    phrases_df = create_literal_df(
        spark, ["aa", "ab", "ba"], "first_word string, second_word string"
    )
    merged_df = merge_phrases(
        create_literal_df(spark, texts, "id int, words array<string>"), "id", phrases_df
    )
    assert_rows(
        merged_df,
        [(0, ["a_a", "a_a", "a_b"], 3), (1, ["x", "a_b", "a_b"], 2), (2, [], 0)],
    )


def test_corrupt_tar_inside_valid_gzip_is_marked_damaged(spark):
    tar_bytes = make_tar(("a", b"1"), ("b", b"2" * 600))
    offset = 2 * tarfile.BLOCKSIZE
    # Corrupt the second member three ways: overwritten header, truncated header, truncated data.
    corrupt_tars = [
        tar_bytes[:offset] + b"?" * 9000,
        tar_bytes[: offset + 100],
        tar_bytes[: offset + 700],
    ]
    archives_df = create_literal_df(
        spark, [(gzip.compress(content),) for content in corrupt_tars], "content binary"
    )
    assert_rows(
        archives.extract_archives(archives_df).select("kind"), [("damaged",)] * 3
    )


@pytest.mark.parametrize(
    "address", ["file:///no/such/archive.tar.gz", "odd://host/a.tar.gz"]
)
def test_unreachable_storage_raises_instead_of_marking_damaged(spark, address):
    archives_df = create_literal_df(
        spark, [(None, address)], "content binary, address string"
    )
    with pytest.raises(PythonException, match="FileNotFoundError|cannot stream"):
        archives.extract_archives(archives_df).collect()


def test_gzip_lines_are_independent_of_chunk_boundaries(spark, monkeypatch):
    monkeypatch.setattr(contents, "PIECE_BYTES", 5)
    text = "".join(
        random.Random(0).choices(["a", "é", "\n", "\r", "\r\n"], k=3000)
    ).encode()
    files_df = create_literal_df(spark, [(gzip.compress(text),)], "content binary")
    assert [
        row.line for row in archives.read_gzip_lines(files_df).collect()
    ] == brute_force.lines(text)


@pytest.mark.parametrize("values_per_slice", [bootstrap.VALUES_PER_SLICE, 100])
def test_bootstrap_intervals_match_numpy_reference(
    spark, monkeypatch, values_per_slice
):
    monkeypatch.setattr(bootstrap, "VALUES_PER_SLICE", values_per_slice)
    rng = np.random.default_rng(0)
    groups = {"skewed": rng.lognormal(0, 1, 30), "large": rng.exponential(1, 900)}
    groups["tied"] = rng.integers(0, 3, 400).astype(float)
    rows = [(name, value) for name, values in groups.items() for value in values]
    rows += [
        ("pair", 1.0),
        ("pair", 2.0),
        ("one", 5.0),
        ("none", float("nan")),
        (None, 1.0),
    ]

    def compute_intervals(input_rows):
        df = create_literal_df(spark, input_rows, "name string, value double")
        return bootstrap.bootstrap_mean_intervals(df, "name", "value")

    result = collect_tuples(compute_intervals(rows))
    assert_rows(compute_intervals(rows[::-1]), result, tolerance=1e-12)
    stats_by_group = {name: stats for name, *stats in result}
    assert stats_by_group.pop("pair") == [2, 1.5, 1.0, 2.0]
    assert (stats_by_group.pop("one"), stats_by_group.pop("none")) == (
        [1, 5.0, None, None],
        [0, None, None, None],
    )
    for name, (n, mean, *bounds) in stats_by_group.items():
        values = groups[name]
        expected_bounds = np.percentile(
            rng.choice(values, (20_000, n)).mean(axis=1), [2.5, 97.5]
        )
        assert (n, mean) == pytest.approx((len(values), values.mean()))
        assert bounds == pytest.approx(
            expected_bounds, abs=0.5 * values.std(ddof=1) / np.sqrt(n)
        )


def test_sliced_resample_draws_exactly_n_values(spark, monkeypatch):
    monkeypatch.setattr(bootstrap, "VALUES_PER_SLICE", 1)
    df = create_literal_df(
        spark, [("g", 5.0 * i) for i in range(5)], "name string, value double"
    )
    for seed in range(3):
        bounds = bootstrap.bootstrap_mean_intervals(
            df, "name", "value", 0.5, 5, seed
        ).first()[3:]
        assert all(bound.is_integer() for bound in bounds)


@pytest.fixture
def fullest_cells(monkeypatch):
    """Record the largest cell's member count for each call to `search_within_cells`."""
    max_cell_sizes = []
    original_search = neighbours.search_within_cells

    def search_spy(assignments_df, *args):
        cell_sizes_df = assignments_df.filter("is_member").groupBy("cell").count()
        max_cell_sizes.append(max(size for _, size in collect_tuples(cell_sizes_df)))
        return original_search(assignments_df, *args)

    monkeypatch.setattr(neighbours, "search_within_cells", search_spy)
    return max_cell_sizes


def test_finds_similar_documents_sharing_only_low_weight_terms(spark, fullest_cells):
    def make_ring_words(doc_id):
        return [
            f"ring{doc_id}",
            f"ring{(doc_id + 1) % 1500}",
            *(f"own{doc_id}x{n}" for n in range(30)),
        ]

    texts = [(doc_id, make_ring_words(doc_id)) for doc_id in range(1500)]
    for doc_id in (-1, -2):
        high_weight_words = [f"ring{60 * -doc_id + n}" for n in range(60)] * 2
        texts.append((doc_id, high_weight_words + [f"light{n}" for n in range(150)]))
    weights_df = tf_idf(
        create_literal_df(spark, texts, "id bigint, words array<string>"), "id"
    )
    similar_df = neighbours.find_similar_documents(
        weights_df, "id", k=5, min_similarity=0.2
    )
    assert_rows(similar_df.select("query_id", "neighbour_id"), [(-1, -2), (-2, -1)])
    assert max(fullest_cells) < 300


def test_similarity_search_shuffles_few_bytes_per_term(spark):
    words_expr = (
        "transform(sequence(1, 400), n -> concat('w', id DIV 2, 'x', n)) AS words"
    )
    weights_df = tf_idf(spark.range(60).selectExpr("id", words_expr), "id")
    similar_df = neighbours.find_similar_documents(
        weights_df, "id", k=5, min_similarity=0.2
    )
    assert measure_shuffle_bytes(similar_df) < 8 * 60 * 400
    assert_rows(similar_df, [(doc_id, 1, doc_id ^ 1, 1.0) for doc_id in range(60)])


def test_packed_vectors_preserve_term_ids_and_counts_of_any_size(spark):
    term_ids = [2**40, 0, 128, 127]
    tfs = [1, 2**33, 127, 128]
    rows = [(0, [], []), (1, term_ids, tfs), (2, [], []), (3, [5], [1])]
    df = create_literal_df(
        spark, rows, "id int, numbers array<bigint>, tfs array<bigint>"
    ).coalesce(1)
    counts = pack_term_counts(col("numbers"), col("tfs")).alias("counts")
    packed_df = df.select("id", struct(lit(2.0).alias("norm"), counts).alias("vector"))
    vectors = packed_df.toArrow().sort_by("id")["vector"].combine_chunks()
    unit_vectors = (
        IdfLookup(np.array([0, 128]), np.array([2.0, 4.0]))
        .unit_vectors(vectors)
        .to_pylist()
    )
    assert [[tuple(entry.values()) for entry in vector] for vector in unit_vectors] == [
        [],
        [(0, 2**33), (127, 128), (128, 254), (2**40, 2)],
        [],
        [(5, 1)],
    ]


def test_sparse_cosines_sum_common_and_rare_terms():
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((1500, 3000)) < 20 / np.arange(1, 3001)
    matrix = brute_force.normalize_rows(rng.random(nonzero_mask.shape) * nonzero_mask)
    rows = [
        [{"term": i, "weight": row[i]} for i in np.flatnonzero(row)] for row in matrix
    ]
    queries = np.arange(1000)
    members = np.arange(400, 1500)
    errors = (
        sparse_cosines(pa.array(rows), queries, members)
        - matrix[queries] @ matrix[members].T
    )
    assert np.abs(errors[queries[:, None] != members]).max() < 1e-14


def test_search_expands_only_for_vectors_with_too_few_neighbours(spark, fullest_cells):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(25, 32)).repeat(8, axis=0) + rng.normal(size=(200, 32))
    neighbours_df = neighbours.find_approximate_neighbours(
        make_vector_df(spark, matrix), 7, max_mean_loss=0.9
    )
    assert_rows(
        neighbours_df.groupBy("query_id").count(),
        [(query_id, 7) for query_id in range(200)],
    )
    assert len(fullest_cells) > 1 and max(fullest_cells) < 50


@pytest.mark.parametrize(
    "max_broadcast_elements", [neighbours.MAX_BROADCAST_ELEMENTS, 0]
)
def test_exact_neighbours_with_broadcast_and_tiling(
    spark, as_if_large, max_broadcast_elements
):
    matrix = np.random.default_rng(0).normal(size=(90, 5))
    matrix[::3] = matrix[0]
    vectors_df = make_vector_df(spark, matrix)
    cosines = (
        brute_force.normalize_rows(matrix) @ brute_force.normalize_rows(matrix).T
    ).round(12)
    np.fill_diagonal(cosines, -2)
    expected = [
        (query_id, rank, neighbour_id, cosines[query_id, neighbour_id])
        for query_id in range(len(matrix))
        for rank, neighbour_id in enumerate(
            np.argsort(-cosines[query_id], stable=True)[:4].tolist(), 1
        )
    ]
    neighbours_df = neighbours.find_exact_neighbours(
        vectors_df, vectors_df, 4, True, max_broadcast_elements, 7
    )
    assert_rows(neighbours_df, expected)


@pytest.mark.parametrize(("spread", "loss"), [(0.05, 0.02), (10.0, 0.02), (10.0, 0.0)])
def test_approximate_neighbours_stay_within_max_mean_loss(spark, spread, loss):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(40, 32))
    matrix = centroids[rng.zipf(1.5, 2000) % 40] + spread * rng.normal(size=(2000, 32))
    cosines = brute_force.normalize_rows(matrix) @ brute_force.normalize_rows(matrix).T
    np.fill_diagonal(cosines, -2)
    actual = collect_tuples(
        neighbours.find_approximate_neighbours(make_vector_df(spark, matrix), 5, loss)
    )
    assert (
        len({(query_id, neighbour_id) for query_id, _, neighbour_id, _ in actual})
        == len(actual)
        == 5 * len(matrix)
    )
    assert (
        np.mean([row[-1] for row in actual])
        >= np.sort(cosines)[:, -5:].mean() - loss - 1e-3
    )
