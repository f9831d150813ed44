"""Exact and approximate nearest neighbour search by cosine similarity.

Inputs have a unique ``id`` and a ``vector``. Results have ``query_id``, ``place`` (one-based rank),
``neighbour_id`` and the exact cosine ``similarity``; ties are broken by the smaller id.

The approximate searches assign every vector a ranked list of cells and compare two vectors only if
their lists overlap within the probe depth. The depth is tuned empirically: a fixed-size sample of
queries is searched exactly, and the smallest depth that keeps the sample within the error tolerance
is used. The lists have no fixed length limit, and probing them in full misses no neighbours.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_overlap,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    lit,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from petrilab.functions.numbers import is_finite_vector
from petrilab.operators.partitioning import salted_join
from petrilab.operators.selection import top_k_per_key
from petrilab.operators.term_vectors import (
    IdfLookup,
    build_vocabulary,
    pack_term_counts,
)
from petrilab.operators.tiles import (
    TILE_ROWS,
    TileSearch,
    broadcast_search,
    search_within_cells,
    normalize_rows,
)
from petrilab.workspace import materialize

# Maximum number of vector elements to broadcast as queries or landmarks: 64 MiB of doubles.
MAX_BROADCAST_ELEMENTS = 2**23
SAMPLE_QUERIES = 256

# Sample queries fetch this multiple of k exact neighbours, to show what would replace a missed one.
_SAMPLE_LIST_FACTOR = 8
_MIN_INFORMATIVE_SAMPLES = 30
_STANDARD_ERRORS = 4
_DOCUMENTS_PER_CELL = 192
_MIN_CELLS = 64
_SCORES_PER_PRODUCT = 2**22

# Maps a probe depth to an array column of that many of a vector's cells, best first.
CellRanker = Callable[[int], Column]


@dataclass(frozen=True)
class Tolerance:
    """Required total similarity: ``share`` of the exact total, minus ``loss`` per result."""

    share: float = 1.0
    loss: float = 0.0


def filter_valid_vectors(
    df: DataFrame, id_col: str, vector: str, dimensions: int
) -> DataFrame:
    """Keep non-zero vectors with ``dimensions`` finite elements, as ``id`` and ``vector``."""
    is_valid = is_finite_vector(vector, dimensions) & exists(
        vector, lambda element: element != 0
    )
    return (
        df.filter(is_valid)
        .withColumnsRenamed({id_col: "id", vector: "vector"})
        .withColumn("vector", col("vector").cast("array<double>"))
    )


def find_exact_neighbours(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = False,
    max_broadcast_elements: int = MAX_BROADCAST_ELEMENTS,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the ``k`` corpus vectors most similar to each query. The id types must match.

    A small query set is broadcast to avoid shuffling the corpus. Otherwise both sides are shuffled
    and compared tile by tile.
    """
    search = TileSearch(k, exclude_self=exclude_self, tile_rows=tile_rows)
    queries = materialize(queries.select("id", "vector"))
    corpus = corpus.select("id", "vector")
    n_elements = queries.agg(F.sum(size("vector"))).first()[0] or 0
    if n_elements <= max_broadcast_elements:
        return _rank_candidates(broadcast_search(queries.toArrow(), corpus, search), k)
    combined_df = queries.withColumn("is_query", lit(True)).unionByName(
        corpus.withColumn("is_query", lit(False))
    )
    assignments = combined_df.withColumns(
        {"is_member": ~col("is_query"), "cell": lit(0)}
    )
    return _rank_candidates(search_within_cells(assignments, search), k)


def find_approximate_neighbours(
    vectors: DataFrame, k: int, max_mean_loss: float = 0.028
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours for every vector in ``vectors``.

    Their mean similarity is at most ``max_mean_loss`` below that of the exact neighbours. Cells are
    defined by landmarks sampled from the input, so they follow the data's density, and each vector
    ranks them by similarity. Queries with too few results are retried at a greater probe depth.
    """
    vectors = materialize(vectors.select("id", "vector"))
    n, dimensions = vectors.agg(count("*"), F.max(size("vector"))).first()
    search = TileSearch(k)
    if not n:
        return _rank_candidates(broadcast_search(vectors.toArrow(), vectors, search), k)
    n_landmarks = min(4 * math.isqrt(n), MAX_BROADCAST_ELEMENTS // dimensions)
    rank_cells = _build_landmark_ranker(vectors, n_landmarks)
    depth = _tune_probe_depth(
        vectors, rank_cells, n_landmarks, search, Tolerance(loss=max_mean_loss)
    )

    assignments = _assign_to_cells(
        materialize(vectors.withColumn("cells", rank_cells(depth))), k
    )
    members = assignments.filter("is_member").withColumn("is_query", lit(False))
    results = materialize(_search_cells(assignments, search))
    while depth < n_landmarks:
        complete_ids = results.filter(col("place") == min(k, n - 1)).select("query_id")
        incomplete_df = vectors.join(complete_ids.toDF("id"), "id", "left_anti")
        if incomplete_df.isEmpty():
            break
        depth = min(4 * depth, n_landmarks)
        retry_queries = incomplete_df.select(
            "*", explode(rank_cells(depth)), lit(True), lit(False)
        )
        retry_results = _search_cells(members.union(retry_queries), search)
        results = materialize(
            results.join(complete_ids, "query_id", "left_semi").union(retry_results)
        )
    return results


def find_similar_documents(
    weights: DataFrame,
    id_col: str,
    k: int,
    min_similarity: float,
    min_share: float = 0.87,
) -> DataFrame:
    """Return up to ``k`` neighbours per document with cosine similarity >= ``min_similarity``.

    ``weights`` is the output of :func:`petrilab.operators.terms.tf_idf`. The returned similarities
    sum to at least ``min_share`` of the best possible total. The cells are terms, ranked by their
    weight in each document; rare terms share a cell to keep tiles full.

    Prefix filtering indexes all of a document's terms except the most frequent, whose combined
    weight is too low to reach ``min_similarity``. Any two similar documents therefore share an
    indexed term (Bayardo, Ma and Srikant, 2007). Vectors are packed into a few bytes per term
    before being replicated to their cells.
    """
    weights = weights.filter(col("weight") > 0)
    # A term found in only one document contributes to its norm but cannot produce a match.
    is_shared = col("df") > 1
    vocabulary = build_vocabulary(weights.filter(is_shared))
    indexed_weights = salted_join(
        weights,
        vocabulary.select("word", "number"),
        ["word"],
        spread_by=id_col,
        how="left",
        key_counts=vocabulary.withColumnRenamed("df", "count"),
    )
    term = struct("df", xxhash64("word").alias("term"), "weight", "number", "tf")
    normalized_terms = transform(
        "terms",
        lambda t: struct(
            (t["weight"] / col("norm")).alias("weight"), t["term"].alias("term")
        ),
    )
    packed_vector = struct(
        "norm", pack_term_counts(col("number"), col("tf")).alias("counts")
    )
    vectors = materialize(
        indexed_weights.repartition(id_col)
        .groupBy(id_col)
        .agg(
            sqrt(F.sum(col("weight") * col("weight"))).alias("norm"),
            sort_array(collect_list(when(is_shared, term)), asc=False).alias("terms"),
        )
        .withColumn("vector", normalized_terms)
        .withColumn(
            "listed", sort_array(_suffix_terms(min_similarity), asc=False)["term"]
        )
        .select(col(id_col).alias("id"), "norm", "terms.number", "terms.tf", "listed")
        .select("id", packed_vector.alias("vector"), "listed")
    )

    def rank_cells(depth: int) -> Column:
        return F.slice("listed", 1, depth)

    search = TileSearch(
        k, IdfLookup.of(vocabulary).cosines, min_similarity=min_similarity
    )
    max_depth = vectors.agg(F.max(size("listed"))).first()[0] or 1
    depth = _tune_probe_depth(
        vectors, rank_cells, max_depth, search, Tolerance(share=min_share)
    )
    n_postings = vectors.agg(F.sum(size(rank_cells(depth)))).first()[0] or 0
    n_cells = _MIN_CELLS + n_postings // _DOCUMENTS_PER_CELL
    cells = transform(rank_cells(depth), lambda term: pmod(term, n_cells))
    return _search_cells(
        _assign_to_cells(vectors.withColumn("cells", cells), k), search
    )


def _suffix_terms(threshold: float) -> Column:
    """Return the terms of ``vector`` after its longest prefix with L2 norm below ``threshold``."""

    def accumulate(acc: Column, term: Column) -> Column:
        sum_squares = acc[0] + term["weight"] * term["weight"]
        return array(
            sum_squares, acc[1] + (sqrt(sum_squares) < threshold - 1e-9).cast("double")
        )

    prefix_length = aggregate("vector", lit([0.0, 0.0]), accumulate)[1].cast("int")
    return F.slice("vector", prefix_length + 1, size("vector"))


def _assign_to_cells(vectors: DataFrame, k: int) -> DataFrame:
    """Explode each vector into one row per cell in ``cells``, flagged as a query and a member.

    Among duplicate vectors, only the first ``k + 1`` can be returned as neighbours. The rest are
    query-only, which keeps the work linear in the number of duplicates.
    """
    fingerprints = vectors.select("id", xxhash64("vector").alias("fingerprint"))
    first_copies = top_k_per_key(fingerprints, ["fingerprint"], ["id"], k + 1)
    return vectors.join(first_copies, "id", "left").select(
        "id",
        "vector",
        explode(array_distinct("cells")).alias("cell"),
        lit(True).alias("is_query"),
        col("place").isNotNull().alias("is_member"),
    )


def _search_cells(assignments: DataFrame, search: TileSearch) -> DataFrame:
    candidates = (
        search_within_cells(assignments, search)
        .repartition("query_id")
        .groupBy("query_id", "neighbour_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    return _rank_candidates(candidates, search.k)


def _tune_probe_depth(
    vectors: DataFrame,
    rank_cells: CellRanker,
    max_depth: int,
    search: TileSearch,
    tolerance: Tolerance,
) -> int:
    """Return the smallest depth that meets ``tolerance`` on sample queries, else ``max_depth``."""
    sample_df = (
        vectors.select("id", "vector")
        .orderBy(xxhash64("id"), "id")
        .limit(SAMPLE_QUERIES)
    )
    queries = sample_df.toArrow()
    wide_search = replace(search, k=_SAMPLE_LIST_FACTOR * search.k)
    ground_truth = materialize(
        _rank_candidates(broadcast_search(queries, vectors, wide_search), wide_search.k)
    )
    is_sample = len(queries) == SAMPLE_QUERIES

    for depth, pairs in _iter_sample_pairs(
        vectors, ground_truth, rank_cells, max_depth
    ):
        exact_top_k = pairs[pairs["place"] <= search.k].groupby("query_id")[
            "similarity"
        ]
        required = (
            tolerance.share * exact_top_k.sum() - tolerance.loss * exact_top_k.size()
        )
        if is_sample and len(required) < _MIN_INFORMATIVE_SAMPLES:
            break
        retrieved = pairs[pairs["depth"] <= depth].groupby("query_id").head(search.k)
        surplus = (
            retrieved.groupby("query_id")["similarity"]
            .sum()
            .sub(required, fill_value=0)
        )
        margin = _STANDARD_ERRORS * surplus.sem() * len(surplus) if is_sample else 0
        if surplus.sum() >= margin:
            return depth
    return max_depth


def _iter_sample_pairs(
    vectors: DataFrame, ground_truth: DataFrame, rank_cells: CellRanker, max_depth: int
) -> Iterator[tuple[int, pd.DataFrame]]:
    """Yield increasing probe depths, each with the ground-truth neighbour pairs.

    A pair's ``depth`` is the depth at which its cell lists overlap, or null if not yet known. Only
    a fixed number of rows per sample query is broadcast or collected to the driver.
    """
    depths = [1]
    while depths[-1] < max_depth:
        depths.append(min(max_depth, depths[-1] + max(1, depths[-1] // 4)))
    ids = ground_truth.select(explode(array("query_id", "neighbour_id")).alias("id"))
    pair_vectors = vectors.join(broadcast(ids), "id", "left_semi")

    def cells_overlap(depth: int) -> Column:
        return arrays_overlap(
            F.slice("query_cells", 1, depth), F.slice("cells", 1, depth)
        )

    for start in range(0, len(depths), 16):
        depth_batch = depths[start : start + 16]
        ranked_cells = materialize(
            pair_vectors.select("id", rank_cells(depth_batch[-1]).alias("cells"))
        )
        pairs = (
            ground_truth.join(ranked_cells.toDF("query_id", "query_cells"), "query_id")
            .join(ranked_cells.toDF("neighbour_id", "cells"), "neighbour_id")
            .withColumn(
                "depth",
                coalesce(*[when(cells_overlap(depth), depth) for depth in depth_batch]),
            )
            .select("query_id", "place", "similarity", "depth")
            .toArrow()
            .to_pandas()
            .sort_values("place")
        )
        yield from ((depth, pairs) for depth in depth_batch)


def _build_landmark_ranker(vectors: DataFrame, n_landmarks: int) -> CellRanker:
    """Build a ranker that orders landmark indexes by cosine similarity to ``vector``."""
    sample_df = (
        vectors.select("vector")
        .distinct()
        .orderBy(xxhash64("vector"))
        .limit(n_landmarks)
    )
    landmarks = vectors.sparkSession.sparkContext.broadcast(
        normalize_rows(sample_df.toArrow()["vector"].combine_chunks()).astype(
            np.float32
        )
    )

    def rank_landmarks(unit_vectors: np.ndarray, depth: int) -> np.ndarray:
        distances = -unit_vectors.astype(np.float32) @ landmarks.value.T
        nearest_idx = np.argpartition(
            distances, min(depth, distances.shape[1]) - 1, axis=1
        )[:, :depth]
        order = np.take_along_axis(distances, nearest_idx, axis=1).argsort(axis=1)
        return np.take_along_axis(nearest_idx, order, axis=1).astype(np.int32)

    def rank_cells(depth: int) -> Column:
        @arrow_udf("array<int>")
        def nearest_landmarks(batch: pa.Array) -> pa.Array:
            n_chunks = math.ceil(
                len(batch) * len(landmarks.value) / _SCORES_PER_PRODUCT
            )
            ranked = [
                rank_landmarks(chunk, depth)
                for chunk in np.array_split(normalize_rows(batch), n_chunks)
            ]
            return pa.array(list(np.concatenate(ranked)), pa.list_(pa.int32()))

        return nearest_landmarks("vector")

    return rank_cells


def _rank_candidates(candidates: DataFrame, k: int) -> DataFrame:
    top_k_df = top_k_per_key(
        candidates, ["query_id"], [desc("similarity"), "neighbour_id"], k
    )
    return top_k_df.select("query_id", "place", "neighbour_id", "similarity")
