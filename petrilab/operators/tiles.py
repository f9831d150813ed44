"""Top-k cosine similarity within bounded-size tiles, shared by all nearest-neighbour searches.

A tile is a table of ``id``, ``vector``, ``is_query`` and ``is_member``. Its queries are scored
against its members by matrix multiplication, and each task emits only the top ``k`` per query,
so the full set of pairs is never materialized as rows or shuffled.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from petrilab.operators.partitioning import salted_join
from petrilab.workspace import materialize

# Approximate maximum number of queries, and of members, per tile.
TILE_ROWS = 2048
# Round similarities so that identical vectors tie regardless of their position in the matrix.
_DECIMALS = 12
_TERMS_PER_PRODUCT = 2048
# Terms shared by at most this fraction of a tile's pairs are cheaper to accumulate sparsely.
_RARE_TERM_FRACTION = 1 / 256
_PAIRS_PER_STEP = 2**18

CosineKernel = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


def dense_cosines(
    vectors: pa.Array, queries: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Compute query-member cosine similarities of equal-length, non-zero arrays of doubles."""
    unit_vectors = normalize_rows(vectors)
    return unit_vectors[queries] @ unit_vectors[members].T


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length, non-zero arrays into a matrix of L2-normalized rows."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sparse_cosines(
    vectors: pa.Array, queries: np.ndarray, members: np.ndarray
) -> np.ndarray:
    """Compute query-member cosine similarities of sparse ``(term, weight)`` unit vectors.

    Results are valid only for pairs of different rows.
    """
    entries = pc.list_flatten(vectors)
    terms = entries.field("term").dictionary_encode().indices.to_numpy()
    rows = pc.list_parent_indices(vectors).to_numpy()
    weights = entries.field("weight").to_numpy()
    # Map each entry's row to its index among the queries and among the members, or -1 if absent.
    positions = np.full((2, len(vectors)), -1)
    positions[0, queries], positions[1, members] = np.arange(len(queries)), np.arange(
        len(members)
    )
    query_pos, member_pos = positions.take(rows, axis=1)

    term_counts = np.bincount(terms)
    member_counts = np.bincount(terms[member_pos >= 0], minlength=len(term_counts))
    pair_counts = (
        np.bincount(terms[query_pos >= 0], minlength=len(term_counts))
        * member_counts
        * (term_counts > 1)
    )
    is_common = pair_counts > _RARE_TERM_FRACTION * len(queries) * len(members)
    is_rare = (pair_counts > 0) & ~is_common

    cosines = np.zeros((len(queries), len(members)))
    columns = np.where(is_common, np.cumsum(is_common) - 1, -1)[terms]
    n_common = np.count_nonzero(is_common)
    for start in range(0, n_common, _TERMS_PER_PRODUCT):
        block = np.zeros((len(vectors), min(_TERMS_PER_PRODUCT, n_common - start)))
        in_block = (columns >= start) & (columns < start + _TERMS_PER_PRODUCT)
        block[rows[in_block], columns[in_block] - start] = weights[in_block]
        cosines += block[queries] @ block[members].T

    query_entries, postings = (
        np.flatnonzero(is_rare[terms] & (pos >= 0)) for pos in (query_pos, member_pos)
    )
    postings = postings[np.argsort(terms[postings])]
    posting_ends = np.cumsum(member_counts * is_rare)
    for chunk in np.array_split(
        query_entries, 1 + pair_counts[is_rare].sum() // _PAIRS_PER_STEP
    ):
        n = member_counts[terms[chunk]]
        matches = postings[
            np.arange(n.sum()) + np.repeat(posting_ends[terms[chunk]] - np.cumsum(n), n)
        ]
        pair_indices = (
            np.repeat(query_pos[chunk] * len(members), n) + member_pos[matches]
        )
        np.add.at(
            cosines.reshape(-1),
            pair_indices,
            np.repeat(weights[chunk], n) * weights[matches],
        )
    return cosines


@dataclass(frozen=True)
class TileSearch:
    """A search for each query's ``k`` most similar members, with ties broken by smallest ID."""

    k: int
    cosines: CosineKernel = dense_cosines
    exclude_self: bool = True
    min_similarity: float = -1.0
    tile_rows: int = TILE_ROWS

    def candidates(self, tile: pa.Table) -> pa.Table:
        """Return up to ``k`` ``(query_id, neighbour_id, similarity)`` rows per query."""
        tile = tile.sort_by("id")
        ids = tile["id"].combine_chunks()
        queries = np.flatnonzero(tile["is_query"].to_numpy())
        members = np.flatnonzero(tile["is_member"].to_numpy())
        cosines = self.cosines(tile["vector"].combine_chunks(), queries, members)
        cosines.round(_DECIMALS, out=cosines)
        if self.exclude_self:
            self_pos = (
                pc.index_in(ids.take(queries), ids.take(members))
                .fill_null(-1)
                .to_numpy()
            )
            cosines[self_pos >= 0, self_pos[self_pos >= 0]] = -np.inf

        rows, cols = _top_k_per_row(cosines, self.k, self.min_similarity)
        return pa.table(
            {
                "query_id": ids.take(queries[rows]),
                "neighbour_id": ids.take(members[cols]),
                "similarity": cosines[rows, cols],
            }
        )


def search_within_cells(placed: DataFrame, search: TileSearch) -> DataFrame:
    """Find candidates in each ``cell`` of ``placed``, splitting large cells into a tile grid."""
    cell_sizes = materialize(
        placed.groupBy("cell").agg(
            count("*").alias("count"),
            ceil(count_if("is_query") / search.tile_rows).alias("grid_rows"),
            ceil(count_if("is_member") / search.tile_rows).alias("grid_cols"),
        )
    ).filter((F.col("grid_rows") > 0) & (F.col("grid_cols") > 0))

    def make_tile_key(row: Column, col: Column) -> Column:
        return struct(row.alias("row"), col.alias("col"))

    def grid_indices(count_col: str, role_col: str) -> Column:
        return when(F.col(role_col), sequence(lit(0), F.col(count_col) - 1)).otherwise(
            array()
        )

    # Replicate each query to every tile in its row, and each member to every tile in its column.
    query_row = pmod(xxhash64("id"), "grid_rows")
    member_col = pmod(xxhash64("id"), "grid_cols")
    tile_keys = array_union(
        transform(
            grid_indices("grid_cols", "is_query"),
            lambda col: make_tile_key(query_row, col),
        ),
        transform(
            grid_indices("grid_rows", "is_member"),
            lambda row: make_tile_key(row, member_col),
        ),
    )
    role_flags = {
        "is_query": F.col("is_query") & (F.col("row") == query_row),
        "is_member": F.col("is_member") & (F.col("col") == member_col),
    }
    return (
        salted_join(
            placed,
            cell_sizes.drop("count"),
            ["cell"],
            spread_by="id",
            key_counts=cell_sizes,
        )
        .select("*", inline(tile_keys))
        .withColumns(role_flags)
        .select("cell", "row", "col", "id", "vector", *role_flags)
        .groupBy("cell", "row", "col")
        .applyInArrow(lambda tile: search.candidates(tile), _candidate_schema(placed))
    )


def broadcast_search(
    queries: pa.Table, members: DataFrame, search: TileSearch
) -> DataFrame:
    """Find candidates among all ``members``, broadcasting ``queries`` to avoid a shuffle."""
    broadcast_queries = members.sparkSession.sparkContext.broadcast(
        _with_role_flags(queries, is_query=True)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member_table = _with_role_flags(pa.table(batch), is_query=False)
            for query_slice in _iter_slices(
                broadcast_queries.value.cast(member_table.schema), search.tile_rows
            ):
                for member_slice in _iter_slices(member_table, search.tile_rows):
                    yield from search.candidates(
                        pa.concat_tables([query_slice, member_slice])
                    ).to_batches()

    return members.select("id", "vector").mapInArrow(
        search_partition, _candidate_schema(members)
    )


def _top_k_per_row(
    matrix: np.ndarray, k: int, min_value: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of each row's top ``k`` values >= ``min_value``, breaking ties leftmost."""
    kth = min(k, matrix.shape[1])
    thresholds = np.maximum(np.partition(matrix, -kth, axis=1)[:, -kth], min_value)
    rows, cols = np.nonzero(matrix >= thresholds[:, None])
    cols = cols[np.lexsort((-matrix[rows, cols], rows))]
    in_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[in_top_k], cols[in_top_k]


def _with_role_flags(vectors: pa.Table, is_query: bool) -> pa.Table:
    with_query_flag = vectors.append_column(
        "is_query", pa.repeat(is_query, len(vectors))
    )
    return with_query_flag.append_column(
        "is_member", pa.repeat(not is_query, len(vectors))
    )


def _iter_slices(table: pa.Table, size: int) -> Iterator[pa.Table]:
    return (table.slice(start, size) for start in range(0, len(table), size))


def _candidate_schema(vectors: DataFrame) -> StructType:
    id_type = vectors.schema["id"].dataType
    pair_schema = StructType().add("query_id", id_type).add("neighbour_id", id_type)
    return pair_schema.add("similarity", DoubleType())
