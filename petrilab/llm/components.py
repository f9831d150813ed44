"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode

from petrilab.workspace import materialize

EDGE_SCHEMA = "node bigint, root bigint"

_LINKS_IN_MEMORY = 2**20

Edges = tuple[np.ndarray, np.ndarray]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Roots are omitted.

    Each edge must point from a ``node`` to a smaller ``root``. Alternates the large-star and
    small-star steps of Kiveris et al. (2014) until every component is a star. The small-star step
    contracts edges locally within each task. To avoid skew, no step collects all edges of one root.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
        )

    while True:
        edges = materialize(
            edges.distinct()
            .repartition("node")
            .mapInArrow(contract_partition, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges.distinct()
        parents = edges.groupBy(col("node").alias("root")).agg(
            F.min("root").alias("above")
        )
        edges = edges.join(materialize(parents), "root", "left").select(
            "node", coalesce("above", "root").alias("root")
        )


def contract_to_stars(edge_batches: Iterable[Edges]) -> Iterator[pa.RecordBatch]:
    """Point each node at its smallest known reachable node, preserving connectivity."""
    buffer: list[Edges] = []
    n_buffered = 0
    for batch in edge_batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered > _LINKS_IN_MEMORY:
            buffer = [_contract_edges(buffer)]
            n_buffered = len(buffer[0][0])
            if 2 * n_buffered > _LINKS_IN_MEMORY:
                yield pa.record_batch(list(buffer.pop()), ["node", "root"])
                n_buffered = 0
    if n_buffered:
        yield pa.record_batch(list(_contract_edges(buffer)), ["node", "root"])


def _contract_edges(edge_batches: list[Edges]) -> Edges:
    nodes, endpoints = np.unique(np.hstack(edge_batches).ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root, counting each root as its own root."""
    assignments = edges.select(explode(array("node", "root")).alias("node"), "root")
    has_multiple_roots = F.min("root") < F.max("root")
    return (
        not assignments.groupBy("node")
        .agg(has_multiple_roots.alias("is_torn"))
        .filter("is_torn")
        .count()
    )
