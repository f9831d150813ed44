"""Pack document pieces into training sequences while minimizing padding.

Pieces are assigned to partitions round-robin by descending length, so all partitions get a similar
length distribution. Each partition is packed with best-fit decreasing, and a lower bound either
certifies it as optimal or shows an optimality gap. Partitions with a gap keep their full sequences,
while the other sequences are reshuffled across partitions and repacked in an exchange round. A
repacking is accepted only if it reduces the number of sequences.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from petrilab.llm.bins import pack_best_fit, bin_count_lower_bound
from petrilab.operators.ordering import add_row_numbers
from petrilab.workspace import materialize

_PLACEMENT_SCHEMA = (
    "serial bigint, rank bigint, length bigint, sequence_id bigint, offset bigint, "
    "certified boolean, partition bigint, n_sequences bigint, lower_bound bigint"
)


@dataclass(frozen=True)
class PackingResult:
    """The sequence assignment of each piece, with per-partition optimality certificates.

    ``pieces`` has the input columns plus ``sequence_id``, the ``offset`` within that sequence, and
    ``certified`` (the sequence is full or its partition meets the lower bound). These overwrite any
    input columns of the same name. ``certificates`` has ``n_pieces``, ``n_sequences`` and
    ``lower_bound`` for each ``partition`` and ``exchange`` round, where 0 is the initial packing.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return the concatenated ``ids``, the ``doc_ids`` and ``offsets`` per ``sequence_id``."""
        parts = sort_array(collect_list(struct("offset", "doc_id", "ids")))
        concatenated_ids = aggregate(
            "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
        )
        return (
            self.pieces.groupBy("sequence_id")
            .agg(parts.alias("parts"))
            .select(
                "sequence_id",
                concatenated_ids.alias("ids"),
                col("parts.doc_id").alias("doc_ids"),
                col("parts.offset").alias("offsets"),
            )
        )


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    tie_break: Sequence[str] = ("doc_id", "piece"),
    pieces_per_partition: int = 20_000,
    max_exchanges: int = 3,
) -> PackingResult:
    """Assign each row of ``pieces`` to a sequence with a total length of at most ``capacity``.

    Raises ``ValueError`` if any ``length`` is null or outside 1 to ``capacity``. Duplicate rows are
    separate pieces. Equal lengths are ordered by ``tie_break``, so the result does not depend on
    input partitioning. Exchange rounds stop early once every piece is certified or a round fails to
    reduce the sequence count.
    """
    indexed = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("serial")
        )
    )
    length = col("row.length").cast("long")
    n_pieces, n_valid = indexed.agg(
        count("*"), count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    def assign_partition(key: Column, n_rows: int) -> Column:
        return pmod(key, lit(max(1, math.ceil(n_rows / pieces_per_partition))))

    tie_break_key = struct(*[col("row")[name].alias(name) for name in tie_break])
    sort_keys = indexed.select(
        "serial", length.alias("length"), tie_break_key.alias("ties")
    )
    ranked = add_row_numbers(sort_keys, [desc("length"), "ties", "serial"], "rank")
    singletons = ranked.withColumn("sequence_id", col("rank"))
    packings = [
        _repack_partitions(
            singletons, assign_partition(col("rank"), n_pieces), capacity
        )
    ]
    for exchange in range(1, max_exchanges + 1):
        uncertified = packings[-1].filter(~col("certified"))
        n_uncertified, n_sequences = _count_pieces_and_sequences(uncertified)
        if not n_uncertified:
            break
        partition = assign_partition(
            xxhash64("sequence_id", lit(exchange)), n_uncertified
        )
        packings.append(_repack_partitions(uncertified, partition, capacity))
        if _count_pieces_and_sequences(packings[-1])[1] == n_sequences:
            break

    final_placements = [
        packing.filter("certified") for packing in packings[:-1]
    ] + packings[-1:]
    output_row = col("row")
    for name in ("sequence_id", "offset", "certified"):
        output_row = output_row.withField(name, col(name))
    joined = indexed.join(reduce(DataFrame.union, final_placements), "serial").select(
        output_row.alias("row")
    )
    certificates = [
        _summarize_certificates(packing, i) for i, packing in enumerate(packings)
    ]
    return PackingResult(joined.select("row.*"), reduce(DataFrame.union, certificates))


def _repack_partitions(
    pieces: DataFrame, partition: Column, capacity: int
) -> DataFrame:
    """Pack and certify each partition. A sequence's id is the rank of its longest piece."""

    def repack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("rank")
        lengths = group["length"].to_numpy()
        candidate_ids = group["rank"].to_numpy()[pack_best_fit(lengths, capacity)]
        if len(np.unique(candidate_ids)) < group["sequence_id"].nunique():
            group["sequence_id"] = candidate_ids
        sequences = group.groupby("sequence_id")["length"]
        lower_bound = bin_count_lower_bound(lengths, capacity)
        return group.assign(
            offset=sequences.cumsum() - lengths,
            certified=(sequences.transform("sum") == capacity)
            | (sequences.ngroups == lower_bound),
            n_sequences=sequences.ngroups,
            lower_bound=lower_bound,
        )

    partitioned = pieces.select(
        "serial", "rank", "length", "sequence_id", partition.alias("partition")
    )
    return materialize(
        partitioned.groupBy("partition").applyInPandas(repack, _PLACEMENT_SCHEMA)
    )


def _count_pieces_and_sequences(pieces: DataFrame) -> tuple[int, int]:
    return pieces.agg(count("*"), count_if(col("offset") == 0)).first()


def _summarize_certificates(pieces: DataFrame, exchange: int) -> DataFrame:
    keys = [lit(exchange).alias("exchange"), "partition", "n_sequences", "lower_bound"]
    return pieces.groupBy(*keys).agg(count("*").alias("n_pieces"))
