"""Shard assignment by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard has many virtual nodes on a 64-bit hash ring. A row is assigned to the first node clockwise from its
key's hash whose shard has spare capacity. Rows are processed in ring order, so the assignment depends only on
the row counts between adjacent nodes, and only those counts are collected to the driver.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, xxhash64
from xxhash import xxh64_digest

from candlelake.llm.columns import count_up_to, long_array
from candlelake.operators.ordering import with_global_row_number
from candlelake.operators.skew import row_hash, unique_column_name

VIRTUAL_NODES = 256
MAX_RING_NODES = 2**20


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add each row's `shard` and `slot`, a contiguous zero-based index within the shard.

    Shard size is capped at `1 + slack` times the mean row count, rounded up. With no slack, sizes differ by at
    most one. Increasing `slack` or `virtual_nodes` reassigns fewer rows when rows or shards are added.

    Null keys are hashed like any other value. Rows that share a key, including duplicate rows, are ordered by a
    hash of their other columns, get distinct slots and overflow to other shards as usual. Text content is not
    inspected, other columns pass through, and empty input produces empty output.
    """
    if not (
        n_shards > 0 and 0 < n_shards * virtual_nodes <= MAX_RING_NODES and slack >= 0
    ):
        raise ValueError(
            f"the ring takes 1 to {MAX_RING_NODES} nodes, and the slack must not be negative"
        )
    positions, node_shards = zip(*build_hash_ring(n_shards, virtual_nodes))
    packed = df.select(xxhash64(key), row_hash(df), struct("*")).toDF(
        "position", "tie", "row"
    )
    numbered = with_global_row_number(packed, ["position", "tie"], "number")
    counts_by_arc = dict(
        numbered.groupBy(count_up_to(positions, col("position"))).count().collect()
    )
    counts = [counts_by_arc.get(arc, 0) for arc in range(len(node_shards) + 1)]
    ranges = list(
        _assign_row_ranges(
            counts, node_shards, compute_shard_capacities(sum(counts), n_shards, slack)
        )
    ) or [(0, 0, 0)]
    lengths, shards, slots = zip(*ranges)
    starts = list(accumulate(lengths[:-1], initial=1))

    assigned = numbered.withColumn("stretch", count_up_to(starts, col("number")) - 1)
    shard = long_array(shards)[col("stretch")].cast("int")
    slot = long_array([slot - start for slot, start in zip(slots, starts)])[
        col("stretch")
    ] + col("number")
    assignment_col = unique_column_name(df, "place")
    unpacked = assigned.select(
        "row.*", struct(shard.alias("shard"), slot.alias("slot")).alias(assignment_col)
    )
    return unpacked.withColumns(
        {name: col(assignment_col)[name] for name in ("shard", "slot")}
    ).drop(assignment_col)


def write_shards(df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def build_hash_ring(
    n_shards: int, virtual_nodes: int = VIRTUAL_NODES
) -> list[tuple[int, int]]:
    """Return each node's (position, shard) in ring order. A shard's positions are independent of other shards."""
    return sorted(
        (int.from_bytes(xxh64_digest(f"{shard}/{node}".encode()), signed=True), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(
    n_rows: int, n_shards: int, slack: float = 0.0
) -> list[int]:
    """Split the total row capacity, including slack, as evenly as possible across the shards."""
    base_capacity, remainder = divmod(n_rows + math.floor(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _assign_row_ranges(
    counts: list[int], node_shards: tuple[int, ...], capacities: list[int]
) -> Iterator[tuple[int, int, int]]:
    """Yield (length, shard, first slot) for each contiguous range of rows assigned to one shard, in ring order."""
    loads, node = [0] * len(capacities), 0
    for arc, remaining in enumerate(counts):
        # Nodes skipped by earlier rows stay full, so there is no need to revisit them.
        node = max(node, arc)
        while remaining:
            shard = node_shards[node % len(node_shards)]
            if n_assigned := min(remaining, capacities[shard] - loads[shard]):
                yield n_assigned, shard, loads[shard]
                loads[shard] += n_assigned
                remaining -= n_assigned
            else:
                node += 1
