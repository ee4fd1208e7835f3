"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), using only the DataFrame API.

Each shard owns many virtual nodes on a hash ring, and a row maps to the first node clockwise from its key hash. If
that shard is full, the row overflows clockwise to the next shard with capacity. Overflow placement depends only on
the row count of each arc (the range between adjacent nodes). Spark therefore counts rows per arc, assignments are
planned from those counts, and each row's shard and slot are derived from its rank within its arc.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from parcelflow.llm.expressions import count_below, literal_table
from parcelflow.llm.salting import with_salt
from parcelflow.session import get_shuffle_partitions

_LANES = 256


@dataclass(frozen=True)
class HashRing:
    """A consistent hash ring with ``shards`` shards and ``virtual_nodes`` nodes per shard.

    ``slack`` is the fraction by which a shard may exceed the mean load. With zero slack, shard row counts differ by at
    most one. Positive slack reduces overflow, so fewer rows are reassigned when rows or shards are added.
    """

    shards: int
    virtual_nodes: int = 128
    slack: float = 0.0

    def __post_init__(self) -> None:
        if min(self.shards, self.virtual_nodes) < 1 or self.slack < 0:
            raise ValueError(
                "shards and virtual_nodes must be positive, and slack must not be negative"
            )

    def points(self, spark: SparkSession) -> list[tuple[int, int]]:
        """Return ``(hash, shard)`` per virtual node in ring order. A shard's nodes are independent of other shards."""
        shard = expr(f"id DIV {self.virtual_nodes}")
        node = col("id") % self.virtual_nodes
        nodes_df = spark.range(0, self.shards * self.virtual_nodes, 1, 1).select(
            xxhash64(shard, node), shard
        )
        return sorted(map(tuple, nodes_df.collect()))

    def capacities(self, num_rows: int) -> list[int]:
        """Return the maximum row count of each shard for a dataset of ``num_rows`` rows."""
        total_capacity = math.ceil(num_rows * self.slack) + num_rows
        return [
            total_capacity // self.shards + (shard < total_capacity % self.shards)
            for shard in range(self.shards)
        ]


class ArcAssignment(NamedTuple):
    """Maps ``size`` rows of ``arc``, starting at ``first_rank``, to slots in ``shard`` starting at ``first_slot``."""

    arc: int
    first_rank: int
    size: int
    shard: int
    first_slot: int


def assign_shards(
    df: DataFrame, ring: HashRing, *, row_id: str = "doc_id", key: str | None = None
) -> DataFrame:
    """Add or replace the columns ``shard`` and ``slot`` (a contiguous, zero-based row index within the shard).

    Rows are sharded by ``key``, which defaults to ``row_id``. Rows with the same key are co-located until their shard
    is full. Null is treated as a regular key, duplicate rows each get a slot, and empty input returns no rows. For
    ranking, each arc is split into sub-partitions (``lane``) by salted ID, which spreads hot keys and IDs across
    tasks. ``df`` must be deterministic because it is evaluated more than once. The amount of data collected and
    broadcast is bounded by the ring size.
    """
    spark = df.sparkSession
    hashes, node_shards = zip(*ring.points(spark))
    keyed_df = df.drop("shard", "slot").select(
        xxhash64(key or row_id).alias("key_hash"),
        col(row_id).alias("id"),
        struct("*").alias("row"),
    )
    arc = count_below(hashes, col("key_hash")) % len(hashes)
    lane = pmod(xxhash64("id", "salt"), lit(_LANES))
    bucketed_df = with_salt(keyed_df, "id").withColumns({"arc": arc, "lane": lane})
    arc_sizes = dict(bucketed_df.groupBy("arc").count().collect())
    assignments = plan_moves(
        node_shards, arc_sizes, ring.capacities(sum(arc_sizes.values()))
    )
    schema = "arc int, first_rank long, size long, shard int, first_slot long"

    running_count = F.sum("count").over(Window.partitionBy("arc").orderBy("lane"))
    lane_offsets_df = (
        bucketed_df.groupBy("arc", "lane")
        .count()
        .withColumn("start", running_count - col("count"))
    )
    rank = (
        col("start")
        + row_number().over(Window.partitionBy("arc", "lane").orderBy("id", "salt"))
        - 1
    )
    return (
        bucketed_df.join(lane_offsets_df, ["arc", "lane"])
        .withColumn("rank", rank)
        .join(
            broadcast(
                literal_table(spark, map(ArcAssignment._asdict, assignments), schema)
            ),
            "arc",
        )
        .where("rank >= first_rank AND rank < first_rank + size")
        .selectExpr("row.*", "shard", "first_slot + rank - first_rank AS slot")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with files and rows in slot order."""
    partitioned_df = sharded_df.repartitionByRange(
        get_shuffle_partitions(sharded_df.sparkSession), "shard", "slot"
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def plan_moves(
    node_shards: Sequence[int], arc_sizes: Mapping[int, int], capacities: Sequence[int]
) -> list[ArcAssignment]:
    """Assign each arc's rows to shards without exceeding shard capacities.

    Every arc first tries the node at its end, then any remaining rows advance one node clockwise per round. Each
    assignment exhausts an arc or fills a shard, so there are at most as many assignments as nodes plus shards.
    """
    loads, pending, assignments = (
        [0] * len(capacities),
        dict(sorted(arc_sizes.items())),
        [],
    )
    for distance in range(len(node_shards)):
        for arc, remaining in pending.items():
            shard = node_shards[(arc + distance) % len(node_shards)]
            if size := min(remaining, capacities[shard] - loads[shard]):
                assignments.append(
                    ArcAssignment(
                        arc, arc_sizes[arc] - remaining, size, shard, loads[shard]
                    )
                )
                loads[shard] += size
                pending[arc] -= size
        pending = {arc: remaining for arc, remaining in pending.items() if remaining}
    return assignments
