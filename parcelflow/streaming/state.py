"""Helpers for keeping state across batches, at a cost that scales with batch size rather than total history.

Keyed state is a streaming aggregation in the stream's own query, so Spark's state store holds the only copy. Stored
tables are read with predicates that allow data skipping based on file statistics.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, inline, log2, struct

from parcelflow.sources.store import Load, Table

# In a stream, this is constant within a micro-batch, even on retry. Project it as a column before aggregating it.
BATCH_TIME = "unix_micros(current_timestamp())"


def union_with_state(
    df: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Union each input ``row`` of a batch with the ``state`` rows that the batch updates in the running ``aggregate``.

    Both branches reuse the same shuffle, so the source is read and decoded once. To allow this, each row is packed into
    a struct and unpacked by a generator, which stops Catalyst from pushing down filters or column pruning.
    """
    shuffled = df.select(struct("*").alias("row")).repartition("row.seq")
    state = aggregate(shuffled.select(inline(array("row")))).select(
        struct("*").alias("state")
    )
    return shuffled.unionByName(state, allowMissingColumns=True)


def split_state(load: Load, batch_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a ``union_with_state`` batch into input and state rows, staging it first so state is updated only once."""
    staged = load.stage(batch_df)
    return staged.where("row.seq IS NOT NULL").select("row.*"), staged.where(
        "row.seq IS NULL"
    ).select("state.*")


def build_range_filter(ranges: DataFrame, seq_col: str) -> Column:
    """Build a predicate on ``seq_col`` that covers every (low, high) row in ``ranges``.

    Ranges are merged by the order of magnitude of their age. As a result, at most 64 are collected, and a single old
    range does not force a scan of everything between it and the recent ones.
    """
    ranges = ranges.toDF("low", "high")
    age = ranges.select(F.max("high")).scalar().cast("double") - col("high")
    merged_ranges = (
        ranges.groupBy(floor(log2(age + 1))).agg(F.min("low"), F.max("high")).collect()
    )
    return expr(
        " OR ".join(
            f"{seq_col} BETWEEN {low} AND {high}" for _, low, high in merged_ranges
        )
        or "false"
    )


def build_date_overlap_filter(
    timestamps: DataFrame, tolerance: str, start_date_col: str, end_date_col: str
) -> Column:
    """Build a predicate for date ranges that come within the SQL interval ``tolerance`` of any of ``timestamps``.

    Used as a scan filter, it lets file statistics prune all other dates, including those between a late record and
    the rest of its batch. Only the batch's distinct dates are collected.
    """
    bound_exprs = (
        f"unix_date(to_date(time {sign} INTERVAL {tolerance}))" for sign in "-+"
    )
    merged_ranges: list[tuple[int, int]] = []
    for start, end in sorted(
        timestamps.toDF("time").dropna().selectExpr(*bound_exprs).distinct().collect()
    ):
        extends_previous = merged_ranges and start <= merged_ranges[-1][1] + 1
        merged_ranges.append(
            (merged_ranges.pop()[0] if extends_previous else start, end)
        )
    predicates = (
        f"{end_date_col} >= date_from_unix_date({start}) AND {start_date_col} <= date_from_unix_date({end})"
        for start, end in merged_ranges
    )
    return expr(" OR ".join(predicates) or "false")


def deduplicate_across_batches(
    load: Load, seen_table: Table, df: DataFrame
) -> DataFrame:
    """Return the distinct rows not seen in any earlier batch, and append them to ``seen_table``."""
    return load.write(seen_table, load.store.unseen(seen_table, df.distinct()))
