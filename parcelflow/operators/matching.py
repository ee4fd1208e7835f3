"""Exact greedy matching of pickups with couriers, in tasks of bounded size.

Zones are independent, and a task processes at most ``spark.parcelflow.matchRows`` rows per side. A zone's size
determines how many passes it needs. The passes rely on one property of greedy matching: a candidate that is
unmatched within a subset of its side is also unmatched within the full set. So a large side can be split into
buckets (the ``heat`` column) that are each matched against the whole small side, keeping only the matched rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import cycle
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    least,
    lit,
    struct,
    zeroifnull,
)

from parcelflow.functions.columns import alias_columns
from parcelflow.operators import greedy
from parcelflow.operators.nearest import nearest_join
from parcelflow.operators.skew import build_skew_aware_window, join_skewed
from parcelflow.session import get_match_row_limit, get_shuffle_partitions
from parcelflow.sources.files import (
    get_checkpoint_folder,
    materialize,
    materialize_partitions,
    create_scratch_folder,
)

_MIN_ROWS_PER_TASK = 5000
_LOCATION_COLUMNS = ["latitude", "longitude", "zone"]
_PAIR_ORDER = ["distance_m", "call_id", "courier_id"]


@dataclass(frozen=True)
class MatchStrategy:
    """Defines how pickups are matched with couriers within a bucket.

    ``match`` is one of the ``greedy`` functions and ``schema`` is its output schema. ``courier_key`` identifies a row
    of the courier side. ``equip`` takes a batch's context rows and both sides, and adds the data ``match`` needs.
    """

    match: Callable[[pa.Table, pa.Table], pa.Table]
    schema: str
    courier_key: list[str]
    equip: Callable[..., DataFrame] | None = None


SMALLEST_ID = MatchStrategy(
    greedy.serve_by_id, greedy.SERVED_SCHEMA, ["courier_id", "free_from"]
)
_CLOSEST_PAIR = MatchStrategy(greedy.pair_closest, greedy.PAIRED_SCHEMA, ["courier_id"])


class _ZoneStats(NamedTuple):
    """The total row count across zones, and the largest row count on one side of any zone."""

    total: int
    larger_side: int


def match_in_call_order(
    pickups: DataFrame,
    intervals: DataFrame,
    strategy: MatchStrategy = SMALLEST_ID,
    context: DataFrame | None = None,
) -> DataFrame:
    """Match pickups with courier availability intervals in call order.

    ``intervals`` is the materialized output of ``build_availability_intervals``. A pickup counts as ``load`` rows.

    A call depends on earlier calls in its zone only back to the last point at which no courier was available. Running
    counts find those points without matching, and split a large zone into segments (the ``episode`` column) that are
    processed in parallel.

    Each segment is split into sequential batches (the ``chapter`` column). Each row is written to the first batch that
    can use it. A batch reads only its own rows and the unused intervals carried over from the previous one, so the
    work is linear in the size of the log. ``context`` rows are passed to the strategy's ``equip``. They span a range of
    calls as intervals do, but are not consumed by a match.
    """
    spark = pickups.sparkSession
    key = [*strategy.courier_key, "kind"]
    inputs = {
        "pickup": pickups,
        "spell": intervals,
        "context": intervals.limit(0) if context is None else context,
    }
    output_dir = create_scratch_folder(spark)
    carryover = []

    def select_kind(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where(col("kind") == kind).select(*inputs[kind].columns)

    with get_checkpoint_folder(spark).create_for_block() as scratch:
        timeline = _assign_segments(inputs, get_match_row_limit(spark) // 2)
        if context is not None:
            timeline = _propagate_context_rows(materialize(timeline, scratch))
        # From here on, treat each segment as a separate zone.
        timeline = timeline.withColumn("zone", concat_ws(":", "episode", "zone")).drop(
            "episode"
        )
        for batch_id, rows in materialize_partitions(timeline, "chapter", scratch):
            first_calls = (
                select_kind(rows, "pickup")
                .groupBy("zone")
                .agg(*alias_columns(first_call="min(call_id)"))
            )
            candidates = join_skewed(
                reduce(DataFrame.unionByName, carryover, rows), first_calls, "zone"
            )
            candidates = materialize(
                candidates.where("free_until > first_call").drop("first_call"), scratch
            )
            batch_strategy = replace(
                strategy,
                equip=strategy.equip
                and partial(strategy.equip, select_kind(candidates, "context")),
            )
            path = f"{output_dir}/chapter={batch_id}"
            _match_by_elimination(
                select_kind(rows, "pickup"),
                select_kind(candidates, "spell"),
                batch_strategy,
            ).write.parquet(path)
            matched = (
                spark.read.schema(strategy.schema)
                .parquet(path)
                .withColumn("kind", lit("spell"))
            )
            carryover = [candidates.join(matched, key, "left_anti")]
    return (
        spark.read.schema(strategy.schema).parquet(output_dir).drop("chapter", "zone")
    )


def _assign_segments(inputs: dict[str, DataFrame], size: int) -> DataFrame:
    """Union the inputs, tagging each row with its ``kind`` and the ``episode`` and ``chapter`` of the next pickup.

    A zone's shortfall is its running count of pickups minus that of intervals. Whenever it is at its running maximum,
    every interval has been followed by enough pickups to consume it, however they were matched, so a segment can start.
    At most one segment starts per ``size`` of load, so small zones are not split.
    """
    tagged = (rows.withColumn("kind", lit(kind)) for kind, rows in inputs.items())
    timeline = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged
    ).withColumns(
        {
            "turn": coalesce("call_id", "free_from"),
            "load": least(zeroifnull("load"), lit(size)),
            "demand": expr(
                "CASE kind WHEN 'pickup' THEN 1 WHEN 'spell' THEN -1 ELSE 0 END"
            ),
        }
    )
    running_totals = (
        build_skew_aware_window(timeline, ["zone"], ["turn", "courier_id", "kind"])
        .running_sum("total", "load")
        .running_sum("shortfall", "demand")
        .then()
        .running_max(
            "peak",
            expr("struct(shortfall - demand AS shortfall, total - load AS total)"),
        )
    )
    segment_exprs = (
        f"peak.total DIV {size} AS episode",
        f"(total - load) DIV {size} - episode AS chapter",
    )
    return running_totals.rows.selectExpr(
        *timeline.drop("turn", "demand").columns, *segment_exprs
    )


def _propagate_context_rows(timeline: DataFrame) -> DataFrame:
    """Copy each context row to the later segments in which its courier is available before the row expires."""
    last_calls = timeline.groupBy("zone", "episode").agg(
        *alias_columns(last_call="max(call_id)")
    )
    unexpired = join_skewed(
        timeline.where("kind = 'context'"), last_calls, ["zone", "episode"]
    ).where("free_until > last_call")
    intervals = timeline.where("kind = 'spell' AND episode > 0")
    first_available = intervals.groupBy(
        "zone", "courier_id", *alias_columns(later="episode")
    ).agg(*alias_columns(since="min(free_from)"))
    copies = join_skewed(unexpired, first_available, ["zone", "courier_id"]).where(
        "later > episode AND since < free_until"
    )
    propagated = copies.withColumns({"episode": col("later"), "chapter": lit(0)})
    return timeline.union(propagated.select(*timeline.columns))


def match_closest_pairs(pickups: DataFrame, couriers: DataFrame) -> DataFrame:
    """Return the result of repeatedly matching the closest pickup and courier in a zone and removing both.

    Bucketing requires one small side. Each pass fully matches the zones that have one, and removes guaranteed pairs
    from the oversized zones. Only the remaining rows of those zones enter the next pass.
    """
    limit = get_match_row_limit(pickups.sparkSession)
    sides, matches = [materialize(pickups), materialize(couriers)], []
    for pickups_lead in cycle((False, True)):
        zone_counts = _count_rows_by_zone(*sides)
        oversized = zone_counts.where(
            f"greatest(pickups, couriers) > {limit} AND least(pickups, couriers) > {limit // 2}"
        )
        if oversized.isEmpty():
            break
        zones = materialize(oversized.select("zone"))
        matches.append(
            _match_by_elimination(
                *(join_skewed(side, zones, "zone", "left_anti") for side in sides),
                _CLOSEST_PAIR,
            )
        )
        sides = [join_skewed(side, zones, "zone", "left_semi") for side in sides]
        matches.append(materialize(_certain_pairs(*sides, pickups_lead, limit // 2)))
        sides = [
            materialize(side.join(matches[-1], key, "left_anti"))
            for side, key in zip(sides, _PAIR_ORDER[1:])
        ]
    return reduce(
        DataFrame.unionByName, matches, _match_by_elimination(*sides, _CLOSEST_PAIR)
    )


def _match_mutual_nearest(
    pickup_neighbours: DataFrame, courier_neighbours: DataFrame
) -> DataFrame:
    """For mutually nearest locations, pair the n-th pickup at one with the n-th courier at the other.

    This matches a merchant and a depot of any size in one pass. It only holds for ids below ``rival``, the id at an
    equidistant location that would win the tie-break.
    """
    id_columns = ["call_id", "courier_id"]
    mutual = pickup_neighbours.select(
        *id_columns,
        struct(*_LOCATION_COLUMNS).alias("call_id_spot"),
        *alias_columns(courier_id_rival="rival"),
    ).join(
        courier_neighbours.select(
            *id_columns,
            struct(*_LOCATION_COLUMNS).alias("courier_id_spot"),
            *alias_columns(call_id_rival="rival"),
        ),
        id_columns,
    )

    def rank_within_location(rows: DataFrame, id_column: str) -> DataFrame:
        locations = mutual.selectExpr(
            f"{id_column}_spot.*", "call_id AS head", f"{id_column}_rival AS bar"
        )
        eligible = join_skewed(rows, locations, _LOCATION_COLUMNS).where(
            f"bar IS NULL OR {id_column} < bar"
        )
        return (
            build_skew_aware_window(
                eligible.select("head", id_column, "zone", "distance_m"),
                ["head"],
                [id_column],
            )
            .numbered("turn")
            .rows
        )

    couriers = rank_within_location(courier_neighbours, "courier_id").drop(
        "zone", "distance_m"
    )
    return (
        rank_within_location(pickup_neighbours, "call_id")
        .join(couriers, ["head", "turn"])
        .select("zone", *_PAIR_ORDER)
    )


def _certain_pairs(
    pickups: DataFrame, couriers: DataFrame, pickups_lead: bool, front_size: int
) -> DataFrame:
    """Return pairs guaranteed to be in the full greedy matching, at least one per zone.

    Pairs from mutually nearest locations qualify, and are the majority where the sides are spatially mixed. Elsewhere,
    such as around one large merchant, only the top ``front_size`` rows of one side are matched, ranked by distance to
    the other side. Their pairs qualify if they sort before the best pair of the first excluded row.
    """
    pair_columns = ["zone", *_PAIR_ORDER]
    pickup_neighbours = materialize(nearest_join(pickups, couriers, "courier_id"))
    courier_neighbours = materialize(nearest_join(couriers, pickups, "call_id"))
    mutual = _match_mutual_nearest(pickup_neighbours, courier_neighbours)

    ranked = (
        build_skew_aware_window(
            pickup_neighbours if pickups_lead else courier_neighbours,
            ["zone"],
            _PAIR_ORDER,
        )
        .numbered("place")
        .rows
    )
    ranked = materialize(ranked.where(col("place") <= front_size + 1))
    top_rows = ranked.where(col("place") <= front_size)
    sides = (
        (top_rows.select(*pickups.columns), couriers)
        if pickups_lead
        else (pickups, top_rows.select(*couriers.columns))
    )
    cutoffs = ranked.where(col("place") > front_size).select(
        "zone", struct(*_PAIR_ORDER).alias("rival")
    )
    candidates = join_skewed(
        _match_by_elimination(*sides, _CLOSEST_PAIR), cutoffs, "zone"
    )
    guaranteed = candidates.where(struct(*_PAIR_ORDER) < col("rival"))
    return (
        guaranteed.select(*pair_columns).unionByName(mutual).dropDuplicates(["call_id"])
    )


def _match_by_elimination(
    pickups: DataFrame, couriers: DataFrame, strategy: MatchStrategy
) -> DataFrame:
    """Match zones that fit in a task or have at most half the row limit on one side. Each pass halves the other side."""
    limit = get_match_row_limit(pickups.sparkSession)
    while True:
        zone_counts = _count_rows_by_zone(pickups, couriers)
        stats = _compute_zone_stats(zone_counts)
        if stats.larger_side <= limit:
            return _match_buckets(
                _assign_single_bucket(pickups),
                _assign_single_bucket(couriers),
                strategy,
                stats,
            )
        count_exprs = (
            f"ceil({side} / {limit}) AS {side}" for side in ("pickups", "couriers")
        )
        bucket_counts = materialize(
            zone_counts.where("pickups > 0 AND couriers > 0").selectExpr(
                "zone", *count_exprs
            )
        )
        pickup_buckets = bucket_counts.selectExpr(
            "zone", "pickups AS own", "couriers AS other"
        )
        courier_buckets = bucket_counts.selectExpr(
            "zone", "couriers AS own", "pickups AS other"
        )
        bucketed = _assign_buckets(
            pickups, ["call_id"], pickup_buckets
        ), _assign_buckets(couriers, strategy.courier_key, courier_buckets)
        matches = materialize(_match_buckets(*bucketed, strategy, stats))
        pickups = _filter_remaining_candidates(
            pickups, ["call_id"], pickup_buckets, matches
        )
        couriers = _filter_remaining_candidates(
            couriers, strategy.courier_key, courier_buckets, matches
        )


def _assign_buckets(
    rows: DataFrame, key: list[str], bucket_counts: DataFrame
) -> DataFrame:
    """Hash a side into its ``own`` number of buckets, or replicate it to every bucket of the ``other`` side."""
    bucket_expr = f"explode(if(own > 1, array(pmod(xxhash64({', '.join(key)}), own)), sequence(0L, other - 1))) AS heat"
    return join_skewed(rows, bucket_counts, "zone").selectExpr(
        *rows.columns, bucket_expr
    )


def _assign_single_bucket(rows: DataFrame) -> DataFrame:
    return rows.selectExpr("*", "0L AS heat")


def _filter_remaining_candidates(
    rows: DataFrame, key: list[str], bucket_counts: DataFrame, matches: DataFrame
) -> DataFrame:
    """Keep the matched rows, and all rows of the zones in which this side was not split."""
    flagged = join_skewed(rows, bucket_counts, "zone").join(
        matches.selectExpr(*key, "true AS won").distinct(), key, "left"
    )
    return materialize(flagged.where("won OR own = 1").select(*rows.columns))


def _match_buckets(
    pickups: DataFrame, couriers: DataFrame, strategy: MatchStrategy, stats: _ZoneStats
) -> DataFrame:
    """Apply the strategy to each zone and bucket."""
    # Adaptive execution sizes partitions by bytes, and would coalesce these small but slow groups into a single task.
    num_partitions = min(
        get_shuffle_partitions(pickups.sparkSession),
        1 + stats.total // _MIN_ROWS_PER_TASK,
    )

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        return (
            rows.toDF(*rows.columns)
            .repartition(num_partitions, "zone", "heat")
            .groupBy("zone", "heat")
        )

    candidates = strategy.equip(pickups, couriers) if strategy.equip else couriers
    return (
        group_by_bucket(pickups)
        .cogroup(group_by_bucket(candidates))
        .applyInArrow(strategy.match, strategy.schema)
    )


def _count_rows_by_zone(
    pickups: DataFrame, couriers: DataFrame, pickup_weight: str = "1"
) -> DataFrame:
    sides = pickups.selectExpr("zone", f"{pickup_weight} AS pickups", "0 AS couriers")
    sides = sides.union(couriers.selectExpr("zone", "0", "1"))
    return sides.groupBy("zone").agg(
        *alias_columns(pickups="sum(pickups)", couriers="sum(couriers)")
    )


def _compute_zone_stats(zone_counts: DataFrame) -> _ZoneStats:
    return _ZoneStats(
        *zone_counts.selectExpr(
            "sum(pickups + couriers)", "max(greatest(pickups, couriers))"
        )
        .fillna(0)
        .first()
    )
