"""Courier GPS ping transformations: latest positions, distance travelled and shift sessionization."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, struct, to_date

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.geo import haversine_km
from parcelflow.operators.skew import asof_join, build_skew_aware_window, join_skewed
from parcelflow.sources.files import materialize

SHIFT_GAP_MINUTES = 30


def filter_valid_pings(pings: DataFrame) -> DataFrame:
    """Keep pings that have a courier ID and a position. A device without a GPS fix sends nulls or (0, 0)."""
    non_null_pings = pings.where(
        "courier_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL"
    )
    return non_null_pings.where("latitude <> 0 OR longitude <> 0")


def get_latest_positions(pings: DataFrame) -> DataFrame:
    """Return each courier's latest ping, breaking ties by highest ``ping_id``. Supports batch and streaming input."""
    latest_ping = expr(
        "max_by(struct(ping_id, pinged_at, latitude, longitude), struct(pinged_at, ping_id)) AS ping"
    )
    return pings.groupBy("courier_id").agg(latest_ping).select("courier_id", "ping.*")


def compute_daily_distance(pings: DataFrame) -> DataFrame:
    """Sum the kilometres between consecutive pings per courier and day, excluding segments that cross midnight."""
    partition_cols = ["courier_id", "ping_date"]
    valid_pings = (
        filter_valid_pings(pings)
        .where("courier_id <> ''")
        .distinct()
        .withColumn("ping_date", to_date("pinged_at"))
    )
    window = build_skew_aware_window(
        valid_pings, partition_cols, ["pinged_at", "ping_id"]
    ).previous("before", struct("latitude", "longitude"))
    segment_km = haversine_km(
        "before.latitude", "before.longitude", "latitude", "longitude"
    )
    return window.rows.groupBy(*partition_cols).agg(
        *alias_columns(
            pings="count(*)",
            first_ping_at="min(pinged_at)",
            last_ping_at="max(pinged_at)",
            distance_km=coalesce(F.sum(segment_km), lit(0.0)),
        )
    )


def compute_assignment_distances(
    events: DataFrame, orders: DataFrame, pings: DataFrame, max_age_minutes: int = 30
) -> DataFrame:
    """Compute the distance from the sender to the courier's latest ping as of each shipping event.

    Pings older than ``max_age_minutes`` at the time of the event are ignored.
    """
    assignments = events.where("topic = 'shipping' AND courier_id IS NOT NULL")
    with_sender_coords = join_skewed(
        assignments.select("seq", "awb", "courier_id", "event_time"),
        orders.select("awb", "sender_lat", "sender_lng"),
        "awb",
    )
    valid_pings = filter_valid_pings(pings).distinct()
    matched = asof_join(
        materialize(with_sender_coords),
        valid_pings,
        ["courier_id"],
        ("event_time", "seq"),
        ("pinged_at", "ping_id"),
    )
    recent_ping_sql = f"if(match.pinged_at >= event_time - INTERVAL {int(max_age_minutes)} MINUTES, match, NULL)"
    distance_km = haversine_km(
        "ping.latitude", "ping.longitude", "sender_lat", "sender_lng"
    )
    return matched.withColumn("ping", expr(recent_ping_sql)).select(
        "seq",
        "awb",
        "courier_id",
        "event_time",
        "ping.ping_id",
        distance_km.alias("distance_km"),
    )


def courier_shifts(
    pings: DataFrame,
    existing_shifts: DataFrame | None = None,
    gap_minutes: int = SHIFT_GAP_MINUTES,
) -> DataFrame:
    """Sessionize deduplicated pings into shifts at gaps longer than ``gap_minutes``, extending ``existing_shifts``.

    Such a gap cannot occur within a time bucket of ``gap_minutes``, so pings are pre-aggregated per bucket.
    The window then sorts only a few dozen rows per courier and day, regardless of ping frequency.
    """
    gap_sql = f"INTERVAL {int(gap_minutes)} MINUTES"
    time_bucket = expr(
        f"(pinged_at - TIMESTAMP_NTZ '0001-01-01') DIV {gap_sql} AS interval"
    )
    intervals = (
        pings.groupBy("courier_id", time_bucket)
        .agg(
            *alias_columns(
                started_at="min(pinged_at)", ended_at="max(pinged_at)", pings="count(*)"
            )
        )
        .drop("interval")
    )
    if existing_shifts is not None:
        intervals = intervals.unionByName(existing_shifts)
    window = Window.partitionBy("courier_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = intervals.withColumn(
        "after_break", col("started_at") > previous_max_end + expr(gap_sql)
    )
    shifts = flagged.withColumn("shift", count_if("after_break").over(window)).groupBy(
        "courier_id", "shift"
    )
    return shifts.agg(
        *alias_columns(
            started_at="min(started_at)", ended_at="max(ended_at)", pings="sum(pings)"
        )
    ).drop("shift")
