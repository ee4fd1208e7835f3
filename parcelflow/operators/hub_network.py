"""Hub network metrics derived from tracking scans: dwell times, backlog, transit times and fastest routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.times import hours_between, month_start, whole_seconds_between
from parcelflow.operators.skew import (
    SkewAwareWindow,
    build_skew_aware_window,
    join_skewed,
    compute_median_bounds,
)
from parcelflow.sources.files import materialize


def _order_scans_by_waybill(scans: DataFrame) -> SkewAwareWindow:
    return build_skew_aware_window(scans, ["awb"], ["scanned_at", "scan_id"])


def sessionize_hub_stays(scans: DataFrame) -> DataFrame:
    """Collapse a waybill's consecutive AT_HUB scans at the same hub into one row per stay.

    ``started_at`` is the time of the stay's first scan; ``ended_at`` is that of the first scan after the stay, if any.
    """
    with_hub = scans.withColumn(
        "hub", expr("if(activity_code = 'AT_HUB', nullif(location_code, ''), NULL)")
    )
    transitions = (
        _order_scans_by_waybill(with_hub)
        .previous("hub_before", "hub")
        .where("hub IS DISTINCT FROM hub_before")
    )
    stays = transitions.following("ended_at", "scanned_at").rows.where(
        "hub IS NOT NULL"
    )
    return stays.selectExpr(
        "scan_id", "hub AS location_code", "scanned_at AS started_at", "ended_at"
    )


def dwell_times(stays: DataFrame) -> DataFrame:
    """Return stay counts and the mean, exact median and maximum duration of completed stays, by hub and month."""
    group_keys = ["location_code", "start_month"]
    durations = materialize(
        stays.select(
            "scan_id",
            "location_code",
            *alias_columns(
                start_month=month_start("started_at"),
                hours=hours_between("started_at", "ended_at"),
            ),
        )
    )
    stats = durations.groupBy(*group_keys).agg(
        *alias_columns(
            stays="count(*)",
            open_stays="count_if(hours IS NULL)",
            avg_hours="avg(hours)",
            max_hours="max(hours)",
        )
    )
    return stats.join(
        compute_median_bounds(durations, group_keys, "hours", "scan_id"),
        group_keys,
        "left",
    ).selectExpr(
        *group_keys,
        "stays",
        "open_stays",
        "avg_hours",
        "(lower_middle + upper_middle) / 2 AS median_hours",
        "max_hours",
    )


def daily_backlog(stays: DataFrame) -> DataFrame:
    """Return arrivals, departures and end-of-day backlog for each hub and day with activity."""
    events = stays.selectExpr(
        "location_code",
        "stack(2, to_date(started_at), true, to_date(ended_at), false) AS (stock_date, arrival)",
    )
    daily_counts = (
        events.where("stock_date IS NOT NULL")
        .groupBy("location_code", "stock_date")
        .agg(
            *alias_columns(
                arrivals="count_if(arrival)", departures="count_if(NOT arrival)"
            )
        )
    )
    return daily_counts.selectExpr(
        "*",
        "sum(arrivals - departures) OVER (PARTITION BY location_code ORDER BY stock_date) AS backlog",
    )


def hub_legs(scans: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return one row per parcel leg: a departure from one known hub directly followed by an arrival at another."""
    paired = (
        _order_scans_by_waybill(scans)
        .following("next", struct("location_code", "activity_code", "scanned_at"))
        .rows
    )
    legs = (
        paired.where("activity_code = 'IN_TRANSIT' AND next.activity_code = 'AT_HUB'")
        .select(
            "scan_id",
            *alias_columns(
                from_hub="location_code",
                to_hub="next.location_code",
                seconds=whole_seconds_between("scanned_at", "next.scanned_at"),
            ),
        )
        .where("from_hub <> to_hub AND seconds >= 1")
    )
    for hub_col in ("from_hub", "to_hub"):
        legs = join_skewed(
            legs,
            warehouses.selectExpr(f"warehouse_id AS {hub_col}"),
            hub_col,
            "left_semi",
        )
    return legs


def leg_times(legs: DataFrame) -> DataFrame:
    """Return the leg count and the minimum, exact lower median and maximum transit time of each directed link."""
    link_keys = ["from_hub", "to_hub"]
    legs = materialize(legs)
    stats = legs.groupBy(*link_keys).agg(
        *alias_columns(
            legs="count(*)", min_seconds="min(seconds)", max_seconds="max(seconds)"
        )
    )
    return stats.join(
        compute_median_bounds(legs, link_keys, "seconds", "scan_id"), link_keys
    ).selectExpr(
        *link_keys,
        "legs",
        "min_seconds",
        "lower_middle AS median_seconds",
        "max_seconds",
    )


def find_fastest_routes(links: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths over the ``leg_times`` links, breaking ties by fewest hops.

    Each iteration self-joins the best routes, which doubles the hop limit. Every subpath of a shortest path
    is itself a shortest path, so the search has converged once no route reaches the limit. The cost depends
    only on the number of hubs in the master table, not on traffic volume.
    """
    routes = materialize(
        links.selectExpr(
            "from_hub",
            "to_hub",
            "median_seconds AS total_seconds",
            "1 AS hops",
            "array(from_hub, to_hub) AS route",
        )
    )
    hop_limit = max_observed_hops = 1
    while max_observed_hops == hop_limit:
        join_condition = expr(
            "head.to_hub = tail.from_hub AND head.from_hub <> tail.to_hub"
        )
        extended_routes = (
            routes.alias("head")
            .join(routes.alias("tail"), join_condition)
            .selectExpr(
                "head.from_hub",
                "tail.to_hub",
                "head.total_seconds + tail.total_seconds AS total_seconds",
                "head.hops + tail.hops AS hops",
                "concat(head.route, slice(tail.route, 2, tail.hops)) AS route",
            )
        )
        by_pair = routes.unionByName(extended_routes).groupBy("from_hub", "to_hub")
        best = by_pair.agg(
            *alias_columns(best="min(struct(total_seconds, hops, route))")
        ).select("from_hub", "to_hub", "best.*")
        observation = Observation()
        routes = materialize(best.observe(observation, F.max("hops").alias("longest")))
        hop_limit = 2 * hop_limit
        max_observed_hops = observation.get.get("longest")
    return routes
