"""Management reports over shipment rows.

Reports require only the columns of the shipment fact table with its dimension keys resolved, so they can run on
either the persisted star schema or shipments derived on the fly.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
)

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.promises import deadline_from_days_label
from parcelflow.functions.times import hours_between, month_name
from parcelflow.operators.dimensions import hub_profiles
from parcelflow.operators.orders import with_promised_times
from parcelflow.operators.shipments import NO_COURIER, filter_assigned_shipments
from parcelflow.operators.skew import join_skewed


def _with_period(shipments: DataFrame) -> DataFrame:
    with_month = shipments.withColumn(
        "order_month", expr("make_date(date_key DIV 10000, date_key DIV 100 % 100, 1)")
    )
    return with_month.selectExpr(
        "*",
        "year(order_month) AS year",
        "quarter(order_month) AS quarter",
        "month(order_month) AS month_num",
    )


def revenue_report(shipments: DataFrame) -> DataFrame:
    """Aggregate shipment count, revenue and mean price by month and service."""
    totals = (
        _with_period(shipments)
        .groupBy("year", "month_num", "service_type")
        .agg(
            *alias_columns(
                shipments="count(*)",
                revenue="sum(tarif_total)",
                avg_tariff="avg(tarif_total)",
            )
        )
    )
    return totals.select(
        "year",
        "month_num",
        month_name("month_num").alias("month_name"),
        *totals.columns[2:],
    )


def new_business_report(shipments: DataFrame, new_orders: DataFrame) -> DataFrame:
    """Aggregate shipment count and revenue by month and service, both overall and for ``new_orders``."""
    flagged = shipments.join(
        new_orders.selectExpr("awb", "true AS is_new"), "awb", "left"
    )
    grouped = _with_period(flagged).groupBy("year", "month_num", "service_type")
    return grouped.agg(
        *alias_columns(
            shipments="count(*)",
            new_shipments="count(is_new)",
            revenue="sum(tarif_total)",
            new_revenue="sum(if(is_new, tarif_total, 0))",
        )
    )


def revenue_trend(shipments: DataFrame) -> DataFrame:
    """Compute monthly revenue and month-over-month growth (null if the previous calendar month had no revenue)."""
    monthly_totals = (
        _with_period(shipments)
        .groupBy("year", "month_num")
        .agg(*alias_columns(shipments="count(*)", revenue="sum(tarif_total)"))
    )
    previous_month_window = (
        "ORDER BY year * 12 + month_num RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    with_previous = monthly_totals.selectExpr(
        "*", f"max(revenue) OVER ({previous_month_window}) AS previous_revenue"
    )
    return with_previous.selectExpr(
        "*",
        "try_divide(100 * (revenue - previous_revenue), previous_revenue) AS growth_percent",
    )


def revenue_cube(shipments: DataFrame) -> DataFrame:
    """Aggregate shipment count and revenue for every time grain and every subset of the three product options.

    The 32 grouping sets are rolled up from the finest grain, so each shipment is aggregated once instead of 32 times.
    """
    time_cols = ["year", "quarter", "month_num"]
    option_cols = ["service_type", "has_insurance", "has_packing"]
    grouping_sets = [
        [*time_cols[:depth], *subset]
        for depth in range(len(time_cols) + 1)
        for size in range(len(option_cols) + 1)
        for subset in combinations(option_cols, size)
    ]
    grouped = _with_period(shipments).groupBy(*time_cols, *option_cols)
    pre_aggregated = grouped.agg(
        *alias_columns(shipments="count(*)", revenue="sum(tarif_total)")
    )
    return pre_aggregated.groupingSets(grouping_sets, *time_cols, *option_cols).agg(
        *alias_columns(shipments="sum(shipments)", revenue="sum(revenue)")
    )


def route_report(shipments: DataFrame) -> DataFrame:
    """Aggregate shipment count and revenue by origin province and destination city."""
    grouped = shipments.groupBy("origin_province", "destination_city")
    return grouped.agg(*alias_columns(shipments="count(*)", revenue="sum(tarif_total)"))


def destination_volume(shipments: DataFrame) -> DataFrame:
    """Count shipments by destination province."""
    return shipments.groupBy("destination_province").agg(
        *alias_columns(shipments="count(*)")
    )


def driver_report(shipments: DataFrame) -> DataFrame:
    """Compute mean earnings and rating per shipment, and the active courier count, by month and origin province."""
    grouped = _with_period(filter_assigned_shipments(shipments)).groupBy(
        "year", "month_num", "origin_province"
    )
    return grouped.agg(
        *alias_columns(
            shipments="count(*)",
            avg_earnings="avg(driver_earnings)",
            avg_rating="avg(driver_rating)",
            active_couriers="count(DISTINCT courier_id)",
        )
    )


def courier_statements(shipments: DataFrame, couriers: DataFrame) -> DataFrame:
    """Aggregate shipment counts, earnings and mean delivery duration by courier and order month."""
    grouped = _with_period(filter_assigned_shipments(shipments)).groupBy(
        "courier_id", "order_month"
    )
    totals = grouped.agg(
        *alias_columns(
            shipments="count(*)",
            delivered="count(actual_duration_hours)",
            earnings="sum(driver_earnings)",
            avg_duration_hours="avg(actual_duration_hours)",
        )
    )
    with_zone = totals.join(couriers.select("courier_id", "zone"), "courier_id")
    return with_zone.select("courier_id", "order_month", "zone", *totals.columns[2:])


def rank_within_zone(statements: DataFrame) -> DataFrame:
    """Add ``zone_rank`` by descending shipment count within each zone and month. Ties share a rank.

    Only the distinct shipment counts are sorted, which keeps the window small even in zones with many couriers.
    """
    key_cols = ["zone", "order_month", "shipments"]
    rank_offset_sql = "sum(count) OVER (PARTITION BY zone, order_month ORDER BY shipments DESC) - count"
    ranks = (
        statements.groupBy(*key_cols)
        .count()
        .selectExpr(*key_cols, f"cast(1 + {rank_offset_sql} AS int) AS zone_rank")
    )
    return join_skewed(statements, ranks, key_cols).select(
        *statements.columns, "zone_rank"
    )


def approx_active_couriers(shipments: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct couriers per day, per month and overall, within about 1% by default.

    One HyperLogLog sketch is built per day, and the daily sketches are merged for the coarser grains.
    """
    daily_sketches = (
        filter_assigned_shipments(shipments)
        .groupBy("date_key")
        .agg(
            count("*").alias("shipments"),
            hll_sketch_agg("courier_id", precision_bits).alias("sketch"),
        )
        .withColumn(
            "day", expr("cast(to_date(lpad(date_key, 8, '0'), 'yyyyMMdd') AS string)")
        )
    )
    period_sketches = daily_sketches.selectExpr(
        "stack(3, 'day', day, 'month', left(day, 7), 'all', 'all') AS (grain, period)",
        "shipments",
        "sketch",
    )
    return period_sketches.groupBy("grain", "period").agg(
        *alias_columns(
            shipments="sum(shipments)",
            active_couriers="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def hub_congestion_report(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Count shipments by last known hub name and status."""
    counts = hub_profiles(
        shipments.groupBy("warehouse_id", "order_status").count(), warehouses
    )
    return counts.groupBy("warehouse_name", "order_status").agg(
        *alias_columns(shipments="sum(count)")
    )


def hub_throughput_report(shipments: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Aggregate shipment count and mean weight by last known hub, with city and region subtotals and a grand total."""
    hub_totals = shipments.groupBy("warehouse_id").agg(
        *alias_columns(parcels="count(*)", weight="sum(package_weight)")
    )
    rollup = hub_profiles(hub_totals, warehouses).rollup(
        "region", "city", "warehouse_id"
    )
    totals = rollup.agg(
        *alias_columns(
            level="array('hub', 'city', 'region', 'total')[bit_count(grouping_id())]",
            shipments="sum(parcels)",
            avg_weight="sum(weight) / sum(parcels)",
        )
    )
    return totals.select(
        "level", "region", "city", "warehouse_id", "shipments", "avg_weight"
    )


def eta_accuracy_report(shipments: DataFrame) -> DataFrame:
    """Compute the mean absolute error of predicted delivery durations by month and service."""
    grouped = _with_period(shipments).groupBy("year", "month_num", "service_type")
    return grouped.agg(
        *alias_columns(
            shipments="count(*)",
            measured="count(actual_duration_hours)",
            mae_hours="avg(abs(eta_prediction_error))",
            avg_duration_hours="avg(actual_duration_hours)",
        )
    )


def approx_duration_percentiles(
    shipments: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 delivery hours by service and province pair, with a rank error of ``1 / accuracy``."""
    group_cols = ["service_type", "origin_province", "destination_province"]
    percentiles = percentile_approx("actual_duration_hours", [0.5, 0.9, 0.99], accuracy)
    grouped = shipments.where("actual_duration_hours IS NOT NULL").groupBy(*group_cols)
    return grouped.agg(
        *alias_columns(delivered="count(*)", hours=percentiles)
    ).selectExpr(
        *group_cols,
        "delivered",
        "hours[0] AS p50_hours",
        "hours[1] AS p90_hours",
        "hours[2] AS p99_hours",
    )


def on_time_delivery(shipments: DataFrame) -> DataFrame:
    """Compute the on-time delivery rate by month and service.

    For an ETA range such as '2-3 Hari', the deadline is the upper bound.
    """
    deliveries = with_promised_times(
        shipments.where("delivered_at IS NOT NULL AND eta <> ''")
    )
    deadline = coalesce(deadline_from_days_label("eta", "created_at"), "promised_at")
    with_delay = _with_period(
        deliveries.withColumn("hours_late", hours_between(deadline, "delivered_at"))
    )
    return with_delay.groupBy("order_month", "service_type").agg(
        *alias_columns(
            delivered="count(*)",
            on_time="count_if(hours_late <= 0)",
            on_time_rate="100 * count_if(hours_late <= 0) / count(*)",
            avg_hours_late="avg(hours_late) FILTER (WHERE hours_late > 0)",
        )
    )


def notification_report(**sources: DataFrame) -> DataFrame:
    """Compute notification success and failure counts and rates by source, channel and event type."""
    source_dfs = [
        df.select(lit(name).alias("source"), "channel", "event_type", "success")
        for name, df in sources.items()
    ]
    notifications = reduce(DataFrame.union, source_dfs)
    counts = notifications.groupBy("source", "channel", "event_type").agg(
        *alias_columns(
            total="count(*)",
            successes="count_if(success)",
            failures="count(*) - count_if(success)",
        )
    )
    return counts.selectExpr(
        "*",
        "100 * successes / total AS success_rate",
        "100 * failures / total AS failure_rate",
    )


def measure_scorecard(shipments: DataFrame, notifications: DataFrame) -> DataFrame:
    """Aggregate all shipment and notification measures into one row. Aggregates over no rows default to 0."""
    assigned_filter = f"FILTER (WHERE courier_id <> '{NO_COURIER}')"
    shipment_metrics = shipments.agg(
        *alias_columns(
            shipments="count(*)",
            revenue="sum(tarif_total)",
            avg_tariff="avg(tarif_total)",
            total_km="sum(distance_km)",
            avg_km="avg(distance_km)",
            avg_weight="avg(package_weight)",
            avg_volumetric_weight="avg(volumetric_weight)",
            avg_predicted_hours="avg(predicted_duration_hours)",
            avg_actual_hours="avg(actual_duration_hours)",
            mae_hours="avg(abs(eta_prediction_error))",
            total_earnings=f"sum(driver_earnings) {assigned_filter}",
            avg_earnings=f"avg(driver_earnings) {assigned_filter}",
            avg_rating=f"avg(driver_rating) {assigned_filter}",
            active_couriers=f"count(DISTINCT nullif(courier_id, '{NO_COURIER}'))",
            shipment_notifications="sum(notification_count)",
        )
    )
    notification_metrics = notifications.selectExpr(
        "struct(count(*) AS notifications, 100 * avg(cast(success AS double)) AS notification_success_rate)"
    )
    return (
        shipment_metrics.withColumn("sent", notification_metrics.scalar())
        .select(*shipment_metrics.columns, "sent.*")
        .fillna(0)
    )
