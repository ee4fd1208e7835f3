"""Management dashboard metrics, as individual tiles and as a single combined record.

The record is derived from additive aggregates: counts and sums per ``facet`` (month, service, hub, courier or channel)
and ``label``. One pass over a fact table yields all of its aggregates, and they can be added and subtracted, so a
streaming job can update them incrementally without rescanning the fact tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, transform, when

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.times import month_name
from parcelflow.operators.shipments import NO_COURIER, filter_assigned_shipments

METRIC_COLUMNS = (
    "items",
    "revenue",
    "timed",
    "hours",
    "earnings",
    "rating",
    "successes",
)

_MONTH = "cast(date_key DIV 100 % 100 AS int)"


def shipment_totals(shipments: DataFrame) -> DataFrame:
    """Compute the shipment count (including undelivered shipments), total revenue and mean delivery time."""
    metrics = alias_columns(
        total_delivery="count(*)",
        total_revenue="sum(tarif_total)",
        avg_duration_hours="avg(actual_duration_hours)",
    )
    return shipments.agg(*metrics).fillna(0)


def notification_totals(notifications: DataFrame) -> DataFrame:
    """Compute the notification count and success percentage from the fact table or the send log."""
    metrics = alias_columns(
        notification_count="count(*)",
        notification_success_rate="100 * avg(cast(success AS double))",
    )
    return notifications.agg(*metrics).fillna(0)


def driver_averages(shipments: DataFrame) -> DataFrame:
    """Compute mean courier earnings and rating over shipments with an assigned courier."""
    metrics = alias_columns(
        driver_avg_earnings="avg(driver_earnings)",
        driver_avg_rating="avg(driver_rating)",
    )
    return filter_assigned_shipments(shipments).agg(*metrics).fillna(0)


def active_drivers(shipments: DataFrame) -> DataFrame:
    """Return the exact distinct count of couriers with at least one shipment."""
    return filter_assigned_shipments(shipments).agg(
        *alias_columns(driver_active_count="count(DISTINCT courier_id)")
    )


def monthly_volume(shipments: DataFrame) -> DataFrame:
    """Count shipments per calendar month, combining all years."""
    monthly_counts = shipments.groupBy(*alias_columns(month_num=_MONTH)).agg(
        *alias_columns(volume="count(*)")
    )
    return monthly_counts.select(
        "month_num", month_name("month_num").alias("month_name"), "volume"
    )


def service_mix(shipments: DataFrame) -> DataFrame:
    """Count shipments per service type."""
    return shipments.groupBy("service_type").agg(*alias_columns(shipments="count(*)"))


def warehouse_load(shipments: DataFrame) -> DataFrame:
    """Count shipments per last known hub, including delivered shipments."""
    return shipments.groupBy("warehouse_id").agg(*alias_columns(shipments="count(*)"))


def channel_reliability(notifications: DataFrame) -> DataFrame:
    """Compute notification success and failure percentages per channel from the fact table or the send log."""
    return notifications.groupBy("channel").agg(
        *alias_columns(
            success_rate="100 * avg(cast(success AS double))",
            failure_rate="100 * avg(cast(NOT success AS double))",
        )
    )


def shipment_metric_deltas(shipments: DataFrame) -> DataFrame:
    """Return the unaggregated metric deltas for each shipment and facet."""
    facets = f"""stack(4,
        'month', lpad({_MONTH}, 2, '0'),
        'service', service_type,
        'hub', warehouse_id,
        'courier', nullif(courier_id, '{NO_COURIER}')) AS (facet, label)"""
    deltas = shipments.selectExpr(
        facets,
        "1L AS items",
        "tarif_total AS revenue",
        "if(actual_duration_hours IS NULL, 0L, 1L) AS timed",
        "actual_duration_hours AS hours",
        "driver_earnings AS earnings",
        "driver_rating AS rating",
        "0L AS successes",
    )
    return deltas.where("label IS NOT NULL")


def notification_metric_deltas(notifications: DataFrame) -> DataFrame:
    """Return the metric deltas for each row of the notification fact table or notification log."""
    return notifications.selectExpr(
        "'channel' AS facet",
        "channel AS label",
        "1L AS items",
        "0D AS revenue",
        "0L AS timed",
        "0D AS hours",
        "0D AS earnings",
        "0D AS rating",
        "if(success, 1L, 0L) AS successes",
    )


def negate_deltas(deltas: DataFrame) -> DataFrame:
    """Negate every metric to retract the given deltas."""
    return deltas.selectExpr(
        "facet", "label", *(f"-{name} AS {name}" for name in METRIC_COLUMNS)
    )


def aggregate_metric_deltas(*deltas: DataFrame) -> DataFrame:
    """Sum deltas by facet and label, keeping only groups with a positive item count."""
    grouped = reduce(DataFrame.unionByName, deltas).groupBy("facet", "label")
    return grouped.agg(
        *alias_columns(**{name: f"sum({name})" for name in METRIC_COLUMNS})
    ).where("items > 0")


def _total_sql(facet: str, measure: str) -> str:
    return f"coalesce(sum({measure}) FILTER (WHERE facet = '{facet}'), 0)"


def _mean_sql(facet: str, measure: str, per: str = "items") -> str:
    return f"coalesce(try_divide({_total_sql(facet, measure)}, {_total_sql(facet, per)}), 0)"


def _series(facet: str, value_expr: str) -> Column:
    """Collect a facet's values into an array sorted by label."""
    points = f"collect_list(struct(label, {value_expr} AS value)) FILTER (WHERE facet = '{facet}')"
    return expr(f"sort_array({points}).value")


def dashboard_metrics(aggregates: DataFrame) -> DataFrame:
    """Return all dashboard metrics as one record, with each chart as parallel arrays. Metrics with no rows are 0."""
    no_shipments = expr("count_if(facet = 'month') = 0")
    month_names = transform(
        _series("month", "try_cast(label AS int)"),
        lambda month_num: month_name(month_num),
    )
    return aggregates.agg(
        *alias_columns(
            total_delivery=_total_sql("month", "items"),
            total_revenue=_total_sql("month", "revenue"),
            avg_duration_hours=_mean_sql("month", "hours", per="timed"),
            notification_count=_total_sql("channel", "items"),
            notification_success_rate=_mean_sql("channel", "100 * successes"),
            driver_avg_earnings=_mean_sql("courier", "earnings"),
            driver_avg_rating=_mean_sql("courier", "rating"),
            driver_active_count="count_if(facet = 'courier')",
            monthly_labels=when(no_shipments, expr("array('No Data')")).otherwise(
                month_names
            ),
            monthly_volumes=when(no_shipments, expr("array(0L)")).otherwise(
                _series("month", "items")
            ),
            service_types=_series("service", "label"),
            service_counts=_series("service", "items"),
            warehouse_ids=_series("hub", "label"),
            warehouse_counts=_series("hub", "items"),
            notif_channels=_series("channel", "label"),
            notif_success_rates=_series("channel", "100 * successes / items"),
            notif_failure_rates=_series("channel", "100 * (items - successes) / items"),
        )
    )
