"""Check whether orders were picked up on time, based on when the bus received their messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, least, when

from parcelflow.functions.columns import alias_columns
from parcelflow.operators.skew import join_skewed

PICKUP_HOURS = 24


def get_first_order_events(events: DataFrame) -> DataFrame:
    """Return the ``order_seq`` and ``ordered_at`` of each waybill's first order event by ``seq``.

    ``earliest_at`` is the minimum ``received_at`` across all of the waybill's order events.
    """
    order_seq = "if(topic = 'order', seq, NULL)"
    return events.groupBy("awb").agg(
        *alias_columns(
            order_seq=f"min({order_seq})",
            ordered_at=f"min_by(received_at, {order_seq})",
            earliest_at="min(if(topic = 'order', received_at, NULL))",
        )
    )


def check_pickup_deadlines(
    new_orders: DataFrame,
    tracked_orders: DataFrame,
    shipping_events: DataFrame,
    now: Column,
    hours: int = PICKUP_HOURS,
) -> DataFrame:
    """Return the pickup outcome as of ``now`` for both new and already tracked orders.

    ``new_orders`` comes from ``get_first_order_events``, and ``shipping_events`` has ``awb`` and ``received_at``.
    The pickup is the earliest shipping event within ``hours`` before or after the order, since messages can arrive
    out of order across topics. An order without one is 'waiting' until the deadline passes and 'missed' afterwards.
    """
    time_limit = expr(f"INTERVAL {int(hours)} HOURS")
    first_order_aggs = alias_columns(
        order_seq="min(order_seq)",
        ordered_at="min_by(ordered_at, order_seq)",
        known="min_by(picked_up_at, order_seq)",
    )
    orders = (
        tracked_orders.unionByName(new_orders, allowMissingColumns=True)
        .groupBy("awb")
        .agg(*first_order_aggs)
    )
    within_limit = F.abs(col("received_at") - col("ordered_at")) <= time_limit
    matched = (
        join_skewed(shipping_events, orders.select("awb", "ordered_at"), "awb")
        .where(within_limit)
        .groupBy("awb")
        .agg(*alias_columns(found="min(received_at)"))
    )
    with_pickup_time = orders.join(matched, "awb", "left").withColumn(
        "picked_up_at", least("known", "found")
    )
    outcome = (
        when(isnotnull("picked_up_at"), "picked_up")
        .when(now > col("ordered_at") + time_limit, "missed")
        .otherwise("waiting")
    )
    return with_pickup_time.select(
        "awb", "order_seq", "ordered_at", "picked_up_at", outcome.alias("outcome")
    )
