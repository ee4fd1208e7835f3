"""Create orders from booking requests and query the order table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    dense_rank,
    explode,
    expr,
    isnull,
    lit,
    substring,
    when,
)

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.places import city_code
from parcelflow.functions.promises import deadline_from_duration, deadline_from_date
from parcelflow.functions.times import format_compact_time
from parcelflow.operators.skew import build_skew_aware_window, join_skewed

# A waybill is a prefix (city code and yyMMddHHmmss) and a serial number of four base-36 digits.
PREFIX_LENGTH = 15
SERIAL_DIGITS = 4
SERIALS_PER_PREFIX = 36**SERIAL_DIGITS


def create_orders(priced_requests: DataFrame, issued_waybills: DataFrame) -> DataFrame:
    """Create one order per row of ``price_requests``, without reusing any of the ``issued_waybills``.

    Only three columns are sorted by prefix. The wide rows keep their partitioning from deduplication.
    """
    waybills = assign_waybills(
        priced_requests.select("request_id", "sender_city", "created_at"),
        issued_waybills,
    )
    orders = priced_requests.join(
        waybills.select("request_id", "awb_prefix", "awb"), "request_id"
    )
    return orders.withColumn("status", lit("Shipment Created"))


def assign_waybills(orders: DataFrame, issued_waybills: DataFrame) -> DataFrame:
    """Add ``awb_prefix`` and ``awb``, assigning the lowest unissued serials of each prefix in request order.

    The n-th free serial is n plus the number of issued serials that have at most n free ones below them. So
    sorting orders and issued waybills together finds it, and unlike a random serial it cannot collide. A window per
    prefix is safe here because the waybill format limits the partition size.
    """
    prefix = concat(
        city_code("sender_city"), substring(format_compact_time("created_at"), 3, 12)
    )
    prefixed = orders.withColumn("awb_prefix", prefix)
    issued_serials = _parse_issued_serials(issued_waybills).join(
        prefixed.select("awb_prefix"), "awb_prefix", "left_semi"
    )
    combined = prefixed.unionByName(
        issued_serials, allowMissingColumns=True
    ).repartition("awb_prefix")

    is_order, rank = isnull("_taken"), col("_nth")
    rank_window = Window.partitionBy("awb_prefix", is_order).orderBy(
        coalesce("_taken", "request_id")
    )
    free_serials_below = when(is_order, rank).otherwise(col("_taken") - rank)
    running_window = (
        Window.partitionBy("awb_prefix")
        .orderBy(free_serials_below, is_order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    numbered = (
        combined.withColumn("_nth", dense_rank().over(rank_window) - 1)
        .withColumn(
            "_serial",
            rank + F.max(when(is_order, 0).otherwise(rank + 1)).over(running_window),
        )
        .where(is_order)
    )
    awb = f"""if(_serial < {SERIALS_PER_PREFIX},
                 concat(awb_prefix, lpad(conv(_serial, 10, 36), {SERIAL_DIGITS}, '0')),
                 raise_error(concat('no waybill is left for the prefix ', awb_prefix)))"""
    return numbered.withColumn("awb", expr(awb)).drop("_taken", "_nth", "_serial")


def _parse_issued_serials(issued_waybills: DataFrame) -> DataFrame:
    """Extract the prefix and serial of each waybill in the current format; others cannot collide with a new one."""
    well_formed = issued_waybills.where(
        col("awb").rlike(rf"(?s)\A.{{{PREFIX_LENGTH}}}[0-9A-Z]{{{SERIAL_DIGITS}}}\z")
    )
    return well_formed.selectExpr(
        f"left(awb, {PREFIX_LENGTH}) AS awb_prefix",
        f"cast(conv(right(awb, {SERIAL_DIGITS}), 36, 10) AS int) AS _taken",
    )


def with_promised_times(orders: DataFrame) -> DataFrame:
    """Add the ``promised_at`` deadline parsed from an order's ``eta`` string, and the ``basis`` used to derive it.

    The basis is 'none' for an empty string, 'timestamp' for a date, 'duration' for hours, days or minutes in
    English, and otherwise 'default', which allows one day.
    """
    parsed = orders.withColumns(
        {
            "_stated": deadline_from_date("eta"),
            "_after": deadline_from_duration("eta", "created_at"),
        }
    )
    return parsed.selectExpr(
        *orders.columns,
        """CASE WHEN coalesce(eta, '') = '' THEN 'none'
                WHEN _stated IS NOT NULL THEN 'timestamp'
                WHEN _after IS NOT NULL THEN 'duration'
                ELSE 'default' END AS basis""",
        "if(eta <> '', coalesce(_stated, _after, created_at + INTERVAL 1 DAY), NULL) AS promised_at",
    )


def list_orders(orders: DataFrame) -> DataFrame:
    """Return every order with its ``list_position``: newest first, with ties broken by waybill.

    Orders are numbered within their day and offset by the order count of all later days, so no task sorts them all.
    """
    output_columns = ["awb", "tarif_total", "distance", "eta", "status", "created_at"]
    dated = orders.selectExpr(
        *output_columns,
        "to_date(created_at) AS day",
        "TIMESTAMP_NTZ '1970-01-01' - created_at AS age",
    )
    day_offsets = (
        dated.groupBy("day")
        .count()
        .selectExpr("day", "sum(count) OVER (ORDER BY day DESC) - count AS newer")
    )
    numbered = (
        build_skew_aware_window(dated, ["day"], ["age", "awb"]).numbered("place").rows
    )
    return join_skewed(numbered, day_offsets, "day").selectExpr(
        "newer + place AS list_position", *output_columns
    )


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``table`` that match a row of ``keys``, using all columns of ``keys`` as the join key."""
    return table.join(keys.distinct(), keys.columns, "left_semi")


def get_distinct_waybills(
    spark: SparkSession, waybills: Sequence[str] | DataFrame
) -> DataFrame:
    """Return the distinct waybills in a list or a DataFrame's ``awb`` column, excluding nulls and empty strings."""
    if not isinstance(waybills, DataFrame):
        waybill_array = lit(list(waybills)).cast("array<string>")
        waybills = spark.range(1, numPartitions=1).select(
            explode(waybill_array).alias("awb")
        )
    return waybills.where("awb <> ''").select("awb").distinct()


def lookup_waybills(
    waybills: DataFrame, orders: DataFrame, parcels: DataFrame
) -> DataFrame:
    """Look up the order details and parcel status for each waybill from ``get_distinct_waybills``."""
    order_details = orders.selectExpr(
        "awb", "tarif_total", "distance", "eta", "status AS order_status", "created_at"
    )
    joined = waybills.join(order_details, "awb", "left").join(
        parcels.selectExpr("awb", "status"), "awb", "left"
    )
    return joined.select(
        "awb",
        *alias_columns(order_found="created_at IS NOT NULL"),
        *order_details.columns[1:],
        *alias_columns(parcel_status="status"),
    )
