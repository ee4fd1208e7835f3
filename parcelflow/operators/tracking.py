"""The tracking log of device scans and its customer-facing views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnull,
    lit,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.times import hour_start, utc_offset, parse_local_timestamp
from parcelflow.operators.skew import build_skew_aware_window

# The scan columns needed to track a parcel between locations.
MOVEMENT_COLUMNS = ("awb", "scanned_at", "location_code", "activity_code")

_SCAN_CONTENT_EXPRS = (
    "coalesce(location_code, '') AS location_code",
    "coalesce(activity_code, '') AS activity_code",
    "nullif(photo_url, '') AS photo_url",
)
_HISTORY_EXPR = """transform(
    sort_array(collect_list(struct(scanned_at, scan_id, location_code, activity_code, photo_url))),
    scan -> named_struct(
        'scanned_at', scan.scanned_at, 'location_code', scan.location_code,
        'activity_code', scan.activity_code, 'photo_url', scan.photo_url))"""


def get_accepted_scans(scans: DataFrame) -> DataFrame:
    """Return posted scans that have a waybill, in the tracking log schema. Duplicates are not removed."""
    return scans.where("awb <> ''").selectExpr(
        "scan_id",
        "awb",
        *_SCAN_CONTENT_EXPRS,
        "coalesce(scanned_at, received_at) AS scanned_at",
        "received_at",
    )


def ingest_scans(scans: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate accepted scans into the tracking log. Pass ``columns`` to prune the others before the shuffle."""
    accepted = get_accepted_scans(scans)
    return (accepted.select("scan_id", *columns) if columns else accepted).distinct()


def refused_scans(scans: DataFrame) -> DataFrame:
    """Return posted scans that have no waybill, deduplicated but otherwise unchanged."""
    return scans.where("coalesce(awb, '') = ''").distinct()


def scans_from_messages(decoded_messages: DataFrame) -> DataFrame:
    """Extract valid legacy-format scans from tracking messages, with timestamps in UTC."""
    scans = decoded_messages.where("topic = 'tracking' AND resi_id <> ''")
    reported_at = parse_local_timestamp("timestamp_text", strict=True) - utc_offset(
        "timestamp_text"
    )
    timestamped = scans.withColumn(
        "scanned_at",
        when(isnull("timestamp_text"), col("received_at")).otherwise(reported_at),
    )
    return timestamped.where("scanned_at IS NOT NULL").selectExpr(
        "seq", "resi_id AS awb", *_SCAN_CONTENT_EXPRS, "scanned_at"
    )


def build_tracking_history(tracking_log: DataFrame) -> DataFrame:
    """Collect each waybill's scans into one array, oldest first.

    Each history is a single value and must fit in one task. If a waybill may have millions of scans,
    use ``paginate_tracking_history``.
    """
    return tracking_log.groupBy("awb").agg(
        *alias_columns(scans="count(*)", history=_HISTORY_EXPR)
    )


def paginate_tracking_history(
    tracking_log: DataFrame, page_size: int = 50
) -> DataFrame:
    """Split each waybill's history into numbered pages of ``page_size`` scans to bound row and task size."""
    numbered_scans = (
        build_skew_aware_window(tracking_log, ["awb"], ["scanned_at", "scan_id"])
        .numbered("step")
        .rows
    )
    pages = numbered_scans.groupBy(
        "awb", expr(f"(step - 1) DIV {int(page_size)} + 1 AS page")
    )
    return pages.agg(*alias_columns(scans="count(*)", history=_HISTORY_EXPR))


def tracking_timeline(tracking_log: DataFrame) -> DataFrame:
    """Number each waybill's scans as ``step``, marking the latest 'active' and the others 'completed'."""
    window = (
        build_skew_aware_window(tracking_log, ["awb"], ["scanned_at", "scan_id"])
        .numbered("step")
        .following("next_scan", "scan_id")
    )
    return window.rows.selectExpr(
        "scan_id",
        "awb",
        "step",
        "if(next_scan IS NULL, 'active', 'completed') AS state",
        "scanned_at",
        "location_code",
        "activity_code",
    )


def recent_scans(scans: DataFrame, n: int = 100) -> DataFrame:
    """Return the ``n`` latest distinct rows from ``get_accepted_scans`` or the tracking log, numbered from 1.

    Deduplicating the whole log would require a full shuffle, so scans are first hashed into buckets. The n-th
    largest bucket maximum is a lower bound on the n-th latest scan overall, so only the few scans at or after
    that threshold are deduplicated and sorted.
    """
    sort_key = struct("scanned_at", "scan_id")
    bucket = shiftright(xxhash64("scan_id"), 64 - (8 * n).bit_length())
    bucket_maxima = (
        scans.groupBy(bucket)
        .agg(F.max(sort_key).alias("newest"))
        .orderBy(desc("newest"))
        .limit(n)
    )
    threshold = bucket_maxima.select(when(count("*") == n, F.min("newest"))).scalar()
    candidates = (
        scans.where(coalesce(sort_key >= threshold, lit(True)))
        .drop("received_at")
        .distinct()
    )
    position = row_number().over(Window.orderBy(sort_key.desc()))
    return (
        candidates.orderBy(sort_key.desc())
        .limit(n)
        .select(position.alias("list_position"), "*")
    )


def filter_timely_scans(scans: DataFrame, max_delay_hours: int = 24) -> DataFrame:
    """Return accepted scans received within ``max_delay_hours`` of their scan time."""
    return scans.where(
        f"received_at <= scanned_at + INTERVAL {int(max_delay_hours)} HOURS"
    )


def hourly_hub_activity(tracking_log: DataFrame) -> DataFrame:
    """Count scans, arrivals, departures and deliveries per hub and hour. Supports batch and streaming input."""
    return tracking_log.groupBy(
        "location_code", hour_start("scanned_at").alias("hour_start")
    ).agg(
        *alias_columns(
            scans="count(*)",
            arrivals="count_if(upper(activity_code) = 'AT_HUB')",
            departures="count_if(upper(activity_code) = 'IN_TRANSIT')",
            deliveries="count_if(upper(activity_code) = 'DELIVERED')",
        )
    )
