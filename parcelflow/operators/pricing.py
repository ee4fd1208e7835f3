"""Pricing of shipment requests and stored orders.

The pricing steps expect the flat schema of the order table. ``flatten_requests`` converts nested requests to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lower

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.geo import haversine_km
from parcelflow.functions.promises import eta_label
from parcelflow.functions.tariff import (
    CURRENT_TARIFF,
    Tariff,
    chargeable_weight,
    volumetric_weight,
)
from parcelflow.functions.times import month_start
from parcelflow.operators.substrings import with_substring_matches


def flatten_requests(requests: DataFrame) -> DataFrame:
    """Flatten nested requests to the order table's column names, defaulting missing values to '', 0 or false."""
    party_exprs = [
        expr
        for party in ("sender", "recipient")
        for expr in (
            f"coalesce({party}.name, '') AS {party}_name",
            f"coalesce({party}.phone, '') AS {party}_phone",
            f"coalesce({party}.email, '') AS {party}_email",
            f"coalesce({party}.full_address, '') AS {party}_address",
            f"coalesce({party}.city, '') AS {party}_city",
            f"coalesce({party}.coordinate.latitude, 0) AS {party}_lat",
            f"coalesce({party}.coordinate.longitude, 0) AS {party}_lng",
        )
    ]
    return requests.selectExpr(
        "request_id",
        *party_exprs,
        "coalesce(package.length, 0) AS package_length",
        "coalesce(package.width, 0) AS package_width",
        "coalesce(package.height, 0) AS package_height",
        "coalesce(package.actual_weight, 0) AS package_weight",
        "coalesce(service_type, '') AS service_type",
        "coalesce(has_insurance, false) AS has_insurance",
        "coalesce(has_packing, false) AS has_packing",
        "received_at AS created_at",
    )


def route_distances(shipments: DataFrame) -> DataFrame:
    """Add the ``distance`` in kilometres from sender to recipient."""
    distance_km = haversine_km(
        "sender_lat", "sender_lng", "recipient_lat", "recipient_lng"
    )
    return shipments.withColumn("distance", distance_km)


def with_chargeable_weight(shipments: DataFrame) -> DataFrame:
    """Add ``chargeable_weight``, recomputing ``volumetric_weight`` because client-supplied values are untrusted."""
    volumetric_expr = volumetric_weight(
        "package_length", "package_width", "package_height"
    )
    with_volumetric = shipments.withColumn("volumetric_weight", volumetric_expr)
    return with_volumetric.withColumn(
        "chargeable_weight", chargeable_weight("package_weight", "volumetric_weight")
    )


def with_congestion_surcharge(
    shipments: DataFrame, tariff: Tariff = CURRENT_TARIFF
) -> DataFrame:
    """Add the ``zone_multiplier`` of the recipient's district."""
    if tariff.congestion_table:
        return with_zone_surcharge(
            shipments, shipments.sparkSession.read.parquet(tariff.congestion_table)
        )
    return shipments.withColumn(
        "zone_multiplier",
        tariff.congestion_factor("recipient_address", "recipient_city"),
    )


def with_zone_surcharge(shipments: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zone_multiplier``, the largest ``factor`` among matching zones, or 1 if none match.

    A zone matches if its ``name`` is a case-insensitive substring of the recipient's address or city.
    Zones with a null name or factor are ignored.
    """
    zones = zones.selectExpr("lower(name) AS name", "double(factor) AS factor").dropna()
    matched = with_substring_matches(
        shipments,
        [lower("recipient_address"), lower("recipient_city")],
        zones,
        "_zones",
    )
    return matched.withColumn(
        "zone_multiplier", F.expr("coalesce(array_max(_zones.factor), 1)")
    ).drop("_zones")


def price_shipments(shipments: DataFrame, tariff: Tariff = CURRENT_TARIFF) -> DataFrame:
    """Compute ``tarif_total`` and the ``surcharge`` included in it. Requires a ``distance`` column."""
    enriched = with_congestion_surcharge(with_chargeable_weight(shipments), tariff)
    base_price = tariff.base_price("service_type", "chargeable_weight", "distance")
    freight_charge = base_price * tariff.service_factor("service_type")
    multiplier = col("zone_multiplier")
    return enriched.withColumns(
        {
            "tarif_total": freight_charge * multiplier
            + tariff.extras("has_insurance", "has_packing"),
            "surcharge": freight_charge * (multiplier - 1),
        }
    )


def with_eta_bands(shipments: DataFrame) -> DataFrame:
    """Add an ``eta`` label with the promised delivery time in days."""
    return shipments.withColumn("eta", eta_label("service_type", "distance"))


def price_requests(requests: DataFrame, tariff: Tariff = CURRENT_TARIFF) -> DataFrame:
    """Flatten and price requests, deduplicating by ``request_id``."""
    priced = price_shipments(route_distances(flatten_requests(requests)), tariff)
    return with_eta_bands(priced).dropDuplicates(["request_id"])


def quote_shipments(requests: DataFrame, tariff: Tariff = CURRENT_TARIFF) -> DataFrame:
    """Return the price and ETA of each request, with a placeholder waybill number because no order is created."""
    return price_requests(requests, tariff).selectExpr(
        "request_id",
        "'CALC-ONLY' AS awb",
        "distance",
        "volumetric_weight",
        "chargeable_weight",
        "zone_multiplier",
        "tarif_total",
        "eta",
        "'Calculated' AS status",
    )


def reprice_orders(orders: DataFrame, tariff: Tariff = CURRENT_TARIFF) -> DataFrame:
    """Compare charged amounts with prices under ``tariff``, by month, service and congestion surcharge."""
    repriced = price_shipments(
        orders.withColumnRenamed("tarif_total", "charged"), tariff
    )
    return repriced.groupBy(
        month_start("created_at").alias("order_month"),
        "service_type",
        F.expr("cast(round(100 * (zone_multiplier - 1)) AS int) AS surcharge_percent"),
    ).agg(
        *alias_columns(
            order_count="count(*)",
            charged="sum(charged)",
            repriced="sum(tarif_total)",
            surcharge="sum(surcharge)",
        )
    )


def build_route_distance_table(
    orders: DataFrame, tariff: Tariff = CURRENT_TARIFF
) -> DataFrame:
    """Compute the mean distance and base price by origin and destination city. City names are not normalized."""
    base_price = tariff.base_price("service_type", "chargeable_weight", "distance")
    return (
        with_chargeable_weight(orders)
        .groupBy(
            *alias_columns(origin_city="sender_city", destination_city="recipient_city")
        )
        .agg(
            *alias_columns(
                order_count="count(*)",
                distance_km="avg(distance)",
                base_price=avg(base_price),
            )
        )
    )
