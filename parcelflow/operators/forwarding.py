"""Next-hop routing for parcels that enter a hub."""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.places import normalize_city
from parcelflow.operators.hub_network import find_fastest_routes
from parcelflow.operators.skew import join_skewed
from parcelflow.sources.files import materialize


def build_forwarding_plan(links: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return the fastest destination hub and the next hop for each hub and reachable normalized city (``form``).

    ``links`` is the output of ``leg_times``. A link is a valid next hop if its time plus the fastest onward route equals
    the fastest total time. Ties go to the smallest id. The plan's size depends on the hub count, not on traffic volume.
    """
    links = materialize(links)
    routes = find_fastest_routes(links).selectExpr(
        "from_hub", "to_hub AS destination_hub", "total_seconds"
    )
    hub_cities = _warehouse_cities(warehouses).withColumnRenamed(
        "warehouse_id", "destination_hub"
    )
    city_routes = routes.join(hub_cities, "destination_hub").groupBy("from_hub", "form")
    fastest = city_routes.agg(
        *alias_columns(
            goal="min(struct(total_seconds AS remaining_seconds, destination_hub))"
        )
    )
    next_hops = fastest.select("*", "goal.*").join(
        links.withColumnRenamed("to_hub", "next_hub"), "from_hub"
    )
    candidates = next_hops.join(
        routes.withColumnRenamed("from_hub", "next_hub"),
        ["next_hub", "destination_hub"],
        "left",
    )
    return (
        candidates.where(
            "median_seconds + if(next_hub = destination_hub, 0, total_seconds) = remaining_seconds"
        )
        .groupBy(
            *alias_columns(warehouse_id="from_hub"),
            "form",
            "destination_hub",
            "remaining_seconds",
        )
        .agg(*alias_columns(next_hub="min(next_hub)"))
    )


def route_by_destination(
    hub_scans: DataFrame, orders: DataFrame, warehouses: DataFrame, plan: DataFrame
) -> DataFrame:
    """Return each scan's ``outcome``: 'local' in the recipient's city, 'forward' per the plan, or a failure reason."""
    hubs = _warehouse_cities(warehouses)
    served = hubs.where("form <> ''").selectExpr("form", "true AS is_served").distinct()
    destinations = join_skewed(
        orders.select("awb", normalize_city("recipient_city").alias("form")),
        served,
        "form",
        "left",
    )
    scans = join_skewed(
        hub_scans.select("scan_id", "awb", "warehouse_id"), destinations, "awb", "left"
    )
    scans_with_hub_city = join_skewed(
        scans, hubs.withColumnRenamed("form", "hub_form"), "warehouse_id", "left"
    )
    intercity_routes = plan.join(hubs, hubs.columns, "left_anti").where("form <> ''")
    return join_skewed(
        scans_with_hub_city, materialize(intercity_routes), hubs.columns, "left"
    ).selectExpr(
        *("scan_id", "awb", "warehouse_id"),
        """CASE WHEN form IS NULL THEN 'unknown_order'
                WHEN hub_form IS NULL THEN 'unknown_hub'
                WHEN is_served IS NULL THEN 'unserved'
                WHEN hub_form = form THEN 'local'
                WHEN next_hub IS NULL THEN 'no_route'
                ELSE 'forward' END AS outcome""",
        *("destination_hub", "next_hub", "remaining_seconds"),
    )


def _warehouse_cities(warehouses: DataFrame) -> DataFrame:
    return warehouses.select("warehouse_id", normalize_city("city").alias("form"))
