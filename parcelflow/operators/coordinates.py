"""Validate sender and recipient coordinates against the cities they entered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from parcelflow.functions.places import normalize_city
from parcelflow.operators.nearest import nearest_join
from parcelflow.operators.skew import join_skewed, compute_median_bounds
from parcelflow.sources.files import materialize

_HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)"
# Search the whole globe as a single zone. A literal would be constant-folded, leaving the joins without a join key.
_CONSTANT_ZONE_KEY = "xxhash64(latitude) % 1 AS zone"


def explode_order_parties(orders: DataFrame) -> DataFrame:
    """Unpivot each order into one row per ``role`` with its raw ``city``, normalized city (``form``) and coordinates."""
    stack_args = ", ".join(
        f"'{role}', {role}_city, {role}_lat, {role}_lng"
        for role in ("sender", "recipient")
    )
    parties = orders.selectExpr(
        "awb", f"stack(2, {stack_args}) AS (role, city, latitude, longitude)"
    )
    return parties.withColumn("form", normalize_city("city"))


def city_centres(parties: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return the exact median coordinates of the parties that entered each hub city. Medians are robust to outliers."""
    hub_cities = warehouses.select(normalize_city("city").alias("form")).where(
        "form <> ''"
    )
    coordinates = join_skewed(
        parties.where(_HAS_VALID_COORDINATES), hub_cities, "form", "left_semi"
    ).selectExpr(
        "form",
        "concat(role, awb) AS party",
        "stack(2, 'latitude', latitude, 'longitude', longitude) AS (axis, degrees)",
    )
    median_bounds = compute_median_bounds(
        materialize(coordinates), ["form", "axis"], "degrees", "party"
    )
    median = expr("max((lower_middle + upper_middle) / 2)")
    return (
        median_bounds.groupBy("form")
        .pivot("axis", ["latitude", "longitude"])
        .agg(median)
    )


def verify_coordinates(parties: DataFrame, centres: DataFrame) -> DataFrame:
    """Return each party with its ``nearest_city`` by city centre, with no distance limit, and an ``outcome``.

    The outcome is 'confirmed' if the party entered that city, 'mismatch' if it entered another city with a known
    centre, and 'inferred' otherwise. Out-of-range or (0, 0) coordinates are 'unchecked', as are all rows if there are
    no city centres.
    """
    centres = materialize(centres)
    sites = centres.selectExpr(
        "form AS nearest_city", "latitude", "longitude", _CONSTANT_ZONE_KEY
    )
    with_nearest_city = nearest_join(
        parties.where(_HAS_VALID_COORDINATES).selectExpr("*", _CONSTANT_ZONE_KEY),
        sites,
        "nearest_city",
    )
    invalid_parties = parties.where(f"({_HAS_VALID_COORDINATES}) IS NOT TRUE")
    with_centre_flag = join_skewed(
        with_nearest_city,
        centres.selectExpr("form", "true AS has_centre"),
        "form",
        "left",
    )
    return with_centre_flag.unionByName(
        invalid_parties, allowMissingColumns=True
    ).selectExpr(
        *("awb", "role", "city", "nearest_city", "distance_m"),
        """CASE WHEN nearest_city IS NULL THEN 'unchecked'
                WHEN form = nearest_city THEN 'confirmed'
                WHEN has_centre THEN 'mismatch'
                ELSE 'inferred' END AS outcome""",
    )
