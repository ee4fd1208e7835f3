"""Geospatial expressions using a spherical Earth model. Coordinates are in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    conv,
    cos,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

from parcelflow.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0

_Z_ORDER_STEPS_PER_DEGREE = 1_000_000


def haversine_km(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Return the great-circle distance between two points in kilometres, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(as_column(lat2) - as_column(lat1)) / 2)
    sin_half_dlng = sin(radians(as_column(lng2) - as_column(lng1)) / 2)
    haversine = (
        sin_half_dlat**2 + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlng**2
    )
    # Floating-point error can push the haversine slightly outside [0, 1], where a square root would return NaN.
    return atan2(sqrt(F.abs(haversine)), sqrt(greatest(1 - haversine, lit(0.0)))) * (
        2 * EARTH_RADIUS_KM
    )


def km_to_metres(km: Column) -> Column:
    """Convert kilometres to metres, rounded to the nearest integer."""
    return floor(km * 1000 + 0.5)


def unit_vector(lat: ColumnOrName, lng: ColumnOrName) -> dict[str, Column]:
    """Return ``x``, ``y`` and ``z`` on the unit sphere, where Euclidean distance preserves great-circle ordering."""
    lat, lng = radians(lat), radians(lng)
    return {"x": cos(lat) * cos(lng), "y": cos(lat) * sin(lng), "z": sin(lat)}


def z_order(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Return a point's Z-order (Morton) code. Sorting by it keeps most nearby points together."""

    def spread_bits(degrees: ColumnOrName) -> Column:
        quantized = floor(
            pmod(as_column(degrees) + 180, lit(360)) * _Z_ORDER_STEPS_PER_DEGREE
        )
        # Parsing the binary digits as base 4 interleaves them with zero bits.
        return conv(F.bin(quantized), 4, 10).cast("bigint")

    return spread_bits(lat) * 2 + spread_bits(lng)
