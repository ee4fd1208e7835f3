"""Map free-text city names to waybill codes and administrative locations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    length,
    lit,
    struct,
    substring,
    upper,
    when,
)

from parcelflow.functions.columns import ColumnOrName, look_up
from parcelflow.functions.text import first_non_empty, strip_whitespace, words

UNKNOWN = "Unknown"
DEFAULT_HUB = "WH-BDG"

# Waybill prefixes, keyed by uppercase sender city.
CITY_CODES = {
    "BANDUNG": "BDG",
    "JAKARTA": "JKT",
    "SURABAYA": "SUB",
    "SEMARANG": "SMG",
    "MEDAN": "MES",
    "MAKASSAR": "UPG",
    "YOGYAKARTA": "YRK",
    "DENPASAR": "DPS",
}
HOME_CITY = "BANDUNG"

LOCATION_LEVELS = (
    "province",
    "city_kabupaten",
    "district_kecamatan",
    "subdistrict_kelurahan",
)

# The four location levels for each known city, keyed by uppercase name.
GAZETTEER = {
    "BANDUNG": ("Jawa Barat", "Kota Bandung", "Coblong", "Dago"),
    "JAKARTA": ("DKI Jakarta", "Kota Jakarta Selatan", "Kebayoran Baru", "Selong"),
    "SURABAYA": ("Jawa Timur", "Kota Surabaya", "Gubeng", "Gubeng"),
}


def city_code(city: ColumnOrName, codes: Mapping[str, str] = CITY_CODES) -> Column:
    """Look up a city's code, falling back to its first three characters and then to the home city's code."""
    name = upper(city)
    fallback = when(length(name) >= 3, substring(name, 1, 3)).otherwise(
        CITY_CODES[HOME_CITY]
    )
    return look_up(name, codes, fallback)


def normalize_city(city: ColumnOrName) -> Column:
    """Normalize a city name for comparison by stripping surrounding whitespace and converting to uppercase."""
    return upper(strip_whitespace(city))


def location(
    city: ColumnOrName, gazetteer: Mapping[str, tuple[str, ...]] = GAZETTEER
) -> Column:
    """Resolve a customer-entered city name to a struct of the four ``LOCATION_LEVELS``.

    A city missing from the gazetteer keeps its spelling, prefixed with 'Kota' (city) unless it already has that word.
    It is assigned to the home province if its name contains the home city's name or code.
    """
    name = first_non_empty(city, default=UNKNOWN)
    normalized = normalize_city(name)
    matches_home_city = normalized.contains(HOME_CITY) | normalized.contains(
        CITY_CODES[HOME_CITY]
    )
    fallback = _location_struct(
        when(matches_home_city, GAZETTEER[HOME_CITY][0]).otherwise(UNKNOWN),
        when(array_contains(words(normalized), "KOTA"), name).otherwise(
            concat(lit("Kota "), name)
        ),
        UNKNOWN,
        UNKNOWN,
    )
    return look_up(
        normalized,
        {key: _location_struct(*levels) for key, levels in gazetteer.items()},
        fallback,
    )


def _location_struct(*values: Column | str) -> Column:
    return struct(
        *(lit(value).alias(level) for level, value in zip(LOCATION_LEVELS, values))
    )
