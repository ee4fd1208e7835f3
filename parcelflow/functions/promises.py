"""Build customer-facing ETA labels and parse ETAs into delivery deadlines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lower,
    regexp_extract,
    timestamp_add,
    when,
    year,
)

from parcelflow.functions.columns import ColumnOrName, as_column, look_up

NEARBY_KM = 100

# ETA labels in days ("Hari") by service, as (nearby, long-distance) pairs.
ETA_LABELS = {"EXPRESS": ("1 Hari", "2 Hari"), "REGULAR": ("2-3 Hari", "3-5 Hari")}
OTHER_ETA_LABEL = "5-7 Hari"

# Seconds per time unit in a free-text ETA, in order of match precedence.
UNIT_SECONDS = {"hour": 3600, "day": 86400, "min": 60}

_DATE_PATTERN = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:[0-5]\d)?\z"
_DURATION_PATTERN = r"(?U)\A\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s+(\S+)"
_DAYS_LABEL_PATTERN = r"\A(?:\d\d?-)?(\d\d?) Hari\z"
_MAX_DURATION_MICROS = 10_000 * 366 * 86400 * 10**6


def eta_label(service: ColumnOrName, distance_km: ColumnOrName) -> Column:
    """Return the ETA label for a service and delivery distance."""
    is_nearby = as_column(distance_km) <= NEARBY_KM
    labels = {
        name: when(is_nearby, near_eta).otherwise(far_eta)
        for name, (near_eta, far_eta) in ETA_LABELS.items()
    }
    return look_up(service, labels, OTHER_ETA_LABEL)


def deadline_from_date(eta: ColumnOrName) -> Column:
    """Parse an ETA given as a date with an optional time of day. Return null for any other format."""
    eta = as_column(eta)
    return _null_if_year_out_of_range(
        when(eta.rlike(_DATE_PATTERN), eta.try_cast("timestamp_ntz"))
    )


def deadline_from_duration(eta: ColumnOrName, start: ColumnOrName) -> Column:
    """Add a duration such as '36 hours' or '1.5 days express' to ``start``. Return null for any other format."""
    text = lower(eta)
    amount = regexp_extract(text, _DURATION_PATTERN, 1).try_cast("decimal(26, 15)")
    unit = regexp_extract(text, _DURATION_PATTERN, 2)
    unit_micros = coalesce(
        *(
            when(unit.contains(word), seconds * 10**6)
            for word, seconds in UNIT_SECONDS.items()
        )
    )
    micros = F.round(amount * unit_micros.cast("decimal(11, 0)"))
    valid_micros = when(F.abs(micros) < _MAX_DURATION_MICROS, micros).cast("bigint")
    return _null_if_year_out_of_range(timestamp_add("MICROSECOND", valid_micros, start))


def deadline_from_days_label(eta: ColumnOrName, start: ColumnOrName) -> Column:
    """Add N days to ``start`` for an 'N Hari' or 'M-N Hari' label. Return null for any other format."""
    return timestamp_add(
        "DAY", regexp_extract(eta, _DAYS_LABEL_PATTERN, 1).try_cast("int"), start
    )


def _null_if_year_out_of_range(ts: Column) -> Column:
    return when(year(ts).between(1, 9999), ts)
