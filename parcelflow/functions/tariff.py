"""Tariff configuration and price components. Amounts are in rupiah and are never rounded."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, greatest, lit, lower, when

from parcelflow.functions.columns import ColumnOrName, as_column, look_up

CUBIC_CM_PER_KG = 6000
IS_EXPRESS = "service_type = 'EXPRESS'"

# Price multipliers by service; all other services use a multiplier of 1.
SERVICE_FACTORS = {"EXPRESS": 1.5, "CARGO": 0.8}

# Price multipliers for deliveries to congested districts, keyed by lowercase district name.
CONGESTION_FACTORS = {
    "kopo": 1.25,
    "dayeuhkolot": 1.2,
    "rancaekek": 1.15,
    "cibaduyut": 1.15,
}


def volumetric_weight(
    length: ColumnOrName, width: ColumnOrName, height: ColumnOrName
) -> Column:
    """Compute a parcel's volumetric weight in kilograms from its dimensions in centimetres."""
    return as_column(length) * as_column(width) * as_column(height) / CUBIC_CM_PER_KG


def chargeable_weight(actual_kg: ColumnOrName, volumetric_kg: ColumnOrName) -> Column:
    """Return the greater of the actual and volumetric weights, or 1 kg if neither is positive."""
    max_kg = greatest(actual_kg, volumetric_kg)
    return when(max_kg > 0, max_kg).otherwise(1.0)


@dataclass(frozen=True)
class Tariff:
    """Pricing configuration. The defaults match the current tariff; override them for what-if analysis.

    ``rates_per_kg`` overrides ``default_rate_per_kg`` by service. Non-positive rates are ignored.
    ``congestion_table`` is the path to a Parquet table of any size, with a ``name`` and ``factor`` per district.
    It replaces ``congestion_factors``, which is inlined into the query plan and should therefore stay small.
    """

    rates_per_kg: Mapping[str, float | None] = field(default_factory=dict)
    default_rate_per_kg: float = 5000.0
    rate_per_km: float = 1000.0
    service_factors: Mapping[str, float] = field(default_factory=SERVICE_FACTORS.copy)
    congestion_factors: Mapping[str, float] = field(
        default_factory=CONGESTION_FACTORS.copy
    )
    congestion_table: str | None = None
    insurance_fee: float = 10000.0
    packing_fee: float = 20000.0

    def base_price(
        self, service: ColumnOrName, weight_kg: ColumnOrName, distance_km: ColumnOrName
    ) -> Column:
        """Compute the weight and distance charge, before multipliers and extra fees."""
        rates = {
            name: float(rate)
            for name, rate in self.rates_per_kg.items()
            if rate and rate > 0
        }
        rate = look_up(service, rates, self.default_rate_per_kg)
        return rate * as_column(weight_kg) + as_column(distance_km) * self.rate_per_km

    def service_factor(self, service: ColumnOrName) -> Column:
        """Look up the service's price multiplier by exact match, defaulting to 1."""
        return look_up(service, self.service_factors, 1.0)

    def congestion_factor(self, address: ColumnOrName, city: ColumnOrName) -> Column:
        """Return the highest multiplier among districts found anywhere in the address or city, defaulting to 1."""
        full_address = lower(concat_ws("\n", address, city))
        factors_desc = sorted(
            self.congestion_factors.items(), key=lambda item: -item[1]
        )
        return coalesce(
            *(
                when(full_address.contains(name), factor)
                for name, factor in factors_desc
            ),
            lit(1.0),
        )

    def extras(self, is_insured: ColumnOrName, is_packed: ColumnOrName) -> Column:
        """Sum the applicable flat fees for insurance and packing."""
        insurance = when(as_column(is_insured), self.insurance_fee).otherwise(0.0)
        return insurance + when(as_column(is_packed), self.packing_fee).otherwise(0.0)


CURRENT_TARIFF = Tariff()
