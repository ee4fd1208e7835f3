"""Cross-service data quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelflow.operators import coordinates, integrity, roster
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.schemas import COLUMN_RENAMES
from parcelflow.sources.store import WriteMode, Store, Table

DANGLING_VALUES = Table(
    "dangling_values",
    WriteMode.REPLACE,
    ("source_table", "source_column", "value"),
    "source_table string, source_column string, target string, value string, rows bigint",
)
LINK_SUMMARY = Table(
    "link_summary",
    WriteMode.REPLACE,
    ("source_table", "source_column"),
    """source_table string, source_column string, checked bigint, missing bigint, resolved bigint, dangling bigint,
    dangling_values bigint""",
)


def cross_service_integrity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count missing and dangling waybill, hub and courier ids per foreign key, and write all dangling values."""
    tables = OperationalTables(spark, data_dir)

    def read_with_source_column_names(table: str) -> DataFrame:
        return tables.read(table).withColumnsRenamed(
            {new: old for old, new in COLUMN_RENAMES.get(table, {}).items()}
        )

    registrations = roster.roster_changes(tables.shipping_calls).where(
        "kind = 'register'"
    )
    referenced_keys = {
        "waybill": tables.orders.select("awb"),
        "hub": tables.warehouses.select("warehouse_id"),
        "courier": tables.couriers.select("courier_id").union(
            registrations.select("courier_id")
        ),
    }
    with Store(spark, output_dir).load() as load:
        check_results = load.stage(
            integrity.check_foreign_keys(read_with_source_column_names, referenced_keys)
        )
        load.write(DANGLING_VALUES, check_results.where("state = 'dangling'"))
        return load.write(LINK_SUMMARY, integrity.link_summary(check_results))


def coordinate_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sender and recipient coordinates against the entered city, and find the nearest city with a hub."""
    tables = OperationalTables(spark, data_dir)
    parties = coordinates.explode_order_parties(tables.orders)
    return coordinates.verify_coordinates(
        parties, coordinates.city_centres(parties, tables.warehouses)
    )
