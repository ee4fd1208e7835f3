"""Job that loads file exports from the operational stores into typed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from parcelflow.functions.columns import alias_columns
from parcelflow.operators.hubs import enrich_orders
from parcelflow.sources.exports import EXPORT_FORMATS, read_export
from parcelflow.sources.operational import standardize_column_names
from parcelflow.sources.schemas import OPERATIONAL_SCHEMAS
from parcelflow.sources.store import WriteMode, Store, Table

EXTRACTED_TABLES = {
    name: Table(name, WriteMode.REPLACE, (), OPERATIONAL_SCHEMAS[name])
    for name in EXPORT_FORMATS
}
UNREADABLE_RECORDS = Table(
    "unreadable_records",
    WriteMode.REPLACE,
    (),
    "source_table string, record string, readable_fields string",
)


def load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV and JSON exports in ``data_dir`` as typed tables and quarantine malformed records.

    Returns each loaded order with its first hub and scan document count.
    """
    store = Store(spark, output_dir)
    exports = {
        table: read_export(spark, data_dir, name)
        for name, table in EXTRACTED_TABLES.items()
    }
    malformed_records = reduce(
        DataFrame.union, (records for _, records in exports.values())
    )
    with store.load() as load:
        load.write_all(
            {table: rows for table, (rows, _) in exports.items()}
            | {UNREADABLE_RECORDS: malformed_records}
        )

    def read_extracted(name: str) -> DataFrame:
        return standardize_column_names(store.read(EXTRACTED_TABLES[name]), name)

    scan_counts = (
        read_extracted("tracking_scans")
        .groupBy("awb")
        .agg(*alias_columns(scan_documents="count(*)"))
    )
    orders = (
        read_extracted("parcel_orders")
        .join(scan_counts, "awb", "left")
        .fillna({"scan_documents": 0})
    )
    return enrich_orders(
        orders, read_extracted("inbound_packages"), read_extracted("warehouses")
    ).select(
        "awb",
        "sender_city",
        "recipient_city",
        "recipient_address",
        "has_insurance",
        "distance",
        "created_at",
        "warehouse_id",
        "warehouse_name",
        "special_handling",
        "scan_documents",
    )
