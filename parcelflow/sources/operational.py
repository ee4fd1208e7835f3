"""Readers for the carrier's operational tables, backed by a Parquet directory or the service databases."""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from parcelflow.sources.database import Database
from parcelflow.sources.schemas import COLUMN_RENAMES, OPERATIONAL_SCHEMAS

# Maps each table to its owning service and the partition column for parallel JDBC reads.
_DATABASE_TABLES = {
    "parcel_orders": ("orders", "created_at"),
    "couriers": ("couriers", None),
    "inbound_packages": ("hubs", "created_at"),
    "warehouses": ("hubs", None),
}


@dataclass(frozen=True)
class ServiceDatabases:
    """JDBC URLs of the order, courier and hub services. Without a URL, a service's tables are read from files."""

    orders: str | None = None
    couriers: str | None = None
    hubs: str | None = None


class FileVersion(NamedTuple):
    """File size and modification time, used to distinguish versions of a file at the same path."""

    size: int
    modified_micros: int


def standardize_column_names(df: DataFrame, table: str) -> DataFrame:
    """Rename an operational table's waybill column to ``awb`` and its courier ID column to ``courier_id``."""
    return (
        df.withColumnsRenamed(COLUMN_RENAMES[table]) if table in COLUMN_RENAMES else df
    )


def _table_property(name: str) -> property:
    return property(
        lambda self: self.read(name), doc=f"The table ``{name}`` as it is now."
    )


@dataclass(frozen=True)
class OperationalTables:
    """Reader for the tables in ``data_dir``. Each is a Parquet file or directory named ``<table>.parquet``.

    Tables are re-read on every access, so a stream that accesses them in each micro-batch sees new rows.
    """

    spark: SparkSession
    data_dir: str
    databases: ServiceDatabases = ServiceDatabases()

    messages = _table_property("bus_messages")
    requests = _table_property("order_requests")
    orders = _table_property("parcel_orders")
    couriers = _table_property("couriers")
    shipping_calls = _table_property("shipping_calls")
    pings = _table_property("courier_pings")
    warehouses = _table_property("warehouses")
    parcels = _table_property("inbound_packages")
    hub_scans = _table_property("hub_scans")
    manifest_calls = _table_property("manifest_calls")
    tracking_scans = _table_property("tracking_scans")
    send_attempts = _table_property("send_attempts")

    def database_url(self, table: str) -> str | None:
        """Return the JDBC URL for a table, or None if it is read from files."""
        return (
            getattr(self.databases, _DATABASE_TABLES[table][0])
            if table in _DATABASE_TABLES
            else None
        )

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema. Columns missing from the database, such as hub lanes, are null."""
        if url := self.database_url(table):
            jdbc_df = Database(self.spark, url).read(
                table, split_by=_DATABASE_TABLES[table][1]
            )
            df = jdbc_df.to(StructType.fromDDL(OPERATIONAL_SCHEMAS[table]))
        else:
            df = self.spark.read.schema(OPERATIONAL_SCHEMAS[table]).parquet(
                f"{self.data_dir}/{table}.parquet"
            )
        return standardize_column_names(df, table)

    def files(self, table: str) -> dict[str, FileVersion]:
        """Return the versions of a table's current files, keyed by URL, without opening the files."""
        listing = self.spark.read.load(
            f"{self.data_dir}/{table}.parquet", "binaryFile", recursiveFileLookup=True
        )
        entries = listing.selectExpr(
            "_metadata.file_path", "length", "unix_micros(modificationTime)"
        ).collect()
        return {url: FileVersion(*version) for url, *version in entries}

    def read_files(self, table: str, file_urls: Iterable[str]) -> DataFrame:
        """Read the given files of a table, adding each row's source path as the ``file`` column."""
        paths = (
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(url))
            for url in sorted(file_urls)
        )
        df = (
            self.spark.read.schema(OPERATIONAL_SCHEMAS[table])
            .option("basePath", self.data_dir)
            .parquet(*paths)
        )
        return standardize_column_names(
            df.selectExpr("*", "_metadata.file_path AS file"), table
        )

    def stream(self, table: str, **options: object) -> DataFrame:
        """Stream a table's files, oldest first, passing ``options`` to Spark's file source."""
        # With the default maxFileAge, Spark would skip new files that are over a week older than the latest one.
        reader = self.spark.readStream.schema(OPERATIONAL_SCHEMAS[table]).options(
            maxFileAge="100000d", **options
        )
        # The braces make the path a glob, which, unlike a plain path, can also refer to a single file.
        return standardize_column_names(
            reader.parquet(f"{self.data_dir}/{{{table}.parquet}}"), table
        )
