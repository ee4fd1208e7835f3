"""Readers for operational file exports: CSV from relational stores and JSON Lines from the others."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
)

from parcelflow.sources.schemas import OPERATIONAL_SCHEMAS

# File format of each exported table.
EXPORT_FORMATS = {
    "parcel_orders": "csv",
    "couriers": "csv",
    "inbound_packages": "json",
    "warehouses": "json",
    "tracking_scans": "json",
}

_CORRUPT_RECORD_COLUMN = "unreadable_record"


def read_export(
    spark: SparkSession, export_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    """Read the UTF-8 export ``<table>.<format>`` against its schema and return the valid rows and corrupt records.

    CSV must follow database export conventions: a header row, quotes escaped by doubling, null as an empty field
    and the empty string as two quotes. Values may span lines, so files are not splittable; export large tables as
    multiple files. Each file may use LF or CRLF line endings, and string values are preserved exactly either way.
    """
    file_format = EXPORT_FORMATS[table]
    reader = spark.read.format(file_format).schema(
        f"{OPERATIONAL_SCHEMAS[table]}, {_CORRUPT_RECORD_COLUMN} string"
    )
    reader = reader.options(
        mode="PERMISSIVE", columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
    )
    path = f"{export_dir}/{table}.{file_format}"
    records = (
        _read_csv(reader, path, _find_crlf_files(spark, path))
        if file_format == "csv"
        else reader.load(path)
    )
    columns = records.columns[:-1]
    corrupt_records = records.where(isnotnull(_CORRUPT_RECORD_COLUMN)).select(
        lit(table).alias("source_table"),
        col(_CORRUPT_RECORD_COLUMN).alias("record"),
        to_json(struct(*columns)).alias("readable_fields"),
    )
    return (
        records.where(isnull(_CORRUPT_RECORD_COLUMN)).select(*columns),
        corrupt_records,
    )


def _read_csv(reader: DataFrameReader, path: str, crlf_files: list[str]) -> DataFrame:
    """Read CSV, loading CRLF files separately because Spark's auto-detection turns CRLF in quoted values into LF."""
    # With the default nullValue of '', Spark reads a quoted empty string as null. Use a sentinel that never occurs
    # in the data so that only unquoted empty fields are null.
    reader = reader.options(
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        nullValue=uuid.uuid4().hex,
    )
    records = reader.load(path)
    if not crlf_files:
        return records
    has_crlf = col("_metadata.file_path").isin(crlf_files)
    return records.where(~has_crlf).union(
        reader.load(path, lineSep="\r\n").where(has_crlf)
    )


def _find_crlf_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files whose header ends in CRLF. Scans the lines once and collects only file paths to the driver."""
    lines = spark.read.text(path, lineSep="\n").where("_metadata.file_block_start = 0")
    lines = lines.select(
        "_metadata.file_path", "value", monotonically_increasing_id().alias("line")
    )
    headers = lines.groupBy("file_path").agg(
        min_by(col("value").endswith("\r"), "line").alias("crlf")
    )
    return [file_path for file_path, _ in headers.where("crlf").collect()]
