"""Hadoop file system helpers for directories, small files and scratch space in the checkpoint directory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from parcelflow.session import is_local

# _SUCCESS markers are unnecessary because the library tracks completed writes itself.
NO_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._entry().getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries (prefixed with '_' or '.')."""
        if not self._fs.exists(self._entry()):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._entry())
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._entry()).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._fs.mkdirs(self._entry())

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        temp_name = self.draft_name()
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.publish(temp_name, name)

    @staticmethod
    def draft_name() -> str:
        """Return a unique hidden name for staging an entry before ``publish``."""
        return f"_draft-{uuid.uuid4().hex}"

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a staged entry to its final name. Never overwrites an existing entry."""
        target = self._entry(name)
        if self._fs.exists(target) or not self._fs.rename(
            self._entry(temp_name), target
        ):
            raise FileExistsError(
                f"cannot create {self.path}/{name}; is another job writing there?"
            )

    def create_until_exit(self) -> str:
        """Create a unique temporary subdirectory that is deleted when the application exits."""
        name = f"parcelflow-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        self._fs.deleteOnExit(self._entry(name))
        return f"{self.path}/{name}"

    @contextmanager
    def create_for_block(self) -> Iterator[str]:
        """Create a unique temporary subdirectory that is deleted when the context exits."""
        name = f"parcelflow-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._entry(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._entry(name), True)

    def _entry(self, name: str = "") -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """The folder named in ``spark.checkpoint.dir``: all executors reach it, and it outlives each of them."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="parcelflow-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a scratch directory under the checkpoint directory. It is deleted when the application exits."""
    return get_checkpoint_folder(spark).create_until_exit()


def refresh_file_listings(*tables: DataFrame) -> None:
    """Refresh the cached file listings of these tables for every plan that reads them, including running streams."""
    for df in tables:
        view_name = f"parcelflow_{uuid.uuid4().hex}"
        catalog = df.sparkSession.catalog
        df.createTempView(view_name)
        try:
            catalog.refreshTable(view_name)
        finally:
            catalog.dropTempView(view_name)


def materialize(
    rows: DataFrame, folder: str | None = None, reader: SparkSession | None = None
) -> DataFrame:
    """Write ``rows`` to a new Parquet table in ``folder`` (a scratch directory by default) and read it back.

    This truncates the lineage like a checkpoint. Parquet also enables column pruning and gives the planner accurate
    size statistics. The result is read in the ``reader`` session if given, otherwise in the session of ``rows``.
    """
    spark = reader or rows.sparkSession
    path = f"{folder or create_scratch_folder(spark)}/{uuid.uuid4().hex}"
    rows.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_partitions(
    rows: DataFrame, partition_col: str, folder: str
) -> Iterator[tuple[int, DataFrame]]:
    """Write ``rows`` partitioned by an integer column and yield ``(value, DataFrame)`` pairs in ascending order."""
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    rows.write.partitionBy(partition_col).parquet(path)
    for value in sorted(
        int(name.removeprefix(f"{partition_col}="))
        for name in Folder(spark, path).names()
    ):
        yield value, spark.read.schema(rows.drop(partition_col).schema).parquet(
            f"{path}/{partition_col}={value}"
        )
