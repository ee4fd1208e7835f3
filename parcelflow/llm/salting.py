"""Deterministic salting to distribute hot keys, such as null or heavily duplicated IDs, across tasks.

A random salt would partition rows differently on task retry, dropping some and duplicating others. This salt is
derived from each row's content and its index among identical rows, so it is stable across retries and file layouts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, xxhash64

from parcelflow.operators.skew import join_skewed
from parcelflow.session import get_shuffle_partitions
from parcelflow.sources.files import materialize


def with_salt(df: DataFrame, id_col: str, crowd: int = 1024) -> DataFrame:
    """Add a bigint ``salt`` column that distinguishes the rows of each hot key (an ID with more than ``crowd`` rows).

    All other rows get a null salt, which leaves the hash of their ID unchanged. Hot key detection reads only the ID
    column, and the salted rows are materialized in the checkpoint directory. If there are no hot keys, the rows are
    not shuffled.
    """
    id_hash = xxhash64(id_col).alias("id_hash")
    null_salt = lit(None).cast("long").alias("salt")
    hot_keys_df = materialize(
        df.groupBy(id_hash).count().where(col("count") > crowd).select("id_hash")
    )
    if hot_keys_df.isEmpty():
        return df.select("*", null_salt)
    keyed_df = df.select(id_hash, struct("*").alias("row"))
    unsalted_df = join_skewed(keyed_df, hot_keys_df, "id_hash", "left_anti").select(
        "row.*", null_salt
    )
    row_counts_df = (
        join_skewed(keyed_df, hot_keys_df, "id_hash", "left_semi")
        .groupBy("row")
        .count()
    )
    return unsalted_df.union(
        materialize(_explode_numbered_copies(row_counts_df, crowd))
    )


def _explode_numbered_copies(row_counts_df: DataFrame, chunk_size: int) -> DataFrame:
    """Explode each ``row`` into ``count`` salted copies, generated in chunks that are distributed across tasks."""
    last_index = col("count") - 1
    chunk_start = col("first")
    return (
        row_counts_df.withColumn("content", xxhash64(col("row").cast("string")))
        .withColumn("first", explode(sequence(lit(0), last_index, lit(chunk_size))))
        .repartition(
            get_shuffle_partitions(row_counts_df.sparkSession), "content", "first"
        )
        .withColumn(
            "copy",
            explode(
                sequence(chunk_start, least(chunk_start + chunk_size - 1, last_index))
            ),
        )
        .select("row.*", xxhash64("content", "copy").alias("salt"))
    )
