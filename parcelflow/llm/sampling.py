"""Size-limited stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from parcelflow.llm.expressions import text_or_empty
from parcelflow.operators.skew import join_skewed


def sample_by_label(
    docs_df: DataFrame, labels_df: DataFrame, rows_per_label: int, max_rows: int
) -> DataFrame:
    """Return ``text`` and ``label`` for about ``rows_per_label`` documents per label, or all if a label has fewer.

    ``labels_df`` must have ``doc_id`` and ``label``; rows with a null in either are ignored. Documents are sampled by
    ID hash, so the result is independent of file layout. At most ``max_rows`` IDs are selected and broadcast, so the
    corpus is scanned but not shuffled. Texts are deduplicated within each label.
    """
    labels_df = labels_df.select("doc_id", "label").dropna()
    uniform_hash = xxhash64("doc_id", lit("sample")) / 2.0**64 + 0.5
    sampled_ids_df = (
        join_skewed(labels_df, labels_df.groupBy("label").count(), "label")
        .select("doc_id", "label", (uniform_hash * col("count")).alias("place"))
        .where(col("place") <= rows_per_label)
        .distinct()
        .orderBy("place", "doc_id", "label")
        .limit(max_rows)
    )
    sampled_docs_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_ids_df), "doc_id"
    )
    return sampled_docs_df.select(
        text_or_empty("text").alias("text"), "label"
    ).distinct()
