"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Each fingerprint is split into blocks of bits. Two fingerprints within Hamming distance ``max_distance`` differ in at
most that many blocks, so they share a bucket for at least one combination of the remaining blocks. Fingerprints are
compared only within a bucket, and keys widen as the corpus grows to bound the random collisions per fingerprint.

Bucket sizes are not capped. Instead, fingerprints are deduplicated first, large buckets are split into tiles that are
compared in separate tasks, and each task emits a spanning forest of its matches rather than every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from parcelflow.llm.batches import (
    flatten_lists,
    parent_indices,
    concat_ranges,
    slice_by_weight,
    sliced_udf,
)
from parcelflow.llm.components import connected_components, local_components
from parcelflow.llm.expressions import text_or_empty
from parcelflow.operators.skew import join_skewed
from parcelflow.session import get_shuffle_partitions
from parcelflow.sources.files import materialize

_HASH_SEED = 42
_SLICE_BYTES = 4 << 20
_COMPARISONS_PER_BATCH = 1 << 19
_MAX_FOREST_EDGES = 1 << 16


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and partitioning settings for near-duplicate detection.

    Only ``shingle_words`` and ``max_distance`` affect the result. The search uses the smallest block count, starting
    at ``blocks``, that keeps expected random collisions per fingerprint within ``chance_meetings``. At distance 4, six
    blocks give 15 keys of about 21 bits and support 160 million distinct texts; eight give 70 keys of 32 bits and
    support 60 billion. ``tile_size`` is the target number of a bucket's fingerprints collected into one row.
    """

    shingle_words: int = 4
    max_distance: int = 4
    blocks: int = 6
    tile_size: int = 2048
    chance_meetings: int = 1024

    def __post_init__(self) -> None:
        if (
            not 0 <= self.max_distance < self.blocks <= 64
            or min(self.shingle_words, self.tile_size) < 1
        ):
            raise ValueError(
                "need 0 <= max_distance < blocks <= 64, and positive shingle_words and tile_size"
            )

    def masks(self, num_distinct: int) -> list[int]:
        """Return a signed bitmask per combination of blocks that must match, given ``num_distinct`` fingerprints."""
        for num_blocks in range(self.blocks, 65):
            block_masks = [
                sum(1 << bit for bit in range(start, 64, num_blocks))
                for start in range(num_blocks)
            ]
            masks = list(
                map(sum, combinations(block_masks, num_blocks - self.max_distance))
            )
            # Once a fingerprint has more keys than expected collisions, additional keys cost more than they save.
            if sum(num_distinct / 2 ** mask.bit_count() for mask in masks) <= max(
                self.chance_meetings, len(masks)
            ):
                break
        return [mask - (mask >> 63 << 64) for mask in masks]


def simhash_components(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, bigint ``fingerprint`` and ``component_id`` (its connected component's lowest ID).

    Only ``doc_id`` and ``text`` are read. Null, empty and blank texts have fingerprint 0 and are matched like any
    other. Duplicate rows are preserved. A row with a null ID still connects other rows, but never provides the
    component ID. Empty input returns no rows.
    """
    fingerprints_df = materialize(compute_fingerprints(docs_df, config.shingle_words))
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df, config)
    ).toDF("fingerprint", "component")
    members_df = distinct_df.join(components_df, "fingerprint", "left")
    members_df = members_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    lookup_df = join_skewed(members_df, component_ids_df, "component").select(
        "fingerprint", "component_id"
    )
    return join_skewed(fingerprints_df, lookup_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, choosing the lowest ID (nulls last) and preserving all columns.

    Rows with duplicate or null IDs are compared by text like any others. Ties between near duplicates with the same
    ID are broken by text hash. The full rows are joined only against keys that are dropped or duplicated.
    """
    key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("text_hash")
    )
    duplicate_keys_df = materialize(
        simhash_components(docs_df.select(key.alias("doc_id"), "text"), config)
        .groupBy(col("doc_id").alias("key"))
        .agg(
            count("*").alias("rows"),
            expr("bool_or(doc_id = component_id)").alias("stays"),
        )
        .where("rows > 1 OR NOT stays")
    )
    keyed_df = docs_df.select(key.alias("key"), struct("*").alias("row"))
    unique_df = join_skewed(
        keyed_df, duplicate_keys_df.select("key"), "key", "left_anti"
    )
    tied_df = join_skewed(
        keyed_df,
        materialize(duplicate_keys_df.where("stays").select("key")),
        "key",
        "left_semi",
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return unique_df.select("row.*").union(
        tied_df.withColumn("copy", row_number).where("copy = 1").select("row.*")
    )


def compute_fingerprints(docs_df: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``doc_id`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Text is split on ASCII
    whitespace, and only A-Z is lowercased. Every occurrence of a shingle counts, and a text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """
    fingerprint_udf = sliced_udf(
        partial(_fingerprint_batch, shingle_words), "long", _SLICE_BYTES
    )
    return docs_df.select(
        "doc_id",
        fingerprint_udf(text_or_empty("text").cast("binary")).alias("fingerprint"),
    )


def find_near_duplicate_edges(
    distinct_df: DataFrame, config: SimHashConfig
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) with the same connected components as all near-duplicate pairs."""
    masks = config.masks(distinct_df.count())
    bucket_keys = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    bucketed_df = distinct_df.select(
        "fingerprint", explode(array(*bucket_keys)).alias("bucket")
    )
    candidate_buckets_df = bucketed_df.groupBy("bucket").count().where("count > 1")
    chunks_df = (
        join_skewed(bucketed_df, candidate_buckets_df, "bucket")
        .withColumn("strips", ceil(col("count") / config.tile_size))
        .groupBy(
            "bucket", "strips", pmod(xxhash64("fingerprint"), "strips").alias("strip")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Pair each chunk of a bucket once with itself and every other chunk. Each pair (tile) gets its own shuffle key.
    tile_key = [
        "bucket",
        least("strip", "other").alias("low"),
        greatest("strip", "other").alias("high"),
    ]
    tiles_df = (
        chunks_df.withColumn("other", explode(sequence(lit(0), col("strips") - 1)))
        .select(*tile_key, "members")
        .repartition(
            get_shuffle_partitions(distinct_df.sparkSession), "bucket", "low", "high"
        )
        .groupBy("bucket", "low", "high")
        .agg(collect_list("members").alias("sides"))
        .select(
            element_at("sides", 1).alias("left"), element_at("sides", -1).alias("right")
        )
    )
    return tiles_df.mapInArrow(
        lambda batches: _verify_candidate_pairs(batches, config.max_distance),
        "a long, b long",
    )


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        fingerprint_bits[row] = bit_counts > len(hashes) // 2
    return pa.array(np.packbits(fingerprint_bits).view("<i8"))


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Check the Hamming distance of each tile's pairs in bounded batches and yield a spanning forest of the matches.

    The forest accumulates across tiles until it exceeds ``_MAX_FOREST_EDGES``, so a cluster that spans many tiles is
    not emitted again for each one.
    """
    roots = leaves = np.empty(0, np.int64)
    for batch in batches:
        (left, left_offsets), (right, right_offsets) = flatten_lists(
            batch["left"]
        ), flatten_lists(batch["right"])
        tile_indices = parent_indices(np.diff(left_offsets))
        starts = right_offsets[tile_indices]
        counts = np.diff(right_offsets)[tile_indices]
        for chunk in slice_by_weight(counts, _COMPARISONS_PER_BATCH):
            a = np.repeat(left[chunk], counts[chunk])
            b = right[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (a != b) & (
                np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            )
            nodes, root_indices = local_components(
                np.append(roots, a[is_match]), np.append(leaves, b[is_match])
            )
            is_leaf = root_indices != np.arange(len(root_indices))
            roots = nodes[root_indices[is_leaf]]
            leaves = nodes[is_leaf]
            if len(leaves) > _MAX_FOREST_EDGES:
                yield pa.record_batch({"a": roots, "b": leaves})
                roots = leaves = leaves[:0]
    yield pa.record_batch({"a": roots, "b": leaves})
