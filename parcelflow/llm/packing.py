"""Pack documents into training sequences using best-fit decreasing vector bin packing.

Each sequence is a bin with three capacities: tokens, documents and attention cost (the sum of squared piece lengths).
Pieces are hash-partitioned into pools of bounded size, so skewed sources, hot ids and duplicates are distributed evenly
and each pool reflects the corpus's length distribution. Within a pool, pieces are assigned longest first to the
sequence that satisfies all three limits and is left with the smallest weighted norm of remaining capacity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    floor,
    inline_outer,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from parcelflow.llm.batches import (
    to_binary_array,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sliced_udf,
)
from parcelflow.llm.bpe import ENCODE_SLICE_BYTES, Encoder
from parcelflow.llm.expressions import text_or_empty
from parcelflow.llm.salting import with_salt
from parcelflow.llm.vocabulary import Vocabulary
from parcelflow.session import get_shuffle_partitions

_PIECES_SCHEMA = "array<struct<piece int, start long, length long, tokens binary>>"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence limits, and the weights used to score remaining capacity when choosing a sequence.

    The attention budget defaults to the cost of a single full-length piece. A smaller budget makes training time more
    uniform across sequences; a piece that exceeds the budget by itself gets its own sequence.
    """

    tokens: int = 2048
    documents: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-4)

    def __post_init__(self) -> None:
        if min(self.limits) < 1 or min(self.weights) < 0:
            raise ValueError(
                "capacities must be positive, and weights must not be negative"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        """The capacities for tokens, documents and attention cost."""
        return (
            self.tokens,
            self.documents,
            self.tokens**2 if self.attention is None else self.attention,
        )


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Split documents with ``tokenize_and_split`` and assign the pieces to sequences with ``pack_pieces``."""
    return pack_pieces(
        tokenize_and_split(docs, vocabulary, end_id, capacity),
        count_pools(docs, capacity),
        capacity,
    )


def tokenize_and_split(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    capacity: SequenceCapacity = SequenceCapacity(),
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and return one row per piece. Only ``doc_id`` and ``text`` are read.

    A document that fits in a sequence yields one piece; null or empty text yields only ``end_id``. Longer documents are
    split into full-length pieces, with the remainder in the first. ``piece`` is zero-based, ``start`` is the token
    offset in the document, and ``tokens`` holds ``length`` token ids as little-endian 32-bit integers. Each input row
    is a separate document, even if its id is null or duplicated; ``salt`` distinguishes rows that share a hot id.
    """
    split_udf = sliced_udf(
        partial(_cut, Encoder(vocabulary), end_id, capacity.tokens),
        _PIECES_SCHEMA,
        ENCODE_SLICE_BYTES,
    )
    salted = with_salt(docs.select("doc_id", "text"), "doc_id")
    # Use inline_outer: inline would add an empty-array filter that tokenizes every text a second time.
    return salted.select(
        "doc_id", "salt", inline_outer(split_udf(text_or_empty("text")))
    )


def count_pools(
    docs: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pieces_per_pool: int = 16384,
) -> int:
    """Estimate the pools needed to average at most ``pieces_per_pool`` pieces, assuming at least one byte per token."""
    max_pieces = 1 + floor(zeroifnull(octet_length("text")) / capacity.tokens)
    return math.ceil((docs.agg(F.sum(max_pieces)).first()[0] or 1) / pieces_per_pool)


def pack_pieces(
    pieces: DataFrame, pools: int, capacity: SequenceCapacity = SequenceCapacity()
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, replacing any existing values.

    Requires ``doc_id``, ``piece`` and ``length`` columns. Pieces are contiguous within a sequence. Ties between pieces
    are broken by id and ties between sequences by creation order, so the result does not depend on input order or
    partitioning. A null length is treated as 0, and a piece longer than a sequence raises an error. An optional
    ``salt`` column distributes pieces with the same id across pools and is then dropped. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    pool = pmod(
        xxhash64("doc_id", "piece", "salt" if "salt" in pieces.columns else lit(None)),
        lit(pools),
    )
    pooled = pieces.select(
        pool.alias("pool"), struct("*").dropFields("salt").alias("row")
    )
    schema = (
        StructType([pooled.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )

    def pack_pool(table: pa.Table) -> pa.Table:
        rows = table["row"].combine_chunks()
        keyed_rows = pa.table(
            {name: rows.field(name) for name in ("length", "doc_id", "piece")}
            | {"row": rows}
        )
        sorted_rows = keyed_rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequence_ids, offsets = best_fit(
            sorted_rows["length"].fill_null(0).to_numpy(), capacity
        )
        base_id = table["pool"][0].as_py() << 32
        return pa.table(
            {
                "row": sorted_rows["row"],
                "sequence_id": base_id + sequence_ids,
                "offset": offsets,
            }
        )

    # Set the partition count explicitly: AQE coalesces by byte size and would put many pools of narrow rows in one task.
    num_partitions = min(4 * pools, get_shuffle_partitions(pieces.sparkSession))
    packed = (
        pooled.repartition(num_partitions, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with concatenated ``tokens``, plus per-piece ``doc_ids`` and ``lengths`` for masking."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "length", "tokens")))
    tokens = aggregate("pieces.tokens", lit(b""), lambda acc, piece: concat(acc, piece))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .withColumns(
            {
                "tokens": tokens,
                "doc_ids": col("pieces.doc_id"),
                "lengths": col("pieces.length"),
            }
        )
        .drop("pieces")
    )


def best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Run best-fit bin packing in input order and return each piece's sequence id and offset."""
    if lengths.max(initial=0) > capacity.tokens:
        raise ValueError(
            f"a piece of {lengths.max()} tokens does not fit a sequence of {capacity.tokens}"
        )
    limits = np.array(capacity.limits)
    scales = (np.array(capacity.weights) / limits.astype(float) ** 2)[:, None]
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    num_bins = 0
    for i, length in enumerate(lengths.tolist()):
        required = np.array([[length], [1], [length * length]])
        candidates = np.flatnonzero((remaining[:, :num_bins] >= required).all(axis=0))
        if len(candidates):
            best_bin = candidates[
                (scales * np.square(remaining[:, candidates] - required, dtype=float))
                .sum(axis=0)
                .argmin()
            ]
        else:
            best_bin, num_bins = num_bins, num_bins + 1
        sequence_ids[i], offsets[i] = best_bin, capacity.tokens - remaining[0, best_bin]
        remaining[:, best_bin] -= required[:, 0]
    return sequence_ids, offsets


def _cut(encoder: Encoder, end_id: int, size: int, texts: pa.Array) -> pa.Array:
    token_ids, offsets = flatten_lists(encoder.encode(texts))
    token_ids = np.insert(token_ids, offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets) + 1
    piece_counts = (doc_lengths + size - 1) // size
    piece_indices = concat_ranges(0, piece_counts)
    ends = (doc_lengths - size * (piece_counts - 1))[
        parent_indices(piece_counts)
    ] + size * piece_indices
    starts = np.maximum(ends - size, 0)
    tokens = to_binary_array(
        token_ids, token_ids.itemsize * lengths_to_offsets(ends - starts)
    ).cast(pa.binary())
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": starts,
        "length": ends - starts,
        "tokens": tokens,
    }
    return to_list_array(
        pa.record_batch(fields).to_struct_array(), lengths_to_offsets(piece_counts)
    )
