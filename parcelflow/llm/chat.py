"""Convert conversations to training examples: chat-templated token ids with a loss mask.

Turns are grouped by conversation in one shuffle and assembled by ``chat_tokens``. A conversation too large for one
row is ranked in parallel slices and split across several rows, so no single task has to collect all of it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat,
    expr,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from parcelflow.llm.batches import (
    flatten_bytes,
    lengths_to_offsets,
    slice_by_weight,
    iter_slices,
)
from parcelflow.llm.bpe import Encoder
from parcelflow.llm.chat_tokens import ChatCodec, ChatTemplate
from parcelflow.llm.expressions import text_or_empty
from parcelflow.llm.vocabulary import Vocabulary
from parcelflow.operators.skew import build_skew_aware_window, join_skewed
from parcelflow.sources.files import materialize

ROW_BYTES = 1 << 20
_TURN_OVERHEAD_BYTES = 32
_SLICE_BYTES = 1 << 20
_SLICE_IDS = 1 << 18
_PARSED_SCHEMA = "struct<formatted string, turns array<struct<role string, text string>>, loss_text string>"


def format_chats(
    turns_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
    *,
    row_bytes: int = ROW_BYTES,
) -> DataFrame:
    """Build each conversation's ``ids`` and ``loss_mask`` from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A conversation of up to ``row_bytes`` yields one row with ``is_whole`` set. Larger ones are split, only between
    turns, into rows of about that size. Concatenating those rows in ``turns_before`` order gives the same ids.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Null turn
    numbers sort last. Tied turns are all kept, including duplicates, and ordered by role and then the text's SHA-256.
    Other columns are ignored, and an empty input produces no rows.
    """
    codec = ChatCodec(vocabulary, template)

    def assemble(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for chats in batches:
            for row_slice in slice_by_weight(_chat_byte_sizes(chats), _SLICE_BYTES):
                yield codec.assemble(encoder, chats[row_slice])

    example = arrow_udf(assemble, "struct<ids array<int>, loss_mask array<boolean>>")(
        "turns"
    ).alias("example")
    metadata_cols = "conv_id", "turns_before", "is_whole"
    return (
        _group_turns(turns_df, row_bytes)
        .select(*metadata_cols, example)
        .select(*metadata_cols, "example.*")
    )


def decode_chats(
    examples_df: DataFrame,
    vocabulary: Vocabulary,
    template: ChatTemplate = ChatTemplate(),
) -> DataFrame:
    """Decode the token ids and loss masks from ``format_chats``, adding or replacing three columns.

    ``formatted`` is the model input text, including special tokens and escapes. ``turns`` holds the original roles and
    texts. ``loss_text`` is the text selected by the loss mask, unescaped and concatenated without separators.
    """
    codec = ChatCodec(vocabulary, template)

    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_slices(batch.field("ids"), _SLICE_IDS):
                yield codec.parse(batch[row_slice])

    parsed = arrow_udf(parse, _PARSED_SCHEMA)(struct("ids", "loss_mask"))
    return examples_df.withColumns(
        {name: parsed[name] for name in ("formatted", "turns", "loss_text")}
    )


def compute_chat_digests(chats_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests per conversation from ``decode_chats``, for validation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. Partial digests cannot be merged,
    so the rows of a split conversation are streamed in order through a single task, one batch at a time.
    """
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    stats_df = chats_df.select(
        *("conv_id", "turns_before", "is_whole", "loss_text"),
        array_join(lines, "").alias("transcript"),
        size("turns").cast("long").alias("n_turns"),
        length("loss_text").cast("long").alias("loss_chars"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    whole_df = stats_df.where("is_whole").select(
        *("conv_id", "n_turns", sha2("transcript", 256).alias("turns_sha256")),
        *("loss_chars", sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars"),
    )
    split_df = (
        stats_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turns_before")
    )
    return whole_df.union(split_df.mapInArrow(_accumulate_digests, whole_df.schema))


def _group_turns(turns_df: DataFrame, row_bytes: int) -> DataFrame:
    """Group each conversation into one or more rows of consecutive ``turns``."""
    role = text_or_empty("role")
    text = text_or_empty("text")
    # Wrapping values in structs makes the join key null-safe and gives null turn numbers a defined sort order.
    keyed_df = turns_df.select(
        struct("conv_id").alias("chat"),
        struct("turn", role.alias("role"), text.alias("text")).alias("said"),
        (
            octet_length(text).cast("long") + octet_length(role) + _TURN_OVERHEAD_BYTES
        ).alias("bytes"),
    )
    sort_key = "struct(said.turn IS NULL AS unnumbered, said.turn, said.role, sha2(said.text, 256) AS digest)"
    sortable_turns = f"transform(collect_list(said), said -> struct({sort_key} AS rank, struct(said.role, said.text) AS turn))"
    sorted_turns = expr(f"sort_array({sortable_turns}).turn AS turns")

    def aggregate_whole_chats(df: DataFrame) -> DataFrame:
        chats_df = df.groupBy("chat").agg(sorted_turns)
        return chats_df.selectExpr(
            "chat.conv_id", "0L AS turns_before", "true AS is_whole", "turns"
        )

    sizes_df = keyed_df.groupBy("chat").agg(F.sum("bytes").alias("bytes"))
    oversized_df = materialize(sizes_df.where(col("bytes") > row_bytes).select("chat"))
    if oversized_df.isEmpty():
        return aggregate_whole_chats(keyed_df)
    ranked_df = materialize(
        join_skewed(keyed_df, oversized_df, "chat", "left_semi").withColumn(
            "rank", expr(sort_key)
        )
    )
    split_df = (
        build_skew_aware_window(ranked_df, ["chat"], ["rank"])
        .numbered("place")
        .running_sum("end", "bytes")
        .rows.groupBy("chat", expr(f"(end - bytes) DIV {int(row_bytes)}"))
        .agg(sorted_turns, F.min(col("place").cast("long") - 1).alias("turns_before"))
        .selectExpr("chat.conv_id", "turns_before", "false AS is_whole", "turns")
    )
    return aggregate_whole_chats(
        join_skewed(keyed_df, oversized_df, "chat", "left_anti")
    ).union(split_df)


def _chat_byte_sizes(chats: pa.Array) -> np.ndarray:
    """Return the size in bytes of each list of turns, including per-turn overhead."""
    sizes = sum(
        pc.binary_length(field).to_numpy() for field in pc.list_flatten(chats).flatten()
    )
    return np.diff(
        lengths_to_offsets(sizes + _TURN_OVERHEAD_BYTES)[
            lengths_to_offsets(pc.list_value_length(chats).to_numpy())
        ]
    )


def _accumulate_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        batch.slice(row_idx, 1)
        for batch in batches
        for row_idx in range(batch.num_rows)
    )
    for _, chat_rows in groupby(rows, lambda row: row["conv_id"][0].as_py()):
        turns_hash = sha256()
        loss_hash = sha256()
        counts = Counter()
        for row in chat_rows:
            turns_hash.update(flatten_bytes(row["transcript"])[0])
            loss_hash.update(flatten_bytes(row["loss_text"])[0])
            counts.update(
                row.select(["n_turns", "loss_chars", "formatted_chars"]).to_pylist()[0]
            )
        yield pa.record_batch(
            {
                "conv_id": row["conv_id"],
                "n_turns": [counts["n_turns"]],
                "turns_sha256": [turns_hash.hexdigest()],
                "loss_chars": [counts["loss_chars"]],
                "loss_sha256": [loss_hash.hexdigest()],
                "formatted_chars": [counts["formatted_chars"]],
            }
        )
