"""Byte-pair encoding and decoding of text columns, without a shuffle.

Texts are split before spaces into segments (stretches), which repeat frequently. Each task encodes a segment on first
use with the contiguous rank arrays in ``merges``, then serves its token ids from a cache.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from parcelflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    sliced_udf,
)
from parcelflow.llm.expressions import text_or_empty
from parcelflow.llm.merges import REMOVED_TOKEN
from parcelflow.llm.vocabulary import Vocabulary

ENCODE_SLICE_BYTES = 2 << 20
_DECODE_SLICE_IDS = 1 << 19
_MEMO_BYTES = 24 << 20
# Mask of byte values that cannot start a whitespace character in UTF-8.
_STARTS_VISIBLE = (np.arange(256) > 0x20) & ~np.isin(
    np.arange(256), (0xC2, 0xE1, 0xE2, 0xE3)
)


def tokenize_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", output: str = "ids"
) -> DataFrame:
    """Tokenize each text without truncation, adding or replacing the ``output`` column with its token ids.

    Null and empty texts produce no ids. Added tokens in the text, such as end-of-text, map to their ids, but none are
    inserted automatically. Rows are processed independently, so duplicates are kept and an empty input yields no rows.
    """
    encode_udf = sliced_udf(
        Encoder(vocabulary).encode, "array<int>", ENCODE_SLICE_BYTES
    )
    return docs.withColumn(output, encode_udf(text_or_empty(text)))


def decode_ids(
    rows: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids: str = "ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode each list of token ids, adding or replacing the ``output`` column with the text.

    A byte-level decoder restores the encoded text, using the replacement character for incomplete UTF-8. Without a
    decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    decode_udf = sliced_udf(partial(_decode, vocabulary), "binary", _DECODE_SLICE_IDS)
    return rows.withColumn(
        output, text_or_empty(decode_udf(coalesce(ids, array())).cast("string"))
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text"
) -> DataFrame:
    """Apply the equivalent of ``tokenize_texts`` then ``decode_ids``, using one Python worker per task, not two."""
    encoder = Encoder(vocabulary)

    def encode_decode(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        return pa.record_batch(
            {"ids": ids, "decoded": _decode(vocabulary, ids)}
        ).to_struct_array()

    result = sliced_udf(
        encode_decode, "struct<ids array<int>, decoded binary>", ENCODE_SLICE_BYTES
    )(text_or_empty(text))
    return docs.withColumns(
        {
            "ids": result["ids"],
            "decoded": text_or_empty(result["decoded"].cast("string")),
        }
    )


class Encoder:
    """Per-task BPE encoder with a bounded cache of token ids by text segment."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._forget()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text. Texts must be non-null."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        space_indices = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[space_indices[_STARTS_VISIBLE[data[space_indices + 1]]]] = (
            is_boundary[text_offsets]
        ) = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._recall(segments.dictionary).take(segments.indices)
        )
        return to_list_array(
            ids, id_offsets[np.searchsorted(segment_offsets, text_offsets)]
        )

    def _forget(self) -> None:
        self._stretches, self._ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _recall(self, unique_segments: pa.Array) -> pa.Array:
        if self._stretches.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        # Probing the slice with the cache keys builds a much smaller hash table than the reverse lookup.
        match_indices = (
            pc.index_in(self._stretches, unique_segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(unique_segments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._stretches) + np.arange(
            len(cache_misses)
        )
        self._stretches = pa.concat_arrays(
            [self._stretches, unique_segments.take(cache_misses)]
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_stretches(unique_segments.take(cache_misses))]
        )
        return self._ids.take(cache_indices)

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        texts = segments.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        word_lists = pa.array(map(self._vocabulary.words, texts), pa.list_(pa.string()))
        words = word_lists.values.dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_list_array(ids, id_offsets[word_lists.offsets.to_numpy()])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary
        data, offsets = flatten_bytes(words)
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        last_indices = offsets[1:] - 1
        tokens = vocabulary.byte_ids[data]
        tokens[last_indices] = vocabulary.final_byte_ids[data[last_indices]]
        is_added_token = pc.is_in(
            words, pa.array(list(vocabulary.added_ids), pa.string())
        )
        for word_idx in pc.indices_nonzero(is_added_token).to_pylist():
            tokens[offsets[word_idx] : offsets[word_idx + 1]] = REMOVED_TOKEN
            tokens[offsets[word_idx]], lengths[word_idx] = (
                vocabulary.added_ids[words[word_idx].as_py()],
                1,
            )
        vocabulary.merges.apply(tokens, starts, lengths)
        keep_mask = tokens != REMOVED_TOKEN
        return to_list_array(tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets])


def _decode(vocabulary: Vocabulary, id_lists: pa.Array) -> pa.Array:
    ids = pc.list_flatten(id_lists).fill_null(-1).to_numpy()
    tokens = vocabulary.spellings.take(
        pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    )
    valid_prefix_counts = lengths_to_offsets(
        tokens.is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = valid_prefix_counts[
        lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
    ]
    return pc.binary_join(
        to_list_array(tokens.drop_null(), offsets),
        pa.scalar(vocabulary.separator, pa.binary()),
    )
