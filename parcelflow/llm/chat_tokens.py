"""Batch encoding of chat turns into token ids with a loss mask, and the matching decoding.

Roles and texts are tokenized separately, and the template's special tokens are inserted as reserved ids that no text
can encode to. As a result, no token spans a mask boundary, and message content cannot inject a turn delimiter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelflow.llm.batches import (
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from parcelflow.llm.bpe import Encoder
from parcelflow.llm.vocabulary import Vocabulary


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format in which each turn is ``turn_start``, the role, a newline, the text, ``turn_end`` and a newline.

    The loss mask covers the texts of ``learned_roles``, plus their ``turn_end`` token if ``learn_turn_end`` is set.
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False


def escape(texts: pa.Array) -> pa.Array:
    r"""Escape special tokens by inserting a backslash into ``<|``. An existing ``<\|`` gets a second one, and so on."""
    return pc.replace_substring_regex(texts, r"<(\\*\|)", r"<\\\1")


def unescape(texts: pa.Array) -> pa.Array:
    """Invert ``escape``, restoring the original texts exactly."""
    return pc.replace_substring_regex(texts, r"<\\(\\*\|)", r"<\1")


class ChatCodec:
    """Encodes and decodes chats with a lossless vocabulary. The turn delimiters use the first two ids after it."""

    def __init__(self, vocabulary: Vocabulary, template: ChatTemplate) -> None:
        special_tokens = [template.turn_start, template.turn_end, *vocabulary.added_ids]
        if len(set(special_tokens)) < len(special_tokens) or not all(
            re.fullmatch(r"<\|\w+\|>", token) for token in special_tokens
        ):
            raise ValueError(
                "the marks and added tokens must be different control strings of the form <|name|>"
            )
        if not vocabulary.is_lossless:
            raise ValueError(
                "chats need a tokenizer that gives back every text unchanged"
            )
        self.template = template
        self.start_id = len(vocabulary.spellings)
        self.end_id = len(vocabulary.spellings) + 1
        self._line_feed_id = vocabulary.byte_ids[ord("\n")]
        self._spellings = pa.concat_arrays(
            [vocabulary.spellings, pa.array(special_tokens[:2]).cast(pa.binary())]
        )

    def assemble(self, encoder: Encoder, chats: pa.Array) -> pa.Array:
        """Encode each list of turns into ``ids`` and a ``loss_mask``."""
        turns = pc.list_flatten(chats)
        chat_offsets = lengths_to_offsets(pc.list_value_length(chats).to_numpy())
        # A newline terminates the role, so percent-encode any newline inside it.
        roles = pc.replace_substring(
            pc.replace_substring(turns.field("role"), "%", "%25"), "\n", "%0A"
        )
        role_ids, role_offsets = flatten_lists(encoder.encode(escape(roles)))
        text_ids, text_offsets = flatten_lists(
            encoder.encode(escape(turns.field("text")))
        )

        lengths = np.ones((len(turns), 6), np.int64)
        lengths[:, 1], lengths[:, 3] = np.diff(role_offsets), np.diff(text_offsets)
        offsets = lengths_to_offsets(lengths.ravel())
        start_pos, role_pos, _, text_pos, end_pos, _ = (
            offsets[:-1].reshape(lengths.shape).T
        )
        ids = np.full(offsets[-1], self._line_feed_id, np.int32)
        ids[start_pos], ids[end_pos] = self.start_id, self.end_id
        (
            ids[concat_ranges(role_pos, lengths[:, 1])],
            ids[concat_ranges(text_pos, lengths[:, 3])],
        ) = (role_ids, text_ids)

        is_target = pc.is_in(
            turns.field("role"), pa.array(self.template.learned_roles, pa.string())
        )
        target_turns = pc.indices_nonzero(is_target).to_numpy()
        mask_deltas = np.zeros(len(ids), np.int8)
        mask_deltas[text_pos[target_turns]] += 1
        mask_deltas[end_pos[target_turns] + self.template.learn_turn_end] -= 1
        mask = mask_deltas.cumsum(dtype=np.int8) > 0
        example_offsets = offsets[chat_offsets * lengths.shape[1]]
        return pa.record_batch(
            {
                "ids": to_list_array(ids, example_offsets),
                "loss_mask": to_list_array(mask, example_offsets),
            }
        ).to_struct_array()

    def parse(self, examples: pa.Array) -> pa.Array:
        """Reconstruct the ``formatted`` text, ``turns`` and ``loss_text`` using only ``ids`` and ``loss_mask``."""
        ids, offsets = flatten_lists(examples.field("ids"))
        mask = pc.list_flatten(examples.field("loss_mask")).to_numpy(
            zero_copy_only=False
        )

        def decode_spans(starts: np.ndarray, ends: np.ndarray) -> pa.Array:
            tokens = to_list_array(
                self._spellings.take(ids[concat_ranges(starts, ends - starts)]),
                lengths_to_offsets(ends - starts),
            )
            return pc.binary_join(tokens, pa.scalar(b"")).cast(pa.string())

        starts, ends, newlines = (
            np.flatnonzero(ids == token_id)
            for token_id in (self.start_id, self.end_id, self._line_feed_id)
        )
        role_ends = newlines[np.searchsorted(newlines, starts)]
        roles = pc.replace_substring(
            unescape(decode_spans(starts + 1, role_ends)), "%0A", "\n"
        )
        turns = {
            "role": pc.replace_substring(roles, "%25", "%"),
            "text": unescape(decode_spans(role_ends + 1, ends)),
        }
        loss_starts, loss_ends = (
            np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2).T
        )
        loss_spans = to_list_array(
            unescape(decode_spans(loss_starts, loss_ends)),
            np.searchsorted(loss_starts, offsets),
        )
        fields = {
            "formatted": decode_spans(offsets[:-1], offsets[1:]),
            "turns": to_list_array(
                pa.record_batch(turns).to_struct_array(),
                np.searchsorted(starts, offsets),
            ),
            "loss_text": pc.binary_join(loss_spans, ""),
        }
        return pa.record_batch(fields).to_struct_array()
