"""Byte-level BPE tokenizers, loaded from the JSON format of the ``tokenizers`` library.

Normalization and pre-tokenization are delegated to that library, because token ids depend on the version of its
Unicode tables, which differs from both Python's and Java's. BPE merging and decoding are implemented here.
"""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from parcelflow.llm.merges import MergeRules

# Supported normalizers: their output is the same when the text is split before a space.
_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
# Latin-1 letters are letters in every Unicode version, so the byte-level pre-tokenizer never splits a run of them.
_ONE_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer data for encoding and decoding, loaded once and serialized to the executors with each task.

    ``is_lossless`` is true if every text survives an encode/decode round trip unchanged.
    """

    normalizer: Normalizer | None
    splitter: PreTokenizer
    is_lossless: bool
    added_pattern: re.Pattern
    added_ids: dict[str, int]
    byte_ids: np.ndarray
    final_byte_ids: np.ndarray
    merges: MergeRules
    spellings: pa.Array
    separator: bytes

    def words(self, text: str) -> list[str]:
        """Split text into added tokens and normalized words, in order. Tokens never cross word boundaries."""
        if self.is_lossless and _ONE_WORD.fullmatch(text):
            return [text]
        words = []
        for i, segment in enumerate(self.added_pattern.split(text)):
            if i % 2:
                words.append(segment)
                continue
            if self.normalizer is not None:
                segment = self.normalizer.normalize_str(segment)
            words += [
                segment[start:end]
                for _, (start, end) in self.splitter.pre_tokenize_str(segment)
            ]
        return words


def load_vocabulary(name: str, folder: str | None = None) -> Vocabulary:
    """Load the tokenizer file ``name`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable.

    The tokenizer must be a byte-level BPE whose words never extend across a space into a visible character.
    Unsupported steps and options raise ``ValueError``. Truncation, padding and templates are ignored.
    """
    spec = json.loads(
        Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    )
    model = spec["model"]
    added_tokens = spec["added_tokens"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    _require(
        model["type"] == "BPE" and not any(map(model.get, unsupported_options)), "model"
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip", "normalized")
    _require(
        not any(
            " " in token["content"] or any(map(token.get, unsupported_flags))
            for token in added_tokens
        ),
        "added token",
    )
    decoder = spec["decoder"] and spec["decoder"]["type"]
    _require(decoder in (None, "ByteLevel"), "decoder")
    normalizers = _steps(spec["normalizer"], "normalizers")
    _require(all(step in _NORMALIZERS for step in normalizers), "normalizer")
    keeps_all_chars = _keeps_all_characters(
        _steps(spec["pre_tokenizer"], "pretokenizers")
    )
    tokenizer = Tokenizer.from_str(
        json.dumps(
            spec | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
    )

    token_ids = model["vocab"]
    added_ids = {token["content"]: token["id"] for token in added_tokens}
    alphabet = _byte_alphabet()
    suffix = model.get("end_of_word_suffix") or ""
    rules = [
        rule.split(" ") if isinstance(rule, str) else rule for rule in model["merges"]
    ]
    longest_first = map(re.escape, sorted(added_ids, key=len, reverse=True))
    return Vocabulary(
        normalizer=tokenizer.normalizer,
        splitter=tokenizer.pre_tokenizer,
        is_lossless=keeps_all_chars and bool(decoder) and not normalizers,
        added_pattern=re.compile(f"({'|'.join(longest_first) or '(?!)'})"),
        added_ids=added_ids,
        byte_ids=np.array([token_ids[char] for char in alphabet], np.int32),
        final_byte_ids=np.array(
            [token_ids[char + suffix] for char in alphabet], np.int32
        ),
        merges=MergeRules(
            np.array(
                [token_ids[left] << 32 | token_ids[right] for left, right in rules],
                np.int64,
            ),
            np.array([token_ids[left + right] for left, right in rules], np.int32),
        ),
        spellings=_spellings(token_ids, added_ids, as_bytes=decoder == "ByteLevel"),
        separator=b"" if decoder else b" ",
    )


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point above U+00FF."""
    fallback_chars = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in map(chr, range(256))
    ]


def _spellings(
    token_ids: dict[str, int], added_ids: dict[str, int], as_bytes: bool
) -> pa.Array:
    """Build the decoding table by token id: the token's raw bytes if ``as_bytes``, otherwise its vocabulary string."""
    char_to_byte = {char: byte for byte, char in enumerate(_byte_alphabet())}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token)) if as_bytes else token.encode()
        for token, token_id in token_ids.items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in added_ids.items()}
    return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary())


def _steps(step: dict | None, children_key: str) -> list[dict]:
    if step and step["type"] == "Sequence":
        return [
            leaf for child in step[children_key] for leaf in _steps(child, children_key)
        ]
    return [step] if step else []


def _keeps_all_characters(steps: list[dict]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {"type": "Split", "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return False
    raise ValueError("unsupported pre-tokenizer in the tokenizer file")


def _require(supported: bool, component: str) -> None:
    if not supported:
        raise ValueError(f"unsupported {component} in the tokenizer file")
