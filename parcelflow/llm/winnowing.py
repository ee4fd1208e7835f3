"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only SQL expressions.

A rolling hash is computed for every n-gram of ``gram`` tokens. From each sliding window of ``window`` hashes, the
minimum (the rightmost on ties) is selected along with its position. Two texts that share a passage of
``window + gram - 1`` tokens are guaranteed to share a hash, whose positions locate the passage. Shared passages
shorter than ``gram`` tokens are ignored. Fingerprints are computed per row, in linear time and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_union,
    bitwise_not,
    coalesce,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from parcelflow.functions.columns import ColumnOrName, as_column
from parcelflow.llm.expressions import let, text_or_empty

# Appending to an array copies it, so restart the rolling hash after this many steps.
_STEPS_PER_RUN = 32
_POSITION_MASK = (1 << 31) - 1


@dataclass(frozen=True)
class WinnowingConfig:
    """The n-gram size, window size and token regex for winnowing.

    By default a token is a word, or a 16-character chunk of a longer one, so text without spaces is handled too.
    Use ``\\S`` for character n-grams.
    """

    gram: int = 5
    window: int = 8
    token: str = r"\S{1,16}"

    def __post_init__(self) -> None:
        if not 1 <= self.gram < 64 or self.window < 1:
            raise ValueError("need 1 <= gram < 64 and a positive window")


def winnow(
    docs: DataFrame,
    config: WinnowingConfig = WinnowingConfig(),
    *,
    text: str = "text",
    output: str = "fingerprint",
) -> DataFrame:
    """Add each document's fingerprint as the column ``output``, overwriting any existing column of that name.

    A fingerprint lists the selected n-grams in text order, each with its zero-based token ``position`` and bigint
    ``hash``. Text shorter than an n-gram or window is treated as a single one, so only null, empty and blank texts get
    an empty array. Identical texts get identical fingerprints, duplicate rows are kept, and empty input returns no rows.
    """
    tokens = regexp_extract_all(text_or_empty(text), lit(config.token), 0)
    ngram_hashes = let(
        transform(tokens, lambda token: xxhash64(token)),
        lambda hashes: _rolling_hashes(hashes, config.gram),
    )
    return docs.withColumn(
        output,
        let(ngram_hashes, lambda hashes: _select_window_minima(hashes, config.window)),
    )


def jaccard_similarity(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets: 1.0 if both are empty, null if either is null."""
    hashes = [as_column(column)["hash"] for column in (fingerprint, other)]
    intersection_size = size(array_intersect(*hashes))
    union_size = size(array_union(*hashes))
    return when(
        hashes[0].isNotNull() & hashes[1].isNotNull(),
        coalesce(try_divide(intersection_size, union_size), lit(1.0)),
    )


def _rolling_hashes(token_hashes: Column, ngram_size: int) -> Column:
    """Compute each n-gram's cyclic polynomial hash: rotate the previous hash, XOR the oldest token out, the next in."""
    last_start = greatest(size(token_hashes) - ngram_size, lit(0))
    deltas = zip_with(
        token_hashes,
        _after(token_hashes, ngram_size),
        lambda old, new: _rotate_left(old, ngram_size).bitwiseXOR(new),
    )

    def hash_chunk(start: Column, deltas: Column) -> Column:
        def append_next_hash(hashes: Column, i: Column) -> Column:
            return array_append(
                hashes,
                _rotate_left(element_at(hashes, -1), 1).bitwiseXOR(get(deltas, i)),
            )

        terms = (
            _rotate_left(zeroifnull(get(token_hashes, start + i)), ngram_size - 1 - i)
            for i in range(ngram_size)
        )
        initial = array(reduce(lambda acc, term: acc.bitwiseXOR(term), terms))
        return aggregate(
            sequence(start, start + _STEPS_PER_RUN - 2), initial, append_next_hash
        )

    chunk_starts = sequence(lit(0), last_start, lit(_STEPS_PER_RUN))
    chunks = let(
        deltas,
        lambda bound_deltas: transform(
            chunk_starts, lambda start: hash_chunk(start, bound_deltas)
        ),
    )
    return F.slice(flatten(chunks), 1, least(size(token_hashes), last_start + 1))


def _select_window_minima(hashes: Column, window_size: int) -> Column:
    """Return the position and hash of each window's rightmost minimum, deduplicated.

    Each hash's low bits are replaced with its inverted position, so a plain minimum breaks ties to the right.
    Minima of progressively wider windows are then computed by combining two narrower windows.
    """
    minima = transform(
        hashes, lambda ngram_hash, i: ngram_hash.bitwiseOR(_POSITION_MASK).bitwiseXOR(i)
    )
    width = 1
    while width < window_size:
        offset = min(width, window_size - width)
        minima = let(
            minima,
            lambda previous: zip_with(
                previous, _after(previous, offset), lambda a, b: least(a, b)
            ),
        )
        width += offset

    def decode_minimum(minimum: Column) -> Column:
        position = bitwise_not(minimum).bitwiseAND(_POSITION_MASK).cast("int")
        return struct(position.alias("position"), get(hashes, position).alias("hash"))

    return transform(
        array_distinct(
            F.slice(minima, 1, greatest(size(hashes) - window_size + 1, lit(1)))
        ),
        decode_minimum,
    )


def _after(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, size(values))


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
