"""Fill-in-the-middle examples (Bavarian et al., 2022): move the middle of a text to the end to train for infilling.

All random choices derive from a hash of the document id, so reruns and task retries produce the same splits.
``chunking`` converts them to byte offsets. No text is returned from Python: texts are sliced and concatenated in the
JVM, without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    concat,
    conv,
    explode,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from parcelflow.llm.batches import iter_slices
from parcelflow.llm.chunking import UNITS, ChunkCache
from parcelflow.llm.expressions import text_or_empty

_SLICE_BYTES = 2 << 20
_SPLITS_SCHEMA = "struct<units long, prefix_units long, middle_units long, middle_start int, suffix_start int>"


@dataclass(frozen=True)
class InfillingConfig:
    """Split settings and sentinel tokens for fill-in-the-middle examples.

    About ``percent`` percent of texts are split at ``unit`` boundaries (see ``UNITS``), and ``suffix_first_percent``
    percent of those put the suffix before the prefix. Change ``seed`` to get different splits, for example per epoch.
    """

    percent: int = 90
    suffix_first_percent: int = 20
    seed: int = 1
    unit: str = "code_point"
    prefix_mark: str = "<P>"
    suffix_mark: str = "<S>"
    middle_mark: str = "<M>"

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(f"the unit must be one of {sorted(UNITS)}")
        # Sentinels of this form cannot overlap, so joining a segment to a sentinel never creates one by accident.
        if len(set(self.marks)) < 3 or not all(
            re.fullmatch("<[^<>]+>", sentinel) for sentinel in self.marks
        ):
            raise ValueError(
                "the marks must be three different names in angle brackets"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle sentinels."""
        return self.prefix_mark, self.suffix_mark, self.middle_mark


def fill_in_middle(
    docs: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    *,
    row_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the ``output``, ``form``, ``units``, ``prefix_units`` and ``middle_units`` columns for each text.

    Form 'psm' outputs the prefix, suffix and middle, each after its sentinel, and 'spm' the suffix, prefix and middle.
    A segment is empty if the split points coincide or fall at either end. Form 'plain' outputs the text itself, with
    null segment lengths. Texts that are empty or contain a sentinel are always plain, so ``restore_texts`` is lossless.

    Null texts and ids are treated as empty strings. Each text is split as a whole, regardless of length. Rows are
    independent, so duplicates are kept and empty input gives empty output. Columns with the same names are overwritten.
    """
    content = text_or_empty(text)
    digest = sha2(
        concat(lit(f"{config.seed}:"), text_or_empty(col(row_id).cast("string"))), 256
    )
    first_draw, second_draw, sample_draw, order_draw = (
        conv(substring(digest, 1 + 8 * n, 8), 16, 10).cast("long") for n in range(4)
    )
    is_plain = (content == "") | (sample_draw % 100 >= config.percent)
    for sentinel in config.marks:
        is_plain |= content.contains(sentinel)
    form = (
        when(is_plain, "plain")
        .when(order_draw % 100 < config.suffix_first_percent, "spm")
        .otherwise("psm")
    )
    split_spec = struct(
        content.alias("text"),
        form.alias("form"),
        _cuts(config.unit, content, first_draw, second_draw).alias("at"),
    )
    # Use a generator, because Catalyst would inline a plain projection into every reference to one of its fields.
    splits_df = docs.withColumn("output", explode(array(split_spec)))

    text_bytes = col("output.text").cast("binary")
    form = col("output.form")
    splits = col("output.at")
    segments = (
        substr(text_bytes, lit(1), splits["middle_start"]),
        substr(text_bytes, splits["suffix_start"] + 1),
        substr(
            text_bytes,
            splits["middle_start"] + 1,
            splits["suffix_start"] - splits["middle_start"],
        ),
    )
    prefix, suffix, middle = (
        concat(lit(sentinel), segment.cast("string"))
        for sentinel, segment in zip(config.marks, segments)
    )
    psm = concat(prefix, suffix, middle)
    spm = concat(suffix, prefix, middle)
    reordered = when(form == "psm", psm).when(form == "spm", spm)
    return splits_df.withColumns(
        {
            "output": reordered.otherwise(col("output.text")),
            "form": form,
            "units": splits["units"],
            "prefix_units": when(form != "plain", splits["prefix_units"]),
            "middle_units": when(form != "plain", splits["middle_units"]),
        }
    )


def restore_texts(
    examples: DataFrame,
    config: InfillingConfig = InfillingConfig(),
    *,
    restored: str = "restored",
) -> DataFrame:
    """Rebuild the original text using only ``output`` and ``form``, adding or overwriting the ``restored`` column."""
    prefix_sentinel, suffix_sentinel, middle_sentinel = config.marks

    def extract_between(sentinel: str, next_sentinel: str) -> Column:
        return substring_index(
            substring_index("output", next_sentinel, 1), sentinel, -1
        )

    form = col("form")
    middle = substring_index("output", middle_sentinel, -1)
    text = (
        when(
            form == "psm",
            concat(
                extract_between(prefix_sentinel, suffix_sentinel),
                middle,
                extract_between(suffix_sentinel, middle_sentinel),
            ),
        )
        .when(
            form == "spm",
            concat(
                extract_between(prefix_sentinel, middle_sentinel),
                middle,
                extract_between(suffix_sentinel, prefix_sentinel),
            ),
        )
        .otherwise(col("output"))
    )
    return examples.withColumn(restored, text)


def _cuts(unit: str, text: Column, first_draw: Column, second_draw: Column) -> Column:
    """Compute a text's split points from two random draws, each taken modulo (number of units + 1)."""

    def find_splits(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        cache = ChunkCache(unit)
        for texts, *draws in batches:
            for batch_slice in iter_slices(texts, _SLICE_BYTES):
                chunked = cache.count(texts[batch_slice])
                low, high = np.sort(
                    [
                        draw[batch_slice].to_numpy() % (chunked.lengths + 1)
                        for draw in draws
                    ],
                    axis=0,
                )
                fields = {
                    "units": chunked.lengths,
                    "prefix_units": low,
                    "middle_units": high - low,
                    "middle_start": chunked.bytes_before(low).astype(np.int32),
                    "suffix_start": chunked.bytes_before(high).astype(np.int32),
                }
                yield pa.record_batch(fields).to_struct_array()

    return arrow_udf(find_splits, _SPLITS_SCHEMA)(text, first_draw, second_draw)
