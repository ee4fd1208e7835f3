"""Column expressions shared by several operators. All of them run in the JVM."""

from __future__ import annotations

import json
import string
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    get,
    inline,
    lit,
    make_valid_utf8,
    transform,
    translate,
    when,
)

from parcelflow.functions.columns import ColumnOrName


def text_or_empty(text: ColumnOrName) -> Column:
    """Return valid UTF-8 text, replacing null with an empty string and invalid byte sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop over an array."""
    return transform(array(value), lambda x: body(x))[0]


def count_below(sorted_values: Sequence[int], value: Column) -> Column:
    """Count the 64-bit integers in ``sorted_values`` less than ``value`` using binary search. Return 0 for null."""
    sorted_array = from_json(lit(json.dumps(list(sorted_values))), "array<bigint>")
    steps = lit(
        [1 << bit for bit in reversed(range(max(1, len(sorted_values).bit_length())))]
    )

    def binary_search(target: Column) -> Column:
        return aggregate(
            steps,
            lit(0),
            lambda pos, step: when(
                get(sorted_array, pos + step - 1) < target, pos + step
            ).otherwise(pos),
        )

    return let(value, binary_search)


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Build a small DataFrame as a literal in the query plan. Unlike ``createDataFrame``, it starts no Python task."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(0, 1, 1, 1).select(inline(parsed))
