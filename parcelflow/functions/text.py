"""String helpers. Upstream services send missing values as null or '', so the two are usually equivalent."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    when,
)

from parcelflow.functions.columns import ColumnOrName, as_column


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def blank_as_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def first_non_empty(*cols: ColumnOrName, default: str | None = None) -> Column:
    """Return the first value that is neither null nor empty, falling back to ``default``."""
    return coalesce(*map(blank_as_null, cols), lit(default))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    # The lookbehind anchors the match to the start of a whitespace run. Retrying at every position would be quadratic.
    return regexp_replace(
        text, r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", ""
    )


def words(text: ColumnOrName) -> Column:
    """Split a string into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(r"\P{IsWhite_Space}+"), 0)


def remove_label(text: ColumnOrName, label: str) -> Column:
    """Remove all occurrences of ``label`` if the string starts with it; otherwise return null."""
    return when(as_column(text).startswith(label), replace(text, lit(label)))
