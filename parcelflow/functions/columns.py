"""Small helpers shared by all column expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**expressions: ColumnOrName) -> list[Column]:
    """Alias each column or SQL expression with its keyword: ``agg(*alias_columns(parcels="count(*)"))``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def look_up(
    key: ColumnOrName, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Look up ``key`` by exact match in a small static ``mapping``, falling back to ``default``."""
    key = as_column(key)
    result = lit(default)
    for candidate, value in reversed(list(mapping.items())):
        result = when(key == candidate, value).otherwise(result)
    return result
