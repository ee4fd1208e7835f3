"""Joins and window functions that stay parallel under key skew.

A test label, a large merchant or a capital city can account for a third of a log. Aggregations handle this
through partial aggregation before the shuffle. Joins and windows do not, so they use these helpers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from parcelflow.functions.columns import ColumnOrName, as_column
from parcelflow.session import get_shuffle_partitions, get_slice_row_limit

_SAMPLES_PER_SLICE = 16
_SLICES_PER_PARTITION = 8
_HOT_COLUMN = "_hot"
_SLICE_COLUMN = "_slice"
_ALL_COLUMN = "_all"


def join_skewed(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``left`` across tasks.

    Spark splits a skewed partition only if both shuffles belong to the join alone. That is not the case when a
    side was just grouped by the same key, or when the next operator would reuse the join's partitioning. Adding
    the key's hash to the join keys prevents both. Spark still broadcasts a side that is small at runtime.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_hash = xxhash64(*keys)
    left = left.withColumn("_key_hash", key_hash)
    right = right.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *keys], how).drop("_key_hash")


class _WindowStep(NamedTuple):
    """A window function in three phases: aggregate each slice, carry values across slices, apply them within each."""

    name: str
    summary: Column
    across: Callable[[str, WindowSpec], Column]
    within: Callable[[WindowSpec, Column], Column]


@dataclass(frozen=True)
class SkewAwareWindow:
    """Chainable window functions over rows ordered within each key. See ``build_skew_aware_window``.

    A hot key is split into consecutive slices, and each window runs within a slice. A slice needs only one carry
    value from the other slices, which is aggregated separately and joined back. As in ``withColumns``, functions are
    evaluated together and cannot reference each other's results unless separated by ``then`` or ``where``.
    """

    _frame: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _sliced: bool
    _steps: tuple[_WindowStep, ...] = ()

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all window columns added so far."""
        return self._evaluate().drop(_HOT_COLUMN, _SLICE_COLUMN, _ALL_COLUMN)

    def then(self) -> SkewAwareWindow:
        """Make the columns added so far available to later functions, without another shuffle."""
        return replace(self, _frame=self._evaluate(), _steps=())

    def where(self, condition: Column | str) -> SkewAwareWindow:
        """Filter the rows passed to later functions, without another shuffle."""
        return replace(self, _frame=self._evaluate().where(condition), _steps=())

    def numbered(self, name: str) -> SkewAwareWindow:
        """Add the 1-based row number within each key."""
        return self.running_sum(name, lit(1))

    def running_sum(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the running sum of a non-null ``value``, including the current row."""
        return self._with_step(
            name=name,
            summary=F.sum(value),
            across=lambda sums, slice_window: F.sum(sums).over(
                _cumulative_frame(slice_window, -1)
            ),
            within=lambda window, carry: F.sum(value).over(_cumulative_frame(window, 0))
            + coalesce(carry, lit(0)),
        )

    def running_max(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the running maximum of ``value``, including the current row."""
        return self._with_step(
            name=name,
            summary=F.max(value),
            across=lambda maxima, slice_window: F.max(maxima).over(
                _cumulative_frame(slice_window, -1)
            ),
            within=lambda window, carry: greatest(
                F.max(value).over(_cumulative_frame(window, 0)), carry
            ),
        )

    def previous(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the previous row's ``value`` (lag), or null for a key's first row."""
        return self._neighbour(name, value, lag, max_by)

    def following(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the next row's ``value`` (lead), or null for a key's last row."""
        return self._neighbour(name, value, lead, min_by)

    def last_known(self, name: str, value: ColumnOrName) -> SkewAwareWindow:
        """Add the latest non-null ``value`` up to and including the current row (forward fill)."""
        return self._with_step(
            name=name,
            summary=max_by(value, when(isnotnull(value), struct(*self._order))),
            across=lambda values, slice_window: last(values, True).over(
                _cumulative_frame(slice_window, -1)
            ),
            within=lambda window, carry: coalesce(
                last(value, True).over(_cumulative_frame(window, 0)), carry
            ),
        )

    def _neighbour(
        self,
        name: str,
        value: ColumnOrName,
        offset_fn: Callable,
        boundary_agg: Callable,
    ) -> SkewAwareWindow:
        # Wrap the value in a struct to distinguish a null value from having no adjacent row in the slice.
        wrapped = struct(as_column(value).alias("value"))
        return self._with_step(
            name=name,
            summary=boundary_agg(wrapped, struct(*self._order)),
            across=lambda boundary_values, slice_window: offset_fn(
                boundary_values
            ).over(slice_window),
            within=lambda window, carry: coalesce(
                offset_fn(wrapped).over(window), carry
            )["value"],
        )

    def _with_step(self, **step_fields) -> SkewAwareWindow:
        return replace(self, _steps=(*self._steps, _WindowStep(**step_fields)))

    def _evaluate(self) -> DataFrame:
        df = self._frame
        partition_keys = (
            [*self._keys, _SLICE_COLUMN] if self._sliced else list(self._keys)
        )
        window = Window.partitionBy(*partition_keys).orderBy(*self._order)
        if not (self._sliced and self._steps):
            return df.withColumns(
                {step.name: step.within(window, lit(None)) for step in self._steps}
            )
        steps = {f"_carry_{step.name}": step for step in self._steps}
        slice_window = Window.partitionBy(*self._keys).orderBy(_SLICE_COLUMN)
        carry_values = (
            df.where(_HOT_COLUMN)
            .groupBy(*partition_keys)
            .agg(
                *(
                    step.summary.alias(carry_column)
                    for carry_column, step in steps.items()
                )
            )
            .withColumns(
                {
                    carry_column: step.across(carry_column, slice_window)
                    for carry_column, step in steps.items()
                }
            )
        )
        # Safe to broadcast: there is one row per slice, and _sample_slice_boundaries caps the number of slices.
        joined = df.join(broadcast(carry_values), partition_keys, "left")
        window_columns = {
            step.name: step.within(window, col(carry_column))
            for carry_column, step in steps.items()
        }
        return joined.withColumns(window_columns).drop(*steps)


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def build_skew_aware_window(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SkewAwareWindow:
    """Build an exact, skew-tolerant window partitioned by ``keys`` and sorted ascending by ``order_by``.

    Keys must not be null, and ``order_by`` must be unique within each key. The input is sampled eagerly to
    detect hot keys; the sample affects only the partitioning, never the result. Without keys, all rows form
    one global window.
    """
    if not keys:
        # A literal would be constant-folded, leaving the joins below without a join key.
        df = df.withColumn(_ALL_COLUMN, xxhash64(order_by[0]) % 1)
        keys = [_ALL_COLUMN]
    boundaries = _sample_slice_boundaries(df, keys, order_by)
    if boundaries is None:
        return SkewAwareWindow(df, tuple(keys), tuple(order_by), False)
    boundary_lookup, max_boundaries = boundaries
    joined = df.join(broadcast(boundary_lookup), list(keys), "left")
    sliced = joined.selectExpr(
        "*", f"_cuts IS NOT NULL AS {_HOT_COLUMN}", f"0 AS {_SLICE_COLUMN}"
    )
    # Binary search for the number of boundaries before the row, unrolled to stay in whole-stage codegen.
    # Never filter on the result: Catalyst would inline the steps, doubling the expression size with each one.
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        is_past_boundary = (
            f"get(_cuts, {_SLICE_COLUMN} + {step - 1}) < struct({', '.join(order_by)})"
        )
        sliced = sliced.withColumn(
            _SLICE_COLUMN, expr(f"{_SLICE_COLUMN} + if({is_past_boundary}, {step}, 0)")
        )
    return SkewAwareWindow(sliced.drop("_cuts"), tuple(keys), tuple(order_by), True)


def _sample_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return each hot key's sorted boundaries (``_cuts``) and the maximum count per key, or None if no key is hot.

    The sample is downsampled to ``_SLICES_PER_PARTITION`` boundaries per shuffle partition and capped at twice that,
    which bounds the data collected to the driver and broadcast, regardless of input size.
    """
    spark = df.sparkSession
    fraction = min(1.0, _SAMPLES_PER_SLICE / get_slice_row_limit(spark))
    samples_per_slice = min(_SAMPLES_PER_SLICE, get_slice_row_limit(spark))
    sample_limit = (
        samples_per_slice * _SLICES_PER_PARTITION * get_shuffle_partitions(spark)
    )
    # Unlike random sampling, a hash filter is pushed down to the scan and is deterministic across task retries.
    hash_expr = f"xxhash64({', '.join(order_by)}) / pow(2, 64) + 0.5 AS _draw"
    sample = (
        df.selectExpr(*keys, *order_by, hash_expr)
        .where(col("_draw") <= fraction)
        .persist()
    )
    try:
        sample_count = sample.count()
        if sample_count <= samples_per_slice:
            return None
        boundaries = (
            sample.where(
                col("_draw") <= fraction * min(1.0, sample_limit / sample_count)
            )
            .limit(2 * sample_limit)
            .withColumn(
                "_nth", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
            )
            .where(col("_nth") % samples_per_slice == 0)
            .groupBy(*keys)
            .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts"))
        )
        arrow_table = boundaries.toArrow()
    finally:
        sample.unpersist()
    if not arrow_table.num_rows:
        return None
    return spark.createDataFrame(arrow_table, boundaries.schema), max(
        map(len, arrow_table["_cuts"])
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
    *,
    forward: bool = False,
) -> DataFrame:
    """Add a ``match`` struct to each ``left`` row: the latest ``right`` row with its key at or before its time.

    With ``forward``, match the earliest row at or after. Each order tuple names a time column and a unique bigint
    id; ties on time resolve to the largest id. Both sides are unioned and sorted, which avoids a range join.
    """

    def to_timeline(
        df: DataFrame, order_by: tuple[str, str], side: int, struct_name: str
    ) -> DataFrame:
        time_column, id_column = order_by
        sort_key = (
            f"TIMESTAMP_NTZ '1970-01-01' - {time_column}" if forward else time_column
        )
        payload = ", ".join(column for column in df.columns if column not in keys)
        return df.selectExpr(
            *keys,
            f"{sort_key} AS _place",
            f"{side} AS _side",
            f"{id_column} AS _id",
            f"struct({payload}) AS {struct_name}",
        )

    timeline = to_timeline(right, right_order, 0, "_point").unionByName(
        to_timeline(left, left_order, 1, "_probe"), allowMissingColumns=True
    )
    matched = (
        build_skew_aware_window(timeline, keys, ["_place", "_side", "_id"])
        .last_known("match", "_point")
        .rows
    )
    return matched.where("_side = 1").select(*keys, "_probe.*", "match")


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_column: str, id_column: str
) -> DataFrame:
    """Return the exact ``lower_middle`` and ``upper_middle`` values per key; they are equal for an odd count.

    Values are ranked because the built-in ``median`` buffers all of a key's values in one task's memory.
    """
    values = df.select(*keys, value_column, id_column).where(isnotnull(value_column))
    ranked = (
        build_skew_aware_window(values, keys, [value_column, id_column])
        .numbered("_rank")
        .rows
    )
    middle = join_skewed(ranked, values.groupBy(*keys).count(), keys).where(
        "abs(2 * _rank - count - 1) <= 1"
    )
    return middle.groupBy(*keys).agg(
        F.min(value_column).alias("lower_middle"),
        F.max(value_column).alias("upper_middle"),
    )
