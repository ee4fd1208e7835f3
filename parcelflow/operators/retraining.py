"""Point-in-time scoring with a delivery duration model that is refitted after every delivery event.

Refitting uses sufficient statistics (sums of products) instead of rescanning the training rows. Adding a shipment to
the training set, removing it or changing its label updates those statistics by a known delta. A running sum of the
deltas in arrival order, computed over parallel slices, gives the statistics at every delivery. Scores therefore depend
only on message order, not on file or batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.times import hours_between
from parcelflow.operators import duration, least_squares
from parcelflow.operators.duration import FEATURES, MIN_TRAINING_ROWS, DurationModel
from parcelflow.operators.shipment_history import get_applied_events
from parcelflow.operators.shipments import IS_DELIVERY
from parcelflow.operators.skew import build_skew_aware_window, join_skewed
from parcelflow.sources.files import materialize

MIN_EVENT_SEQ = -(2**63)
_LABEL = "if(order_status = 'DELIVERED', actual_duration_hours, NULL)"


class TrainingState(NamedTuple):
    """The accumulated sufficient statistics and the latest model fitted on enough training rows."""

    sums: Sequence[float] = ()
    model: DurationModel | None = None


def build_training_steps(
    events: DataFrame,
    orders: DataFrame,
    couriers: DataFrame,
    previous_statuses: DataFrame | None = None,
    stage: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Return each applied event with its shipment's features, training ``label`` and ``old_label``.

    A label is null unless the shipment's status is DELIVERED. ``previous_statuses`` is the output of
    ``get_latest_statuses`` from before these events.
    """
    start_seqs = events.where("topic = 'order'").select("awb", "seq")
    if previous_statuses is not None:
        previous_statuses = previous_statuses.withColumnRenamed(
            "actual_duration_hours", "hours"
        )
        start_seqs = start_seqs.union(previous_statuses.select(*start_seqs.columns))
    opened_seqs = start_seqs.groupBy("awb").agg(*alias_columns(opened_seq="min(seq)"))
    timeline = get_applied_events(
        events, opened_seqs, duration.heuristic_durations(orders), couriers
    ).select(
        *("awb", "seq", "topic", "order_status", "predicted_duration_hours"),
        *(col(name).cast("double") for name in FEATURES),
        when(expr(IS_DELIVERY), hours_between("created_at", "local_time")).alias(
            "hours"
        ),
    )
    if previous_statuses is not None:
        timeline = timeline.unionByName(previous_statuses, allowMissingColumns=True)
    steps = (
        build_skew_aware_window(stage(timeline), ["awb"], ["seq"])
        .last_known("actual_duration_hours", "hours")
        .then()
    )
    steps = steps.previous("old_label", expr(_LABEL)).rows
    return stage(steps.where("topic IS NOT NULL").withColumn("label", expr(_LABEL)))


def get_latest_statuses(steps: DataFrame) -> DataFrame:
    """Return the latest ``seq``, ``order_status`` and ``actual_duration_hours`` for each shipment.

    The input may contain training steps or previously computed statuses.
    """
    latest_exprs = {
        name: f"max_by({name}, seq)"
        for name in ("seq", "order_status", "actual_duration_hours")
    }
    return steps.groupBy("awb").agg(*alias_columns(**latest_exprs))


def score_order_events(
    steps: DataFrame,
    initial_state: TrainingState = TrainingState(),
    stage: Callable[[DataFrame], DataFrame] = materialize,
) -> tuple[DataFrame, TrainingState]:
    """Score each order event with the model as of that event, and return the scores and updated training state.

    The model is not refitted if a delivery leaves too few training rows. Without a model, scoring uses the heuristic.
    """
    deltas = least_squares.sufficient_stat_deltas(FEATURES, "label", "old_label")
    initial_sums = list(initial_state.sums) or [0.0] * len(deltas)
    relevant_steps = steps.where(
        "topic = 'order' OR hours IS NOT NULL OR NOT label <=> old_label"
    )
    window = build_skew_aware_window(relevant_steps, [], ["seq"])
    for i, delta in enumerate(deltas):
        window = window.running_sum(f"sum_{i}", delta)
    sums = [col(f"sum_{i}") + initial_sum for i, initial_sum in enumerate(initial_sums)]
    should_refit = isnotnull("hours") & (sums[0] >= MIN_TRAINING_ROWS)
    coefficients = least_squares.solve_from_sums(
        when(should_refit, array(*sums)), len(FEATURES)
    )
    fitted_model = when(
        should_refit,
        struct(
            *alias_columns(
                coefficients=coefficients, training_rows=sums[0].cast("long")
            )
        ),
    )
    steps_with_models = stage(
        window.rows.select(*relevant_steps.columns, fitted_model.alias("fitted"))
    )

    order_events = (
        build_skew_aware_window(steps_with_models, [], ["seq"])
        .last_known("model", "fitted")
        .rows.where("topic = 'order'")
    )
    initial_model = initial_state.model
    model_cols = {
        "coefficients": coalesce(
            "model.coefficients",
            lit(initial_model and list(initial_model.coefficients)),
        ),
        "training_rows": coalesce(
            "model.training_rows",
            lit(initial_model.training_rows if initial_model else 0),
        ),
    }
    latest_model, *total_deltas = steps_with_models.agg(
        expr("max_by(fitted, nvl2(fitted, seq, NULL))"), *map(F.sum, deltas)
    ).first()
    return duration.apply_coefficients(
        order_events.withColumns(model_cols)
    ), TrainingState(
        [
            initial_sum + (delta or 0.0)
            for initial_sum, delta in zip(initial_sums, total_deltas)
        ],
        (
            DurationModel(tuple(latest_model.coefficients), latest_model.training_rows)
            if latest_model
            else initial_model
        ),
    )


def prediction_errors(steps: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each shipment's latest score and the error of the score in effect at its latest delivery."""
    latest_exprs = alias_columns(
        delivered_seq="max(seq)", delivery_hours="max_by(hours, seq)"
    )
    deliveries = steps.where("hours IS NOT NULL").groupBy("awb").agg(*latest_exprs)
    grouped = join_skewed(scores, deliveries, "awb", "left").groupBy("awb")
    return grouped.agg(
        *alias_columns(
            scored_seq="max(seq)",
            method="if(max_by(method = 'model', seq), 'model', 'heuristic')",
            score_hours="max_by(score_hours, seq)",
            predicted_duration_hours="max_by(predicted_duration_hours, seq)",
            delivered_seq="max(delivered_seq)",
            actual_duration_hours="max(delivery_hours)",
            held_score_hours="max_by(score_hours, if(seq < delivered_seq, seq, NULL))",
        )
    ).withColumn(
        "eta_prediction_error",
        expr("actual_duration_hours - round(held_score_hours, 2)"),
    )
