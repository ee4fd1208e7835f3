"""Streaming job that incrementally retrains the delivery-time model and scores orders as they arrive.

Each score depends on all earlier deliveries, so a late message invalidates later results. The training state is
therefore versioned by sequence number: each micro-batch snapshots the state and its shipments' statuses as of its last
message. A late message triggers a rollback to the last version before it, and subsequent events are replayed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from parcelflow.functions.times import date_key
from parcelflow.operators import retraining
from parcelflow.operators.duration import DurationModel
from parcelflow.operators.messages import normalize_events
from parcelflow.operators.retraining import MIN_EVENT_SEQ, TrainingState
from parcelflow.plans.duration import MODEL, model_to_dataframe
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import (
    Load,
    WriteMode,
    Store,
    Table,
    build_month_filter_from_rows,
)
from parcelflow.sources.waybill_index import WaybillIndex
from parcelflow.streaming.consumer import Feed, run_stream
from parcelflow.streaming.feeds import ReplayFeed
from parcelflow.streaming.waybills import open_index

ARRIVAL_PREDICTIONS = Table(
    "arrival_predictions",
    WriteMode.UPSERT,
    ("seq",),
    "seq bigint, awb string, method string, training_rows bigint, score_hours double, predicted_duration_hours double",
)
TRAINING_EVENTS = Table(
    "state/training_events",
    WriteMode.APPEND,
    ("seq",),
    "seq bigint, topic string, awb string, status string, courier_id string, local_time timestamp_ntz",
)
SHIPMENT_STATUSES = Table(
    "state/standings",
    WriteMode.UPSERT,
    ("awb", "seq"),
    "awb string, seq bigint, order_status string, actual_duration_hours double, date_key int",
    monthly=True,
)
MODEL_VERSIONS = Table(
    "state/model_versions",
    WriteMode.UPSERT,
    ("seq",),
    "seq bigint, sums array<double>, coefficients array<double>, training_rows bigint",
)


def stream_model_retraining(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed: Feed = ReplayFeed(),
    index_dir: str | None = None,
) -> DataFrame:
    """Refit the delivery-time model after every delivery event, and score each order event with the latest model.

    The model is trained on the shipments marked delivered at that point. With fewer than three, a heuristic fallback
    is used. The final model and scores are independent of batch size and file arrival order.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    order_index = open_index(tables, "parcel_orders", store, index_dir)
    run_stream(
        "model_retraining",
        feed,
        tables,
        "bus_messages",
        store,
        partial(_score_and_retrain, tables, order_index),
    )
    return store.read(ARRIVAL_PREDICTIONS)


def _score_and_retrain(
    tables: OperationalTables, index: WaybillIndex, load: Load, messages: DataFrame
) -> None:
    store, seq = load.store, col("seq")
    events = load.write(TRAINING_EVENTS, normalize_events(messages))
    min_seq, max_seq = events.agg(F.min(seq), F.max(seq)).first()
    if min_seq is None:
        return
    committed_seq, base_version = (
        store.read(MODEL_VERSIONS)
        .agg(F.max(seq), max_by(struct("*"), when(seq < min_seq, seq)))
        .first()
    )
    base_seq = base_version.seq if base_version else MIN_EVENT_SEQ
    is_late = committed_seq is not None and committed_seq > base_seq

    def read_rolled_back_rows(table: Table) -> DataFrame:
        return store.read_parts(
            table, store.parts(table) if is_late else [], where=seq > base_seq
        )

    events = events.union(read_rolled_back_rows(TRAINING_EVENTS))
    orders = load.stage(
        index.fetch(events.select("awb").distinct()).withColumn(
            "date_key", date_key("created_at")
        )
    )
    prior_statuses = retraining.get_latest_statuses(
        store.read(
            SHIPMENT_STATUSES,
            orders.select("awb"),
            build_month_filter_from_rows(orders) & (seq <= base_seq),
        )
    )
    steps = retraining.build_training_steps(
        events, orders, tables.couriers, load.stage(prior_statuses), load.stage
    )
    scores, state = retraining.score_order_events(
        steps, _restore_training_state(base_version), load.stage
    )
    latest_statuses = retraining.get_latest_statuses(steps).join(
        orders.select("awb", "date_key"), "awb"
    )
    new_version = _build_model_version(
        store.spark, max(max_seq, committed_seq) if is_late else max_seq, state
    )

    load.clear(MODEL)
    model_output = (
        {MODEL: model_to_dataframe(store.spark, state.model)} if state.model else {}
    )
    load.write_all({ARRIVAL_PREDICTIONS: scores} | model_output)
    for table, df in {
        SHIPMENT_STATUSES: latest_statuses,
        MODEL_VERSIONS: new_version,
    }.items():
        load.write(
            table,
            df,
            removed=read_rolled_back_rows(table).join(df, list(table.key), "left_anti"),
        )


def _restore_training_state(version: Row | None) -> TrainingState:
    if version is None:
        return TrainingState()
    model = version.coefficients and DurationModel(
        tuple(version.coefficients), version.training_rows
    )
    return TrainingState(version.sums, model)


def _build_model_version(
    spark: SparkSession, seq: int, state: TrainingState
) -> DataFrame:
    model = state.model
    values = (
        seq,
        list(state.sums),
        model and list(model.coefficients),
        model and model.training_rows,
    )
    columns = (
        lit(value).cast(field.dataType).alias(field.name)
        for value, field in zip(values, MODEL_VERSIONS.schema)
    )
    return spark.range(1, numPartitions=1).select(*columns)
