"""Jobs that train, apply and evaluate the delivery-time model.

Training data comes from the star schema in ``star_dir`` if given, and is otherwise derived from the message bus.
"""

from __future__ import annotations

import logging
import math

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_from_arrays, struct

from parcelflow.operators import duration, retraining
from parcelflow.operators.duration import FEATURES, TERMS, DurationModel
from parcelflow.operators.messages import filter_valid_events
from parcelflow.plans.star_tables import FACT_SHIPMENT, MESSAGE_LOG, write_star
from parcelflow.plans.views import ShipmentViews
from parcelflow.sources.files import materialize
from parcelflow.sources.operational import OperationalTables
from parcelflow.sources.store import CorruptStoreError, WriteMode, Store, Table

logger = logging.getLogger(__name__)

MODEL = Table(
    "duration_model",
    WriteMode.REPLACE,
    ("term",),
    "term string, coefficient double, training_rows bigint",
)
DAILY_MODELS = Table(
    "daily_duration_models",
    WriteMode.REPLACE,
    ("order_date",),
    "order_date date, training_rows bigint, coefficients array<double>",
)
PREDICTION_ERRORS = Table(
    "prediction_errors",
    WriteMode.REPLACE,
    ("awb",),
    """awb string, scored_seq bigint, method string, score_hours double, predicted_duration_hours double,
    delivered_seq bigint, actual_duration_hours double, held_score_hours double, eta_prediction_error double""",
)


def model_to_dataframe(spark: SparkSession, model: DurationModel) -> DataFrame:
    """Convert a model to a DataFrame with the columns of the ``MODEL`` table."""
    coefficients_by_term = map_from_arrays(
        lit(list(TERMS)), lit(list(model.coefficients))
    )
    return spark.range(1, numPartitions=1).select(
        explode(coefficients_by_term).alias("term", "coefficient"),
        lit(model.training_rows).alias("training_rows"),
    )


def read_model(store: Store) -> DurationModel | None:
    """Return the stored model, or None if it is missing or corrupt so scoring can fall back to the heuristic."""
    if not store.parts(MODEL):
        return None
    try:
        rows_by_term = {row.term: row for row in store.read(MODEL).take(len(TERMS))}
        coefficients = tuple(float(rows_by_term[term].coefficient) for term in TERMS)
    except (PySparkException, Py4JJavaError, KeyError, TypeError) as error:
        logger.warning(
            "Ignoring the unreadable model in %s: %s", store.root, type(error).__name__
        )
        return None
    all_finite = all(map(math.isfinite, coefficients))
    return (
        DurationModel(coefficients, rows_by_term["intercept"].training_rows)
        if all_finite
        else None
    )


def heuristic_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each order's delivery time with the heuristic used when no model exists."""
    estimates = duration.heuristic_durations(OperationalTables(spark, data_dir).orders)
    return estimates.select("awb", *FEATURES, "predicted_duration_hours")


def duration_training_set(
    spark: SparkSession, data_dir: str, *, star_dir: str | None = None
) -> DataFrame:
    """Extract each delivered shipment's features, label and the date the label became available."""
    return duration.duration_training_set(
        ShipmentViews(spark, data_dir, star_dir).staffed()
    )


def duration_model_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    star_dir: str | None = None,
) -> DataFrame:
    """Train the linear delivery-time model on all delivered shipments and store it.

    If there are too few deliveries, return an empty DataFrame and leave any existing model unchanged.
    """
    store = Store(spark, output_dir)
    model = duration.fit_duration_model(
        duration_training_set(spark, data_dir, star_dir=star_dir)
    )
    return (
        store.save(MODEL, model_to_dataframe(spark, model))
        if model
        else store.read_parts(MODEL, [])
    )


def score_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each order's delivery time with the model in ``output_dir``, falling back to the heuristic."""
    store = _try_open_model_store(spark, output_dir)
    predictions = duration.predict_durations(
        OperationalTables(spark, data_dir).orders, store and read_model(store)
    )
    return predictions.select(
        "awb", "method", "score_hours", "predicted_duration_hours"
    )


def duration_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    star_dir: str | None = None,
) -> DataFrame:
    """Retrain the stored model, then use it to predict each order's delivery time."""
    if store := _try_open_model_store(spark, output_dir):
        duration_model_fit(spark, data_dir, store.root, star_dir=star_dir)
    return score_orders(spark, data_dir, store.root if store else output_dir)


def _try_open_model_store(spark: SparkSession, model_dir: str | None) -> Store | None:
    try:
        return Store(spark, model_dir)
    except CorruptStoreError as error:
        logger.warning("Scoring without a model: %s", error)
        return None


def shipment_prediction_errors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the star schema, replacing heuristic predictions and errors with those of the trained model.

    Each order event is scored with the model as of that event, as in ``stream_model_retraining``. The error uses
    the prediction in effect at the latest delivery, so a later replay updates the prediction but not the error.
    """
    tables = OperationalTables(spark, data_dir)
    store = Store(spark, output_dir)
    write_star(store, tables.messages, tables)
    with store.load() as load:
        events = filter_valid_events(store.read(MESSAGE_LOG))
        steps = retraining.build_training_steps(
            events, tables.orders, tables.couriers, stage=load.stage
        )
        scores, training_state = retraining.score_order_events(steps, stage=load.stage)
        errors = load.write(
            PREDICTION_ERRORS, retraining.prediction_errors(steps, scores)
        )
        fact = store.read(FACT_SHIPMENT)
        update_columns = ("predicted_duration_hours", "eta_prediction_error")
        joined = fact.join(
            errors.select("awb", struct(*update_columns).alias("new")), "awb"
        )
        stale_rows = joined.where(struct(*update_columns) != col("new")).withColumn(
            "last_load", lit(load.number)
        )
        load.write(FACT_SHIPMENT, stale_rows.drop(*update_columns).select("*", "new.*"))
        if training_state.model:
            load.write(MODEL, model_to_dataframe(spark, training_state.model))
    return errors


def rolling_duration_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    star_dir: str | None = None,
) -> DataFrame:
    """Store a model for each order date, fitted on earlier deliveries only, and score that date's shipments."""
    predictions = _build_rolling_predictions(
        ShipmentViews(spark, data_dir, star_dir), Store(spark, output_dir)
    )
    return predictions.select(
        "awb", "order_date", "training_rows", "method", "score_hours"
    )


def duration_model_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    star_dir: str | None = None,
) -> DataFrame:
    """Compare the daily retrained model with the heuristic baseline on out-of-sample deliveries."""
    return duration.backtest(
        _build_rolling_predictions(
            ShipmentViews(spark, data_dir, star_dir), Store(spark, output_dir)
        )
    )


def _build_rolling_predictions(views: ShipmentViews, store: Store) -> DataFrame:
    order_columns = (
        "awb",
        "created_at",
        "service_type",
        *FEATURES,
        "predicted_duration_hours",
    )
    outcome_columns = (
        "order_status",
        "delivered_at",
        "actual_duration_hours",
        "eta_prediction_error",
    )
    shipments = materialize(views.staffed().select(*order_columns, *outcome_columns))
    models = store.save(DAILY_MODELS, duration.fit_daily_models(shipments))
    return duration.rolling_predictions(shipments, models)
