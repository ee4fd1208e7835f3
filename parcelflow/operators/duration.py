"""Delivery-time prediction using a heuristic and a linear model trained on delivered shipments."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, isnotnull, lit, to_date, when

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.tariff import IS_EXPRESS, volumetric_weight
from parcelflow.functions.times import month_start
from parcelflow.operators import least_squares
from parcelflow.operators.skew import join_skewed

FEATURES = ("distance_km", "package_weight", "volumetric_weight", "is_express")
TERMS = ("intercept", *FEATURES)
VARIABLES = (*FEATURES, "actual_duration_hours")
MIN_TRAINING_ROWS = 3
MIN_MODEL_HOURS = 0.5


@dataclass(frozen=True)
class DurationModel:
    """A fitted model: one coefficient for each of ``TERMS``, in that order."""

    coefficients: tuple[float, ...]
    training_rows: int


def heuristic_durations(orders: DataFrame) -> DataFrame:
    """Add the model's ``FEATURES`` and the heuristic estimate as ``predicted_duration_hours``.

    The estimate is 2 hours per 50 km for express and 5 otherwise, plus half an hour per kg, with a 1-hour minimum.
    """
    with_features = orders.withColumns(
        {
            "distance_km": col("distance"),
            "volumetric_weight": volumetric_weight(
                "package_length", "package_width", "package_height"
            ),
            "is_express": expr(IS_EXPRESS),
        }
    )
    hours = expr(
        "greatest(distance_km / 50 * if(is_express, 2, 5) + package_weight / 2, 1)"
    )
    return with_features.withColumn("predicted_duration_hours", F.round(hours, 2))


def duration_training_set(shipments: DataFrame) -> DataFrame:
    """Return the numeric ``VARIABLES`` of delivered shipments and ``known_on``, the date each became available."""
    delivered = shipments.where(
        "order_status = 'DELIVERED' AND actual_duration_hours IS NOT NULL"
    )
    return delivered.selectExpr(
        "awb",
        *(f"cast({name} AS double) AS {name}" for name in VARIABLES),
        "to_date(greatest(created_at, delivered_at)) AS known_on",
    )


def fit_duration_model(training_set: DataFrame) -> DurationModel | None:
    """Fit an ordinary least squares model, or return None if there are too few training rows."""
    return model_from_moments(least_squares.compute_moments(training_set, VARIABLES))


def model_from_moments(moments: DataFrame) -> DurationModel | None:
    """Fit a model from at most one row of moments, or return None if there are too few training rows."""
    summary = moments.first()
    if summary is None or summary.n < MIN_TRAINING_ROWS:
        return None
    return DurationModel(
        tuple(least_squares.solve(summary.means, summary.covariances)), summary.n
    )


def predict_durations(orders: DataFrame, model: DurationModel | None) -> DataFrame:
    """Add ``method``, the unrounded ``score_hours`` and ``predicted_duration_hours``.

    Falls back to the heuristic when ``model`` is None.
    """
    coefficients = lit(model and list(model.coefficients)).cast("array<double>")
    return apply_coefficients(
        heuristic_durations(orders).withColumn("coefficients", coefficients)
    )


def apply_coefficients(estimates: DataFrame) -> DataFrame:
    """Score ``heuristic_durations`` output like ``predict_durations``, using nullable per-row ``coefficients``."""
    return estimates.withColumns(_scores()).withColumn(
        "predicted_duration_hours", F.round("score_hours", 2)
    )


def fit_daily_models(shipments: DataFrame) -> DataFrame:
    """Fit one model per ``order_date`` on the training rows available before that date.

    Rows are aggregated once into daily moments, which are then accumulated, so no fit rescans the rows.
    ``coefficients`` is null while there are too few ``training_rows``.
    """
    moments = least_squares.compute_moments(
        duration_training_set(shipments), VARIABLES, col("known_on").alias("day")
    )
    order_dates = shipments.selectExpr("to_date(created_at) AS day").distinct()
    timeline = moments.unionByName(order_dates, allowMissingColumns=True).withColumn(
        "evening", isnotnull("n")
    )
    cumulative = least_squares.cumulative_moments(
        timeline, len(VARIABLES), "day", "evening"
    ).where("NOT evening")
    has_enough_rows = col("n") >= MIN_TRAINING_ROWS
    fitted = cumulative.where(has_enough_rows).withColumn(
        "coefficients", least_squares.solve_from_moments()
    )
    return fitted.unionByName(
        cumulative.where(~has_enough_rows), allowMissingColumns=True
    ).selectExpr("day AS order_date", "n AS training_rows", "coefficients")


def rolling_predictions(shipments: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``order_date``, ``training_rows``, ``method`` and ``score_hours`` using ``fit_daily_models`` output."""
    with_models = join_skewed(
        shipments.withColumn("order_date", to_date("created_at")), models, "order_date"
    )
    return with_models.withColumns(_scores())


def backtest(predictions: DataFrame) -> DataFrame:
    """Compute MAE and RMSE for the daily model and the heuristic on the same deliveries, by month and service."""
    with_errors = predictions.where(
        "method = 'model' AND actual_duration_hours IS NOT NULL"
    ).withColumn("model_error", expr("actual_duration_hours - score_hours"))
    return with_errors.groupBy(
        month_start("created_at").alias("order_month"), "service_type"
    ).agg(
        *alias_columns(
            measured="count(*)",
            model_mae="avg(abs(model_error))",
            model_rmse="sqrt(avg(model_error * model_error))",
            heuristic_mae="avg(abs(eta_prediction_error))",
            heuristic_rmse="sqrt(avg(eta_prediction_error * eta_prediction_error))",
        )
    )


def _scores() -> dict[str, Column]:
    coefficients = col("coefficients")
    has_model = isnotnull("coefficients")
    terms = (
        coefficients[i] * col(name).cast("double")
        for i, name in enumerate(FEATURES, start=1)
    )
    hours = greatest(sum(terms, coefficients[0]), lit(MIN_MODEL_HOURS))
    return {
        "method": when(has_model, "model").otherwise("heuristic"),
        "score_hours": when(has_model, hours).otherwise(
            col("predicted_duration_hours")
        ),
    }
