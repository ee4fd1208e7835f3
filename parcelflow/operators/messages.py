"""Decode raw bus messages and normalize the two payload schemas into canonical events."""

from __future__ import annotations

import uuid
from functools import cache, reduce
from operator import getitem

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    explode_outer,
    expr,
    from_json,
    get,
    isnull,
    lit,
    regexp_replace,
    to_json,
    transform,
    upper,
    when,
)

from parcelflow.functions.places import DEFAULT_HUB
from parcelflow.functions.text import blank_as_null, first_non_empty, remove_label
from parcelflow.functions.times import utc_offset, parse_local_timestamp
from parcelflow.sources.schemas import TOPICS

EVENT_COLUMNS = (
    "seq",
    "topic",
    "received_at",
    "event_id",
    "event_type",
    "awb",
    "status",
    "hub",
    "courier_id",
    "event_time",
    "local_time",
)

# The current payload schema, followed by the legacy tracking fields. A message may contain both.
PAYLOAD_SCHEMA = """struct<
    event_id: string, event_type: string, user_id: string, awb: string, occurred_at: string,
    metadata: struct<courier_id: string, location: string, reason: string>,
    resi_id: string, location_code: string, activity_code: string, photo_url: string, timestamp: string>"""

# Maps each decoded envelope column to its path in the payload.
_ENVELOPE_FIELDS = {
    "event_id": "event_id",
    "event_type": "event_type",
    "user_id": "user_id",
    "awb": "awb",
    "occurred_at": "occurred_at",
    "resi_id": "resi_id",
    "location_code": "location_code",
    "activity_code": "activity_code",
    "photo_url": "photo_url",
    "timestamp_text": "timestamp",
    "meta_courier_id": "metadata.courier_id",
    "meta_location": "metadata.location",
    "meta_reason": "metadata.reason",
}

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}

# Randomly generated, so no sender can include it in a payload.
_SENTINEL = f"seal{uuid.uuid4().hex[:16]}"
# Matches the start of the parser's string output for a float, an overflowed float, an array or an object.
_POSSIBLE_FLOAT_PATTERN = r'\A(?:-?\d++\.|["\[{])'
# Captures the text from the previous match up to the next number outside a string, and then that number.
_NEXT_NUMBER_PATTERN = r"""\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][-+]?\d+)?))(?!\s*:)"""


def decode_events(messages: DataFrame) -> DataFrame:
    """Add the typed envelope columns to each message from the three topics, and flag the ``malformed`` ones.

    A payload that is not exactly one JSON object is malformed, and its envelope columns are all null. String
    values are neither trimmed nor parsed here.
    """
    # Use a generator, because Catalyst would inline a plain projection into each later filter and repeat the parse.
    parsed = messages.where(col("topic").isin(*TOPICS)).select(
        "*", explode_outer(_parse_payload()).alias("_body")
    )
    fields = (f"_body.{path} AS {name}" for name, path in _ENVELOPE_FIELDS.items())
    return parsed.selectExpr(
        "seq",
        "topic",
        "received_at",
        "_body IS NULL AS malformed",
        *fields,
        "msg_key",
        "payload",
    )


@cache
def _parse_payload() -> Column:
    """Return a single-element array holding the parsed payload, or null.

    The parser would round a number to a double. So the rare payload with a float is parsed again with its numbers
    quoted and prefixed with the sentinel, which is stripped afterwards.
    """
    escaped = _parse_json_object(
        regexp_replace("payload", _NEXT_NUMBER_PATTERN, f'$1"{_SENTINEL}$2"')
    )
    unescaped = regexp_replace(
        to_json(escaped), rf'(?:\\")?{_SENTINEL}([-+.\deE]+)(?:\\")?', "$1"
    )

    def preserve_precision(body: Column) -> Column:
        fields = array(
            *(
                reduce(getitem, path.split("."), body)
                for path in _ENVELOPE_FIELDS.values()
            )
        )
        has_float = exists(fields, lambda text: text.rlike(_POSSIBLE_FLOAT_PATTERN))
        return when(has_float, from_json(unescaped, PAYLOAD_SCHEMA)).otherwise(body)

    return transform(array(_parse_json_object(col("payload"))), preserve_precision)


def _parse_json_object(payload: Column) -> Column:
    """Parse a string that is exactly one JSON object; return null for anything else.

    ``from_json`` stops after the first value and so accepts trailing text. The payload is therefore wrapped in an
    array, followed by a sentinel object, under a sentinel key. The sentinel is the array's second element only if
    the payload is a single complete value.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), payload, lit(f',{{"awb":"{_SENTINEL}"}}]}}')
    )
    wrapper_schema = f"struct<{_SENTINEL}: array<{PAYLOAD_SCHEMA}>, corrupt: string>"
    # Non-object metadata violates the schema but does not invalidate the message. Only failed rows are parsed again.
    without_metadata = from_json(
        wrapped, wrapper_schema.replace("metadata:", f"{_SENTINEL}:"), _STRICT_JSON
    ).cast(wrapper_schema)

    def extract_body(parsed: Column) -> Column:
        is_valid = parsed["corrupt"].isNull() & (
            get(parsed[_SENTINEL], 1)["awb"] == _SENTINEL
        )
        return when(is_valid, parsed[_SENTINEL][0])

    parsed = array(from_json(wrapped, wrapper_schema, _STRICT_JSON))
    with_fallback = transform(
        parsed,
        lambda result: when(result["corrupt"].isNull(), result).otherwise(
            without_metadata
        ),
    )
    return transform(with_fallback, extract_body)[0]


def interpret_events(decoded: DataFrame) -> DataFrame:
    """Convert each decoded message to an event, with a rejection ``reason`` if the warehouse cannot use it.

    The topic alone determines the kind of event. In tracking messages, legacy fields take precedence over the
    current ones. ``event_time`` is in UTC and ``local_time`` is the sender's wall-clock time; both are set to
    ``received_at`` for orders and for messages without a timestamp.
    """
    events = decoded
    for columns in _build_event_columns():
        events = events.withColumns(columns)
    return events.selectExpr(*EVENT_COLUMNS, "reason", "payload")


@cache
def _build_event_columns() -> tuple[dict[str, Column], ...]:
    is_shipping = expr("topic = 'shipping'")
    is_tracking = expr("topic = 'tracking'")
    activity = first_non_empty("activity_code", "event_type", default="IN_TRANSIT")
    location = first_non_empty("location_code", "meta_location", default=DEFAULT_HUB)
    scan_status = coalesce(upper(remove_label(activity, "package.")), activity)
    base_columns = {
        "event_id": blank_as_null("event_id"),
        "event_type": blank_as_null("event_type"),
        "awb": first_non_empty(when(is_tracking, col("resi_id")), "awb"),
        "status": when(is_shipping, "PICKED_UP").when(is_tracking, scan_status),
        "hub": when(
            is_tracking, coalesce(remove_label(location, "Warehouse "), location)
        ),
        "courier_id": when(is_shipping, blank_as_null("meta_courier_id")),
        "time_text": when(
            is_tracking, first_non_empty("timestamp_text", "occurred_at")
        ).when(is_shipping, blank_as_null("occurred_at")),
    }
    time_columns = {
        "local_time": when(isnull("time_text"), col("received_at")).otherwise(
            parse_local_timestamp("time_text")
        )
    }
    derived_columns = {
        "event_time": col("local_time") - utc_offset("time_text"),
        "reason": expr("""CASE WHEN malformed THEN 'malformed'
                    WHEN awb IS NULL THEN 'no_awb'
                    WHEN local_time IS NULL THEN 'bad_time' END"""),
    }
    return base_columns, time_columns, derived_columns


def filter_valid_events(interpreted: DataFrame) -> DataFrame:
    """Return the interpreted messages that have a waybill and a valid timestamp."""
    return interpreted.where("reason IS NULL").selectExpr(*EVENT_COLUMNS)


def filter_invalid_messages(interpreted: DataFrame) -> DataFrame:
    """Return the invalid messages, with their rejection reason and raw payload."""
    return interpreted.where("reason IS NOT NULL").select(
        "seq", "topic", "received_at", "reason", "payload"
    )


def normalize_events(messages: DataFrame) -> DataFrame:
    """Convert raw messages to canonical events, dropping invalid messages but keeping duplicates."""
    return filter_valid_events(interpret_events(decode_events(messages)))
