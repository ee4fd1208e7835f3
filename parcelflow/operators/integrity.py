"""Cross-service referential integrity checks. Each service has its own database, so none enforces these keys."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.text import null_to_empty


class ForeignKey(NamedTuple):
    """A column that references the ``target`` entity in rows matching the SQL predicate ``carried``."""

    source_table: str
    source_column: str
    target: str
    carried: str = "true"


FOREIGN_KEYS = (
    ForeignKey("inbound_packages", "resi", "waybill"),
    ForeignKey("hub_scans", "resi", "waybill"),
    ForeignKey("manifest_calls", "resi", "waybill", "kind = 'add'"),
    ForeignKey("tracking_scans", "resi_id", "waybill"),
    ForeignKey("shipping_calls", "order_id", "waybill", "kind = 'dispatch'"),
    ForeignKey("send_attempts", "awb", "waybill", "coalesce(event_id, '') = ''"),
    ForeignKey("inbound_packages", "warehouse_id", "hub"),
    ForeignKey("hub_scans", "warehouse_id", "hub"),
    ForeignKey("manifest_calls", "warehouse_id", "hub", "kind = 'receive'"),
    ForeignKey("tracking_scans", "location_code", "hub"),
    ForeignKey("courier_pings", "courier_id", "courier"),
    ForeignKey("shipping_calls", "courier_id", "courier", "kind = 'set_status'"),
)

# Deduplication key for each table that can contain exact duplicate rows.
_DEDUP_KEYS = {"tracking_scans": "scan_id", "courier_pings": "ping_id"}
_FOREIGN_KEY_COLUMNS = ["source_table", "source_column"]


def check_foreign_keys(
    read_table: Callable[[str], DataFrame],
    targets: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS,
) -> DataFrame:
    """Count the ``rows`` for each distinct foreign key ``value`` and classify it as missing, resolved or dangling.

    ``targets`` maps each entity to a single-column DataFrame of its ids. Each source is read once for all its foreign
    keys and aggregated before the join, so hot keys cause no skew. Duplicate rows count once.
    """
    sources = []
    for table in dict.fromkeys(fk.source_table for fk in foreign_keys):
        table_fks = [fk for fk in foreign_keys if fk.source_table == table]
        source_df = read_table(table).select(
            *map(_foreign_key_value, table_fks), _dedup_key(table)
        )
        fk_structs = (
            _foreign_key_struct(fk).withField("value", col(fk.source_column))
            for fk in table_fks
        )
        sources.append(
            (source_df.distinct() if table in _DEDUP_KEYS else source_df).select(
                inline(array(*fk_structs))
            )
        )
    fk_values = reduce(DataFrame.union, sources).where("value IS NOT NULL")
    value_counts = fk_values.groupBy(*fk_values.columns).agg(
        *alias_columns(rows="count(*)")
    )
    target_dfs = (
        ids.toDF("value").select(lit(entity).alias("target"), "value")
        for entity, ids in targets.items()
    )
    known_ids = (
        reduce(DataFrame.union, target_dfs).distinct().withColumn("is_known", lit(True))
    )
    state_expr = "CASE WHEN value = '' THEN 'missing' WHEN is_known THEN 'resolved' ELSE 'dangling' END AS state"
    return value_counts.join(known_ids, ["target", "value"], "left").selectExpr(
        *value_counts.columns, state_expr
    )


def link_summary(
    results: DataFrame, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Aggregate ``check_foreign_keys`` results into counts per foreign key, including keys with no rows."""
    all_fks = results.sparkSession.range(1, numPartitions=1).select(
        inline(array(*map(_foreign_key_struct, foreign_keys)))
    )
    by_state = {
        state: f"sum(rows) FILTER (WHERE state = '{state}')"
        for state in ("missing", "resolved", "dangling")
    }
    counts = alias_columns(
        checked="sum(rows)", **by_state, dangling_values="count_if(state = 'dangling')"
    )
    return (
        results.unionByName(all_fks, allowMissingColumns=True)
        .groupBy(*_FOREIGN_KEY_COLUMNS)
        .agg(*counts)
        .fillna(0)
    )


def _foreign_key_struct(link: ForeignKey) -> Column:
    return struct(
        *(
            lit(getattr(link, field)).alias(field)
            for field in (*_FOREIGN_KEY_COLUMNS, "target")
        )
    )


def _foreign_key_value(link: ForeignKey) -> Column:
    return when(expr(link.carried), null_to_empty(link.source_column)).alias(
        link.source_column
    )


def _dedup_key(table: str) -> Column:
    return expr(f"{_DEDUP_KEYS.get(table, 'NULL')} AS copy_id")
