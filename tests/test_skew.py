"""Tests that skew-aware operators split hot keys across partitions without changing results."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from parcelflow.operators.skew import (
    asof_join,
    build_skew_aware_window,
    join_skewed,
    compute_median_bounds,
)
from parcelflow.session import SLICE_ROWS_CONF
from tests.support import (
    assert_same_rows,
    at,
    collect_by_key,
    get_final_plan,
    create_df,
    collect_rows,
    settings,
)


@pytest.fixture(autouse=True)
def small_slices(spark):
    with settings(
        spark,
        {SLICE_ROWS_CONF: 8, "spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        yield


@pytest.fixture
def lopsided(spark):
    """Return 3000 skewed rows, half with the key 'hot', including tied times and long runs of nulls."""
    return spark.range(3000).selectExpr(
        "if(id % 2 = 0, 'hot', concat('key', id % 401)) AS key",
        "id * 7919 % 50 AS time",
        "id",
        "if(id % 211 < 2, id, NULL) AS value",
    )


def test_skew_aware_window_matches_native_window(lopsided):
    window = build_skew_aware_window(lopsided, ["key"], ["time", "id"])
    result = (
        window.numbered("place")
        .running_sum("total", "id")
        .previous("before", "value")
        .following("after", "value")
        .last_known("known", "value")
        .where("place % 97 < 2")
        .following("next_kept", "id")
    )
    over_clause = "OVER (PARTITION BY key ORDER BY time, id)"
    native_df = lopsided.selectExpr(
        "*",
        f"count(*) {over_clause} AS place",
        f"sum(id) {over_clause} AS total",
        f"lag(value) {over_clause} AS before",
        f"lead(value) {over_clause} AS after",
        f"last(value, true) {over_clause} AS known",
    )
    expected_df = native_df.where("place % 97 < 2").selectExpr(
        "*", f"lead(id) {over_clause} AS next_kept"
    )
    assert_same_rows(result.rows, collect_rows(expected_df))
    assert_same_rows(
        window.previous("before", "id").following("after", "value").rows,
        collect_rows(
            lopsided.selectExpr(
                "*",
                f"lag(id) {over_clause} AS before",
                f"lead(value) {over_clause} AS after",
            )
        ),
    )


def test_global_window_avoids_single_partition(lopsided):
    running_max_df = (
        build_skew_aware_window(lopsided, [], ["time", "id"])
        .running_max("peak", "value")
        .then()
        .previous("before", "peak")
        .rows
    )
    over_clause = "OVER (ORDER BY time, id)"
    expected_df = lopsided.selectExpr(
        "*", f"max(value) {over_clause} AS peak"
    ).selectExpr("*", f"lag(peak) {over_clause} AS before")
    assert_same_rows(running_max_df, collect_rows(expected_df))
    assert "SinglePartition" not in get_final_plan(running_max_df)


def test_hot_key_is_distributed_across_partitions(lopsided):
    numbered_df = (
        build_skew_aware_window(lopsided, ["key"], ["time", "id"])
        .numbered("place")
        .rows
    )
    partition_ids = [
        row["task"]
        for row in collect_rows(numbered_df.withColumn("task", spark_partition_id()))
        if row["key"] == "hot"
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_query_plan_stays_small_with_thousands_of_slices(spark):
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": 512,
            "spark.sql.adaptive.coalescePartitions.enabled": True,
        },
    ):
        window = build_skew_aware_window(
            spark.range(40_000).selectExpr("id DIV 40000 AS key", "id"), ["key"], ["id"]
        ).numbered("n")
        mismatched_df = window.rows.where("n <> id + 1")
        assert len(get_final_plan(mismatched_df)) < 100_000 and mismatched_df.isEmpty()


def test_join_skewed_triggers_aqe_skew_join_when_regular_join_does_not(spark):
    events_df = spark.range(200_000, numPartitions=8).selectExpr(
        "if(id % 10 > 0, -1, id % 997) AS key", "hash(id) AS seq"
    )
    min_seq_df = events_df.groupBy("key").agg(F.min("seq").alias("first"))

    def get_aggregation_plan(joined_df) -> str:
        return get_final_plan(joined_df.where("seq > first").groupBy("key").count())

    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    }
    with settings(spark, skew_conf):
        assert "skew=true" not in get_aggregation_plan(
            events_df.join(min_seq_df, "key")
        )
        assert "skew=true" in get_aggregation_plan(
            join_skewed(events_df, min_seq_df, "key")
        )


@pytest.mark.parametrize("forward", [False, True])
def test_asof_join_matches_brute_force(spark, forward):
    rng = random.Random(5)
    left_rows, right_rows = (
        [
            (rng.choice(keys), at(minutes=rng.randrange(200)), row_id)
            for row_id in range(150)
        ]
        for keys in ("aaaabc", "aaaabd")
    )
    joined_df = asof_join(
        create_df(spark, "key string, time timestamp_ntz, id bigint", left_rows),
        create_df(spark, "key string, seen timestamp_ntz, point bigint", right_rows),
        ["key"],
        ("time", "id"),
        ("seen", "point"),
        forward=forward,
    )
    expected = {}
    for key, left_time, left_id in left_rows:
        candidates = [
            (
                (
                    right_time - left_time if forward else left_time - right_time
                ).total_seconds(),
                -right_id,
            )
            for k, right_time, right_id in right_rows
            if k == key
        ]
        expected[left_id] = next(
            (-negated_id for gap, negated_id in sorted(candidates) if gap >= 0), None
        )
    assert (
        collect_by_key(joined_df.select("id", "match.point"), "id", "point") == expected
    )


def test_median_bounds_are_exact(lopsided):
    times_by_key = {}
    for row in collect_rows(lopsided):
        times_by_key.setdefault(row["key"], []).append(row["time"])
    assert collect_by_key(
        compute_median_bounds(lopsided, ["key"], "time", "id"),
        "key",
        "lower_middle",
        "upper_middle",
    ) == {
        key: (statistics.median_low(values), statistics.median_high(values))
        for key, values in times_by_key.items()
    }
