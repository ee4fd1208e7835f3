"""Fuzzy-match misread waybills to orders, using equi-joins on blocking keys instead of a cross join.

Two strings are one edit apart if they share the prefix and suffix around a single position. Each order is indexed by
its full normalized waybill and by the prefix and suffix around each character, and a scanned waybill looks up the key
for every possible single edit. Waybills sharing a key differ in one character, so the alphabet bounds the block size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, levenshtein, upper

from parcelflow.functions.columns import alias_columns
from parcelflow.functions.text import strip_whitespace
from parcelflow.operators.skew import join_skewed
from parcelflow.sources.files import materialize

_EXACT_HASHES = "array(xxhash64(form))"
_SUBSTITUTION_HASHES = "transform(sequence(0, length(form)), n -> xxhash64(n, left(form, n), substr(form, n + 2)))"
_INSERTION_HASHES = "transform(sequence(0, length(form)), n -> xxhash64(n, left(form, n), substr(form, n + 1)))"
_DELETION_HASHES = "transform(sequence(0, length(form)), n -> xxhash64(left(form, n) || substr(form, n + 2)))"


def repair_waybills(scans: DataFrame, orders: DataFrame) -> DataFrame:
    """Find the closest orders within one edit for each ``awb`` in ``scans`` that has no matching order.

    Waybills are upper-cased and trimmed before comparison. The outcome is 'repaired' for one candidate,
    'ambiguous' for several and 'unknown' for none.
    """
    normalized_awb = upper(strip_whitespace("awb")).alias("form")
    scan_counts = (
        scans.where("awb <> ''").groupBy("awb").agg(*alias_columns(scans="count(*)"))
    )
    unmatched = materialize(
        scan_counts.join(orders, "awb", "left_anti").select(
            *alias_columns(scanned_awb="awb"), "scans", normalized_awb
        )
    )
    known_awbs = orders.groupBy(normalized_awb).agg(
        *alias_columns(orders="count(*)", awb="min(awb)")
    )
    candidates = _match_within_one_edit(
        unmatched.select("form").distinct(), known_awbs
    ).groupBy("form", "edits")
    candidates = candidates.agg(
        *alias_columns(candidates="sum(orders)", awb="min(awb)")
    ).groupBy("form")
    with_best_match = join_skewed(
        unmatched,
        candidates.agg(*alias_columns(best="min(struct(edits, candidates, awb))")),
        "form",
        "left",
    )
    return with_best_match.selectExpr(
        "scanned_awb",
        "scans",
        "best.edits",
        "coalesce(best.candidates, 0) AS candidates",
        "if(best IS NULL, 'unknown', if(best.candidates = 1, 'repaired', 'ambiguous')) AS outcome",
        "if(best.candidates = 1, best.awb, NULL) AS awb",
    )


def _match_within_one_edit(scanned_awbs: DataFrame, known_awbs: DataFrame) -> DataFrame:
    """Return the distinct pairs of scanned and known waybills whose ``form`` values are at most one edit apart."""
    # Key generation is quadratic in string length, so skip strings too long to match any order.
    matchable = scanned_awbs.where(
        length("form") <= known_awbs.selectExpr("max(length(form)) + 1").scalar()
    )
    lookup_keys = matchable.selectExpr(
        "form",
        f"explode(concat({_SUBSTITUTION_HASHES}, {_INSERTION_HASHES}, {_DELETION_HASHES})) AS gap",
    )
    index = known_awbs.selectExpr(
        "form AS order_form",
        "orders",
        "awb",
        f"explode(concat({_EXACT_HASHES}, {_SUBSTITUTION_HASHES})) AS gap",
    )
    pairs = lookup_keys.join(index, "gap").drop("gap").distinct()
    return pairs.withColumn("edits", levenshtein("form", "order_form", 1)).where(
        "edits >= 0"
    )
