"""Product quantization: compress vectors to one byte per subvector, training on all rows in integer arithmetic.

Each iteration assigns every subvector using ``entry_bounds`` and checkpoints the subvectors with their bounds, so
losing an executor costs only one task. Vectors are never shuffled; only per-centroid sums are shuffled and collected
to the driver. Integer sums are order-independent, so the codes are the same for any file layout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    array_repeat,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    floor,
    greatest,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from parcelflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    sliced_udf,
)
from parcelflow.llm.entry_bounds import CandidateLists, assign, centroid_drifts
from parcelflow.sources.files import get_checkpoint_folder, materialize

_ROWS_PER_BATCH = 1024
_COMPONENTS_PER_BATCH = 1 << 16
_ASSIGNMENT_SCHEMA = "struct<code binary, error long, entries binary, bounds binary, searches int, deepest int>"


@dataclass(frozen=True)
class QuantizationConfig:
    """Settings for splitting vectors into ``parts`` subvectors, each with a codebook of ``entries`` centroids.

    Each component ``x`` is first converted to the integer ``floor(scale * x)``.

    The number of candidate centroids with cached bounds per subvector adapts between ``min_rivals`` and
    ``max_rivals``. It trades storage for distance computations and never affects the codes.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024
    min_rivals: int = 2
    max_rivals: int = 16

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.scale, self.rounds + 1) < 1
            or not 0 < self.min_rivals <= self.max_rivals
        ):
            raise ValueError(
                "parts, scale and the numbers of rivals must be positive, and rounds not negative"
            )
        if not 0 < self.entries <= 256:
            raise ValueError(
                "a code has one byte per part, which names 1 to 256 entries"
            )


class AssignmentStats(NamedTuple):
    """Stats for one assignment pass: candidates kept, fraction of subvectors fully searched, max candidates checked."""

    rivals: int
    searched: float
    deepest: int


class CompressionResult(NamedTuple):
    """Encoded rows, integer codebooks indexed by (subvector, centroid, component), and stats per assignment pass."""

    rows: DataFrame
    codebooks: np.ndarray
    dimensions: int
    scale: int
    efforts: tuple[AssignmentStats, ...] = ()

    def restored(self, output: str = "embedding") -> DataFrame:
        """Return the rows with each code decoded to a vector in ``output``. A null code decodes to null."""
        codebooks = self.codebooks
        dimensions = self.dimensions
        scale = self.scale
        subvector_indices = np.arange(len(codebooks))

        def decode(codes: pa.Array) -> pa.Array:
            data, offsets = flatten_bytes(codes)
            padded = codebooks[
                subvector_indices, data.reshape(-1, len(subvector_indices))
            ]
            vectors = padded.reshape(
                len(padded), len(subvector_indices) * codebooks.shape[2]
            )[:, :dimensions]
            return to_list_array(
                vectors.ravel() / scale, offsets // len(subvector_indices) * dimensions
            )

        decode_udf = sliced_udf(decode, "array<double>", _ROWS_PER_BATCH)
        return self.rows.withColumn(
            output, when(isnotnull("code"), decode_udf(coalesce("code", lit(b""))))
        )


def compress_vectors(
    df: DataFrame,
    config: QuantizationConfig = QuantizationConfig(),
    *,
    row_id: str = "vec_id",
    vector: str = "embedding",
) -> CompressionResult:
    """Replace ``vector`` with a binary ``code`` and its squared integer ``error``, overwriting any such columns.

    Codebooks are initialized from the subvectors of the rows with the smallest ids, with null ids last and ties broken
    by components. Each iteration moves every non-empty cluster's centroid to the floor of its mean. Distance ties are
    broken by centroid index.

    Rows whose vector is null or has a null or non-finite component are dropped. Duplicate rows are kept and all count
    in training. The codebooks use the most common vector length (the shortest on ties), zero-padded to a multiple of
    ``parts``. Vectors of any other length, or large enough that their error could overflow 64 bits, are excluded from
    training and get a null code and error. Empty input returns no rows and empty codebooks.
    """
    other_cols = df.drop(vector, "code", "error").columns
    values = col(vector).cast("array<double>").alias("values")
    packed = df.select(
        struct(*(f"`{name.replace('`', '``')}`" for name in other_cols)).alias("row"),
        values,
    )
    magnitude = greatest(array_max("values"), -array_min("values"), lit(0))
    # The NaN check returns null for a vector containing a null, so those rows are filtered out too.
    finite = packed.where(~array_contains("values", math.nan) & (magnitude < math.inf))
    most_common = (
        finite.groupBy(size("values").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dimensions = most_common["length"] if most_common else 0
    subvector_dim = -(-dimensions // config.parts)
    max_magnitude = (math.isqrt(2**63 // max(dimensions, 1)) // 2 - 1) / config.scale
    is_encodable = (size("values") == dimensions) & (magnitude < max_magnitude)
    padding = array_repeat(lit(0), subvector_dim * config.parts - dimensions)
    int_components = concat(
        transform("values", lambda x: floor(x * config.scale).cast("int")), padding
    )
    points = finite.where(is_encodable).select(
        "row", int_components.alias("components")
    )
    unencodable = finite.where(~is_encodable).selectExpr(
        "row.*", "binary(NULL) AS code", "bigint(NULL) AS error"
    )

    seed_rows = points.orderBy(col("row")[row_id].asc_nulls_last(), "components").limit(
        config.entries
    )
    seeds = np.array(
        [row[0] for row in seed_rows.select("components").collect()], np.int64
    )
    codebooks = (
        seeds.reshape(len(seeds), config.parts, subvector_dim).transpose(1, 0, 2).copy()
    )
    if not len(seeds):
        return CompressionResult(unencodable, codebooks, dimensions, config.scale)
    encoded, codebooks, stats = _train(points, codebooks, config)
    return CompressionResult(
        encoded.union(unencodable), codebooks, dimensions, config.scale, tuple(stats)
    )


def _train(
    points: DataFrame, codebooks: np.ndarray, config: QuantizationConfig
) -> tuple[DataFrame, np.ndarray, list[AssignmentStats]]:
    """Train the codebooks and encode the rows. Each iteration's checkpoint is deleted once the next is written."""
    checkpoint_root = get_checkpoint_folder(points.sparkSession)
    stats = []
    state = points.selectExpr("*", "binary('') AS entries", "binary('') AS bounds")
    drift, num_candidates = np.zeros(codebooks.shape[:2]), max(
        config.min_rivals, config.max_rivals // 2
    )

    def run_assignment(output_cols: tuple[str, ...], folder: str | None) -> DataFrame:
        assign_batch = partial(_assign_subvectors, codebooks, drift, num_candidates)

        def assign_batches(
            batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for batch in batches:
                yield from assign_batch(*batch)

        assignment = arrow_udf(assign_batches, _ASSIGNMENT_SCHEMA)(
            "components", "entries", "bounds"
        )
        result = state.select("row", "components", assignment.alias("found"))
        observation = Observation()
        result = result.observe(
            observation,
            avg("found.searches").alias("mean"),
            F.max("found.deepest").alias("deepest"),
        )
        materialized = materialize(result.select(*output_cols), folder)
        stats.append(
            AssignmentStats(
                num_candidates,
                observation.get["mean"] / config.parts,
                observation.get["deepest"],
            )
        )
        return materialized

    with ExitStack() as checkpoint_stack:
        for _ in range(config.rounds):
            with checkpoint_stack.pop_all():
                folder = checkpoint_stack.enter_context(
                    checkpoint_root.create_for_block()
                )
                state = run_assignment(
                    (
                        "row",
                        "components",
                        "found.code",
                        "found.entries",
                        "found.bounds",
                    ),
                    folder,
                )
            means = _update_centroids(state, codebooks)
            codebooks, drift, num_candidates = (
                means,
                centroid_drifts(codebooks, means),
                _adapt_candidate_count(stats[-1], config),
            )
        return (
            run_assignment(("row.*", "found.code", "found.error"), None),
            codebooks,
            stats,
        )


def _adapt_candidate_count(
    last_stats: AssignmentStats, config: QuantizationConfig
) -> int:
    """Double the candidate count if full searches are frequent; otherwise use one more than any subvector needed."""
    target = (
        2 * last_stats.rivals if last_stats.searched > 0.1 else last_stats.deepest + 1
    )
    return min(max(target, config.min_rivals), config.max_rivals)


def _update_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Return new codebooks with each non-empty cluster's centroid set to the floor of its mean."""
    num_subvectors, _, subvector_dim = codebooks.shape
    centroid_ids_sql = f"transform(sequence(1, {num_subvectors}), part -> int(conv(hex(substring(code, part, 1)), 16, 10)))"
    totals = (
        state.selectExpr(
            f"posexplode({centroid_ids_sql}) AS (part, entry)", "components"
        )
        .selectExpr(
            "part",
            "entry",
            f"posexplode(slice(components, part * {subvector_dim} + 1, {subvector_dim})) AS (place, value)",
        )
        .groupBy("part", "entry", "place")
        .agg(F.sum("value"), count("*"))
        .toArrow()
    )
    subvector_idx, centroid_idx, component_idx, sums, counts = (
        column.to_numpy() for column in totals.columns
    )
    means = codebooks.copy()
    means[subvector_idx, centroid_idx, component_idx] = sums // counts
    return means


def _assign_subvectors(
    codebooks: np.ndarray,
    drift: np.ndarray,
    rivals: int,
    components: pa.Array,
    entries: pa.Array,
    bounds: pa.Array,
) -> Iterator[pa.Array]:
    """Run ``assign`` on every subvector in row batches, packing each row's candidate lists into two binary fields."""
    num_subvectors, _, subvector_dim = codebooks.shape
    batch_size = min(
        _ROWS_PER_BATCH,
        1 + _COMPONENTS_PER_BATCH // max(1, num_subvectors * subvector_dim),
    )
    for start in range(0, len(components), batch_size):
        row_slice = slice(start, start + batch_size)
        num_rows = min(batch_size, len(components) - start)
        points = (
            flatten_lists(components[row_slice])[0]
            .astype(np.int64)
            .reshape(num_rows, num_subvectors, subvector_dim)
        )
        candidate_ids = flatten_bytes(entries[row_slice])[0].reshape(
            num_rows, num_subvectors, -1
        )
        lower_bounds = (
            flatten_bytes(bounds[row_slice])[0].view("<f4").reshape(candidate_ids.shape)
        )
        results = []
        for i in range(num_subvectors):
            previous = (
                CandidateLists(candidate_ids[:, i], lower_bounds[:, i])
                if candidate_ids.size
                else CandidateLists.blank(num_rows)
            )
            candidates, errors, failed_bounds = assign(
                points[:, i], codebooks[i], drift[i], previous, rivals
            )
            results.append(
                (
                    *candidates,
                    errors,
                    failed_bounds,
                    failed_bounds == previous.bounds.shape[1],
                )
            )
        candidate_ids, lower_bounds, errors, failed_bounds, is_full_search = (
            np.stack(field, axis=1) for field in zip(*results)
        )
        fields = {
            "code": _pack_rows(candidate_ids[:, :, 0]),
            "error": errors.sum(axis=1),
            "entries": _pack_rows(candidate_ids),
            "bounds": _pack_rows(lower_bounds.astype("<f4")),
            "searches": is_full_search.sum(axis=1, dtype=np.int32),
            "deepest": np.where(is_full_search, 0, failed_bounds)
            .max(axis=1)
            .astype(np.int32),
        }
        yield pa.record_batch(fields).to_struct_array()


def _pack_rows(rows: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(rows).ravel().view(np.uint8)
    return to_binary_array(data, np.arange(len(rows) + 1) * rows[0].nbytes).cast(
        pa.binary()
    )
