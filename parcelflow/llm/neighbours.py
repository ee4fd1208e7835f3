"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing of learned binary codes.

Each vector is encoded once and materialized. Similar codes are assigned to the same cell, and the cells are
concatenated and split into equal-sized shards, so even duplicate vectors cause no skew. An equi-join routes each query
only to the shards that could contain a code within its Hamming radius. Each task processes one shard and one block of
queries: it probes the shard's substring tables for all codes within the radius, then reranks those candidates using
the original embeddings.

The effectiveness of shard pruning depends on the data. With clustered vectors, a query only probes its own cluster's
shards. With uniformly distributed vectors, the nearest are barely closer than the rest and no shard can be pruned.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    expr,
    flatten,
    floor,
    forall,
    isnotnull,
    lit,
    mode,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
    zeroifnull,
)

from parcelflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    sliced_udf,
)
from parcelflow.llm.cosines import Vectors
from parcelflow.llm.hamming_index import CellPartitioner, MultiIndex, BinaryQuantizer
from parcelflow.operators.skew import join_skewed
from parcelflow.session import get_shuffle_partitions
from parcelflow.sources.files import materialize

_QUERIES_PER_BATCH = 64
_COMPONENTS_PER_BATCH = 1 << 14
_CELLS_PER_SHARD = 64
_RESULT_SCHEMA = "query_id long, vec_id long, score double, reranked long"


@dataclass(frozen=True)
class SearchConfig:
    """Indexing and search parameters.

    A code has ``substrings * substring_bits`` bits; substrings work best at about ``log2(shard_rows)`` bits. A query's
    radius is the Hamming distance to its farthest requested neighbour plus ``margin``, so it is small when neighbours
    are close. A larger margin increases recall and cost. The quantizer and up to ``cells`` pivots are fitted on at most
    ``sample_rows`` vectors, but all vectors are indexed. ``shard_rows`` also sets the number of queries per block.
    """

    substrings: int = 16
    substring_bits: int = 12
    margin: int = 16
    sample_rows: int = 8192
    shard_rows: int = 8192
    cells: int = 1024

    @property
    def bits(self) -> int:
        """The code length in bits."""
        return self.substrings * self.substring_bits


@dataclass(frozen=True)
class VectorIndex:
    """A reusable index of materialized ``rows`` with their codes and cells, plus each cell's size and radius."""

    rows: DataFrame
    search: SearchConfig
    rotation: BinaryQuantizer
    cells: CellPartitioner
    sizes: np.ndarray
    spreads: np.ndarray

    @classmethod
    def build(
        cls, vectors: DataFrame, search: SearchConfig = SearchConfig()
    ) -> VectorIndex | None:
        """Build an index, or return None if no vector is valid. See ``find_nearest_neighbours`` for input handling."""
        vectors = _filter_valid_vectors(vectors)
        count, width = vectors.agg(
            F.count("*"), mode(F.size("embedding"), deterministic=True)
        ).first()
        if not count:
            return None
        sample = Vectors.of(
            _sample(vectors, count, search.sample_rows), width
        ).directions()
        rotation = BinaryQuantizer.fit(np.unique(sample, axis=0), search.bits)
        max_cells = min(
            search.cells, _CELLS_PER_SHARD * math.ceil(count / search.shard_rows)
        )
        cells = CellPartitioner.fit(rotation.bits(sample), max_cells)
        rows = _stored(
            vectors, partial(_place, rotation, cells), "code binary, cell int, gap int"
        )
        sizes, spreads = np.zeros((2, len(cells)), np.int64)
        for cell, size, spread in (
            rows.groupBy("cell").agg(F.count("*"), F.max("gap")).collect()
        ):
            sizes[cell], spreads[cell] = size, spread
        return cls(rows, search, rotation, cells, sizes, spreads)

    def nearest(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` neighbours of each query, as described in ``find_nearest_neighbours``."""
        return _rank_top_k(self._found(self._visits(queries, k), k), k)

    def effort(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the number of ``shards`` probed and vectors ``reranked`` for each ``query_id``."""
        probes = self._visits(queries, k)
        metrics = probes.selectExpr(
            "vec_id AS query_id", "1 AS shards", "0 AS reranked"
        )
        metrics = metrics.union(
            self._found(probes, k).selectExpr("query_id", "0", "reranked")
        )
        return metrics.groupBy("query_id").agg(
            *(F.sum(name).alias(name) for name in ("shards", "reranked"))
        )

    def _visits(self, queries: DataFrame, k: int) -> DataFrame:
        """Return one row per query and ``shard`` within the query's Hamming radius (``reach``)."""
        # Request k + 1 codes, since one of them may be the query's own.
        route = partial(
            _route_queries,
            self.rotation,
            self.cells,
            self.sizes,
            self.spreads,
            k + 1,
            self.search.margin,
        )
        routed_queries = _stored(
            _filter_valid_vectors(queries),
            route,
            "code binary, reach int, cells array<int>",
        )

        def get_cell_shards(cell: Column) -> Column:
            return sequence(self._shard(cell, lit(0)), self._shard(cell, lit(-1)))

        shard = explode(array_distinct(flatten(transform("cells", get_cell_shards))))
        return routed_queries.select(
            "vec_id", "embedding", "code", "reach", shard.alias("shard")
        )

    def _shard(self, cell: Column, offset: Column) -> Column:
        """Return the shard id for an ``offset`` within a cell. The offset is taken modulo the cell size."""
        starts = lengths_to_offsets(self.sizes)
        total_rows = int(self.sizes.sum())
        shard_rows = math.ceil(
            total_rows / math.ceil(total_rows / self.search.shard_rows)
        )
        return floor(
            (
                _long_array_literal(starts)[cell]
                + pmod(offset, _long_array_literal(self.sizes)[cell])
            )
            / shard_rows
        )

    def _found(self, probes: DataFrame, k: int) -> DataFrame:
        """Return the top ``k`` per query and shard. A shard is read once per query block, or skipped if it has none."""
        num_partitions = get_shuffle_partitions(probes.sparkSession)
        id_hash = xxhash64("vec_id")
        block_counts = materialize(
            probes.groupBy("shard").agg(
                ceil(F.count("*") / self.search.shard_rows).alias("blocks")
            )
        )

        def group_by_shard_and_block(rows: DataFrame, block: Column) -> GroupedData:
            assigned = (
                join_skewed(rows, block_counts, "shard")
                .withColumn("block", block)
                .drop("blocks")
            )
            return (
                assigned.toDF(*assigned.columns)
                .repartition(num_partitions, "shard", "block")
                .groupBy("shard", "block")
            )

        sharded_vectors = self.rows.select(
            "vec_id",
            "embedding",
            "code",
            self._shard(col("cell"), id_hash).alias("shard"),
        )
        query_groups = group_by_shard_and_block(probes, pmod(id_hash, "blocks"))
        vector_groups = group_by_shard_and_block(
            sharded_vectors, explode(sequence(lit(0), col("blocks") - 1))
        )
        search = partial(_search_shard, k, len(self.rotation.centre), self.search)
        return query_groups.cogroup(vector_groups).applyInArrow(
            lambda block, shard: search(block, shard), _RESULT_SCHEMA
        )


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Only ``vec_id`` and ``embedding`` are read from each input. The score is the exact cosine similarity in double
    precision, with ties broken by the smaller id. Vectors with the query's own id are excluded. Rows are ignored if the
    id is null, or the vector is null, empty, all zeros or has a null or non-finite component. Shorter vectors are
    treated as zero-padded, and a very long vector does not increase the memory used by others. Rows are deduplicated
    by id, keeping the lexicographically smallest vector. If either input is empty, the result is empty.
    """
    index = VectorIndex.build(vectors, search)
    return (
        index.nearest(queries, k)
        if index
        else _rank_top_k(vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA), k)
    )


def measure_recall(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    search: SearchConfig = SearchConfig(),
) -> float:
    """Compute recall@k for the ``search`` configuration, using an exhaustive search as ground truth."""
    index = VectorIndex.build(vectors, search)
    if not index:
        return 1.0
    exhaustive_index = replace(index, search=replace(search, margin=search.bits))
    retrieved = index.nearest(queries, k).select(
        "query_id", "vec_id", lit(1.0).alias("found")
    )
    comparison = exhaustive_index.nearest(queries, k).join(
        retrieved, ["query_id", "vec_id"], "left"
    )
    return comparison.agg(coalesce(avg(zeroifnull("found")), lit(1.0))).first()[0]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_rows = rows.where(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_rows.select(
        col("vec_id").cast("long").alias("vec_id"), col("embedding").alias("embedding")
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep one vector per id. Partial aggregation before the shuffle prevents a hot key from overloading its shard."""
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _sample(vectors: DataFrame, total_rows: int, sample_size: int) -> pa.Array:
    """Sample between 1 and ``sample_size`` distinct ids by hash and return their embeddings."""
    sample_key = (xxhash64("vec_id", lit("sample")) / 2.0**64 + 0.5) * total_rows
    # With only a few distinct ids, the hash filter can miss them all, so fall back to the full input.
    for candidates in (vectors.where(sample_key <= sample_size), vectors):
        if (
            sample := _deduplicate_by_id(candidates)
            .orderBy(sample_key, "vec_id")
            .limit(sample_size)
            .toArrow()
        ):
            break
    return sample["embedding"].combine_chunks()


def _stored(rows: DataFrame, encode: partial, fields_ddl: str) -> DataFrame:
    """Materialize one row per id, adding the ``fields_ddl`` columns that ``encode`` computes from its embedding."""
    encoded = sliced_udf(encode, f"struct<{fields_ddl}>", _COMPONENTS_PER_BATCH)(
        "embedding"
    ).alias("described")
    return materialize(
        _deduplicate_by_id(rows)
        .select("*", encoded)
        .select("vec_id", "embedding", "described.*")
    )


def _place(
    rotation: BinaryQuantizer, cells: CellPartitioner, embeddings: pa.Array
) -> pa.Array:
    bits = rotation.bits(Vectors.of(embeddings, len(rotation.centre)).directions())
    cell_ids, distances = (values.astype(np.int32) for values in cells.homes(bits))
    return pa.record_batch(
        {"code": _pack_codes(bits), "cell": cell_ids, "gap": distances}
    ).to_struct_array()


def _route_queries(
    rotation: BinaryQuantizer,
    cells: CellPartitioner,
    sizes: np.ndarray,
    spreads: np.ndarray,
    wanted: int,
    margin: int,
    rows: pa.Array,
) -> pa.Array:
    bits = rotation.bits(Vectors.of(rows, len(rotation.centre)).directions())
    batches = np.split(bits, range(_QUERIES_PER_BATCH, len(bits), _QUERIES_PER_BATCH))
    radii = np.concatenate(
        [cells.reach(batch, wanted, margin) for batch in batches]
    ).astype(np.int32)
    probe_mask = cells.within(bits, radii, spreads) & (sizes > 0)
    probe_cells = to_list_array(
        np.nonzero(probe_mask)[1].astype(np.int32),
        lengths_to_offsets(probe_mask.sum(axis=1)),
    )
    return pa.record_batch(
        {"code": _pack_codes(bits), "reach": radii, "cells": probe_cells}
    ).to_struct_array()


def _search_shard(
    k: int, width: int, search: SearchConfig, block: pa.Table, shard: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` matches in the shard. Only its first match carries the ``reranked`` count."""
    query_ids, vector_ids = (table["vec_id"].to_numpy() for table in (block, shard))
    results = [(query_ids[:0], vector_ids[:0], np.empty(0), vector_ids[:0])]
    if len(query_ids) and len(vector_ids):
        queries, vectors = (
            Vectors.of(table["embedding"].combine_chunks(), width)
            for table in (block, shard)
        )
        query_bits, vector_bits = (
            _unpack_codes(table["code"].combine_chunks(), search.bits)
            for table in (block, shard)
        )
        index = MultiIndex(vector_bits, search.substring_bits)
        radii = block["reach"].to_numpy()
        for batch_start in range(0, len(query_ids), _QUERIES_PER_BATCH):
            batch = slice(batch_start, batch_start + _QUERIES_PER_BATCH)
            for query_idx, in_radius in enumerate(
                index.search(query_bits[batch], k + 1, search.margin, radii[batch]),
                batch_start,
            ):
                candidates = np.flatnonzero(
                    in_radius & (vector_ids != query_ids[query_idx])
                )
                scores = vectors.cosines(candidates, queries, query_idx)
                top_k = np.lexsort((vector_ids[candidates], -scores))[:k]
                reranked = (np.arange(len(top_k)) == 0) * len(candidates)
                results.append(
                    (
                        np.full(len(top_k), query_ids[query_idx]),
                        vector_ids[candidates[top_k]],
                        scores[top_k],
                        reranked,
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "score", "reranked"],
    )


def _pack_codes(bits: np.ndarray) -> pa.Array:
    packed = np.packbits(bits, axis=1)
    return to_binary_array(
        packed.ravel(), np.arange(len(packed) + 1) * packed.shape[1]
    ).cast(pa.binary())


def _unpack_codes(codes: pa.Array, num_bits: int) -> np.ndarray:
    return np.unpackbits(
        flatten_bytes(codes)[0].reshape(len(codes), -1), axis=1, count=num_bits
    )


def _long_array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})")


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
