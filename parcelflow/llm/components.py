"""Distributed connected components by iterative contraction, for graphs too large for a single machine."""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from parcelflow.operators.skew import join_skewed
from parcelflow.sources.files import materialize


def connected_components(edges: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in the bigint columns ``a`` and ``b`` with a ``component``, the id of one of its members.

    In each iteration, tasks find the components within their own partition of the edges. Every node then merges into
    the lowest-ranked root that any task assigned to it, and self-loops are dropped. Ranks are hashes salted per
    iteration, so even a long chain shrinks by a constant factor and the number of iterations is logarithmic. Edges are
    partitioned on both endpoints to avoid skew from high-degree nodes. Each iteration is saved to the checkpoint folder.
    """
    edges = materialize(edges.select("a", "b"))
    mappings = []
    for salt in itertools.count():
        num_edges = edges.count()
        if not num_edges:
            break
        mappings.append(
            materialize(
                _merge_targets(edges, math.ceil(num_edges / links_per_task), salt)
            )
        )
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        ).where("a <> b")
        edges = materialize(
            contracted_edges.selectExpr(
                "least(a, b) AS a", "greatest(a, b) AS b"
            ).distinct()
        )
    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components.select("node", "component")


def local_components(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of one task's edges and, for each, the index of the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate((a, b)), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, roots


def _merge_targets(edges: DataFrame, num_partitions: int, salt: int) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if edge_batches := list(batches):
            nodes, roots = local_components(
                *(
                    endpoints.to_numpy()
                    for endpoints in pa.Table.from_batches(edge_batches).columns
                )
            )
            yield pa.record_batch({"node": nodes, "root": nodes[roots]})

    local_roots = edges.repartition(num_partitions).mapInArrow(
        contract_partition, "node long, root long"
    )
    return local_roots.groupBy("node").agg(
        min_by("root", xxhash64("root", lit(salt))).alias("component")
    )


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labels = components.select(
        col("node").alias(column), col("component").alias("new_name")
    )
    return (
        join_skewed(df, labels, column, "left")
        .withColumn(column, coalesce("new_name", column))
        .drop("new_name")
    )
