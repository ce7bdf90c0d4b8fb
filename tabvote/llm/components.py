"""Large-star/small-star connected components (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from tabvote.llm.documents import coalesce_for_rows, staged, join_aggregate

LABEL_SCHEMA = "node long, component long"
BATCHES_PER_BLOCK = 32


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node id in its component. ``input_edges`` is a materialized table of id pairs.

    Returns ``node`` and ``component`` for every node except the smallest in its component. The number of iterations is
    logarithmic in component size. Neighbours are only aggregated and joined, so the adjacency list of a high-degree
    node is never collected.
    """
    edges = input_edges.toDF("node", "component")
    n_edges = input_edges.count()
    while True:
        edges = staged(
            coalesce_for_rows(edges, n_edges).mapInArrow(
                _contract_local_components, LABEL_SCHEMA
            ),
            "components",
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(_large_star(edges)).distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("component", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.where((col("least") < col("node")) & (col("degree") > 1)).count() == 0


def _get_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    joined = join_aggregate(
        edges,
        _get_min_neighbours(edges).toDF("component", "least"),
        "component",
        "left",
    )
    return joined.select("node", coalesce("least", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    source_node = when(col("component") == col("least"), col("node")).otherwise(
        col("component")
    )
    joined = join_aggregate(edges, _get_min_neighbours(edges), "node")
    return joined.select(source_node.alias("node"), col("least").alias("component"))


def _contract_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace each block of edges with star graphs of the same connectivity, to reduce the number of iterations."""
    while block := list(islice(batches, BATCHES_PER_BLOCK)):
        columns = pa.Table.from_batches(block).columns
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in columns], return_inverse=True
        )
        roots = np.arange(len(nodes))
        while (roots[endpoints[0]] != roots[endpoints[1]]).any():
            np.minimum.at(
                roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0)
            )
            while (roots[roots] != roots).any():
                roots = roots[roots]
        is_leaf = nodes[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[is_leaf], "component": nodes[roots[is_leaf]]}
        )
