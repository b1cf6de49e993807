"""Connected components of many graphs, most of them small and a few too large for one task.

Each task first contracts its own edges, which solves every graph contained in a single partition.
The rest are merged by the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). These need about log(n) iterations even on long paths,
never increase the edge count, and never collect a node's neighbours in one task.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from peerlake.operators.rows import join_summary
from peerlake.workspace import IterationCheckpointer, stage

# Pickle the task function by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def connected_components(
    edges: DataFrame, within: str, spread: bool = False
) -> DataFrame:
    """Label each ``node`` with its ``component``: the minimum node id reachable from it.

    ``edges`` has the endpoints ``a`` and ``b``, and a graph id column named by ``within``. All
    three are non-null ids. With ``spread``, each graph's edges are also partitioned by endpoint
    ``a``, which suits a few large graphs.
    """
    # Rebalancing bounds the partition size and colocates a key's rows unless they exceed it.
    partition_cols = [within, "a"] if spread else [within]
    edges = edges.select(within, "a", "b").hint("rebalance", *partition_cols)
    contracted = stage(
        edges.mapInPandas(_contract_edges, "graph long, high long, low long")
    )
    contracted = contracted.withColumnRenamed("graph", within)

    checkpointer = IterationCheckpointer(edges.sparkSession)
    star_edges = contracted.where("high != low")
    while not _is_star_forest(star_edges, within):
        star_edges, _ = checkpointer.advance(
            _small_star(_large_star(star_edges, within), within)
        )

    nodes = (
        contracted.select(within, "high")
        .distinct()
        .join(star_edges, [within, "high"], "left")
    )
    return nodes.selectExpr(within, "high AS node", "coalesce(low, high) AS component")


def find_local_components(edges: np.ndarray, nodes: int) -> np.ndarray:
    """Return the minimum reachable node for each zero-based node, given a 2 x E edge array."""
    root = np.arange(nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
    return root


def _contract_edges(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Connect each node in a partition to the minimum node of its local component."""
    if not (frames := list(batches)):
        return
    graph_ids, a, b = pd.concat(frames).to_numpy().T
    endpoints = pd.DataFrame(
        {"graph": np.tile(graph_ids, 2), "high": np.concatenate([a, b])}
    )
    grouped = endpoints.groupby(["graph", "high"], sort=True)
    root = find_local_components(
        grouped.ngroup().to_numpy().reshape(2, -1), grouped.ngroups
    )
    nodes = grouped.size().index.to_frame(index=False)
    yield nodes.assign(low=nodes["high"].to_numpy()[root])


def _min_neighbour(edges: DataFrame, within: str) -> DataFrame:
    return edges.groupBy(within, "high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, within: str) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbour(edges, within).withColumnRenamed("high", "low")
    joined = join_summary(edges, min_neighbours, [within, "low"], "left")
    return joined.selectExpr(within, "high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame, within: str) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_summary(edges, _min_neighbour(edges, within), [within, "high"])
    return joined.selectExpr(
        within, "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame, within: str) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        within, "stack(2, high, true, low, false) AS (node, is_high)"
    )
    flags = endpoints.groupBy(within, "node").agg(
        expr("bool_or(is_high) AND count(*) > 1 AS more")
    )
    return flags.where("more").isEmpty()
