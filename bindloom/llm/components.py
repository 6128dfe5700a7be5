"""Connected components by alternating large-star and small-star.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step aggregates a
node's minimum neighbour and joins it back, so no task ever collects a full adjacency list.
"""

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from bindloom.operators.joins import Lookup
from bindloom.sources.scratch import materialize


def _find_min_neighbours(edges: DataFrame) -> tuple[Lookup, bool]:
    """Return each node's minimum neighbour, if smaller than it, and whether only stars remain."""
    endpoints = explode(array("high", "low")).alias("node")
    inner_nodes = Observation()
    lowest = Lookup(
        edges.select(endpoints, "low")
        .groupBy("node")
        .agg(F.min("low").alias("lowest"), count("*").alias("degree"))
        .where(col("lowest") < col("node"))
        .observe(inner_nodes, count_if(col("degree") > 1).alias("count"))
        .drop("degree")
    )
    return lowest, not inner_nodes.get["count"]


def _large_star(edges: DataFrame, lowest: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lowest.attach(edges, ["low"], names=["low", "lowest"])
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, lowest: Lookup) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lowest.attach(edges, ["high"], names=["high", "lowest"])
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(new_high.alias("high"), col("lowest").alias("low"))


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node`` and ``component_id`` for every connected node but each component's minimum.

    ``pairs`` has two id columns. Edge direction, duplicates, self-loops and nulls are ignored.
    """
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    edges = pairs.toDF("a", "b").where(col("a") != col("b")).select(*endpoints)
    for star_step in cycle([_large_star, _small_star]):
        edges = materialize(edges.distinct())
        lowest, has_converged = _find_min_neighbours(edges)
        if has_converged:
            return lowest.table.toDF("node", "component_id")
        edges = star_step(edges, lowest)


def union_labels(labels: np.ndarray, indices: np.ndarray | list[int]) -> None:
    """Merge the components of the rows at ``indices`` in place, keeping the minimum label.

    This runs within one task. Emitting only each row's final label preserves the task's
    connectivity with one edge per row.
    """
    to_merge = labels[indices]
    if to_merge.min() != to_merge.max():
        labels[np.isin(labels, to_merge, kind="sort")] = to_merge.min()
