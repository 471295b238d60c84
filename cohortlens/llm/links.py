"""Connected components of link tables, within one task and over the cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.shared import checkpointed

FEW = 200_000  # links that one task joins faster than the cluster


def local_roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of `size` indexes reaches through the links left[i] - right[i]."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while not np.array_equal(new, jumped := new[new]):
            new = jumped
        if np.array_equal(new, root):
            return root
        root = new


def _joined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every node of the links of one task with the smallest node that it reaches through them."""
    links = [batch.to_numpy(np.int64) for batch in batches]
    nodes, place = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *links]), return_inverse=True)
    left, right = place.reshape(-1, 2).T
    yield pd.DataFrame({"node": nodes, "root": nodes[local_roots(len(nodes), left, right)]})


def components(links: DataFrame, few: int = FEW) -> DataFrame:
    """Nodes of a link table (a long, b long) with a root that all nodes of one component share: (node, root).

    Randomised contraction: in each round every node moves to the neighbour with the smallest hash, links between
    merged nodes vanish, and the rest goes on. The expected number of rounds is logarithmic, no task gathers the
    neighbours of a node, and each round is cut off by a checkpoint that lost executors don't affect. Once no more
    than `few` links are left, one task joins them: rounds over so few would only cost the driver plans and jobs.
    Links to itself or with a null end are ignored; nodes without other links don't appear.
    """
    links = links.select("a", "b").where("a <> b").distinct().transform(checkpointed)
    rounds = []
    while links.count() > few:
        both = links.union(links.select("b", "a"))
        order = F.min(F.struct(F.xxhash64("b", F.lit(len(rounds))).alias("h"), "b")).alias("best")
        moved = (
            both.groupBy("a").agg(order)
            .select(F.col("a").alias("node"), F.least("best", F.struct(F.xxhash64("a", F.lit(len(rounds))).alias("h"), F.col("a").alias("b")))["b"].alias("root"))
            .transform(checkpointed)
        )
        rounds.append(moved)
        left = moved.select(F.col("node").alias("a"), F.col("root").alias("a_root"))
        right = moved.select(F.col("node").alias("b"), F.col("root").alias("b_root"))
        links = (
            links.join(left, "a").join(right, "b")
            .select(F.least("a_root", "b_root").alias("a"), F.greatest("a_root", "b_root").alias("b"))
            .where("a <> b").distinct().transform(checkpointed)
        )
    rounds.append(links.coalesce(1).mapInPandas(_joined, "node long, root long").transform(checkpointed))
    found = rounds[0]
    for moved in rounds[1:]:
        later = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found


def smallest_of_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Nodes (node, id) with the smallest id of their component: (node, component). Unlinked nodes keep their own id."""
    placed = nodes.join(components(links), "node", "left").select("node", "id", F.coalesce("root", "node").alias("root")).transform(checkpointed)
    least = placed.groupBy("root").agg(F.min("id").alias("component"))
    return placed.join(least, "root").select("node", "component")
