"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors within a cosine of c lie within a distance of sqrt(2 - 2c). Vectors are sorted by their grid cells of that width on
the leading principal axes and cut into blocks. Intervals of the sequence are joined recursively, from the whole down to
blocks: a pair of intervals whose bounding boxes are farther apart than the distance is skipped with all it holds.
Blocks that remain are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.shared import checkpointed
from cohortlens.llm.links import local_roots, smallest_of_component

AXES, BLOCK, FAN = 6, 4096, 16


def _unit(values: pd.Series) -> np.ndarray:
    matrix = np.stack(values.to_list()).astype(float) if len(values) else np.zeros((0, 1))
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int, count: int) -> np.ndarray:
    """The leading principal axes (columns) of all unit vectors."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            unit = np.hstack([_unit(batch["embedding"]), np.ones((len(batch), 1))]) if len(batch) else np.zeros((0, size + 1))
            total += unit.T @ unit
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    rows = vectors.select("embedding").mapInPandas(sums, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((size + 1) ** 2)
    for row in rows:
        total[row["place"]] = row["value"]
    total = total.reshape(size + 1, size + 1) / max(1.0, total[-1])
    covariance = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1])
    return np.linalg.eigh(covariance)[1][:, ::-1][:, :count]


def _box_distance(a: str, b: str) -> Column:
    gaps = F.zip_with(F.zip_with(f"{b}.low", f"{a}.high", lambda x, y: x - y), F.zip_with(f"{a}.low", f"{b}.high", lambda x, y: x - y), lambda x, y: F.greatest(x, y, F.lit(0.0)))
    return F.sqrt(F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap))


def _interval_pairs(blocks: DataFrame, count: int, distance: float) -> DataFrame:
    """Pairs (a, b), a <= b, of blocks (block, low, high) that may hold vectors within the distance."""
    depth = 0
    while FAN**depth < count:
        depth += 1
    pairs = blocks.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in range(depth - 1, -1, -1):
        bound = lambda f, side: F.array(*[f(F.col(side)[axis]) for axis in range(AXES)]).alias(side)
        inner = blocks.groupBy(F.floor(F.col("block") / FAN**level).alias("part")).agg(bound(F.min, "low"), bound(F.max, "high"))
        child = F.struct("part", "low", "high")
        left = inner.select(F.floor(F.col("part") / FAN).alias("a"), child.alias("x"))
        right = inner.select(F.floor(F.col("part") / FAN).alias("b"), child.alias("y"))
        pairs = (
            pairs.join(left, "a").join(right, "b").where("x.part <= y.part").where(_box_distance("x", "y") <= distance)
            .select(F.col("x.part").alias("a"), F.col("y.part").alias("b")).transform(checkpointed)
        )
    return pairs


def _compare(least: float):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        """Links between the two blocks of a pair: for each vector how many others it links with, and links that join the same groups."""
        one, two = group[group["side"] != 2], group[group["side"] != 1]
        same = bool((group["side"] == 0).any())
        x, y = _unit(one["embedding"]), _unit(two["embedding"])
        nodes = np.concatenate([one["node"], two["node"]])
        n_x, n_y = np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)
        copies_x, copies_y = one["copies"].to_numpy(), two["copies"].to_numpy()
        links = []
        for i in range(0, len(x), 1024):
            for j in range(0, len(y), 1024):
                a, b = np.nonzero(x[i : i + 1024] @ y[j : j + 1024].T >= least)
                a, b = a + i, b + j
                if same:
                    a, b = a[a != b], b[a != b]
                if len(a):
                    n_x += np.bincount(a, copies_y[b], len(x)).astype(np.int64)
                    n_y += np.bincount(b, copies_x[a], len(y)).astype(np.int64)
                    root = local_roots(len(nodes), a, b + len(x))
                    moved = np.flatnonzero(root != np.arange(len(nodes)))
                    links.append(np.column_stack([nodes[moved], nodes[root[moved]]]))
        linked = np.unique(np.concatenate(links), axis=0) if links else np.zeros((0, 2), np.int64)
        counts = pd.DataFrame({"a": nodes if not same else nodes[: len(x)], "b": -1, "n": np.concatenate([n_x, n_y]) if not same else n_x})
        return pd.concat([counts[counts["n"] > 0], pd.DataFrame({"a": linked[:, 0], "b": linked[:, 1], "n": 0})])

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """One row per row of vectors (vec_id, embedding): vec_id, n_links, component_id.

    Two rows link if their embeddings have the same length and the cosine, in double precision, is at least `least`. Embeddings that are null,
    empty, zero or hold a null or non-finite component link with nothing and are their own component. component_id is the smallest
    vec_id that links lead to. Equal embeddings are compared once. Each length is a comparison of its own.
    """
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usable = F.coalesce(finite, F.lit(False))
    sizes = [row["size"] for row in rows.where(usable).select(F.size("embedding").alias("size")).distinct().orderBy("size").collect()]
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return reduce(DataFrame.union, (_near_vectors(rows.where(usable & (F.size("embedding") == size)), size, least) for size in sizes), alone)


def _near_vectors(rows: DataFrame, size: int, least: float) -> DataFrame:
    """`near_vectors` of rows whose embeddings all have one length and a direction."""
    classes = (
        rows.groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
        .select("embedding", "id", "copies", F.monotonically_increasing_id().alias("node")).transform(checkpointed)
    )
    axes = principal_axes(classes, size, min(AXES, size))
    axes = np.hstack([axes, np.zeros((size, AXES - axes.shape[1]))])
    distance = float(np.sqrt(2 - 2 * least)) + 1e-9

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                along = _unit(batch["embedding"]) @ axes
                yield batch.assign(cell=list(np.floor(along / distance).astype(np.int32)), along=list(along))

    order = F.col("cell"), F.col("along")[0], F.col("node")
    sequence = (
        classes.select("node", "copies", "embedding").mapInPandas(placed, "node long, copies long, embedding array<double>, cell array<int>, along array<double>")
        .repartitionByRange(*order).sortWithinPartitions(*order)
        .select("node", "copies", "embedding", "along", F.monotonically_increasing_id().alias("at")).transform(checkpointed)
    )
    part, within = F.shiftright("at", 33), F.col("at").bitwiseAND((1 << 33) - 1)
    first, total = {}, 0
    for row in sequence.groupBy(part.alias("part")).count().orderBy("part").collect():  # one row per range
        first[row["part"]], total = total, total + row["count"]
    offsets = F.broadcast(sequence.sparkSession.createDataFrame(list(first.items()), "part long, first long"))
    blocked = sequence.withColumn("part", part).join(offsets, "part").withColumn("block", F.floor((F.col("first") + within) / BLOCK))
    bounds = lambda f, name: F.array(*[f(F.col("along")[axis]) for axis in range(AXES)]).alias(name)
    blocks = blocked.groupBy("block").agg(bounds(F.min, "low"), bounds(F.max, "high")).transform(checkpointed)
    pairs = _interval_pairs(blocks, -(-total // BLOCK), distance)
    sides = pairs.select("a", "b", F.explode(F.when(F.col("a") == F.col("b"), F.array(F.struct(F.col("a").alias("block"), F.lit(0).alias("side")))).otherwise(
        F.array(F.struct(F.col("a").alias("block"), F.lit(1).alias("side")), F.struct(F.col("b").alias("block"), F.lit(2).alias("side"))))).alias("s")).select("a", "b", "s.*")
    compared = (
        blocked.select("block", "node", "copies", "embedding").join(sides, "block").groupBy("a", "b")
        .applyInPandas(lambda g: _compare(least)(g), "a long, b long, n long").transform(checkpointed)
    )
    counts = compared.where("b = -1").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    groups = smallest_of_component(classes.select("node", "id"), compared.where("b <> -1").select("a", "b"))
    judged = classes.join(groups, "node").join(counts, "node", "left").select("embedding", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.col("component").alias("component_id")).transform(checkpointed)
    return rows.join(judged, "embedding").select("vec_id", "n_links", "component_id")
