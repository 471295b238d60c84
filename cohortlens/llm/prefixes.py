"""Prefix tree of conversations: what they share when they begin with the same turns.

Distinct turn sequences are sorted by range over the cluster, so those that share a beginning stand together. Each block of
neighbouring sequences is a shard, whose part of the tree is a string of balanced parentheses: a subtree ends at the
parenthesis that closes it, leaves are counted by rank, and sums over a subtree are differences of running totals. Only nodes
on the way to a shard's first or last sequence can reach into other shards. These two spines are merged with those of the
other shards; all other nodes are final where they are found.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.shared import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = 32  # characters that stand for one turn
SHARD_TURNS = 1 << 16  # turns of the sequences in a shard, unless one sequence alone has more
IDS_TOGETHER = 256  # span of conversation ids in one row of `endings`
BLOCK = 64  # parentheses in a block of the excess index
INSIDE, FIRST, LAST = -1, 0, 1  # where a node of a shard lies: in the shard alone, or on one of its spines

PARTS = (
    "shard long, spine int, depth int, node string, goes_on boolean, words long, conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, n_ends long, first_end long, parent_conv_id long, parent_spine int"
)


def closing(excess: np.ndarray, opening: np.ndarray) -> np.ndarray:
    """Positions of the parentheses that close the given ones. excess: opened less closed parentheses up to each position.

    That is the first position behind with a smaller excess: in the same block, or else in the first block behind whose least
    excess is small enough, found over a tree of the blocks' minima."""
    wanted = excess[opening] - 1
    leaves = 1 << max(-(-len(excess) // BLOCK) - 1, 0).bit_length()
    blocks = np.full((leaves, BLOCK), np.iinfo(excess.dtype).max, excess.dtype)
    blocks.flat[: len(excess)] = excess
    least = np.concatenate([blocks.min(1), blocks.min(1)])  # below node i are 2i and 2i + 1; the second half are the blocks
    width = leaves // 2
    while width:
        least[width: 2 * width] = least[2 * width: 4 * width].reshape(-1, 2).min(1)
        width //= 2

    def within(block: np.ndarray, behind: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        hit = (blocks[block] <= wanted[:, None]) & (np.arange(BLOCK) > behind[:, None])
        return np.where(hit.any(1), block * BLOCK + hit.argmax(1), -1)

    found = within(opening // BLOCK, opening % BLOCK, wanted)
    far = np.flatnonzero(found < 0)
    node, wanted = leaves + opening[far] // BLOCK, wanted[far]
    up = np.ones(len(far), bool)
    while up.any():  # to the first node behind that has the excess
        beside = up & (node % 2 == 0) & (least[node | 1] <= wanted)
        node = np.where(beside, node + 1, np.where(up, node // 2, node))
        up &= ~beside
    while (node < leaves).any():  # and down to its first such block
        below = np.minimum(2 * node, 2 * leaves - 1)
        node = np.where(node < leaves, below + (least[below] > wanted), node)
    found[far] = within(node - leaves, np.full(len(far), -1), wanted)
    return found


def _common_turns(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Turns that each sequence shares with the one before it."""
    common = np.zeros(len(lengths), "int64")
    pairs, depth = np.arange(1, len(lengths)), 0
    while len(pairs):
        pairs = pairs[np.minimum(lengths[pairs], lengths[pairs - 1]) > depth]
        pairs = pairs[turns[starts[pairs] + depth] == turns[starts[pairs - 1] + depth]]
        depth += 1
        common[pairs] = depth
    return common


def _least_of_ranges(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Least value of each range, from the minima of all ranges whose length is a power of two."""
    power = np.frexp(ends - starts)[1] - 1
    result, least = np.empty_like(values, shape=len(starts)), values
    for p in range(power.max() + 1):
        at = power == p
        result[at] = np.minimum(least[starts[at]], least[ends[at] - (1 << p)])
        least = np.minimum(least[: -(1 << p)], least[1 << p:])
    return result


def _shard(rows: pd.DataFrame, shard: int) -> pd.DataFrame:
    """Nodes of the tree of some sorted, distinct sequences; the shared part of both spines counts in the first one only."""
    paths = rows["path"].tolist()
    lengths = np.array([len(p) // DIGEST for p in paths])
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer("".join(paths).encode(), f"S{DIGEST}")
    common = _common_turns(turns, starts, lengths)

    # the root opens with the first sequence and closes with the last one
    closed = np.append(0, lengths[:-1] - common[1:])
    opened = lengths - common + (np.arange(len(rows)) == 0)
    signs = np.repeat(np.tile([-1, 1], len(rows)), np.column_stack([closed, opened]).ravel())
    signs = np.append(signs, np.full(lengths[-1] + 1, -1))
    excess = np.cumsum(signs).astype("int32")
    opening = np.flatnonzero(signs > 0)
    closes = closing(excess, opening)
    node = np.arange(len(opening))
    end = node + (closes - opening + 1) // 2  # a subtree's nodes stand together
    depth = excess[opening].astype("int64") - 1

    last = np.cumsum(opened) - 1  # the node that a sequence ends at
    n_ends, first_end = np.zeros(len(node), "int64"), np.full(len(node), np.iinfo("int64").max)
    n_ends[last], first_end[last] = rows["n"], rows["first_end"]
    sequence = np.repeat(np.arange(len(rows)), opened)
    words = np.append(np.concatenate([np.asarray(w, "int64") for w in rows["words"]]), 0)[np.where(depth, starts[sequence] + depth - 1, -1)]

    def within(amount: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(amount))
        return total[end] - total[node]

    on_first, on_last = node <= lengths[0], closes >= len(signs) - lengths[-1] - 1
    inside = ~(on_first | on_last)
    n_convs, conv_id = within(n_ends), _least_of_ranges(first_end, node, end)
    by_depth = np.sort(depth * len(node) + node)
    parent = by_depth[np.searchsorted(by_depth, (depth - 1) * len(node) + node) - 1] % len(node)
    parent[0] = 0
    found = pd.DataFrame({
        "shard": shard, "spine": np.where(inside, INSIDE, np.where(on_first, FIRST, LAST)), "depth": depth, "node": None,
        "goes_on": end > node + 1, "words": words, "conv_id": conv_id, "n_convs": n_convs,
        "n_children": np.bincount(parent[inside], minlength=len(node)),
        "n_leaves": within(inside & (signs[opening + 1] < 0)),
        "saved_tokens": within(inside * (n_convs - 1) * words),
        "n_ends": n_ends, "first_end": first_end, "parent_conv_id": conv_id[parent],
        "parent_spine": np.where(inside[parent], INSIDE, np.where(on_first[parent], FIRST, LAST)),
    })
    spines = []
    for spine, on, path in ((FIRST, on_first, paths[0]), (LAST, on_last, paths[-1])):
        part, name, names = found[on].assign(spine=spine), md5(), []
        for turn in range(len(part)):
            names.append(name.hexdigest())
            name.update(path[turn * DIGEST: (turn + 1) * DIGEST].encode())
        part["node"], part["goes_on"] = names, np.arange(len(part)) < len(part) - 1
        if spine == LAST:
            part.loc[on_first[on], ["n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends"]] = 0
        spines.append(part)
    return pd.concat([found[inside], *spines])


def _shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    context = TaskContext.get()
    shard = context.partitionId() << 32 if context else 0
    for batch in batches:
        block = batch["path"].str.len().cumsum() // (DIGEST * SHARD_TURNS)
        for _, rows in batch.groupby(block.to_numpy()):
            yield _shard(rows, shard)
            shard += 1


def _merged_spines(parts: DataFrame) -> DataFrame:
    """Every spine row with the whole node's figures; `own` marks one row of each node."""
    chains = parts.where(F.col("spine") != INSIDE)
    place = F.struct("shard", "spine")
    whole = chains.groupBy("node").agg(
        F.min(place).alias("home"), F.min("conv_id").alias("whole_conv_id"), F.sum("n_convs").alias("whole_convs"),
        (~F.max("goes_on") & (F.sum("n_children") == 0)).alias("leaf"),
    )
    chain = Window.partitionBy("shard", "spine").orderBy("depth")
    rows = chains.join(whole, "node").withColumn("own", F.col("home") == place)
    below = Window.partitionBy("shard", "spine").orderBy(F.desc("depth"))
    return rows.select(
        *(c for c in chains.columns if c not in ("conv_id", "n_convs", "parent_conv_id", "parent_spine")),
        F.col("whole_conv_id").alias("conv_id"), F.col("whole_convs").alias("n_convs"), "own",
        F.lag("whole_conv_id").over(chain).alias("parent_conv_id"),
        F.coalesce(F.lead("own").over(chain), F.lit(False)).cast("long").alias("spine_children"),
        F.sum((F.col("own") & F.col("leaf")).cast("long")).over(below).alias("spine_leaves"),
        F.sum(F.when(F.col("own"), (F.col("whole_convs") - 1) * F.col("words")).otherwise(0)).over(below).alias("spine_saved"),
    )


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of all beginnings of conversations, as (nodes, endings).

    turns holds conv_id, turn, role and text in any row order; other columns are ignored. Turns are read by number, null first, and
    compared by role and text; null counts as empty. Conversations of the optional second table (conv_id) that have no turn
    end at the root. Rows without a conv_id are left out. Without conversations there are no nodes.

    nodes: one row per distinct sequence of first turns, the empty one included, named by the smallest conversation that begins with
    it (conv_id) and its length (depth). parent_conv_id, null for the root; n_convs, conversations that begin with it; n_children;
    n_leaves, nodes without children in its subtree, itself included; saved_tokens, words that its subtree repeats: those of each node's
    last turn for every conversation but one; n_ends and first_end: how many conversations end here and the smallest, null for none.

    endings: the conversations behind first_end, a sorted array `ids` for each span of ids, so that no row grows with the copies.
    """
    digest = F.md5(F.concat(*(F.md5(F.coalesce(c, F.lit("")).cast("binary")) for c in ("role", "text"))).cast("binary"))
    read = turns.select("conv_id", F.struct(
        "turn", digest.alias("digest"), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("words")).alias("turn"))
    if conversations is not None:
        read = read.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    sequences = read.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    spans = (
        sequences.select("conv_id", F.array_join("turns.digest", "").alias("path"), F.col("turns.words").alias("words"))
        .groupBy("path", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("span"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"), F.any_value("words").alias("words"))
        .transform(checkpointed)
    )
    distinct = spans.groupBy("path").agg(
        F.sum(F.size("ids")).alias("n"), F.min(F.col("ids")[0]).alias("first_end"), F.any_value("words").alias("words"))
    parts = distinct.repartitionByRange("path").sortWithinPartitions("path").mapInPandas(_shards, PARTS).transform(checkpointed)

    spines = _merged_spines(parts).transform(checkpointed)
    figures = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "n_ends", "first_end"]
    merged = spines.groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *((F.sum(a) + F.sum(b)).alias(a) for a, b in (("n_children", "spine_children"), ("n_leaves", "spine_leaves"), ("saved_tokens", "spine_saved"))),
        F.sum("n_ends").alias("n_ends"), F.min("first_end").alias("first_end"),
    )
    inside = parts.where(F.col("spine") == INSIDE)
    above = spines.select("shard", F.col("spine").alias("parent_spine"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("above"))
    hung = inside.where(F.col("parent_spine") != INSIDE).join(above, ["shard", "parent_spine", "depth"]).withColumn("parent_conv_id", F.col("above"))
    nodes = merged.select(figures).union(hung.select(figures)).union(inside.where(F.col("parent_spine") == INSIDE).select(figures))
    ends = spans.select(F.min(F.col("ids")[0]).over(Window.partitionBy("path")).alias("first_end"), "ids")
    return nodes.withColumn("first_end", F.when(F.col("n_ends") > 0, F.col("first_end"))), ends
