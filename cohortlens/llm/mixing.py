"""Mixing of overlapping sources to target weights.

Documents are summed up by membership pattern (the set of sources that hold them). A min-cost flow routes each pattern's
words to source quotas: the first use of a pattern's words costs least and every repetition more, so that nothing is repeated
while fresh text is left. The flow sees patterns, never documents. Documents are then drawn by a seeded hash, whole ones, until
the words that the flow assigned to their pattern are reached.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.shared import checkpointed


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(capacity: dict[str | None, int], weights: dict[str | None, float], most: float = 3.0) -> dict[str | None, float]:
    """Shares of the total by weight, none above `most` times its capacity; the excess is shared anew by weight."""
    left, open_, targets = float(sum(capacity.values())), set(capacity), dict.fromkeys(capacity, 0.0)
    while open_ and left > 0:
        total = sum(weights[s] for s in open_)
        full = {s for s in open_ if left * weights[s] / total > most * capacity[s]}
        if not full:
            return targets | {s: left * weights[s] / total for s in open_}
        for s in full:
            targets[s] = most * capacity[s]
            left -= targets[s]
        open_ -= full
    return targets


@dataclass
class _Arc:
    to: int
    room: int
    cost: int
    back: int


def route(patterns: list[tuple[tuple[int, ...], int]], quotas: list[int], most: int = 3) -> list[dict[int, int]]:
    """Words that each pattern (sources, words) gives to each source, at the least cost of repetition.

    Min-cost flow by cheapest paths from a start over patterns and sources to an end. A pattern's n-th use costs 4^n a word.
    """
    n, end = len(patterns), len(patterns) + len(quotas) + 1
    graph: list[list[_Arc]] = [[] for _ in range(end + 1)]

    def arc(a: int, b: int, room: int, cost: int) -> None:
        graph[a].append(_Arc(b, room, cost, len(graph[b])))
        graph[b].append(_Arc(a, 0, -cost, len(graph[a]) - 1))

    for i, (sources, words) in enumerate(patterns, 1):
        for use in range(most):
            arc(0, i, words, 4**use)
        for source in sources:
            arc(i, n + 1 + source, words * most, 0)
    for source, quota in enumerate(quotas):
        arc(n + 1 + source, end, quota, 0)
    while True:
        cost, came, waiting = {0: 0}, {}, deque([0])
        while waiting:
            a = waiting.popleft()
            for k, e in enumerate(graph[a]):
                if e.room > 0 and cost[a] + e.cost < cost.get(e.to, 1 << 60):
                    cost[e.to], came[e.to] = cost[a] + e.cost, (a, k)
                    waiting.append(e.to)
        if end not in came:
            break
        path, at = [], end
        while at:
            at, k = came[at]
            path.append(graph[at][k])
        amount = min(e.room for e in path)
        for e in path:
            e.room -= amount
            graph[e.to][e.back].room += amount
    return [{e.to - n - 1: graph[e.to][e.back].room for e in graph[i] if e.to > n and graph[e.to][e.back].room} for i in range(1, n + 1)]


#: Seeded slices of a pattern's documents that are taken or left together.
SLICES = 4096


def _draw(group: pd.DataFrame) -> pd.DataFrame:
    """Slices of one pattern in seeded order that fit into the words still wanted; the last gap is closed if that comes nearer."""
    group = group.sort_values("slice")
    left, chosen = int(group["extra"].iloc[0]), []
    for part, words in zip(group["slice"], group["words"], strict=True):
        if words <= left:
            chosen.append(part)
            left -= words
    rest = group[~group["slice"].isin(chosen)]
    if len(rest) and rest["words"].min() - left < left:
        chosen.append(rest.loc[rest["words"].idxmin(), "slice"])
    return pd.DataFrame({"pattern": group["pattern"].iloc[0], "slice": chosen})


def mix(docs: DataFrame, members: Column, weights: dict[str | None, float], most: int = 3, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """The mix of docs, and its sources.

    The first table has every row of docs as `row` (a struct of all columns), members (its sources, sorted), size (words) and
    taken (words the mix takes: size times a whole number of uses, at most `most`). The second has source, source_size and
    target, the words wanted of it. members is an expression for the array of sources that hold a document, with null for
    documents without one; weights covers every source. Sums by pattern and slice leave the documents, nothing larger. Equal rows
    are drawn alike, and a null text has size 0.
    """
    spark = docs.sparkSession
    sized = docs.select(F.struct("*").alias("row"), F.array_sort(F.array_distinct(members)).alias("members")).select(
        "row", "members", word_count(F.col("row.text")).alias("size"),
    )
    cut = F.pmod(F.xxhash64("row.doc_id", "size", F.lit(seed)), F.lit(SLICES)).cast("int")
    slices = sized.groupBy("members", cut.alias("slice")).agg(F.sum("size").alias("words")).transform(checkpointed)
    patterns = [(tuple(r["members"]), r["words"]) for r in slices.groupBy("members").agg(F.sum("words").alias("words")).orderBy("members").collect()]
    sources = sorted({s for names, _ in patterns for s in names}, key=lambda s: (s is None, s or ""))
    held = {s: sum(words for names, words in patterns if s in names) for s in sources}
    # where sources overlap, they share the distinct words
    distinct = sum(words for _, words in patterns) / max(1, sum(held.values()))
    targets = {s: t * distinct for s, t in capped_targets(held, weights, most).items()}
    flow = route([(tuple(sources.index(s) for s in names), words) for names, words in patterns], [round(targets[s]) for s in sources], most)
    plan = [(i, list(names), *divmod(sum(given.values()), max(1, words))) for i, ((names, words), given) in enumerate(zip(patterns, flow, strict=True))]
    uses = spark.createDataFrame(plan, "pattern int, held_by array<string>, uses long, extra long")
    drawn = (
        slices.join(F.broadcast(uses), F.col("members").eqNullSafe(F.col("held_by"))).select("pattern", "slice", "words", "extra")
        .groupBy("pattern").applyInPandas(_draw, "pattern int, slice int")
    )
    # one row per pattern with at most SLICES small numbers
    by_pattern = uses.join(drawn.groupBy("pattern").agg(F.collect_set("slice").alias("drawn")), "pattern", "left")
    again = F.coalesce(F.array_contains("drawn", cut), F.lit(False)).cast("long")
    mixed = sized.join(F.broadcast(by_pattern), F.col("members").eqNullSafe(F.col("held_by"))).select("row", "members", "size", (F.col("size") * (F.col("uses") + again)).alias("taken"))
    return mixed, spark.createDataFrame([(s, held[s], float(targets[s])) for s in sources], "source string, source_size long, target double")
