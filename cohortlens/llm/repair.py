"""Repair of the turn structure of conversations with the fewest edits.

A repaired conversation is an optional system turn and then user and assistant turns in alternation, ending with the assistant,
or nothing at all. Spark finds the faulty turns; the cheapest edits are then a shortest path for each conversation. Its nodes
say how many turns are read and which turn was written last, its edges are the edits. The path is searched from both ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

WHITE = "\x20\x09\x0a\x0b\x0c\x0d"
INK = r"[^\x20\x09-\x0D]"  # anything but ASCII white space
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
TRUNCATED, UNUSABLE = "truncated", ("blank", "duplicate")
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

Node = tuple[int, str]  # turns read; initial of the turn written last, empty before the first
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


class Lattice:
    """Edits of one conversation, given as its turns' (initial of the role, fault or None)."""

    def __init__(self, turns: list[tuple[str, str | None]]):
        self.turns = turns
        self.start: Node = (0, "")
        self.ends: list[Node] = [(len(turns), ""), (len(turns), "a")]

    def after(self, node: Node) -> Iterator[tuple[str, int, Node]]:
        """Edits possible at a node, in the order of their letters: (letter, cost, next node)."""
        read, last = node
        written = FOLLOWS[last][-1]  # only a user or an assistant turn can be made
        more = read < len(self.turns)
        if more:
            yield DELETE, COSTS[DELETE], (read + 1, last)
        yield INSERT, COSTS[INSERT], (read, written)
        if more and self.turns[read][1] not in UNUSABLE:
            initial, fault = self.turns[read]
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            if initial and initial in FOLLOWS[last]:
                yield KEEP, COSTS[KEEP] + extra, (read + 1, initial)
            yield REROLE, COSTS[REROLE] + extra, (read + 1, written)

    def before(self, node: Node) -> Iterator[tuple[int, Node]]:
        """(cost, node) of all edits that lead to a node."""
        for read in (node[0] - 1, node[0]):
            for last in FOLLOWS if read >= 0 else ():
                yield from ((cost, (read, last)) for _, cost, reached in self.after((read, last)) if reached == node)


def _search(lattice: Lattice) -> tuple[dict[Node, int], dict[Node, int], int]:
    """Distances from the start and to an end, and the length of the shortest path.

    The two searches go on until no path as short as the best one can still be undiscovered, so they meet on every such path."""
    ahead, back = {lattice.start: 0}, dict.fromkeys(lattice.ends, 0)
    ahead_heap, back_heap = [(0, lattice.start)], [(0, end) for end in lattice.ends]
    best = 2 * len(lattice.turns)  # deleting all turns
    while ahead_heap and back_heap and ahead_heap[0][0] + back_heap[0][0] <= best:
        forward = ahead_heap[0][0] <= back_heap[0][0]
        known, other, heap = (ahead, back, ahead_heap) if forward else (back, ahead, back_heap)
        distance, node = heappop(heap)
        if distance > known[node]:
            continue
        for cost, reached in ((c, n) for _, c, n in lattice.after(node)) if forward else lattice.before(node):
            if distance + cost < known.get(reached, distance + cost + 1):
                known[reached] = distance + cost
                heappush(heap, (distance + cost, reached))
                if reached in other:
                    best = min(best, distance + cost + other[reached])
    return ahead, back, best


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, the letters that sort first."""
    lattice = Lattice(turns)
    ahead, back, best = _search(lattice)
    # nodes before the meeting points that lie on a shortest path
    met = [node for node in ahead if node in back and ahead[node] + back[node] == best]
    shortest = set(met)
    while met:
        node = met.pop()
        for cost, source in lattice.before(node):
            if source not in shortest and ahead.get(source, best + 1) + cost == ahead[node]:
                shortest.add(source)
                met.append(source)
    node, spent, letters = lattice.start, 0, []
    while node not in lattice.ends or spent < best:
        letter, cost, node = next(
            edit for edit in lattice.after(node)
            if (edit[2] in shortest and spent + edit[1] == ahead[edit[2]]) or spent + edit[1] + back.get(edit[2], best + 1) == best
        )
        spent += cost
        letters.append(letter)
    return best, "".join(letters)


def _written(audit: str, turns: list[tuple[str, str | None]]) -> tuple[list[int], list[str | None]]:
    """For every turn that the edits leave: the turn it comes from, counted from 1 and 0 if inserted, and its role if that is new."""
    read, last, sources, roles = 0, "", [], []
    for letter in audit:
        read += letter != INSERT
        if letter == DELETE:
            continue
        last = turns[read - 1][0] if letter == KEEP else FOLLOWS[last][-1]
        sources.append(0 if letter == INSERT else read)
        roles.append(None if letter == KEEP else {"u": "user", "a": "assistant"}[last])
    return sources, roles


@F.pandas_udf(StructType().add("cost", "long").add("audit", "string").add("sources", ArrayType(IntegerType())).add("roles", ArrayType(StringType())))
def _edits(initials: pd.Series, faults: pd.Series) -> pd.DataFrame:
    found = []
    for turns in (list(zip(i, f, strict=True)) for i, f in zip(initials, faults, strict=True)):
        cost, audit = cheapest_edits(turns)
        found.append((cost, audit, *_written(audit, turns)))
    return pd.DataFrame(found, columns=["cost", "audit", "sources", "roles"])


def _faulty(turns: DataFrame) -> DataFrame:
    """Turns in order with their place, first fault, and whether they open a new turn number or follow a role they must not."""
    text = F.col("text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("initial", F.substring("role", 1, 1))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before, previous = F.lag("initial").over(order), F.lag("turn").over(order)
    rows = rows.select(
        "*", F.row_number().over(order).alias("place"),
        F.coalesce(~F.concat(before, "initial").isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(previous)).alias("new_turn"),
    )
    # sorted within the partitions of the window above, so turns are shuffled once
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    ends_well = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1)).isin(".", "!", "?")
    return rows.withColumn("fault", F.when(~text.rlike(INK), "blank").when(nth > 1, "duplicate").when(~ends_well, TRUNCATED))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, the cheapest edits and the repaired turns.

    turns holds conv_id, turn, role and text in any row order; other columns are ignored. Turns are read by number, null first, then
    by role and text; a null role or text counts as empty. A turn's fault is blank (nothing but white space), duplicate (role and
    text occurred before) or truncated (the last character is none of . ! ?), the first that holds. Conversations of the optional
    second table (conv_id) that have no turn get zeros and no edits. An empty table gives no rows.

    Edits are K (keep, costs 0), R (make it a user or assistant turn, 1), D (delete, 2; blank and duplicate turns must go) and I
    (insert a user or assistant turn without text, 5); a truncated turn that stays costs 5 more.

    Returns conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated, illegal (neighbours whose
    roles can't follow each other), cost, audit (the edits' letters) and repaired (role and text). One conversation is one value, so
    it must fit into a task; only roles and faults reach Python.
    """
    parts = _faulty(turns).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "initial", "fault", "role", "text"))).alias("turns"),
        (F.max("turn") - F.min("turn") + 1 - F.sum(F.col("new_turn").cast("long"))).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in (*UNUSABLE, TRUNCATED)),
        F.count_if("illegal").alias("illegal"),
    )
    if conversations is not None:
        parts = conversations.select("conv_id").distinct().join(parts.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    held = parts.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
                        F.coalesce("turns", F.array()).alias("turns"))
    edited = held.withColumn("edits", _edits("turns.initial", "turns.fault"))

    def written(source: Column, role: Column) -> Column:
        turn = F.get("turns", source - 1)
        return F.struct(F.coalesce(role, turn["role"]).alias("role"), F.coalesce(turn["text"], F.lit("")).alias("text"))

    return edited.select("conv_id", *counts, "edits.cost", "edits.audit", F.zip_with("edits.sources", "edits.roles", written).alias("repaired"))
