import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortlens.llm.prefixes import closing, conversation_tree

TURNS = "conv_id long, turn long, role string, text string"


def test_closing_parentheses():
    draw = random.Random(5)
    for size in (1, 2, 40, 3000):
        signs, level = [1], 1
        while len(signs) < size or level:
            signs.append(1 if len(signs) < size and (draw.random() < 0.6 or level == 1) else -1)
            level += signs[-1]
        stack, expected = [], {}
        for at, sign in enumerate(signs):
            if sign > 0:
                stack.append(at)
            else:
                expected[stack.pop()] = at
        opening = np.flatnonzero(np.array(signs) > 0)
        assert closing(np.cumsum(signs), opening).tolist() == [expected[at] for at in opening]


def _by_counting(conversations: dict[int, list[tuple[str, str]]]):
    members, endings, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        endings[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    return {
        (min(ids), len(node)): (
            min(members[node[:-1]]) if node else None, len(ids), len(children[node]), sum(not children[n] for n in below(node)),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below(node) if n), sorted(endings[node]),
        )
        for node, ids in members.items()
    }


@pytest.mark.parametrize("rows_together", [1, 7, 10_000])
def test_tree_equals_plain_counting(spark, rows_together):
    # chat turns made up for the test: few different ones, so that beginnings and whole conversations repeat
    draw = random.Random(rows_together)
    conversations = {n: [(draw.choice("ua"), draw.choice(["", "one", "two words"])) for _ in range(draw.choice([0, 1, 2, 3, 5]))] for n in range(300)}
    conversations |= {n: [("u", "one"), ("a", "two words")] for n in range(1000, 1300)} | {2000: [("u", "one")] * 400, 2001: [("u", "one")] * 300}
    rows = [(conv_id, n, *turn) for conv_id, turns in conversations.items() for n, turn in enumerate(turns)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "no id")], TURNS).withColumn("path", F.lit(1))
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_together)  # small shards have much to merge
    try:
        nodes, endings = conversation_tree(turns, spark.createDataFrame([(n,) for n in conversations], "conv_id long"))
        found, ends = nodes.collect(), defaultdict(list)
        for row in endings.collect():
            ends[row["first_end"]] += row["ids"]
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    columns = ["parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    assert all(row["n_ends"] == len(ends.get(row["first_end"], [])) for row in found)
    by_place = {(r["conv_id"], r["depth"]): (*(r[c] for c in columns), sorted(ends.get(r["first_end"], []))) for r in found}
    assert len(found) == len(by_place)
    assert by_place == _by_counting(conversations)


def test_nulls_and_empty_table(spark):
    rows = [(1, None, None, None), (1, 2, "user", "x"), (2, 0, "", ""), (2, 0, "", "")]
    nodes, _ = conversation_tree(spark.createDataFrame(rows, TURNS))
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in nodes.collect()} == {(1, 0, 2), (1, 1, 2), (1, 2, 1), (2, 2, 1)}
    assert conversation_tree(spark.createDataFrame([], TURNS))[0].collect() == []
