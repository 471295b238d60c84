import random
from heapq import heappop, heappush

from pyspark.sql import functions as F

from cohortlens.llm.repair import Lattice, cheapest_edits, repair_conversations

TURNS = "conv_id long, turn long, role string, text string"


def _by_exhaustion(turns):
    """The first complete edit when all edits are tried by cost and then by letters."""
    lattice = Lattice(turns)
    heap = [(0, "", lattice.start)]
    while True:
        cost, letters, node = heappop(heap)
        if node in lattice.ends:
            return cost, letters
        for letter, more, reached in lattice.after(node):
            heappush(heap, (cost + more, letters + letter, reached))


def test_edits_equal_trying_all():
    draw = random.Random(3)
    for _ in range(400):
        faults = draw.choices([None, "blank", "duplicate", "truncated"], [6, 1, 1, 2], k=draw.randrange(6))
        turns = [(draw.choice("ssuuuaaat"), fault) for fault in faults]
        assert cheapest_edits(turns) == _by_exhaustion(turns), turns


def test_long_conversation_is_kept():
    assert cheapest_edits([("u", None), ("a", None)] * 20_000) == (0, "KK" * 20_000)


def test_faults_and_repair(spark):
    # chat turns made up for the test
    rows = [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 2, "user", "Hello?"), (1, 5, "tool", "Hi!"),
        (2, None, None, None), (2, 1, "user", "No end"), (2, 2, "assistant", "Yes. \n"), (2, 3, "assistant", " \t"),
        (3, 1, "assistant", "First."), (3, 2, "user", "Second."),
    ]
    found = repair_conversations(spark.createDataFrame(rows, TURNS).withColumn("cost", F.lit(9)), spark.createDataFrame([(n,) for n in (1, 2, 3, 4, 4)], "conv_id long"))
    by_id = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    assert by_id == {
        1: (2, 0, 1, 0, 2, 3, "KKDR", [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")]),
        2: (0, 2, 0, 1, 2, 8, "DDDD", []),
        3: (0, 0, 0, 0, 0, 2, "RR", [("user", "First."), ("assistant", "Second.")]),
        4: (0, 0, 0, 0, 0, 0, "", []),
    }


def test_empty_table(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).collect() == []
