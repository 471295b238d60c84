from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cohortlens.llm.mixing import capped_targets, mix, route


def test_excess_over_three_times_a_source_is_shared_anew():
    assert capped_targets({"a": 10, "b": 100, "c": 100}, {"a": 5, "b": 2, "c": 1}) == pytest.approx({"a": 30, "b": 120, "c": 60})
    assert capped_targets({"a": 0, None: 0}, {"a": 5, None: 2}) == {"a": 0, None: 0}


def test_shared_text_goes_where_it_saves_repetition():
    # 100 words in both sources, 50 in the second alone: the second takes its own first
    assert route([((0, 1), 100), ((1,), 50)], [100, 50]) == [{0: 100}, {1: 50}]
    first, second = route([((0, 1), 100), ((1,), 50)], [100, 70])
    assert first[0] == 100 and first.get(1, 0) + second[1] == 70 and second[1] >= 50
    assert route([((0,), 10)], [100]) == [{0: 30}]


def test_sources_reach_their_targets(corpus):
    random.seed(6)
    rows = [(i, "word " * random.randint(1, 60), random.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    rows += [(5000, None, "b"), (5001, " \t\n", "b"), (5002, "one\x0btwo", "c"), (None, "no id", "a")]
    weights = {"a": 1.0, "b": 5.0, "c": 2.0, None: 1.0}
    mixed, sources = mix(corpus(rows), F.array("source"), weights)
    taken = {r["source"]: r["t"] for r in mixed.groupBy("row.source").agg(F.sum("taken").alias("t")).collect()}
    for row in sources.collect():
        assert taken[row["source"]] == pytest.approx(row["target"], abs=5)
    out = mixed.select("row.doc_id", "size", "taken").collect()
    assert len(out) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in out)
    assert {r["doc_id"]: r["size"] for r in out if (r["doc_id"] or 0) >= 5000} == {5000: 0, 5001: 0, 5002: 2}
    again = mix(corpus(rows[::-1]), F.array("source"), weights)[0].select("row.doc_id", "size", "taken").collect()
    assert sorted(map(str, out)) == sorted(map(str, again))


def test_empty_table(corpus):
    mixed, sources = mix(corpus([]), F.array("source"), {})
    assert mixed.count() == sources.count() == 0
