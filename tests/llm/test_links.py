"""Connected components of link tables."""

from __future__ import annotations

import random

from cohortlens.llm.links import components

PATHS = [range(0, 40), range(100, 103), range(200, 260, 2)]


def _links(spark):
    pairs = [pair for path in PATHS for pair in zip(path, path[1:])]
    random.Random(5).shuffle(pairs)
    return spark.createDataFrame([*pairs, *pairs[:9], (7, 7), (None, 3), (500, 500)], "a long, b long")


def test_components_are_the_same_however_many_links_one_task_joins(corpus, spark):
    for few in (0, 10, 1000):
        groups: dict[int, set[int]] = {}
        for row in components(_links(spark), few).collect():
            groups.setdefault(row["root"], set()).add(row["node"])
        assert sorted(map(sorted, groups.values())) == [list(path) for path in PATHS]
    assert components(_links(spark).where("a = b")).count() == 0


def test_few_links_take_few_jobs(corpus, spark):
    context = spark.sparkContext
    context.setJobGroup("few-links", "few links")
    try:
        components(_links(spark)).count()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup("few-links")) <= 12
