from __future__ import annotations

import random

import numpy as np
import pytest

from cohortlens.llm.toxicity import BlockMaxIndex, ToxicityParams, fit_toxicity, toxicity
from pyspark.sql import functions as F

PLAIN = [f"{a}{b}" for a in ("tor", "lam", "sen", "vik", "pal", "dor") for b in ("an", "el", "is", "o", "um", "ek", "ita")]


def test_nearest_are_those_of_all_cosines():
    random.seed(5)
    params = ToxicityParams(neighbours=7, block=16)
    terms = {str(i): i for i in range(30)}
    idf = np.array([1 + (i % 5) for i in range(30)], float)
    maker = BlockMaxIndex([], [], [], terms, idf, 0.1, params)
    draw = lambda: maker.vector({i: random.randint(1, 4) for i in random.sample(range(30), random.randint(1, 6))})
    examples = [draw() for _ in range(500)]
    index = BlockMaxIndex(examples, [0] * 500, list(range(500)), terms, idf, 0.1, params)
    for _ in range(100):
        query = draw()
        _, cosines = index.nearest(query)
        every = sorted((sum(w * e.get(t, 0) for t, w in query.items()) for e in examples), reverse=True)
        assert cosines == pytest.approx(every[:7])


def test_held_out_documents_are_told_apart(corpus, spark):
    random.seed(2)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        words = random.choices(PLAIN, k=random.randint(20, 80)) + [random.choice(("grubbel", "snark")) + random.choice(("", "ig", "ung")) for _ in range(2 * toxic)]  # made-up insults
        random.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    labels += [(None, 1), (3, None), (10_000, 1)]
    index = fit_toxicity(corpus(rows[:400]), spark.createDataFrame(labels, "doc_id long, toxic int"))
    odd = [(700, None), (701, ""), (None, "Grubbel!"), (702, "snarkung " + "toran " * 50_000)]
    scores = {r["doc_id"]: r["s"]["score"] for r in corpus(rows[400:] + odd).select("doc_id", toxicity(F.col("text"), index).alias("s")).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))
    assert scores[700] == scores[701] < 0.5 and scores[None] >= 0.5 and scores[702] >= 0.5


def test_without_labels_nothing_is_toxic(corpus, spark):
    docs = corpus([(1, "some text"), (2, None)])
    index = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["s"]["score"] for r in docs.select(toxicity(F.col("text"), index).alias("s")).collect()] == [0.0, 0.0]
