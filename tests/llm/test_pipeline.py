from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import corpus_pipeline

EXTRA = {"uses": 7, "row": "r", "a.b": "dot", "score": 0.25}  # names that the stages use themselves


def _prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvw", k=draw.randint(3, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """A made-up corpus with toxic words, shared lines, copies, a benchmark passage, null ids and repeated rows."""
    draw, path = random.Random(4), tmp_path_factory.mktemp("corpus")
    passage, copied = _prose(draw, 25), _prose(draw, 120)
    texts = {n: _prose(draw, 60) for n in range(200)}
    texts |= {n: f"{texts[n]} grubbel snark grubbel" for n in range(0, 200, 5)}
    texts |= {n: f"{texts[n]}\nall rights reserved" for n in range(1, 200, 9)}
    texts |= {300: copied, 301: copied, 302: None, 303: "", 304: f"{_prose(draw, 20)} {passage} {_prose(draw, 20)}"}
    rows = [(n, text, "en", "ab"[n % 2], len(text or "")) for n, text in texts.items()]
    rows += [(None, _prose(draw, 50), "en", None, 1), rows[1], (300, texts[3] + " but new " + _prose(draw, 90), "en", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").withColumns({name: F.lit(value) for name, value in EXTRA.items()})
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(160)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def _stages(spark: SparkSession, folder: str, docs: DataFrame, scratch: str) -> dict[str, DataFrame]:
    found = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{number}")
        docs = found[name] = spark.read.parquet(f"{scratch}/{number}")
    return found


def test_each_stage_does_its_work_and_keeps_the_rest(corpus, spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = _stages(spark, folder, docs, str(tmp_path))
    assert all(df.columns == docs.columns for name, df in found.items() if name != "mixing")
    assert found["mixing"].columns == [*docs.columns, "uses_"]
    rows = {name: [(r["doc_id"], r["text"]) for r in df.collect()] for name, df in found.items()}
    ids = {name: sorted((i for i, _ in kept), key=str) for name, kept in rows.items()}
    given = [r["doc_id"] for r in docs.collect()]
    assert ids["toxicity"] == sorted((i for i in given if i is None or i >= 200 or i % 5), key=str)
    assert ids["line dedup"] == ids["toxicity"] and not any("rights" in (text or "") for _, text in rows["line dedup"])
    # one of two equal rows and one of two copies go, not the other text under the same id
    left = ids["SimHash near-dedup"]
    assert len(left) == len(ids["line dedup"]) - 2 and left.count(1) == 1
    assert sum(i in (300, 301) for i in left) == 2 and any("but new" in (text or "") for _, text in rows["SimHash near-dedup"])
    assert ids["benchmark decontamination"] == [i for i in left if i != 304]
    assert set(ids["mixing"]) <= set(left)


def test_empty_table(corpus, spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    assert all(df.isEmpty() for df in _stages(spark, folder, docs, str(tmp_path)).values())
