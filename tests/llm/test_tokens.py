import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortlens.llm.tokens import read_vocabulary, token_count


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str]:
    """Made-up texts: runs of spaces and letters, unknown characters, special strings, one very long text and one long word."""
    draw = random.Random(7)
    letters = "aabcdeghinorstt    \n\t▁.0129é日本Ǻ😀"
    texts = ["".join(draw.choices(letters, k=draw.randrange(50))) for _ in range(2000)]
    texts += [" " * n for n in range(60)] + ["a" * n for n in range(60)] + ["<s> one</s><unk><0x0A>", "\x00", " ", "\n"]
    return [*texts, " ".join(texts) * 40, "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=50_000))]


def test_counts_equal_the_library(spark, model):
    texts = _texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", token_count(F.col("text"), read_vocabulary(model)).alias("n")).orderBy("doc_id").collect()
    expected = [len(x) for x in SentencePieceProcessor(model_file=model).encode(texts, num_threads=1)]
    assert [r["n"] for r in found] == expected


def test_null_empty_and_repeated_rows(spark, model):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "one two"), (2, "one two")], "doc_id long, text string")
    count = token_count(F.col("text"), read_vocabulary(model))
    assert [r[0] for r in docs.select(count.alias("n")).collect()] == [0, 0, 0, 2, 2]
    assert docs.where("false").select(count.alias("n")).collect() == []
