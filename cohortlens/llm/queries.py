"""Jobs over a folder of tables (`<folder>/<table>.parquet`): each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.credentials import credential_report
from cohortlens.llm.leaks import find_leaks
from cohortlens.llm.licenses import find_licenses
from cohortlens.llm.lines import without_shared_lines
from cohortlens.llm.main_text import fit_main_text, main_text
from cohortlens.llm.mixing import mix
from cohortlens.llm.repeats import without_repeats
from cohortlens.llm.simhash import near_duplicates
from cohortlens.llm.tokens import read_vocabulary, token_count
from cohortlens.llm.toxicity import fit_toxicity, toxicity
from cohortlens.llm.vectors import near_vectors

MIX_WEIGHTS = (5.0, 2.0, 1.0)
CONTEXT_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def mix_by_source(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix of documents whose sources, in order of code point with null last, weigh 5, 2, 1 and so on again."""
    sources = sorted((r["source"] for r in docs.select("source").distinct().collect()), key=lambda s: (s is None, s or ""))
    return mix(docs, F.array("source"), dict(zip(sources, cycle(MIX_WEIGHTS))))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document, beside its source's size and target."""
    mixed, sources = mix_by_source(_table(spark, folder, "documents"))
    return mixed.join(F.broadcast(sources), F.col("row.source").eqNullSafe(F.col("source"))).select("row.doc_id", "size", "source_size", "target", "taken")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id of its group of near-duplicates."""
    found = near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, one row per document and item, with the edits between them."""
    found = find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("row.doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's line counts and a digest of its text without lines that ten or more documents hold."""
    rows = without_shared_lines(_table(spark, folder, "documents"))
    return rows.select("row.doc_id", "n_lines", "n_dropped", _sha256("kept").alias("kept_sha256"))


def _sha256(text: str) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels; the rest is held out to measure it."""
    docs, held_out = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    index = fit_toxicity(docs, _table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), index).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.nearest")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials in every document, with the number of live-looking and of widely copied ones."""
    return credential_report(_table(spark, folder, "documents"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's number of links at a cosine of 0.9 and its group; the smallest id of each group is kept."""
    return near_vectors(_table(spark, folder, "embeddings")).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses whose notices documents carry, one row per document and license."""
    return find_licenses(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    text = main_text(F.col("html"), fit_main_text(pages))
    return pages.select("page_id", "url", text.alias("text")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's byte counts and a digest of what stays when strings of 50 bytes from earlier documents go."""
    return without_repeats(_table(spark, folder, "documents")).drop("kept")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), token_count(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
