"""Cleaning of a document corpus in five stages, each over all that the one before kept.

Every stage takes (spark, docs, folder) and returns a DataFrame; `run` writes each result to the shared folder that
spark.checkpoint.dir names and reads it again, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.shared import shared_folder
from cohortlens.llm.leaks import find_leaks
from cohortlens.llm.lines import without_shared_lines
from cohortlens.llm.queries import mix_by_source
from cohortlens.llm.simhash import near_duplicates
from cohortlens.llm.toxicity import fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.5 for toxicity."""
    index = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.select(F.struct("*").alias("row"), toxicity(F.col("text"), index)["score"].alias("score")).where("score < 0.5").select("row.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their texts without lines that ten or more documents hold."""
    rows = without_shared_lines(docs)
    changed = rows.select("n_dropped", F.col("row").withField("text", F.col("kept")).alias("row"))
    sized = F.when(F.col("n_dropped") > 0, F.length("row.text")).otherwise(F.col("row.n_chars")).cast("long")
    return changed.select(F.col("row").withField("n_chars", sized).alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first row of each group of near-duplicates, whatever the ids; texts without words all stay.

    Rows are numbered as they are read, so docs must come from files or another source that gives them in the same order again."""
    rows = docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number"))
    worded = F.coalesce("row.text", F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    found = near_duplicates(rows.where(worded).select(F.col("number").alias("doc_id"), "row.text"))
    dropped = found.where("doc_id <> component_id").select(F.col("doc_id").alias("number"))
    return rows.join(dropped, "number", "left_anti").select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.where(F.size("leaks") == 0).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the mix takes, with the number of times it uses each in a new column, `uses` if that name is free."""
    mixed, _ = mix_by_source(docs)
    name, taken = "uses", {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return mixed.where("taken > 0").select("row.*", (F.col("taken") / F.col("size")).cast("int").alias(name))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder. Intermediate tables stay in a new folder under spark.checkpoint.dir."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    scratch = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(path := f"{scratch}/{number}")
        docs = spark.read.parquet(path)
    return docs
