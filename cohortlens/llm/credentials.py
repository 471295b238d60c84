"""Credentials in documents, told apart from copied examples by who holds them.

Patterns find candidates in every text. Their hashes are then summed up over the corpus by owner (the document's source) and
document: an example from a manual turns up with many owners or in many documents of one, a live credential with few owners in few
documents. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.shared import checkpointed

#: Pattern and the group that holds the credential, by kind, in the order of the report.
KINDS = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2),
    "access": (r"AKIA[A-Z0-9]{14,}", 0),
    "hex": (r"[0-9a-f]{16,}", 0),
}
LEAST_ASSIGNED = 12
#: Long tokens without a telling word beside them; they count only with upper and lower case, a digit and few holders.
LONE = ("lone", r"[A-Za-z0-9_-]{24,}")


def _spans(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches whose group has at least `least` characters, as (start, order, kind, end, value), in code points."""
    order = [*KINDS, LONE[0]].index(kind)
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    hits = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    empty = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, value: string>>")

    def add(done: Column, hit: Column) -> Column:
        start = done["at"] + hit["gap"]
        end = start + F.coalesce(F.length(hit["hit"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"), hit["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.length(hit["value"]) >= least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    found = F.aggregate(hits, F.struct(F.lit(0).alias("at"), empty.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(pattern), found).otherwise(empty)


def _lone(text: Column, base: Column) -> Column:
    mixed = lambda s: s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]") & s["value"].rlike("[0-9]")
    apart = lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return F.filter(_spans(text, LONE[0], LONE[1], 0, 0), lambda s: mixed(s) & apart(s))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_credentials(docs: DataFrame, few_owners: int = 2, few_documents: int = 5) -> DataFrame:
    """One row per row of docs: doc_id, base and spans (arrays sorted by start), n_live and n_copied.

    A value is live if at most few_owners sources and at most few_documents documents hold it. base has the matches of KINDS; spans
    adds live lone tokens. n_live counts spans with a live value, n_copied the others. Sources that are null count as one owner,
    rows without a doc_id as a document each. Null texts have no spans.
    """
    text = F.coalesce("text", F.lit(""))
    base = F.concat(*[_spans(text, kind, pattern, group, LEAST_ASSIGNED if kind == "assign" else 0) for kind, (pattern, group) in KINDS.items()])
    found = (
        docs.select("doc_id", "source", "text", F.array_sort(base).alias("base"))
        .select("doc_id", "source", "base", _lone(text, F.col("base")).alias("lone"), F.monotonically_increasing_id().alias("row"))
        .transform(checkpointed)
    )
    spans = found.select("row", "source", "doc_id", F.explode(F.concat("base", "lone")).alias("span")).withColumn("hash", F.sha2(F.col("span.value"), 256))
    owners = (
        spans.groupBy("hash", F.coalesce("source", F.lit("")).alias("owner"), "doc_id", F.when(F.col("doc_id").isNull(), F.col("row")).alias("unnamed")).agg(F.lit(1).alias("one"))
        .groupBy("hash", "owner").agg(F.count("*").alias("documents"))
        .groupBy("hash").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents")).transform(checkpointed)
    )
    judged = spans.join(owners, "hash").withColumn("live", (F.col("owners") <= few_owners) & (F.col("documents") <= few_documents)).where("live or span.kind <> 'lone'")
    by_row = judged.groupBy("row").agg(
        F.array_sort(F.collect_list("span")).alias("spans"), F.count_if("live").alias("n_live"), F.count_if(~F.col("live")).alias("n_copied"),
    )
    return found.join(by_row, "row", "left").select(
        "doc_id", "base", F.coalesce("spans", "base").alias("all"), F.coalesce("n_live", F.lit(0)).alias("n_live"), F.coalesce("n_copied", F.lit(0)).alias("n_copied"),
    ).select("doc_id", "base", F.when(F.size("all") > 0, F.col("all")).otherwise(F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, value: string>>")).alias("spans"), "n_live", "n_copied")


def credential_report(docs: DataFrame, few_owners: int = 2, few_documents: int = 5) -> DataFrame:
    """Counts per kind and span lists as text (kind:start:end, comma-joined) for every document, without the credentials."""
    found = find_credentials(docs, few_owners, few_documents)
    counts = [F.size(F.array_remove(F.transform("base", lambda s: s["kind"] == kind), False)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"), "n_live", "n_copied")
