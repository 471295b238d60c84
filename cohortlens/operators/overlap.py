"""Cross-table value overlap and key resolution.

Overlap between many labelled value sets is computed without pairwise
joins: every label is a bit, and a value's labels are combined by ``bit_or``,
which runs on the map side, so a hot value (one patient on a third of all
rows) costs no more than any other.  Values are then counted per distinct
combination of labels, and only these few combinations are read as pairs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.names import (
    ENTITY_NEGATIVE_TOKENS, ENTITY_POSITIVE_TOKENS, ENTITY_TEMPORAL_TOKENS,
    EVENT_HASH_TOKENS, EVENT_ID_TOKENS, EVENT_KIND_TOKENS, INPATIENT_EXACT_NAMES,
)
from cohortlens.functions.text import value_text

LABEL_PAIRS = "left_label int, right_label int, left_table string, left_column string, right_table string, right_column string"
BITS = 63  # labels in one number


def labelled_values(tables: dict[str, DataFrame], columns: dict[str, list[str]]) -> DataFrame:
    """(table, column, label, value) for every listed column, values as text, missing dropped; label numbers the columns.

    Each task reads one column, so it never combines the values of several.
    """
    parts = []
    numbers = {label: i for i, label in enumerate(_labels(columns))}
    for table, cols in columns.items():
        if not cols:
            continue
        df = tables[table]
        types = {f.name: f.dataType for f in df.schema.fields}
        parts += [
            df.select(F.lit(table).alias("table"), F.lit(c).alias("column"), F.lit(numbers[table, c]).alias("label"), value_text(F.col(f"`{c}`"), types[c]).alias("value"))
            for c in cols
        ]
    values = reduce(DataFrame.union, parts)
    return values.where(F.col("value").isNotNull())


def _labels(columns: dict[str, list[str]]) -> list[tuple[str, str]]:
    return [(t, c) for t, cols in columns.items() for c in cols]


def overlap_counts(spark: SparkSession, values: DataFrame, columns: dict[str, list[str]]) -> DataFrame:
    """Sizes and overlap of the value sets of all pairs of listed columns in different tables.

    Pairs whose sets share no value are kept with ``overlap_n = 0``; pairs
    with an empty side are dropped.
    """
    labels = _labels(columns)
    words = [f"mask{i}" for i in range(-(-len(labels) // BITS))]
    label = F.col("label")
    bit = F.expr(f"shiftleft(1L, label % {BITS})")
    held = values.groupBy("value").agg(*(F.bit_or(F.when(F.floor(label / BITS) == i, bit).otherwise(0)).alias(w) for i, w in enumerate(words)))
    combinations = held.groupBy(*words).agg(F.count(F.lit(1)).alias("n"))
    mask = F.array(*words)
    holds = F.filter(F.sequence(F.lit(0), F.lit(len(labels) - 1)), lambda i: F.getbit(mask[F.floor(i / BITS).cast("int")], i % BITS) == 1)
    sets = combinations.select("n", holds.alias("left"), holds.alias("right"))
    # a label's pair with itself is its size
    # No combination is empty. The outer form keeps Spark from testing that on every value, before they are combined.
    counts = sets.select("n", "right", F.explode_outer("left").alias("left_label")).select("n", "left_label", F.explode_outer("right").alias("right_label"))
    counts = counts.where("left_label <= right_label").groupBy("left_label", "right_label").agg(F.sum("n").alias("overlap_n"))
    sizes = counts.where("left_label = right_label")
    numbers = {label: i for i, label in enumerate(labels)}
    pairs = [(numbers[lt, lc], numbers[rt, rc], lt, lc, rt, rc) for lt, lc, rt, rc in candidate_pairs(columns)]
    wanted = spark.createDataFrame(pairs, LABEL_PAIRS)
    left = sizes.select("left_label", F.col("overlap_n").alias("left_n"))
    right = sizes.select("right_label", F.col("overlap_n").alias("right_n"))
    shared = counts.select(F.least("left_label", "right_label").alias("low"), F.greatest("left_label", "right_label").alias("high"), "overlap_n")
    out = wanted.join(left, "left_label").join(right, "right_label").withColumns({
        "low": F.least("left_label", "right_label"), "high": F.greatest("left_label", "right_label")}).join(shared, ["low", "high"], "left")
    return out.select("left_table", "left_column", "right_table", "right_column", "left_n", "right_n", F.coalesce("overlap_n", F.lit(0)).cast("bigint").alias("overlap_n"))


def candidate_pairs(columns: dict[str, list[str]]) -> list[tuple[str, str, str, str]]:
    """Every pair of listed columns in different tables, left table first alphabetically."""
    items = [(t, c) for t, cols in columns.items() for c in cols]
    return [
        (lt, lc, rt, rc)
        for lt, lc in items
        for rt, rc in items
        if lt < rt
    ]


def identifier_overlap(spark: SparkSession, tables: dict[str, DataFrame], candidates: dict[str, list[str]]) -> DataFrame:
    """Overlap between identifier candidates of different tables, zero overlaps included."""
    values = labelled_values(tables, candidates)
    out = overlap_counts(spark, values, candidates)
    smaller = F.least("left_n", "right_n")
    return out.withColumn("share", F.when(smaller > 0, F.col("overlap_n") / smaller).cast("double"))


def entity_overlap(spark: SparkSession, tables: dict[str, DataFrame], patient_keys: dict[str, str]) -> DataFrame:
    """Shared patients between every pair of tables through their resolved patient keys."""
    cols = {t: [k] for t, k in sorted(patient_keys.items()) if k}
    values = labelled_values(tables, cols)
    out = overlap_counts(spark, values, cols)
    lu, ru, ov = F.col("left_n"), F.col("right_n"), F.col("overlap_n")
    return out.select(
        "left_table",
        F.col("left_column").alias("left_patient_key"),
        lu.alias("left_unique_patients"),
        "right_table",
        F.col("right_column").alias("right_patient_key"),
        ru.alias("right_unique_patients"),
        ov,
        (F.lit(100.0) * ov / lu).alias("left_coverage_pct"),
        (F.lit(100.0) * ov / ru).alias("right_coverage_pct"),
        (ov / (lu + ru - ov)).cast("double").alias("jaccard"),
    )


def _has_any(col: Column, tokens) -> Column:
    low = F.lower(col)
    return reduce(lambda a, b: a | b, [low.contains(t) for t in tokens])


def resolve_entity_keys(table_names: DataFrame, candidates: DataFrame, overlap: DataFrame) -> DataFrame:
    """Patient key of every table from identifier evidence and cross-table overlap.

    total = semantic + score + 0.75 (if unique_ratio < 0.95) + 6 * max share
    + 1.5 * supporting tables + 1.5 * same-name support; the highest total
    wins, ties to the better candidate rank; null when a table has no
    candidate with values.
    """
    fwd = overlap.select(
        F.col("left_table").alias("table"), F.col("left_column").alias("column"),
        F.col("right_table").alias("other_table"), F.col("right_column").alias("other_column"),
        "overlap_n", "share",
    )
    rev = overlap.select(
        F.col("right_table").alias("table"), F.col("right_column").alias("column"),
        F.col("left_table").alias("other_table"), F.col("left_column").alias("other_column"),
        "overlap_n", "share",
    )
    support = fwd.unionByName(rev).where(F.col("overlap_n") > 0).groupBy("table", "column").agg(
        F.max("share").alias("max_share"),
        F.count_distinct("other_table").alias("supporting_tables"),
        F.count_if(F.lower("column") == F.lower("other_column")).alias("same_name_support"),
    )
    name = F.col("column")
    semantic = (
        F.when(_has_any(name, ENTITY_POSITIVE_TOKENS), F.lit(3.0)).otherwise(F.lit(0.0))
        - F.when(_has_any(name, ENTITY_NEGATIVE_TOKENS), F.lit(2.0)).otherwise(F.lit(0.0))
        - F.when(_has_any(name, ENTITY_TEMPORAL_TOKENS), F.lit(5.0)).otherwise(F.lit(0.0))
    )
    scored = candidates.where(F.col("unique_n") > 0).join(support, ["table", "column"], "left").select(
        "table", "rank", "column",
        (
            semantic + F.col("score")
            + F.when(F.col("unique_ratio") < 0.95, F.lit(0.75)).otherwise(F.lit(0.0))
            + F.lit(6.0) * F.coalesce("max_share", F.lit(0.0))
            + F.lit(1.5) * F.coalesce("supporting_tables", F.lit(0))
            + F.lit(1.5) * F.coalesce("same_name_support", F.lit(0))
        ).alias("total_score"),
    )
    best = scored.withColumn(
        "__r", F.row_number().over(Window.partitionBy("table").orderBy(F.desc("total_score"), F.asc("rank")))
    ).where("__r = 1")
    return table_names.join(best, "table", "left").select(
        "table", F.col("column").alias("patient_key"), F.col("total_score").cast("double").alias("total_score")
    )


def resolve_event_keys(columns: DataFrame, families: DataFrame, candidates: DataFrame, patient_keys: DataFrame) -> DataFrame:
    """Event key of every table.

    Inpatient tables take the column named ``episodeid`` (else ``spellid``).
    Other tables rank the identifier candidates other than the patient key
    and without date/time in the name by 3 * unique_ratio + score + name
    bonus; ties go to the better candidate rank.
    """
    low = F.lower(F.col("column"))
    exact = columns.where(low.isin(*INPATIENT_EXACT_NAMES)).select(
        "table", "column",
        F.when(low == INPATIENT_EXACT_NAMES[1], F.lit(0)).otherwise(F.lit(1)).alias("pref"),
    )
    inpatient = exact.join(families.where(F.col("family") == "inpatient"), "table", "left_semi").withColumn(
        "__r", F.row_number().over(Window.partitionBy("table").orderBy("pref"))
    ).where("__r = 1").select("table", F.col("column").alias("inpatient_key"))
    bonus = (
        F.when(_has_any(F.col("column"), EVENT_ID_TOKENS), F.lit(2.0)).otherwise(F.lit(0.0))
        + F.when(_has_any(F.col("column"), EVENT_KIND_TOKENS), F.lit(1.5)).otherwise(F.lit(0.0))
        + F.when(_has_any(F.col("column"), EVENT_HASH_TOKENS), F.lit(0.5)).otherwise(F.lit(0.0))
    )
    pk = patient_keys.select("table", F.col("patient_key"))
    pool = candidates.join(pk, "table", "left").where(
        (F.col("patient_key").isNull() | (F.col("column") != F.col("patient_key")))
        & ~_has_any(F.col("column"), ("date", "time"))
    )
    ranked = pool.select(
        "table", "rank", "column",
        (F.lit(3.0) * F.col("unique_ratio") + F.col("score") + bonus).alias("event_rank"),
    ).withColumn(
        "__r", F.row_number().over(Window.partitionBy("table").orderBy(F.desc("event_rank"), F.asc("rank")))
    ).where("__r = 1").select("table", F.col("column").alias("ranked_key"))
    base = families.select("table", "family")
    out = base.join(inpatient, "table", "left").join(ranked, "table", "left")
    key = F.when(F.col("family") == "inpatient", F.col("inpatient_key")).otherwise(F.col("ranked_key"))
    return out.select("table", key.alias("event_key"))
