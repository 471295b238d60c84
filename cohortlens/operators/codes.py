"""How often two codes fill the numbered slots of one record together."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.operators.marginals import slot_columns
from cohortlens.operators.views import drop_duplicate_rows


def _pairs(codes: Column) -> Column:
    """All pairs of a sorted array of different codes, each code with itself included."""
    behind = F.transform(codes, lambda left, i: F.transform(F.slice(codes, i + 1, F.size(codes)), lambda right: F.struct(left.alias("left_code"), right.alias("right_code"))))
    return F.flatten(behind)


def slot_cooccurrence(table: str, df: DataFrame) -> DataFrame | None:
    """Pairs of different codes that share a record, per group of numbered text columns; None for a table without slots.

    Exact copies of a row are one record. A code counts once per record, whatever its slots. A record gives at most as many pairs as
    its slots do, and they are counted before they are shuffled, so a code that most records hold is a few rows per task. A code's own
    count is the pair with itself; it reaches the code's other pairs over windows, which hold one row for each partner.
    """
    slots = sorted(slot_columns(df.columns), key=lambda slot: slot[1])
    groups = {name: [F.col(f"`{column}`").cast("string") for column, _, _ in members] for name, members in groupby(slots, key=lambda slot: slot[1])}
    if not groups:
        return None
    sets = F.array(*(F.struct(F.lit(name).alias("group"), F.array_sort(F.array_distinct(F.array_compact(F.array(*columns)))).alias("codes")) for name, columns in groups.items()))
    records = drop_duplicate_rows(df).select(F.inline(sets)).where(F.size("codes") > 0)
    counted = records.select("group", F.inline(_pairs(F.col("codes")))).groupBy("group", "left_code", "right_code").agg(F.count(F.lit(1)).alias("records_n"))

    def own(side: str) -> Column:
        alone = F.when(F.col("left_code") == F.col("right_code"), F.col("records_n"))
        return F.max(alone).over(Window.partitionBy("group", side)).alias(side.replace("code", "records_n"))

    pairs = counted.select("*", own("left_code"), own("right_code")).where("left_code <> right_code")
    both = F.col("records_n")
    return pairs.select(
        F.lit(table).alias("table"), "group", "left_code", "right_code", "records_n", "left_records_n", "right_records_n",
        (both / (F.col("left_records_n") + F.col("right_records_n") - both)).alias("jaccard"),
    )
