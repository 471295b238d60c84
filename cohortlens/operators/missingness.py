"""Missingness structure of an analysis view.

One group-by on the row's null flags (the *pattern table*, combined
map-side) serves all three profiles: missing columns per row, pairwise
co-missingness and the most common patterns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import NONE_LABEL


def _c(name: str):
    return F.col(f"`{name}`")


def pattern_table(df: DataFrame) -> DataFrame:
    """(m0, m1, ..., n): null flags of every column and the rows showing them."""
    flags = [_c(c).isNull().alias(f"m{i}") for i, c in enumerate(df.columns)]
    return df.select(*flags).groupBy(*[f"m{i}" for i in range(len(df.columns))]).agg(F.count(F.lit(1)).alias("n"))


def _total(column: str, rows: int | None):
    """The view's row count: given when known, else summed over the (small) grouped result."""
    return F.lit(rows) if rows is not None else F.sum(column).over(Window.partitionBy())


def row_missingness(table: str, patterns: DataFrame, width: int, rows: int | None = None) -> DataFrame:
    """Rows per number of missing columns, and their share of the view (``rows`` rows when given)."""
    k = reduce(lambda a, b: a + b, [F.col(f"m{i}").cast("int") for i in range(width)]) if width else F.lit(0)
    per = patterns.groupBy(k.alias("missing_columns_per_row")).agg(F.sum("n").alias("row_n"))
    total = _total("row_n", rows)
    return per.select(
        F.lit(table).alias("table"), F.col("missing_columns_per_row").cast("int"), F.col("row_n").cast("bigint"),
        (F.lit(100.0) * F.col("row_n") / total).alias("pct_rows"),
    )


def missingness_patterns(
    table: str, patterns: DataFrame, columns: list[str], top: int = 50, rows: int | None = None
) -> DataFrame:
    """The ``top`` most frequent sets of missing columns ('|'-joined, '<NONE>' when none).

    The top-n filter on ``row_number`` becomes a per-task limit before the
    final single-partition ranking; with ``rows`` given no window needs all
    patterns in one task.
    """
    label = F.concat_ws("|", *[F.when(F.col(f"m{i}"), F.lit(c)) for i, c in enumerate(columns)])
    per = patterns.groupBy(F.when(label == "", F.lit(NONE_LABEL)).otherwise(label).alias("pattern")).agg(
        F.sum("n").alias("count")
    )
    total = _total("count", rows)
    ranked = per.select("pattern", "count", (F.lit(100.0) * F.col("count") / total).alias("pct"),
                        F.row_number().over(Window.orderBy(F.desc("count"), F.asc("pattern"))).alias("__r"))
    return ranked.where(F.col("__r") <= top).select(
        F.lit(table).alias("table"), "pattern", F.col("count").cast("bigint"), "pct"
    )


def missing_counts(patterns: DataFrame, width: int) -> DataFrame:
    """One row: total rows and missing rows per column position."""
    return patterns.agg(
        F.sum("n").alias("rows"), *[F.sum(F.when(F.col(f"m{i}"), F.col("n")).otherwise(0)).alias(f"x{i}") for i in range(width)]
    )


def pick_missingness_columns(columns: list[str], missing: list[int], rows: int, limit: int = 20) -> list[int]:
    """Positions of columns missing on some but not all rows, the ``limit`` most missing (ties: earlier)."""
    eligible = [i for i, m in enumerate(missing) if 0 < m < rows]
    eligible.sort(key=lambda i: (-missing[i], i))
    return sorted(eligible[:limit])


def missingness_pairs(table: str, patterns: DataFrame, columns: list[str], positions: list[int]) -> DataFrame | None:
    """2x2 co-missingness counts and phi for every pair of the chosen columns."""
    pairs = [(a, b) for ai, a in enumerate(positions) for b in positions[ai + 1:]]
    if not pairs:
        return None
    # One narrow record per pattern and pair; the pattern table is small, so this stays cheap.
    long = patterns.select("n", F.inline(F.array(*[
        F.struct(F.lit(columns[a]).alias("left_column"), F.lit(columns[b]).alias("right_column"),
                 F.col(f"m{a}").alias("ma"), F.col(f"m{b}").alias("mb"))
        for a, b in pairs
    ]))).groupBy("left_column", "right_column").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("ma") & F.col("mb"), F.col("n")).otherwise(0)).alias("n11"),
        F.sum(F.when(F.col("ma") & ~F.col("mb"), F.col("n")).otherwise(0)).alias("n10"),
        F.sum(F.when(~F.col("ma") & F.col("mb"), F.col("n")).otherwise(0)).alias("n01"),
    )
    n11, n10, n01 = F.col("n11"), F.col("n10"), F.col("n01")
    n00 = F.col("rows") - n11 - n10 - n01
    left, right = n11 + n10, n11 + n01
    denom = F.sqrt(left.cast("double") * (F.col("rows") - left) * right * (F.col("rows") - right))
    return long.select(
        F.lit(table).alias("table"), "left_column", "right_column", F.col("rows").cast("bigint"),
        left.cast("bigint").alias("left_missing_n"), right.cast("bigint").alias("right_missing_n"),
        n11.cast("bigint").alias("both_missing_n"), n10.cast("bigint").alias("left_only_missing_n"),
        n01.cast("bigint").alias("right_only_missing_n"), n00.cast("bigint").alias("both_present_n"),
        F.when(denom > 0, (n11.cast("double") * n00 - n10.cast("double") * n01) / denom).alias("missingness_phi"),
    )
