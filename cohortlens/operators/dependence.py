"""Dependence between columns: Pearson and Spearman correlation, Cramér's V, joint tables.

All pairs of a table are processed in one plan: each row emits one narrow
(pair, left, right) record per pair whose two values are present, so the
pair's complete cases are exactly its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.stats import cumulative_weights
from cohortlens.functions.text import value_text


def _c(name: str):
    return F.col(f"`{name}`")


def _pairs(columns: list[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]


def numeric_correlations(table: str, df: DataFrame, columns: list[str], min_n: int = 20) -> DataFrame | None:
    """Pearson r and Spearman rho (average ranks within each pair's complete cases)."""
    pairs = _pairs(columns)
    if not pairs:
        return None
    recs = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("left_column"), F.lit(b).alias("right_column"),
                 _c(a).cast("double").alias("x"), _c(b).cast("double").alias("y"))
        for a, b in pairs
    ]))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    keys = ["left_column", "right_column"]
    cells = recs.groupBy(*keys, "x", "y").agg(F.count(F.lit(1)).alias("w"))
    fx = cells.groupBy(*keys, "x").agg(F.sum("w").alias("wx"))
    fy = cells.groupBy(*keys, "y").agg(F.sum("w").alias("wy"))
    rx = cumulative_weights(fx, keys, "x", "wx").select(*keys, "x", (F.col("cum_end") - (F.col("wx") - 1) / 2.0).alias("rx"))
    ry = cumulative_weights(fy, keys, "y", "wy").select(*keys, "y", (F.col("cum_end") - (F.col("wy") - 1) / 2.0).alias("ry"))
    levels = fx.groupBy(*keys).agg(F.count(F.lit(1)).alias("lx")).join(
        fy.groupBy(*keys).agg(F.count(F.lit(1)).alias("ly")), keys
    )
    pearson = recs.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.corr("x", "y").alias("pearson_r"))
    good = pearson.join(levels, keys).where((F.col("n") >= min_n) & (F.col("lx") >= 2) & (F.col("ly") >= 2))
    ranked = cells.join(rx, [*keys, "x"]).join(ry, [*keys, "y"]).join(good.select(*keys, "n"), keys)
    m = (F.col("n") + 1) / 2.0
    dx, dy = F.col("rx") - m, F.col("ry") - m
    rho = ranked.groupBy(*keys).agg(
        F.sum(F.col("w") * dx * dy).alias("sxy"), F.sum(F.col("w") * dx * dx).alias("sxx"),
        F.sum(F.col("w") * dy * dy).alias("syy"),
    ).select(*keys, (F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("spearman_rho"))
    return good.join(rho, keys).select(
        F.lit(table).alias("table"), *keys, F.col("n").cast("bigint"), "pearson_r", "spearman_rho"
    )


def contingency_cells(table: str, df: DataFrame, columns: list[str]) -> DataFrame | None:
    """(table, left_column, right_column, left_value, right_value, count) over complete cases."""
    pairs = _pairs(columns)
    if not pairs:
        return None
    types = {f.name: f.dataType for f in df.schema.fields}
    recs = df.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("left_column"), F.lit(b).alias("right_column"),
                 value_text(_c(a), types[a]).alias("left_value"), value_text(_c(b), types[b]).alias("right_value"))
        for a, b in pairs
    ]))).where(F.col("left_value").isNotNull() & F.col("right_value").isNotNull())
    cells = recs.groupBy("left_column", "right_column", "left_value", "right_value").agg(F.count(F.lit(1)).alias("count"))
    return cells.withColumn("table", F.lit(table))


def _with_margins(cells: DataFrame) -> DataFrame:
    pair = ["table", "left_column", "right_column"]
    return cells.select(
        "*",
        F.sum("count").over(Window.partitionBy(*pair)).alias("__n"),
        F.sum("count").over(Window.partitionBy(*pair, "left_value")).alias("__row"),
        F.sum("count").over(Window.partitionBy(*pair, "right_value")).alias("__col"),
    )


def categorical_associations(cells: DataFrame, min_n: int = 20) -> DataFrame:
    """Chi-square (empty cells included) and Cramér's V per pair.

    Present cells contribute (O-E)^2/E; absent cells contribute their E,
    which sums to n minus the E of present cells.
    """
    pair = ["table", "left_column", "right_column"]
    m = _with_margins(cells)
    e = F.col("__row") * F.col("__col") / F.col("__n")
    per = m.groupBy(*pair).agg(
        F.first("__n").alias("n"),
        F.count_distinct("left_value").alias("left_levels"),
        F.count_distinct("right_value").alias("right_levels"),
        F.sum((F.col("count") - e) * (F.col("count") - e) / e).alias("__present"),
        F.sum(e).alias("__e"),
    )
    chi = F.col("__present") + (F.col("n") - F.col("__e"))
    good = per.where((F.col("n") >= min_n) & (F.col("left_levels") >= 2) & (F.col("right_levels") >= 2))
    k = F.least("left_levels", "right_levels") - 1
    return good.select(
        *pair, F.col("n").cast("bigint"), F.col("left_levels").cast("bigint"), F.col("right_levels").cast("bigint"),
        chi.cast("double").alias("chi_square"),
        F.sqrt(chi / (F.col("n") * k)).alias("cramers_v"),
    )


def categorical_joint(cells: DataFrame, associations: DataFrame, max_pairs: int = 8, min_v: float = 0.05) -> DataFrame:
    """Joint and conditional percentages for the most strongly associated pairs."""
    pair = ["table", "left_column", "right_column"]
    strong = associations.where(F.col("cramers_v") >= min_v).withColumn(
        "__r", F.row_number().over(Window.partitionBy("table").orderBy(
            F.desc("cramers_v"), F.asc("left_column"), F.asc("right_column")))
    ).where(F.col("__r") <= max_pairs).select(*pair, "cramers_v")
    m = _with_margins(cells.join(F.broadcast(strong.select(*pair)), pair, "left_semi"))
    return m.join(F.broadcast(strong), pair).select(
        *pair, "left_value", "right_value", F.col("count").cast("bigint"),
        (F.lit(100.0) * F.col("count") / F.col("__n")).alias("joint_pct"),
        (F.lit(100.0) * F.col("count") / F.col("__row")).alias("right_given_left_pct"),
        (F.lit(100.0) * F.col("count") / F.col("__col")).alias("left_given_right_pct"),
        "cramers_v",
    )
