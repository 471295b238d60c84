"""Per-column marginal profiles of an analysis view."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.names import SLOT_DESCRIPTION_SUFFIXES
from cohortlens.functions.stats import describe
from cohortlens.functions.text import MISSING_LABEL, OTHER_LABEL, value_text
from cohortlens.functions.types import is_float, is_nested


def _c(name: str):
    return F.col(f"`{name}`")


def view_column_counts(table: str, df: DataFrame, shares: dict[str, int] | None = None) -> DataFrame:
    """(table, column, position, rows, non_missing_n, unique_n) of a view, from one value-frequency pass.

    Missing cells stay in the frequency table as a null value, so each
    column's summed weights give the row count without a second aggregate.
    Of a column in ``shares`` only one in so many distinct values is told
    apart, so ``unique_n`` is a lower bound there and few values are shuffled.
    """
    fields, shares = df.schema.fields, shares or {}
    cells = df.select(F.inline(F.array(*[
        F.struct(
            F.lit(i).alias("position"),
            (F.when(_c(f.name).isNotNull(), F.lit("")) if is_nested(f.dataType) else _text_for_distinct(f, shares.get(f.name, 1))).alias("value"),
        ) for i, f in enumerate(fields)
    ])))
    per_value = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("w"))
    counts = per_value.groupBy("position").agg(
        F.sum("w").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("w"))), F.lit(0)).cast("bigint").alias("non_missing_n"),
        F.count("value").cast("bigint").alias("unique_n"),
    )
    names = F.element_at(F.array(*[F.lit(f.name) for f in fields]), F.col("position") + 1)
    return counts.select(
        F.lit(table).alias("table"), names.alias("column"), F.col("position").cast("int"), "rows",
        "non_missing_n", "unique_n",
    )


def _text_for_distinct(field: T.StructField, share: int = 1):
    """The value as text; with a share, values outside it all become the same text."""
    c = _c(field.name)
    if is_float(field.dataType):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    text = c.cast("string")
    return text if share == 1 else F.when(text.isNull() | (F.pmod(F.xxhash64(text), F.lit(share)) == 0), text).otherwise("")


def numeric_values(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Long (table, column, value) rows of the listed numeric columns, missing dropped."""
    long = df.select(
        F.lit(table).alias("table"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), _c(c).cast("double").alias("value")) for c in columns])),
    )
    return long.where(F.col("value").isNotNull())


def numeric_profile(values: DataFrame) -> DataFrame:
    """Distribution statistics per (table, column) over non-missing values."""
    return describe(values, ["table", "column"], "value")


def numeric_anomalies(values: DataFrame, stats: DataFrame, multiple: float = 10.0) -> DataFrame:
    """Columns whose max (min) lies beyond q3 + k*IQR (q1 - k*IQR), with the rows at that extreme.

    Flagged columns are few (at most one row per column), so they are
    broadcast to the long values to count rows at the extreme.
    """
    base = stats.where((F.col("n") >= 4) & (F.col("unique_n") >= 2) & (F.col("iqr") > 0))
    high = base.where(F.col("max") > F.col("q3") + F.lit(multiple) * F.col("iqr")).select(
        "table", "column", F.lit("numeric_extreme_high").alias("anomaly_type"), F.col("max").alias("value"),
        "q1", "q3", "iqr",
    )
    low = base.where(F.col("min") < F.col("q1") - F.lit(multiple) * F.col("iqr")).select(
        "table", "column", F.lit("numeric_extreme_low").alias("anomaly_type"), F.col("min").alias("value"),
        "q1", "q3", "iqr",
    )
    flagged = high.unionByName(low)
    hits = values.join(F.broadcast(flagged.select("table", "column", "anomaly_type", F.col("value").alias("__x"))),
                       ["table", "column"])
    counts = hits.where(F.col("value") == F.col("__x")).groupBy("table", "column", "anomaly_type").agg(
        F.count(F.lit(1)).alias("count")
    )
    return flagged.join(counts, ["table", "column", "anomaly_type"], "left").select(
        "table", "anomaly_type", "column", F.col("value").cast("double"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.col("q1").alias("reference_q1"), F.col("q3").alias("reference_q3"), F.col("iqr").alias("reference_iqr"),
    )


def categorical_values(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Long (table, column, value) rows with every row kept; missing becomes '<MISSING>'."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        F.lit(table).alias("table"),
        F.inline(F.array(*[
            F.struct(
                F.lit(c).alias("column"),
                F.coalesce(value_text(_c(c), types[c]), F.lit(MISSING_LABEL)).alias("value"),
                _c(c).isNull().alias("missing"),
            ) for c in columns
        ])),
    )


def categorical_profile(values: DataFrame, full_max_unique: int = 100, top_n: int = 30) -> DataFrame:
    """Value distribution per column; long tails folded into '__OTHER__'.

    Columns with at most ``full_max_unique`` distinct non-missing values
    list every value (and '<MISSING>'); others list the ``top_n`` most
    frequent (count desc, value asc) and one '__OTHER__' row.  The top-n
    filter on ``row_number`` lets Spark apply the limit per task before the
    shuffle, so a near-unique column never sorts in one task.
    """
    return categorical_profile_of(categorical_frequencies(values), full_max_unique, top_n)


def categorical_frequencies(values: DataFrame) -> DataFrame:
    """(table, column, value, missing, count) of long categorical values; combined map-side."""
    return values.groupBy("table", "column", "value", "missing").agg(F.count(F.lit(1)).alias("count"))


def categorical_profile_of(freq: DataFrame, full_max_unique: int = 100, top_n: int = 30) -> DataFrame:
    """:func:`categorical_profile` from a frequency table.

    The frequency table is read by three branches (listing, top-n, tail);
    a caller that keeps it (persisted) computes it once.
    """
    stats = freq.groupBy("table", "column").agg(
        F.count_if(~F.col("missing")).alias("column_unique_n"), F.sum("count").alias("__rows")
    ).where(F.col("column_unique_n") > 0)
    full = freq.join(F.broadcast(stats.where(F.col("column_unique_n") <= full_max_unique)), ["table", "column"])
    full = full.select("table", "column", "value", "count", "__rows", "column_unique_n", F.lit("full").alias("profile_mode"))
    big = stats.where(F.col("column_unique_n") > full_max_unique)
    rank = F.row_number().over(Window.partitionBy("table", "column").orderBy(F.desc("count"), F.asc("value")))
    top = freq.join(F.broadcast(big.select("table", "column")), ["table", "column"], "left_semi").withColumn(
        "__r", rank
    ).where(F.col("__r") <= top_n)
    top = top.join(F.broadcast(big), ["table", "column"])
    top_rows = top.select("table", "column", "value", "count", "__rows", "column_unique_n", F.lit("top_n").alias("profile_mode"))
    other = top.groupBy("table", "column", "__rows", "column_unique_n").agg(F.sum("count").alias("__top")).select(
        "table", "column", F.lit(OTHER_LABEL).alias("value"), (F.col("__rows") - F.col("__top")).alias("count"),
        "__rows", "column_unique_n", F.lit("top_n").alias("profile_mode"),
    ).where(F.col("count") > 0)
    out = full.unionByName(top_rows).unionByName(other)
    return out.select(
        "table", "column", "value", F.col("count").cast("bigint"),
        (F.lit(100.0) * F.col("count") / F.col("__rows")).alias("pct"),
        "profile_mode", F.col("column_unique_n").cast("bigint"),
    )


def slot_columns(columns: list[str]) -> list[tuple[str, str, int]]:
    """(column, group, slot) of columns that end in a number; the group is the name before it and its separator."""
    numbered = []
    for name in columns:
        stem = name.rstrip("0123456789")
        if stem and stem != name and not name.lower().endswith(SLOT_DESCRIPTION_SUFFIXES):
            numbered.append((name, stem.rstrip("_-"), int(name[len(stem):])))
    return numbered


def slot_occupancy(table: str, counts: DataFrame, slots: list[tuple[str, str, int]]) -> DataFrame | None:
    """Fill of numbered slots from the view's column counts."""
    if not slots:
        return None
    spark = counts.sparkSession
    meta = spark.createDataFrame(slots, "column string, group string, slot int")
    c = counts.where(F.col("table") == table).join(F.broadcast(meta), "column")
    return c.select(
        "table", "group", F.col("slot").cast("int"), "column", F.col("non_missing_n").alias("populated_n"),
        (F.lit(100.0) * F.col("non_missing_n") / F.col("rows")).alias("populated_pct"), "unique_n",
    )


def within_entity_consistency(table: str, df: DataFrame, entity: str, columns: list[str]) -> DataFrame | None:
    """Per column, entities showing more than one distinct non-missing value.

    Every (entity, column) pair of a row is kept, missing values included,
    so one group-by gives both the entities profiled (every entity appears
    under every column) and those with several values.
    """
    if not columns:
        return None
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = df.where(_c(entity).isNotNull())
    long = rows.select(
        _c(entity).alias("__e"),
        F.inline(F.array(*[F.struct(F.lit(c).alias("column"), value_text(_c(c), types[c]).alias("value")) for c in columns])),
    )
    per = long.groupBy("column", "__e").agg(F.count_distinct("value").alias("__m"))
    out = per.groupBy("column").agg(
        F.count_if(F.col("__m") > 1).alias("patients_with_multiple_values_n"),
        F.count(F.lit(1)).alias("patients_profiled_n"),
    )
    m = F.col("patients_with_multiple_values_n")
    return out.select(
        F.lit(table).alias("table"), "column", m.cast("bigint").alias("patients_with_multiple_values_n"),
        F.col("patients_profiled_n").cast("bigint"),
        F.when(F.col("patients_profiled_n") > 0, F.lit(100.0) * m / F.col("patients_profiled_n")).alias(
            "pct_with_multiple_values"
        ),
    )
