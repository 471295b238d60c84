"""Column catalog: one aggregate per table describing every column.

``column_statistics`` runs one value-frequency aggregate per table and reads
off it, per column, the row count, the non-missing count, the exact distinct
count and, for date-like columns, parse counts and the parsed span.  Identifier scores, identifier
candidates, date candidates, date profiles and the schema profile are all
projections of that table, so every column is read once for all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import ProfileSettings
from cohortlens.functions import dates as D
from cohortlens.functions.names import DATE_TOKENS, ID_TOKENS, has_any
from cohortlens.functions.types import is_nested, is_numeric, is_temporal, is_text

CATALOG_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("column", T.StringType()),
    T.StructField("dtype", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("non_missing_n", T.LongType()),
    T.StructField("unique_n", T.LongType()),
    T.StructField("date_tested", T.BooleanType()),
    T.StructField("parsed_n", T.LongType()),
    T.StructField("iso_n", T.LongType()),
    T.StructField("min_instant", T.TimestampNTZType()),
    T.StructField("max_instant", T.TimestampNTZType()),
])


def column_kind(dt: T.DataType) -> str:
    """Coarse kind used for routing: numeric, boolean, temporal, text, nested or other."""
    if is_numeric(dt):
        return "numeric"
    if isinstance(dt, T.BooleanType):
        return "boolean"
    if is_temporal(dt):
        return "temporal"
    if is_text(dt):
        return "text"
    if is_nested(dt):
        return "nested"
    return "other"


def date_tested(name: str, dt: T.DataType) -> bool:
    """Whether a column is tested as a date: temporal types always, text with a date token."""
    return is_temporal(dt) or (is_text(dt) and has_any(name, DATE_TOKENS))


def _distinct_text(c: Column, dt: T.DataType) -> Column:
    """Exact, type-faithful text of a value for distinct counting (-0.0 counts as 0.0)."""
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c.cast("double"))
    return c.cast("string")


def table_column_statistics(table: str, df: DataFrame) -> DataFrame:
    """One row per column of ``df`` with counts, distinct counts and date parse counts.

    One value-frequency aggregate: every cell becomes a narrow
    ``(position, value)`` row (missing cells included, as a null value),
    combined map-side into ``(position, value, weight)``.  Each task reads
    one column, so it never holds the distinct values of several.  A second
    aggregate per position then reads everything off the frequency table:
    rows (all weights), non-missing and distinct counts (non-null values)
    and, for date-like columns, parsed and ISO-looking counts and the
    parsed span.  Dates are parsed once per distinct value, not per row.
    """
    fields = df.schema.fields
    cells = reduce(DataFrame.union, [
        df.select(
            F.lit(i).alias("position"),
            (F.when(F.col(f"`{f.name}`").isNotNull(), F.lit(""))
             if is_nested(f.dataType) else _distinct_text(F.col(f"`{f.name}`"), f.dataType)).alias("value"),
        )
        for i, f in enumerate(fields)
    ])
    per_value = cells.groupBy("position", "value").agg(F.count(F.lit(1)).alias("w"))

    text_dates = [i for i, f in enumerate(fields) if date_tested(f.name, f.dataType) and not is_temporal(f.dataType)]
    native_dates = [i for i, f in enumerate(fields) if is_temporal(f.dataType)]
    pos, value, w = F.col("position"), F.col("value"), F.col("w")
    none = F.lit(None).cast(T.TimestampNTZType())
    parsed = none
    iso = F.lit(False)
    if text_dates or native_dates:
        # Temporal values were written as text above; the cast back gives the same instant.
        parsed = F.when(pos.isin(text_dates), D.parse_text_date(value)).when(
            pos.isin(native_dates), value.try_cast(T.TimestampNTZType())
        ).otherwise(none)
        iso = F.when(pos.isin(text_dates), D.iso_prefix(value)).when(
            pos.isin(native_dates), value.isNotNull()
        ).otherwise(F.lit(False))
    flagged = per_value.select(pos, value, w, parsed.alias("t"), iso.alias("iso"))
    counted = flagged.groupBy("position").agg(
        F.sum(w).cast("bigint").alias("rows"),
        F.sum(F.when(value.isNotNull(), w)).cast("bigint").alias("non_missing_n"),
        F.count(value).cast("bigint").alias("unique_n"),
        F.sum(F.when(F.col("t").isNotNull(), w)).cast("bigint").alias("parsed_n"),
        F.sum(F.when(F.col("iso"), w)).cast("bigint").alias("iso_n"),
        F.min("t").alias("min_instant"),
        F.max("t").alias("max_instant"),
    )

    # an extract without rows still has its columns
    every = df.sparkSession.createDataFrame([(i,) for i in range(len(fields))], "position int")
    per_column = every.join(counted, "position", "left").fillna(0, ["rows", "unique_n"])

    def by_position(values):
        return F.element_at(F.array(*[F.lit(v) for v in values]), pos + 1)

    tested = [date_tested(f.name, f.dataType) for f in fields]
    nested = [is_nested(f.dataType) for f in fields]
    is_tested = by_position(tested)
    return per_column.select(
        F.lit(table).alias("table"),
        pos.cast("int").alias("position"),
        by_position([f.name for f in fields]).alias("column"),
        by_position([f.dataType.simpleString() for f in fields]).alias("dtype"),
        by_position([column_kind(f.dataType) for f in fields]).alias("kind"),
        F.col("rows"),
        F.coalesce("non_missing_n", F.lit(0)).cast("bigint").alias("non_missing_n"),
        F.when(by_position(nested), F.lit(None)).otherwise(F.col("unique_n")).cast("bigint").alias("unique_n"),
        is_tested.alias("date_tested"),
        F.when(is_tested, F.coalesce("parsed_n", F.lit(0))).cast("bigint").alias("parsed_n"),
        F.when(is_tested, F.coalesce("iso_n", F.lit(0))).cast("bigint").alias("iso_n"),
        F.when(is_tested, F.col("min_instant")).cast("timestamp_ntz").alias("min_instant"),
        F.when(is_tested, F.col("max_instant")).cast("timestamp_ntz").alias("max_instant"),
    )


def column_statistics(tables: dict[str, DataFrame]) -> DataFrame:
    """Catalog rows of every table (see :data:`CATALOG_SCHEMA`)."""
    parts = [table_column_statistics(name, df) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _name_has_any(col: Column, tokens) -> Column:
    low = F.lower(col)
    return reduce(lambda a, b: a | b, [low.contains(t) for t in tokens])


def identifier_scores(catalog: DataFrame) -> DataFrame:
    """How much every column looks like an identifier (name, uniqueness, completeness)."""
    nn = F.col("non_missing_n")
    ratio = F.when(nn > 0, F.col("unique_n") / nn)
    filled = F.when(F.col("rows") > 0, nn / F.col("rows"))
    score = F.when(nn == 0, F.lit(0.0)).otherwise(
        F.when(_name_has_any(F.col("column"), ID_TOKENS), F.lit(2.0)).otherwise(F.lit(0.0))
        + F.when(ratio >= 0.95, F.lit(2.0)).when(ratio >= 0.50, F.lit(1.25)).when(ratio >= 0.05, F.lit(0.75)).otherwise(F.lit(0.0))
        + F.when(filled >= 0.99, F.lit(0.5)).when(filled >= 0.90, F.lit(0.25)).otherwise(F.lit(0.0))
    )
    return catalog.select(
        "table",
        F.col("position").cast("int").alias("position"),
        "column",
        F.col("non_missing_n"),
        (F.col("rows") - nn).alias("missing_n"),
        F.coalesce(F.col("unique_n"), F.lit(0)).cast("bigint").alias("unique_n"),
        ratio.cast("double").alias("unique_ratio"),
        score.cast("double").alias("score"),
    )


def identifier_candidates(scores: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Strongest identifier-like columns of each table, ranked 1..max."""
    w = Window.partitionBy("table").orderBy(
        F.desc("score"), F.desc_nulls_last("unique_ratio"), F.asc("position")
    )
    ranked = scores.where(F.col("score") >= settings.identifier_min_score).withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.where(F.col("rank") <= settings.max_identifier_candidates).select(
        "table", F.col("rank").cast("int").alias("rank"), "column", "score", "unique_ratio",
        "non_missing_n", "unique_n", "missing_n",
    )


def date_candidates(catalog: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Whether each column holds dates, with the share of non-null values that parse."""
    temporal = F.col("kind") == "temporal"
    rate = F.when(temporal, F.lit(1.0)).when(
        F.col("date_tested") & (F.col("non_missing_n") > 0), F.col("parsed_n") / F.col("non_missing_n")
    ).otherwise(F.lit(0.0))
    is_date = temporal | (
        (F.col("kind") == "text") & F.col("date_tested") & (F.col("non_missing_n") > 0)
        & (rate >= F.lit(settings.datetime_parse_threshold))
    )
    return catalog.select("table", "column", is_date.alias("is_date"), rate.cast("double").alias("parse_rate"))


def date_profile(catalog: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Parse quality and span of each accepted date column."""
    accepted = date_candidates(catalog, settings).where("is_date").select("table", "column")
    c = catalog.join(accepted, ["table", "column"], "left_semi")
    temporal = F.col("kind") == "temporal"
    pop = F.col("non_missing_n")
    mode = (
        F.when(pop == 0, F.lit(D.PARSE_MODE_EMPTY))
        .when(temporal, F.lit(D.PARSE_MODE_NATIVE))
        .when(F.col("iso_n") >= F.lit(D.ISO_MODE_SHARE) * pop, F.lit(D.PARSE_MODE_ISO))
        .otherwise(F.lit(D.PARSE_MODE_DAYFIRST))
    )
    return c.select(
        "table", "column", mode.alias("parse_mode"),
        pop.alias("source_populated_n"),
        F.col("parsed_n"),
        (pop - F.col("parsed_n")).alias("parse_fail_n"),
        F.when(pop > 0, F.lit(100.0) * F.col("parsed_n") / pop).alias("parse_success_pct"),
        F.col("min_instant").alias("min"),
        F.col("max_instant").alias("max"),
    )


def schema_profile(catalog: DataFrame) -> DataFrame:
    """Order, type, missingness and cardinality of every source column."""
    missing = F.col("rows") - F.col("non_missing_n")
    return catalog.select(
        "table",
        F.col("position").cast("int").alias("position"),
        "column",
        "dtype",
        "non_missing_n",
        missing.alias("missing_n"),
        F.when(F.col("rows") > 0, F.lit(100.0) * missing / F.col("rows")).alias("missing_pct"),
        F.col("unique_n"),
    )
