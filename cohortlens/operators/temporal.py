"""Time: intervals, repeat gaps, chronology checks, seasonality and isolated years."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import days_between
from cohortlens.functions.stats import in_ranges, interval_summary

INTERVAL_KEYS = ["table", "metric"]


def _c(name: str):
    return F.col(f"`{name}`")


def interval_rows(table: str, metrics: list[tuple[str, Column]], df: DataFrame) -> DataFrame:
    """Long (table, metric, interval) rows: one per input row and metric."""
    return df.select(
        F.lit(table).alias("table"),
        F.inline(F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("interval")) for m, v in metrics])),
    )


def interval_profile(rows: DataFrame) -> DataFrame:
    """Availability, true negative count and statistics of valid intervals per (table, metric)."""
    return interval_summary(rows, INTERVAL_KEYS, "interval")


def parent_span(df: DataFrame, parent: str, start: str, end: str) -> DataFrame:
    """Per parent key (nulls dropped): earliest start and latest end, nulls ignored."""
    return df.where(_c(parent).isNotNull()).groupBy(_c(parent)).agg(
        F.min(_c(start)).alias("span_start"), F.max(_c(end)).alias("span_end")
    )


def previous_in_order(df: DataFrame, entity: str, order: str, partitions: int | None = None) -> DataFrame:
    """(entity, ts, prev_ts): each row with the previous ``order`` value of its entity.

    Skew-safe: rows are range-partitioned on (entity, ts), so one entity
    holding a third of all rows is spread over many tasks.  Inside a range
    partition ``lag`` runs over a window keyed by (partition id, entity);
    the first row of an entity in a partition takes its predecessor from a
    table of partition boundaries (one row per partition), broadcast.
    """
    rows = df.select(_c(entity).alias("__e"), _c(order).alias("__t"))
    rp = in_ranges(rows, ["__e", "__t"], partitions)
    w = Window.partitionBy("__pid", "__e").orderBy("__t")
    local = rp.withColumn("__prev", F.lag("__t").over(w)).withColumn("__first", F.row_number().over(w) == 1)
    bounds = rp.groupBy("__pid").agg(F.max(F.struct("__e", "__t")).alias("__last"))
    prior = bounds.select(
        "__pid",
        F.lag("__last").over(Window.orderBy("__pid")).alias("__before"),
    )
    fixed = local.join(F.broadcast(prior), "__pid", "left").select(
        F.col("__e").alias(entity),
        F.col("__t").alias(order),
        F.when(
            F.col("__first") & (F.col("__before.__e") == F.col("__e")), F.col("__before.__t")
        ).otherwise(F.col("__prev")).alias("prev_ts"),
    )
    return fixed


def repeat_gaps(df: DataFrame, entity: str, when: str) -> DataFrame:
    """Gaps in fractional days between consecutive events of one entity (both present)."""
    rows = df.where(_c(entity).isNotNull() & _c(when).isNotNull())
    prev = previous_in_order(rows, entity, when)
    return prev.where(F.col("prev_ts").isNotNull()).select(days_between(F.col("prev_ts"), _c(when)).alias("gap"))


def chronology_counts(table: str, df: DataFrame, checks: list[tuple[str, str, str]]) -> DataFrame:
    """Rows where both dates are present and the first is strictly earlier than the second.

    ``checks`` holds (check name, earlier-by-error column, reference column).
    """
    if not checks:
        return None
    counts = df.agg(*[
        F.count_if(_c(a).isNotNull() & _c(b).isNotNull() & (_c(a) < _c(b))).alias(f"k{i}")
        for i, (_, a, b) in enumerate(checks)
    ])
    return counts.select(
        F.lit(table).alias("table"),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("check"), F.col(f"k{i}").cast("bigint").alias("count"))
            for i, (name, _, _) in enumerate(checks)
        ])),
    )


SEASON_DIMENSIONS = ("year", "year_month", "month_of_year", "day_of_week", "hour_of_day")


def seasonality(table: str, df: DataFrame, instants: dict[str, Column]) -> DataFrame | None:
    """Counts of parsed instants by year, month, weekday and hour, per column.

    The hour dimension is kept only for columns where some value has a
    non-zero hour.  Percentages are over the column's parsed values.
    """
    if not instants:
        return None
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column"), inst.alias("ts")) for name, inst in instants.items()
    ]))).where(F.col("ts").isNotNull())
    ts = F.col("ts")
    dims = long.select(
        "column",
        F.inline(F.array(
            F.struct(F.lit("year").alias("dimension"), F.year(ts).cast("string").alias("value")),
            F.struct(F.lit("year_month").alias("dimension"), F.date_format(ts, "yyyy-MM").alias("value")),
            F.struct(F.lit("month_of_year").alias("dimension"), F.month(ts).cast("string").alias("value")),
            F.struct(F.lit("day_of_week").alias("dimension"), F.date_format(ts, "EEEE").alias("value")),
            F.struct(F.lit("hour_of_day").alias("dimension"), F.hour(ts).cast("string").alias("value")),
        )),
    )
    counts = dims.groupBy("column", "dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    per_col = Window.partitionBy("column", "dimension")
    with_gate = counts.withColumn(
        "__hours", F.max(F.when((F.col("dimension") == "hour_of_day") & (F.col("value") != "0"), 1).otherwise(0)).over(
            Window.partitionBy("column")
        )
    )
    kept = with_gate.where((F.col("dimension") != "hour_of_day") | (F.col("__hours") == 1))
    return kept.select(
        F.lit(table).alias("table"), "column", "dimension", "value", F.col("count").cast("bigint"),
        (F.lit(100.0) * F.col("count") / F.sum("count").over(per_col)).alias("pct"),
    )


def year_anomalies(table: str, df: DataFrame, instants: dict[str, Column], min_gap: int = 5) -> DataFrame | None:
    """Isolated earliest or latest year of each date column (gap to its neighbour >= ``min_gap``)."""
    if not instants:
        return None
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("column"), F.year(inst).alias("year")) for name, inst in instants.items()
    ]))).where(F.col("year").isNotNull())
    years = long.groupBy("column", "year").agg(F.count(F.lit(1)).alias("count"))
    asc = Window.partitionBy("column").orderBy("year")
    desc = Window.partitionBy("column").orderBy(F.desc("year"))
    ranked = years.select(
        "column", "year", "count",
        F.row_number().over(asc).alias("__a"), F.row_number().over(desc).alias("__d"),
        F.lead("year").over(asc).alias("__next"), F.lag("year").over(asc).alias("__prev"),
    )
    early = ranked.where((F.col("__a") == 1) & (F.col("__next") - F.col("year") >= min_gap)).select(
        F.lit("isolated_early_year").alias("anomaly_type"), "column", "year", "count",
        (F.col("__next") - F.col("year")).alias("reference_gap"),
    )
    late = ranked.where((F.col("__d") == 1) & (F.col("year") - F.col("__prev") >= min_gap)).select(
        F.lit("isolated_late_year").alias("anomaly_type"), "column", "year", "count",
        (F.col("year") - F.col("__prev")).alias("reference_gap"),
    )
    return early.unionByName(late).select(
        F.lit(table).alias("table"), "anomaly_type", "column",
        F.col("year").cast("bigint").alias("value"), F.col("count").cast("bigint"),
        F.col("reference_gap").cast("bigint"),
    )


def union_all(frames: list[DataFrame | None]) -> DataFrame | None:
    frames = [f for f in frames if f is not None]
    if not frames:
        return None
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
