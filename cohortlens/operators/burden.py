"""Records per entity: the burden that calibrates downstream volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.stats import burden_summary

BURDEN_KEYS = ["table", "metric", "entity_type"]


def _c(name: str):
    return F.col(f"`{name}`")


def per_entity_counts(
    table: str, df: DataFrame, entity: str, counted: str | None, metric: str, entity_type: str,
    require_counted: bool = False,
) -> DataFrame:
    """(table, metric, entity_type, count_value): distinct ``counted`` values per non-null entity.

    Without ``counted`` the rows per entity are counted.  With
    ``require_counted`` rows with a null counted key are dropped first, so an
    entity seen only on such rows is not an entity of the metric.

    ``count(distinct)`` per entity is planned by Spark as a dedup on
    (entity, value) followed by a count per entity, so a hot entity is spread
    over the shuffle by its values and reduced map-side.
    """
    rows = df.where(_c(entity).isNotNull())
    if counted and require_counted:
        rows = rows.where(_c(counted).isNotNull())
    agg = F.count_distinct(_c(counted)) if counted else F.count(F.lit(1))
    per = rows.groupBy(_c(entity)).agg(agg.alias("count_value"))
    return per.select(
        F.lit(table).alias("table"), F.lit(metric).alias("metric"), F.lit(entity_type).alias("entity_type"),
        F.col("count_value").cast("bigint").alias("count_value"),
    )


def burden_profile(counts: DataFrame) -> DataFrame:
    """Distribution statistics of per-entity counts, one row per (table, metric)."""
    return burden_summary(counts, BURDEN_KEYS, "count_value")


def count_distribution(counts: DataFrame) -> DataFrame:
    """Full frequency distribution of per-entity counts, no capping."""
    freq = counts.groupBy(*BURDEN_KEYS, "count_value").agg(F.count(F.lit(1)).alias("entity_n"))
    total = F.sum("entity_n").over(Window.partitionBy("table", "metric"))
    return freq.select(
        *BURDEN_KEYS, "count_value", F.col("entity_n").cast("bigint"),
        (F.lit(100.0) * F.col("entity_n") / total).alias("pct_entities"),
    )
