"""Which event follows which in a patient's history, over several tables."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.dates import as_instant, days_between
from cohortlens.functions.stats import describe, in_ranges

NO_EVENT = "<NONE>"


@dataclass(frozen=True)
class EventColumns:
    """Columns that name a table's events: whose they are, which they are, and when."""

    entity: str
    event: str
    time: str


def events(df: DataFrame, columns: EventColumns) -> DataFrame:
    """(entity, event, time): one row per entity and event, both filled, at its earliest time; null if it has none."""
    when = as_instant(F.col(f"`{columns.time}`"), df.schema[columns.time].dataType)
    rows = df.select(F.col(f"`{columns.entity}`").alias("entity"), F.col(f"`{columns.event}`").alias("event"), when.alias("time"))
    return rows.where("entity is not null and event is not null").groupBy("entity", "event").agg(F.min("time").alias("time"))


def with_next(rows: DataFrame, entity: str, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows with `next`: the order columns of the same entity's following row, null for its last one.

    Rows are cut into ranges over entity and order, so an entity with a third of all rows fills many tasks. The last row of a range
    finds its successor in a table of the ranges' first rows, one for each range."""
    ranged = in_ranges(rows, [entity, *order], partitions)
    here = Window.partitionBy("__pid", entity).orderBy(*order)
    place = F.struct(entity, *order)
    first = ranged.groupBy("__pid").agg(F.min(place).alias("first"))
    following = first.select("__pid", F.lead("first").over(Window.orderBy("__pid")).alias("following"))
    led = ranged.withColumn("next", F.lead(place).over(here)).join(F.broadcast(following), "__pid", "left")
    beyond = F.when(F.col(f"following.{entity}") == F.col(entity), F.col("following"))
    return led.withColumn("next", F.coalesce("next", beyond)).drop("__pid", "following")


def transitions(tables: dict[str, tuple[DataFrame, EventColumns]]) -> DataFrame:
    """Per pair of tables: how often an event of the first leads to one of the second as the patient's next, and how soon.

    Events without a time are left out. At equal times the tables rank in the given order. The last event of a patient leads
    to '<NONE>'.
    """
    names = list(tables)
    dated = [events(df, columns).where("time is not null").select(F.col("entity").cast("string").alias("entity"), "time", F.lit(rank).alias("rank"))
             for rank, (df, columns) in enumerate(tables.values())]
    history = with_next(reduce(DataFrame.unionByName, dated), "entity", ["time", "rank"])
    name = F.array(*map(F.lit, names))
    steps = history.select(
        name[F.col("rank")].alias("from_table"), F.coalesce(F.get(name, F.col("next.rank")), F.lit(NO_EVENT)).alias("to_table"), "entity",
        days_between(F.col("time"), F.col("next.time")).alias("gap"),
    )
    sides = ["from_table", "to_table"]
    per_patient = steps.groupBy(*sides, "entity").agg(F.count(F.lit(1)).alias("n"))
    counts = per_patient.groupBy(*sides).agg(F.sum("n").alias("transitions_n"), F.count(F.lit(1)).alias("patients_n"))
    gaps = describe(steps, sides, "gap").select(*sides, *(F.col(c).alias(f"{c}_gap_days") for c in ("mean", "median", "p90")))
    share = F.lit(100.0) * F.col("transitions_n") / F.sum("transitions_n").over(Window.partitionBy("from_table"))
    return counts.withColumn("pct_from", share).join(gaps, sides, "left").select(
        *sides, "transitions_n", "patients_n", "pct_from", "mean_gap_days", "median_gap_days", "p90_gap_days")
