"""Table grain and key quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.missing import all_missing


def _c(name: str):
    return F.col(f"`{name}`")


def table_inventory(table: str, df: DataFrame, patient_key: str | None, event_key: str | None) -> DataFrame:
    """Raw grain, duplicate burden and key coverage of one table (one row).

    Everything is read off one group-by on all columns (nulls equal), which
    combines map-side: rows are the summed group sizes, exact duplicates
    the summed sizes minus one, blank rows the size of the all-null group,
    and a key's distinct values are the same among groups as among rows.
    """
    groups = df.groupBy(*[_c(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    aggs = [
        F.sum(n).alias("rows_raw"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("exact_duplicate_rows"),
        F.coalesce(F.sum(F.when(all_missing(df.columns), n)), F.lit(0)).alias("fully_blank_rows"),
    ]
    for prefix, key in (("patients", patient_key), ("events", event_key)):
        if key:
            aggs.append(F.count_distinct(_c(key)).alias(f"unique_{prefix}_raw"))
            aggs.append(F.coalesce(F.sum(F.when(_c(key).isNull(), n)), F.lit(0)).alias(f"missing_{prefix}_n"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"unique_{prefix}_raw"))
            aggs.append(F.lit(None).cast("bigint").alias(f"missing_{prefix}_n"))
    out = groups.agg(*aggs)
    return out.select(
        F.lit(table).alias("table"),
        F.coalesce(F.col("rows_raw"), F.lit(0)).cast("bigint").alias("rows_raw"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.col("exact_duplicate_rows").cast("bigint"),
        F.col("fully_blank_rows").cast("bigint"),
        F.lit(patient_key).cast("string").alias("patient_key"),
        F.col("unique_patients_raw").cast("bigint"),
        F.col("missing_patients_n").cast("bigint").alias("missing_patient_key_n"),
        F.lit(event_key).cast("string").alias("event_key"),
        F.col("unique_events_raw").cast("bigint"),
        F.col("missing_events_n").cast("bigint").alias("missing_event_key_n"),
    )


def key_uniqueness_qa(table: str, df: DataFrame, key: str, relationship: str = "episode_id_uniqueness") -> DataFrame:
    """Repeated values of an event key (null values ignored)."""
    per_id = df.where(_c(key).isNotNull()).groupBy(_c(key)).agg(F.count(F.lit(1)).alias("__n"))
    n = F.col("__n")
    return per_id.agg(
        F.count_if(n > 1).alias("duplicate_id_values_n"),
        F.coalesce(F.sum(F.when(n > 1, n)), F.lit(0)).alias("rows_with_repeated_id_n"),
        F.coalesce(F.max(n), F.lit(0)).alias("max_rows_per_id"),
    ).select(
        F.lit(table).alias("table"), F.lit(key).alias("left_key"), F.lit(relationship).alias("relationship"),
        F.col("duplicate_id_values_n").cast("bigint"),
        F.col("rows_with_repeated_id_n").cast("bigint"),
        F.col("max_rows_per_id").cast("bigint"),
    )


def nesting_qa(table: str, df: DataFrame, left: str, right: str, relationship: str) -> DataFrame:
    """Whether each left key links to one right key (e.g. spell -> patient)."""
    pairs = df.where(_c(left).isNotNull() & _c(right).isNotNull())
    per_left = pairs.groupBy(_c(left)).agg(F.count_distinct(_c(right)).alias("__m"))
    m = F.col("__m")
    return per_left.agg(
        F.count(F.lit(1)).alias("left_entities_n"),
        F.count_if(m == 1).alias("left_linked_to_one_right_n"),
        F.count_if(m > 1).alias("left_linked_to_multiple_right_n"),
        F.coalesce(F.max(m), F.lit(0)).alias("max_right_per_left"),
    ).select(
        F.lit(table).alias("table"), F.lit(left).alias("left_key"), F.lit(right).alias("right_key"),
        F.lit(relationship).alias("relationship"),
        *[F.col(c).cast("bigint") for c in (
            "left_entities_n", "left_linked_to_one_right_n", "left_linked_to_multiple_right_n", "max_right_per_left"
        )],
    )


def composite_key_qa(table: str, df: DataFrame, left: str, right: str, relationship: str = "patient_event_composite") -> DataFrame:
    """Whether (left, right) identifies one row, over rows with both present."""
    per_pair = df.where(_c(left).isNotNull() & _c(right).isNotNull()).groupBy(_c(left), _c(right)).agg(
        F.count(F.lit(1)).alias("__n")
    )
    n = F.col("__n")
    return per_pair.agg(
        F.count(F.lit(1)).alias("joint_combinations_n"),
        F.count_if(n > 1).alias("combinations_gt_1_n"),
        F.coalesce(F.max(n), F.lit(0)).alias("max_rows_per_combination"),
    ).select(
        F.lit(table).alias("table"), F.lit(left).alias("left_key"), F.lit(right).alias("right_key"),
        F.lit(relationship).alias("relationship"),
        *[F.col(c).cast("bigint") for c in ("joint_combinations_n", "combinations_gt_1_n", "max_rows_per_combination")],
    )
