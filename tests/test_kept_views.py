"""How a profile reads its tables: narrow tasks, and no more of them than the rows need."""

from pyspark.sql import functions as F

from cohortlens.operators.catalog import table_column_statistics
from cohortlens.operators.marginals import view_column_counts
from cohortlens.operators.overlap import labelled_values, overlap_counts
from cohortlens.plans.context import ExtractSet
from cohortlens.plans.sections import Profiler


def _visits(spark, n):
    return spark.range(n).select(
        F.col("id").alias("VisitId"), (F.col("id") % 3).cast("string").alias("Ward"), F.when(F.col("id") % 2 == 0, F.col("id")).alias("Diagnosis_1"))


def _plan(df):
    return df._jdf.queryExecution().analyzed().toString()


def test_no_task_combines_the_distinct_values_of_several_columns(spark):
    df = _visits(spark, 10)
    assert "Generate" not in _plan(table_column_statistics("visits", df))
    values = labelled_values({"visits": df}, {"visits": df.columns})
    assert "Generate" not in _plan(values)
    assert {(r["column"], r["n"]) for r in values.groupBy("column").agg(F.count("value").alias("n")).collect()} == {("VisitId", 10), ("Ward", 10), ("Diagnosis_1", 5)}


def test_views_of_few_rows_are_kept_in_few_partitions(spark):
    x = ExtractSet(spark, {"visits": _visits(spark, 100)})
    x.keep_views()
    try:
        assert x.view("visits").rdd.getNumPartitions() == 1
        assert x.view("visits").count() == 100
    finally:
        x.release()


def test_distinct_values_are_a_lower_bound_only_where_sections_need_no_more(spark):
    p = Profiler(ExtractSet(spark, {"visits": _visits(spark, 50_000)}))
    counts = p.view_counts["visits"]
    assert counts["VisitId"][:2] == (50_000, 50_000)
    assert p.settings.consistency_max_unique < counts["VisitId"][2] < 50_000
    assert counts["Ward"] == (50_000, 50_000, 3)
    assert counts["Diagnosis_1"] == (50_000, 25_000, 25_000)


def test_a_share_of_the_values_never_counts_too_many(spark):
    df = spark.createDataFrame([("a",), ("b",), ("",), (None,)], "v string")
    for share in (2, 3, 1000):
        row = view_column_counts("t", df, {"v": share}).first()
        assert (row["rows"], row["non_missing_n"]) == (4, 3) and 1 <= row["unique_n"] <= 3


def test_values_are_combined_before_their_columns_are_listed(spark):
    columns = {"left": ["VisitId"], "right": ["VisitId", "Ward"]}
    tables = dict.fromkeys(columns, _visits(spark, 10))
    found = overlap_counts(spark, labelled_values(tables, columns), columns)
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [line for line in plan if "Filter" in line and "lambda" in line]
    assert {(r["right_column"], r["left_n"], r["right_n"], r["overlap_n"]) for r in found.collect()} == {("VisitId", 10, 10, 10), ("Ward", 10, 3, 3)}
