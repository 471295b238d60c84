import datetime as dt

from pyspark.sql import functions as F

from cohortlens.operators import marginals as M
from cohortlens.operators.temporal import year_anomalies


def test_low_extreme_far_below_the_quartiles(spark):
    # quartiles 100 and 104: anything under 100 - 10 * 4 is an extreme; 61 is not
    df = spark.createDataFrame([(v,) for v in [98, 100, 100, 102, 104, 104, 106, 61, -500, -500]], "pulse bigint")
    vals = M.numeric_values("ward", df, ["pulse"])
    found = M.numeric_anomalies(vals, M.numeric_profile(vals)).collect()
    assert [(r["anomaly_type"], r["value"], r["count"]) for r in found] == [("numeric_extreme_low", -500.0, 2)]


def test_late_year_stands_alone(spark):
    days = [dt.datetime(y, 3, 1) for y in (2018, 2019, 2019, 2020, 2021, 2099, 2099)]
    df = spark.createDataFrame([(d,) for d in days], "seen timestamp_ntz")
    found = year_anomalies("clinic", df, {"seen": F.col("seen")}).collect()
    assert [(r["anomaly_type"], r["value"], r["count"], r["reference_gap"]) for r in found] == [("isolated_late_year", 2099, 2, 78)]


def test_equal_values_have_no_extremes(spark):
    df = spark.createDataFrame([(7.5,)] * 9 + [(90.0,)], "dose double")
    vals = M.numeric_values("t", df, ["dose"])
    assert M.numeric_anomalies(vals, M.numeric_profile(vals)).count() == 0
