import random

import numpy as np
import pandas as pd
import pytest

from cohortlens.functions.stats import STAT_COLUMNS, cumulative_weights, describe, value_frequencies

# Worked out by hand: samples and their statistics.
SAMPLES = {
    # mean 4, deviations -4 -2 -2 0 8 with squares that sum to 88, cubes to 432, fourth powers to 4384; over 5: 17.6, 86.4, 876.8
    "skewed": ([12.0, 2.0, 0.0, 4.0, 2.0], {
        "n": 5, "unique_n": 4, "mean": 4.0, "variance": 22.0, "sd": 22**0.5, "variance_to_mean": 5.5, "skewness": 86.4 / 17.6**1.5 * 20**0.5 / 3, "excess_kurtosis": 3.322314050,
        "min": 0.0, "p01": 0.08, "p05": 0.4, "p10": 0.8, "q1": 2.0, "median": 2.0, "q3": 4.0, "p90": 8.8, "p95": 10.4, "p99": 11.68, "max": 12.0, "iqr": 2.0,
        "zero_n": 1, "negative_n": 0, "positive_n": 4, "zero_pct": 20.0, "negative_pct": 0.0, "positive_pct": 80.0}),
    "below zero": ([-3.0, 1.0, None], {
        "n": 2, "mean": -1.0, "variance": 8.0, "variance_to_mean": None, "skewness": None, "excess_kurtosis": None, "median": -1.0, "p90": 0.6, "negative_n": 1}),
    "single": ([7.0], {"n": 1, "sd": 0.0, "variance": 0.0, "variance_to_mean": 0.0, "skewness": None, "p01": 7.0, "p99": 7.0, "iqr": 0.0}),
    "constant": ([4.0] * 10, {"n": 10, "unique_n": 1, "variance": 0.0, "skewness": 0.0, "excess_kurtosis": 0.0, "positive_pct": 100.0}),
}


def test_statistics_of_small_samples(spark):
    rows = [(name, value) for name, (values, _) in SAMPLES.items() for value in values] + [("missing", None)]
    found = {r["g"]: r.asDict() for r in describe(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").collect()}
    assert set(found) == set(SAMPLES)
    assert [c for c in found["single"] if c != "g"] == list(STAT_COLUMNS)
    for name, (_, expected) in SAMPLES.items():
        for column, value in expected.items():
            assert found[name][column] == (value if value is None else pytest.approx(value, rel=1e-8)), (name, column)


def test_cumulative_weights_match_running_sum(spark):
    rnd = random.Random(9)
    rows = [("k", float(rnd.randint(0, 300))) for _ in range(3000)] + [("m", float(rnd.randint(0, 5))) for _ in range(50)]
    df = spark.createDataFrame(rows, "g string, v double")
    freq = value_frequencies(df, ["g"], "v")
    got = cumulative_weights(freq, ["g"], "__value", "__weight", partitions=9).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v"]).groupby(["g", "v"]).size().rename("w").reset_index()
    pdf["cum"] = pdf.groupby("g")["w"].cumsum()
    merged = got.merge(pdf, left_on=["g", "__value"], right_on=["g", "v"])
    assert len(merged) == len(pdf)
    assert np.array_equal(merged["cum_end"].to_numpy(), merged["cum"].to_numpy())
