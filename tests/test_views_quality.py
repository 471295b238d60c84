import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortlens.operators import quality as Q
from cohortlens.operators import views as V
from cohortlens.operators.temporal import previous_in_order


def test_first_per_key_nulls_last_and_null_key_group(spark):
    rows = [
        (1, dt.datetime(2024, 1, 2), "late"),
        (1, dt.datetime(2024, 1, 1), "early"),
        (1, None, "no start"),
        (None, dt.datetime(2024, 1, 5), "null b"),
        (None, dt.datetime(2024, 1, 4), "null a"),
        (2, None, "only null start"),
    ]
    df = spark.createDataFrame(rows, "k bigint, s timestamp_ntz, label string")
    got = {r["k"]: r["label"] for r in V.first_per_key(df, "k", ["s"]).collect()}
    assert got == {1: "early", None: "null a", 2: "only null start"}


def test_hot_key_is_reduced(spark):
    # One key on most rows: the result still has one row for it.
    rows = [(7, dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i), i) for i in range(5000)] + [(8, dt.datetime(2024, 1, 1), 0)]
    df = spark.createDataFrame(rows, "k bigint, s timestamp_ntz, i int").repartition(16)
    got = {r["k"]: r["i"] for r in V.first_per_key(df, "k", ["s"]).collect()}
    assert got == {7: 0, 8: 0}


def test_blank_rows_and_inventory(spark):
    rows = [(1, "a", 1.0), (1, "a", 1.0), (None, None, None), (None, None, float("nan")), (2, None, 2.0)]
    from cohortlens.functions.missing import normalise_nan
    df = normalise_nan(spark.createDataFrame(rows, "id bigint, p string, x double"))
    assert V.drop_blank_rows(df).count() == 3
    inv = Q.table_inventory("t", df, "p", "id").first()
    assert inv["rows_raw"] == 5 and inv["fully_blank_rows"] == 2
    assert inv["exact_duplicate_rows"] == 2  # one copy of (1,a,1) and the second blank row
    assert inv["unique_patients_raw"] == 1 and inv["missing_patient_key_n"] == 3
    assert inv["unique_events_raw"] == 2 and inv["missing_event_key_n"] == 2


def test_key_checks(spark):
    df = spark.createDataFrame(
        [(1, "p1"), (1, "p2"), (2, "p1"), (2, "p1"), (3, None), (None, "p3")], "spell bigint, patient string"
    )
    n = Q.nesting_qa("t", df, "spell", "patient", "spell_to_patient").first()
    assert (n["left_entities_n"], n["left_linked_to_one_right_n"], n["left_linked_to_multiple_right_n"], n["max_right_per_left"]) == (2, 1, 1, 2)
    k = Q.key_uniqueness_qa("t", df, "spell").first()
    assert (k["duplicate_id_values_n"], k["rows_with_repeated_id_n"], k["max_rows_per_id"]) == (2, 4, 2)
    c = Q.composite_key_qa("t", df, "patient", "spell").first()
    assert (c["joint_combinations_n"], c["combinations_gt_1_n"], c["max_rows_per_combination"]) == (3, 1, 2)


def test_previous_in_order_matches_pandas_with_hot_entity(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [("hot", base + dt.timedelta(hours=i % 997, minutes=i)) for i in range(3000)]
    rows += [(f"e{i % 37}", base + dt.timedelta(days=i)) for i in range(400)]
    df = spark.createDataFrame(rows, "e string, t timestamp_ntz")
    got = previous_in_order(df, "e", "t", partitions=11).toPandas()
    pdf = pd.DataFrame(rows, columns=["e", "t"]).sort_values(["e", "t"])
    pdf["prev"] = pdf.groupby("e")["t"].shift()
    want = sorted((e, t, p) for e, t, p in pdf.itertuples(index=False) if not pd.isna(p))
    have = sorted((r.e, r.t, r.prev_ts) for r in got.itertuples(index=False) if not pd.isna(r.prev_ts))
    assert len(have) == len(want) == len(rows) - 38
    assert [(a, b) for a, b, _ in have] == [(a, b) for a, b, _ in want]
    assert all(pd.Timestamp(x[2]) == pd.Timestamp(y[2]) for x, y in zip(have, want))


@pytest.mark.parametrize("word_bits", [V.WORD_BITS, 1])
def test_only_rows_that_may_repeat_are_aggregated(spark, monkeypatch, word_bits):
    monkeypatch.setattr(V, "WORD_BITS", word_bits)
    rows = [(i, "x") for i in range(20)] + [(3, "x"), (4, "y"), (None, "x"), (None, "x"), (30, None), (30, None)]
    df = spark.createDataFrame(rows, "k int, `a.b` string")
    once, others = (sorted((tuple(r) for r in part.collect()), key=str) for part in V.apart(df, df.columns))
    assert sorted(once + others, key=str) == sorted(rows, key=str)
    assert {r for r in rows if rows.count(r) > 1} <= set(others) and not set(once) & set(others)
    assert word_bits == 1 or len(others) == 6
    assert sorted((tuple(r) for r in V.drop_duplicate_rows(df).collect()), key=str) == sorted(set(rows), key=str)
    assert V.first_per_key(df, "k", ["a.b"]).count() == 22
