"""Column catalog against row-by-row counting."""

import datetime as dt

from pyspark.sql import functions as F

from cohortlens.functions import dates as D
from cohortlens.operators import catalog as C


def _frame(spark):
    rows = [
        (1, "2021-03-04", dt.datetime(2020, 1, 1, 10, 0, 0), dt.date(2020, 5, 1), -0.0, True, [1, 2], "a"),
        (2, "04/03/2021", dt.datetime(2020, 1, 1, 10, 0, 0, 500), None, 0.0, None, None, "a"),
        (3, "31/02/2021", None, dt.date(2019, 2, 1), 1.5, False, [3], None),
        (4, " 2021-03-04T10:11:12 ", dt.datetime(2024, 12, 31, 23, 59, 59), dt.date(2020, 5, 1), None, True, [], "b"),
        (5, "unknown", dt.datetime(1900, 1, 1), None, 1.5, True, None, "b"),
        (6, None, None, None, None, None, None, None),
        (6, None, None, None, None, None, None, None),
        (7, "12/25/2020 08:30", dt.datetime(2021, 6, 1), dt.date(2021, 6, 1), float("nan"), False, [1, 2], ""),
    ]
    schema = ("id long, referral_date string, arrived timestamp_ntz, first_date date, value double, "
              "flag boolean, codes array<int>, note string")
    return spark.createDataFrame(rows, schema).withColumn(
        "value", F.when(F.isnan("value"), F.lit(None)).otherwise(F.col("value"))
    )


def test_catalog_matches_row_counting(spark):
    df = _frame(spark)
    got = {r["column"]: r for r in C.table_column_statistics("t", df).collect()}
    local = df.collect()
    assert set(got) == set(df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    for i, name in enumerate(df.columns):
        r = got[name]
        vals = [row[name] for row in local]
        present = [v for v in vals if v is not None]
        assert r["position"] == i and r["rows"] == len(local)
        assert r["non_missing_n"] == len(present), name
        if name == "codes":
            assert r["unique_n"] is None and r["kind"] == "nested"
        elif name == "value":
            assert r["unique_n"] == len({0.0 if v == 0 else v for v in present})
        else:
            assert r["unique_n"] == len(set(present)), name
        tested = C.date_tested(name, types[name])
        assert r["date_tested"] == tested
        if not tested:
            assert r["parsed_n"] is None and r["min_instant"] is None
            continue
        inst = df.select(D.as_instant(F.col(name), types[name]).alias("t"),
                         D.iso_prefix(F.col(name)).alias("iso")).collect()
        parsed = [x["t"] for x in inst if x["t"] is not None]
        assert r["parsed_n"] == len(parsed), name
        assert (r["min_instant"], r["max_instant"]) == (min(parsed), max(parsed)), name
        if C.column_kind(types[name]) == "temporal":
            assert r["iso_n"] == len(parsed)
        else:
            assert r["iso_n"] == sum(bool(x["iso"]) for x in inst if x["iso"] is not None)
