import datetime as dt

import pytest
from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_text_date

CASES = [
    ("2024-03-05", dt.datetime(2024, 3, 5)),
    ("  2024-03-05  ", dt.datetime(2024, 3, 5)),
    ("2024-03-05 10:11", dt.datetime(2024, 3, 5, 10, 11)),
    ("2024-03-05T10:11:12", dt.datetime(2024, 3, 5, 10, 11, 12)),
    ("2024-03-05 10:11:12.250", dt.datetime(2024, 3, 5, 10, 11, 12, 250000)),
    ("05/03/2024", dt.datetime(2024, 3, 5)),
    ("25/03/2024", dt.datetime(2024, 3, 25)),
    ("05/03/2024 00:00", dt.datetime(2024, 3, 5)),
    ("05/03/2024 13:45:10", dt.datetime(2024, 3, 5, 13, 45, 10)),
    ("01/13/2024", None),
    ("31/02/2021", None),
    ("00/00/0000", None),
    ("2021-02-31", None),
    ("unknown", None),
    ("", None),
    ("TBC", None),
    ("2024-3-5", None),
    ("5/3/2024", None),
    ("2024-03-05Z", None),
]


@pytest.mark.parametrize("text,expected", CASES)
def test_parse_rule(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    got = df.select(parse_text_date(F.col("s")).alias("p")).first()["p"]
    assert got == expected
