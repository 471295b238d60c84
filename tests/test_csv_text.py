"""CSV files come through as written, also when splits end inside quoted fields."""

import csv
import random

import pytest
from cohortlens.sources.csv_text import csv_records, read_csv_text
from cohortlens.sources.extracts import read_extract

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def _table(seed: int) -> list[list[str]]:
    """Made-up fields full of quotes, line breaks, commas and spaces; some longer than a split."""
    draw = random.Random(seed)
    parts = ['"', "\n", ",", " ", "a", "é", "\r\n", "\r", "x" * 40, '""', "\n\n"]
    return [["".join(draw.choices(parts, k=draw.choice([0, 1, 3, 60]))), str(n), draw.choice(["", " padded ", '"'])] for n in range(100)]


@pytest.mark.parametrize("split", ["900b", "10m"])
def test_fields_equal_those_written(spark, tmp_path, split):
    folder = tmp_path / "notes.csv"
    folder.mkdir()
    expected = []
    for part in range(3):
        rows = _table(part)
        expected += rows
        with open(folder / f"part-{part}.csv", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\r\n" if part == 2 else "\n").writerows([["free text", "n", "c.d"], *rows])
    before = spark.conf.get(SPLIT_BYTES), spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set(SPLIT_BYTES, split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        found = read_csv_text(spark, str(folder))
        rows = [[value or "" for value in row] for row in found.collect()]
        tasks = csv_records(spark, str(folder / "part-0.csv")).rdd.getNumPartitions()
    finally:
        spark.conf.set(SPLIT_BYTES, before[0])
        spark.conf.set("spark.sql.files.openCostInBytes", before[1])
    assert found.columns == ["free text", "n", "c.d"]
    assert sorted(rows) == sorted(expected)
    assert split == "10m" or tasks > 10


def test_codes_stay_text_and_numbers_become_numbers(spark, tmp_path):
    path = tmp_path / "codes.csv"
    path.write_text("id,code,padded,ratio,big,none\n1,1F,007,0.5,12345678901234567890,NA\n2,2D,8,1e3,1,\n")
    found = read_extract(spark, str(path))
    assert [t for _, t in found.dtypes] == ["bigint", "string", "string", "double", "double", "string"]
    assert [tuple(r)[:4] for r in found.orderBy("id").collect()] == [(1, "1F", "007", 0.5), (2, "2D", "8", 1000.0)]


def test_one_column_and_header_alone(spark, tmp_path):
    one, header = tmp_path / "one.csv", tmp_path / "header.csv"
    one.write_text("a\n1\n\n2")
    header.write_text("a,b\n")
    assert [r[0] for r in read_csv_text(spark, str(one)).collect()] == ["1", None, "2"]
    assert (read_csv_text(spark, str(header)).columns, read_csv_text(spark, str(header)).collect()) == (["a", "b"], [])


def test_column_names_with_line_breaks(spark, tmp_path):
    path = tmp_path / "names.csv"
    path.write_text('"free\ntext",n\na,1\n')
    assert read_csv_text(spark, str(path)).columns == ["free\ntext", "n"]
