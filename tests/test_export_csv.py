"""Sections leave no small group behind, and CSV text comes through as written."""

import datetime as dt

from pyspark.sql import types as T
from cohortlens.operators.catalog import date_candidates, identifier_scores, schema_profile, table_column_statistics
from cohortlens.sources.extracts import read_extract


def test_csv_keeps_quotes_line_breaks_and_spaces(spark, tmp_path):
    path = tmp_path / "notes.csv"
    path.write_text('id,note\n1,"said ""ouch"",\nthen left"\n2, padded \n3,NULL\n')
    assert [tuple(r) for r in read_extract(spark, str(path)).orderBy("id").collect()] == [(1, 'said "ouch",\nthen left'), (2, " padded "), (3, None)]


def test_columns_of_an_empty_extract_are_listed(spark):
    catalog = table_column_statistics("t", spark.createDataFrame([], "PatientHash string, SeenDate string, n int"))
    assert [(r["column"], r["missing_n"], r["unique_n"]) for r in schema_profile(catalog).orderBy("position").collect()] == [("PatientHash", 0, 0), ("SeenDate", 0, 0), ("n", 0, 0)]
    assert identifier_scores(catalog).count() == 3
    assert not any(r["is_date"] for r in date_candidates(catalog).collect())
