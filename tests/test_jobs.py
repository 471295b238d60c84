import os

import pytest
from pyspark.sql import functions as F

from cohortlens.plans import jobs
from cohortlens.plans.reference_sql import reference_sql, reference_sql_names
from frames import compare, duck_rows


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols, rows = duck_rows(folder, reference_sql(name))
    assert df.columns == cols
    assert compare([tuple(r) for r in df.collect()], rows, rel=1e-7) == []


def test_discovery_on_extracts(spark, folder):
    keys = {r["table"]: (r["family"], r["patient_key"], r["event_key"]) for r in jobs.table_keys(spark, folder).collect()}
    assert keys["inpatient_episodes"] == ("inpatient", "PatientHash", "EpisodeId")
    assert keys["ed_attendances"] == ("ed", "PatientHash", "AttendanceId")
    assert keys["msk_referrals"] == ("pathway", "PatientHash", "ReferralId")
    assert keys["observations"] == ("generic", "PatientHash", "ObservationId")
    assert keys["patients"][1] == "PatientHash"
    assert keys["practices"][1] == "PracticeCode"


def test_categorical_counts_cover_view(spark, folder):
    cat = jobs.categorical_profile(spark, folder)
    views = {r["table"]: r["rows"] for r in jobs.ingest_extracts(spark, folder).collect()}
    sums = cat.groupBy("table", "column").agg(F.sum("count").alias("s")).collect()
    p = jobs.profiler(spark, folder)
    for r in sums:
        assert r["s"] == p.view_counts[r["table"]][r["column"]][0]
        assert r["s"] <= views[r["table"]]
