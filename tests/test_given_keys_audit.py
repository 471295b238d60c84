"""Profiles with given keys, their comparison, and the audit of suppressed counts."""

import datetime as dt
from cohortlens.operators.transitions import EventColumns
from cohortlens.plans.context import ExtractSet
from cohortlens.plans.sections import SECTION_SCHEMAS, Profiler, _schema


def test_given_keys_replace_discovery_whatever_columns_are_called(spark):
    day = dt.datetime(2024, 1, 1)
    rows = [("p", 1, day), ("p", 1, day - dt.timedelta(days=1)), ("p", 2, day + dt.timedelta(days=3)), ("p", 3, None), ("q", 4, day), ("q", None, day), (None, 5, day)]
    results = []
    for names in (("a", "b", "c"), ("ArrivalDateTime", "PatientHash", "Diagnosis_1")):
        table = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, ("string", "long", "timestamp_ntz"))))
        profiler = Profiler(ExtractSet(spark, {"t": table}, keys={"t": EventColumns(*names)}))
        assert profiler.x.table_keys_frame().select("patient_key", "event_key").first() == names[:2]
        burden, gaps = profiler.count_summaries({"events_per_entity"}).first(), profiler.intervals({"event_gap_days"}).first()
        results.append((burden["n"], burden["mean"], burden["max"], burden["n_gt_1"], gaps["n"], gaps["median"]))
    assert results == [(2, 2.0, 3.0, 1, 1, 4.0)] * 2


def _section(spark, name: str, *rows: dict):
    schema = _schema(SECTION_SCHEMAS[name])
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)
