from cohortlens.operators import roles as R
from cohortlens.operators.marginals import slot_columns

TABLES = {
    "ed_attendances": "AttendanceId bigint, PatientHash string, ArrivalDateTime timestamp, DepartureDateTime timestamp, ArrivalMode string",
    "inpatient_episodes": "EpisodeId bigint, SpellID bigint, AdmissionDate timestamp, DischargeDate timestamp, EpisodeStart timestamp, EpisodeEnd timestamp",
    "msk_referrals": "ReferralId bigint, FirstMSKReferralDate string, FirstMSKDate date, LastMSKDate date, ReferralObservationCode string",
    "practices": "PracticeCode string, ListSize int",
}


def _columns(spark):
    return R.schema_columns(spark, {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()})


def test_families_of_the_extracts(spark):
    got = {r["table"]: r["family"] for r in R.classify_tables(_columns(spark)).collect()}
    assert got == {"ed_attendances": "ed", "inpatient_episodes": "inpatient", "msk_referrals": "pathway", "practices": "generic"}


def test_roles_of_the_extracts(spark):
    got = {(r["table"], r["role"]): r["column"] for r in R.bind_roles(_columns(spark)).collect()}
    assert got["inpatient_episodes", "episode_end"] == "EpisodeEnd"
    assert got["ed_attendances", "arrival"] == "ArrivalDateTime"
    assert got["msk_referrals", "last_contact"] == "LastMSKDate"
    assert got["practices", "arrival"] is None


def test_numbered_slots():
    columns = ["Diagnosis_1", "Diagnosis_12", "Procedure-2", "code3", "Procedure_1_desc", "Ward", "2024"]
    assert slot_columns(columns) == [("Diagnosis_1", "Diagnosis", 1), ("Diagnosis_12", "Diagnosis", 12), ("Procedure-2", "Procedure", 2), ("code3", "code", 3)]
