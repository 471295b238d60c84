"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

``folder`` holds the raw extracts; jobs read the standard extract set of
the hospital data service (:data:`STANDARD_EXTRACTS`) and run over whole
tables.  Discovery metadata (column catalog, identifier candidates,
resolved keys, view column counts) is computed once per folder snapshot
and session and reused by later jobs; it is keyed by the files' paths,
sizes and modification times, so a changed extract is rediscovered.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.config import ProfileSettings
from cohortlens.functions import dates as D
from cohortlens.functions.shared import shared_folder
from cohortlens.operators import approx as A
from cohortlens.operators import catalog as C
from cohortlens.operators import disclosure as X
from cohortlens.operators import intake as I
from cohortlens.operators import overlap as O
from cohortlens.operators import roles as R
from cohortlens.operators import views as V
from cohortlens.operators.codes import slot_cooccurrence
from cohortlens.operators.temporal import union_all
from cohortlens.operators.transitions import EventColumns, transitions
from cohortlens.plans import run as RUN
from cohortlens.plans.compare import differences
from cohortlens.plans.context import ExtractSet
from cohortlens.plans.sections import SECTION_NAMES, Profiler
from cohortlens.sources.extracts import find_extract_files, read_extract

# The extracts a hospital data service delivers for one profiling run.
STANDARD_EXTRACTS = (
    "ed_attendances", "inpatient_episodes", "msk_referrals", "observations", "patients", "practices",
)

_CACHE: dict = {}


def _stamp(spark: SparkSession, paths: dict[str, str]) -> tuple:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for name, p in sorted(paths.items()):
        hp = jvm.org.apache.hadoop.fs.Path(p)
        st = hp.getFileSystem(conf).getFileStatus(hp)
        out.append((name, p, st.getLen(), st.getModificationTime()))
    return tuple(out)


def profiler(spark: SparkSession, folder: str, tables=STANDARD_EXTRACTS, settings: ProfileSettings = ProfileSettings()) -> Profiler:
    """Profiler over a folder's extracts, reusing discovery of an unchanged snapshot.

    The analysis views of the snapshot are kept (memory, then disk) while it
    is the current one and released when another snapshot replaces it.
    """
    files = find_extract_files(spark, folder, tables=tables)
    key = (id(spark), folder, tuple(tables) if tables else None, settings, _stamp(spark, files.paths))
    hit = _CACHE.get(key)
    if hit is None:
        frames = {name: read_extract(spark, path) for name, path in files.paths.items()}
        hit = Profiler(ExtractSet(spark, frames, settings, folder))
        for old in _CACHE.values():
            old.x.release()
        _CACHE.clear()
        _CACHE[key] = hit
        hit.x.keep_views()
    return hit


def work_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's shared checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names storage every executor sees;
    only a local session without one gets a temporary folder of its own.
    """
    return f"{shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# ---- sources and discovery ---------------------------------------------------

def ingest_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Every extract as a table: name, row count (repeated and blank rows included), columns."""
    files = find_extract_files(spark, folder, tables=STANDARD_EXTRACTS)
    parts = []
    for name, path in files.paths.items():
        df = read_extract(spark, path)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.col("rows").cast("bigint"), F.lit(len(df.columns)).cast("int").alias("columns")
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def identifier_scores(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).x.identifier_scores()


def identifier_candidates(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).x.identifier_candidates()


def date_candidates(spark: SparkSession, folder: str) -> DataFrame:
    p = profiler(spark, folder)
    return C.date_candidates(p.x.catalog_frame, p.settings)


def date_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).dates()


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct source texts of every accepted text date column and their parsed instants."""
    p = profiler(spark, folder)
    parts = []
    for t in p.tables:
        kinds = p.kinds(t)
        for c in p.x.date_columns[t]:
            if kinds[c] != "text":
                continue
            src = p.x.tables[t].select(F.col(f"`{c}`").alias("source_value")).where(F.col("source_value").isNotNull()).distinct()
            parts.append(src.select(F.lit(t).alias("table"), F.lit(c).alias("column"), "source_value",
                                    D.parse_text_date(F.col("source_value")).alias("parsed")))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def classify_tables(spark: SparkSession, folder: str) -> DataFrame:
    return R.classify_tables(profiler(spark, folder).x.schema_columns())


def bind_role(spark: SparkSession, folder: str) -> DataFrame:
    return R.bind_roles(profiler(spark, folder).x.schema_columns())


def resolve_entity_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).x.resolve_entity_keys()


def resolve_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).x.resolve_event_keys()


def table_keys(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).keys()


def table_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).inventory()


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).schema()


def identifier_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).x.identifier_overlap()


def entity_overlap(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).cross_table_relationships()


# ---- views -------------------------------------------------------------------

def _family_view(spark: SparkSession, folder: str, family: str) -> DataFrame:
    p = profiler(spark, folder)
    t = next(t for t in p.tables if p.family(t) == family)
    return p.x.view(t)


def pathway_view(spark: SparkSession, folder: str) -> DataFrame:
    return _family_view(spark, folder, "pathway")


def inpatient_view(spark: SparkSession, folder: str) -> DataFrame:
    return _family_view(spark, folder, "inpatient")


def attendance_view(spark: SparkSession, folder: str) -> DataFrame:
    return _family_view(spark, folder, "ed")


# ---- key checks and marginals ------------------------------------------------

def key_uniqueness_qa(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).key_uniqueness()


def nesting_qa(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).nesting()


def composite_key_qa(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).composite()


def within_entity_consistency(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).within_patient_consistency()


def slot_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).slots()


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).numeric()


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).categorical()


def seasonality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).seasonality()


def numeric_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    p = profiler(spark, folder)
    out = p.numeric_anomalies()
    return out if out is not None else spark.createDataFrame([], "table string")


def year_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).year_anomalies()


def row_missingness(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).row_missingness()


def missingness_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).missingness_pairs()


def missingness_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).missingness_patterns()


# ---- burden, intervals, chronology -------------------------------------------

def _burden(spark, folder, metric):
    return profiler(spark, folder).count_summaries({metric})


def attendances_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return _burden(spark, folder, "attendances_per_patient")


def referrals_or_rows_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return _burden(spark, folder, "referrals_or_rows_per_patient")


def spells_per_patient(spark: SparkSession, folder: str) -> DataFrame:
    return _burden(spark, folder, "spells_per_patient")


def episodes_per_spell(spark: SparkSession, folder: str) -> DataFrame:
    return _burden(spark, folder, "episodes_per_spell")


def count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).count_distributions()


def _intervals(spark, folder, metrics, drop=("negative_pct",)):
    out = profiler(spark, folder).intervals(set(metrics))
    return out


def arrival_to_departure_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return _intervals(spark, folder, ["arrival_to_departure_minutes"])


def pathway_intervals(spark: SparkSession, folder: str) -> DataFrame:
    return _intervals(spark, folder, ["referral_to_first_days", "first_to_last_days", "referral_to_last_days"])


def spell_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    return _intervals(spark, folder, ["spell_los_days"])


def repeat_attendance_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    return _intervals(spark, folder, ["repeat_attendance_gap_days"])


def repeat_referral_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    return _intervals(spark, folder, ["repeat_referral_gap_days"])


def chronology_qa(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).temporal_qa()


# ---- dependence ----------------------------------------------------------------

def numeric_correlations(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).numeric_correlations()


def categorical_associations(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).categorical_associations()


def categorical_joint(spark: SparkSession, folder: str) -> DataFrame:
    return profiler(spark, folder).categorical_joint()


# ---- disclosure, metadata, runs ------------------------------------------------

EXPORT_THRESHOLD = 10
EXPORT_ROUND_BASE = 5


def protect_section(spark: SparkSession, folder: str) -> DataFrame:
    """The categorical profile as it may leave the secure environment (threshold 10, base 5)."""
    return X.protect(categorical_profile(spark, folder), EXPORT_THRESHOLD, EXPORT_ROUND_BASE)


def portable_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Nested per-table documents, as JSON text: (table, document).

    The sections are written first (side by side, committed), and the
    documents are built from the written sections, so the nesting job reads
    small files instead of re-running every section inside one plan.
    """
    p = profiler(spark, folder)
    out = work_folder(spark, "profile")
    RUN.write_profile(p, out)
    docs = spark.read.text(f"{out}/{RUN.METADATA_NAME}")
    return docs.select(F.get_json_object("value", "$.table").alias("table"), F.col("value").alias("document"))


def run_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Provenance of a run that lists the extracts of a folder and nothing more."""
    files = find_extract_files(spark, folder, tables=STANDARD_EXTRACTS)
    return RUN.manifest(spark, folder, list(files.paths), ("discover_extracts",))


def run_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every extract end to end into a fresh folder; returns what was written."""
    p = profiler(spark, folder)
    out = work_folder(spark, "profile")
    return RUN.run_profile(spark, folder, out, extracts=p.x)


def write_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = profiler(spark, folder)
    out = work_folder(spark, "profile")
    return RUN.write_profile(p, out)


def resume_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Start a run, stop it after half of the sections, then resume it to completion."""
    p = profiler(spark, folder)
    out = work_folder(spark, "profile")
    half = SECTION_NAMES[: len(SECTION_NAMES) // 2]
    RUN.write_profile(p, out, sections=half, with_metadata=False)
    return RUN.write_profile(p, out, resume=True)


def prepare_export(spark: SparkSession, folder: str) -> DataFrame:
    p = profiler(spark, folder)
    out = work_folder(spark, "profile")
    RUN.write_profile(p, out)
    return RUN.prepare_export(spark, out, out + "-export", EXPORT_THRESHOLD, EXPORT_ROUND_BASE)


def validate_profile(spark: SparkSession, folder: str) -> DataFrame:
    p = profiler(spark, folder)
    out = work_folder(spark, "profile")
    RUN.write_profile(p, out)
    return RUN.validate_profile(spark, out)


def _profile_one(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Every section of one table as (table, section, record JSON)."""
    base = profiler(spark, folder)
    p = Profiler(base.x, [table])
    p.__dict__["view_counts"] = {table: base.view_counts[table]}
    parts = []
    for name in SECTION_NAMES:
        df = p.section(name)
        parts.append(df.select(F.lit(table).alias("table"), F.lit(name).alias("section"),
                               F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("record")))
    out = parts[0]
    for q in parts[1:]:
        out = out.unionByName(q)
    return out


def profile_ed_attendances(spark: SparkSession, folder: str) -> DataFrame:
    return _profile_one(spark, folder, "ed_attendances")


def profile_inpatient_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return _profile_one(spark, folder, "inpatient_episodes")


def profile_msk_referrals(spark: SparkSession, folder: str) -> DataFrame:
    return _profile_one(spark, folder, "msk_referrals")


def profile_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _profile_one(spark, folder, "observations")


# ---- estimates -------------------------------------------------------------------

def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_distinct_profile(profiler(spark, folder).x.tables)


def approx_numeric_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    vals = profiler(spark, folder).numeric_values()
    return A.approx_numeric_quantiles(vals)


def approx_entity_overlap(spark: SparkSession, folder: str) -> DataFrame:
    p = profiler(spark, folder)
    return A.approx_entity_overlap(spark, p.x.tables, p.x.patient_keys)


# ---- arrival and linkage of rows ---------------------------------------------------

def load_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How late attendance rows are loaded, per site and month."""
    files = find_extract_files(spark, folder, tables=("ed_attendances",))
    return I.load_delay_profile(read_extract(spark, files.paths["ed_attendances"]))


def practice_linkage_qa(spark: SparkSession, folder: str) -> DataFrame:
    """Whether patients' practices are known, and where the known ones are."""
    files = find_extract_files(spark, folder, tables=("patients", "practices"))
    return I.practice_linkage_qa(*(read_extract(spark, files.paths[t]) for t in ("patients", "practices")))


def resubmission_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How often each attendance was submitted and which columns changed from the first to the last time."""
    files = find_extract_files(spark, folder, tables=("ed_attendances",))
    return I.resubmission_profile(read_extract(spark, files.paths["ed_attendances"]))


def patient_demographics_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Age, sex and deprivation of the patients in each event table."""
    events = ("ed_attendances", "inpatient_episodes", "msk_referrals", "observations")
    files = find_extract_files(spark, folder, tables=(*events, "patients"))
    frames = {name: read_extract(spark, files.paths[name]) for name in (*events, "patients")}
    return I.patient_demographics_profile({name: frames[name] for name in events}, frames["patients"])


# ---- event sequences and codes ---------------------------------------------------------

# What names an event of each kind of care, and when it began.
CARE_EVENTS = {
    "ed_attendances": EventColumns("PatientHash", "AttendanceId", "ArrivalDateTime"),
    "inpatient_episodes": EventColumns("PatientHash", "SpellID", "AdmissionDate"),
    "msk_referrals": EventColumns("PatientHash", "ReferralId", "FirstMSKDate"),
}


def _extracts(spark: SparkSession, folder: str, tables) -> dict[str, DataFrame]:
    """The named tables in the given order."""
    files = find_extract_files(spark, folder, tables=tuple(tables))
    return {name: read_extract(spark, files.paths[name]) for name in tables}


def care_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Which kind of care event follows which in a patient's history, and how soon."""
    frames = _extracts(spark, folder, CARE_EVENTS)
    return transitions({name: (df, CARE_EVENTS[name]) for name, df in frames.items()})


def code_slot_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of diagnosis or procedure codes that share a record."""
    return union_all([slot_cooccurrence(name, df) for name, df in _extracts(spark, folder, CARE_EVENTS).items()])


# ---- given keys --------------------------------------------------------------------------

ORDER_EVENTS = {
    "orders": EventColumns("o_custkey", "o_orderkey", "o_orderdate"),
    "events": EventColumns("user_id", "event_id", "ts"),
}


def profile_with_keys(spark: SparkSession, folder: str, keys: dict[str, EventColumns], output_dir: str) -> DataFrame:
    """Write a whole profile of the tables with given keys; returns how many events entities have and how far apart, per table.

    Only these tables are read, and nothing depends on what their columns are called.
    """
    RUN.run_profile(spark, folder, output_dir, extracts=ExtractSet(spark, _extracts(spark, folder, keys), folder=folder, keys=keys))
    given = spark.createDataFrame([(t, k.entity, k.event, k.time) for t, k in keys.items()], "table string, entity_key string, event_key string, time_key string")
    sizes = RUN.read_section(spark, output_dir, "count_distributions").where("metric = 'events_per_entity'")
    totals = sizes.groupBy("table").agg(F.sum(F.col("count_value") * F.col("entity_n")).alias("events_n"))
    burden = RUN.read_section(spark, output_dir, "count_summaries").where("metric = 'events_per_entity'").select(
        "table", F.col("n").alias("entities_n"), F.col("mean").alias("mean_events"), F.col("median").alias("median_events"),
        F.col("max").cast("bigint").alias("max_events"), "n_gt_1", "pct_gt_1")
    gaps = RUN.read_section(spark, output_dir, "intervals").where("metric = 'event_gap_days'").select("table", F.col("n").alias("gaps_n"), F.col("median").alias("median_gap_days"))
    found = given.join(burden, "table", "left").join(totals, "table", "left").join(gaps, "table", "left")
    return found.fillna(0, ["entities_n", "events_n", "n_gt_1", "gaps_n"]).select(
        *given.columns, "entities_n", "events_n", "mean_events", "median_events", "max_events", "n_gt_1", "pct_gt_1", "gaps_n", "median_gap_days")


def profile_with_given_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per customer and events per user, without any key discovery."""
    return profile_with_keys(spark, folder, ORDER_EVENTS, work_folder(spark, "profile"))


# ---- comparison and audit of profiles ----------------------------------------------------

# Sections of an attendance profile that reviewers compare, the rows they look at and what those are known as.
RECONCILED = {
    "inventory": ("table_inventory", None),
    "schema": ("schema_profile", None),
    "key_qa": ("composite_key_qa", "patient_event_composite"),
    "count_summaries": ("attendances_per_patient", "attendances_per_patient"),
    "intervals": ("arrival_to_departure_minutes", "arrival_to_departure_minutes"),
    "temporal_qa": ("chronology_qa", None),
}


def reconcile_profiles(spark: SparkSession, folder: str, loaded_before: str = "2025-01-01") -> DataFrame:
    """Figures that differ between a stored profile of the attendances loaded before a day and one of all attendances."""
    table = "ed_attendances"
    attendances = _extracts(spark, folder, [table])[table]
    stored = []
    for part in (attendances.where(F.col("RecordLoadedAt") < F.lit(loaded_before).cast("timestamp_ntz")), attendances):
        stored.append(work_folder(spark, "profile"))
        extracts = ExtractSet(spark, {table: part}, folder=folder, keys={table: CARE_EVENTS[table]})
        RUN.run_profile(spark, folder, stored[-1], sections=tuple(RECONCILED), extracts=extracts)
    found = differences(spark, *stored, tuple(RECONCILED))
    known = F.create_map(*(F.lit(x) for name, (title, _) in RECONCILED.items() for x in (name, title)))
    kept = F.create_map(*(F.lit(x) for name, (_, item) in RECONCILED.items() if item for x in (name, item)))
    row = F.get("item", F.lit(0))
    item = F.when(F.col("section").isin("schema", "temporal_qa"), row).otherwise(F.col("table"))
    return found.where(kept[F.col("section")].isNull() | (kept[F.col("section")] == row)).select(
        known[F.col("section")].alias("section"), item.alias("item"), "figure", "earlier_value", "current_value")


# Sections with complete groups of counts: (known as, section, what names a group, the count).
COUNTED_GROUPS = (
    ("categorical_profile", "categorical", {"item": "column"}, "count"),
    ("seasonality_profile", "seasonality", {"item": "column", "dimension": "dimension"}, "count"),
    ("count_distribution", "count_distributions", {"item": "metric"}, "entity_n"),
    ("row_missingness", "row_missingness", {}, "row_n"),
)


def recoverable_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of suppressed counts, and whether a reader of the export could work them out from what is left."""
    p, parts = profiler(spark, folder), []
    for known, section, names, count in COUNTED_GROUPS:
        found = X.recoverable_groups(p.section(section), ["table", *names.values()], count, EXPORT_THRESHOLD)
        item, dimension = (F.col(names[k]) if k in names else F.lit(None).cast("string") for k in ("item", "dimension"))
        parts.append(found.select(F.lit(known).alias("section"), "table", item.alias("item"), dimension.alias("dimension"), "small_n", "hidden_total", "recoverable"))
    return union_all(parts)
