"""Profile sections over a whole extract set.

``Profiler`` routes every table by family and composes the operators into
the 22 profile sections.  Each method returns one DataFrame over all (or
the requested) tables; sections that no table produces come back empty
with their declared schema, so written profiles always hold every section.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions import dates as D
from cohortlens.functions.names import ID_TOKENS, INPATIENT_EXACT_NAMES, has_any
from cohortlens.functions.stats import INTERVAL_STAT_COLUMNS, STAT_COLUMNS
from cohortlens.operators import burden as B
from cohortlens.operators import catalog as C
from cohortlens.operators import dependence as DEP
from cohortlens.operators import marginals as M
from cohortlens.operators import missingness as MS
from cohortlens.operators import overlap as O
from cohortlens.operators import quality as Q
from cohortlens.operators import temporal as TM
from cohortlens.operators import views as V
from cohortlens.operators.transitions import events
from cohortlens.plans.context import ExtractSet

SECTION_NAMES = (
    "inventory", "schema", "keys", "key_qa", "anomaly_candidates", "count_summaries",
    "count_distributions", "numeric", "categorical", "dates", "intervals", "temporal_qa", "slots",
    "seasonality", "within_patient_consistency", "row_missingness", "missingness_pairs",
    "missingness_patterns", "numeric_correlations", "categorical_associations", "categorical_joint",
    "cross_table_relationships",
)


def _schema(spec: str) -> T.StructType:
    return T._parse_datatype_string(spec)


_STATS = ", ".join(f"{c} {'bigint' if c.endswith('_n') or c == 'n' else 'double'}" for c in STAT_COLUMNS)
_ISTATS = ", ".join(f"{c} {'bigint' if c.endswith('_n') or c == 'n' else 'double'}" for c in INTERVAL_STAT_COLUMNS)

SECTION_SCHEMAS = {
    "inventory": "table string, rows_raw bigint, columns int, exact_duplicate_rows bigint, fully_blank_rows bigint, "
                 "patient_key string, unique_patients_raw bigint, missing_patient_key_n bigint, event_key string, "
                 "unique_events_raw bigint, missing_event_key_n bigint",
    "schema": "table string, position int, column string, dtype string, non_missing_n bigint, missing_n bigint, "
              "missing_pct double, unique_n bigint",
    "keys": "table string, family string, patient_key string, event_key string",
    "key_qa": "table string, left_key string, right_key string, relationship string, left_entities_n bigint, "
              "left_linked_to_one_right_n bigint, left_linked_to_multiple_right_n bigint, max_right_per_left bigint, "
              "duplicate_id_values_n bigint, rows_with_repeated_id_n bigint, max_rows_per_id bigint, "
              "joint_combinations_n bigint, combinations_gt_1_n bigint, max_rows_per_combination bigint",
    "anomaly_candidates": "table string, anomaly_type string, column string, value double, count bigint, "
                          "reference_q1 double, reference_q3 double, reference_iqr double, reference_gap bigint",
    "count_summaries": f"table string, metric string, entity_type string, {_STATS}, n_gt_1 bigint, pct_gt_1 double",
    "count_distributions": "table string, metric string, entity_type string, count_value bigint, entity_n bigint, "
                           "pct_entities double",
    "numeric": f"table string, column string, {_STATS}",
    "categorical": "table string, column string, value string, count bigint, pct double, profile_mode string, "
                   "column_unique_n bigint",
    "dates": "table string, column string, parse_mode string, source_populated_n bigint, parsed_n bigint, "
             "parse_fail_n bigint, parse_success_pct double, min timestamp_ntz, max timestamp_ntz",
    "intervals": f"table string, metric string, available_n bigint, valid_n bigint, {_ISTATS}",
    "temporal_qa": "table string, check string, count bigint",
    "slots": "table string, group string, slot int, column string, populated_n bigint, populated_pct double, "
             "unique_n bigint",
    "seasonality": "table string, column string, dimension string, value string, count bigint, pct double",
    "within_patient_consistency": "table string, column string, patients_with_multiple_values_n bigint, "
                                  "patients_profiled_n bigint, pct_with_multiple_values double",
    "row_missingness": "table string, missing_columns_per_row int, row_n bigint, pct_rows double",
    "missingness_pairs": "table string, left_column string, right_column string, rows bigint, left_missing_n bigint, "
                         "right_missing_n bigint, both_missing_n bigint, left_only_missing_n bigint, "
                         "right_only_missing_n bigint, both_present_n bigint, missingness_phi double",
    "missingness_patterns": "table string, pattern string, count bigint, pct double",
    "numeric_correlations": "table string, left_column string, right_column string, n bigint, pearson_r double, "
                            "spearman_rho double",
    "categorical_associations": "table string, left_column string, right_column string, n bigint, left_levels bigint, "
                                "right_levels bigint, chi_square double, cramers_v double",
    "categorical_joint": "table string, left_column string, right_column string, left_value string, right_value string, "
                         "count bigint, joint_pct double, right_given_left_pct double, left_given_right_pct double, "
                         "cramers_v double",
    "cross_table_relationships": "left_table string, left_patient_key string, left_unique_patients bigint, "
                                 "right_table string, right_patient_key string, right_unique_patients bigint, "
                                 "overlap_n bigint, left_coverage_pct double, right_coverage_pct double, jaccard double",
}


def conform(df: DataFrame | None, section: str, spark) -> DataFrame:
    """Cast/align a section to its declared schema (missing columns as nulls); empty when None."""
    schema = _schema(SECTION_SCHEMAS[section])
    if df is None:
        return spark.createDataFrame([], schema)
    cols = []
    have = set(df.columns)
    for f in schema.fields:
        c = F.col(f"`{f.name}`") if f.name in have else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _union(frames):
    return TM.union_all(list(frames))


class Profiler:
    """Every profile section of an :class:`ExtractSet`, routed by table family."""

    def __init__(self, extracts: ExtractSet, tables: list[str] | None = None):
        self.x = extracts
        self.spark = extracts.spark
        self.settings = extracts.settings
        self.tables = list(tables) if tables else extracts.names

    # ---- metadata ------------------------------------------------------
    def family(self, t: str) -> str:
        return self.x.families[t]

    def exact_column(self, t: str, lower_name: str) -> str | None:
        return next((c for c in self.x.tables[t].columns if c.lower() == lower_name), None)

    def is_event_table(self, t: str) -> bool:
        """Tables holding several events per patient: an identifier-named event key."""
        k = self.x.event_keys.get(t)
        return bool(k) and has_any(k, ID_TOKENS) and bool(self.x.patient_keys.get(t))

    @cached_property
    def view_counts(self) -> dict[str, dict[str, tuple[int, int, int]]]:
        """Per table and column of the view: (rows, non_missing_n, unique_n).

        ``unique_n`` is exact for numbered slots and wherever it is within the
        limits that sections compare it with; above them it is a lower bound.
        """
        limit = max(self.settings.consistency_max_unique, self.settings.max_dependency_levels)
        shares = {t: self._value_shares(t, limit) for t in self.tables}
        out: dict[str, dict[str, tuple[int, int, int]]] = {t: {} for t in self.tables}

        def count(parts: list[DataFrame]) -> None:
            for r in reduce(DataFrame.unionByName, parts).collect():
                out[r["table"]][r["column"]] = (r["rows"], r["non_missing_n"], r["unique_n"])

        count([M.view_column_counts(t, self.x.view(t), shares[t]) for t in self.tables])
        unsure = {t: [c for c in shares[t] if c in out[t] and out[t][c][2] <= limit] for t in self.tables}
        if any(unsure.values()):
            count([M.view_column_counts(t, self.x.view(t).select(*(F.col(f"`{c}`") for c in cols))) for t, cols in unsure.items() if cols])
        return out

    def _value_shares(self, t: str, limit: int) -> dict[str, int]:
        """Columns with far more distinct values than ``limit``: one in how many still leaves about 50 times as many."""
        slots = {name for name, _, _ in M.slot_columns(self.x.tables[t].columns)}
        found = {c.column: (c.unique_n or 0) // (50 * max(limit, 1)) for c in self.x.catalog[t] if c.column not in slots}
        return {column: share for column, share in found.items() if share > 1}

    def view_counts_frame(self) -> DataFrame:
        rows = [(t, c, *v) for t, cols in self.view_counts.items() for c, v in cols.items()]
        return self.spark.createDataFrame(rows, "table string, column string, rows bigint, non_missing_n bigint, unique_n bigint")

    def kinds(self, t: str) -> dict[str, str]:
        return {f.name: C.column_kind(f.dataType) for f in self.x.tables[t].schema.fields}

    def numeric_columns(self, t: str) -> list[str]:
        ex = self.x.excluded(t)
        vc = self.view_counts[t]
        return [c for c, k in self.kinds(t).items() if k == "numeric" and c not in ex and vc.get(c, (0, 0, 0))[1] > 0]

    def categorical_columns(self, t: str) -> list[str]:
        ex = self.x.excluded(t)
        vc = self.view_counts[t]
        return [
            c for c, k in self.kinds(t).items()
            if k in ("text", "boolean", "temporal", "other") and c not in ex and vc.get(c, (0, 0, 0))[1] > 0
        ]

    def instants(self, t: str, columns: list[str] | None = None) -> dict[str, Column]:
        types = self.x.types(t)
        cols = self.x.date_columns[t] if columns is None else columns
        return {c: D.as_instant(F.col(f"`{c}`"), types[c]) for c in cols}

    def populated(self, t: str) -> DataFrame:
        return V.drop_blank_rows(self.x.tables[t])

    def raw_rows(self, tables: list[str]) -> int:
        return sum(max((c.rows for c in self.x.catalog[t]), default=0) for t in tables)

    # ---- discovery sections --------------------------------------------
    def inventory(self) -> DataFrame:
        return conform(_union(
            Q.table_inventory(t, self.x.tables[t], self.x.patient_keys.get(t), self.x.event_keys.get(t))
            for t in self.tables
        ), "inventory", self.spark)

    def schema(self) -> DataFrame:
        cat = self.x.catalog_frame.where(F.col("table").isin(self.tables))
        return conform(C.schema_profile(cat), "schema", self.spark)

    def keys(self) -> DataFrame:
        return conform(self.x.table_keys_frame().where(F.col("table").isin(self.tables)), "keys", self.spark)

    def dates(self) -> DataFrame:
        cat = self.x.catalog_frame.where(F.col("table").isin(self.tables))
        return conform(C.date_profile(cat, self.settings), "dates", self.spark)

    # ---- key checks -----------------------------------------------------
    def key_uniqueness(self) -> DataFrame | None:
        return _union(
            Q.key_uniqueness_qa(t, self.x.tables[t], self.x.event_keys[t])
            for t in self.tables if self.is_event_table(t)
        )

    def nesting(self) -> DataFrame | None:
        out = []
        for t in self.tables:
            spell, pk = self.exact_column(t, INPATIENT_EXACT_NAMES[0]), self.x.patient_keys.get(t)
            if self.family(t) == "inpatient" and spell and pk:
                out.append(Q.nesting_qa(t, self.populated(t), spell, pk, "spell_to_patient"))
        return _union(out)

    def composite(self) -> DataFrame | None:
        out = []
        for t in self.tables:
            pk, ek = self.x.patient_keys.get(t), self.x.event_keys.get(t)
            if self.family(t) == "ed" and pk and ek:
                out.append(Q.composite_key_qa(t, V.drop_duplicate_rows(self.x.tables[t]), pk, ek))
        return _union(out)

    def key_qa(self) -> DataFrame:
        return conform(_union([self.key_uniqueness(), self.nesting(), self.composite()]), "key_qa", self.spark)

    def events(self, t: str) -> DataFrame:
        """Events of a table by its given keys; burden and gaps both read them, so they are kept."""
        return self.x.keep(events(self.x.tables[t], self.x.keys[t]), self.raw_rows([t]))

    # ---- burden ---------------------------------------------------------
    def burden_counts(self, metrics: set[str] | None = None) -> DataFrame | None:
        out = []
        for t in self.tables:
            fam, pk = self.family(t), self.x.patient_keys.get(t)
            if fam == "pathway" and pk:
                ref = self.x.closest_roles[t]["referral_id"]
                out.append(("referrals_or_rows_per_patient",
                            lambda t=t, pk=pk, ref=ref: B.per_entity_counts(t, self.x.view(t), pk, ref, "referrals_or_rows_per_patient", "patient")))
            if fam == "ed" and pk:
                ek = self.x.event_keys.get(t)
                out.append(("attendances_per_patient",
                            lambda t=t, pk=pk, ek=ek: B.per_entity_counts(t, self.x.view(t), pk, ek, "attendances_per_patient", "patient")))
            if fam == "inpatient":
                spell = self.exact_column(t, INPATIENT_EXACT_NAMES[0])
                episode = self.exact_column(t, INPATIENT_EXACT_NAMES[1])
                if pk and spell:
                    out.append(("spells_per_patient",
                                lambda t=t, pk=pk, spell=spell: B.per_entity_counts(t, self.populated(t), pk, spell, "spells_per_patient", "patient", True)))
                if spell and episode:
                    out.append(("episodes_per_spell",
                                lambda t=t, spell=spell, episode=episode: B.per_entity_counts(t, self.populated(t), spell, episode, "episodes_per_spell", "spell", True)))
            if t in self.x.keys:
                out.append(("events_per_entity", lambda t=t: B.per_entity_counts(t, self.events(t), "entity", "event", "events_per_entity", "entity")))
        return _union(f() for name, f in out if metrics is None or name in metrics)

    def _kept_burden(self, metrics: set[str] | None) -> DataFrame | None:
        """Per-entity counts; summaries and full distributions both read them, so they are kept."""
        counts = self.burden_counts(metrics)
        return None if counts is None else self.x.keep(counts, self.raw_rows(self.tables))

    def count_summaries(self, metrics: set[str] | None = None) -> DataFrame:
        counts = self._kept_burden(metrics)
        return conform(B.burden_profile(counts) if counts is not None else None, "count_summaries", self.spark)

    def count_distributions(self, metrics: set[str] | None = None) -> DataFrame:
        counts = self._kept_burden(metrics)
        return conform(B.count_distribution(counts) if counts is not None else None, "count_distributions", self.spark)

    # ---- intervals and chronology ---------------------------------------
    def interval_rows(self, metrics: set[str] | None = None) -> DataFrame | None:
        out = []

        def want(m):
            return metrics is None or m in metrics

        for t in self.tables:
            fam, pk = self.family(t), self.x.patient_keys.get(t)
            types = self.x.types(t)
            roles = self.x.closest_roles[t]
            if fam == "pathway":
                view = self.x.view(t)
                inst = {r: D.as_instant(F.col(f"`{roles[r]}`"), types[roles[r]]) for r in ("referral_date", "first_contact", "last_contact") if roles[r]}
                pairs = [("referral_to_first_days", "referral_date", "first_contact"),
                         ("first_to_last_days", "first_contact", "last_contact"),
                         ("referral_to_last_days", "referral_date", "last_contact")]
                metrics_t = [(m, D.days_between(inst[a], inst[b])) for m, a, b in pairs if a in inst and b in inst and want(m)]
                if metrics_t:
                    out.append(TM.interval_rows(t, metrics_t, view))
                if pk and "referral_date" in inst and want("repeat_referral_gap_days"):
                    base = view.select(F.col(f"`{pk}`").alias("__e"), inst["referral_date"].alias("__t"))
                    gaps = TM.repeat_gaps(base, "__e", "__t")
                    out.append(TM.interval_rows(t, [("repeat_referral_gap_days", F.col("gap"))], gaps))
            if fam == "ed":
                view = self.x.view(t)
                arr, dep = roles["arrival"], roles["departure"]
                arr_i = D.as_instant(F.col(f"`{arr}`"), types[arr]) if arr else None
                if arr and dep and want("arrival_to_departure_minutes"):
                    dep_i = D.as_instant(F.col(f"`{dep}`"), types[dep])
                    out.append(TM.interval_rows(t, [("arrival_to_departure_minutes", D.minutes_between(arr_i, dep_i))], view))
                if pk and arr and want("repeat_attendance_gap_days"):
                    base = view.select(F.col(f"`{pk}`").alias("__e"), arr_i.alias("__t"))
                    gaps = TM.repeat_gaps(base, "__e", "__t")
                    out.append(TM.interval_rows(t, [("repeat_attendance_gap_days", F.col("gap"))], gaps))
            if fam == "inpatient" and want("spell_los_days"):
                spell = self.exact_column(t, INPATIENT_EXACT_NAMES[0])
                adm, dis = roles["admission"], roles["discharge"]
                if spell and adm and dis:
                    span = TM.parent_span(
                        self.populated(t).select(
                            F.col(f"`{spell}`").alias("__p"),
                            D.as_instant(F.col(f"`{adm}`"), types[adm]).alias("__a"),
                            D.as_instant(F.col(f"`{dis}`"), types[dis]).alias("__d"),
                        ), "__p", "__a", "__d")
                    out.append(TM.interval_rows(t, [("spell_los_days", D.days_between(F.col("span_start"), F.col("span_end")))], span))
            if t in self.x.keys and want("event_gap_days"):
                out.append(TM.interval_rows(t, [("event_gap_days", F.col("gap"))], TM.repeat_gaps(self.events(t), "entity", "time")))
        return _union(out)

    def intervals(self, metrics: set[str] | None = None) -> DataFrame:
        rows = self.interval_rows(metrics)
        return conform(TM.interval_profile(rows) if rows is not None else None, "intervals", self.spark)

    def temporal_qa(self) -> DataFrame:
        out = []
        for t in self.tables:
            fam = self.family(t)
            types = self.x.types(t)
            roles = self.x.closest_roles[t]

            def inst(role):
                c = roles[role]
                return D.as_instant(F.col(f"`{c}`"), types[c]).alias(role)

            if fam == "pathway":
                need = ("referral_date", "first_contact", "last_contact")
                have = [r for r in need if roles[r]]
                frame = self.x.view(t).select(*[inst(r) for r in have])
                checks = [(n, a, b) for n, a, b in (
                    ("first_before_referral", "first_contact", "referral_date"),
                    ("last_before_first", "last_contact", "first_contact"),
                    ("last_before_referral", "last_contact", "referral_date"),
                ) if a in have and b in have]
                out.append(TM.chronology_counts(t, frame, checks))
            elif fam == "inpatient":
                need = ("admission", "discharge", "episode_start", "episode_end")
                have = [r for r in need if roles[r]]
                frame = self.populated(t).select(*[inst(r) for r in have])
                checks = [(n, a, b) for n, a, b in (
                    ("discharge_before_admission", "discharge", "admission"),
                    ("episode_end_before_start", "episode_end", "episode_start"),
                    ("episode_start_before_admission", "episode_start", "admission"),
                    ("episode_end_after_discharge", "discharge", "episode_end"),
                ) if a in have and b in have]
                out.append(TM.chronology_counts(t, frame, checks))
            elif fam == "ed":
                have = [r for r in ("arrival", "departure") if roles[r]]
                frame = self.x.view(t).select(*[inst(r) for r in have])
                checks = [("departure_before_arrival", "departure", "arrival")] if len(have) == 2 else []
                out.append(TM.chronology_counts(t, frame, checks))
        return conform(_union(out), "temporal_qa", self.spark)

    # ---- marginals ------------------------------------------------------
    def numeric_values(self) -> DataFrame | None:
        return _union(
            M.numeric_values(t, self.x.view(t), cols) for t in self.tables if (cols := self.numeric_columns(t))
        )

    def numeric(self) -> DataFrame:
        vals = self.numeric_values()
        return conform(M.numeric_profile(vals) if vals is not None else None, "numeric", self.spark)

    def numeric_anomalies(self) -> DataFrame | None:
        vals = self.numeric_values()
        if vals is None:
            return None
        return M.numeric_anomalies(vals, M.numeric_profile(vals), self.settings.anomaly_iqr_multiple)

    def year_anomalies(self) -> DataFrame | None:
        out = []
        for t in self.tables:
            cols = [c for c in self.x.date_columns[t] if "birth" not in c.lower() and "death" not in c.lower()]
            out.append(TM.year_anomalies(t, self.x.view(t), self.instants(t, cols), self.settings.anomaly_year_gap))
        return _union(out)

    def anomaly_candidates(self) -> DataFrame:
        return conform(_union([self.numeric_anomalies(), self.year_anomalies()]), "anomaly_candidates", self.spark)

    def categorical(self) -> DataFrame:
        parts = [M.categorical_values(t, self.x.view(t), cols) for t in self.tables if (cols := self.categorical_columns(t))]
        vals = _union(parts)
        out = None if vals is None else M.categorical_profile_of(
            self.x.keep(M.categorical_frequencies(vals), self.raw_rows(self.tables)), self.settings.categorical_full_max_unique, self.settings.top_n
        )
        return conform(out, "categorical", self.spark)

    def seasonality(self) -> DataFrame:
        return conform(_union(
            TM.seasonality(t, self.x.view(t), self.instants(t)) for t in self.tables
        ), "seasonality", self.spark)

    def slots(self) -> DataFrame:
        counts = self.view_counts_frame()
        return conform(_union(
            M.slot_occupancy(t, counts, M.slot_columns(self.x.tables[t].columns)) for t in self.tables
        ), "slots", self.spark)

    def consistency_columns(self, t: str) -> list[str]:
        pk = self.x.patient_keys.get(t)
        ex = self.x.excluded(t)
        vc = self.view_counts[t]
        return [
            c for c in self.x.tables[t].columns
            if c != pk and c not in ex and self.kinds(t)[c] != "nested"
            and vc.get(c, (0, 0, 0))[2] <= self.settings.consistency_max_unique
        ]

    def within_patient_consistency(self) -> DataFrame:
        return conform(_union(
            M.within_entity_consistency(t, self.x.view(t), self.x.patient_keys[t], self.consistency_columns(t))
            for t in self.tables if self.is_event_table(t)
        ), "within_patient_consistency", self.spark)

    # ---- missingness ----------------------------------------------------
    def _patterns(self, t: str) -> DataFrame:
        """Missingness pattern table of a view; three sections read it, so it is kept."""
        return self.x.keep(MS.pattern_table(self.x.view(t)), self.raw_rows([t]))

    def view_rows(self, t: str) -> int:
        """Rows of a table's analysis view, from the view counts."""
        vc = self.view_counts[t]
        return next(iter(vc.values()))[0] if vc else 0

    def row_missingness(self) -> DataFrame:
        return conform(_union(
            MS.row_missingness(t, self._patterns(t), len(self.x.tables[t].columns), self.view_rows(t))
            for t in self.tables
        ), "row_missingness", self.spark)

    def missingness_patterns(self) -> DataFrame:
        return conform(_union(
            MS.missingness_patterns(t, self._patterns(t), self.x.tables[t].columns,
                                    self.settings.max_missingness_patterns, self.view_rows(t))
            for t in self.tables
        ), "missingness_patterns", self.spark)

    def missingness_pairs(self) -> DataFrame:
        out = []
        for t in self.tables:
            cols = self.x.tables[t].columns
            vc = self.view_counts[t]
            rows = next(iter(vc.values()))[0] if vc else 0
            missing = [rows - vc.get(c, (rows, 0, 0))[1] for c in cols]
            pos = MS.pick_missingness_columns(cols, missing, rows, self.settings.max_missingness_columns)
            out.append(MS.missingness_pairs(t, self._patterns(t), cols, pos))
        return conform(_union(out), "missingness_pairs", self.spark)

    # ---- dependence -----------------------------------------------------
    def numeric_correlations(self) -> DataFrame:
        return conform(_union(
            DEP.numeric_correlations(
                t, self.x.view(t), self.numeric_columns(t)[: self.settings.max_dependency_numeric_columns],
                self.settings.min_pairwise_n,
            ) for t in self.tables
        ), "numeric_correlations", self.spark)

    def association_columns(self, t: str) -> list[str]:
        first = self.categorical_columns(t)[: self.settings.max_dependency_categorical_columns]
        vc = self.view_counts[t]
        return [c for c in first if vc[c][2] <= self.settings.max_dependency_levels]

    def contingency_cells(self) -> DataFrame | None:
        """Pair cell counts; associations and joint tables both read them, so they are kept."""
        cells = _union(DEP.contingency_cells(t, self.x.view(t), self.association_columns(t)) for t in self.tables)
        return None if cells is None else self.x.keep(cells, self.raw_rows(self.tables))

    def categorical_associations(self) -> DataFrame:
        cells = self.contingency_cells()
        out = None if cells is None else DEP.categorical_associations(cells, self.settings.min_pairwise_n)
        return conform(out, "categorical_associations", self.spark)

    def categorical_joint(self) -> DataFrame:
        cells = self.contingency_cells()
        if cells is None:
            return conform(None, "categorical_joint", self.spark)
        assoc = DEP.categorical_associations(cells, self.settings.min_pairwise_n)
        return conform(DEP.categorical_joint(
            cells, assoc, self.settings.max_joint_dependency_pairs, self.settings.min_cramers_v_for_joint_profile
        ), "categorical_joint", self.spark)

    # ---- cross-table ----------------------------------------------------
    def cross_table_relationships(self) -> DataFrame:
        keys = {t: k for t, k in self.x.patient_keys.items() if k and t in self.tables}
        if len(keys) < 2:
            return conform(None, "cross_table_relationships", self.spark)
        return conform(O.entity_overlap(self.spark, self.x.tables, keys), "cross_table_relationships", self.spark)

    def section(self, name: str) -> DataFrame:
        return getattr(self, name)()
