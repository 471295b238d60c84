"""A set of extract tables with its discovered metadata.

``ExtractSet`` holds the NaN-normalised raw DataFrames of a folder and
lazily derives what later plans need to know *before* they are built: the
column catalog, identifier candidates, families, resolved keys, accepted
date columns and the bound roles.  Each of these is a small aggregate (one
row per column or per table) computed by a Spark job and collected once;
the data itself never reaches the driver.  Analysis views are lazy
DataFrames; ``persist_views`` keeps them for a run that reads each view
many times.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.config import ProfileSettings
from cohortlens.functions.names import ROLE_TOKENS
from cohortlens.operators import catalog as C
from cohortlens.operators import overlap as O
from cohortlens.operators import roles as R
from cohortlens.operators import views as V
from cohortlens.operators.transitions import EventColumns
from cohortlens.sources.extracts import find_extract_files, read_extract

# Name token of the column recording when a row reached the warehouse; it orders
# submissions of one attendance when the attendance view keeps the first.
LOAD_ORDER_TOKENS = ("loaded",)

# Rows of a kept DataFrame that are worth a task of their own.
ROWS_PER_PARTITION = 50_000


@dataclass(frozen=True)
class ColumnInfo:
    table: str
    position: int
    column: str
    dtype: str
    kind: str
    rows: int
    non_missing_n: int
    unique_n: int | None
    date_tested: bool
    parsed_n: int | None


class ExtractSet:
    """Raw extract tables plus discovered metadata.

    ``keys`` names the entity, event and time columns of some tables. These
    take no part in key discovery: no column of theirs is scored or compared.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, DataFrame],
        settings: ProfileSettings = ProfileSettings(),
        folder: str | None = None,
        keys: dict[str, EventColumns] | None = None,
    ):
        self.spark = spark
        self.tables = dict(sorted(tables.items()))
        self.keys = keys or {}
        self.settings = settings
        self.folder = folder
        self._views: dict[str, DataFrame] = {}
        self._persisted: list[DataFrame] = []
        self._keep_views = False

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        tables=None,
        settings: ProfileSettings = ProfileSettings(),
    ) -> "ExtractSet":
        files = find_extract_files(spark, folder, tables=tables)
        frames = {name: read_extract(spark, path) for name, path in files.paths.items()}
        return cls(spark, frames, settings, folder)

    @property
    def names(self) -> list[str]:
        return list(self.tables)

    def types(self, table: str) -> dict[str, T.DataType]:
        return {f.name: f.dataType for f in self.tables[table].schema.fields}

    # ---- catalog -------------------------------------------------------
    def column_statistics(self) -> DataFrame:
        """Lazy catalog over every table (one aggregate pass per table)."""
        return C.column_statistics(self.tables)

    @cached_property
    def catalog_frame(self) -> DataFrame:
        """The catalog collected once and re-served as a small DataFrame."""
        rows = self.column_statistics().collect()
        return self.spark.createDataFrame(rows, C.CATALOG_SCHEMA)

    @cached_property
    def catalog(self) -> dict[str, list[ColumnInfo]]:
        out: dict[str, list[ColumnInfo]] = {t: [] for t in self.tables}
        for r in self.catalog_frame.orderBy("table", "position").collect():
            out[r["table"]].append(ColumnInfo(
                r["table"], r["position"], r["column"], r["dtype"], r["kind"], r["rows"],
                r["non_missing_n"], r["unique_n"], r["date_tested"], r["parsed_n"],
            ))
        return out

    def schema_columns(self) -> DataFrame:
        return R.schema_columns(self.spark, self.tables)

    # ---- identifiers ----------------------------------------------------
    def identifier_scores(self) -> DataFrame:
        return C.identifier_scores(self.catalog_frame)

    def identifier_candidates(self) -> DataFrame:
        found = C.identifier_candidates(self.identifier_scores(), self.settings)
        return found.where(~F.col("table").isin(*self.keys)) if self.keys else found

    @cached_property
    def candidates(self) -> dict[str, list[str]]:
        out: dict[str, list[str]] = {t: [] for t in self.tables}
        if set(self.tables) <= set(self.keys):
            return out
        for r in self.identifier_candidates().orderBy("table", "rank").collect():
            out[r["table"]].append(r["column"])
        return out

    # ---- families and roles --------------------------------------------
    @cached_property
    def families(self) -> dict[str, str]:
        return {r["table"]: r["family"] for r in R.classify_tables(self.schema_columns()).collect()}

    @cached_property
    def roles(self) -> dict[tuple[str, str], str | None]:
        """Column per (table, role); the role 'load_order' tells which of repeated rows came first."""
        bound = R.bind_roles(self.schema_columns(), (*ROLE_TOKENS, ("load_order", LOAD_ORDER_TOKENS)))
        return {(r["table"], r["role"]): r["column"] for r in bound.collect()}

    @cached_property
    def closest_roles(self) -> dict[str, dict[str, str | None]]:
        """Column per table and role, no column in two roles."""
        out = {t: dict.fromkeys(role for role, _ in ROLE_TOKENS) for t in self.tables}
        for r in R.bind_closest_roles(self.schema_columns()).collect():
            out[r["table"]][r["role"]] = r["column"]
        return out

    def role(self, table: str, role: str) -> str | None:
        return self.roles[table, role]

    def load_order_column(self, table: str) -> str | None:
        return self.roles[table, "load_order"]

    # ---- keys -----------------------------------------------------------
    def identifier_overlap(self) -> DataFrame:
        return O.identifier_overlap(self.spark, self.tables, {t: c for t, c in self.candidates.items() if c})

    def table_names_frame(self) -> DataFrame:
        return self.spark.createDataFrame([(t,) for t in self.tables], "table string")

    def resolve_entity_keys(self) -> DataFrame:
        cands = self.identifier_candidates()
        if not any(self.candidates.values()):
            return self.table_names_frame().select(
                "table", F.lit(None).cast("string").alias("patient_key"), F.lit(None).cast("double").alias("total_score")
            )
        overlap = self.spark.createDataFrame(self.identifier_overlap().collect(), _OVERLAP_SCHEMA)
        return O.resolve_entity_keys(self.table_names_frame(), cands, overlap)

    @cached_property
    def patient_keys(self) -> dict[str, str | None]:
        given = {t: k.entity for t, k in self.keys.items()}
        if set(self.tables) <= set(given):
            return given
        return {r["table"]: r["patient_key"] for r in self.resolve_entity_keys().collect()} | given

    def families_frame(self) -> DataFrame:
        return self.spark.createDataFrame(list(self.families.items()), "table string, family string")

    def patient_keys_frame(self) -> DataFrame:
        return self.spark.createDataFrame(list(self.patient_keys.items()), "table string, patient_key string")

    def resolve_event_keys(self) -> DataFrame:
        return O.resolve_event_keys(
            self.schema_columns(), self.families_frame(), self.identifier_candidates(), self.patient_keys_frame()
        )

    @cached_property
    def event_keys(self) -> dict[str, str | None]:
        given = {t: k.event for t, k in self.keys.items()}
        if set(self.tables) <= set(given):
            return given
        return {r["table"]: r["event_key"] for r in self.resolve_event_keys().collect()} | given

    def table_keys_frame(self) -> DataFrame:
        rows = [(t, self.families[t], self.patient_keys.get(t), self.event_keys.get(t)) for t in self.tables]
        return self.spark.createDataFrame(rows, "table string, family string, patient_key string, event_key string")

    def excluded(self, table: str) -> set[str]:
        """Columns kept out of value profiles: the keys and every identifier candidate."""
        out = set(self.candidates.get(table, []))
        for k in (self.patient_keys.get(table), self.event_keys.get(table)):
            if k:
                out.add(k)
        return out

    # ---- dates ----------------------------------------------------------
    @cached_property
    def date_columns(self) -> dict[str, list[str]]:
        """Accepted date columns per table, in source order."""
        out: dict[str, list[str]] = {t: [] for t in self.tables}
        for r in C.date_candidates(self.catalog_frame, self.settings).where("is_date").collect():
            out[r["table"]].append(r["column"])
        for t, given in self.keys.items():
            if given.time not in out[t]:
                out[t].append(given.time)
        for t in out:
            order = {c: i for i, c in enumerate(self.tables[t].columns)}
            out[t].sort(key=order.__getitem__)
        return out

    # ---- views ----------------------------------------------------------
    def populated(self, table: str) -> DataFrame:
        """Rows that are not fully blank."""
        return V.drop_blank_rows(self.tables[table])

    def view(self, table: str) -> DataFrame:
        """Analysis view of a table according to its family (kept once views are kept)."""
        if table in self._views:
            return self._views[table]
        df = self.tables[table]
        family = self.families[table]
        if family == "inpatient":
            key = self.event_keys.get(table)
            start = self.role(table, "episode_start")
            view = V.inpatient_view(df, key, start) if key else V.drop_blank_rows(df)
        elif family == "ed":
            key = self.event_keys.get(table)
            loaded = self.load_order_column(table)
            view = V.attendance_view(df, key, loaded) if key else V.drop_duplicate_rows(df)
        elif family == "pathway":
            view = V.pathway_view(df)
        else:
            view = V.generic_view(df)
        if self._keep_views:
            view = self.keep(view, max((c.rows for c in self.catalog[table]), default=0))
            self._views[table] = view
        return view

    def keep_views(self) -> bool:
        """Keep each analysis view (memory, then disk) from the first job that reads it.

        Every section reads the views, so work that builds many sections
        computes each view once.  Returns False when views were already
        kept, so only the caller that started keeping them releases them.
        """
        if self._keep_views:
            return False
        self._keep_views = True
        return True

    def persist_views(self) -> bool:
        """Keep every analysis view now (lazily materialised); see :meth:`keep_views`."""
        started = self.keep_views()
        for t in self.tables:
            self.view(t)
        return started

    def keep(self, df: DataFrame, rows: int | None = None) -> DataFrame:
        """Keep an intermediate that several branches of a plan read, while views are kept.

        Spark matches cached data by plan, so a later job building the same
        intermediate reads the kept copy.  Released with the views.

        ``rows`` is about how many rows were read for it: few are kept in few
        partitions, because every later read starts a task for each.
        """
        if not self._keep_views:
            return df
        if rows is not None:
            df = df.coalesce(max(1, -(-rows // ROWS_PER_PARTITION)))
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(kept)
        return kept

    def release(self) -> None:
        self._keep_views = False
        for v in self._persisted:
            v.unpersist()
        self._persisted.clear()
        self._views.clear()


_OVERLAP_SCHEMA = T.StructType([
    T.StructField("left_table", T.StringType()),
    T.StructField("left_column", T.StringType()),
    T.StructField("right_table", T.StringType()),
    T.StructField("right_column", T.StringType()),
    T.StructField("left_n", T.LongType()),
    T.StructField("right_n", T.LongType()),
    T.StructField("overlap_n", T.LongType()),
    T.StructField("share", T.DoubleType()),
])
