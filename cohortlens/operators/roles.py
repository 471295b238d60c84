"""Name-driven metadata: table families and role binding.

Both read only column names, so they run over the schema catalog
(``table, position, column``) that the tables' schemas yield.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.names import (
    ED_SUBSTRINGS, FAMILY_MIN_SUBSTRINGS, INPATIENT_EXACT_NAMES, PATHWAY_SUBSTRINGS, ROLE_TOKENS,
)

SCHEMA_COLUMNS = T.StructType([
    T.StructField("table", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("column", T.StringType(), False),
    T.StructField("dtype", T.StringType(), False),
])


def schema_columns(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and source column, from the tables' schemas."""
    rows = [
        (name, i, f.name, f.dataType.simpleString())
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, SCHEMA_COLUMNS)


def classify_tables(columns: DataFrame) -> DataFrame:
    """Family of each table from its lower-case column names.

    inpatient: names exactly ``spellid`` and ``episodeid``; else ed: at least
    two of the ED substrings occur in some name; else pathway: at least two of
    the pathway substrings; else generic.  A substring counts once however
    many names hold it.
    """
    low = F.lower(F.col("column"))

    def present(cond):
        return F.max(cond.cast("int"))

    aggs = [present(low == n).alias(f"x_{n}") for n in INPATIENT_EXACT_NAMES]
    aggs += [present(low.contains(t)).alias(f"e_{t}") for t in ED_SUBSTRINGS]
    aggs += [present(low.contains(t)).alias(f"p_{t}") for t in PATHWAY_SUBSTRINGS]
    flags = columns.groupBy("table").agg(*aggs)
    inpatient = reduce(lambda a, b: a & b, [F.col(f"x_{n}") == 1 for n in INPATIENT_EXACT_NAMES])
    ed_hits = reduce(lambda a, b: a + b, [F.col(f"e_{t}") for t in ED_SUBSTRINGS])
    pw_hits = reduce(lambda a, b: a + b, [F.col(f"p_{t}") for t in PATHWAY_SUBSTRINGS])
    family = (
        F.when(inpatient, F.lit("inpatient"))
        .when(ed_hits >= FAMILY_MIN_SUBSTRINGS, F.lit("ed"))
        .when(pw_hits >= FAMILY_MIN_SUBSTRINGS, F.lit("pathway"))
        .otherwise(F.lit("generic"))
    )
    return flags.select("table", family.alias("family"))


def bind_closest_roles(columns: DataFrame, roles=ROLE_TOKENS) -> DataFrame:
    """(table, role, column) where each column serves one role only: the one with the most tokens that its name holds.

    So a `FirstReferralDate` is a referral date and no first contact. Of several columns a role takes the first in source order; roles
    without a column have no row.
    """
    wanted = F.array(*(F.struct(F.lit(i).alias("number"), F.lit(role).alias("role"), F.array(*map(F.lit, tokens)).alias("tokens")) for i, (role, tokens) in enumerate(roles)))
    name = F.lower("column")
    fitting = F.filter(wanted, lambda role: F.forall(role["tokens"], lambda token: name.contains(token)))
    ranked = F.transform(fitting, lambda role: F.struct((-F.size(role["tokens"])).alias("few"), role["number"].alias("number"), role["role"].alias("role")))
    return columns.select("table", "position", "column", F.array_min(ranked)["role"].alias("role")).where("role is not null").groupBy("table", "role").agg(F.min_by("column", "position").alias("column"))


def bind_roles(columns: DataFrame, roles=ROLE_TOKENS) -> DataFrame:
    """Column playing each role per table: first in source order holding every token; null if none."""
    role_structs = F.array(*[
        F.struct(F.lit(role).alias("role"), F.array(*[F.lit(t) for t in tokens]).alias("tokens"))
        for role, tokens in roles
    ])
    per_table = columns.select("table").distinct().select("table", F.explode(role_structs).alias("r"))
    per_table = per_table.select("table", "r.role", "r.tokens")
    cand = columns.select("table", "position", "column").join(per_table, "table")
    matches = cand.where(
        F.forall("tokens", lambda t: F.lower(F.col("column")).contains(t))
    ).groupBy("table", "role").agg(F.min_by("column", "position").alias("column"))
    return per_table.select("table", "role").join(matches, ["table", "role"], "left").select("table", "role", "column")
