"""Analysis views: each table at its proper grain.

* exact duplicate rows collapse to one (nulls compare equal);
* fully blank rows are dropped (inpatient);
* one row per event key is kept, the first by an ordering column.

"First per key" is an aggregate, not a window: ``min_by`` of the whole row
ordered by ``(ordering is null, ordering, row hash)``.  The aggregate runs
partially on the map side, so a hot key (for example the group of rows with
a null key) is reduced to one row per task before the shuffle and never
lands whole in one task.

Aggregates of whole rows sort or hold them in memory, so only rows that may
repeat go through them; most rows of an extract occur once and pass by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.missing import all_missing


# Leading bits of a hash that numbers of 64 marks are kept for: at most 2**20 numbers, however large the table is.
WORD_BITS = 20


def apart(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows whose values in ``columns`` occur once, and the other rows (nulls equal).

    Hashes are counted, and those that repeat leave a mark. A few rows that
    occur once share a mark with others and come with the other rows.
    """
    hashed = df.withColumn("__hash", F.xxhash64(*[F.col(f"`{c}`") for c in columns]))
    word = F.shiftrightunsigned("__hash", 64 - WORD_BITS).alias("__word")
    bit = F.shiftrightunsigned("__hash", 58 - WORD_BITS).bitwiseAND(63).cast("int").alias("__bit")
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(word, bit)
    marks = repeated.groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__marks"))
    marked = hashed.select("*", word, bit).join(F.broadcast(marks), "__word", "left")
    repeats = F.coalesce(F.getbit("__marks", "__bit"), F.lit(0)) == 1
    kept = [F.col(f"`{c}`") for c in df.columns]
    once = marked.where(~repeats).select(*kept).repartition(*[F.col(f"`{c}`") for c in columns])
    return once, marked.where(repeats).select(*kept)


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Collapse exact duplicate rows (nulls equal); columns unchanged."""
    once, others = apart(df, df.columns)
    return once.union(others.dropDuplicates())


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows whose every column is missing."""
    return df.where(~all_missing(df.columns))


def first_per_key(df: DataFrame, key: str, order_by: list[str]) -> DataFrame:
    """One row per value of ``key`` (nulls form one group): the first by ``order_by``, nulls last.

    Remaining ties are broken by a hash of the whole row, so the result is
    deterministic and exact duplicates collapse.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    ordering = []
    for o in order_by:
        ordering += [F.col(f"`{o}`").isNull(), F.col(f"`{o}`")]
    ordering.append(F.xxhash64(*cols))
    order_struct = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(ordering)])
    once, others = apart(df, [key])
    first = others.groupBy(F.col(f"`{key}`").alias("__key")).agg(
        F.min_by(F.struct(*cols), order_struct).alias("__row")
    )
    return once.union(first.select("__row.*"))


def pathway_view(df: DataFrame) -> DataFrame:
    """Referral view: exact duplicate rows collapsed."""
    return drop_duplicate_rows(df)


def generic_view(df: DataFrame) -> DataFrame:
    """View of a table without a specialist family: exact duplicate rows collapsed."""
    return drop_duplicate_rows(df)


def inpatient_view(df: DataFrame, episode_key: str, episode_start: str | None) -> DataFrame:
    """One row per episode: blank rows dropped, earliest episode start kept."""
    return first_per_key(drop_blank_rows(df), episode_key, [episode_start] if episode_start else [])


def attendance_view(df: DataFrame, attendance_key: str, loaded_at: str | None) -> DataFrame:
    """One row per attendance: exact copies collapsed, the first submission (earliest load) kept."""
    return first_per_key(df, attendance_key, [loaded_at] if loaded_at else [])
