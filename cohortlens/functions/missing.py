"""Missing-value rules.

A value is missing when it is null, or NaN in a float column.  Extracts are
normalised once at read time (NaN -> null) so that every later aggregate can
use plain null semantics; empty strings stay values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.types import is_float


def normalise_nan(df: DataFrame) -> DataFrame:
    """Replace float NaN by null in every float column, keeping column order."""
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if is_float(field.dataType):
            c = F.nanvl(c, F.lit(None).cast(field.dataType)).alias(field.name)
        cols.append(c)
    return df.select(*cols)


def missing_flag(name: str) -> Column:
    """1 when the (NaN-normalised) column is missing, else 0."""
    return F.col(f"`{name}`").isNull().cast("int")


def all_missing(names: list[str]) -> Column:
    """True when every listed column is missing."""
    cond = F.lit(True)
    for n in names:
        cond = cond & F.col(f"`{n}`").isNull()
    return cond
