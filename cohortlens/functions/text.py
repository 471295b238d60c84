"""Values written as text, for categorical profiles and cross-table comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.types import is_integral

MISSING_LABEL = "<MISSING>"
OTHER_LABEL = "__OTHER__"
NONE_LABEL = "<NONE>"
SUPPRESSED_LABEL = "__SUPPRESSED__"


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Stored value as text: booleans ``True``/``False``, dates ``yyyy-MM-dd``,
    timestamps ``yyyy-MM-dd HH:mm:ss`` plus ``.ffffff`` when microseconds are
    non-zero, integers without decimals, everything else as Spark writes it."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        ts = c.cast(T.TimestampNTZType())
        frac = F.date_format(ts, "SSSSSS")
        return F.when(
            frac == "000000", F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
        ).otherwise(F.date_format(ts, "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    if is_integral(dtype):
        return c.cast("bigint").cast("string")
    return c.cast("string")
