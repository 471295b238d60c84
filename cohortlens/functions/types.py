"""Type predicates over Spark data types."""

from __future__ import annotations

from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)
TEMPORAL_TYPES = (T.DateType, T.TimestampType, T.TimestampNTZType)
NESTED_TYPES = (T.ArrayType, T.MapType, T.StructType)


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES)


def is_float(dt: T.DataType) -> bool:
    return isinstance(dt, FLOAT_TYPES)


def is_numeric(dt: T.DataType) -> bool:
    """Integer, float and decimal types.  Boolean is not numeric."""
    return isinstance(dt, INTEGRAL_TYPES + FLOAT_TYPES + (T.DecimalType,))


def is_temporal(dt: T.DataType) -> bool:
    return isinstance(dt, TEMPORAL_TYPES)


def is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, NESTED_TYPES)


def is_text(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))
