"""Distribution-shape statistics as grouped Spark aggregates.

``describe`` returns, per group, the 26 statistics of a numeric sample:
n, distinct count, mean, sample sd and variance, variance-to-mean ratio,
bias-adjusted skewness and excess kurtosis, min/max, nine exact
linear-interpolation percentiles, IQR and zero/negative/positive counts and
percentages.

Moments come from Spark's numerically stable central-moment aggregates over
the raw values (partial aggregation on the map side, so one hot group costs
no more than any other).  Distinct counts and exact percentiles come from a
value-frequency table ``(group, value, weight)`` in value order: it is cut into
ranges, running weights are summed within each range, and the few rows that
hold a wanted rank are picked.  No task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.functions.shared import checkpointed

# Percentile fields and their levels.
QUANTILES = (
    ("p01", 0.01), ("p05", 0.05), ("p10", 0.10), ("q1", 0.25), ("median", 0.50),
    ("q3", 0.75), ("p90", 0.90), ("p95", 0.95), ("p99", 0.99),
)

STAT_COLUMNS = (
    "n", "unique_n", "mean", "sd", "variance", "variance_to_mean", "skewness",
    "excess_kurtosis", "min", "p01", "p05", "p10", "q1", "median", "q3", "p90",
    "p95", "p99", "max", "iqr", "zero_n", "negative_n", "positive_n", "zero_pct",
    "negative_pct", "positive_pct",
)

_V = "__value"
_W = "__weight"


def _k(name: str) -> Column:
    return F.col(f"`{name}`")


def value_frequencies(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys..., value, weight) over non-missing values; combined map-side."""
    vals = df.select(*[_k(k) for k in keys], _k(value).cast("double").alias(_V)).where(F.col(_V).isNotNull())
    return vals.groupBy(*keys, _V).agg(F.count(F.lit(1)).alias(_W))


def _moments(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    v = _k(value).cast("double")
    vals = df.select(*[_k(k) for k in keys], v.alias(_V)).where(F.col(_V).isNotNull())
    x = F.col(_V)
    return vals.groupBy(*keys).agg(
        F.count(x).alias("n"),
        F.avg(x).alias("__mean"),
        F.var_samp(x).alias("__var"),
        F.skewness(x).alias("__g1"),
        F.kurtosis(x).alias("__g2"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        F.count_if(x == 0).alias("zero_n"),
        F.count_if(x < 0).alias("negative_n"),
        F.count_if(x > 0).alias("positive_n"),
    )


def quantiles(freq: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct values and exact linear-interpolation percentiles per group of a value-frequency table."""
    cum = cumulative_weights(freq, keys, _V, _W)
    sizes = cum.groupBy(*keys).agg(F.sum(_W).alias("__n"), F.count(F.lit(1)).alias("unique_n"))
    place = [(F.col("__n") - 1) * F.lit(q) for _, q in QUANTILES]
    ranks = sizes.select(*[_k(k) for k in keys], "unique_n", F.array(*place).alias("__places"))
    wanted = F.array_distinct(F.concat(F.transform("__places", lambda p: F.floor(p)), F.transform("__places", lambda p: F.ceil(p))))
    held = F.filter(wanted, lambda r: (r >= F.col("cum_end") - F.col(_W)) & (r < F.col("cum_end")))
    # one row per group: groups are columns or metrics of tables
    picked = cum.join(F.broadcast(ranks), keys).select(*[_k(k) for k in keys], "unique_n", "__places", F.explode(held).alias("__rank"), F.col(_V))
    by_rank = picked.groupBy(*keys).agg(
        F.first("unique_n").alias("unique_n"), F.first("__places").alias("__places"),
        F.map_from_entries(F.collect_list(F.struct("__rank", _V))).alias("__at"),
    )

    def level(i: int) -> Column:
        at = F.col("__places")[i]
        low, high = F.col("__at")[F.floor(at)], F.col("__at")[F.ceil(at)]
        part = at - F.floor(at)
        return F.when(low == high, low).otherwise(low * (F.lit(1.0) - part) + high * part)

    return by_rank.select(*[_k(k) for k in keys], "unique_n", *[level(i).alias(name) for i, (name, _) in enumerate(QUANTILES)])


def finish(df: DataFrame, keys: list[str]) -> DataFrame:
    """Turn raw moment columns into the published statistic columns."""
    n = F.col("n").cast("double")
    mean = F.col("__mean")
    var = F.when(F.col("n") == 1, F.lit(0.0)).otherwise(F.col("__var"))
    constant = F.col("min") == F.col("max")
    skew = F.when(
        F.col("n") > 2,
        F.when(constant, F.lit(0.0)).otherwise(F.col("__g1") * F.sqrt(n * (n - 1)) / (n - 2)),
    )
    kurt = F.when(
        F.col("n") > 3,
        F.when(constant, F.lit(0.0)).otherwise(
            (n - 1) / ((n - 2) * (n - 3)) * ((n + 1) * F.col("__g2") + 6)
        ),
    )
    return df.select(
        *[_k(k) for k in keys],
        F.col("n").cast("bigint").alias("n"),
        F.col("unique_n").cast("bigint").alias("unique_n"),
        mean.alias("mean"),
        F.sqrt(var).alias("sd"),
        var.alias("variance"),
        F.when(mean > 0, var / mean).alias("variance_to_mean"),
        skew.alias("skewness"),
        kurt.alias("excess_kurtosis"),
        F.col("min"),
        *[F.col(name) for name, _ in QUANTILES],
        F.col("max"),
        (F.col("q3") - F.col("q1")).alias("iqr"),
        F.col("zero_n").cast("bigint").alias("zero_n"),
        F.col("negative_n").cast("bigint").alias("negative_n"),
        F.col("positive_n").cast("bigint").alias("positive_n"),
        (F.lit(100.0) * F.col("zero_n") / n).alias("zero_pct"),
        (F.lit(100.0) * F.col("negative_n") / n).alias("negative_pct"),
        (F.lit(100.0) * F.col("positive_n") / n).alias("positive_pct"),
    )


def describe(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Statistics of ``value`` per group of ``keys`` over its non-missing values.

    Groups without a non-missing value give no row.
    """
    freq = value_frequencies(df, keys, value)
    return finish(_moments(df, keys, value).join(quantiles(freq, keys), keys), keys)


def interval_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Interval statistics: availability counts, true negative count, stats of valid (>= 0) values."""
    v = _k(value)
    counts = df.groupBy(*keys).agg(
        F.count(v).alias("available_n"),
        F.count_if(v < 0).alias("__neg"),
        F.count_if(v >= 0).alias("valid_n"),
    )
    valid = df.select(*[_k(k) for k in keys], F.when(v >= 0, v).alias("__iv"))
    stats = describe(valid, keys, "__iv").drop("negative_n", "negative_pct")
    out = counts.join(stats, keys, "left").withColumnRenamed("__neg", "negative_n")
    return out.select(*[_k(k) for k in keys], "available_n", "valid_n", *INTERVAL_STAT_COLUMNS)


INTERVAL_STAT_COLUMNS = tuple(c for c in STAT_COLUMNS if c != "negative_pct")


def burden_summary(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Statistics of per-entity counts plus the entities with a count above 1."""
    v = _k(value)
    extra = df.groupBy(*keys).agg(F.count_if(v > 1).alias("n_gt_1"))
    stats = describe(df, keys, value)
    out = stats.join(extra, keys)
    return out.withColumn("pct_gt_1", F.lit(100.0) * F.col("n_gt_1") / F.col("n"))


def in_ranges(df: DataFrame, order: list[str], partitions: int | None = None) -> DataFrame:
    """Rows with the number of their range (``__pid``) when sorted by ``order``.

    The numbered rows are written once, so that every later step sees the same ranges.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *[_k(c) for c in order]).withColumn("__pid", F.spark_partition_id()).transform(checkpointed)


def cumulative_weights(freq: DataFrame, keys: list[str], value: str, weight: str, partitions: int | None = None) -> DataFrame:
    """(keys..., value, weight, cum_end): running weight total in value order within each group.

    No task holds a whole group; each range's starting offset per group comes
    from a table of ranges x groups totals, which is small and broadcast.
    """
    part = in_ranges(freq, [*keys, value], partitions)
    totals = part.groupBy("__pid", *keys).agg(F.sum(weight).alias("__part_w"))
    before = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__pid", *keys, F.coalesce(F.sum("__part_w").over(before), F.lit(0)).alias("__offset"))
    local = Window.partitionBy("__pid", *keys).orderBy(_k(value)).rowsBetween(Window.unboundedPreceding, 0)
    cum = part.withColumn("__local", F.sum(weight).over(local)).join(F.broadcast(offsets), ["__pid", *keys])
    return cum.select(*keys, _k(value), _k(weight), (F.col("__offset") + F.col("__local")).alias("cum_end"))
