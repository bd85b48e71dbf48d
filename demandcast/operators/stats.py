"""Exact and approximate quantiles, descriptive statistics, capping and correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandcast.operators.quantiles import exact_quantiles


def quartile_bounds(df: DataFrame, value: str, keys: Sequence[str], approx: bool = False, k: float = 3.0) -> DataFrame:
    """Per key: q25, q75 and the capping bounds q25 - k*IQR and q75 + k*IQR.

    ``approx`` takes Spark's approximate percentiles, with a rank error of about n / 10,000.
    """
    if approx:
        stats = df.groupBy(*keys).agg(F.percentile_approx(value, [0.25, 0.75], 10_000).cast("array<double>").alias("quantiles"))
    else:
        stats = exact_quantiles(df, [value], [0.25, 0.75], keys)
    q25, q75 = F.col("quantiles")[0], F.col("quantiles")[1]
    return stats.select(
        *keys, q25.alias("__q25"), q75.alias("__q75"),
        (q25 - F.lit(k) * (q75 - q25)).alias("__lo"), (q75 + F.lit(k) * (q75 - q25)).alias("__hi"),
    )


def winsorize(df: DataFrame, value: str, keys: Sequence[str], out: str, approx: bool = False, k: float = 3.0) -> DataFrame:
    """Clamp ``value`` per key to [q25 - k*IQR, q75 + k*IQR]; nulls stay null, no row is dropped.

    The per-key bounds are one row per key and join back to the rows.
    """
    bounds = quartile_bounds(df, value, keys, approx, k)
    v = F.col(value)
    capped = F.when(v.isNull(), F.lit(None)).otherwise(
        F.when(v < F.col("__lo"), F.col("__lo")).when(v > F.col("__hi"), F.col("__hi")).otherwise(v)
    )
    joined = df.join(bounds, on=list(keys), how="left") if keys else df.join(F.broadcast(bounds), how="left")
    return joined.withColumn(out, capped).drop("__q25", "__q75", "__lo", "__hi")


def describe_columns(df: DataFrame, cols: Sequence[str], date_cols: Sequence[str] = ()) -> DataFrame:
    """count, mean, sample std, min, p25, p50, p75, max per column.

    Dates are described as days since 1970-01-01.
    """
    def as_number(c: str) -> Column:
        return F.unix_date(F.col(c)).cast("double") if c in date_cols else F.col(c).cast("double")

    names = list(cols) + [c for c in date_cols if c not in cols]
    numbers = df.select(*[as_number(c).alias(c) for c in names])
    row = numbers.agg(*[
        F.struct(
            F.lit(c).alias("column_name"), F.count(c).alias("count"), F.avg(c).alias("mean"),
            F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max"),
        ).alias(c)
        for c in names
    ])
    described = row.select(F.explode(F.array(*names)).alias("s")).select("s.*")
    quartiles = exact_quantiles(numbers, names, [0.25, 0.5, 0.75])
    return described.join(quartiles, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min",
        *[F.col("quantiles")[i].alias(p) for i, p in enumerate(["p25", "p50", "p75"])], "max",
    )


def pearson(a: str, b: str) -> Column:
    """Pearson correlation over rows where both are non-null; null when
    fewer than two such rows or either side is constant."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return F.when(F.count(x) >= 2, clamped)


def correlation_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per ordered column pair, diagonal included: col_a, col_b, corr."""
    aggs = []
    pairs = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if j < i:
                continue
            aggs.append(pearson(a, b).alias(f"c_{i}_{j}"))
    row = df.agg(*aggs)
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            name = f"c_{min(i, j)}_{max(i, j)}"
            pairs.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(name).alias("corr")))
    return row.select(F.explode(F.array(*pairs)).alias("p")).select("p.*")
