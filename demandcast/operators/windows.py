"""Per-series window features, counted in rows of each series.

Every function takes the series keys and an order column; an empty key
list gives the table-wide form. Frames never end at unbounded following:
the "next known value" is found by a running frame over the reversed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(keys: Sequence[str], order: Sequence[str] | str, descending: bool = False) -> Window:
    order = [order] if isinstance(order, str) else list(order)
    cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*cols)


def with_lags(df: DataFrame, value: str, keys: Sequence[str], lags: Sequence[int], prefix: str, order="Date") -> DataFrame:
    """``{prefix}{n}`` = ``value`` n rows earlier in the series, null when fewer."""
    w = _window(keys, order)
    return df.withColumns({f"{prefix}{n}": F.lag(value, n).over(w) for n in lags})


def with_rolling_means(
    df: DataFrame, value: str, keys: Sequence[str], sizes: Sequence[int], prefix: str,
    order="Date", include_current: bool = True,
) -> DataFrame:
    """Mean of this row and up to ``size - 1`` earlier rows (or the ``size`` rows before it)."""
    w = _window(keys, order)
    out = {}
    for n in sizes:
        frame = w.rowsBetween(1 - n, 0) if include_current else w.rowsBetween(-n, -1)
        out[f"{prefix}{n}"] = F.avg(value).over(frame)
    return df.withColumns(out)


def with_expanding_mean(df: DataFrame, value: str, keys: Sequence[str], name: str, order="Date", include_current=True) -> DataFrame:
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    return df.withColumn(name, F.avg(value).over(w))


def with_rolling_std(df: DataFrame, value: str, keys: Sequence[str], size: int, name: str, order="Date", include_current=True) -> DataFrame:
    """Sample standard deviation over the frame; null for a single value."""
    w = _window(keys, order)
    frame = w.rowsBetween(1 - size, 0) if include_current else w.rowsBetween(-size, -1)
    return df.withColumn(name, F.stddev_samp(value).over(frame))


def fill_forward_backward(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order="Date") -> DataFrame:
    """Null takes the previous non-null value of its series, else the next one."""
    fwd = _window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    bwd = _window(keys, order, descending=True).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({
        c: F.coalesce(F.col(c), F.last(c, ignorenulls=True).over(fwd), F.last(c, ignorenulls=True).over(bwd))
        for c in cols
    })


def interpolate_linear(df: DataFrame, cols: Sequence[str], keys: Sequence[str], order: str = "Date") -> DataFrame:
    """Straight-line fill by day distance between the known values around a null.

    Nulls before the first known value stay null; nulls after the last known
    value repeat it.
    """
    fwd = _window(keys, order).rowsBetween(Window.unboundedPreceding, 0)
    bwd = _window(keys, order, descending=True).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        known = F.when(F.col(c).isNotNull(), F.struct(F.col(order).alias("d"), F.col(c).alias("v")))
        out = out.withColumn(f"__prev_{c}", F.last(known, ignorenulls=True).over(fwd))
        out = out.withColumn(f"__next_{c}", F.last(known, ignorenulls=True).over(bwd))
    fills = {}
    for c in cols:
        prev, nxt = F.col(f"__prev_{c}"), F.col(f"__next_{c}")
        span = F.datediff(nxt["d"], prev["d"])
        step = F.datediff(F.col(order), prev["d"])
        line = prev["v"] + F.try_divide((nxt["v"] - prev["v"]) * step, span)
        fills[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(prev.isNotNull() & nxt.isNotNull(), line)
            .when(prev.isNotNull(), prev["v"])
        )
    out = out.withColumns(fills)
    return out.drop(*[f"__prev_{c}" for c in cols], *[f"__next_{c}" for c in cols])


def date_spine(bounds: DataFrame, start: str = "first_date", end: str = "last_date", out: str = "Date") -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, per bounds row.

    Other columns of ``bounds`` are carried; reversed bounds give no rows.
    """
    keep = [c for c in bounds.columns if c not in (start, end)]
    return (
        bounds.where(F.col(start) <= F.col(end))
        .select(*keep, F.explode(F.sequence(F.col(start), F.col(end))).alias(out))
    )


def first_and_last(df: DataFrame, keys: Sequence[str], col: str = "Date") -> DataFrame:
    return df.groupBy(*keys).agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"))


def null_if_nan(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)
