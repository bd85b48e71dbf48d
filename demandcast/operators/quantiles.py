"""Exact quantiles of columns of any length, found without sorting a column or holding it in one task.

Equal values are counted first. The counts go into buckets of neighbouring
values, and the running total over the buckets tells which ones hold the
wanted ranks. Only the values of those buckets are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets for each factor of e in a value's size. A bucket then spans about a thousandth of its values.
BUCKETS_PER_E = 1024
#: Values below this size are so near 0 that buckets of equal width hold them.
NEAR_ZERO = 1e-3


def _bucket(value: Column) -> Column:
    """A number that never falls when ``value`` rises; at most 1.5 million differ, over all doubles."""
    size = F.log1p(F.abs(value) / F.lit(NEAR_ZERO))
    return F.coalesce(F.rint(F.signum(value) * size * BUCKETS_PER_E), F.lit(0.0))


def exact_quantiles(df: DataFrame, columns: Sequence[str], points: Sequence[float], keys: Sequence[str] = ()) -> DataFrame:
    """The quantiles ``points`` of each column, within ``keys`` if given.

    One row per group and ``column_name`` with the array ``quantiles``,
    interpolated at position p * (n - 1) of the non-null values. Columns and
    groups without values, and groups with a null key, have no row.
    """
    keys = list(keys)
    pairs = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("__value")) for c in columns)))
    present = F.col("__value").isNotNull()
    for k in keys:
        present &= F.col(k).isNotNull()
    counted = (
        df.select(*keys, pairs.alias("__pair")).select(*keys, "__pair.*").where(present)
        .groupBy(*keys, "column_name", "__value").agg(F.count("*").alias("__n")).withColumn("__bucket", _bucket(F.col("__value")))
    )
    group = [*keys, "column_name"]
    whole = Window.partitionBy(*group)
    buckets = counted.groupBy(*group, "__bucket").agg(F.sum("__n").alias("__held")).select(
        *group, "__bucket", "__held", F.sum("__held").over(whole).alias("__total"),
        (F.sum("__held").over(whole.orderBy("__bucket")) - F.col("__held")).alias("__before"),
    )
    positions = [F.lit(float(p)) * (F.col("__total") - 1) for p in points]
    ranks = [rank(at) for at in positions for rank in (F.floor, F.ceil)]
    holds = F.lit(False)
    for rank in ranks:
        holds |= (rank >= F.col("__before")) & (rank < F.col("__before") + F.col("__held"))
    inside = Window.partitionBy(*group, "__bucket").orderBy("__value")
    ordered = counted.join(buckets.where(holds).drop("__held"), [*group, "__bucket"]).withColumn(
        "__end", F.col("__before") + F.sum("__n").over(inside)
    )
    at_rank = lambda rank: F.max(F.when((rank < F.col("__end")) & (rank >= F.col("__end") - F.col("__n")), F.col("__value")))
    found = ordered.groupBy(*group).agg(
        F.max("__total").alias("__total"), *(at_rank(rank).alias(f"__r{i}") for i, rank in enumerate(ranks))
    )

    def between(i: int) -> Column:
        low, high, above = F.col(f"__r{2 * i}"), F.col(f"__r{2 * i + 1}"), positions[i] - ranks[2 * i]
        return F.when(low == high, low).otherwise((1 - above) * low + above * high)

    return found.select(*group, F.array(*map(between, range(len(points)))).alias("quantiles"))
