"""Regression metrics, accuracy tiers and residual outliers in one or two aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Accuracy tiers: (R² must exceed, MAPE must be below, label), first match wins.
ACCURACY_TIERS = [
    (0.9, 10, "Excellent - Production Quality"),
    (0.8, 15, "Very Good - Reliable for Business Decisions"),
    (0.7, 20, "Good - Acceptable for Most Business Uses"),
    (0.6, 30, "Fair - Useful for General Trends"),
    (0.5, 40, "Moderate - Consider Additional Features"),
]
LOWEST_TIER = "Needs Improvement - Review Data Quality and Features"


def accuracy_level(r2: Column, mape: Column) -> Column:
    expr = None
    for r2_min, mape_max, label in ACCURACY_TIERS:
        cond = (r2 > F.lit(r2_min)) & (mape < F.lit(mape_max))
        expr = (F.when if expr is None else expr.when)(F.coalesce(cond, F.lit(False)), F.lit(label))
    return expr.otherwise(F.lit(LOWEST_TIER))


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction", keys: Sequence[str] = ()) -> DataFrame:
    """r2, mae, mse, rmse, mape, accuracy_level and n_rows after clipping predictions at 0, for each group of ``keys``.

    r2 = 1 - MSE / population variance of labels, null for constant labels;
    mape = 100 * mean(|error| / max(0.01, |label|)).
    """
    y = F.col(label).cast("double")
    p = F.greatest(F.col(prediction).cast("double"), F.lit(0.0))
    err = p - y
    m = scored.groupBy(*keys).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
        F.var_pop(y).alias("__var"),
        (F.avg(F.abs(err) / F.greatest(F.lit(0.01), F.abs(y))) * 100).alias("mape"),
        F.count("*").alias("n_rows"),
    )
    m = m.withColumn("r2", F.when(F.col("__var") > 0, 1 - F.col("mse") / F.col("__var")))
    m = m.withColumn("rmse", F.sqrt("mse")).withColumn("accuracy_level", accuracy_level(F.col("r2"), F.col("mape")))
    return m.select(*keys, "r2", "mae", "mse", "rmse", "mape", "accuracy_level", "n_rows")


def residual_outliers(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """outlier_count and outlier_pct: rows whose |error| exceeds mean + 2 sample std of |error|."""
    err = F.abs(F.greatest(F.col(prediction).cast("double"), F.lit(0.0)) - F.col(label).cast("double"))
    e = scored.select(err.alias("__e"))
    lim = e.agg((F.avg("__e") + 2 * F.stddev_samp("__e")).alias("__lim"), F.count("*").alias("__n"))
    counted = e.crossJoin(F.broadcast(lim)).agg(
        F.count_if(F.col("__e") > F.col("__lim")).alias("outlier_count"), F.first("__n").alias("__n")
    )
    return counted.select(
        "outlier_count",
        F.when(F.col("__n") > 0, 100.0 * F.col("outlier_count") / F.col("__n")).alias("outlier_pct"),
    )


def evaluation_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Metrics, grade and residual outliers as one row."""
    m = regression_metrics(scored, label, prediction)
    o = residual_outliers(scored, label, prediction)
    return m.crossJoin(o).select(
        "r2", "mae", "mse", "rmse", "mape", "accuracy_level", "outlier_count", "outlier_pct", "n_rows"
    )
