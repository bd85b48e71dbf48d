"""Dashboard numbers over the combined table, each as a small DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.bins import RAIN_BANDS, SENTIMENT_BANDS, TEMPERATURE_BANDS, right_closed_bin
from demandcast.functions.dates import sale_day
from demandcast.operators.sales import distinct_lines, money_sum
from demandcast.operators.stats import correlation_long

CORRELATION_COLUMNS = [
    "Total_Sales", "Quantity", "Sales_7D_MA", "Temperature", "Precipitation",
    "Positive_Count", "Negative_Count", "Neutral_Count", "Total_Count", "Sentiment_Score",
]


def filter_categories(df: DataFrame, categories: Sequence[str] | None) -> DataFrame:
    """Rows whose Category equals a listed value exactly; None keeps every row."""
    if categories is None:
        return df
    return df.where(F.col("Category").isin(list(categories)))


def sales_kpis(df: DataFrame) -> DataFrame:
    """total_sales, avg_sales (per row, not per day) and n_rows; total 0 when empty."""
    return df.agg(
        money_sum(F.col("Total_Sales")).alias("total_sales"),
        F.count("*").alias("n_rows"),
    ).select(
        "total_sales",
        F.when(F.col("n_rows") > 0, F.col("total_sales") / F.col("n_rows")).alias("avg_sales"),
        "n_rows",
    )


def day_totals(df: DataFrame, value: str = "Total_Sales") -> DataFrame:
    return df.groupBy("Date").agg(money_sum(F.col(value)).alias("total"))


def average_daily_growth(df: DataFrame) -> DataFrame:
    """100 x mean of (day total / previous observed day total - 1), skipping zero previous totals.

    The window sees one row per calendar day, so its single ordered
    partition stays small whatever the size of the sales table.
    """
    t = day_totals(df)
    prev = F.lag("total").over(Window.orderBy("Date"))
    g = t.withColumn("__prev", prev).where(F.col("__prev").isNotNull() & (F.col("__prev") != 0))
    return g.agg((F.avg(F.col("total") / F.col("__prev") - 1) * 100).alias("growth_pct"))


def sales_trend(df: DataFrame) -> DataFrame:
    """Long form: Date, Category, Total_Sales summed over cities."""
    return df.groupBy("Date", "Category").agg(money_sum(F.col("Total_Sales")).alias("Total_Sales"))


def sales_trend_wide(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    """Wide form: one column per listed category, null where a pair is absent."""
    return sales_trend(df).groupBy("Date").pivot("Category", list(categories)).agg(F.first("Total_Sales"))


def latest_sales(df: DataFrame) -> DataFrame:
    """Each category's sales on the table's last date, truncated to an integer; null if none."""
    last = df.agg(F.max("Date").alias("__last"))
    cats = df.select("Category").distinct()
    on_last = df.join(F.broadcast(last), F.col("Date") == F.col("__last")).groupBy("Category").agg(
        money_sum(F.col("Total_Sales")).alias("__v")
    )
    return cats.join(on_last, "Category", "left").select("Category", F.col("__v").cast("long").alias("Latest_Sales"))


def band_means(df: DataFrame, value: str, edges, labels, band_name: str) -> DataFrame:
    banded = df.withColumn(band_name, right_closed_bin(F.col(value), edges, labels)).where(F.col(band_name).isNotNull())
    return banded.groupBy("Category", band_name).agg(F.avg("Total_Sales").alias("Avg_Sales"))


def temperature_impact(df: DataFrame) -> DataFrame:
    return band_means(df, "Temperature", *TEMPERATURE_BANDS, "Temp_Band")


def precipitation_impact(df: DataFrame) -> DataFrame:
    col = "Precipitation" if "Precipitation" in df.columns else "Rainfall"
    return band_means(df, col, *RAIN_BANDS, "Rain_Band")


def sentiment_impact(df: DataFrame) -> DataFrame:
    return band_means(df, "Sentiment_Score", *SENTIMENT_BANDS, "Sentiment_Band")


def condition_impact(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("Weather_Condition").isNotNull())
        .groupBy("Weather_Condition", "Category")
        .agg(F.avg("Total_Sales").alias("Avg_Sales"))
    )


def grouped_sales(df: DataFrame) -> DataFrame:
    """Sales per category by day and by each weather and sentiment band, from one pass over the rows.

    ``panel`` names the grouping: 'trend' has a Date, the others an ``item``, null
    for rows outside all bands. Each group has its ``total``, ``mean`` and ``n_rows``.
    """
    rain = "Precipitation" if "Precipitation" in df.columns else "Rainfall"
    items = {
        "temperature": right_closed_bin(F.col("Temperature"), *TEMPERATURE_BANDS),
        "precipitation": right_closed_bin(F.col(rain), *RAIN_BANDS),
        "condition": F.col("Weather_Condition"),
        "sentiment": right_closed_bin(F.col("Sentiment_Score"), *SENTIMENT_BANDS),
    }
    rows = df.select("Date", "Category", "Total_Sales", *(item.alias(name) for name, item in items.items()))
    by = ["Date", *items]
    groups = rows.groupingSets([[F.col("Category"), F.col(c)] for c in by], "Category", *by).agg(
        *(F.grouping(c).alias(f"without_{c}") for c in by), money_sum(F.col("Total_Sales")).alias("total"),
        F.avg("Total_Sales").alias("mean"), F.count("*").alias("n_rows"),
    )
    panel = F.coalesce(*(F.when(F.col(f"without_{name}") == 0, F.lit(name)) for name in items), F.lit("trend"))
    return groups.select(panel.alias("panel"), "Date", "Category", F.coalesce(*items).alias("item"), "total", "mean", "n_rows")


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    return correlation_long(df, [c for c in cols if c in df.columns])


def upload_readiness(lines: DataFrame) -> DataFrame:
    """What stands in the way of forecasting each uploader's sales; a null user_id is an uploader of its own.

    Counts missing values, categories spelled in more than one way (other case
    or outer spaces), and days with sales: under 30 is too short a history, 90 is good.
    """
    line = distinct_lines(lines).select("user_id", "Category", "Quantity", "Price", sale_day(F.col("Date")).alias("Day"))
    per_day = line.groupBy("user_id", "Category", "Day").agg(
        F.count("*").alias("n"), F.count_if(F.col("Quantity").isNull()).alias("no_quantity"),
        F.count_if(F.col("Price").isNull()).alias("no_price"),
    )
    found = per_day.groupBy("user_id").agg(
        F.sum("n").alias("n_lines"),
        F.coalesce(F.sum(F.when(F.col("Day").isNull(), F.col("n"))), F.lit(0)).alias("missing_date"),
        F.coalesce(F.sum(F.when(F.col("Category").isNull(), F.col("n"))), F.lit(0)).alias("missing_category"),
        F.sum("no_quantity").alias("missing_quantity"), F.sum("no_price").alias("missing_price"),
        F.count_distinct("Day").alias("history_days"),
    )
    spellings = per_day.groupBy(F.col("user_id").alias("owner"), F.lower(F.trim("Category"))).agg(
        F.count_distinct("Category").alias("spellings")
    )
    mixed = spellings.groupBy("owner").agg(F.count_if(F.col("spellings") > 1).alias("mixed_categories"))
    days = F.col("history_days")
    return found.join(mixed, F.col("user_id").eqNullSafe(F.col("owner"))).select(
        "user_id", "n_lines", "missing_date", "missing_category", "missing_quantity", "missing_price", "mixed_categories",
        "history_days", F.when(days < 30, "too short").when(days < 90, "usable").otherwise("good").alias("readiness"),
    )
