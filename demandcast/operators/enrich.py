"""Combine daily sales with city weather and daily sentiment, then fill gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.functions.dates import day_of_week, is_weekend, season_name
from demandcast.functions.weather import simple_condition

SENTIMENT_NUMBERS = ["Positive_Count", "Negative_Count", "Neutral_Count", "Total_Count", "Sentiment_Score"]
WEATHER_NUMBERS = ["Temperature", "Precipitation"]
MAX_DISTINCT_CONDITIONS = 10
UNKNOWN_CONDITION = "Unknown"


def standard_weather(weather: DataFrame) -> DataFrame:
    """A supplied weather table with its condition in ``Weather_Condition``, also if it came as ``WeatherCondition``."""
    if "Weather_Condition" in weather.columns:
        return weather.drop("WeatherCondition")
    return weather.withColumnRenamed("WeatherCondition", "Weather_Condition")


def join_weather(sales: DataFrame, weather: DataFrame, on: Sequence[str] = ("Location", "Date")) -> DataFrame:
    """Left join; a repeated weather key multiplies the sales row."""
    weather = standard_weather(weather)
    cols = list(on) + [c for c in ("Temperature", "Precipitation", "Weather_Condition") if c in weather.columns]
    return sales.join(weather.select(*cols), list(on), "left")


def join_sentiment(df: DataFrame, sentiment: DataFrame, on: Sequence[str] = ("Date",)) -> DataFrame:
    keep = [c for c in sentiment.columns if c in SENTIMENT_NUMBERS or c == "Example_Posts"]
    return df.join(sentiment.select(*on, *keep), list(on), "left")


def fill_by_group(df: DataFrame, keys: Sequence[str], numbers: Sequence[str], text: str | None = "Weather_Condition",
                  simplify_over: int | None = MAX_DISTINCT_CONDITIONS) -> DataFrame:
    """Per group: null numbers take the group mean (as double), a null label
    the most frequent label (ties: lowest) or 'Unknown'. When a group then has
    more than ``simplify_over`` distinct labels, labels become simple classes.

    One aggregate gives all statistics, one row per group, joined back.
    """
    keys = list(keys)
    aggs = [F.avg(c).alias(f"__m_{c}") for c in numbers]
    if text:
        aggs.append(F.mode(text, True).alias("__mode"))
        aggs.append(F.count_distinct(text).alias("__nd"))
    stats = df.groupBy(*keys).agg(*aggs)
    j = df.join(stats, keys, "left") if keys else df.crossJoin(stats)
    fills = {c: F.coalesce(F.col(c).cast("double"), F.col(f"__m_{c}")) for c in numbers}
    if text:
        filled = F.coalesce(F.col(text), F.col("__mode"), F.lit(UNKNOWN_CONDITION))
        if simplify_over is not None:
            filled = F.when(F.col("__nd") > simplify_over, simple_condition(filled)).otherwise(filled)
        fills[text] = filled
    out = j.withColumns(fills)
    return out.drop(*[f"__m_{c}" for c in numbers], "__mode", "__nd")


def add_calendar(df: DataFrame) -> DataFrame:
    d = F.col("Date")
    return df.withColumns({
        "DayOfWeek": day_of_week(d),
        "IsWeekend": is_weekend(d),
        "Month": F.month(d),
        "Season": season_name(F.month(d)),
    })


COMBINED_COLUMNS = [
    "Location", "Date", "Category", "Total_Sales", "Quantity", "Sales_7D_MA",
    "Temperature", "Precipitation", "Weather_Condition",
    "Positive_Count", "Negative_Count", "Neutral_Count", "Total_Count", "Sentiment_Score",
    "DayOfWeek", "IsWeekend", "Month", "Season",
]


def combine(sales: DataFrame, weather: DataFrame, sentiment: DataFrame, keys: Sequence[str] = ("Location",)) -> DataFrame:
    """Daily sales per city joined to that city's weather and to daily sentiment,
    gaps filled per city, calendar columns added.

    Filling happens after the joins so the statistics count a day once per
    category, as the combined rows do.
    """
    j = join_sentiment(join_weather(sales, weather), sentiment)
    j = fill_by_group(j, keys, WEATHER_NUMBERS + SENTIMENT_NUMBERS)
    j = add_calendar(j)
    cols = list(COMBINED_COLUMNS)
    if "Example_Posts" in j.columns:
        cols.insert(cols.index("Sentiment_Score") + 1, "Example_Posts")
    return j.select(*cols)
