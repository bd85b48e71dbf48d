"""The model feature table, built from the combined table with one shared
per-series window order, so Spark sorts each series once per window group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.functions.bins import SENTIMENT_BIN, TEMP_BIN, right_closed_bin
from demandcast.functions.dates import calendar_columns
from demandcast.functions.weather import is_rainy, is_snowy
from demandcast.operators import windows as W
from demandcast.operators.quantiles import exact_quantiles
from demandcast.operators.stats import winsorize
from demandcast.session import new_run_folder
from demandcast.sources.files import materialize

SERIES_KEYS = ["Location", "Category"]
TARGET = "Total_Sales"
NOT_INPUTS = ["Total_Sales", "Date", "Sales_7D_MA", "Quantity", "Example_Posts", "is_future", "row_id"]

WINDOW_FILLED = [
    "Sales_Lag_1", "Sales_Lag_7", "Sales_Lag_30", "Sales_MA_7", "Sales_MA_30",
    "Sales_Expanding_Mean", "Sales_Volatility_7", "Sentiment_Lag_1", "Sentiment_Lag_7",
    "Temperature", "Precipitation", "Positive_Count", "Negative_Count", "Neutral_Count", "Total_Count",
    "Sentiment_Score",
]


def build_feature_table(combined: DataFrame, keys: Sequence[str] = SERIES_KEYS, cap_keys: Sequence[str] = ("Category",),
                        include_current: bool = True, fill_keys: Sequence[str] = ()) -> DataFrame:
    """Calendar, festival and weather flags, bins, lags, rolling statistics,
    capped sales and fills, in that order.

    Windows see uncapped sales; sales are then capped per category (nulls,
    such as future rows, stay null); nulls left by the windows take the
    previous value of their series, else the next; what is still null takes
    the median (numbers) or most frequent value (text) of its column, within
    ``fill_keys`` if given.
    """
    keys = list(keys)
    df = combined
    if "Season" in df.columns:
        df = df.drop("Season")
    d = F.col("Date")
    cal = calendar_columns(d)
    cal["Season"] = cal.pop("Season_Code")
    df = df.withColumns(cal)
    cond = F.col("Weather_Condition")
    df = df.withColumns({
        "Temp_Bin": right_closed_bin(F.col("Temperature"), *TEMP_BIN),
        "Weather_Weekend": F.when(cond.isNotNull(), F.concat_ws("_", cond, F.col("IsWeekend").cast("string"))),
        "Weather_Season": F.when(cond.isNotNull(), F.concat_ws("_", cond, F.col("Season").cast("string"))),
        "Is_Rainy": is_rainy(cond),
        "Is_Snowy": is_snowy(cond),
        "Sentiment_Bin": right_closed_bin(F.col("Sentiment_Score"), *SENTIMENT_BIN),
    })
    df = W.with_lags(df, "Sentiment_Score", keys, (1, 7), "Sentiment_Lag_")
    df = W.with_lags(df, TARGET, keys, (1, 7, 30), "Sales_Lag_")
    df = W.with_rolling_means(df, TARGET, keys, (7, 30), "Sales_MA_", include_current=include_current)
    df = W.with_expanding_mean(df, TARGET, keys, "Sales_Expanding_Mean", include_current=include_current)
    df = W.with_rolling_std(df, TARGET, keys, 7, "Sales_Volatility_7", include_current=include_current)
    df = winsorize(df, TARGET, list(cap_keys), "__capped").withColumn(TARGET, F.col("__capped")).drop("__capped")
    if not fill_keys:  # medians of whole columns take more than one pass; they start from the stored rows
        df = materialize(df.sparkSession, df, new_run_folder(df.sparkSession, "features"))
    present = [c for c in WINDOW_FILLED if c in df.columns]
    df = W.fill_forward_backward(df, present, keys)
    df = fill_median_mode(df, present, ["Weather_Condition", "Temp_Bin", "Sentiment_Bin", "Weather_Weekend", "Weather_Season"],
                          keys=fill_keys)
    return df.withColumns({
        "Temp_Sentiment_Interaction": F.col("Temperature") * F.col("Sentiment_Score"),
        "Temp_Squared": F.col("Temperature") * F.col("Temperature"),
    })


def fill_median_mode(df: DataFrame, numbers: Sequence[str], texts: Sequence[str], unknown: str = "unknown",
                     keys: Sequence[str] = ()) -> DataFrame:
    """Nulls take the column median (numbers) or mode (text, ties lowest, else 'unknown').

    Without ``keys`` the statistics are two rows, attached to every row by
    broadcast joins. With them there is one row for each group, and a group,
    such as the 90 days of one request, must fit into a task.
    """
    texts = [c for c in texts if c in df.columns]
    modes = [F.mode(c, True).alias(f"__mo_{c}") for c in texts]
    if keys:
        medians = [F.percentile(F.col(c), F.lit(0.5)).alias(f"__md_{c}") for c in numbers]
        j = df.join(df.groupBy(*keys).agg(*medians, *modes), list(keys), "left")
    else:
        median_of = lambda c: F.max(F.when(F.col("column_name") == c, F.col("quantiles")[0]))
        medians = exact_quantiles(df, numbers, [0.5]).agg(*[median_of(c).alias(f"__md_{c}") for c in numbers])
        j = df.crossJoin(F.broadcast(medians)).crossJoin(F.broadcast(df.agg(*modes)))
    fills = {c: F.coalesce(F.col(c), F.col(f"__md_{c}")) for c in numbers}
    fills.update({c: F.coalesce(F.col(c), F.col(f"__mo_{c}"), F.lit(unknown)) for c in texts})
    return j.withColumns(fills).drop(*[f"__md_{c}" for c in numbers], *[f"__mo_{c}" for c in texts])


def input_columns(df: DataFrame) -> tuple[list[str], list[str], list[str]]:
    """(categorical, scaled numeric, pass-through) model inputs from the schema.

    Text is categorical; 64-bit numbers (double, bigint) are scaled; 32-bit
    calendar parts and 0/1 flags pass through. Arrays are never inputs.
    """
    cats, nums, passthrough = [], [], []
    for f in df.schema.fields:
        if f.name in NOT_INPUTS:
            continue
        if isinstance(f.dataType, T.StringType):
            cats.append(f.name)
        elif isinstance(f.dataType, (T.DoubleType, T.LongType, T.FloatType)):
            nums.append(f.name)
        elif isinstance(f.dataType, (T.IntegerType, T.ShortType, T.ByteType, T.BooleanType)):
            passthrough.append(f.name)
    return cats, nums, passthrough
