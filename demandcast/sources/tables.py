"""Declared schemas of the service's input tables and a reader for them.

Reading with a declared schema keeps the plan independent of what a file
happens to contain and lets Parquet prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SALES_TXN = T.StructType([
    T.StructField("txn_id", T.LongType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Product_ID", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

SALES_LEGACY = T.StructType([
    T.StructField("upload_id", T.LongType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Product_ID", T.StringType()),
    T.StructField("Product_Category", T.StringType()),
    T.StructField("Sales", T.DoubleType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("Location", T.StringType()),
])

WEATHER_DAILY = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Precipitation", T.DoubleType()),
    T.StructField("Weather_Condition", T.StringType()),
])

WEATHER_PAYLOADS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Date", T.DateType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

POSTS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("posted_at", T.TimestampNTZType()),
    T.StructField("author", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("Location", T.StringType()),
])

LEXICON = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

SENTIMENT_SCORES = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("Date", T.DateType()),
    T.StructField("Keywords", T.StringType()),
    T.StructField("Sentiment_Score", T.DoubleType()),
    T.StructField("Post_Count", T.LongType()),
    T.StructField("user_id", T.StringType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("metrics", T.StringType()),
    T.StructField("model_path", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("Location", T.StringType()),
    T.StructField("Category", T.StringType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("Temperature", T.DoubleType()),
    T.StructField("Weather_Condition", T.StringType()),
    T.StructField("Sentiment_Score", T.DoubleType()),
])

SCHEMAS = {
    "sales_txn": SALES_TXN,
    "sales_legacy": SALES_LEGACY,
    "weather_daily": WEATHER_DAILY,
    "weather_payloads": WEATHER_PAYLOADS,
    "posts": POSTS,
    "lexicon": LEXICON,
    "sentiment_scores": SENTIMENT_SCORES,
    "model_registry": MODEL_REGISTRY,
    "scenarios": SCENARIOS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
