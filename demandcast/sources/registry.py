"""Model registry: a Parquet table of saved models with their metrics.

A model is saved to its own folder first; its registry row is appended only
after the folder exists, so a row never points at a missing model.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.ml.evaluate import accuracy_level
from demandcast.sources.tables import MODEL_REGISTRY

METRIC_NAMES = ["r2", "mae", "mse", "rmse", "mape"]

_METRICS_JSON = T.StructType(
    [T.StructField(m, T.DoubleType()) for m in METRIC_NAMES] + [T.StructField("_corrupt", T.StringType())]
)


def parse_metrics(text: Column) -> Column:
    """Struct of r2, mae, mse, rmse, mape from metrics JSON text.

    A bare NaN is read as a number and becomes null; invalid JSON gives
    nulls for every metric.
    """
    p = F.from_json(text, _METRICS_JSON, {
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "true",
    })
    bad = p.isNull() | p["_corrupt"].isNotNull()
    fields = []
    for m in METRIC_NAMES:
        v = p[m]
        fields.append(F.when(bad | F.isnan(v), F.lit(None).cast("double")).otherwise(v).alias(m))
    return F.struct(*fields)


def grade_models(registry: DataFrame) -> DataFrame:
    """model_id, r2, mape and the accuracy tier of each stored model."""
    m = registry.select("model_id", parse_metrics(F.col("metrics")).alias("m"))
    return m.select("model_id", F.col("m.r2").alias("r2"), F.col("m.mape").alias("mape"),
                    accuracy_level(F.col("m.r2"), F.col("m.mape")).alias("accuracy_level"))


def shown_type(name: Column) -> Column:
    return F.when(F.contains(name, F.lit("_")), F.substring_index(name, "_", 1)).otherwise(F.lit("Unknown"))


def _owner_is(user: str | None) -> Column:
    return F.col("user_id").eqNullSafe(F.lit(user).cast("string"))


def list_models(registry: DataFrame, user: str | None) -> DataFrame:
    """A user's models (null user: rows with null owner) with displayed type and metrics."""
    rows = registry.where(_owner_is(user))
    return rows.select(
        "model_id", "name", shown_type(F.col("name")).alias("shown_type"), "created_at",
        *[parse_metrics(F.col("metrics"))[m].alias(m) for m in METRIC_NAMES],
    )


def find_model(registry: DataFrame, name: str, user: str | None) -> DataFrame:
    """The earliest-created row with this exact name and owner (ties: lowest model_id)."""
    rows = registry.where((F.col("name") == F.lit(name)) & _owner_is(user))
    return rows.orderBy("created_at", "model_id").limit(1).select(
        "model_id", "name", "user_id", "type", "model_path", "created_at"
    )


def model_name(model_type: str, created_at: dt.datetime) -> str:
    return f"{model_type}_{created_at.strftime('%Y%m%d_%H%M%S')}"


def metrics_json(metrics: dict) -> str:
    keep = {k: metrics.get(k) for k in METRIC_NAMES + ["accuracy_level"]}
    return json.dumps({k: (None if isinstance(v, float) and v != v else v) for k, v in keep.items()})


def registry_row(spark: SparkSession, model_type: str, user: str | None, metrics: dict, model_path: str,
                 created_at: dt.datetime, model_id: int | None = None) -> DataFrame:
    name = model_name(model_type, created_at)
    schema = T.StructType([
        T.StructField("name", T.StringType()), T.StructField("user_id", T.StringType()),
        T.StructField("type", T.StringType()), T.StructField("metrics", T.StringType()),
        T.StructField("model_path", T.StringType()), T.StructField("created_at", T.TimestampNTZType()),
    ])
    return spark.createDataFrame(
        [(name, user, name.split("_", 1)[0], metrics_json(metrics), model_path, created_at)], schema
    )


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def register(spark: SparkSession, model, registry_path: str, model_path: str, model_type: str,
             user: str | None, metrics: dict, created_at: dt.datetime) -> DataFrame:
    """Save ``model`` to ``model_path``, then append its registry row; returns the row as stored."""
    model.write().save(model_path)
    if not path_exists(spark, model_path):
        raise RuntimeError(f"model folder {model_path} missing after save; no registry row written")
    row = registry_row(spark, model_type, user, metrics, model_path, created_at)
    row.write.mode("append").parquet(registry_path)
    return row


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MODEL_REGISTRY).parquet(path)
