"""Writing job outputs as Parquet or CSV and reading them back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "errorifexists") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialize(spark: SparkSession, df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a new Parquet table and return the table as read back.

    Later steps then start from the written files: the lineage is cut and a
    lost executor does not force the upstream shuffles to run again.
    """
    write_parquet(df, path, partition_by)
    out = spark.read.schema(df.schema).parquet(path)
    return out.select(*df.columns)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, timestamp_format: str | None = None) -> DataFrame:
    """Read a header CSV with a declared schema; a header lacking a declared column fails."""
    header = spark.read.option("header", True).csv(path).columns
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"CSV header lacks columns {missing}")
    reader = (
        spark.read.schema(schema).option("header", True).option("enforceSchema", False).option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, date_format: str = "yyyy-MM-dd", timestamp_format: str | None = None) -> None:
    """Header CSV folder replacing whatever ``path`` held; null as an empty field."""
    w = (
        df.write.mode("overwrite").option("header", True).option("dateFormat", date_format)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    )
    if timestamp_format:
        w = w.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    w.csv(path)


UPLOAD_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_sales_csv(spark: SparkSession, path: str) -> DataFrame:
    """An uploaded sale-line CSV with a header row, typed as the sale-line table.

    Date stays text for the day reader; an empty field reads as null.
    """
    from demandcast.sources.tables import SALES_TXN

    return read_csv(spark, path, SALES_TXN, timestamp_format=UPLOAD_TIMESTAMP_FORMAT)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that a glob pattern names, in any file system that Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(status.getPath().toString() for status in found or [])
