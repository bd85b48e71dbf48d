"""What the corpus operators share: reading, row keys and small written tables."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 256


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One table of the corpus folder, with the columns its files hold."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as a Parquet table read back, so later steps never recompute it."""
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` doesn't have in any case."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def with_fields(df: DataFrame, **fields: T.DataType) -> T.StructType:
    """The schema of ``df`` with more fields at its end."""
    return T.StructType([*df.schema.fields, *(T.StructField(name, kind) for name, kind in fields.items())])


def slices(batches: Iterator[pa.RecordBatch], rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few rows, so that only few texts are Python strings at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def text_or_empty(name: str = "text"):
    return F.coalesce(F.col(name).cast("string"), F.lit(""))
