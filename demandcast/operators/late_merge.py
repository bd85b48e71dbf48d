"""Keep the daily sales table current as sale lines arrive in load batches.

A batch is one calendar day of ``loaded_at``. Each batch adds its own change
rows, what its new lines add to each (Date, Category), and the table after any
batch is the sum of the changes up to it. Nothing written earlier is rewritten,
and every earlier state of the table can still be read.

A run merges all batches that are due and adds its rows to the parts of the table,
each in a folder of the run's own:

* ``lines``: the new lines, by sale month. A line delivered again has the same
  sale month, so a run looks for known ids only in the months it touches;
* ``quarantine``: the new lines that the table sets aside, with the reason;
* ``changes`` and ``batches``: the change rows, and the load days merged.

The last merged day may have been incomplete, so a run looks at it again; lines
that it has merged before are known and count once.

A run counts from the moment that its progress record is written, last of all.
What a stopped run has left behind is never read, and the next run merges the
same batches again, once.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandcast.functions.dates import sale_day
from demandcast.operators.sales import MONEY_SCALE, money_units, set_aside_reason, with_moving_average
from demandcast.sources.registry import path_exists

LINES = ("txn_id bigint, load_day date, Day date, Date_Text string, Category string, units bigint, Quantity bigint, "
         "reason string, month string")
CHANGES = "load_day date, Date date, Category string, units bigint, Quantity bigint"
BATCHES = "load_day date"
PROGRESS = "run string, last_batch date"


def read_progress(spark: SparkSession, table_dir: str) -> list:
    """``run, last_batch`` of every completed run, oldest first."""
    path = f"{table_dir}/progress"
    if not path_exists(spark, path):
        return []
    return sorted(spark.read.schema(PROGRESS).json(path).collect(), key=lambda r: r.last_batch)


def _read(spark: SparkSession, table_dir: str, part: str, schema: str) -> DataFrame:
    """One part of the table, of completed runs only."""
    runs = [r.run for r in read_progress(spark, table_dir)]
    if not runs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, run string").parquet(f"{table_dir}/{part}").where(F.col("run").isin(runs)).drop("run")


def merge_pending(spark: SparkSession, lines: DataFrame, table_dir: str, up_to: dt.date | None = None) -> dt.date | None:
    """Merge each load day from the last merged one on, up to ``up_to``; returns the last one merged by now.

    Lines without ``loaded_at`` belong to no batch. Of lines with the same
    txn_id the one loaded first counts.
    """
    done = read_progress(spark, table_dir)
    last_batch = done[-1].last_batch if done else None
    due = lines.withColumn("load_day", F.to_date("loaded_at")).where("load_day IS NOT NULL")
    if last_batch:
        due = due.where(F.col("load_day") >= F.lit(last_batch))
    if up_to:
        due = due.where(F.col("load_day") <= F.lit(up_to))
    newest = due.agg(F.max("load_day")).first()[0]
    if newest is None:
        return last_batch
    run = uuid.uuid4().hex
    due.select("load_day").distinct().write.parquet(f"{table_dir}/batches/run={run}")

    month = F.coalesce(F.date_format("Day", "yyyy-MM"), F.lit("none"))
    narrow = due.select(
        "txn_id", "loaded_at", "load_day", sale_day(F.col("Date")).alias("Day"), F.col("Date").alias("Date_Text"), "Category",
        money_units(F.col("Price") * F.col("Quantity")).alias("units"), "Quantity",
    )
    first = narrow.groupBy("txn_id").agg(F.min(F.struct("loaded_at", *narrow.columns[2:])).alias("line"))
    new = first.select("txn_id", "line.*").drop("loaded_at").withColumns({
        "reason": set_aside_reason(F.col("Day"), F.col("Category")),
        "month": month,
    })
    if done:
        months = [r.month for r in narrow.select(month.alias("month")).distinct().collect()]
        known = _read(spark, table_dir, "lines", LINES).where(F.col("month").isin(months))
        new = new.join(known.select("txn_id"), "txn_id", "left_anti")
    new.repartition("month", F.pmod("txn_id", F.lit(8))).write.partitionBy("month").parquet(f"{table_dir}/lines/run={run}")

    merged = spark.read.schema(LINES).parquet(f"{table_dir}/lines/run={run}")
    if newest == last_batch and merged.isEmpty():
        return last_batch
    merged.where("reason IS NOT NULL").select("txn_id", "Date_Text", "reason").write.parquet(
        f"{table_dir}/quarantine/run={run}"
    )
    merged.where("reason IS NULL").groupBy("load_day", F.col("Day").alias("Date"), "Category").agg(
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"), F.coalesce(F.sum("Quantity"), F.lit(0)).alias("Quantity"),
    ).write.parquet(f"{table_dir}/changes/run={run}")
    record = json.dumps({"run": run, "last_batch": newest.isoformat()})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("append").text(f"{table_dir}/progress")
    return newest


def _shown(totals: DataFrame, *by: str) -> DataFrame:
    """Daily totals in money, with the moving average of each category."""
    money = totals.withColumn("Total_Sales", F.col("units").cast("double") / F.lit(MONEY_SCALE))
    return with_moving_average(money, [*by, "Category"]).select(
        *by, "Date", "Category", "Total_Sales", "Quantity", "Sales_7D_MA"
    )


def read_daily(spark: SparkSession, table_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The daily sales table after the last merged batch, or as it was after load day ``as_of``."""
    changes = _read(spark, table_dir, "changes", CHANGES)
    if as_of:
        changes = changes.where(F.col("load_day") <= F.lit(as_of))
    return _shown(changes.groupBy("Date", "Category").agg(F.sum("units").alias("units"), F.sum("Quantity").alias("Quantity")))


def read_daily_per_batch(spark: SparkSession, table_dir: str) -> DataFrame:
    """The whole daily sales table after each merged load day, ``load_day`` first.

    Each total holds from the batch that made it to the one before the next change.
    """
    days = _read(spark, table_dir, "batches", BATCHES).distinct()
    numbered = days.withColumn("batch", F.row_number().over(Window.orderBy("load_day")))  # one row for each load day
    series = Window.partitionBy("Date", "Category").orderBy("batch")
    so_far = series.rowsBetween(Window.unboundedPreceding, 0)
    changes = _read(spark, table_dir, "changes", CHANGES).groupBy("load_day", "Date", "Category").agg(
        F.sum("units").alias("units"), F.sum("Quantity").alias("Quantity")
    ).join(numbered, "load_day")
    totals = changes.crossJoin(days.agg(F.count("*").cast("int").alias("batches"))).select(
        "Date", "Category", F.sum("units").over(so_far).alias("units"), F.sum("Quantity").over(so_far).alias("Quantity"),
        "batch", F.coalesce(F.lead("batch").over(series) - 1, "batches").alias("until"),
    )
    held = totals.withColumn("batch", F.explode(F.sequence("batch", "until")))
    return _shown(held.join(numbered, "batch"), "load_day")
