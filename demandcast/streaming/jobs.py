"""Streaming versions of the daily roll-ups and of line enrichment.

Each query reads its source folder as a file stream, drops ids it has seen
before (the id state lives in the checkpoint, so a restart neither loses nor
re-counts lines), and writes through ``foreachBatch`` so a replayed batch
rewrites the same output. Days are totalled per batch, and the totals of all
batches added up when they are read. Progress and state are kept in a checkpoint
folder under the session's shared folder.

Every batch stores the id state of each shuffle partition anew, which takes
longer than reading a file, so a batch takes as many files as have arrived, up to
``BATCH_BYTES``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.functions.dates import sale_day
from demandcast.operators.sales import money_sum, money_units, set_aside_reason
from demandcast.operators.sentiment import COUNT_COLUMNS, score
from demandcast.sources.registry import is_folder
from demandcast.sources.tables import POSTS, SALES_TXN, table_path


#: Ids are kept on disk, a batch stores only those that it adds, and no id is looked up merely to count them.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
BATCH_BYTES = 8 << 30


def _run(query_builder, checkpoint: str) -> None:
    """Process what has arrived. The ids seen so far are kept in RocksDB, on disk and not in the executors' heap."""
    conf = SparkSession.active().conf
    before = {name: conf.get(name, None) for name in STATE_STORE}
    for name, value in STATE_STORE.items():
        conf.set(name, value)
    try:
        q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            conf.set(name, value) if value else conf.unset(name)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _write_batch(path: str, made_of: Callable[[DataFrame], DataFrame] = lambda batch: batch):
    """Write what ``made_of`` makes of a batch to a folder of its own, which a batch that is run again replaces."""
    def write(batch: DataFrame, batch_id: int) -> None:
        made_of(batch).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _write_each(*writers: Callable[[DataFrame, int], None]):
    """Several outputs of one batch, whose ids are looked up once."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for writer in writers:
                writer(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def file_stream(spark: SparkSession, source: str, schema, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A Parquet file stream. ``source`` is a folder of part files, or one file,
    whose folder is watched for files of that name pattern."""
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
    if not is_folder(spark, source):
        folder, name = source.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


def sale_line_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Sale lines as a stream of distinct txn_id with the day read from Date."""
    lines = file_stream(spark, source, SALES_TXN, batch_bytes)
    return lines.dropDuplicates(["txn_id"]).withColumn("Day", sale_day(F.col("Date")))


def streaming_daily_sales(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Running daily revenue per Category; unreadable or uncategorised lines go to quarantine."""
    lines = sale_line_stream(spark, source).select(
        "txn_id", F.col("Date").alias("Date_Text"), F.col("Day").alias("Date"), "Category", "Quantity",
        money_units(F.col("Price") * F.col("Quantity")).alias("__units"), set_aside_reason(F.col("Day"), F.col("Category")).alias("reason"),
    )

    def totals(batch: DataFrame) -> DataFrame:
        kept = batch.where(F.col("Date").isNotNull() & F.col("Category").isNotNull())
        return kept.groupBy("Date", "Category").agg(
            F.sum("__units").alias("__units"), F.sum("Quantity").alias("Quantity"), F.count("*").alias("Lines")
        )

    def rejected(batch: DataFrame) -> DataFrame:
        return batch.where("reason IS NOT NULL").select("txn_id", "Date_Text", "reason")

    write = _write_each(_write_batch(f"{out}/daily", totals), _write_batch(f"{out}/quarantine", rejected))
    _run(lines.writeStream.outputMode("append").foreachBatch(write), f"{out}/_checkpoint")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return spark.read.parquet(f"{out}/daily").groupBy("Date", "Category").agg(
        (total("__units").cast("double") / F.lit(10_000)).alias("Total_Sales"),
        total("Quantity").cast("long").alias("Quantity"), F.sum("Lines").alias("Lines"),
    )


def streaming_daily_sentiment(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Running labelled post counts and score per posting day."""
    posts = file_stream(spark, source, POSTS).dropDuplicates(["post_id"]).select(F.to_date("posted_at").alias("Date"), "label")

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("Date").agg(
            *(F.count_if(F.col("label") == label).alias(f"{label.capitalize()}_Count") for label in ("positive", "negative", "neutral"))
        )

    _run(posts.writeStream.outputMode("append").foreachBatch(_write_batch(f"{out}/daily", counts)), f"{out}/_checkpoint")
    labelled = ["Positive_Count", "Negative_Count", "Neutral_Count"]
    d = spark.read.parquet(f"{out}/daily").groupBy("Date").agg(*(F.sum(c).alias(c) for c in labelled))
    d = d.withColumn("Total_Count", F.col("Positive_Count") + F.col("Negative_Count") + F.col("Neutral_Count"))
    return d.withColumn("Sentiment_Score", score(F.col("Positive_Count"), F.col("Negative_Count"), F.col("Total_Count"))) \
        .select("Date", *COUNT_COLUMNS, "Sentiment_Score")


def streaming_weather_enrichment(spark: SparkSession, source: str, weather: DataFrame, out: str) -> DataFrame:
    """Each arriving kept line joined to the static city weather of its day (left join)."""
    lines = sale_line_stream(spark, source).where(F.col("Day").isNotNull())
    w = weather.select("Location", F.col("Date").alias("Day"), "Temperature", "Precipitation", "Weather_Condition")
    j = lines.join(w, ["Location", "Day"], "left")
    rows = j.select(
        "txn_id", F.col("Day").alias("Date"), "Location", "Category",
        (F.col("Price") * F.col("Quantity")).alias("Line_Sales"),
        "Temperature", "Precipitation", "Weather_Condition",
    )
    _run(rows.writeStream.outputMode("append").foreachBatch(_write_batch(f"{out}/enriched")), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/enriched").drop("batch")


def source_folder(tables_dir: str, name: str) -> str:
    """The file of one input table, used as a stream source path."""
    return table_path(tables_dir, name)


__all__ = ["streaming_daily_sales", "streaming_daily_sentiment", "streaming_weather_enrichment", "money_sum"]
