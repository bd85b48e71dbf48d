"""Encoding, filling of absent inputs, and restarts of streams, on small rows made up for the tests."""

import datetime as dt

from demandcast.ml.preprocess import one_hot_arrays
from demandcast.operators.enrich import standard_weather
from demandcast.session import new_run_folder
from demandcast.streaming import jobs


def test_last_and_unseen_levels_are_all_zeros(spark):
    train = spark.createDataFrame([("b", "x", "p"), ("a", "x", "p"), ("a", "x", "q"), ("c", "x", "q")], "w string, one string, two string")
    rows = spark.createDataFrame(
        [("a", "x", "p"), ("b", "x", "q"), ("c", "x", "p"), ("new", "y", "p"), (None, None, "p")], "w string, one string, two string"
    )
    found = one_hot_arrays(train, rows, ["w", "one", "two"]).collect()
    assert {r.w: r.w_Vec for r in found} == {"a": [1, 0], "b": [0, 1], "c": [0, 0], "new": [0, 0], None: [1, 0]}
    assert all(r.one_Vec == [] and r.two_Vec == [int(r.two == "p")] for r in found)


def test_condition_column_of_either_name(spark):
    table = spark.createDataFrame([("Haze",), (None,)], "WeatherCondition string")
    assert [r.Weather_Condition for r in standard_weather(table).collect()] == ["Haze", None]


def test_batch_written_twice_and_folder_of_part_files(spark):
    folder = new_run_folder(spark, "stream-test")
    write = jobs._write_batch(f"{folder}/out")
    for _ in range(2):
        write(spark.range(10), 0)
    assert spark.read.parquet(f"{folder}/out").count() == 10
    posts = [(i, dt.datetime(2024, 1, 1 + i % 2), "a", "en", "t", "positive", None) for i in range(6)]
    for part in (posts[:3], posts[3:]):
        spark.createDataFrame(part, jobs.POSTS).coalesce(1).write.mode("append").parquet(f"{folder}/posts.parquet")
        found = jobs.streaming_daily_sentiment(spark, f"{folder}/posts.parquet", f"{folder}/daily").collect()
        assert sum(r.Total_Count for r in found) == (3 if part[0][0] == 0 else 6)


def test_files_that_have_arrived_are_one_batch(spark):
    folder = new_run_folder(spark, "stream-test")
    lines = [(i % 9, "2024-01-02" if i % 3 else "no day", "p", "c", 2, 1.5, None, "Q", None) for i in range(12)]
    spark.createDataFrame(lines, jobs.SALES_TXN).repartition(4).write.parquet(f"{folder}/sales.parquet")
    found = jobs.streaming_daily_sales(spark, f"{folder}/sales.parquet", f"{folder}/out").collect()
    assert [(str(r.Date), r.Total_Sales, r.Quantity, r.Lines) for r in found] == [("2024-01-02", 18.0, 12, 6)]
    rejected = spark.read.parquet(f"{folder}/out/quarantine")
    assert sorted(r.txn_id for r in rejected.collect()) == [0, 3, 6]
    assert rejected.select("batch").distinct().count() == 1
