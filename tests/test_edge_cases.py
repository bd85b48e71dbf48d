"""Worked cases on small rows built here. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from demandcast.functions.bins import SENTIMENT_BIN, TEMP_BIN, right_closed_bin
from demandcast.functions.dates import calendar_columns, sale_day
from demandcast.functions.weather import is_rainy, simple_condition
from demandcast.ml.evaluate import accuracy_level, regression_metrics, residual_outliers
from demandcast.operators import reports as R
from demandcast.operators import sales as S
from demandcast.operators import sentiment as SN
from demandcast.operators import stats
from demandcast.operators import windows as WN
from demandcast.plans.sales import repair_sale_days

D = dt.date


def test_three_sample_rows_roll_up(spark):
    raw = spark.createDataFrame(
        [(1, "2023-01-01", "P001", "Electronics", 5, 15000.0), (2, "2023-01-01", "P002", "Clothing", 10, 1200.0),
         (3, "2023-01-02", "P001", "Electronics", 3, 15000.0), (3, "2023-01-02", "P001", "Electronics", 3, 15000.0)],
        "txn_id long, Date string, Product_ID string, Category string, Quantity long, Price double",
    )
    out = sorted(tuple(r) for r in S.prepare_sales(raw).collect())
    assert out == [
        (D(2023, 1, 1), "Clothing", 12000.0, 10, 12000.0),
        (D(2023, 1, 1), "Electronics", 75000.0, 5, 75000.0),
        (D(2023, 1, 2), "Electronics", 45000.0, 3, 60000.0),
    ]
    kpi = R.sales_kpis(S.prepare_sales(raw)).first()
    assert kpi.total_sales == 132000.0 and kpi.avg_sales == 44000.0
    growth = R.average_daily_growth(S.prepare_sales(raw)).first().growth_pct
    assert growth == pytest.approx(-48.2759, abs=1e-4)


def test_sale_day_forms(spark):
    texts = ["2023-06-30 08:39:32", "2023-06-30T08:39:32.226003968", "2/3/2023", "45000", " 2023-01-05 ",
             "n/a", "", "  ", "2023-02-30", "00/00/0000", "yesterday", None, "1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(sale_day(F.col("t")).alias("d")).collect()]
    assert got == [D(2023, 6, 30), D(2023, 6, 30), D(2023, 2, 3), D(2023, 3, 15), D(2023, 1, 5),
                   None, None, None, None, None, None, None, None]


def test_category_from_product_id(spark):
    raw = spark.createDataFrame([("2023-01-01", "P001", 10.0)], "Date string, Product_ID string, Sales double")
    assert S.normalize_layout(raw).first().Category == "Category_P"


def test_unknown_layout_fails(spark):
    raw = spark.createDataFrame([("2023-01-01", "P001")], "Date string, Product_ID string")
    with pytest.raises(ValueError):
        S.normalize_layout(raw)


def test_winsorize_keeps_rows_and_nulls(spark):
    df = spark.createDataFrame([("a", float(v)) if v is not None else ("a", None) for v in [1, 2, 3, 4, 100, None]],
                               "Category string, Total_Sales double")
    got = [r.c for r in stats.winsorize(df, "Total_Sales", ["Category"], "c").orderBy(F.col("Total_Sales").asc_nulls_last()).collect()]
    assert got == [1, 2, 3, 4, 10, None]


def _series(spark, values):
    rows = [("k", D(2023, 1, i + 1), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "key string, Date date, v double")


def test_rolling_volatility(spark):
    out = WN.with_rolling_std(_series(spark, [10.0, 20.0, 30.0]), "v", ["key"], 7, "s").orderBy("Date").collect()
    assert out[0].s is None and out[1].s == pytest.approx(7.0711, abs=1e-4) and out[2].s == pytest.approx(10.0)


def test_fill_both_ways_and_interpolate(spark):
    df = _series(spark, [None, 1.0, None, 3.0, None])
    ff = [r.v for r in WN.fill_forward_backward(df, ["v"], ["key"]).orderBy("Date").collect()]
    assert ff == [1, 1, 1, 3, 3]
    li = [r.v for r in WN.interpolate_linear(df, ["v"], ["key"]).orderBy("Date").collect()]
    assert li == [None, 1, 2, 3, 3]


def test_repair_days_follow_category_order(spark):
    raw = spark.createDataFrame(
        [(1, "A", "bad"), (2, "B", "2023-01-01"), (3, "B", "2023-01-05"), (4, "B", "n/a"), (5, "C", "??")],
        "txn_id long, Category string, Date string",
    )
    got = {r.txn_id: r.Day for r in repair_sale_days(raw).collect()}
    assert got[1] == D(2023, 1, 1) and got[4] == D(2023, 1, 5) and got[5] == D(2023, 1, 5)


def test_calendar_example(spark):
    df = spark.createDataFrame([(D(2021, 1, 1),)], "Date date")
    r = df.select(*[c.alias(n) for n, c in calendar_columns(F.col("Date")).items()]).first()
    assert (r.DayOfWeek, r.WeekOfYear, r.IsWeekend) == (4, 53, 0)


def test_bins(spark):
    df = spark.createDataFrame([(v,) for v in [-100.0, 0.0, 15.0, 15.1, 101.0]], "t double")
    assert [r.b for r in df.select(right_closed_bin(F.col("t"), *TEMP_BIN).alias("b")).collect()] == [
        None, "Freezing", "Cold", "Mild", None]
    df = spark.createDataFrame([(v,) for v in [-1.0, -0.5, 0.1, 1.0]], "t double")
    assert [r.b for r in df.select(right_closed_bin(F.col("t"), *SENTIMENT_BIN).alias("b")).collect()] == [
        None, "Very Negative", "Neutral", "Very Positive"]


def test_conditions(spark):
    df = spark.createDataFrame([("Snow showers",), ("Thunderstorm",), ("Dust",), ("overcast clouds",), (None,)], "c string")
    assert [r.s for r in df.select(simple_condition(F.col("c")).alias("s")).collect()] == [
        "Rainy", "Stormy", "Other", "Cloudy", None]
    df = spark.createDataFrame([("Stormy",), ("light rain",), (None,)], "c string")
    assert [r.f for r in df.select(is_rainy(F.col("c")).alias("f")).collect()] == [1, 0, 0]


def test_calendar_adjusted_sentiment(spark):
    df = spark.createDataFrame([(0.9, D(2023, 12, 2)), (0.0, D(2023, 1, 2)), (None, D(2023, 1, 2))], "s double, d date")
    got = [r.a for r in df.select(SN.calendar_adjusted(F.col("s"), F.col("d")).alias("a")).collect()]
    assert got[0] == 1.0 and got[1] == pytest.approx(-0.15) and got[2] is None


def test_daily_score_and_empty_day(spark):
    labels = ["positive"] * 6 + ["negative"] * 2 + ["neutral"] * 2
    rows = [(i, dt.datetime(2023, 1, 1, 10), lab) for i, lab in enumerate(labels)] + [(99, dt.datetime(2023, 1, 3, 9), None)]
    posts = spark.createDataFrame(rows, "post_id long, posted_at timestamp_ntz, label string")
    out = {r.Date: r.Sentiment_Score for r in SN.daily_post_sentiment(posts).collect()}
    assert out == {D(2023, 1, 1): 0.4, D(2023, 1, 2): 0.0, D(2023, 1, 3): 0.0}


def test_polarity_ignores_case_and_punctuation(spark):
    # Made-up posts and word list.
    posts = spark.createDataFrame([(1, "BEST deal, won't!"), (2, "best deal wont"), (3, "🙂 ничего")], "post_id long, text string")
    lex = spark.createDataFrame([("best", 1.0), ("wont", -0.5)], "word string, score double")
    got = {r.post_id: (r.matched, r.polarity) for r in SN.post_polarity(posts, lex).collect()}
    assert got[1] == got[2] == (2, 0.25) and got[3] == (0, 0.0)


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    rows = {(r.col_a, r.col_b): r.corr for r in stats.correlation_long(df, ["a", "b"]).collect()}
    assert rows[("a", "b")] is None and rows[("a", "a")] == pytest.approx(1.0)


def test_metrics_example(spark):
    df = spark.createDataFrame([(100.0, 110.0), (200.0, 190.0), (300.0, -5.0)], "label double, prediction double")
    m = regression_metrics(df).first()
    assert m.mae == pytest.approx(106.6667, abs=1e-4)
    assert m.mse == pytest.approx(30066.6667, abs=1e-3)
    assert m.mape == pytest.approx(38.3333, abs=1e-4)
    assert m.r2 == pytest.approx(-3.51, abs=1e-2)
    assert residual_outliers(df).first().outlier_count == 0


def test_accuracy_tier_is_strict(spark):
    df = spark.createDataFrame([(0.9, 5.0), (None, 5.0)], "r2 double, mape double")
    got = [r.a for r in df.select(accuracy_level(F.col("r2"), F.col("mape")).alias("a")).collect()]
    assert got == ["Very Good - Reliable for Business Decisions", "Needs Improvement - Review Data Quality and Features"]


def test_ensemble_blend(spark):
    from demandcast.ml.learners import ensemble_stages

    blend = ensemble_stages()[-1]
    df = spark.createDataFrame([(100.0, 200.0, 300.0)], "forest_prediction double, boosted_prediction double, deep_boosted_prediction double")
    assert blend.transform(df).first().prediction == pytest.approx(203.0303, abs=1e-4)
