import math
import random

import pytest

from pyspark.sql import functions as F

from demandcast.operators.quantiles import exact_quantiles
from demandcast.operators.stats import describe_columns, winsorize

POINTS = [0.0, 0.2, 0.25, 0.5, 0.75, 0.8, 1.0]


def by_sorting(values, p):
    values = sorted(values)
    at = p * (len(values) - 1)
    low, high = values[math.floor(at)], values[math.ceil(at)]
    return low + (high - low) * (at - math.floor(at))


def test_equal_to_sorting_the_whole_column(spark):
    rng = random.Random(3)
    shapes = {
        "spread": lambda: rng.uniform(-1, 1), "far": lambda: rng.choice([-1, 1]) * 10 ** rng.uniform(-9, 12),
        "close": lambda: 1e6 + rng.random(), "tied": lambda: float(rng.randrange(3)),
    }
    rows = [(g, *(None if rng.random() < 0.1 else make() for make in shapes.values())) for g in "aab" for _ in range(700)]
    df = spark.createDataFrame(rows, "g string, " + ", ".join(f"{c} double" for c in shapes)).repartition(7)
    for r in exact_quantiles(df, list(shapes), POINTS, ["g"]).collect():
        at = 1 + list(shapes).index(r.column_name)
        values = [row[at] for row in rows if row[0] == r.g and row[at] is not None]
        assert r.quantiles == pytest.approx([by_sorting(values, p) for p in POINTS], rel=1e-12)
    assert exact_quantiles(df, list(shapes), POINTS, ["g"]).count() == 8


def test_empty_constant_and_null_columns(spark):
    df = spark.createDataFrame([("a", 2, None), ("a", 2, None), (None, 5, None)], "g string, x int, y double")
    assert [tuple(r) for r in exact_quantiles(df, ["x", "y"], [0.5], ["g"]).collect()] == [("a", "x", [2.0])]
    assert exact_quantiles(df.where("x > 9"), ["x"], [0.5]).count() == 0
    described = {r.column_name: r for r in describe_columns(df, ["x", "y"]).collect()}
    assert described["x"].p50 == 2 and described["y"]["count"] == 0 and described["y"].p50 is None
    assert winsorize(df.where("x > 9"), "x", [], "capped").count() == 0
    assert [r.capped for r in winsorize(df, "y", [], "capped").collect()] == [None] * 3


def test_infinite_values_rank_first_and_last(spark):
    df = spark.createDataFrame([(v,) for v in (float("-inf"), 1.0, 2.0, 3.0, float("inf"))], "x double")
    assert exact_quantiles(df, ["x"], [0.0, 0.5, 1.0]).first().quantiles == [float("-inf"), 2.0, float("inf")]


def test_values_are_counted_once(spark):
    plan = exact_quantiles(spark.range(100).withColumn("x", F.rand(1)), ["x"], [0.5])
    plan.collect()
    assert "ReusedExchange" in plan._jdf.queryExecution().executedPlan().toString()
