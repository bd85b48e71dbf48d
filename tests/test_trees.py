import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from demandcast.ml import trees
from demandcast.ml.trees import BoostedTrees, Exchange, ForestTrees, Grower, Preset
from demandcast.session import new_run_folder

SMALL = Preset(rounds=12, rate=0.3, depth=4, l2=1.0)


def made_up_rows(n=900, seed=3):
    rng = np.random.default_rng(seed)
    x = np.concatenate([rng.normal(size=(n, 3)).round(1), np.eye(4)[rng.integers(0, 4, n)]], 1)
    return x, 3 * (x[:, 0] > 0.5) + x[:, 1] + 2 * x[:, 4] + rng.normal(size=n) / 10


@pytest.fixture(scope="module")
def rows(spark):
    x, y = made_up_rows()
    return spark.createDataFrame([(i, a.tolist(), float(b)) for i, (a, b) in enumerate(zip(x, y))], "id int, x array<double>, label double") \
        .withColumn("features", array_to_vector("x")).cache()


def test_first_split_is_the_best_one():
    x, y = made_up_rows()
    tree, _, _ = Grower(x, y, Preset(rounds=1, rate=1.0, depth=1), Exchange(None), 0).grow(None, range(1))
    error = lambda go: sum(((y[s] - y[s].mean()) ** 2).sum() for s in (go, ~go) if s.any())
    best = min(error(x[:, f] <= t) for f in range(x.shape[1]) for t in np.unique(x[:, f]))
    assert error(x[:, tree.feature[0]] <= tree.threshold[0]) == pytest.approx(best)
    left = x[:, tree.feature[0]] <= tree.threshold[0]
    assert y.mean() + next(tree.leaves(x)) == pytest.approx(np.where(left, y[left].mean(), y[~left].mean()))


def test_tasks_grow_the_same_trees_together(spark, rows, monkeypatch):
    few = Preset(rounds=3, rate=0.3, depth=2, l1=0.1, feature_share=0.9)
    one = BoostedTrees(few).fit(rows)
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 300)
    monkeypatch.setattr(trees, "ROUNDS_AT_ONCE", 2)
    many = BoostedTrees(few).fit(rows)
    assert many.getOrDefault("errors") == pytest.approx(one.getOrDefault("errors"), rel=1e-6)
    assert many.getOrDefault("importances") == pytest.approx(one.getOrDefault("importances"), rel=1e-6)


def test_forest_is_the_mean_of_trees_that_differ(spark, rows, monkeypatch):
    preset = Preset(rounds=20, depth=9, bootstrap=True, split_root=True, least_rows=2)
    model = ForestTrees(preset).fit(rows)
    scored = model.transform(rows).withColumn("each", model.each_tree()).select("prediction", "label", "each").toPandas()
    each = np.stack(scored.each)
    assert each.shape == (900, 20)
    assert scored.prediction.to_numpy() == pytest.approx(each.mean(axis=1))
    assert each.std(axis=1).mean() > 0.05
    assert ((scored.prediction - scored.label) ** 2).mean() < 0.2 * scored.label.var()
    monkeypatch.setattr(trees, "ROWS_PER_TASK", 500)
    spread = ForestTrees(Preset(rounds=2, depth=3, bootstrap=True)).fit(rows).transform(rows)
    assert spread.agg(F.avg((F.col("prediction") - F.col("label")) ** 2)).first()[0] < 0.5 * scored.label.var()


def test_errors_fall_and_describe_the_saved_model(spark, rows):
    model = BoostedTrees(SMALL).fit(rows)
    errors = model.getOrDefault("errors")
    assert len(errors) == 12 and all(a >= b for a, b in zip(errors, errors[1:]))
    folder = new_run_folder(spark, "boosted-test")
    PipelineModel([model]).write().save(folder)
    scored = PipelineModel.load(folder).transform(rows)
    rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2))).first()[0]
    assert rmse == pytest.approx(errors[-1])


def test_constant_and_missing_inputs(spark):
    rows = spark.createDataFrame([([1.0, float("nan")], 5.0), ([1.0, 2.0], 5.0), ([1.0, 3.0], 8.0)], "x array<double>, label double")
    rows = rows.withColumn("features", array_to_vector("x"))
    found = BoostedTrees(Preset(rounds=1, rate=1.0, depth=2)).fit(rows).transform(rows).select("prediction").collect()
    assert [r[0] for r in found] == pytest.approx([6.5, 5.0, 6.5])  # the missing value goes with the larger ones


def test_indicators_take_little_memory():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(20_000, 5)), np.eye(150)[rng.integers(0, 150, 20_000)]], 1)
    batches = [pa.RecordBatch.from_arrays([pa.array(list(part)), pa.array(part[:, 0])], ["x", "y"]) for part in np.split(x, 20)]
    tracemalloc.start()
    grower = trees._prepared(None, iter(batches), Preset(rounds=1, depth=6))
    grower.grow(None, range(1))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < x.nbytes


def test_levels_with_many_nodes_are_added_up_in_parts(monkeypatch):
    x, y = made_up_rows()
    preset = Preset(rounds=3, depth=9, bootstrap=True, split_root=True, least_rows=2)
    whole, gains = Grower(x, y.round(), preset, Exchange(None), 0).forest(range(3))
    monkeypatch.setattr(trees, "SUMS_BYTES", 1)
    monkeypatch.setattr(trees, "NODES_AT_ONCE", 7)
    parts, others = Grower(x, y.round(), preset, Exchange(None), 0).forest(range(3))
    assert all(np.array_equal(a, b) for a, b in zip(vars(whole).values(), vars(parts).values()))
    assert np.array_equal(gains, others)


def test_features_of_one_date_are_added_up_together():
    rng = np.random.default_rng(5)
    day = rng.integers(0, 60, 20_000)
    columns = [c.astype(np.uint8) for c in (day, day // 30, day % 7, day % 30, rng.integers(0, 64, 20_000))]
    sizes = np.array([60, 2, 7, 30, 64])
    value, place, rows = rng.integers(0, 9, 20_000).astype(float), day % 3, np.arange(20_000)
    binned = trees.Binned([c.copy() for c in columns], sizes)
    assert len(binned.codes) <= 2 * len(day)  # the date's parts share their numbers
    found = np.zeros((2, 3, sizes.sum()))
    binned.add_up(found, rows, place, (value, None))
    expected = np.zeros_like(found)
    for start, column in zip(np.cumsum(sizes) - sizes, columns):
        np.add.at(expected[0], (place, start + column), value)
        np.add.at(expected[1], (place, start + column), 1)
    assert np.array_equal(found, expected)
    assert all(np.array_equal(binned.bins(np.array([f]), np.zeros(20_000, int), rows), c) for f, c in enumerate(columns))


def test_rows_travel_with_a_byte_for_each_value(spark, rows, monkeypatch):
    numbers = rows.select("x", F.col("label").alias("y"))
    packed = trees.blocks(numbers, trees.found_edges(numbers, 900), 3).agg(
        F.sum(F.length("bins")), F.sum(F.length("y")), F.count_distinct("task")
    ).first()
    assert tuple(packed) == (900 * (3 + 1), 900 * 8, 3)  # the four indicators share a byte


def test_trees_do_not_depend_on_which_like_feature_is_added_up_first():
    x, y = made_up_rows(5_000)
    twice = np.concatenate([x, x[:, ::-1]], 1)
    tree, _, _ = Grower(twice, y, Preset(rounds=4, depth=6, rate=0.5), Exchange(None), 0).grow(None, range(4))
    assert tree.feature.max() < x.shape[1]  # of two equal splits the first one is taken


def test_members_share_binned_rows_and_cores(spark, rows):
    forest = ForestTrees(Preset(rounds=40, depth=3, bootstrap=True), spare=2)
    binned = forest.binned(rows)
    parts = forest.fit_binned(binned).getOrDefault("trees").split("\n")
    assert len(parts) == min(max(1, spark.sparkContext.defaultParallelism - 2), 40)
    assert BoostedTrees(SMALL).fit_binned(binned).getOrDefault("errors") == BoostedTrees(SMALL).fit(rows).getOrDefault("errors")
