import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import Vectors

from demandcast.ml import trees
from demandcast.ml.kernel import RandomFourierFeatures
from demandcast.ml.trees import BoostedTrees, Preset
from demandcast.ml.vectors import Values


def as_arrow(indicators: np.ndarray, width: int) -> pa.Array:
    """Sparse vectors with one indicator each."""
    ends = pa.array(np.arange(len(indicators) + 1, dtype=np.int32))
    return pa.StructArray.from_arrays(
        [pa.array(np.zeros(len(indicators), np.int8)), pa.array(np.full(len(indicators), width, np.int32)),
         pa.ListArray.from_arrays(ends, pa.array(indicators.astype(np.int32))), pa.ListArray.from_arrays(ends, pa.array(np.ones(len(indicators))))],
        ["type", "size", "indices", "values"],
    )


def test_sparse_and_dense_vectors_give_the_same_predictions(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.normal(size=(200, 2)).round(1), np.eye(20)[rng.integers(0, 20, 200)]], 1)
    y = x[:, 0] + 3 * x[:, 5]
    sparse = lambda a: Vectors.sparse(len(a), np.flatnonzero(a).tolist(), a[a != 0].tolist())
    frame = lambda as_vector: spark.createDataFrame(
        [(i, as_vector(a), float(b)) for i, (a, b) in enumerate(zip(x, y))], ["id", "features", "label"]
    )
    mixed, dense = frame(lambda a: sparse(a) if a[0] > 0 else Vectors.dense(a)), frame(Vectors.dense)
    model = BoostedTrees(Preset(rounds=3, rate=0.5, depth=3)).fit(mixed)
    kernel = RandomFourierFeatures(inputCol="features", outputCol="rff", gamma=0.1, numFeatures=8, inputDim=22, seed=1)
    found = [kernel.transform(model.transform(f)).orderBy("id").select("prediction", "rff").collect() for f in (mixed, dense)]
    assert [r.prediction for r in found[0]] == [r.prediction for r in found[1]]
    W, b = kernel._weights()
    for rows in found:
        assert np.allclose([r.rff.toArray() for r in rows], 0.5 * np.cos(x @ W + b))


def test_many_indicators_take_no_memory_for_zeros():
    rng = np.random.default_rng(1)
    there, width = rng.integers(0, 2_000, 10_000), 2_000
    tracemalloc.start()
    assert sum(x.sum() for x in Values.of(as_arrow(there, width)).tables()) == len(there)
    edges = [np.zeros(1)] * width
    packed = trees.Packing(edges).pack(Values.of(as_arrow(there, width)))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert packed.shape == (10_000, width // 8)
    assert most < 10_000 * width * 8 / 2
    columns = trees.Packing(edges).columns([packed.T.copy()])
    assert all(np.array_equal(columns[f], there == f) for f in range(0, width, 77))
