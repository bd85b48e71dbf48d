"""Random Fourier features (Rahimi and Recht, 2007) approximating the
radial-basis kernel exp(-gamma * |x - x'|^2), as a persistable pipeline stage.

The map is applied per Arrow batch with NumPy; rows are never handled one at a
time. Batches hold only the values that aren't 0, and a few rows at a time are
written out in full, so that memory doesn't grow with the number of indicators.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol, Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import functions as F

from demandcast.ml.vectors import Values, arrays


class RandomFourierFeatures(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """z(x) = sqrt(2/D) cos(W x + b), W ~ N(0, 2 gamma), b ~ U(0, 2 pi)."""

    gamma = Param(Params._dummy(), "gamma", "kernel width", typeConverter=TypeConverters.toFloat)
    numFeatures = Param(Params._dummy(), "numFeatures", "output dimension D", typeConverter=TypeConverters.toInt)
    inputDim = Param(Params._dummy(), "inputDim", "input dimension d", typeConverter=TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "random seed", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol="features", outputCol="rff", gamma=0.01, numFeatures=256, inputDim=1, seed=42):
        super().__init__()
        self._setDefault(gamma=0.01, numFeatures=256, inputDim=1, seed=42)
        self._set(**self._input_kwargs)

    def _weights(self):
        rng = np.random.default_rng(self.getOrDefault("seed"))
        d, D = self.getOrDefault("inputDim"), self.getOrDefault("numFeatures")
        W = rng.normal(0.0, np.sqrt(2.0 * self.getOrDefault("gamma")), size=(d, D))
        b = rng.uniform(0.0, 2.0 * np.pi, size=D)
        return W, b

    def _transform(self, dataset):
        W, b = self._weights()
        scale = np.sqrt(2.0 / W.shape[1])

        @F.arrow_udf("array<double>")
        def rff(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                found = [scale * np.cos(x @ W + b) for x in Values.of(batch).tables()]
                yield arrays(np.concatenate(found) if found else np.zeros((0, W.shape[1])))

        return dataset.withColumn(self.getOutputCol(), array_to_vector(rff(F.unwrap_udt(self.getInputCol()))))
