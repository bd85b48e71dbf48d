"""Models that each grow in one task are trained at the same time."""

import datetime as dt
from threading import Barrier
from types import SimpleNamespace

from pyspark.sql import functions as F

from demandcast.ml import train
from demandcast.ml.learners import MODEL_TYPES


def test_all_model_options_are_trained_at_once(spark, monkeypatch):
    rows = spark.createDataFrame([(1.0, False), (2.0, True), (3.0, True)], "Total_Sales double, is_test boolean")
    together = Barrier(len(MODEL_TYPES), timeout=60)

    def fitted(*_):
        together.wait()
        return SimpleNamespace(transform=lambda test: test.withColumn("prediction", F.lit(2.0)))

    monkeypatch.setattr(train, "split_features", lambda *_: rows)
    monkeypatch.setattr(train, "encode", lambda _: SimpleNamespace(rows=rows, inputs=()))
    monkeypatch.setattr(train, "fit_encoded", fitted)
    assert [r.metrics.first().model_type for r in train.train_models(rows, MODEL_TYPES)] == MODEL_TYPES
