from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from demandcast.ml.train import TrainResult
from demandcast.plans import training


def test_held_out_rows_are_scored_once(spark, monkeypatch):
    scored = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def score(_):
        scored.add(1)
        return 0.5

    metrics = spark.range(1).select(score("id").alias("r2"))
    monkeypatch.setattr(training, "trained", lambda *_: TrainResult(PipelineModel(stages=[]), None, None, metrics, ()))
    assert training.train_forecast_model_job(spark, "").first().r2 == 0.5
    assert scored.value == 1
