"""Training: feature table, stratified hold-out, fitted preprocessing, learner, test metrics."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.ml.evaluate import regression_metrics
from demandcast.ml.features import TARGET, build_feature_table, input_columns
from demandcast.ml.learners import MODEL_TYPES, learner_stages
from demandcast.ml.preprocess import feature_pipeline_stages, stratified_split
from demandcast.session import shared_folder

#: What names a row without depending on averages, whose last digits vary from run to run.
ROW_KEY = ["Location", "Date", "Category"]

#: Trees are grown by many short passes over the training rows, so tasks shouldn't be smaller than this.
ROWS_PER_TASK = 20_000
#: A boosted model grows in one task, so all options are trained side by side.
MODELS_AT_ONCE = 6


@dataclass
class TrainResult:
    model: PipelineModel
    train: DataFrame
    test: DataFrame
    metrics: DataFrame
    inputs: tuple


def split_features(combined: DataFrame, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Feature table with ``bin`` and ``is_test``, checkpointed so training
    restarts from stored rows rather than from the sale lines. Rows are split
    by their sales as sold, before the feature table caps them."""
    shared_folder(combined.sparkSession)
    key = [c for c in ROW_KEY if c in combined.columns]
    split = stratified_split(combined.checkpoint(eager=True), TARGET, test_share, seed, row_key=key)
    return build_feature_table(split).checkpoint(eager=True)


@dataclass
class Encoded:
    """Training rows as vectors, and the fitted stages that make them."""

    stages: list
    rows: DataFrame
    size: int
    inputs: tuple


def encode(train: DataFrame) -> Encoded:
    """Fit preprocessing on training rows; the encoded ``rows`` are kept until the caller unpersists them."""
    cats, nums, passthrough = input_columns(train.drop("bin", "is_test"))
    prep = Pipeline(stages=feature_pipeline_stages(train, nums, cats, passthrough)).fit(train)
    encoded = prep.transform(train).select("features", F.col(TARGET).alias("label"))
    encoded = encoded.coalesce(train.count() // ROWS_PER_TASK + 1).persist()
    size = encoded.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    if size is None:
        size = encoded.first()["features"].size
    return Encoded(list(prep.stages), encoded, int(size), (cats, nums, passthrough))


def fit_encoded(encoded: Encoded, model_type: str) -> PipelineModel:
    learner = Pipeline(stages=learner_stages(model_type, encoded.rows, "label", encoded.size)).fit(encoded.rows)
    return PipelineModel(stages=encoded.stages + list(learner.stages))


def checked_type(model_type: str) -> str:
    if model_type not in MODEL_TYPES:
        raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_TYPES}")
    return model_type


def fit(train: DataFrame, model_type: str) -> tuple[PipelineModel, tuple]:
    """Fit preprocessing on training rows, then the learner on the encoded rows."""
    checked_type(model_type)
    encoded = encode(train)
    try:
        return fit_encoded(encoded, model_type), encoded.inputs
    finally:
        encoded.rows.unpersist()


def train_models(combined: DataFrame, model_types: Sequence[str], test_share: float = 0.2, seed: int = 42) -> list[TrainResult]:
    """Fit models of several types side by side, on the same encoded training rows, and test them on the same held-out ones."""
    types = [checked_type(t) for t in model_types]
    split = split_features(combined, test_share, seed)
    train, test = split.where(~F.col("is_test")), split.where(F.col("is_test"))
    counts = split.agg(F.count_if(~F.col("is_test")).alias("n_train"), F.count_if(F.col("is_test")).alias("n_test"))
    encoded = encode(train)

    def one(model_type: str) -> TrainResult:
        model = fit_encoded(encoded, model_type)
        metrics = regression_metrics(model.transform(test), label=TARGET, prediction="prediction").crossJoin(counts).select(
            F.lit(model_type).alias("model_type"), "r2", "mae", "mse", "rmse", "mape", "accuracy_level", "n_train", "n_test"
        )
        return TrainResult(model, train, test, metrics, encoded.inputs)

    try:
        with ThreadPoolExecutor(MODELS_AT_ONCE) as pool:
            return list(pool.map(one, types))
    finally:
        encoded.rows.unpersist()


def train_model(combined: DataFrame, model_type: str = "ensemble", test_share: float = 0.2, seed: int = 42) -> TrainResult:
    return train_models(combined, [model_type], test_share, seed)[0]
