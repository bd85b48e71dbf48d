"""Feature, training, registry and forecasting jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandcast.ml import forecast as FC
from demandcast.ml.backtest import backtest
from demandcast.ml.evaluate import regression_metrics
from demandcast.ml.features import TARGET, build_feature_table
from demandcast.ml.learners import MODEL_NAMES, MODEL_TYPES, forest_member
from demandcast.ml.preprocess import fit_robust_stats, one_hot_arrays, robust_scale_sql, stratified_split
from demandcast.ml.train import ROW_KEY, TrainResult, train_model, train_models
from demandcast.ml.trees import TreesModel
from demandcast.operators.forecast_reports import format_forecast, forecast_summary, forecast_timeline
from demandcast.operators.scenario import scenario_grid
from demandcast.operators.sales import daily_sales_by_location, money_sum
from demandcast.plans.enrichment import combined_table
from demandcast.session import new_run_folder
from demandcast.sources import registry as REG
from demandcast.sources.files import materialize
from demandcast.sources.tables import read_table

SCALED_COLUMNS = ["Temperature", "Precipitation", "Positive_Count", "Negative_Count", "Neutral_Count",
                  "Total_Count", "Sentiment_Score"]
ENCODED_COLUMNS = ["Weather_Condition", "Season"]
REGISTERED_AT = dt.datetime(2025, 1, 1, 12, 0, 0)


def trained(spark: SparkSession, tables_dir: str, model_type: str) -> TrainResult:
    """A model of that type, fitted to the tables as they are now."""
    return train_model(combined_table(spark, tables_dir), model_type)


def build_feature_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build_feature_table(combined_table(spark, tables_dir))


def holdout_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = combined_table(spark, tables_dir)
    out = stratified_split(c, TARGET, 0.2, 42, row_key=[k for k in ROW_KEY if k in c.columns])
    return out.select("Location", "Date", "Category", "Total_Sales", F.col("bin").cast("int"), "is_test")


def robust_scale_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = combined_table(spark, tables_dir)
    exprs = robust_scale_sql(fit_robust_stats(c, SCALED_COLUMNS))
    return c.selectExpr("Location", "Date", "Category", *exprs)


def one_hot_encode_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = combined_table(spark, tables_dir)
    out = one_hot_arrays(c, c, ENCODED_COLUMNS)
    return out.select("Location", "Date", "Category", *[f"{x}_Vec" for x in ENCODED_COLUMNS])


def _metrics_dict(metrics: DataFrame) -> dict:
    return metrics.first().asDict()


def train_forecast_model_job(spark: SparkSession, tables_dir: str, model_type: str = "ensemble",
                             user: str | None = None) -> DataFrame:
    """Train, evaluate on held-out rows, save the model and append its registry row."""
    res = trained(spark, tables_dir, model_type)
    run = new_run_folder(spark, "models")
    found = res.metrics.first()  # held-out rows are scored once, for the registry and for the caller
    REG.register(spark, res.model, f"{run}/registry", f"{run}/model", MODEL_NAMES[model_type], user, found.asDict(), REGISTERED_AT)
    return spark.createDataFrame([found], res.metrics.schema)


def _held_out_metrics(spark, tables_dir, model_type) -> DataFrame:
    res = trained(spark, tables_dir, model_type)
    run = new_run_folder(spark, "models")
    res.model.write().save(f"{run}/model")
    return res.metrics.drop("model_type")


def train_random_forest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _held_out_metrics(spark, tables_dir, "forest")


def train_boosted_trees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _held_out_metrics(spark, tables_dir, "boosted")


def train_deep_boosted_trees_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _held_out_metrics(spark, tables_dir, "deep_boosted")


def train_ridge_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _held_out_metrics(spark, tables_dir, "ridge")


def train_kernel_regression_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _held_out_metrics(spark, tables_dir, "kernel")


def train_voting_ensemble_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _held_out_metrics(spark, tables_dir, "ensemble")


def encoded_feature_names(model, sample: DataFrame) -> list[str]:
    """Names of the assembled features: scaled columns by name, one-hot levels as column=level."""
    prep = model.stages[: next(i for i, s in enumerate(model.stages) if type(s).__name__ == "VectorAssembler") + 1]
    from pyspark.ml import PipelineModel

    meta = PipelineModel(stages=prep).transform(sample.limit(1)).schema["features"].metadata["ml_attr"]
    names: dict[int, str] = {}
    for group in meta["attrs"].values():
        for a in group:
            raw = a["name"]
            if "__vec_" in raw:
                col, level = raw.split("__vec_", 1)
                names[a["idx"]] = f"{col}={level}"
            else:
                names[a["idx"]] = raw.replace("__in", "")
    return [names.get(i, f"f{i}") for i in range(meta["num_attrs"])]


def feature_importance(spark: SparkSession, model, sample: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` encoded features by tree importance or absolute ridge coefficient."""
    names = encoded_feature_names(model, sample)
    forest = forest_member(model)
    values = None
    if forest is not None:
        values = forest.getOrDefault("importances")
    else:
        for s in model.stages:
            if isinstance(s, TreesModel):
                values = s.getOrDefault("importances")
            elif isinstance(s, LinearRegressionModel) and s.getFeaturesCol() == "features":
                values = [abs(x) for x in s.coefficients.toArray().tolist()]
    schema = "rank int, feature string, importance double"
    if values is None:
        return spark.createDataFrame([], schema)
    pairs = spark.createDataFrame(list(zip(names, [float(v) for v in values])), "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature"))
    top = pairs.orderBy(F.col("importance").desc(), F.col("feature")).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "importance")


def top_feature_importance_job(spark: SparkSession, tables_dir: str, model_type: str = "ensemble") -> DataFrame:
    res = trained(spark, tables_dir, model_type)
    return feature_importance(spark, res.model, res.train)


def training_curve_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training RMSE after each round of the boosted option, from its own fitted trees."""
    res = trained(spark, tables_dir, "boosted")
    errors = next(s for s in res.model.stages if isinstance(s, TreesModel)).getOrDefault("errors")
    return spark.createDataFrame(list(enumerate(errors, 1)), "round int, rmse double")


def register_model_job(spark: SparkSession, tables_dir: str, model_type: str = "ridge", user: str | None = "u_demo",
                       created_at: dt.datetime = REGISTERED_AT) -> DataFrame:
    """Save a trained model, append its registry row, and return the row as stored."""
    res = trained(spark, tables_dir, model_type)
    run = new_run_folder(spark, "models")
    REG.register(spark, res.model, f"{run}/registry", f"{run}/model", MODEL_NAMES[model_type], user,
                 _metrics_dict(res.metrics), created_at)
    stored = spark.read.parquet(f"{run}/registry")
    return stored.select("name", "user_id", "type", "metrics", "model_path", "created_at")


def _grid_and_history(spark: SparkSession, tables_dir: str):
    req = read_table(spark, tables_dir, "scenarios")
    daily = daily_sales_by_location(read_table(spark, tables_dir, "sales_txn"))
    return scenario_grid(req, daily), combined_table(spark, tables_dir)


def _first_request(grid: DataFrame) -> DataFrame:
    first = grid.agg(F.min("scenario_id").alias("__id"))
    return grid.join(F.broadcast(first), F.col("scenario_id") == F.col("__id")).drop("__id")


def forecast_scenario_job(spark: SparkSession, tables_dir: str, model_type: str = "ensemble") -> DataFrame:
    """Forecast the first accepted request (lowest scenario_id)."""
    res = trained(spark, tables_dir, model_type)
    grid, history = _grid_and_history(spark, tables_dir)
    pred = FC.predict(res.model, _first_request(grid), history)
    return pred.select("Date", "Category", "Predicted_Sales", "Day_Type").orderBy("Date", "Category")


def prediction_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the trees of the forest option spread for each row of the first accepted request."""
    res = trained(spark, tables_dir, "forest")
    grid, history = _grid_and_history(spark, tables_dir)
    pred = FC.predict(res.model, _first_request(grid), history)
    out = FC.with_intervals(res.model, pred, ["Date", "Category"])
    return out.select("Date", "Category", "Lower_Bound", "Upper_Bound", "Prediction_Volatility")


def scenario_batch_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast every accepted request at once; write it partitioned by request and the rejections."""
    from demandcast.plans.scenarios import rejected_requests

    res = trained(spark, tables_dir, "ensemble")
    grid, history = _grid_and_history(spark, tables_dir)
    pred = FC.predict(res.model, grid, history)
    cols = ["scenario_id", "Location", "Date", "Category", "Predicted_Sales", "Day_Type"]
    out = FC.with_intervals(res.model, pred, cols)
    run = new_run_folder(spark, "scenario_forecasts")
    rejected_requests(spark, tables_dir).write.parquet(f"{run}/rejected")
    stored = materialize(spark, out.select(*cols, "Lower_Bound", "Upper_Bound", "Prediction_Volatility"),
                         f"{run}/forecasts", partition_by=["scenario_id"])
    return stored


def train_and_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and register the ensemble, forecast the first request with bands,
    and return the forecast with display text and the headline figures."""
    res = trained(spark, tables_dir, "ensemble")
    run = new_run_folder(spark, "models")
    REG.register(spark, res.model, f"{run}/registry", f"{run}/model", MODEL_NAMES["ensemble"], None,
                 _metrics_dict(res.metrics), REGISTERED_AT)
    grid, history = _grid_and_history(spark, tables_dir)
    one = _first_request(grid)
    pred = FC.predict(res.model, one, history)
    bands = FC.with_intervals(res.model, pred, ["Location", "Date", "Category", "Predicted_Sales", "Day_Type"])
    text = format_forecast(bands)
    hist = history.join(one.select("Location").distinct(), "Location")
    summary = forecast_summary(forecast_timeline(hist, bands))
    return bands.join(text, ["Date", "Category"]).crossJoin(summary)


def backtest_forecasts_job(spark: SparkSession, tables_dir: str, model_type: str = "ensemble") -> DataFrame:
    """How well models of that type would have predicted each of the last five 30-day periods."""
    return backtest(combined_table(spark, tables_dir), new_run_folder(spark, "backtest"), model_type)


def select_forecast_model_job(spark: SparkSession, tables_dir: str, user: str | None = None) -> DataFrame:
    """Train every model option on the same rows, rank them by held-out error, and register the best one."""
    results = train_models(combined_table(spark, tables_dir), MODEL_TYPES)
    found = sorted((_metrics_dict(r.metrics) | {"result": r} for r in results), key=lambda m: (m["rmse"], m["model_type"]))
    run, best = new_run_folder(spark, "models"), found[0]
    REG.register(spark, best.pop("result").model, f"{run}/registry", f"{run}/model", MODEL_NAMES[best["model_type"]], user, best,
                 REGISTERED_AT)
    columns = ["model_type", "r2", "mae", "mse", "rmse", "mape", "accuracy_level", "n_train", "n_test"]
    return spark.createDataFrame(
        [(rank, *(m[c] for c in columns)) for rank, m in enumerate(found, 1)],
        "rank int, model_type string, r2 double, mae double, mse double, rmse double, mape double, accuracy_level string, "
        "n_train bigint, n_test bigint",
    )


def forecast_accuracy_by_city_job(spark: SparkSession, tables_dir: str, model_type: str = "ensemble") -> DataFrame:
    """Held-out accuracy per city and category, as one large city hides the others in the overall figures."""
    res = trained(spark, tables_dir, model_type)
    found = regression_metrics(res.model.transform(res.test), TARGET, "prediction", ["Location", "Category"])
    return found.select("Location", "Category", F.col("n_rows").alias("n_test"), "r2", "mae", "mse", "rmse", "mape", "accuracy_level")


def scenario_driver_effects_job(spark: SparkSession, tables_dir: str, model_type: str = "ensemble") -> DataFrame:
    """How much of every forecast comes from the requested temperature, weather and sentiment."""
    res = trained(spark, tables_dir, model_type)
    grid, history = _grid_and_history(spark, tables_dir)
    return FC.driver_effects(res.model, grid, history)
