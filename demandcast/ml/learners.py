"""The six regressor options with the service's presets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandcast.ml.kernel import RandomFourierFeatures
from demandcast.ml.trees import BoostedTrees, ForestTrees, Preset, TreesModel

MODEL_TYPES = ["ensemble", "forest", "boosted", "deep_boosted", "ridge", "kernel"]

# Display names used in registry model names.
MODEL_NAMES = {
    "ensemble": "Ensemble", "forest": "RandomForest", "boosted": "BoostedTrees",
    "deep_boosted": "DeepBoostedTrees", "ridge": "Ridge", "kernel": "Kernel",
}

# Member weights of the voting ensemble: forest, first boosted, second boosted.
ENSEMBLE_WEIGHTS = (1.0, 1.2, 1.1)
RIDGE_ALPHA = 0.5
KERNEL_GAMMA = 0.01
KERNEL_C = 100.0
KERNEL_FEATURES = 256

FOREST = Preset(rounds=500, depth=15, bootstrap=True, split_root=True, least_rows=2)
#: Single boosted options: half of the rounds with sampling, or more and deeper trees on all rows.
BOOSTED = Preset(rounds=500, rate=0.01, depth=7, row_share=0.8, feature_share=0.8, l1=0.001, l2=1.0)
DEEP_BOOSTED = Preset(rounds=1000, rate=0.01, depth=8, l2=3.0)
#: Members of the ensemble: a forest of smaller trees, and two boosted ones that learn faster in fewer rounds.
FOREST_MEMBER = Preset(rounds=250, depth=10, bootstrap=True)
BOOSTED_MEMBER = Preset(rounds=250, rate=0.03, depth=6, row_share=0.8, feature_share=0.8, l2=1.0)
DEEP_BOOSTED_MEMBER = Preset(rounds=250, rate=0.03, depth=6, l2=3.0)


def ridge_reg_param(train: DataFrame, label: str, alpha: float = RIDGE_ALPHA) -> float:
    """MLlib's regParam equal to closed-form ridge sum-of-squares + alpha |w|^2.

    MLlib scales the loss by 1/(2n) and, with standardization off, still
    measures the penalty in units of the label's standard deviation.
    """
    r = train.agg(F.stddev_pop(label).alias("s"), F.count("*").alias("n")).first()
    if not r["n"] or not r["s"]:
        return 0.0
    return alpha * float(r["s"]) / float(r["n"])


def ridge(reg_param: float, prediction_col: str = "prediction") -> LinearRegression:
    return LinearRegression(
        regParam=reg_param, elasticNetParam=0.0, solver="normal", standardization=False,
        fitIntercept=True, predictionCol=prediction_col,
    )


def ensemble_stages() -> list:
    """Three members and their weighted mean."""
    members = [
        ForestTrees(FOREST_MEMBER, predictionCol="forest_prediction", spare=2),
        BoostedTrees(BOOSTED_MEMBER, predictionCol="boosted_prediction"),
        BoostedTrees(DEEP_BOOSTED_MEMBER, predictionCol="deep_boosted_prediction"),
    ]
    w1, w2, w3 = ENSEMBLE_WEIGHTS
    blend = SQLTransformer(statement=(
        f"SELECT *, ({w1} * forest_prediction + {w2} * boosted_prediction + {w3} * deep_boosted_prediction) "
        f"/ {w1 + w2 + w3} AS prediction FROM __THIS__"
    ))
    return [*members, blend]


def learner_stages(model_type: str, train: DataFrame, label: str, input_dim: int) -> list:
    """Stages for ``model_type`` reading ``features`` and writing ``prediction``; the ensemble's members come fitted."""
    if model_type == "forest":
        return [ForestTrees(FOREST)]
    if model_type == "boosted":
        return [BoostedTrees(BOOSTED)]
    if model_type == "deep_boosted":
        return [BoostedTrees(DEEP_BOOSTED)]
    if model_type == "ridge":
        return [ridge(ridge_reg_param(train, label))]
    if model_type == "kernel":
        rff = RandomFourierFeatures(inputCol="features", outputCol="rff", gamma=KERNEL_GAMMA,
                                    numFeatures=KERNEL_FEATURES, inputDim=input_dim, seed=42)
        penalty = ridge_reg_param(train, label, alpha=1.0 / (2.0 * KERNEL_C))
        lr = LinearRegression(featuresCol="rff", regParam=penalty, elasticNetParam=0.0, solver="normal", standardization=False)
        return [rff, lr]
    if model_type == "ensemble":
        *members, blend = ensemble_stages()
        binned = members[0].binned(train)
        with ThreadPoolExecutor(len(members)) as pool:  # the forest leaves a core to each boosted member
            return [*pool.map(lambda m: m.fit_binned(binned), members), blend]
    raise ValueError(f"unknown model type {model_type!r}; expected one of {MODEL_TYPES}")


def forest_member(model) -> TreesModel | None:
    """The forest inside a fitted pipeline (the forest option or the ensemble's member)."""
    return next((s for s in model.stages if isinstance(s, TreesModel) and s.getOrDefault("mean")), None)


__all__ = ["MODEL_TYPES", "Pipeline", "learner_stages", "forest_member"]
