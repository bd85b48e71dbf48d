"""Exact robust scaling, most-frequent imputation with one-hot encoding, and a
reproducible stratified hold-out split.

Fitted statistics become literals in a SQLTransformer, so a fitted pipeline
holds only built-in stages and saves and loads with MLlib persistence.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandcast.functions.bins import right_closed_index
from demandcast.operators.quantiles import exact_quantiles


def _lit(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return repr(float(v))


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def fit_robust_stats(train: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """Per column (median, IQR) over training non-null values; both None where there are none."""
    if not cols:
        return {}
    found = {r.column_name: r.quantiles for r in exact_quantiles(train, cols, [0.25, 0.5, 0.75]).collect()}
    return {c: (found[c][1], found[c][2] - found[c][0]) if c in found else (None, None) for c in cols}


def robust_scale_sql(stats: dict[str, tuple], output_suffix: str = "") -> str:
    """SQL for (coalesce(x, median) - median) / IQR, or x - median when IQR is 0."""
    exprs = []
    for c, (m, iqr) in stats.items():
        if m is None:
            e = "CAST(NULL AS DOUBLE)"
        else:
            centred = f"(coalesce(CAST({_q(c)} AS DOUBLE), {_lit(m)}) - {_lit(m)})"
            e = centred if not iqr else f"{centred} / {_lit(iqr)}"
        exprs.append(f"{e} AS {_q(c + output_suffix)}")
    return exprs


def fit_modes(train: DataFrame, cols: Sequence[str]) -> dict[str, str | None]:
    if not cols:
        return {}
    row = train.agg(*[F.mode(c, True).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def impute_sql(modes: dict[str, str | None], output_suffix: str = "") -> list[str]:
    return [f"coalesce({_q(c)}, {_lit(m)}) AS {_q(c + output_suffix)}" for c, m in modes.items()]


def fitted_transform_stage(train: DataFrame, numeric: Sequence[str], categorical: Sequence[str], suffix: str = "__in") -> SQLTransformer:
    """A SQLTransformer adding scaled numerics and imputed categoricals as ``<col><suffix>``."""
    exprs = robust_scale_sql(fit_robust_stats(train, numeric), suffix)
    exprs += impute_sql(fit_modes(train, categorical), suffix)
    select = ", ".join(["*"] + exprs)
    return SQLTransformer(statement=f"SELECT {select} FROM __THIS__")


def varying_levels(train: DataFrame, categorical: Sequence[str]) -> dict[str, list[str]]:
    """The levels of each column in byte order; columns with fewer than two are left out."""
    if not categorical:
        return {}
    row = train.agg(*[F.collect_set(c).alias(f"l{i}") for i, c in enumerate(categorical)]).first()
    levels = {c: sorted(row[f"l{i}"], key=str.encode) for i, c in enumerate(categorical)}
    return {c: own for c, own in levels.items() if len(own) > 1}


def encoder_stages(levels: dict[str, list[str]], suffix: str = "__in") -> list:
    """One indicator for every level but the last.

    The indexer knows all levels but the last and gives any other value, the
    last level included, one more index, which the encoder drops.
    """
    if not levels:
        return []
    categorical = list(levels)
    idx = [
        StringIndexerModel.from_labels(own[:-1], inputCol=c + suffix, outputCol=c + "__idx", handleInvalid="keep")
        for c, own in levels.items()
    ]
    ohe = OneHotEncoder(
        inputCols=[c + "__idx" for c in categorical], outputCols=[c + "__vec" for c in categorical],
        dropLast=True, handleInvalid="error",
    )
    return [*idx, ohe]


def feature_pipeline_stages(train: DataFrame, numeric, categorical, passthrough) -> list:
    """Fitted scaling stage, encoder stages and the assembler producing ``features``."""
    stages = [fitted_transform_stage(train, numeric, categorical)]
    levels = varying_levels(train, categorical)
    stages += encoder_stages(levels)
    inputs = [c + "__in" for c in numeric] + list(passthrough) + [c + "__vec" for c in levels]
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    return stages


def one_hot_arrays(train: DataFrame, df: DataFrame, categorical: Sequence[str]) -> DataFrame:
    """Per categorical column, an int array of indicators fitted on ``train``; empty if it has one level."""
    from pyspark.ml.functions import vector_to_array

    levels = varying_levels(train, categorical)
    stages = [fitted_transform_stage(train, [], categorical)] + encoder_stages(levels)
    model = Pipeline(stages=stages).fit(train)
    out = model.transform(df)
    return out.withColumns({
        f"{c}_Vec": (vector_to_array(F.col(c + "__vec")) if c in levels else F.array()).cast("array<int>")
        for c in categorical
    })


def stratified_split(df: DataFrame, value: str = "Total_Sales", test_share: float = 0.2, seed: int = 42,
                     row_key: Sequence[str] = (), buckets: int = 1024) -> DataFrame:
    """Add ``bin`` (sales quintile) and ``is_test``: ceil(share x n) test rows,
    each bin's test count within one of share x its size; fixed by the seed.

    Rows get a seeded hash in [0, 1). Per bin, counts per hash bucket (a table
    of at most 5 x ``buckets`` rows) locate the bucket where the bin's quota
    ends; rows below it are test, and only rows of that one bucket are ranked.
    No bin is ever sorted whole. If a bin has fewer than two rows, bins are
    ignored and the quota is drawn from all rows.
    """
    key_cols = [F.col(c).cast("string") for c in (row_key or df.columns)]
    h = F.xxhash64(F.lit(seed), *key_cols)
    u = (F.pmod(h, F.lit(2**62)).cast("double") / float(2**62))
    found = exact_quantiles(df, [value], [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]).first()
    edges = sorted(set(found.quantiles)) if found else []
    if len(edges) >= 2:
        binned = df.withColumn("bin", right_closed_index(F.col(value), edges))
    else:
        binned = df.withColumn("bin", F.lit(0))
    binned = binned.withColumn("__u", u).withColumn("__b", F.floor(F.col("__u") * buckets).cast("int"))
    counts = binned.groupBy("bin", "__b").count().collect()
    sizes: dict = {}
    for r in counts:
        sizes[r["bin"]] = sizes.get(r["bin"], 0) + r["count"]
    n = sum(sizes.values())
    total_test = math.ceil(test_share * n)
    plain = any(s < 2 for s in sizes.values()) or len(edges) < 2
    group = F.lit(0) if plain else F.col("bin")
    groups = {0: n} if plain else sizes
    quotas = {g: int(math.floor(test_share * s)) for g, s in groups.items()}
    rest = total_test - sum(quotas.values())
    order = sorted(groups, key=lambda g: (-(test_share * groups[g] - quotas[g]), str(g)))
    for g in order[:rest]:
        quotas[g] += 1
    per_bucket: dict = {}
    for r in counts:
        g = 0 if plain else r["bin"]
        per_bucket.setdefault(g, {}).setdefault(r["__b"], 0)
        per_bucket[g][r["__b"]] += r["count"]
    cut_rows = []
    for g, quota in quotas.items():
        acc = 0
        cut_b, need = -1, 0
        for b in sorted(per_bucket.get(g, {})):
            c = per_bucket[g][b]
            if acc + c >= quota:
                cut_b, need = b, quota - acc
                break
            acc += c
        cut_rows.append((g, cut_b, need))
    spark = df.sparkSession
    cuts = spark.createDataFrame(cut_rows, "__g int, __cut int, __need int")
    j = binned.withColumn("__g", group.cast("int")).join(F.broadcast(cuts), "__g", "left")
    at_cut = F.col("__b") == F.col("__cut")
    w = Window.partitionBy("__g", "__b").orderBy("__u", *[F.col(c) for c in (row_key or [])])
    ranked = j.withColumn("__r", F.when(at_cut, F.row_number().over(w)))
    is_test = (F.col("__b") < F.col("__cut")) | (at_cut & (F.col("__r") <= F.col("__need")))
    return ranked.withColumn("is_test", F.coalesce(is_test, F.lit(False))).drop(
        "__u", "__b", "__g", "__cut", "__need", "__r"
    )
