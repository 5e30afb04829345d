"""Boosted-tree round-win models.

Two gradient-boosted tree classifiers with log loss predict whether the
focus team wins the round of a kill: a shallow one (depth 3, rate 0.1) and a
deeper one (depth 6, rate 0.3) that does all scoring.  Encoded string codes
are used as ordered numbers.  Missing numeric features take a sentinel far
below any real value so trees can still split them off.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.operators.boosting import fit_boosted_trees

MISSING_SENTINEL = -1.0e9


@dataclass(frozen=True)
class TreeParams:
    name: str
    trees: int
    depth: int
    rate: float
    bins: int = 32


SHALLOW = TreeParams("shallow", 100, 3, 0.1)
DEEP = TreeParams("deep", 100, 6, 0.3)


def model_inputs(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Features as doubles, missing values replaced by the sentinel."""
    filled = {}
    for c in features:
        v = F.col(c).cast("double")
        filled[f"_f_{c}"] = F.when(v.isNull() | F.isnan(v), F.lit(MISSING_SENTINEL)).otherwise(v)
    return df.withColumns(filled)


def fit(train: DataFrame, features: tuple[str, ...], params: TreeParams, label: str = "winner") -> PipelineModel:
    inputs = [f"_f_{c}" for c in features]
    trees = fit_boosted_trees(model_inputs(train, features), inputs, label, params.trees, params.depth, params.rate, params.bins)
    return PipelineModel(stages=[trees])


def score(model: PipelineModel, df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Add ``win_chance`` (probability of class 1) and ``model`` (1 when it is at least 0.5)."""
    scored = model.transform(model_inputs(df, features)).withColumnRenamed("probability", "win_chance")
    return scored.withColumn("model", (F.col("win_chance") >= 0.5).cast("int")).select(*df.columns, "win_chance", "model")


def impurity_importance(spark: SparkSession, model: PipelineModel, features: tuple[str, ...]) -> DataFrame:
    """Normalised impurity importance of every feature (unused ones 0)."""
    values = model.stages[-1].importances().tolist()
    return spark.createDataFrame(list(zip(features, values)), "feature string, importance double")


def gain_importance(spark: SparkSession, model_path: str, features: tuple[str, ...]) -> DataFrame:
    """Mean gain per split for each feature the saved model splits on."""
    gains = PipelineModel.load(model_path).stages[-1].mean_gains()
    return spark.createDataFrame([(features[index], gain) for index, gain in gains.items()], "feature string, importance double")


def content_fingerprint(df: DataFrame, *parts: str) -> str:
    """A key that changes when the rows of ``df`` (or ``parts``) change; order-insensitive."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")).first()
    text = "|".join([str(row["n"]), str(row["h"]), *parts])
    return hashlib.sha256(text.encode()).hexdigest()[:24]
