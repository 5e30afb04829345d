"""Win chances from models that never saw the match they score.

Kills of one round share its outcome, so a model tested on other kills of its own training rounds looks better
than it is.  Here whole matches are held out in turn.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roundlake.config import AnalysisSettings, DEFAULT_SETTINGS
from roundlake.operators import encoding, models
from roundlake.operators.splits import hash_fraction
from roundlake.plans.modeling import FEATURES, ROW_KEY, STRING_FEATURES, _saved_once, default_model_root, feature_target


def score_unseen(rows: DataFrame, folds: int = 4, seed: int = 0, model_root: str | None = None) -> DataFrame:
    """Add ``fold`` and ``win_chance`` to feature rows.

    A match's fold depends on ``seed`` and its id alone.  Each fold is scored by a deep model and a label
    dictionary fitted on the other folds; without rows there, its chance is NULL.  Models are saved by the rows
    they were fitted on, so a job that stopped goes on with the next one.
    """
    spark = rows.sparkSession
    fold = F.floor(hash_fraction(seed, "id") * folds).cast("int")
    rows = rows.withColumn("fold", fold).checkpoint()

    def scored(number: int) -> DataFrame:
        own, others = rows.where(F.col("fold") == number), rows.where(F.col("fold") != number).drop("fold")
        if others.isEmpty():
            return own.select(*ROW_KEY, "fold", "winner", F.lit(None).cast("double").alias("win_chance"))
        key = models.content_fingerprint(others, "unseen", repr(models.DEEP), str(models.MISSING_SENTINEL))
        folder = f"{model_root or default_model_root(spark)}/unseen-{key}"
        entries = encoding.label_dictionary(others, STRING_FEATURES, ROW_KEY)
        dictionary = spark.read.parquet(_saved_once(spark, f"{folder}/dictionary", entries.write.mode("overwrite").parquet))

        def fit(path: str) -> None:
            encoded = encoding.label_encode(others, dictionary, STRING_FEATURES).checkpoint()
            models.fit(encoded, FEATURES, models.DEEP).write().overwrite().save(path)

        model = PipelineModel.load(_saved_once(spark, f"{folder}/deep", fit))
        encoded = encoding.label_encode(own, dictionary, STRING_FEATURES)
        return models.score(model, encoded, FEATURES).select(*ROW_KEY, "fold", "winner", "win_chance")

    return reduce(DataFrame.unionByName, map(scored, range(folds)))


def unseen_match_win_chance(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The focus team's win chance for every kill of the focus map, from a model that never saw the match."""
    return score_unseen(feature_target(spark, data_dir, settings), seed=settings.split_seed)
