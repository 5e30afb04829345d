"""Feature preparation and round-win model jobs.

The chain: cleaned kills of the focus map -> 18 features and the target
``winner`` -> one match held out -> label dictionary fitted on the other
matches -> encoded rows -> seeded hash split -> two boosted-tree models,
saved with their dictionary -> scores, accuracies and importances.

Fitted models are kept in a model store below the shared folder, keyed by a
fingerprint of the training rows and the model settings, so scoring jobs
load the saved models instead of refitting them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roundlake.config import AnalysisSettings, DEFAULT_SETTINGS
from roundlake.functions.text import blank_to_null
from roundlake.operators import encoding, models, splits, stats
from roundlake.operators.merge import insert_only_merge, rows_with_new_keys
from roundlake.plans import gold
from roundlake.plans.analysis import clean_kills
from roundlake.plans.common import delivered_documents, run_lakehouse
from roundlake.session import scratch_folder, shared_folder
from roundlake.sources.lakehouse import Lakehouse
from roundlake.sources.tables import MAP_CALIBRATION, read_table

STRING_FEATURES = ("killer_team", "killed_team", "killer_name", "killed_name", "weapon_name", "team_t_name", "team_ct_name")
FEATURES = (
    "killer_side", "killer_team", "killed_side", "killed_team", "killer_name", "killed_name",
    "killer_x", "killer_y", "round_number", "victim_x", "victim_y", "weapon_name", "team_t_name",
    "team_ct_name", "equipement_value_team_t", "equipement_value_team_ct", "start_money_team_t",
    "start_money_team_ct",
)
ROW_KEY = ("id", "kill_index")
LEAKAGE_COLUMNS = ("assister_name", "winner", "map_name", "winner_name", "winner_side", "end_reason")
CORRELATION_COLUMNS = (
    "killer_side", "killed_side", "killer_x", "killer_y", "round_number", "victim_x", "victim_y",
    "seconds", "element", "type", "time_death_seconds", "winner_side", "equipement_value_team_t",
    "equipement_value_team_ct", "start_money_team_t", "start_money_team_ct", "duration", "winner",
    "has_assist",
)


# Features -----------------------------------------------------------------------------


def drop_leakage_columns(clean: DataFrame) -> DataFrame:
    """Drop assister, outcome and map columns, keeping the row identity."""
    return clean.drop(*LEAKAGE_COLUMNS)


def features_and_target(clean: DataFrame) -> DataFrame:
    """Row identity, the 18 features and the target ``winner``."""
    return clean.select(*ROW_KEY, *FEATURES, "winner")


def drop_incomplete(clean: DataFrame) -> DataFrame:
    """Rows with no NULL or NaN outside ``id`` and ``assister_name`` (which is dropped)."""
    kept = clean.drop("assister_name")
    cond = F.lit(True)
    for f in kept.schema.fields:
        if f.name == "id":
            continue
        c = F.col(f.name)
        ok = c.isNotNull()
        if f.dataType.simpleString() in ("double", "float"):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return kept.where(cond)


def with_holdout(features: DataFrame, holdout_id: str | None = None) -> DataFrame:
    """Add ``part``: ``'holdout'`` for one match (default: the smallest id), ``'rest'`` otherwise."""
    chosen = F.lit(holdout_id) if holdout_id is not None else features.select(F.min("id")).scalar()
    return features.withColumn("part", F.when(F.col("id") == chosen, F.lit("holdout")).otherwise(F.lit("rest")))


def candidate_features(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned kills without identity-leaking and outcome columns."""
    return drop_leakage_columns(clean_kills(spark, data_dir, settings))


def feature_target(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """The 18 model features and the target for each cleaned kill."""
    return features_and_target(clean_kills(spark, data_dir, settings))


def complete_rows(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Cleaned kills with no missing value outside the assister column."""
    return drop_incomplete(clean_kills(spark, data_dir, settings))


def holdout_match(spark: SparkSession, data_dir: str, holdout_id: str | None = None,
                  settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which feature rows belong to the held-out match and which to the rest."""
    return with_holdout(feature_target(spark, data_dir, settings), holdout_id).select(*ROW_KEY, "part")


def correlation_matrix(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Pearson correlation of every pair of numeric columns of the complete cleaned rows."""
    return stats.correlation_matrix(complete_rows(spark, data_dir, settings), CORRELATION_COLUMNS)


# Encoding and splits --------------------------------------------------------------------


@dataclass
class Prepared:
    """Encoded feature rows (with ``part``) and the dictionary fitted on the rest."""

    encoded: DataFrame
    dictionary: DataFrame


def prepare(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS,
            holdout_id: str | None = None) -> Prepared:
    # Feature rows are written once to the checkpoint folder; the dictionary
    # fit and the encoding both read them instead of recomputing the cleaning.
    parts = with_holdout(feature_target(spark, data_dir, settings), holdout_id).checkpoint(eager=True)
    dictionary = encoding.label_dictionary(parts.where(F.col("part") == "rest"), STRING_FEATURES, ROW_KEY)
    path = scratch_folder(spark, "dictionary")
    dictionary.write.parquet(path)
    dictionary = spark.read.parquet(path)
    encoded = encoding.label_encode(parts, dictionary, STRING_FEATURES).checkpoint(eager=True)
    return Prepared(encoded, dictionary)


def label_dictionary(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Codes of each string feature's values in order of first appearance in the training matches.

    The dictionary is saved in the folder of the models that belong to it, and read from there.
    """
    return train_models(spark, data_dir, settings).dictionary


def label_encode(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """All feature rows with string features replaced by dictionary codes."""
    return prepare(spark, data_dir, settings).encoded.drop("part")


def label_decode(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Encoded feature rows turned back into their values (unseen codes become NULL)."""
    prep = prepare(spark, data_dir, settings)
    return encoding.label_decode(prep.encoded.drop("part"), prep.dictionary, STRING_FEATURES)


def _split(encoded: DataFrame, settings: AnalysisSettings, by_match: bool = False) -> DataFrame:
    rest = encoded.where(F.col("part") == "rest").drop("part")
    if by_match:
        return splits.hash_split(rest, ("id",), settings.test_share, settings.split_seed)
    return splits.spread_split(rest, *ROW_KEY, settings.test_share, settings.split_seed)


def train_test_split(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Seeded per-row split of the training matches' rows into train and test."""
    return _split(prepare(spark, data_dir, settings).encoded, settings).select(*ROW_KEY, "split")


def match_train_test_split(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Seeded split of the training matches into train and test by whole match."""
    return _split(prepare(spark, data_dir, settings).encoded, settings, by_match=True).select(*ROW_KEY, "split")


# Models -----------------------------------------------------------------------------------


@dataclass
class TrainedModels:
    """Split rows and the models for them; each model is fitted and saved when first asked for."""

    split_rows: DataFrame
    dictionary: DataFrame
    holdout: DataFrame
    folder: str

    def path(self, name: str) -> str:
        """Folder of the saved model ``name`` (``shallow`` or ``deep``)."""
        params = {"shallow": models.SHALLOW, "deep": models.DEEP}[name]
        train = self.split_rows.where(F.col("split") == "train")
        return _saved_once(
            train.sparkSession, f"{self.folder}/{name}", lambda path: models.fit(train, FEATURES, params).write().overwrite().save(path)
        )

    def model(self, name: str) -> PipelineModel:
        return PipelineModel.load(self.path(name))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def default_model_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/roundlake/models"


def _saved_once(spark: SparkSession, path: str, save: Callable[[str], None]) -> str:
    """Call ``save`` for ``path`` unless it finished before; a marker written last tells."""
    marker = f"{path}_complete"
    if not _exists(spark, marker):
        save(path)
        spark.range(1).write.mode("overwrite").parquet(marker)
    return path


def train_models(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS,
                 model_root: str | None = None) -> TrainedModels:
    """Prepare and split rows; the models belong to those exact rows and this dictionary."""
    prep = prepare(spark, data_dir, settings)
    split_rows = _split(prep.encoded, settings)
    train = split_rows.where(F.col("split") == "train")
    key = models.content_fingerprint(
        train.drop("split"), models.content_fingerprint(prep.dictionary),
        repr(models.SHALLOW), repr(models.DEEP), str(models.MISSING_SENTINEL),
    )
    folder = f"{model_root or default_model_root(spark)}/{key}"
    dictionary = _saved_once(spark, f"{folder}/dictionary", prep.dictionary.write.mode("overwrite").parquet)
    holdout = prep.encoded.where(F.col("part") == "holdout").drop("part")
    return TrainedModels(split_rows, spark.read.parquet(dictionary), holdout, folder)


def _fitted(spark: SparkSession, data_dir: str, name: str, settings: AnalysisSettings) -> DataFrame:
    run = train_models(spark, data_dir, settings)
    train = run.split_rows.where(F.col("split") == "train")
    scored = models.score(run.model(name), train, FEATURES)
    return scored.select(*ROW_KEY, "winner", F.col("win_chance").alias("probability"))


def train_gbt_shallow(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fitted probability of a focus-team round win for each train row, shallow model."""
    return _fitted(spark, data_dir, "shallow", settings)


def train_gbt_deep(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fitted probability of a focus-team round win for each train row, deep model."""
    return _fitted(spark, data_dir, "deep", settings)


def _accuracy_rows(run: TrainedModels) -> DataFrame:
    parts = []
    for name in ("shallow", "deep"):
        scored = models.score(run.model(name), run.split_rows, FEATURES)
        parts.append(
            scored.groupBy("split").agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg((F.col("model") == F.col("winner")).cast("double")).alias("accuracy"),
            ).select(F.lit(name).alias("model_name"), "split", "rows", "accuracy")
        )
    return parts[0].unionByName(parts[1])


def win_model_training(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Fit and save both models with their dictionary; report rows and accuracy per model and split."""
    return _accuracy_rows(train_models(spark, data_dir, settings))


def model_accuracy_report(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Accuracy of both models on train and test, rounded half up to two decimals."""
    rows = _accuracy_rows(train_models(spark, data_dir, settings))
    return rows.select("model_name", "split", F.round("accuracy", 2).alias("accuracy"))


def win_chance_eval(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Test rows with their encoded features, true outcome and the deep model's win chance."""
    run = train_models(spark, data_dir, settings)
    test = run.split_rows.where(F.col("split") == "test")
    return models.score(run.model("deep"), test, FEATURES).select(*ROW_KEY, *FEATURES, "winner", "win_chance")


def eval_preview(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS, n: int = 5) -> DataFrame:
    """The first ``n`` evaluation rows in identity order (a top-k, not a full sort)."""
    rows = win_chance_eval(spark, data_dir, settings).select(*ROW_KEY, "winner", "win_chance")
    return rows.orderBy(*ROW_KEY).limit(n)


def impurity_importance(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Normalised impurity importance of the 18 features in the shallow model."""
    return models.impurity_importance(spark, train_models(spark, data_dir, settings).model("shallow"), FEATURES)


def gain_importance(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Mean gain per split for each feature the deep model uses."""
    run = train_models(spark, data_dir, settings)
    return models.gain_importance(spark, run.path("deep"), FEATURES)


def rank_importances(importances: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for the highest importance, ties by feature name (one row per feature)."""
    order = Window.orderBy(F.desc("importance"), F.asc("feature"))
    return importances.select(F.row_number().over(order).alias("rank"), "feature", "importance")


def ranked_importances(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Deep-model gain importances ordered highest first with an explicit rank."""
    return rank_importances(gain_importance(spark, data_dir, settings))


SCORES = ("winner", "model", "win_chance")


def score_match(rows: DataFrame, run: TrainedModels) -> DataFrame:
    """Score encoded rows with the saved deep model and decode them with the saved dictionary."""
    scored = models.score(run.model("deep"), rows, FEATURES)
    return encoding.label_decode(scored, run.dictionary, STRING_FEATURES)


def score_holdout_match(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS,
                        lake: Lakehouse | None = None) -> DataFrame:
    """Held-out match scored by the saved deep model: features, truth, predicted class and win chance per kill."""
    run = train_models(spark, data_dir, settings)
    scored = score_match(run.holdout, run).select(*ROW_KEY, *FEATURES, *SCORES)
    lake = run_lakehouse(spark, lake)
    lake.overwrite(scored, "gold", "holdout_scores")
    return lake.read("gold", "holdout_scores")


def low_win_chance(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Held-out kills scored below the low-chance threshold (strictly)."""
    scored = score_holdout_match(spark, data_dir, settings)
    low = scored.where(F.col("win_chance") < F.lit(settings.low_chance_threshold))
    return low.select(*ROW_KEY, "killer_name", "killed_name", "weapon_name", *SCORES)


def correct_low_chance_predictions(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Low-chance held-out kills whose predicted class matched the outcome."""
    return low_win_chance(spark, data_dir, settings).where(F.col("winner") == F.col("model"))


def low_chance_outcome_weapons(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Outcome and trimmed weapon name of each low-chance held-out kill."""
    return low_win_chance(spark, data_dir, settings).select("winner", blank_to_null("weapon_name").alias("weapon_name"))


def low_chance_map_points(spark: SparkSession, data_dir: str, settings: AnalysisSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Victim positions of the low-chance held-out kills, ``r`` when the victim played for the focus team, else ``b``."""
    low = low_win_chance(spark, data_dir, settings).select(*ROW_KEY)
    kills = clean_kills(spark, data_dir, settings).join(low, list(ROW_KEY), "left_semi").dropDuplicates(list(ROW_KEY))
    color = F.when(F.col("killed_team") == settings.focus_team, "r").otherwise("b")
    points = kills.select(*ROW_KEY, F.col("victim_x").alias("x"), F.col("victim_y").alias("y"), color.alias("color"))
    return low.join(points, list(ROW_KEY))


# Matches that arrive after training --------------------------------------------------------

NEW_MATCH_SCORES = "new_match_scores"


def train_on_stored(spark: SparkSession, settings: AnalysisSettings, model_root: str | None = None) -> str:
    """Fit the deep model on all matches of the stored cleaned kills; returns the folder it is saved in.

    The folder also holds the label dictionary and the ids of these matches.  The same rows are fitted once.
    """
    rows = features_and_target(gold.read_clean_kills(settings.lake, settings.focus_map)).checkpoint(eager=True)
    key = models.content_fingerprint(rows, repr(models.DEEP), str(models.MISSING_SENTINEL))
    folder = f"{model_root or default_model_root(spark)}/stored-{key}"
    entries = encoding.label_dictionary(rows, STRING_FEATURES, ROW_KEY)
    dictionary = _saved_once(spark, f"{folder}/dictionary", entries.write.mode("overwrite").parquet)
    _saved_once(spark, f"{folder}/matches", rows.select("id").distinct().write.mode("overwrite").parquet)

    def fit(path: str) -> None:
        encoded = encoding.label_encode(rows, spark.read.parquet(dictionary), STRING_FEATURES).checkpoint(eager=True)
        models.fit(encoded, FEATURES, models.DEEP).write().overwrite().save(path)

    _saved_once(spark, f"{folder}/deep", fit)
    return folder


def score_stored(spark: SparkSession, settings: AnalysisSettings, folder: str) -> DataFrame:
    """Score the stored kills of matches that the saved model wasn't trained on, and keep the scores in a gold table.

    Only matches without scores are scored, so later ones change nothing.  Values that the dictionary lacks share one code.
    """
    rows = features_and_target(gold.read_clean_kills(settings.lake, settings.focus_map))
    new = rows_with_new_keys(rows, spark.read.parquet(f"{folder}/matches"))
    if settings.lake.exists(gold.GOLD, NEW_MATCH_SCORES):
        new = rows_with_new_keys(new, settings.lake.read(gold.GOLD, NEW_MATCH_SCORES))
    encoded = encoding.label_encode(new, spark.read.parquet(f"{folder}/dictionary"), STRING_FEATURES)
    scored = models.score(PipelineModel.load(f"{folder}/deep"), encoded, FEATURES).select(*ROW_KEY, *SCORES)
    insert_only_merge(settings.lake, scored, gold.GOLD, NEW_MATCH_SCORES)
    return settings.lake.read(gold.GOLD, NEW_MATCH_SCORES)


def score_new_matches(
    spark: SparkSession,
    data_dir: str,
    settings: AnalysisSettings = DEFAULT_SETTINGS,
    trained_until: dt.datetime = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Train on the matches received before ``trained_until``, then load the later ones and score their kills."""
    settings = replace(settings, lake=run_lakehouse(spark, settings.lake))
    calibration = read_table(spark, data_dir, MAP_CALIBRATION)
    old, new = gold.deliveries_around(delivered_documents(spark, data_dir), trained_until)
    gold.load_and_publish(settings.lake, old, calibration, settings)
    folder = train_on_stored(spark, settings)
    gold.load_and_publish(settings.lake, new, calibration, settings)
    return score_stored(spark, settings, folder)
