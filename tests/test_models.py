"""Round-win models: probabilities, accuracy laws, importances and save/load."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from roundlake.operators import models
from roundlake.plans import modeling, validation
from roundlake.session import shared_folder
from tests.conftest import data_root, rows_multiset


@pytest.fixture(scope="module")
def run(spark):
    return modeling.train_models(spark, os.path.join(data_root(), "sf0.01"))


def test_probabilities_and_accuracy(spark, run):
    for name in ("shallow", "deep"):
        scored = models.score(run.model(name), run.split_rows, modeling.FEATURES)
        bad = scored.where((F.col("win_chance") < 0) | (F.col("win_chance") > 1) | F.col("win_chance").isNull())
        assert bad.count() == 0
        assert scored.where(F.col("model") != (F.col("win_chance") >= 0.5).cast("int")).count() == 0
    report = {(r["model_name"], r["split"]): r for r in modeling._accuracy_rows(run).collect()}
    test = run.split_rows.where(F.col("split") == "test")
    share = test.agg(F.avg("winner")).first()[0]
    majority = max(share, 1 - share)
    assert report[("deep", "test")]["accuracy"] >= majority + 0.05
    assert report[("deep", "train")]["accuracy"] >= report[("shallow", "train")]["accuracy"] - 0.02
    assert report[("deep", "test")]["rows"] == test.count()


def test_importances(spark, run):
    imp = modeling.models.impurity_importance(spark, run.model("shallow"), modeling.FEATURES).collect()
    assert len(imp) == 18 and all(r["importance"] >= 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-6
    gain = modeling.models.gain_importance(spark, run.path("deep"), modeling.FEATURES).collect()
    assert 0 < len(gain) <= 18 and all(r["importance"] > 0 for r in gain)
    ranked = modeling.rank_importances(spark.createDataFrame(gain)).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
    assert all(a["importance"] >= b["importance"] for a, b in zip(ranked, ranked[1:]))


def test_saved_model_scores_like_the_fitted_one(spark, run):
    few = models.TreeParams("few", 3, 3, 0.3)
    fitted = models.fit(run.split_rows.where(F.col("split") == "train"), modeling.FEATURES, few)
    path = f"{shared_folder(spark)}/few-trees-{uuid.uuid4().hex[:8]}"
    fitted.save(path)
    a, b = (
        models.score(m, run.holdout, modeling.FEATURES).select("id", "kill_index", "win_chance")
        for m in (fitted, PipelineModel.load(path))
    )
    assert a.count() > 0 and a.exceptAll(b).count() == 0


def test_low_chance_filters(spark):
    d = os.path.join(data_root(), "sf0.01")
    scored = modeling.score_holdout_match(spark, d)
    low = modeling.low_win_chance(spark, d)
    assert low.where(F.col("win_chance") >= 0.7).count() == 0
    assert low.count() == scored.where(F.col("win_chance") < 0.7).count()
    correct = modeling.correct_low_chance_predictions(spark, d)
    assert correct.count() == low.where(F.col("winner") == F.col("model")).count()


def test_low_chance_points_are_cleaned_kills(spark):
    d = os.path.join(data_root(), "sf0.01")
    points = modeling.low_chance_map_points(spark, d).collect()
    assert len(points) == modeling.low_win_chance(spark, d).count() > 0
    cleaned = {
        (k["id"], k["kill_index"], k["victim_x"], k["victim_y"], "r" if k["killed_team"] == "ONYX" else "b")
        for k in modeling.clean_kills(spark, d).collect()
    }
    assert set(map(tuple, points)) <= cleaned


def test_unseen_matches_are_scored_by_the_other_folds(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(models, "DEEP", models.TreeParams("deep", 1, 2, 0.3))
    rows = modeling.feature_target(spark, odd_dir).checkpoint()
    found = validation.score_unseen(rows, folds=2).checkpoint()
    keys = ("id", "kill_index", "winner")
    assert rows_multiset(found.select(*keys).collect()) == rows_multiset(rows.select(*keys).collect())
    assert found.select("id", "fold").distinct().count() == rows.select("id").distinct().count()
    assert found.where("win_chance IS NULL OR win_chance NOT BETWEEN 0 AND 1").count() == 0
    # Turning the outcome of a fold's own matches around changes none of its scores.
    turned = rows.join(found.where("fold = 0").select("id").distinct().withColumn("own", F.lit(True)), "id", "left")
    turned = turned.withColumn("winner", F.when(F.col("own"), 1 - F.col("winner")).otherwise(F.col("winner"))).select(*rows.columns)
    again = validation.score_unseen(turned, folds=2)
    chances = [df.where("fold = 0").select("id", "kill_index", "win_chance") for df in (found, again)]
    assert rows_multiset(chances[0].collect()) == rows_multiset(chances[1].collect())


def test_single_match_has_no_other_fold_to_learn_from(spark, odd_dir):
    rows = modeling.feature_target(spark, odd_dir)
    one = rows.where(F.col("id") == rows.first()["id"])
    assert {r["win_chance"] for r in validation.score_unseen(one).collect()} == {None}
