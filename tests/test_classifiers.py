"""Classifier jobs: one prediction per test line, valid probabilities, better than the majority class."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sparktab.models.base import FAMILIES, Classifier, Forest, Ridge, Stumps
from sparktab.plans import classifiers as C
from sparktab.session import scratch_path


def _majority_share(spark, folder):
    train, _ = C.train_test_lines(spark, folder)
    counts = train.groupBy("Div").count()
    return counts.agg(F.max("count")).first()[0] / train.count()


def _test_ids(spark, folder):
    _, test = C.train_test_lines(spark, folder)
    return test.select("row_id")


@pytest.mark.parametrize("job,probs", [
    ("ridge_classifier", False),
    ("sgd_margin_classifier", False),
    ("logistic_classifier", True),
    ("random_forest_classifier", True),
    ("extra_trees_classifier", True),
    ("decision_tree_classifier", True),
    ("adaboost_classifier", True),
    ("leafwise_boosted_trees", True),
])
def test_classifier_contract(spark, sf_small, job, probs):
    out = getattr(C, job)(spark, sf_small).cache()
    expected = ["row_id", "y_true", "y_pred"] + (["probs"] if probs else [])
    assert out.columns == expected
    ids = _test_ids(spark, sf_small)
    assert out.count() == ids.count() == out.select("row_id").distinct().count()
    assert out.join(ids, "row_id", "left_anti").count() == 0
    acc = out.where("y_true = y_pred").count() / out.count()
    assert acc > _majority_share(spark, sf_small)
    if probs:
        bad = out.where(
            (F.abs(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-6)
            | F.exists("probs", lambda x: (x < 0) | (x > 1))).count()
        assert bad == 0
        train, _ = C.train_test_lines(spark, sf_small)
        k = train.select("Div").distinct().count()
        assert out.where(F.size("probs") != k).count() == 0
        # y_pred is the first class holding the highest probability.
        classes = sorted(r[0] for r in train.select("Div").distinct().collect())
        first = F.element_at(F.array(*[F.lit(c) for c in classes]),
                             F.array_position("probs", F.array_max("probs")).cast("int"))
        assert out.where(first != F.col("y_pred")).count() == 0
    out.unpersist()


@pytest.mark.parametrize("settings", [Ridge(), Forest(trees=5), Stumps(rounds=5)], ids=["weights", "trees", "votes"])
def test_save_reload_predicts_the_same(spark, sf_small, settings):
    train, test = C.train_test_lines(spark, sf_small)
    model = Classifier.fit(settings, train)
    path = scratch_path(spark, "reload")
    model.save(spark, path)
    again = Classifier.load(spark, path)
    assert again.model.settings == settings
    a, b = (m.predict(test, ranked=True) for m in (model, again))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_odd_rows_get_a_prediction(spark, odd_dir):
    # Lines with missing statistics and repeated keys still get one prediction each.
    train, test = C.train_test_lines(spark, odd_dir)
    for settings in (Stumps(rounds=3), FAMILIES["Logistic Regression"]):
        out = Classifier.fit(settings, train).predict(test)
        assert out.count() == test.count()
        assert out.where(F.col("y_pred").isNull()).count() == 0


def test_feature_importance_shares(spark, sf_small):
    out = C.feature_importance(spark, sf_small).cache()
    assert out.columns == ["feature", "kind", "raw", "share", "position"]
    kinds = {r[0] for r in out.select("kind").distinct().collect()}
    assert kinds == {"split", "gain"}
    for kind in kinds:
        part = out.where(F.col("kind") == kind).toPandas().sort_values("position")
        assert (part["raw"] >= 0).all()
        assert abs(part["share"].sum() - 1) < 1e-9
        assert list(part["position"]) == list(range(1, len(part) + 1))
        ordered = part.sort_values(["raw", "feature"], ascending=[False, True])
        assert list(ordered["feature"]) == list(part["feature"])


def test_score_matches_every_line(spark, sf_small):
    out = C.score_matches(spark, sf_small).cache()
    assert out.columns == ["row_id", "y_true", "y_pred", "classes", "probs"]
    lines = spark.read.parquet(f"{sf_small}/match_rows.parquet")
    assert out.count() == lines.count() == out.select("row_id").distinct().count()
    assert out.where(F.size("classes") != F.size("probs")).count() == 0
    bad = out.where(F.abs(F.aggregate("probs", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-6).count()
    assert bad == 0
    first = F.element_at("classes", F.array_position("probs", F.array_max("probs")).cast("int"))
    assert out.where(first != F.col("y_pred")).count() == 0


def test_scoring_refuses_model_without_probabilities(spark, sf_small):
    train, test = C.train_test_lines(spark, sf_small)
    path = scratch_path(spark, "ridge-model")
    Classifier.fit(Ridge(), train).save(spark, path)
    with pytest.raises(ValueError):
        C.score_with_stored(spark, path, test)


def test_stored_loss_is_that_of_the_reloaded_model(spark, sf_small):
    train, _ = C.train_test_lines(spark, sf_small)
    path = scratch_path(spark, "booster")
    Classifier.fit(replace(FAMILIES["CatBoost"], rounds=4), train).save(spark, path)
    model = Classifier.load(spark, path)
    loss = model.model.arrays["loss"]
    assert len(loss) == 4 and all(b <= a + 1e-6 for a, b in zip(loss, loss[1:]))
    own = F.get("probs", F.array_position(F.lit(model.classes), F.col("y_true")).cast("int") - 1)
    assert model.predict(train).agg(F.avg(-F.log(own))).first()[0] == pytest.approx(loss[-1], abs=1e-6)
