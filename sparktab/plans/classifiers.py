"""Classifier jobs: fit on training lines, store, reload, predict the test lines.

Training lines are the lines absent from the prediction log; test lines are
those present.  Every job stores the fitted classifier under the session's
work folder, reloads it and predicts with the reloaded copy, so what is
returned is what a later scoring job would produce.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.models.base import FAMILIES, Classifier, Settings, fit_many
from sparktab.plans.common import predicted_ids
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table


def train_test_lines(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    rows = read_table(spark, folder, "match_rows")
    ids = predicted_ids(spark, folder)
    return rows.join(ids, "row_id", "left_anti"), rows.join(ids, "row_id", "left_semi")


def fit_store_predict(spark: SparkSession, folder: str, settings: Settings, name: str) -> DataFrame:
    """Fit on training lines, save, reload and predict the test lines."""
    train, test = train_test_lines(spark, folder)
    path = scratch_path(spark, name)
    Classifier.fit(settings, train).save(spark, path)
    return Classifier.load(spark, path).predict(test)


def logistic_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Multinomial L2 logistic regression (C = 1, up to 1000 iterations)."""
    return fit_store_predict(spark, folder, FAMILIES["Logistic Regression"], "logistic")


def random_forest_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A forest of 100 bagged classification trees, seed 42."""
    return fit_store_predict(spark, folder, FAMILIES["Random Forest"], "random-forest")


def decision_tree_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """One classification tree of unlimited depth on Gini impurity."""
    return fit_store_predict(spark, folder, FAMILIES["Decision Tree"], "decision-tree")


def sgd_margin_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """One-against-rest linear margin classifiers by gradient descent (hinge loss, penalty 0.0001)."""
    return fit_store_predict(spark, folder, FAMILIES["SGD Classifier"], "sgd-margin")


def ridge_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge classification on plus and minus one targets, alpha 1."""
    return fit_store_predict(spark, folder, FAMILIES["Ridge Classifier"], "ridge")


def depthwise_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient boosting with trees grown level by level (100 rounds, depth 6, rate 0.3)."""
    return fit_store_predict(spark, folder, FAMILIES["XGBoost"], "depthwise-boosted")


def leafwise_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient boosting with trees grown best leaf first (100 rounds, 31 leaves, rate 0.1)."""
    return fit_store_predict(spark, folder, FAMILIES["LightGBM"], "leafwise-boosted")


def symmetric_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Gradient boosting with one shared split per level (100 rounds, depth 6) and Bernoulli row sampling."""
    return fit_store_predict(spark, folder, FAMILIES["CatBoost"], "symmetric-boosted")


def extra_trees_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """100 extremely randomised trees (random cuts, no bootstrap), seed 42."""
    return fit_store_predict(spark, folder, FAMILIES["Extra Trees"], "extra-trees")


def adaboost_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Multiclass adaptive boosting of 100 depth-one trees, rate 1."""
    return fit_store_predict(spark, folder, FAMILIES["AdaBoost"], "adaboost")


BOOSTERS = {"depthwise": "XGBoost", "leafwise": "LightGBM", "symmetric": "CatBoost"}


def boosting_history_table(spark: SparkSession, folder: str) -> DataFrame:
    """Training loss and number of leaves after each round of the three gradient boosters, read back from their stored models."""
    train, _ = train_test_lines(spark, folder)
    rows = []
    for (run, _), model in zip(BOOSTERS.items(), fit_many(train, [FAMILIES[name] for name in BOOSTERS.values()])):
        path = scratch_path(spark, f"booster-{run}")
        model.save(spark, path)
        stored = Classifier.load(spark, path).model.arrays
        rows += [(run, i, float(loss), int(leaves)) for i, (loss, leaves) in enumerate(zip(stored["loss"], stored["leaves"]))]
    return spark.createDataFrame(rows, "run string, round int, log_loss double, leaves long")


def importance_table(spark: SparkSession, importances: dict[str, dict[str, float]]) -> DataFrame:
    """Rows (feature, kind, raw, share, position) from per-feature raw importances."""
    rows = [(f, kind, float(v)) for f, kinds in importances.items() for kind, v in kinds.items()]
    df = spark.createDataFrame(rows, "feature string, kind string, raw double")
    per_kind = Window.partitionBy("kind")
    total = F.sum("raw").over(per_kind)
    rank = Window.partitionBy("kind").orderBy(F.col("raw").desc(), F.col("feature"))
    return df.select("feature", "kind", "raw",
                     F.when(total > 0, F.col("raw") / total).otherwise(F.lit(0.0)).alias("share"),
                     F.row_number().over(rank).cast("int").alias("position"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Split-count and Gini-gain importances of extremely randomised trees fitted on training lines."""
    train, _ = train_test_lines(spark, folder)
    return importance_table(spark, Classifier.fit(FAMILIES["Extra Trees"], train).importance())


def probability_columns(scored: DataFrame, classes: list[str], prefix: str = "prob_") -> DataFrame:
    """Spread ``probs`` into one column per class, named after the class."""
    return scored.select("row_id", "y_true", "y_pred",
                         *[F.col("probs")[i].alias(f"{prefix}{c}") for i, c in enumerate(classes)])


def score_with_stored(spark: SparkSession, model_path: str, lines: DataFrame,
                      output: str | None = None) -> DataFrame:
    """Score ``lines`` with the classifier stored at ``model_path``.

    Returns row_id, y_true, y_pred, the model's classes and probs; when
    ``output`` is given the scores are also written there as parquet with one
    probability column per class.  A model without probabilities is refused.
    """
    model = Classifier.load(spark, model_path)
    if not model.model.has_probabilities:
        raise ValueError(f"the model stored at {model_path} gives no probabilities")
    scored = model.predict(lines)
    if output:
        probability_columns(scored, model.classes).write.mode("overwrite").parquet(output)
        scored = spark.read.parquet(output)
        scored = scored.select("row_id", "y_true", "y_pred", F.array(
            *[F.col(f"prob_{c}") for c in model.classes]).alias("probs"))
    classes = F.array(*[F.lit(c) for c in model.classes])
    return scored.select("row_id", "y_true", "y_pred", classes.alias("classes"), "probs")


def score_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Store a logistic model fitted on training lines, then score every line with the stored copy."""
    train, _ = train_test_lines(spark, folder)
    model = Classifier.fit(FAMILIES["Logistic Regression"], train)
    path = scratch_path(spark, "scoring-model")
    model.save(spark, path)
    lines = read_table(spark, folder, "match_rows")
    return score_with_stored(spark, path, lines, scratch_path(spark, "scores"))
