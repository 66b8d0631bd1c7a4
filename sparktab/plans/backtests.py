"""How far the league classifier can be trusted: doubtful labels, and seasons it has never seen."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions.features import season_start_year
from sparktab.models import linear
from sparktab.models.base import FAMILIES, Settings, class_names, fit_all, label_index, pack_lines
from sparktab.models.features import FEATURES, match_features
from sparktab.models.matrix import Block, pack
from sparktab.operators import sampling as S
from sparktab.operators.dedupe import current_lines
from sparktab.plans.selection import confusion_f1
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table, store_and_read


def cross_fitted(matches: DataFrame, settings: Settings, folds: int = 5, seed: int = 42) -> DataFrame:
    """Each match's probabilities from the one model that never saw it: (row_id, league, fold, probs), in the order of ``class_names``."""
    folded = S.stratified_folds(matches.where(F.col("Div").isNotNull()), "Div", "row_id", folds, seed)
    folded = store_and_read(folded, scratch_path(matches.sparkSession, "folded-matches"))
    matrix = pack_lines(folded, class_names(folded), fold="fold", folds=folds)
    models = fit_all(matrix, [(settings, fold) for fold in range(folds)])
    matrix.release()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns[3:]], axis=1)
            fold = b.column(2).to_numpy()
            scores = np.zeros((len(x), matrix_classes))
            for f in np.unique(fold).tolist():
                scores[fold == f] = models[f].scores(x[fold == f])
            rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * matrix_classes, pa.int32()), pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([*b.columns[:3], rows], names=["row_id", "league", "fold", "probs"])

    matrix_classes = matrix.classes
    return match_features(folded, ["row_id", F.col("Div").alias("league"), "fold"]).mapInArrow(score, "row_id long, league string, fold int, probs array<double>")


def suspect_league_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Matches with the league that a logistic model fitted on other matches finds likeliest, next to their own."""
    matches = current_lines(read_table(spark, folder, "match_rows"))
    classes = class_names(matches)
    likeliest = F.array_max("probs")
    found = cross_fitted(matches, FAMILIES["Logistic Regression"]).select(
        "row_id", "league", "fold", F.element_at(F.lit(classes), F.array_position("probs", likeliest).cast("int")).alias("predicted"),
        likeliest.alias("predicted_probability"), F.get("probs", label_index(classes, "league").cast("int")).alias("league_probability"))
    return found.withColumn("suspect", F.col("predicted") != F.col("league"))


def season_backtest(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Train a ridge classifier on all earlier seasons and score the next, for every season but the first.

    One pass sums what the model needs to know of each season.  Added up season by
    season, these sums train every model; one more pass scores them.  Features that
    say which year it is are left out, since the next season's are always new.
    """
    features = [f for f in FEATURES if "year" not in f]
    matches = current_lines(read_table(spark, folder, "match_rows")).withColumn("season", season_start_year("Season"))
    matches = matches.where(F.col("season").isNotNull() & F.col("Div").isNotNull())
    seasons = sorted(r[0] for r in matches.select("season").distinct().collect())
    classes = class_names(matches)
    d, k = len(features), len(classes)
    place = F.array_position(F.lit(seasons), F.col("season")).cast("int") - 1
    matrix = pack(match_features(matches, ["row_id", label_index(classes).cast("int").alias("label"), place.alias("fold")]), features, k, len(seasons))
    counts = matrix.counts[:-1]
    # The scale may not depend on later seasons, so it is the same plain one for any data.
    rough = linear.Scale(np.zeros(d), np.array([1.0 if "share" in f else 10.0 for f in features]))

    def sums(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for season in np.unique(block.fold).tolist():
            own = block.fold == season
            yield season, linear.products(rough, block.x[own], block.label[own], k)

    size = linear.products_size(d, k)
    found = linear.summed(matrix, sums, len(seasons) * size)
    before = np.cumsum([found.get(s, np.zeros(size)) for s in range(len(seasons))], axis=0)
    models = [linear.ridge_of(total, rough, k, alpha) for total in before[:-1]]
    known = np.cumsum(counts, axis=0) > 0

    def confusions(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for season in np.unique(block.fold[block.fold > 0]).tolist():
            own = block.fold == season
            scale, w, intercept = models[season - 1]
            scores = np.where(known[season - 1], scale(block.x[own]) @ w + intercept, -np.inf)
            yield season, np.bincount(block.label[own] * k + scores.argmax(axis=1), minlength=k * k)

    tables = matrix.sums(confusions, len(seasons) * k * k)
    matrix.release()
    rows = []
    for s in range(1, len(seasons)):
        table, train = tables[s].reshape(k, k), counts[:s].sum(axis=0)
        n = int(table.sum())
        rows.append((int(seasons[s]), int(train.sum()), n, float(np.diag(table).sum() / n), confusion_f1(table), float(counts[s][train.argmax()] / n)))
    return spark.createDataFrame(rows, "season int, train_rows long, test_rows long, accuracy double, f1 double, majority_accuracy double")
