"""Classifiers: ten families with their settings, fitting many at once, scoring, and storing.

A fitted classifier is a set of arrays.  It is stored as a table of them, so it
lands on the same storage (local, HDFS or an object store) as everything else.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.models import boosting, linear, stored_forests, trees
from sparktab.models.boosting import Boosting, Stumps
from sparktab.models.features import FEATURES, match_features
from sparktab.models.linear import Logistic, Margin, Ridge
from sparktab.models.matrix import NO_FOLD, Block, LeftOut, Matrix, bins_of, outside, pack
from sparktab.models.trees import Forest, Trees

Settings = Boosting | Stumps | Forest | Ridge | Logistic | Margin

FAMILIES: dict[str, Settings] = {
    "Logistic Regression": Logistic(),
    "Random Forest": Forest(),
    "XGBoost": Boosting("depthwise"),
    "LightGBM": Boosting("leafwise", rate=0.1, depth=-1, min_child=20),
    "Ridge Classifier": Ridge(),
    "SGD Classifier": Margin(),
    "Extra Trees": Forest(bagged=False, random_cuts=True),
    "CatBoost": Boosting("symmetric", rate=0.1, l2=3.0, subsample=0.8),
    "Decision Tree": Forest(trees=1, max_features="all", bagged=False),
    "AdaBoost": Stumps(),
}

_PIECE = 1 << 20  # numbers of an array that are stored in one row
HELD_ROWS = 5_000_000  # forests whose trees see more rows than this, all together, keep their subtrees in a table


@dataclass(frozen=True)
class Model:
    """A fitted classifier of rows of features; ``link`` turns its sums into scores.

    ``arrays`` holds either trees and the edges of their bins, or weights.  The
    subtrees of a large forest are in the table at ``stored``.
    """

    settings: Settings
    link: str  # softmax, mean, votes or margin
    arrays: dict[str, np.ndarray]
    stored: str | None = None

    @property
    def has_probabilities(self) -> bool:
        return self.link != "margin"

    def trees(self) -> Trees:
        return Trees(*(self.arrays[n] for n in ("feature", "cut", "child", "gain", "roots", "values")))

    def edges(self) -> list[np.ndarray]:
        return np.split(self.arrays["edges"], self.arrays["edge_ends"][:-1])

    def scores(self, x: np.ndarray, bins: np.ndarray | None = None) -> np.ndarray:
        """Probabilities of each class, or margins where the model has none."""
        if self.stored:
            raise ValueError("a forest whose subtrees are in a table scores tables, not arrays")
        if "weights" in self.arrays:
            scale = linear.Scale(self.arrays["mean"], self.arrays["deviation"])
            total = scale(x) @ self.arrays["weights"] + self.arrays["intercept"]
        else:
            total = self.trees().total(bins if bins is not None else bins_of(x, self.edges()))
        if self.link == "margin":
            return total
        if self.link == "votes":  # shares of the votes, spread as one against the others
            total = total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300)
        if self.link != "mean":
            total = np.exp(total - total.max(axis=1, keepdims=True))
        return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300)

    def stored_scores(self, spark: SparkSession, packed: DataFrame) -> DataFrame:
        """Probabilities of packed rows from a forest whose subtrees are in a table."""
        return stored_forests.score(spark, packed, self.trees(), self.arrays["goes_on"], self.stored, len(self.arrays["edge_ends"]))

    def importance(self) -> dict[str, np.ndarray]:
        if self.stored:
            return {kind: self.arrays[f"all_{kind}"] for kind in ("split", "gain")}
        return self.trees().importance(len(self.arrays["edge_ends"]))


def _tree_model(settings: Settings, link: str, found: Trees, matrix: Matrix, **more: np.ndarray) -> Model:
    return Model(settings, link, {**vars(found), "edges": np.concatenate(matrix.edges), "edge_ends": np.cumsum([len(e) for e in matrix.edges]), **more})


def fit_all(matrix: Matrix, fits: Sequence[tuple[Settings, LeftOut]]) -> list[Model]:
    """Fit every (settings, folds left out); fits of one kind share their passes over the rows."""
    found: dict[int, Model] = {}
    groups: dict[type, list[int]] = {}
    for i, (settings, _) in enumerate(fits):
        groups.setdefault(Boosting if isinstance(settings, Stumps) else type(settings), []).append(i)
    for kind, own in groups.items():
        mine = [fits[i] for i in own]
        if kind is Forest:
            saplings = [[trees.Sapling(s, out, n) for n in range(s.trees)] for s, out in mine]
            if sum(s.trees * int(matrix.rows(out).sum()) for s, out in mine) > HELD_ROWS:
                tops, path = stored_forests.grow_stored(matrix, saplings)
                found |= {i: replace(_tree_model(s, "mean", top.trees, matrix, goes_on=top.goes_on, **{f"all_{kind}": v for kind, v in top.importance.items()}), stored=path)
                          for i, (s, _), top in zip(own, mine, tops)}
                continue
            grown = iter(trees.grow_forests(matrix, [x for forest in saplings for x in forest]))
            models = [_tree_model(s, "mean", trees.joined([next(grown) for _ in forest]), matrix) for (s, _), forest in zip(mine, saplings)]
        elif kind is Boosting:
            models = [_tree_model(s, "softmax" if isinstance(s, Boosting) else "votes", t, matrix, loss=loss, leaves=leaves)
                      for (s, _), (t, loss, leaves) in zip(mine, boosting.train(matrix, mine))]
        else:
            fit = {Ridge: linear.fit_ridge, Logistic: linear.fit_logistic, Margin: linear.fit_margin}[kind]
            models = [Model(s, "softmax" if kind is Logistic else "margin", {"mean": scale.mean, "deviation": scale.deviation, "weights": w, "intercept": b})
                      for (s, _), (scale, w, b) in zip(mine, fit(matrix, mine))]
        found |= dict(zip(own, models))
    return [found[i] for i in range(len(fits))]


def held_out_counts(matrix: Matrix, models: Sequence[Model], folds: Sequence[LeftOut]) -> np.ndarray:
    """For each model the rows of the folds left out by true and predicted class."""
    k = matrix.classes

    def confusion(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        for i, (model, fold) in enumerate(zip(models, folds)):
            if not model.stored and (mine := ~outside(block.fold, fold)).any():
                guess = model.scores(block.x[mine], block.bins[mine]).argmax(axis=1)
                yield i, np.bincount(block.label[mine] * k + guess, minlength=k * k)

    found = matrix.sums(confusion, len(models) * k * k)
    for i, (model, fold) in enumerate(zip(models, folds)):
        if model.stored:
            scored = model.stored_scores(matrix.spark, stored_forests.held_out_rows(matrix, fold))
            found[i] = np.zeros(k * k, np.int64)
            for label, guess, n in scored.groupBy("first", argmax_first(F.col("scores"))).count().collect():
                found[i][label * k + guess - 1] = n
    return np.stack([found.get(i, np.zeros(k * k, np.int64)) for i in range(len(models))]).reshape(-1, k, k)


def argmax_first(arr: Column) -> Column:
    """1-based position of the largest entry; ties go to the first."""
    return F.array_position(arr, F.array_max(arr)).cast("int")


def class_names(lines: DataFrame, label: str = "Div") -> list[str]:
    """The labels there are, in byte order."""
    return sorted((r[0] for r in lines.where(F.col(label).isNotNull()).select(label).distinct().collect()), key=lambda c: c.encode())


def label_index(classes: Sequence[str], label: str = "Div") -> Column:
    """Index of the label in the class list (null for an unseen label)."""
    return F.nullif(F.array_position(F.lit(list(classes)), F.col(label)), F.lit(0)) - 1


def pack_lines(lines: DataFrame, classes: Sequence[str], label: str = "Div", fold: str | None = None, folds: int = 0) -> Matrix:
    """Pack labelled match lines for training; ``fold`` names the column with their fold."""
    own = (F.col(fold) if fold else F.lit(NO_FOLD)).cast("int").alias("fold")
    data = match_features(lines.where(F.col(label).isNotNull()), ["row_id", label_index(classes, label).cast("int").alias("label"), own])
    return pack(data, FEATURES, len(classes), folds)


@dataclass(frozen=True)
class Classifier:
    """A fitted model for match lines, and the names of its classes."""

    model: Model
    classes: list[str]

    @staticmethod
    def fit(settings: Settings, train: DataFrame, label: str = "Div") -> Classifier:
        return fit_many(train, [settings], label)[0]

    def predict(self, lines: DataFrame, label: str = "Div", ranked: bool = False) -> DataFrame:
        """``row_id``, ``y_true``, ``y_pred`` and (with probabilities) ``probs``.

        With ``ranked`` a model without probabilities gives its margins instead, squeezed between 0 and 1.
        """
        data = match_features(lines, ["row_id", F.col(label).alias("y_true")])
        model = self.model

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                x = np.stack([c.to_numpy(zero_copy_only=False) for c in b.columns[2:]], axis=1)
                scores = model.scores(x)
                rows = pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1) * scores.shape[1], pa.int32()), pa.array(scores.ravel()))
                yield pa.RecordBatch.from_arrays([*b.columns[:2], rows], names=["row_id", "y_true", "scores"])

        schema = T.StructType([data.schema["row_id"], data.schema["y_true"], T.StructField("scores", T.ArrayType(T.DoubleType()))])
        if model.stored:
            scored = model.stored_scores(lines.sparkSession, stored_forests.pack_rows(data, model.edges())).toDF(*schema.names)
        else:
            scored = data.mapInArrow(score, schema)
        guess = F.element_at(F.lit(self.classes), argmax_first(F.col("scores"))).alias("y_pred")
        if model.has_probabilities:
            return scored.select("row_id", "y_true", guess, F.col("scores").alias("probs"))
        squeezed = F.transform("scores", lambda s: 1 / (1 + F.exp(-s))).alias("probs")
        return scored.select("row_id", "y_true", guess, *[squeezed] * ranked)

    def importance(self) -> dict[str, dict[str, float]]:
        """Splits and summed gain of each feature in the model's trees."""
        found = self.model.importance()
        return {f: {kind: float(v[i]) for kind, v in found.items()} for i, f in enumerate(FEATURES)}

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table: one row with its settings, and rows with pieces of its arrays."""
        about = json.dumps({"kind": type(self.model.settings).__name__, "settings": asdict(self.model.settings), "link": self.model.link, "classes": self.classes})
        rows = [("about", 0, "", [], about.encode())]
        for name, a in self.model.arrays.items():
            flat = a.ravel()
            rows += [(name, at, a.dtype.str, list(a.shape), flat[at:at + _PIECE].tobytes()) for at in range(0, max(len(flat), 1), _PIECE)]
        table = spark.createDataFrame(rows, stored_forests.STORED_SCHEMA).coalesce(1)
        if self.model.stored:
            table = table.unionByName(stored_forests.subtrees(spark, self.model.stored, self.model.arrays["goes_on"]))
        table.write.mode("overwrite").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> Classifier:
        parts: dict[str, list] = {}
        for row in sorted(spark.read.parquet(path).where(F.col("name") != stored_forests.SUBTREE).collect(), key=lambda r: (r["name"], r.start)):
            parts.setdefault(row["name"], []).append(row)
        about = json.loads(parts.pop("about")[0].data)
        arrays = {n: np.frombuffer(b"".join(r.data for r in rows), rows[0].type).reshape(rows[0].shape) for n, rows in parts.items()}
        kind = {c.__name__: c for c in (Boosting, Stumps, Forest, Ridge, Logistic, Margin)}[about["kind"]]
        return Classifier(Model(kind(**about["settings"]), about["link"], arrays, path if "goes_on" in arrays else None), about["classes"])


def fit_many(train: DataFrame, settings: Sequence[Settings], label: str = "Div") -> list[Classifier]:
    """Fit several classifiers on the same lines."""
    classes = class_names(train, label)
    matrix = pack_lines(train, classes, label)
    try:
        return [Classifier(model, classes) for model in fit_all(matrix, [(s, None) for s in settings])]
    finally:
        matrix.release()
