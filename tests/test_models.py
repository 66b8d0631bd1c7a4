"""The training engine on made-up points: layouts, brute-force trees, and fits that share their passes."""

import pickle
import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktab.models import boosting as boosting_module
from sparktab.models import base, linear, stored_forests, trees
from sparktab.models.base import FAMILIES, Forest, fit_all, held_out_counts
from sparktab.models.features import match_features
from sparktab.models.matrix import bins_of, chosen_edges, pack, snapped
from sparktab.sources.tables import MATCH_ROWS_SCHEMA, store_and_read


def points(spark, rows=600):
    """Points in three classes, some without a value, in three folds."""
    i = F.col("id")
    return spark.range(rows).select(i.alias("row_id"), (F.floor(i % 31 / 11)).cast("int").alias("label"), (i % 3).cast("int").alias("fold"),
                                    F.when(i % 13 > 0, (i % 31).cast("double")).alias("x"), (i * 7 % 17 / 17).alias("y"), (i % 5).cast("double").alias("z"))


def matrix_of(spark, partitions=2):
    return pack(points(spark).repartition(partitions), ["x", "y", "z"], 3, 3)


SMALL = {n: replace(s, **({"rounds": 4} if hasattr(s, "rounds") else {"trees": min(s.trees, 4)} if hasattr(s, "trees") else {})) for n, s in FAMILIES.items()}


def test_fits_don_t_depend_on_the_layout_of_the_input(spark):
    found = []
    for partitions in (2, 9):
        matrix = matrix_of(spark, partitions)
        found.append([m.arrays for m in fit_all(matrix, [(s, None) for s in SMALL.values()])])
        matrix.release()
    for name, a, b in zip(SMALL, *found):
        assert all(np.array_equal(a[n], b[n]) for n in a), name


def test_a_fold_left_out_is_never_seen(spark):
    """A fit without a fold equals one on a table without its rows."""
    matrix = matrix_of(spark)
    rest = pack(points(spark).where("fold <> 1"), ["x", "y", "z"], 3, 3)
    x = np.array([[i % 31, i * 7 % 17 / 17, i % 5] for i in range(600)], float)
    for name in ("Decision Tree", "Ridge Classifier", "Logistic Regression"):
        a, b = fit_all(matrix, [(SMALL[name], 1)])[0], fit_all(rest, [(SMALL[name], None)])[0]
        assert np.allclose(a.scores(x), b.scores(x), atol=1e-4), name


def test_several_folds_can_be_left_out(spark):
    matrix = matrix_of(spark)
    rest = pack(points(spark).where("fold = 2"), ["x", "y", "z"], 3, 3)
    x = np.array([[i % 31, i * 7 % 17 / 17, i % 5] for i in range(600)], float)
    for name in ("Decision Tree", "Ridge Classifier", "Logistic Regression"):
        model = fit_all(matrix, [(SMALL[name], (0, 1))])[0]
        assert np.allclose(model.scores(x), fit_all(rest, [(SMALL[name], None)])[0].scores(x), atol=1e-4), name
        assert held_out_counts(matrix, [model], [(0, 1)]).sum() == 400


def test_logistic_passes_sum_gradients_and_reach_the_least_loss(spark, monkeypatch):
    sizes, summed = [], linear.summed
    monkeypatch.setattr(linear, "summed", lambda matrix, work, size: sizes.append(size) or summed(matrix, work, size))
    matrix = matrix_of(spark)
    scale, weights, intercept = linear.fit_logistic(matrix, [(linear.Logistic(), None)])[0]
    assert len(sizes) > 4 and set(sizes[2:]) == {4 * 3}  # a number per weight, not per pair of weights
    gradient = weights.copy()
    for block in matrix.blocks.collect():
        z = scale(block.x)
        p = np.exp(z @ weights + intercept)
        gradient += z.T @ (p / p.sum(axis=1, keepdims=True) - np.eye(3)[block.label])
    assert np.abs(gradient).max() < 0.1


def test_a_pass_standardises_rows_once_for_all_folds(spark, monkeypatch):
    blocks, calls, scaled = (matrix := matrix_of(spark)).blocks.collect(), [], linear.Scale.__call__

    def summed(matrix, work, size):
        calls.append(0)
        found = {}
        for key, vector in (pair for block in blocks for pair in work(block)):
            found[key] = found.get(key, 0) + vector
        return found

    monkeypatch.setattr(linear, "summed", summed)
    monkeypatch.setattr(linear.Scale, "__call__", lambda self, x: calls.append(1) or scaled(self, x))
    together = linear.fit_logistic(matrix, [(linear.Logistic(), fold) for fold in (None, 0, (0, 2))])
    assert sum(calls) <= calls.count(0) * len(blocks)
    for out, (scale, weights, intercept) in zip((None, 0, (0, 2)), together):
        alone = linear.fit_logistic(matrix, [(linear.Logistic(), out)])[0]
        assert np.allclose(scale.mean, alone[0].mean) and np.allclose(weights, alone[1], atol=1e-3) and np.allclose(intercept, alone[2], atol=1e-3)


class Watched(np.ndarray):
    """An array that counts how often it is read."""

    reads = 0

    def __getitem__(self, key):
        Watched.reads += 1
        return super().__getitem__(key)


def test_steps_of_margin_models_are_taken_together():
    rng, s = np.random.default_rng(0), linear.Margin()
    z, label, order = rng.normal(size=(500, 4)), rng.integers(0, 3, 500), rng.permutation(500)
    w, loss = np.zeros((4, 3)), 0.0
    for t, row in enumerate(order, 700):
        y = np.where(np.arange(3) == label[row], 1.0, -1.0)
        short = 1 - y * (z[row] @ w)
        rate = 1 / (s.alpha * (1 / (s.alpha * 0.01) + t))
        w = w * (1 - rate * s.alpha) + np.outer(z[row], y * (short > 0) * rate)
        loss += short[short > 0].sum()
    found, met = linear._descend(z.view(Watched), label, np.zeros((4, 3)), s, order, 700)
    assert np.allclose(found, w, atol=1e-12) and met == pytest.approx(loss)
    assert Watched.reads < 100


def test_features_compile_to_short_code(spark, tmp_path, capsys):
    """The JVM never optimises methods of more than 8,000 bytes."""
    lines = store_and_read(spark.createDataFrame([], MATCH_ROWS_SCHEMA), str(tmp_path / "lines"))
    match_features(lines, ["row_id"]).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000


def test_held_out_rows_are_counted(spark):
    matrix = matrix_of(spark)
    models = fit_all(matrix, [(SMALL["Random Forest"], fold) for fold in range(3)])
    counts = held_out_counts(matrix, models, range(3))
    assert counts.sum(axis=(1, 2)).tolist() == [200, 200, 200]
    assert np.trace(counts, axis1=1, axis2=2).min() > 100


def brute_force(bins, label, classes):
    """Leaf distribution of each row in a tree grown by trying every split of every node, one node after the other."""
    out = np.zeros((len(label), classes))

    def impurity(y):
        counts = np.bincount(y, minlength=classes)
        return -(counts**2).sum() / len(y)

    def grow(rows):
        y, best = label[rows], None
        if len(set(y.tolist())) > 1:
            for f in range(bins.shape[1]):
                for cut in np.unique(bins[rows, f])[:-1]:
                    left = bins[rows, f] <= cut
                    score = impurity(y[left]) + impurity(y[~left])
                    if best is None or score < best[0] - 1e-9:
                        best = score, left
        if best is None:
            out[rows] = np.bincount(y, minlength=classes) / len(y)
        else:
            grow(rows[best[1]])
            grow(rows[~best[1]])

    grow(np.arange(len(label)))
    return out


def test_a_tree_equals_brute_force():
    rng = np.random.default_rng(3)
    bins, label = rng.integers(0, 6, (150, 3)).astype(np.uint8), rng.integers(0, 3, 150)
    tree = trees.grow(SMALL["Decision Tree"], bins, label, np.ones(150), 3, 0, [1])
    assert np.allclose(tree.total(bins), brute_force(bins, label, 3))


def test_large_nodes_are_split_alike(spark):
    """Splitting by summed histograms and in one task gives the same tree."""
    matrix = matrix_of(spark)
    sapling = [trees.Sapling(Forest(trees=1, max_features="all", bagged=False), None, 0)]
    one, two = (trees.grow_forests(matrix, sapling, local_rows)[0] for local_rows in (10_000, 60))
    x = np.array([[i % 31, i * 7 % 17 / 17, i % 5] for i in range(600)], float)
    bins = bins_of(x, matrix.edges)
    assert np.allclose(one.total(bins), two.total(bins))


def test_large_forests_keep_their_subtrees_in_a_table(spark, tmp_path, monkeypatch):
    """Such a forest never passes through the driver; it predicts like one at hand, also when it was stored and read back."""
    i = F.col("id")
    known = {"row_id": i, "Div": F.concat(F.lit("L"), F.floor(i % 31 / 11).cast("string")), "HS": i % 31, "AS": i * 7 % 17, "HC": F.when(i % 13 > 0, i % 5)}
    lines = spark.range(900).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in MATCH_ROWS_SCHEMA])
    settings = [Forest(trees=5), Forest(trees=1, max_features="all", bagged=False), Forest(trees=3, max_depth=2, bagged=False, random_cuts=True)]
    held = base.fit_many(lines, settings)
    matrix = matrix_of(spark)
    counts = held_out_counts(matrix, fit_all(matrix, [(settings[0], fold) for fold in range(3)]), range(3))
    monkeypatch.setattr(base, "HELD_ROWS", 0)
    monkeypatch.setattr(trees, "grow_forests", None)  # it would collect whole trees
    assert (held_out_counts(matrix, fit_all(matrix, [(settings[0], fold) for fold in range(3)]), range(3)) == counts).all()
    for n, (a, b) in enumerate(zip(held, base.fit_many(lines, settings))):
        b.save(spark, str(tmp_path / f"forest-{n}"))
        again = base.Classifier.load(spark, str(tmp_path / f"forest-{n}"))
        assert len(again.model.arrays["child"]) == settings[n].trees  # only the roots are at hand
        one, *others = ({r.row_id: r for r in m.predict(lines).collect()} for m in (a, b, again))
        for other in others:
            assert len(other) == 900 and all(np.allclose(one[k].probs, other[k].probs, atol=1e-8) and one[k].y_true == other[k].y_true for k in one)
        assert all(again.importance()[f] == pytest.approx(v) for f, v in a.importance().items())


def test_stored_trees_go_on_below_summed_splits(spark):
    """Where the top of a tree has splits of its own, each row votes in the one subtree that it reaches."""
    matrix = matrix_of(spark)
    sapling = trees.Sapling(Forest(trees=1, max_features="all", bagged=False), None, 0)
    (top,), path = stored_forests.grow_stored(matrix, [[sapling]], 20)
    assert (top.goes_on >= 0).sum() > 1
    packed = stored_forests.held_out_rows(matrix, (0, 1, 2))
    scores = stored_forests.score(spark, packed, top.trees, top.goes_on, path, 3).collect()
    whole = trees.grow_forests(matrix, [sapling])[0]
    rows = [(label, s.tolist()) for b in matrix.blocks.collect() for label, s in zip(b.label.tolist(), whole.total(b.bins))]
    assert sorted((r["first"], [round(x, 6) for x in r.scores]) for r in scores) == sorted((label, [round(x, 6) for x in s]) for label, s in rows)


def test_stored_trees_score_where_the_package_is_not_installed(spark, monkeypatch):
    """Broadcast values are unpickled without the functions that come along, so they hold none of the package's classes."""
    matrix, shared = matrix_of(spark), []
    (top,), path = stored_forests.grow_stored(matrix, [[trees.Sapling(Forest(trees=1), None, 0)]])
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(spark.sparkContext, "broadcast", lambda value: shared.append(value) or broadcast(value))
    stored_forests.score(spark, stored_forests.held_out_rows(matrix, (0, 1, 2)), top.trees, top.goes_on, path, 3)
    assert shared and b"sparktab" not in pickle.dumps(shared)


def test_edges_and_exact_sums():
    values = np.arange(100.0)
    assert chosen_edges(values[:5], np.ones(5), 8).tolist() == [1, 2, 3, 4]
    edges = chosen_edges(values, np.ones(100), 4)
    assert len(edges) == 3 and np.diff(np.concatenate(([0], edges, [100]))).max() <= 26
    bins = bins_of(np.array([[-1.0], [1.0], [1.5], [9.0], [np.nan]]), [np.array([1.0, 2.0])])
    assert bins[:, 0].tolist() == [0, 1, 1, 2, 3]
    x = snapped(np.random.default_rng(0).normal(size=10_000), 10_000)
    assert x.sum() == x[::-1].sum() == pytest.approx(sum(sorted(x.tolist())), abs=0)


def test_histograms_sum_each_group_and_bin():
    rng = np.random.default_rng(3)
    sizes, at, stats = [3, 1, 5], rng.integers(0, 4, 200), rng.integers(0, 9, (2, 200)).astype(float)
    bins = np.stack([rng.integers(0, n, 200) for n in sizes], axis=1).astype(np.uint8)
    found, first = boosting_module.histograms(at, 4, bins, stats, boosting_module.Bins.of(sizes)), [0, 3, 4]
    for group in range(4):
        for f, n in enumerate(sizes):
            for b in range(n):
                own = (at == group) & (bins[:, f] == b)
                assert found[group, :, first[f] + b].tolist() == stats[:, own].sum(axis=1).tolist()
