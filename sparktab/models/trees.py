"""Decision trees over binned features, and forests of them grown without a limit on depth.

A forest's trees grow together.  Nodes with more rows than a task should hold
are split from histograms that all tasks sum up; once a node is small enough, its
rows are sent to one task, which grows the rest of that subtree on its own, level
by level.  Trees of several fits (folds left out, trials of a search) share the
same jobs.

A fully grown tree holds about as many nodes as there are rows.  ``grow_forests``
returns whole trees and is meant for small tables; ``grown_parts`` leaves the
subtrees where they were grown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
from pyspark import RDD

from sparktab.models.matrix import Block, LeftOut, Matrix, outside, partial_sums

LOCAL_ROWS = 200_000  # a subtree with so many rows is grown by one task
_MOST_TASKS = 2000
_SUMMED_NODES = 64  # nodes whose histograms are summed in one job


@dataclass
class Trees:
    """Trees as parallel arrays over all their nodes.

    Rows whose bin is at most ``cut`` go to node ``child``, others to the one
    after it.  A negative ``child`` marks a leaf, whose vector is
    ``values[-1 - child]``.
    """

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    gain: np.ndarray
    roots: np.ndarray
    values: np.ndarray

    @staticmethod
    def leaf(vector: np.ndarray) -> Trees:
        return Trees(np.zeros(1, np.int32), np.zeros(1, np.int32), np.full(1, -1, np.int32), np.zeros(1), np.zeros(1, np.int32), np.array([vector], np.float64))

    def leaves(self, bins: np.ndarray, root: int) -> np.ndarray:
        """The leaf that each row reaches from a root."""
        node, rows = np.full(len(bins), root), np.arange(len(bins))
        while len(rows := rows[self.child[node[rows]] >= 0]):
            at = node[rows]
            node[rows] = self.child[at] + (bins[rows, self.feature[at]] > self.cut[at])
        return node

    def total(self, bins: np.ndarray) -> np.ndarray:
        """Sum of the vectors that each row reaches in all trees."""
        found = np.zeros((len(bins), self.values.shape[1]))
        for root in self.roots:
            found += self.values[-1 - self.child[self.leaves(bins, root)]]
        return found

    def importance(self, features: int) -> dict[str, np.ndarray]:
        """Splits and summed gain of each feature."""
        inner = self.child >= 0
        return {"split": np.bincount(self.feature[inner], minlength=features).astype(float),
                "gain": np.bincount(self.feature[inner], self.gain[inner], features)}

    def grafted(self, at: int, other: Trees) -> Trees:
        """These trees with another tree in place of the leaf ``at``."""
        shift, known = len(self.child), len(self.values)
        child = np.where(other.child >= 0, other.child + shift, other.child - known)
        found = Trees(*(np.concatenate((a, b)) for a, b in ((self.feature, other.feature), (self.cut, other.cut), (self.child, child), (self.gain, other.gain))),
                      self.roots, np.concatenate((self.values, other.values)))
        for array in (found.feature, found.cut, found.child, found.gain):
            array[at] = array[shift + other.roots[0]]
        found.child[shift + other.roots[0]] = -1  # its split is counted where it went
        return found


def joined(parts: Sequence[Trees]) -> Trees:
    """All trees in one set of arrays."""
    nodes, vectors = (np.cumsum([0, *(len(a) for a in arrays)]) for arrays in ([p.child for p in parts], [p.values for p in parts]))
    child = [np.where(p.child >= 0, p.child + n, p.child - v) for p, n, v in zip(parts, nodes, vectors)]
    return Trees(*(np.concatenate(x) for x in ([p.feature for p in parts], [p.cut for p in parts], child, [p.gain for p in parts],
                                               [p.roots + n for p, n in zip(parts, nodes)], [p.values for p in parts])))


@dataclass(frozen=True)
class Forest:
    """Settings of a forest; the defaults are those of 100 bagged trees grown until their leaves are pure."""

    trees: int = 100
    max_depth: int | None = None
    min_split: int = 2
    min_leaf: int = 1
    max_features: str = "sqrt"  # features tried at a node: sqrt, log2 or all
    criterion: str = "gini"  # or entropy
    bagged: bool = True
    random_cuts: bool = False
    seed: int = 42

    def tried(self, features: int) -> int:
        return {"sqrt": int(features ** 0.5), "log2": int(np.log2(features)), "all": features}[self.max_features] or 1

    def purity(self, counts: np.ndarray) -> np.ndarray:
        """Purity times weight along the last axis: higher is better, and sums over both sides of a split."""
        total = np.maximum(counts.sum(axis=-1), 1e-300)
        if self.criterion == "gini":
            return (counts**2).sum(axis=-1) / total
        return (counts * np.log2(np.maximum(counts, 1e-300) / total[..., None])).sum(axis=-1)

    def may_split(self, counts: np.ndarray, depth: int) -> np.ndarray:
        total = counts.sum(axis=-1)
        return (total >= self.min_split) & (counts.max(axis=-1) < total) & (self.max_depth is None or depth < self.max_depth)


@dataclass(frozen=True)
class Sapling:
    """A tree to grow: its settings, the folds that it doesn't see, and its number in the forest."""

    forest: Forest
    left_out: LeftOut
    number: int

    def weights(self, block: Block) -> np.ndarray:
        """How often each row counts; in bagged trees that is Poisson distributed, by a hash of the row's id."""
        seen = outside(block.fold, self.left_out).astype(float)
        if not self.forest.bagged:
            return seen
        with np.errstate(over="ignore"):
            mixed = (block.id.view(np.uint64) + np.uint64(self.forest.seed * 1_000_003 + self.number)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        chance = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))
        return seen * np.searchsorted(chance, ((mixed ^ (mixed >> np.uint64(32))) >> np.uint64(11)) / 2.0**53, "right")


def _random_cut(b: np.ndarray, starts: np.ndarray, slot: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """For each node a cut drawn between its lowest and highest bin."""
    low, high = np.minimum.reduceat(b, starts), np.maximum.reduceat(b, starts)
    return np.where(high > low, low + np.floor(draw * (high - low)).astype(int), -1)


def _counts(group: np.ndarray, label: np.ndarray, weight: np.ndarray, groups: int, classes: int) -> np.ndarray:
    """Weight of each class in each group of rows."""
    return np.bincount(group * classes + label, weight, groups * classes).reshape(groups, classes)


def _best_cut(forest: Forest, b: np.ndarray, slot: np.ndarray, label: np.ndarray, weight: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each node the cut of highest purity and that purity; -1 where there is none."""
    nodes, classes = counts.shape
    width = int(b.max(initial=0)) + 1
    held = slot * width + b  # a node's rows with the same bin lie on the same side of any cut
    if nodes * width <= 4 * len(b):
        found = np.zeros(nodes * width, bool)
        found[held] = True
        group, held = (np.cumsum(found) - 1)[held], np.flatnonzero(found)
    else:
        held, group = np.unique(held, return_inverse=True)
    own, value = np.divmod(held, width)
    left = np.cumsum(_counts(group, label, weight, len(held), classes), axis=0)
    before = np.concatenate((np.zeros((1, classes)), left))[np.searchsorted(own, np.arange(nodes))]
    at = np.flatnonzero(own[1:] == own[:-1])
    own, value = own[at], value[at]
    left = left[at] - before[own]
    right = counts[own] - left
    ok = (left.sum(axis=1) >= forest.min_leaf) & (right.sum(axis=1) >= forest.min_leaf)
    own, value, left, right = own[ok], value[ok], left[ok], right[ok]
    purity = forest.purity(left) + forest.purity(right)
    best = np.full(nodes, -np.inf)
    np.maximum.at(best, own, purity)
    cut = np.full(nodes, -1)
    first = np.flatnonzero(purity == best[own])[::-1]
    cut[own[first]] = value[first]  # the lowest of equally good cuts
    return cut, best


def grow(forest: Forest, bins: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int, depth: int, seed: Sequence[int]) -> Trees:
    """Grow one subtree from rows that are all at hand; all nodes of a level are split together."""
    rng = np.random.default_rng(seed)
    features, tried = bins.shape[1], forest.tried(bins.shape[1])
    rows = np.flatnonzero(weight > 0)
    bins, label, weight = bins[rows], label[rows], weight[rows]
    slot, nodes = np.zeros(len(rows), np.int64), np.zeros(1, np.int64)
    levels, values, size = [], [np.eye(classes)], 1
    known = classes
    while True:
        counts = _counts(slot, label, weight, len(nodes), classes)
        best, cut, feature = np.full(len(nodes), -np.inf), np.full(len(nodes), -1), np.zeros(len(nodes), np.int64)
        open_ = forest.may_split(counts, depth)
        turns = rng.random((len(nodes), features)).argsort(axis=1) if tried < features or forest.random_cuts else np.tile(np.arange(features), (len(nodes), 1))
        for turn in range(features):
            asking = open_ & ((turn < tried) | (cut < 0))  # go on until some split is found
            if not asking.any():
                break
            mine = asking[slot]
            own_slot = (np.cumsum(asking) - 1)[slot[mine]]
            own_starts = np.searchsorted(own_slot, np.arange(asking.sum()))
            which = turns[asking, turn]
            b, y, w, c = bins[mine, which[own_slot]].astype(np.int64), label[mine], weight[mine], counts[asking]
            if forest.random_cuts:
                found = _random_cut(b, own_starts, own_slot, rng.random(len(nodes))[asking])
                low = b <= found[own_slot]
                left = _counts(own_slot[low], y[low], w[low], len(c), classes)
                right = c - left
                purity = forest.purity(left) + forest.purity(right)
                found = np.where((left.sum(axis=1) >= forest.min_leaf) & (right.sum(axis=1) >= forest.min_leaf), found, -1)
            else:
                found, purity = _best_cut(forest, b, own_slot, y, w, c)
            better = np.flatnonzero((found >= 0) & (purity > best[asking]))
            at = np.flatnonzero(asking)[better]
            best[at], cut[at], feature[at] = purity[better], found[better], which[better]
        split = cut >= 0
        total = np.maximum(counts.sum(axis=1), 1e-300)
        pure = counts.max(axis=1) == total
        mixed = ~split & ~pure
        child = np.where(pure, -1 - counts.argmax(axis=1), 0)
        child[mixed] = -1 - known - np.arange(mixed.sum())
        known += int(mixed.sum())
        values.append(counts[mixed] / total[mixed, None])
        child[split] = size + 2 * np.arange(split.sum())
        size += 2 * int(split.sum())
        levels.append((feature, np.maximum(cut, 0), child, np.where(split, best - forest.purity(counts), 0)))
        if not split.any():
            break
        keep = split[slot]
        bins, label, weight, slot = bins[keep], label[keep], weight[keep], slot[keep]
        slot = 2 * (np.cumsum(split) - 1)[slot] + (bins[np.arange(len(slot)), feature[slot]] > cut[slot])
        order = np.argsort(slot, kind="stable")
        bins, label, weight, slot = bins[order], label[order], weight[order], slot[order]
        nodes, depth = np.arange(2 * split.sum()), depth + 1
    feature, cut, child, gain = (np.concatenate(x) for x in zip(*levels))
    return Trees(feature.astype(np.int32), cut.astype(np.int32), child.astype(np.int32), gain, np.zeros(1, np.int32), np.concatenate(values))


def _summed_split(forest: Forest, hist: np.ndarray, seed: Sequence[int]) -> tuple[int, int, float] | None:
    """The split (feature, cut, purity) of a node given by its counts per feature, bin and class."""
    rng = np.random.default_rng(seed)
    features, tried = len(hist), forest.tried(len(hist))
    best = None
    for turn, f in enumerate(rng.permutation(features) if tried < features or forest.random_cuts else range(features)):
        if turn >= tried and best:
            break
        held = np.flatnonzero(hist[f].any(axis=1))
        if len(held) < 2:
            continue
        cuts = [held[0] + int(rng.random() * (held[-1] - held[0]))] if forest.random_cuts else held[:-1]
        left = np.cumsum(hist[f], axis=0)[cuts]
        right = hist[f].sum(axis=0) - left
        purity = np.where((left.sum(axis=1) >= forest.min_leaf) & (right.sum(axis=1) >= forest.min_leaf), forest.purity(left) + forest.purity(right), -np.inf)
        at = int(purity.argmax())
        if purity[at] > (best[2] if best else -np.inf):
            best = int(f), int(cuts[at]), float(purity[at])
    return best


Part = tuple[int, int, int, int]  # a node of a growing tree: the tree's number, the node, its depth and rows


def _split_large_nodes(matrix: Matrix, saplings: list[Sapling], local_rows: int) -> tuple[list[Trees], list[Part]]:
    """The top of each tree, and those of its leaves that are still to be grown, by tree.

    Histograms are summed and split where they lie; only the splits reach the driver.
    """
    classes, features = matrix.classes, len(matrix.features)
    trees = [Trees.leaf(np.zeros(classes)) for _ in saplings]
    open_ = [(t, 0, 0, int(matrix.rows(s.left_out).sum())) for t, s in enumerate(saplings)]
    local = [n for n in open_ if n[3] <= local_rows]
    large = [n for n in open_ if n[3] > local_rows]
    while large:
        now, large = large[:_SUMMED_NODES], large[_SUMMED_NODES:]

        def histograms(block: Block, now: list[Part] = now) -> Iterator[tuple[int, np.ndarray]]:
            for t, own in groupby(enumerate(now), lambda n: n[1][0]):
                weights, leaf = saplings[t].weights(block), trees[t].leaves(block.bins, 0)
                for i, (_, node, _, _) in own:
                    mine = leaf == node
                    weight, bins, label = weights[mine], block.bins[mine].astype(np.int64), block.label[mine]
                    yield i, np.stack([np.bincount(bins[:, f] * classes + label, weight, 256 * classes) for f in range(features)])

        def split(pair: tuple[int, np.ndarray], now: list[Part] = now) -> tuple[int, np.ndarray, tuple[int, int, float] | None, int]:
            i, hist = pair[0], pair[1].reshape(features, 256, classes)
            t, node, depth, _ = now[i]
            forest, counts = saplings[t].forest, hist[0].sum(axis=0)
            found = _summed_split(forest, hist, (forest.seed, saplings[t].number, node)) if forest.may_split(counts, depth) else None
            return i, counts, found, int(hist[found[0], :found[1] + 1].sum()) if found else 0

        splits = partial_sums(matrix.blocks, histograms).reduceByKey(np.add, min(len(now), matrix.blocks.getNumPartitions())).map(split)
        for i, counts, found, left in sorted(splits.collect(), key=lambda s: s[0]):
            t, node, depth, _ = now[i]
            if not found:
                trees[t] = trees[t].grafted(node, Trees.leaf(counts / max(counts.sum(), 1)))
                continue
            f, cut, purity = found
            stump = Trees(np.array([f, 0, 0], np.int32), np.array([cut, 0, 0], np.int32), np.array([1, -1, -1], np.int32),
                          np.array([purity - float(saplings[t].forest.purity(counts)), 0, 0]), np.zeros(1, np.int32), np.zeros((1, classes)))
            trees[t] = trees[t].grafted(node, stump)
            for side, rows in enumerate((left, int(counts.sum()) - left)):
                (large if rows > local_rows else local).append((t, int(trees[t].child[node]) + side, depth + 1, rows))
    return trees, sorted(local)


def grown_parts(matrix: Matrix, saplings: list[Sapling], local_rows: int = LOCAL_ROWS) -> tuple[list[Trees], list[Part], RDD[tuple[int, Trees]]]:
    """The top of each tree, the leaves where it goes on, and for each of these, by its place in the list, the subtree."""
    trees, local = _split_large_nodes(matrix, saplings, local_rows)
    classes = matrix.classes
    of_tree: dict[int, dict[int, int]] = {}
    for i, (t, node, _, _) in enumerate(local):
        of_tree.setdefault(t, {})[node] = i

    def rows_of_nodes(block: Block) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
        for t, nodes in of_tree.items():
            weight, leaf = saplings[t].weights(block), trees[t].leaves(block.bins, 0)
            for node, i in nodes.items():
                mine = (leaf == node) & (weight > 0)
                yield i, (block.bins[mine], block.label[mine].astype(np.uint16), weight[mine].astype(np.uint8))

    def subtree(i: int, parts: Iterable[tuple[np.ndarray, ...]]) -> tuple[int, Trees]:
        t, node, depth, _ = local[i]
        bins, label, weight = (np.concatenate(arrays) for arrays in zip(*parts))
        forest = saplings[t].forest
        return i, grow(forest, bins, label.astype(np.int64), weight.astype(float), classes, depth, (forest.seed, saplings[t].number, node))

    moved = matrix.blocks.flatMap(rows_of_nodes).groupByKey(max(1, min(len(local), _MOST_TASKS)), lambda i: i)
    return trees, local, moved.map(lambda pair: subtree(*pair))


def grow_forests(matrix: Matrix, saplings: list[Sapling], local_rows: int = LOCAL_ROWS) -> list[Trees]:
    """Grow all trees, each on the rows that it sees."""
    tops, local, parts = grown_parts(matrix, saplings, local_rows)
    trees = list(tops)
    for i, own in sorted(parts.collect(), key=lambda found: found[0]):
        t, node, _, _ = local[i]
        trees[t] = trees[t].grafted(node, own)
    return trees
