"""Boosted trees: three ways to grow them by Newton steps, and adaptive boosting of stumps.

A booster is a generator that asks for the sums it needs to go on, so that many
of them (the folds of a cross-validation, the trials of a search) advance side by
side: one job answers all that are waiting.  Each row carries a running score per
booster and class.  Their blocks are kept in memory, and written to the shared
work folder every few rounds, so a lost executor costs a few rounds at most.

Gradient boosters fit one tree a round, whose leaves hold a value per class.
Splits are chosen from a few random projections of the classes' gradients, so
histograms don't grow with the number of classes; the leaves' values then come
from the full gradients.  The mean log loss never rises: a step that would raise
it is halved, and at last left out.
"""

from __future__ import annotations

import math
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field, replace
from itertools import chain

import numpy as np
from pyspark import StorageLevel

from sparktab.models.matrix import BLOCK_ROWS, ROWS_A_PARTITION, Block, LeftOut, Matrix, Sums, outside, snapped, sum_blocks
from sparktab.models.trees import Trees, joined
from sparktab.session import work_dir

_STORED_EVERY = 10  # new scores between two writes to the work folder
_LOSS = 1 << 20  # the key of a booster's loss, beyond any node's
_HESSIAN_FLOOR = 1e-16
_PROJECTIONS = 5


@dataclass(frozen=True)
class Boosting:
    """Settings of a gradient booster.

    ``growth`` is ``depthwise`` (level by level), ``leafwise`` (the best leaves
    first, up to ``leaves``) or ``symmetric`` (one split for all nodes of a
    level).  ``subsample`` and ``colsample`` are the shares of rows and features
    that a tree sees.
    """

    growth: str = "depthwise"
    rounds: int = 100
    rate: float = 0.3
    depth: int = 6
    leaves: int = 31
    l2: float = 1.0
    gamma: float = 0.0  # least gain of a split
    min_child: float = 1.0
    subsample: float = 1.0
    colsample: float = 1.0
    bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class Stumps:
    """Settings of adaptive boosting with trees of depth one."""

    rounds: int = 100
    rate: float = 1.0
    bins: int = 32
    seed: int = 42


@dataclass
class Growing:
    """A tree under construction: plain lists, node 0 is the root."""

    feature: list[int] = field(default_factory=lambda: [0])
    cut: list[int] = field(default_factory=lambda: [0])
    child: list[int] = field(default_factory=lambda: [-1])
    gain: list[float] = field(default_factory=lambda: [0.0])
    depth: list[int] = field(default_factory=lambda: [0])

    def split(self, node: int, feature: int, cut: int, gain: float) -> tuple[int, int]:
        new = len(self.child)
        self.feature[node], self.cut[node], self.child[node], self.gain[node] = feature, cut, new, gain
        for _ in range(2):
            for values, value in ((self.feature, 0), (self.cut, 0), (self.child, -1), (self.gain, 0.0), (self.depth, self.depth[node] + 1)):
                values.append(value)
        return new, new + 1

    def leaves(self) -> list[int]:
        return [n for n, c in enumerate(self.child) if c < 0]

    def finished(self, values: dict[int, np.ndarray]) -> Trees:
        """The tree with a vector at each leaf."""
        leaves, child = self.leaves(), np.array(self.child, np.int32)
        child[leaves] = -1 - np.arange(len(leaves))
        return Trees(np.array(self.feature, np.int32), np.array(self.cut, np.int32), child, np.array(self.gain), np.zeros(1, np.int32),
                     np.stack([values[n] for n in leaves]))


@dataclass(frozen=True)
class Ask:
    """What a booster needs next: histograms of some nodes' rows, after ``change`` is added to the rows' scores."""

    nodes: list[int]
    tree: Growing
    change: Trees | None = None
    share: float = 1.0
    seed: int = 0
    votes: bool = False  # weights of misclassified rows instead of gradients
    totals: bool = False  # every class's gradients and curvatures of each node, without features


Booster = Generator[Ask, Sums, Trees]


def _drawn(ids: np.ndarray, share: float, seed: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        mixed = (ids.view(np.uint64) + np.uint64(seed)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(11)) / 2.0**53 < share


@dataclass(frozen=True)
class Bins:
    """All features' bins in one row: where each feature's start, and whose each is."""

    first: np.ndarray
    owner: np.ndarray

    @staticmethod
    def of(sizes: list[int]) -> Bins:
        return Bins(np.cumsum([0, *sizes])[:-1], np.repeat(np.arange(len(sizes)), sizes))

    def up_to(self, sums: np.ndarray) -> np.ndarray:
        """Sums over each bin and those before it of the same feature."""
        whole = np.cumsum(sums, axis=-1)
        return whole - (whole - sums)[..., self.first][..., self.owner]


def _leaf_of(tree: Growing, nodes: list[int], bins: np.ndarray) -> np.ndarray:
    """The place in ``nodes`` of the one that each row is in, or -1."""
    if tree.child[0] < 0:
        return np.zeros(len(bins), np.int64)
    place = np.full(len(tree.child), -1)
    place[nodes] = np.arange(len(nodes))
    return place[tree.finished({n: np.zeros(1) for n in tree.leaves()}).leaves(bins, 0)]


def histograms(at: np.ndarray, groups: int, bins: np.ndarray, stats: np.ndarray, layout: Bins) -> np.ndarray:
    """Sums of each statistic over the rows of each group (which ``at`` names) and bin: groups by statistics by bins.

    One feature at a time, so that what is summed stays in the processor's cache.
    """
    size, stats = len(layout.owner), np.ascontiguousarray(stats)
    found = np.empty((groups, len(stats), size))
    for f, (first, end) in enumerate(zip(layout.first, [*layout.first[1:], size])):
        slot = at * (end - first) + bins[:, f]
        for i, x in enumerate(stats):
            found[:, i, first:end] = np.bincount(slot, x, groups * (end - first)).reshape(groups, -1)
    return found


def _answer(ask: Ask, block: Block, scores: np.ndarray, left_out: LeftOut, layout: Bins, rows: int) -> Iterator[tuple[int, np.ndarray]]:
    """What a booster asked for, summed over a block's rows; histograms have a row per statistic and a column per bin."""
    seen = outside(block.fold, left_out)
    bins, label, scores = block.bins[seen], block.label[seen], scores[seen]
    k, own = scores.shape[1], np.arange(len(label))
    if ask.votes:  # a row has a weight for its own class only
        weight = snapped(np.exp(np.minimum(-scores[own, label], 600)), rows)
        at = _leaf_of(ask.tree, ask.nodes, bins)
        keep = at >= 0
        found = histograms(at[keep] * k + label[keep], len(ask.nodes) * k, bins[keep], weight[None, keep], layout)
        yield from zip(ask.nodes, found.reshape(len(ask.nodes), k, -1))
        return
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    p /= p.sum(axis=1, keepdims=True)
    if ask.change is not None:
        yield _LOSS, np.array([snapped(-np.log(np.maximum(p[own, label], 1e-300)), 1024 * rows).sum()])
    curvature = np.maximum(p * (1 - p), _HESSIAN_FLOOR)
    p[own, label] -= 1
    if ask.totals:
        stats = snapped(np.concatenate((p, curvature), axis=1), rows).T
    else:
        turn = np.eye(k) if k <= _PROJECTIONS else np.random.default_rng(ask.seed).standard_normal((k, _PROJECTIONS)) / _PROJECTIONS**0.5
        stats = snapped(np.concatenate((np.ones((len(p), 1)), curvature.mean(axis=1, keepdims=True), p @ turn), axis=1), 16 * rows).T
    at = _leaf_of(ask.tree, ask.nodes, bins)
    keep = at >= 0 if ask.share >= 1 else (at >= 0) & _drawn(block.id[seen], ask.share, ask.seed)
    at, bins, stats = at[keep], bins[keep], stats[:, keep]
    if ask.totals:
        yield from zip(ask.nodes, np.stack([np.bincount(at, x, len(ask.nodes)) for x in stats], axis=1))
        return
    yield from zip(ask.nodes, histograms(at, len(ask.nodes), bins, stats, layout))


def _gains(s: Boosting, layout: Bins, sums: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """What a split after each bin gains; minus infinity where there can't be one."""
    left, whole = layout.up_to(sums), sums[:, layout.owner == 0].sum(axis=1)[:, None]
    right = whole - left

    def worth(x: np.ndarray) -> np.ndarray:
        return (x[2:] ** 2).sum(axis=0) / (x[1] + s.l2)

    least = max(s.min_child, 1)
    return np.where((left[0] >= least) & (right[0] >= least) & allowed, 0.5 * (worth(left) + worth(right) - worth(whole)) - s.gamma, -np.inf)


def _grow_tree(s: Boosting, layout: Bins, round_: int, root: np.ndarray) -> Generator[Ask, Sums, Growing]:
    """Grow one round's tree from its root's histogram."""
    features, seed = layout.owner[-1] + 1, s.seed * 1_000_003 + round_
    drawn = np.random.default_rng(seed).permutation(features)[:max(1, round(s.colsample * features))]
    allowed = np.isin(layout.owner, drawn)
    tree, known, fresh = Growing(), {0: root}, [0]
    waiting: dict[int, np.ndarray] = {}  # gains of leaves that may still be split
    while True:
        waiting |= {n: _gains(s, layout, known[n], allowed) for n in fresh}
        if s.growth == "symmetric":
            summed = sum(np.where(np.isfinite(g), g, 0) for g in waiting.values())
            chosen = [(n, int(summed.argmax())) for n in waiting] if summed.max() > 0 else []
        else:
            best = {n: int(g.argmax()) for n, g in waiting.items() if g.max() > 0}
            chosen = sorted(best.items(), key=lambda c: (-waiting[c[0]][c[1]], c[0]))
            if s.growth == "leafwise":
                chosen = chosen[:s.leaves - len(tree.leaves())]
        wanted, derived = [], {}
        for n, at in chosen:
            f = int(layout.owner[at])
            left, right = tree.split(n, f, int(at - layout.first[f]), max(float(waiting.pop(n)[at]), 0.0))
            count = known[n][0]
            in_left = count[layout.first[f]:at + 1].sum()
            smaller, larger = (left, right) if 2 * in_left <= count[layout.owner == 0].sum() else (right, left)
            wanted.append(smaller)
            derived[larger] = n, smaller
        if s.growth != "leafwise":
            waiting = {}
        wanted = [n for n in wanted if tree.depth[n] < s.depth or s.depth < 0]
        if not wanted or (s.growth == "leafwise" and len(tree.leaves()) >= s.leaves):
            return tree
        sums = yield Ask(wanted, tree, None, s.subsample, seed)
        known |= {n: sums.get(n, np.zeros_like(root)) for n in wanted}
        known |= {n: known[parent] - known[sibling] for n, (parent, sibling) in derived.items() if sibling in known}
        fresh = [n for n in known if n in wanted or n in derived]


def boost(s: Boosting, counts: np.ndarray, layout: Bins) -> Booster:
    """A gradient booster for rows with these class counts."""
    classes, rows = len(counts), max(int(counts.sum()), 1)
    root = np.zeros((2 + min(classes, _PROJECTIONS), len(layout.owner)))
    base = Trees.leaf(np.log(np.maximum(counts, 0.5) / rows))
    found, losses, leaves = [base], [], []
    change, loss, values, tree = base, math.inf, {}, None
    for round_ in range(s.rounds + 1):
        seed, shrink = s.seed * 1_000_003 + round_, 1.0
        while True:
            sums = yield Ask([0], Growing(), change, s.subsample, seed)
            now = float(sums.get(_LOSS, np.zeros(1))[0]) / rows
            if tree is None or now <= loss or not shrink:
                break
            smaller = shrink / 2 if shrink > 1 / 64 else 0.0  # the last step was too long
            change = tree.finished({n: v * (smaller - shrink) for n, v in values.items()})
            shrink = smaller
        if tree is not None:
            found.append(tree.finished({n: v * shrink for n, v in values.items()}))
            losses.append(min(now, loss))
            leaves.append(len(values))
        loss = min(now, loss)
        if round_ == s.rounds:
            break
        tree = yield from _grow_tree(s, layout, round_, sums.get(0, root))
        totals = yield Ask(tree.leaves(), tree, None, s.subsample, seed, totals=True)
        empty = np.zeros(2 * classes)
        values = {n: -s.rate * totals.get(n, empty)[:classes] / (totals.get(n, empty)[classes:] + s.l2 + _HESSIAN_FLOOR) for n in tree.leaves()}
        change = tree.finished(values)
    return joined(found), np.array(losses), np.array(leaves)


def boost_stumps(s: Stumps, counts: np.ndarray, layout: Bins) -> Booster:
    """Adaptive boosting for many classes: every stump votes for a class on each side, and missed rows gain weight."""
    classes = len(counts)
    change, found = Trees.leaf(np.zeros(classes)), []
    for _ in range(s.rounds):
        sums = yield Ask([0], Growing(), change, votes=True)
        weight = sums.get(0, np.zeros((classes, len(layout.owner))))
        left, total = layout.up_to(weight), weight[:, layout.owner == 0].sum(axis=1, keepdims=True)
        right = total - left
        sizes = [np.maximum(x.sum(axis=0), 1e-300) for x in (left, right)]
        purity = (left**2).sum(axis=0) / sizes[0] + (right**2).sum(axis=0) / sizes[1]
        at = int(np.where(np.minimum(*sizes) > 1e-300, purity, -1).argmax())
        sides = [int(x[:, at].argmax()) for x in (left, right)]
        error = 1 - (left[sides[0], at] + right[sides[1], at]) / max(total.sum(), 1e-300)
        if error >= 1 - 1 / max(classes, 2) and found:
            break
        vote = s.rate * (math.log((1 - error) / max(error, 1e-12)) + math.log(max(classes - 1, 1))) if error > 1e-12 else 1.0
        f, stump = int(layout.owner[at]), Growing()
        nodes = stump.split(0, f, int(at - layout.first[f]), float(purity[at] - (total**2).sum() / max(total.sum(), 1e-300)))
        change = stump.finished({n: np.eye(classes)[side] * vote for n, side in zip(nodes, sides)})
        found.append(change)
        if error <= 1e-12:
            break
    return joined(found), np.zeros(0), np.zeros(0)


def _coarse(edges: np.ndarray, most: int) -> np.ndarray:
    """The last fine bin of each coarse one, the missing values' own bin included."""
    inner = len(edges) + 1
    return np.append(np.unique((np.arange(1, min(most - 1, inner) + 1) * inner) // min(most - 1, inner)) - 1, inner)


def train(matrix: Matrix, fits: list[tuple[Boosting | Stumps, LeftOut]]) -> list[tuple[Trees, np.ndarray, np.ndarray]]:
    """Train boosters (settings, fold left out) side by side: each one's trees, and the loss and leaves of each round."""
    work_dir(matrix.spark)
    features, k = len(matrix.features), matrix.classes
    last = [_coarse(e, max(s.bins for s, _ in fits)) for e in matrix.edges]
    layout = Bins.of([len(x) for x in last])
    boosters = [(boost if isinstance(s, Boosting) else boost_stumps)(s, matrix.rows(out), layout) for s, out in fits]
    rows, left_out = int(matrix.counts.sum()), [out for _, out in fits]

    parts = max(1, rows // ROWS_A_PARTITION)
    groups = min(len(fits), max(1, matrix.spark.sparkContext.defaultParallelism // parts))  # small tables are spread by boosters, not rows

    def coarse(part: int, own: Iterator[Block]) -> Iterator[tuple[int, Block]]:
        for block in own:
            bins = np.stack([np.searchsorted(last[f], block.bins[:, f]) for f in range(features)], axis=1).astype(np.uint8)
            for group in range(groups):
                yield group * parts + part % parts, replace(block, x=None, bins=bins)

    def merged(part: int, own: Iterator[Block]) -> Iterator[Block]:
        held: list[Block] = []
        for block in chain(own, [None]):
            if held and (block is None or sum(map(len, held)) + len(block) > BLOCK_ROWS):
                arrays = [np.concatenate([getattr(b, n) for b in held]) for n in ("bins", "label", "fold", "id")]
                yield Block(None, *arrays, {i: np.zeros((len(arrays[1]), k)) for i in range(part // parts, len(fits), groups)})
                held = []
            held.append(block)

    dealt = matrix.blocks.mapPartitionsWithIndex(coarse).partitionBy(parts * groups, lambda key: key).values()
    now = dealt.mapPartitionsWithIndex(merged).persist(StorageLevel.MEMORY_AND_DISK)
    asks, done = {i: next(b) for i, b in enumerate(boosters)}, {}
    changes = 0
    while asks:
        new = {i: a.change for i, a in asks.items() if a.change is not None}
        if new:
            def change(block: Block, new: dict[int, Trees] = new) -> Block:
                return replace(block, state={i: scores + new[i].total(block.bins) if i in new else scores for i, scores in block.state.items()})

            before, now, changes = now, now.map(change).persist(StorageLevel.MEMORY_AND_DISK), changes + 1
            if changes % _STORED_EVERY == 0:
                now.checkpoint()

        def work(block: Block, asks: dict[int, Ask] = asks) -> Iterator[tuple[int, np.ndarray]]:
            for i in block.state.keys() & asks.keys():
                for key, vector in _answer(asks[i], block, block.state[i], left_out[i], layout, rows):
                    yield (i << 21) + key, vector

        sums = sum_blocks(now, work, sum(len(a.nodes) * (2 * k if a.totals else (2 + _PROJECTIONS) * len(layout.owner)) for a in asks.values()) // groups)
        if new:
            before.unpersist()
        answers: dict[int, Sums] = {i: {} for i in asks}
        for key, vector in sums.items():
            answers[key >> 21][key & (1 << 21) - 1] = vector
        waiting = {}
        for i, answer in answers.items():
            try:
                waiting[i] = boosters[i].send(answer)
            except StopIteration as end:
                done[i] = end.value
        asks = waiting
    now.unpersist()
    found = []
    for i in range(len(fits)):
        trees, losses, leaves = done[i]
        trees.cut = np.array([last[f][c] for f, c in zip(trees.feature, trees.cut)], np.int32)  # back to fine bins
        found.append((trees, losses, leaves))
    return found
