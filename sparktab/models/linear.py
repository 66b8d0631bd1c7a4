"""Linear classifiers from sums over blocks of rows: ridge, multinomial logistic and margin models.

Features are standardised by the rows that a fit sees, and a missing value counts
as their mean.  Ridge models of any fold and penalty follow from one pass over
the rows.  Logistic models take quasi-Newton steps.  Margin models are trained by
stochastic gradient descent within each block, and averaged after every pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np

from sparktab.models.matrix import Block, LeftOut, Matrix, Sums, outside, snapped


_REMEMBERED = 30  # steps from which a logistic model learns the curvature
_TOGETHER = 48  # single-row steps of a margin model that are worked out together


@dataclass(frozen=True)
class Ridge:
    """Least squares on plus and minus one for each class, with penalty ``alpha``."""

    alpha: float = 1.0


@dataclass(frozen=True)
class Logistic:
    """Multinomial logistic regression; ``C`` is the inverse of the penalty."""

    C: float = 1.0
    max_iter: int = 1000
    tol: float = 1e-3  # of the largest change of a weight


@dataclass(frozen=True)
class Margin:
    """One-against-rest hinge loss by stochastic gradient descent, up to ``passes`` over the rows.

    Training stops when ``patience`` passes in a row lowered the mean loss by less than ``tol``.
    """

    alpha: float = 1e-4
    passes: int = 1000
    tol: float = 1e-3
    patience: int = 5
    seed: int = 42


@dataclass(frozen=True)
class Scale:
    """Standardises features: ``(x - mean) / deviation``, 0 where missing."""

    mean: np.ndarray
    deviation: np.ndarray

    def __call__(self, x: np.ndarray) -> np.ndarray:
        found = (x - self.mean) / self.deviation
        found[np.isnan(found)] = 0
        return found


Weights = tuple[Scale, np.ndarray, np.ndarray]  # scores are scale(x) @ weights + intercepts


def summed(matrix: Matrix, work: Callable[[Block], Iterator[tuple[int, np.ndarray]]], size: int) -> Sums:
    """Sums of vectors per block that don't depend on the order in which blocks arrive."""
    rows = 1024 * int(matrix.counts.sum())
    return matrix.sums(lambda block: ((key, snapped(vector, rows)) for key, vector in work(block)), size)


def roughly(matrix: Matrix) -> Scale:
    """A first scale from the features' ranges, which keeps sums small."""
    low, high = (np.array([e[at] if len(e) else 0.0 for e in matrix.edges]) for at in (0, -1))
    return Scale((low + high) / 2, np.maximum(high - low, 1.0))


def _folds(block: Block) -> Iterator[tuple[int, np.ndarray]]:
    """A key for each fold in the block (0: rows in none), and its rows."""
    for fold in np.unique(block.fold).tolist():
        yield fold + 1, block.fold == fold


def _kept(sums: Sums, left_out: LeftOut, size: int) -> np.ndarray:
    """Sums over the folds that are not left out."""
    keys = np.array(list(sums), int)
    return np.sum([np.zeros(size), *(sums[key] for key in keys[outside(keys - 1, left_out)].tolist())], axis=0)


def scales(matrix: Matrix) -> Callable[[LeftOut], Scale]:
    """The scale of the rows outside any folds, from one pass over all rows."""
    rough, d = roughly(matrix), len(matrix.features)

    def moments(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        u, held = rough(block.x), ~np.isnan(block.x)
        for key, mine in _folds(block):
            yield key, np.concatenate((held[mine].sum(axis=0), u[mine].sum(axis=0), (u[mine] ** 2).sum(axis=0)))

    sums = summed(matrix, moments, 3 * d * len(matrix.counts))

    def scale(left_out: LeftOut) -> Scale:
        n, first, second = _kept(sums, left_out, 3 * d).reshape(3, d)
        mean = first / np.maximum(n, 1)
        deviation = np.sqrt(np.maximum(second / np.maximum(n, 1) - mean**2, 0))
        return Scale(rough.mean + mean * rough.deviation, np.where(deviation > 1e-9, deviation, 1) * rough.deviation)

    return scale


def products(scale: Scale, x: np.ndarray, label: np.ndarray, classes: int) -> np.ndarray:
    """All that a ridge model needs to know of some rows; adding these up gives that of all their rows."""
    wide = np.concatenate((scale(x), ~np.isnan(x)), axis=1)  # values, and which are known
    target = np.where(label[:, None] == np.arange(classes), 1.0, -1.0)
    return np.concatenate((wide.T @ np.concatenate((wide, target), axis=1), [np.append(np.full(wide.shape[1], len(x)), target.sum(axis=0))])).ravel()


def products_size(features: int, classes: int) -> int:
    return (2 * features + 1) * (2 * features + classes)


def ridge_of(total: np.ndarray, rough: Scale, classes: int, alpha: float) -> Weights:
    """The ridge model of the rows whose summed products these are, standardised by the same rows."""
    d = len(rough.mean)
    table = total.reshape(2 * d + 1, 2 * d + classes)
    n = np.maximum(np.diag(table[d:, d:2 * d]), 1)
    mean = np.diag(table[:d, d:2 * d]) / n
    deviation = np.sqrt(np.maximum(np.diag(table[:d, :d]) / n - mean**2, 0))
    deviation = np.where(deviation > 1e-6, deviation, 1)
    turn = np.concatenate((np.diag(1 / deviation), np.diag(-mean / deviation)))  # a missing value becomes 0, the mean
    inner = turn.T @ table[:2 * d, :2 * d] @ turn + alpha * np.eye(d)
    weights = np.linalg.solve(inner, turn.T @ table[:2 * d, 2 * d:])
    return Scale(rough.mean + mean * rough.deviation, deviation * rough.deviation), weights, table[-1, 2 * d:] / max(table[-1, 0], 1)


def fit_ridge(matrix: Matrix, fits: list[tuple[Ridge, LeftOut]]) -> list[Weights]:
    """Ridge models of any fold and penalty from one pass over the rows."""
    k, rough = matrix.classes, roughly(matrix)
    size = products_size(len(matrix.features), k)
    found = summed(matrix, lambda block: ((key, products(rough, block.x[mine], block.label[mine], k)) for key, mine in _folds(block)), size * len(matrix.counts))
    return [ridge_of(_kept(found, out, size), rough, k, s.alpha) for s, out in fits]


@dataclass
class Descent:
    """One logistic model on its way to the least loss, by quasi-Newton steps.

    The curvature is that of zero weights, where it is the same for all classes,
    corrected by how the gradient changed along the latest steps.
    """

    settings: Logistic
    weights: np.ndarray
    step: np.ndarray
    loss: float = np.inf
    gradient: np.ndarray | None = None
    metric: np.ndarray | None = None  # the inverse of the first curvature
    steps: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    passes: int = 0

    def downhill(self) -> np.ndarray:
        """The next step from here."""
        rest, shares = self.gradient, []
        for step, change in reversed(self.steps):
            shares.append((rest * step).sum() / (step * change).sum())
            rest = rest - shares[-1] * change
        found = self.metric @ rest
        for (step, change), share in zip(self.steps, reversed(shares)):
            found = found + step * (share - (change * found).sum() / (step * change).sum())
        return -found

    def goes_on(self, loss: float, gradient: np.ndarray) -> bool:
        """Take in the loss and gradient after the step, and choose the next one; False at the end."""
        self.passes += 1
        if loss > self.loss + 1e-6 + 1e-10 * abs(self.loss):  # too long a step
            self.step = self.step / 2
            return self.passes < self.settings.max_iter and np.abs(self.step).max() > self.settings.tol / 100
        if self.gradient is not None and (self.step * (gradient - self.gradient)).sum() > 0:
            self.steps = [*self.steps, (self.step, gradient - self.gradient)][-_REMEMBERED:]
        self.weights, self.loss, self.gradient = self.weights + self.step, loss, gradient
        self.step = self.downhill()
        return self.passes < self.settings.max_iter and np.abs(self.step).max() >= self.settings.tol


def fit_logistic(matrix: Matrix, fits: list[tuple[Logistic, LeftOut]]) -> list[Weights]:
    """Quasi-Newton steps for all models together: each takes one pass that sums losses and gradients of all rows.

    Rows are standardised once a pass.  Models that leave out different folds
    have scales of their own, which are linear in the first one's values and in
    which values are known, so they are applied to the weights instead.
    """
    d, k, scale_of = len(matrix.features) + 1, matrix.classes, scales(matrix)
    scale = {out: scale_of(out) for _, out in fits}
    first, several = next(iter(scale.values())), len(scale) > 1
    penalty = np.append(np.ones(d - 1), 1e-6)[:, None]  # the intercept is free
    models = [Descent(s, np.zeros((d, k)), np.zeros((d, k))) for s, _ in fits]

    def turned(own: Scale) -> np.ndarray:
        """What turns common rows into those of a model's own scale."""
        found = np.diag(np.append(first.deviation / own.deviation, 1))
        return np.concatenate((found, np.eye(d - 1, d) * np.append((first.mean - own.mean) / own.deviation, 0))) if several else found

    turns = {out: turned(own) for out, own in scale.items()}

    def common(block: Block) -> np.ndarray:
        parts = first(block.x), np.ones((len(block), 1)), ~np.isnan(block.x)
        return np.concatenate(parts if several else parts[:2], axis=1)

    wide = len(turns[fits[0][1]])

    def squares(block: Block) -> Iterator[tuple[int, np.ndarray]]:
        z = common(block)
        for key, mine in _folds(block):
            yield key, (z[mine].T @ z[mine]).ravel()

    found = summed(matrix, squares, len(matrix.counts) * wide**2)
    metric = {out: turn.T @ _kept(found, out, wide**2).reshape(wide, wide) @ turn for out, turn in turns.items()}
    for model, (s, out) in zip(models, fits):
        model.metric = np.linalg.inv(metric[out] / k + np.diag(penalty[:, 0] / s.C + 1e-9))

    going = list(range(len(fits)))
    while going:
        asked = {i: models[i].weights + models[i].step for i in going}

        def derivatives(block: Block, asked: dict[int, np.ndarray] = asked) -> Iterator[tuple[int, np.ndarray]]:
            z, at = common(block), np.arange(len(block))
            for i, w in asked.items():
                turn, seen = turns[fits[i][1]], outside(block.fold, fits[i][1])
                scores = (turn @ w).T @ z.T  # a row per class
                scores -= scores.max(axis=0)
                mine = scores[block.label, at]
                p = np.exp(scores, out=scores)
                total = p.sum(axis=0)
                p *= seen / total
                p[block.label, at] -= seen
                yield i, np.append((turn.T @ (p @ z).T).ravel(), ((np.log(total) - mine) * seen).sum())

        sums = summed(matrix, derivatives, len(going) * d * k)
        still = []
        for i in going:
            total, C = sums.get(i, np.zeros(d * k + 1)), fits[i][0].C
            w = asked[i]
            if models[i].goes_on(total[-1] + (penalty * w**2).sum() / (2 * C), total[:-1].reshape(d, k) + penalty * w / C):
                still.append(i)
        going = still
    return [(scale[out], m.weights[:-1], m.weights[-1]) for m, (_, out) in zip(models, fits)]


def _descend(z: np.ndarray, label: np.ndarray, w: np.ndarray, settings: Margin, order: np.ndarray, before: int) -> tuple[np.ndarray, float]:
    """One pass of single-row steps from the weights ``w``; also gives the hinge loss met on the way.

    Steps are worked out many at a time.  Which classes a row is short of depends
    on the steps of the rows before it, so a first guess is corrected until it
    agrees with them: what comes out is what single steps would give.
    """
    w, loss = w.copy(), 0.0
    z, target = z[order], np.where(label[order, None] == np.arange(w.shape[1]), 1.0, -1.0)
    rate = 1 / (settings.alpha * (1 / (settings.alpha * 0.01) + before + np.arange(len(z))))
    scale = np.cumprod(np.append(1, 1 - rate * settings.alpha))[:, None]  # the weights before each step are ``scale * w``
    pull = target * rate[:, None] / scale[1:]
    for first in range(0, len(z), _TOGETHER):
        own = slice(first, first + _TOGETHER)
        x, y, step = z[own], target[own] * scale[:-1][own], pull[own]
        start, earlier = 1 - y * (x @ w), np.tril(x @ x.T, -1)
        missed = start > 0
        while True:
            taken = step * missed
            short = start - y * (earlier @ taken)
            found = short > 0
            if (found == missed).all():
                break
            missed = found
        loss += short[missed].sum()
        w += x.T @ taken
    return w * scale[-1], loss


def fit_margin(matrix: Matrix, fits: list[tuple[Margin, LeftOut]]) -> list[Weights]:
    """Passes of gradient descent for all models together, until none gets better."""
    d, k, scale_of = len(matrix.features) + 1, matrix.classes, scales(matrix)
    scale, weights = [scale_of(out) for _, out in fits], [np.zeros((d, k)) for _ in fits]
    best, idle, going, turn = [np.inf] * len(fits), [0] * len(fits), list(range(len(fits))), 0
    while going:
        asked = {i: weights[i] for i in going}

        def steps(block: Block, asked: dict[int, np.ndarray] = asked, turn: int = turn) -> Iterator[tuple[int, np.ndarray]]:
            for i, w in asked.items():
                settings, out = fits[i]
                seen = outside(block.fold, out)
                n = int(seen.sum())
                if n:
                    z = np.append(scale[i](block.x[seen]), np.ones((n, 1)), axis=1)
                    order = np.random.default_rng([settings.seed, turn, int(block.id[0]) & 2**63 - 1]).permutation(n)
                    own, loss = _descend(z, block.label[seen], w, settings, order, turn * n)
                    yield i, np.concatenate(([n, loss], (own * n).ravel()))

        sums = summed(matrix, steps, len(going) * d * k)
        turn += 1
        for i in list(going):
            total = sums.get(i, np.ones(2 + d * k))
            weights[i], loss = (total[2:] / total[0]).reshape(d, k), total[1] / total[0]
            idle[i] = 0 if loss < best[i] - fits[i][0].tol else idle[i] + 1
            best[i] = min(best[i], loss)
            if idle[i] >= fits[i][0].patience or turn >= fits[i][0].passes:
                going.remove(i)
    return [(s, w[:-1], w[-1]) for s, w in zip(scale, weights)]
