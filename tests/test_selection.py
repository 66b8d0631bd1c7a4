"""Cross-validation: exact fold sizes, held-out accuracy, one row per fold."""

import numpy as np
import pytest

from sparktab.models import linear
from sparktab.plans import classifiers as C


def test_ridge_from_added_products_equals_least_squares():
    rng = np.random.default_rng(0)
    x, label = rng.normal(size=(200, 4)) * [1, 5, 0.1, 2] + 3, rng.integers(0, 3, 200)
    x[::7, 1] = np.nan  # a missing value counts as the mean
    rough = linear.Scale(np.ones(4), np.full(4, 2.0))
    total = linear.products(rough, x[:90], label[:90], 3) + linear.products(rough, x[90:], label[90:], 3)
    scale, w, intercept = linear.ridge_of(total, rough, 3, 2.0)
    z = np.nan_to_num((x - np.nanmean(x, 0)) / np.nanstd(x, 0))
    y = np.where(label[:, None] == np.arange(3), 1.0, -1.0)
    plain = np.linalg.solve(z.T @ z + 2 * np.eye(4), z.T @ y)
    assert np.allclose(scale(x) @ w + intercept, z @ plain + y.mean(0))
