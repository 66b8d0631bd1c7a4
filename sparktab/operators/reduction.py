"""Principal components and linear discriminants from distributed moments.

The data never leaves the executors: one aggregate gives means and
population deviations, a second gives the sums of products of the
standardized, centred values, summed by NumPy in each task, and the
discriminant scatter uses per-class sums the same way.  Only d x d
matrices reach the driver, where NumPy takes their eigen-decomposition.
Projections are column expressions (a weighted sum per component).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.operators.encoding import Standardizer


def _moments(df: DataFrame, cols: Sequence[str], by: str | None = None) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Rows, sums and cross products of the columns, for each value of ``by``.

    Tasks sum their rows with NumPy, so a step's cost and the driver's share
    depend on classes and columns alone; a null counts as zero.
    """
    d = len(cols)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, own in batch.groupby("_by"):
                x = np.nan_to_num(own[list(cols)].to_numpy(dtype=float))
                sums[name] = sums.get(name, 0) + np.concatenate(([len(x)], x.sum(axis=0), (x.T @ x).ravel()))
        for name, values in sums.items():
            yield pd.DataFrame({"_by": name, "slot": np.arange(len(values)), "value": values})

    keyed = df.select((F.col(by).cast("string") if by else F.lit("")).alias("_by"), *cols)
    found: dict[str, np.ndarray] = {}
    for name, slot, value in keyed.mapInPandas(partial, "_by string, slot int, value double").groupBy("_by", "slot").sum("value").collect():
        found.setdefault(name, np.zeros(1 + d + d * d))[slot] = value
    return [(int(v[0]), v[1:d + 1], v[d + 1:].reshape(d, d)) for _, v in sorted(found.items())]


class PCAFit:
    """Standardize, then eigen-decompose the covariance (divisor n - 1)."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.scaler = Standardizer(cols)
        self.eigenvalues: np.ndarray | None = None
        self.components: np.ndarray | None = None

    def fit(self, train: DataFrame) -> "PCAFit":
        self.scaler.fit(train)
        z = train.select(*[self.scaler.column(c).alias(f"z{i}") for i, c in enumerate(self.cols)])
        zc = [f"z{i}" for i in range(len(self.cols))]
        d = len(self.cols)
        n, s, products = next(iter(_moments(z, zc)), (0, np.zeros(d), np.zeros((d, d))))
        cov = (products - np.outer(s, s) / max(n, 1)) / max(n - 1, 1)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        vals, vecs = np.clip(vals[order], 0.0, None), vecs[:, order]
        # Sign convention: the largest loading of each component is positive.
        for k in range(d):
            if vecs[np.argmax(np.abs(vecs[:, k])), k] < 0:
                vecs[:, k] = -vecs[:, k]
        self.eigenvalues, self.components = vals, vecs
        return self

    def ratios(self) -> np.ndarray:
        total = self.eigenvalues.sum()
        return self.eigenvalues / total if total > 0 else np.zeros_like(self.eigenvalues)

    def components_for(self, share: float) -> int:
        """Fewest leading components whose cumulative ratio reaches ``share``."""
        cum = np.cumsum(self.ratios())
        hits = np.nonzero(cum >= share - 1e-12)[0]
        return int(hits[0]) + 1 if len(hits) else len(cum)

    def projection(self, m: int) -> dict[str, Column]:
        """``PC1..PCm`` as column expressions over the raw feature columns."""
        z = [self.scaler.column(c) for c in self.cols]
        out = {}
        for k in range(m):
            expr = None
            for i, zi in enumerate(z):
                term = zi * F.lit(float(self.components[i, k]))
                expr = term if expr is None else expr + term
            out[f"PC{k + 1}"] = expr
        return out


def project(df: DataFrame, keep: Sequence[str], scaler: Standardizer, axes: np.ndarray, prefix: str) -> DataFrame:
    """``keep`` and each row's place along every axis over the scaler's columns; null where one of these is.

    Tasks multiply whole batches of rows: with many columns, the same sums as
    column expressions are too long to be compiled.
    """
    cols, first = scaler.cols, len(keep)
    means, stds = np.array([scaler.means[c] or 0.0 for c in cols]), np.array([scaler.stds[c] for c in cols])
    names = [*keep, *[f"{prefix}{i + 1}" for i in range(axes.shape[1])]]

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.columns[first:]
            missing = np.any([c.is_null().to_numpy(zero_copy_only=False) for c in own], axis=0)
            found = (np.stack([c.to_numpy(zero_copy_only=False) for c in own], axis=1) - means) / stds @ axes
            yield pa.RecordBatch.from_arrays([*batch.columns[:first], *[pa.array(x, mask=missing) for x in found.T]], names=names)

    schema = T.StructType([*[df.schema[c] for c in keep], *[T.StructField(n, T.DoubleType()) for n in names[first:]]])
    return df.select(*keep, *[F.col(c).cast("double").alias(c) for c in cols]).mapInArrow(places, schema)


def discriminant_values(df: DataFrame, cols: Sequence[str], label: str,
                        scaler: Standardizer | None = None, tol: float = 1e-10) -> np.ndarray:
    """Eigenvalues of Sw^-1 Sb (descending), the discriminant strengths."""
    return discriminant_axes(df, cols, label, scaler, tol)[0]


def discriminant_axes(df: DataFrame, cols: Sequence[str], label: str,
                      scaler: Standardizer | None = None,
                      tol: float = 1e-10) -> tuple[np.ndarray, np.ndarray, Standardizer]:
    """Discriminant strengths (descending), their directions over the standardized features, and the scaler.

    Sw is the within-class scatter and Sb the between-class scatter of the
    standardized features.  A singular Sw is handled by dropping its null
    directions before whitening.
    """
    scaler = scaler or Standardizer(cols).fit(df)
    d = len(cols)
    z = df.where(F.col(label).isNotNull()).select(
        label, *[scaler.column(c).alias(f"z{i}") for i, c in enumerate(cols)])
    zc = [f"z{i}" for i in range(d)]
    classes = _moments(z, zc, by=label)
    n = sum(count for count, _, _ in classes)
    total = np.zeros(d)
    sw = np.zeros((d, d))
    means = []
    for count, s, products in classes:
        sw += products - np.outer(s, s) / count
        means.append((count, s / count))
        total += s
    grand = total / n
    sb = np.zeros((d, d))
    for n_c, m_c in means:
        diff = m_c - grand
        sb += n_c * np.outer(diff, diff)
    w_vals, w_vecs = np.linalg.eigh(sw)
    keep = w_vals > tol * max(w_vals.max(), 1.0)
    whiten = w_vecs[:, keep] / np.sqrt(w_vals[keep])
    vals, vecs = np.linalg.eigh(whiten.T @ sb @ whiten)
    order = np.argsort(vals)[::-1]
    return np.clip(vals[order], 0.0, None), whiten @ vecs[:, order], scaler


def spectrum_rows(values: np.ndarray, count: int) -> list[tuple[int, float, float]]:
    """(component, ratio, cumulative) for the first ``count`` values."""
    v = values[:count]
    total = v.sum()
    ratios = v / total if total > 0 else np.zeros_like(v)
    cum = np.cumsum(ratios)
    return [(i + 1, float(ratios[i]), float(cum[i])) for i in range(len(v))]
