"""Encoders fitted on training rows and applied to any rows.

Fitted state is small (a sorted category list, class names, one mean and
one deviation per column) and lives on the driver; the transforms are plain
column expressions, so scoring stays inside code generation.  An unseen
category or class at transform time fails the job through ``raise_error``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _sorted_distinct(df: DataFrame, col: str) -> list:
    """Sorted distinct non-null values (one small aggregate)."""
    vals = [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().collect()]
    return sorted(vals, key=lambda v: v.encode("utf-8") if isinstance(v, str) else v)


def _unseen_guard(col: Column, known: Sequence, what: str) -> Column:
    """NULL when the value is known (or NULL); otherwise fails the job."""
    return F.when(col.isNotNull() & ~col.isin(*known),
                  F.raise_error(F.concat(F.lit(f"unseen {what}: "), col.cast("string"))))


class OneHotEncoder:
    """0/1 columns ``<prefix>_<value>`` for sorted categories, the first dropped."""

    def __init__(self, col: str, prefix: str | None = None, drop_first: bool = True):
        self.col = col
        self.prefix = prefix or col
        self.drop_first = drop_first
        self.categories: list = []

    def fit(self, train: DataFrame) -> "OneHotEncoder":
        self.categories = _sorted_distinct(train, self.col)
        return self

    @property
    def output_columns(self) -> list[str]:
        kept = self.categories[1:] if self.drop_first else self.categories
        return [f"{self.prefix}_{v}" for v in kept]

    def columns(self, source: Column | None = None) -> dict[str, Column]:
        c = F.col(self.col) if source is None else source
        guard = _unseen_guard(c, self.categories, f"category of {self.col}")
        kept = self.categories[1:] if self.drop_first else self.categories
        out = {}
        for v in kept:  # the guard is NULL for known values; every column has it, as any may be read alone
            out[f"{self.prefix}_{v}"] = F.coalesce(guard.cast("int"), (c == F.lit(v)).cast("int"))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(self.columns())


class LabelCodec:
    """Sorted class names to integers 0..K-1 and back."""

    def __init__(self, col: str):
        self.col = col
        self.classes: list[str] = []

    def fit(self, train: DataFrame) -> "LabelCodec":
        self.classes = _sorted_distinct(train, self.col)
        return self

    def encode(self, source: Column | None = None) -> Column:
        c = F.col(self.col) if source is None else source
        mapping = F.create_map(*[x for i, v in enumerate(self.classes) for x in (F.lit(v), F.lit(i))])
        guard = _unseen_guard(c, self.classes, f"class of {self.col}")
        return F.coalesce(guard.cast("int"), F.try_element_at(mapping, c))

    def decode(self, index: Column) -> Column:
        arr = F.array(*[F.lit(v) for v in self.classes])
        return F.element_at(arr, index + 1)


class OneVsRest:
    """One (row, class) indicator per training class, only when there are more than two."""

    def __init__(self, col: str):
        self.col = col
        self.classes: list[str] = []

    def fit(self, train: DataFrame) -> "OneVsRest":
        self.classes = _sorted_distinct(train, self.col)
        return self

    def transform(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        if len(self.classes) <= 2:
            return df.select(*keep, F.lit(None).cast("string").alias("class_name"),
                             F.lit(None).cast("int").alias("class_index"),
                             F.lit(None).cast("int").alias("indicator")).limit(0)
        arr = F.array(*[F.lit(v) for v in self.classes])
        pairs = df.select(*keep, F.col(self.col).alias("_y"), F.posexplode(arr).alias("class_index", "class_name"))
        return pairs.select(*keep, "class_name", F.col("class_index").cast("int"),
                            F.col("_y").eqNullSafe(F.col("class_name")).cast("int").alias("indicator"))


class Standardizer:
    """``(x - mean) / std`` with the population deviation; zero deviation becomes 1."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.means: dict[str, float] = {}
        self.stds: dict[str, float] = {}

    def fit(self, train: DataFrame) -> "Standardizer":
        aggs = []
        for c in self.cols:
            aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
        row = train.agg(*aggs).first()
        for c in self.cols:
            self.means[c] = row[f"m_{c}"]
            s = row[f"s_{c}"]
            self.stds[c] = 1.0 if s is None or s == 0 else s
        return self

    def column(self, c: str, source: Column | None = None) -> Column:
        x = F.col(c) if source is None else source
        mean = self.means[c] if self.means[c] is not None else 0.0
        return (x.cast("double") - F.lit(mean)) / F.lit(self.stds[c])

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        return df.withColumns({f"{prefix}{c}": self.column(c) for c in self.cols})
