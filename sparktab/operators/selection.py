"""One-way analysis of variance per feature against a label, and top-k selection.

One grouped aggregate gives count, mean and population variance per class
and feature (K rows, merged partially on the executors); the between- and
within-class sums of squares and the F statistic follow from those K rows.
The upper tail of the F distribution is the regularised incomplete beta
function, evaluated here by its continued fraction in log space so that
p-values far below 1e-300 still come out as numbers rather than zero.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _betacf(a: float, b: float, x: float, max_iter: int = 10000, eps: float = 1e-15) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = tiny if abs(d) < tiny else d
    d = 1.0 / d
    h = d
    for m in range(1, max_iter + 1):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = tiny if abs(d) < tiny else d
        c = 1.0 + aa / c
        c = tiny if abs(c) < tiny else c
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < eps:
            break
    return h


def log_beta_inc(a: float, b: float, x: float) -> float:
    """log of the regularised incomplete beta I_x(a, b) for x in (0, 1)."""
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = lbeta + a * math.log(x) + b * math.log1p(-x)
    if x < (a + 1.0) / (a + b + 2.0):
        return front + math.log(_betacf(a, b, x)) - math.log(a)
    other = math.exp(front + math.log(_betacf(b, a, 1.0 - x)) - math.log(b))
    return math.log1p(-other) if other < 1.0 else float("-inf")


def f_upper_tail(f: float, dfn: float, dfd: float) -> float:
    """P(F > f) for the F distribution with (dfn, dfd) degrees of freedom."""
    if f is None or math.isnan(f):
        return float("nan")
    if f <= 0:
        return 1.0
    x = dfd / (dfd + dfn * f)
    if x <= 0.0:
        return 0.0
    return math.exp(log_beta_inc(dfd / 2.0, dfn / 2.0, x))


def anova_table(df: DataFrame, features: Sequence[str], label: str) -> list[dict]:
    """F statistic and p-value per feature over rows with a non-null label.

    Returns one dict per feature with ``feature``, ``f_score`` and ``p_value``;
    both are None when the within-class sum of squares is zero.
    """
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(features):
        aggs += [F.avg(f).alias(f"m{i}"), F.var_pop(f).alias(f"v{i}")]
    rows = df.where(F.col(label).isNotNull()).groupBy(label).agg(*aggs).collect()
    k = len(rows)
    n = sum(r["_n"] for r in rows)
    out = []
    for i, f in enumerate(features):
        grand = sum(r["_n"] * r[f"m{i}"] for r in rows) / n if n else float("nan")
        ssb = sum(r["_n"] * (r[f"m{i}"] - grand) ** 2 for r in rows)
        ssw = sum(r["_n"] * r[f"v{i}"] for r in rows)
        if k < 2 or n <= k or ssw <= 0:
            out.append({"feature": f, "f_score": None, "p_value": None})
            continue
        fs = (ssb / (k - 1)) / (ssw / (n - k))
        out.append({"feature": f, "f_score": fs, "p_value": f_upper_tail(fs, k - 1, n - k)})
    return out


def anova_scores(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """The ANOVA table as a DataFrame with a rank (1 = highest F, NULLs last, ties by name)."""
    table = anova_table(df, features, label)
    ordered = sorted(table, key=lambda r: (r["f_score"] is None, -(r["f_score"] or 0.0), r["feature"]))
    rank = {r["feature"]: i + 1 for i, r in enumerate(ordered)}
    schema = T.StructType([T.StructField("feature", T.StringType()),
                           T.StructField("f_score", T.DoubleType()),
                           T.StructField("p_value", T.DoubleType()),
                           T.StructField("rank", T.IntegerType())])
    data = [(r["feature"], r["f_score"], r["p_value"], rank[r["feature"]]) for r in table]
    return df.sparkSession.createDataFrame(data, schema)


def top_k_features(table: list[dict], features: Sequence[str], k: int) -> list[tuple[str, int, float]]:
    """The ``min(k, d)`` highest-F features in their original order (ties: earlier first)."""
    pos = {f: i for i, f in enumerate(features)}
    ordered = sorted(table, key=lambda r: (r["f_score"] is None, -(r["f_score"] or 0.0), pos[r["feature"]]))
    kept = sorted(ordered[: min(k, len(features))], key=lambda r: pos[r["feature"]])
    return [(r["feature"], pos[r["feature"]], r["f_score"]) for r in kept]
