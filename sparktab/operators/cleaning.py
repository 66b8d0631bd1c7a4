"""Cleaning operators: renames, fills, median imputation, missing-cell profiles.

Imputation comes in two forms.  ``impute_group_median`` is a pure
transform (one aggregate, joined back).  ``MedianImputer`` is fitted on
training rows and holds only one number per column, so the same state
applies to training and test rows without looking at the label.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.operators.joins import lookup_side

# Short feed column names and their descriptive replacements.
FEED_RENAMES: dict[str, str] = {
    "Season": "League_Season",
    "Div": "League_Division",
    "Date": "Match_Date",
    "Time": "Match_Time",
    "HomeTeam": "Home_Team",
    "AwayTeam": "Away_Team",
    "FTHG": "FullTime_Home_Goals",
    "FTAG": "FullTime_Away_Goals",
    "FTR": "FullTime_Result",
    "HTHG": "HalfTime_Home_Goals",
    "HTAG": "HalfTime_Away_Goals",
    "HTR": "HalfTime_Result",
    "Referee": "Match_Referee",
    "HS": "Home_Shots",
    "AS": "Away_Shots",
    "HST": "Home_Shots_On_Target",
    "AST": "Away_Shots_On_Target",
    "HC": "Home_Corners",
    "AC": "Away_Corners",
    "HF": "Home_Fouls",
    "AF": "Away_Fouls",
    "HY": "Home_Yellow_Cards",
    "AY": "Away_Yellow_Cards",
    "HR": "Home_Red_Cards",
    "AR": "Away_Red_Cards",
}

# The twelve per-side match statistics that may be missing.
MATCH_STATS = ["HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR"]


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = FEED_RENAMES) -> DataFrame:
    """Rename columns; names absent from ``df`` are skipped."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present)


def require_columns(df: DataFrame, cols: Sequence[str]) -> None:
    """Raise ``ValueError`` naming every column of ``cols`` missing from ``df``."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop columns after checking that they exist."""
    require_columns(df, cols)
    return df.drop(*cols)


def fill_all(df: DataFrame, number=0, text: str = "0") -> DataFrame:
    """Fill every NULL: numeric columns with ``number``, text columns with ``text``."""
    return df.fillna(number).fillna(text)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Fill NULLs column by column from a dictionary."""
    return df.fillna(dict(defaults))


def impute_group_median(df: DataFrame, cols: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Replace NULLs by the exact median of the column within the ``by`` group.

    The medians come from one aggregate over all groups (exact ``median``,
    averaging the two middle values for an even count) joined back on the
    group key; the medians table has one row per group and is broadcast if
    that is small, so a hot group is not shuffled.  A group with no
    value keeps NULL, and rows with a NULL group key keep their NULLs.  An
    empty ``by`` uses the global median.  Output columns become doubles.
    """
    meds = [F.median(c).alias(f"_med_{c}") for c in cols]
    if not by:
        row = df.agg(*meds).first()
        values = {c: row[f"_med_{c}"] for c in cols}
        return apply_fills(df, values)
    table = df.groupBy(*[F.col(k).alias(f"_g_{k}") for k in by]).agg(*meds)
    cond = [F.col(k) == F.col(f"_g_{k}") for k in by]
    joined = df.join(lookup_side(table), cond, "left")
    out = joined.withColumns(
        {c: F.coalesce(F.col(c).cast("double"), F.col(f"_med_{c}")) for c in cols})
    return out.select(*df.columns)


def apply_fills(df: DataFrame, values: Mapping[str, float | None]) -> DataFrame:
    """Cast the given columns to double and replace NULLs by fixed values."""
    exprs = {}
    for c, v in values.items():
        base = F.col(c).cast("double")
        exprs[c] = base if v is None else F.coalesce(base, F.lit(float(v)))
    return df.withColumns(exprs)


class MedianImputer:
    """Fit exact medians on training rows; fill NULLs of any rows with them."""

    def __init__(self, cols: Sequence[str]):
        self.cols = list(cols)
        self.medians: dict[str, float | None] = {}

    def fit(self, train: DataFrame) -> "MedianImputer":
        row = train.agg(*[F.median(c).alias(c) for c in self.cols]).first()
        self.medians = {c: row[c] for c in self.cols}
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        return apply_fills(df, self.medians)


def missing_profile(df: DataFrame, total_label: str = "__total__") -> DataFrame:
    """Missing (NULL) cells per column with their share of rows, plus a total row.

    One pass over the data; only columns with at least one missing cell are
    listed.  The total row's share is over all cells.
    """
    cols = df.columns
    aggs = [F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]
    stats = df.agg(F.count(F.lit(1)).alias("_n"), *aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                      for i, c in enumerate(cols)])
    per_col = stats.select("_n", F.inline(pairs))
    total = stats.select("_n", F.lit(total_label).alias("column_name"),
                         sum((F.col(f"m{i}") for i in range(len(cols))), F.lit(0)).alias("missing"))
    n = F.col("_n").cast("double")
    rows = per_col.where(F.col("missing") > 0).select(
        "column_name", F.col("missing").cast("long").alias("missing"),
        (F.col("missing") / n).alias("missing_share"))
    tot = total.select(
        "column_name", F.col("missing").cast("long").alias("missing"),
        (F.col("missing") / (n * F.lit(len(cols)))).alias("missing_share"))
    return rows.unionByName(tot)


def null_report(df: DataFrame) -> DataFrame:
    """One row (column_name, nulls) per column that has NULL cells."""
    cols = df.columns
    stats = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").cast("long").alias("nulls"))
                      for i, c in enumerate(cols)])
    return stats.select(F.inline(pairs)).where(F.col("nulls") > 0)


class IncompleteTableError(ValueError):
    """Raised when a table that must be complete still has NULL cells."""


def assert_complete(df: DataFrame) -> None:
    """Raise :class:`IncompleteTableError` listing every column with NULLs."""
    faults = [(r.column_name, r.nulls) for r in null_report(df).collect()]
    if faults:
        listing = ", ".join(f"{c} ({n})" for c, n in faults)
        raise IncompleteTableError(f"table has missing cells in: {listing}")


def to_double(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast(T.DoubleType()) for c in cols})
