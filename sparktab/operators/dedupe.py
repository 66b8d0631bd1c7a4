"""Picking the current line of each match and collapsing exact repeats.

The feed re-sends lines (sometimes corrected) and occasionally writes a line
twice.  Both problems are solved with aggregates rather than windows: a
``max`` over a struct whose first fields are the ordering keys picks the
winning line per group, and because it is an ordinary aggregate Spark runs
it partially on the map side, so a hot key (one match or one file holding a
large share of the lines) is collapsed before the shuffle instead of landing
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_KEY = ["Div", "Season", "Date", "HomeTeam", "AwayTeam"]


def latest_by_key(df: DataFrame, key: list[str], order: list[str],
                  keep: list[str] | None = None,
                  count_as: str | None = None) -> DataFrame:
    """One row per ``key`` group: the row that is largest by ``order``.

    ``order`` columns must be non-null (for example ``loaded_at`` then
    ``row_id``) so the ordering is total.  Null key values form their own
    group, as in SQL ``GROUP BY``.  ``keep`` lists the columns carried from
    the winning row (all non-key columns by default).  ``count_as`` adds the
    number of rows in the group.
    """
    keep = keep if keep is not None else [c for c in df.columns if c not in key]
    payload = [c for c in keep if c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_w")
    aggs = [winner]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    cols = [F.col(k) for k in key] + [F.col(f"_w.{c}").alias(c) for c in order + payload]
    if count_as:
        cols.append(F.col(count_as))
    return out.select(*cols)


def current_lines(match_rows: DataFrame, columns: list[str] | None = None,
                  count_as: str | None = None) -> DataFrame:
    """Latest delivery of each match: newest ``loaded_at``, then larger ``row_id``.

    The match key is (Div, Season, Date, HomeTeam, AwayTeam) as stored, with
    two nulls counting as equal.
    """
    cols = columns if columns is not None else [c for c in match_rows.columns if c not in MATCH_KEY]
    keep = ["loaded_at", "row_id"] + [c for c in cols if c not in ("loaded_at", "row_id") + tuple(MATCH_KEY)]
    return latest_by_key(match_rows, MATCH_KEY, ["loaded_at", "row_id"], keep, count_as)


def exact_repeat_groups(df: DataFrame, id_col: str = "row_id") -> DataFrame:
    """Groups of rows equal in every column but ``id_col``.

    Returns the smallest id of each group and ``copies``, the group size.
    Nulls compare equal (grouping semantics), text compares exactly.
    """
    others = [c for c in df.columns if c != id_col]
    return (df.groupBy(*others)
            .agg(F.min(id_col).alias(id_col), F.count(F.lit(1)).alias("copies"))
            .select(id_col, "copies"))


def normalised_result(col: Column | str) -> Column:
    """Trim and upper-case a result code; anything but H, D, A becomes NULL."""
    c = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(c.isin("H", "D", "A"), c)
