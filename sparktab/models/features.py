"""Model inputs for match lines: numeric features that are null where a line lacks what they need.

Nothing here is learned, so the same columns serve every fold and every split.
The label, the line's bookkeeping and the clubs' names are never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.functions import dates as D
from sparktab.functions import features as X
from sparktab.operators.cleaning import MATCH_STATS

GOALS = ["FTHG", "FTAG", "HTHG", "HTAG"]
TIMES = ["Morning", "Afternoon", "Evening"]  # a line without a kick-off time has none of them


def _columns() -> dict[str, Column]:
    out = {c: F.col(c) for c in GOALS + MATCH_STATS}
    outcome = X.outcome_columns()
    out |= {n: outcome[n] for n in ("total_goals", "goal_difference", "home_win", "away_win", "draw", "result_changed")}
    out["stats_missing"] = (F.col("HS").isNull() | F.col("AS").isNull())
    out |= X.totals_and_shares()
    weekday = D.weekday_monday0(F.col("_date"))
    out |= {"match_year": F.year("_date"), "match_month": F.month("_date"), "match_weekday": weekday, "is_weekend": D.is_weekend(weekday),
            "season_start_year": X.season_start_year("Season")}
    return out | {f"time_{t.lower()}": F.col("_time") == t for t in TIMES}


FEATURES = [*GOALS, *MATCH_STATS, "total_goals", "goal_difference", "home_win", "away_win", "draw", "result_changed", "stats_missing",
            *[f"{kind}_{n}" for n, _, _ in X.STAT_PAIRS for kind in ("total", "home_share")],
            "match_year", "match_month", "match_weekday", "is_weekend", "season_start_year", *[f"time_{t.lower()}" for t in TIMES]]


def match_features(lines: DataFrame, keep: list[Column | str]) -> DataFrame:
    """``keep`` and one double column for each of ``FEATURES``."""
    dated = lines.select("*", D.parse_match_date("Date").alias("_date"), X.time_of_day("Time").alias("_time"))
    columns = _columns()
    return dated.select(*keep, *[columns[n].cast("double").alias(n) for n in FEATURES])
