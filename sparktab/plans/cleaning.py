"""Cleaning jobs over the match feed: renames, fills, imputation, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktab.operators import cleaning as C
from sparktab.plans.common import training_lines
from sparktab.sources.tables import read_table

_STAT_LIST = C.MATCH_STATS

RENAME_COLUMNS_SQL = "SELECT row_id, source_file, loaded_at, " + ", ".join(
    f'"{k}" AS {v}' for k, v in C.FEED_RENAMES.items()) + " FROM match_rows"

FILL_HALF_TIME_DEFAULTS_SQL = """
SELECT row_id, coalesce(HTHG, 0) AS HTHG, coalesce(HTAG, 0) AS HTAG, coalesce(HTR, 'D') AS HTR
FROM match_rows
"""

FILL_ALL_ZERO_SQL = """
SELECT row_id, source_file, loaded_at,
  coalesce(Season, '0') AS Season, coalesce(Div, '0') AS Div, coalesce(Date, '0') AS Date,
  coalesce("Time", '0') AS "Time", coalesce(HomeTeam, '0') AS HomeTeam,
  coalesce(AwayTeam, '0') AS AwayTeam, coalesce(FTHG, 0) AS FTHG, coalesce(FTAG, 0) AS FTAG,
  coalesce(FTR, '0') AS FTR, coalesce(HTHG, 0) AS HTHG, coalesce(HTAG, 0) AS HTAG,
  coalesce(HTR, '0') AS HTR, coalesce(Referee, '0') AS Referee,
  coalesce(HS, 0) AS HS, coalesce("AS", 0) AS "AS", coalesce(HST, 0) AS HST,
  coalesce(AST, 0) AS AST, coalesce(HC, 0) AS HC, coalesce(AC, 0) AS AC,
  coalesce(HF, 0) AS HF, coalesce(AF, 0) AS AF, coalesce(HY, 0) AS HY, coalesce(AY, 0) AS AY,
  coalesce(HR, 0) AS HR, coalesce(AR, 0) AS AR
FROM match_rows
"""

IMPUTE_LEAGUE_MEDIAN_SQL = (
    "WITH med AS (SELECT Div, "
    + ", ".join(f'median("{s}") AS m_{s}' for s in _STAT_LIST)
    + " FROM match_rows WHERE Div IS NOT NULL GROUP BY Div) SELECT m.row_id, "
    + ", ".join(f'coalesce(CAST(m."{s}" AS DOUBLE), CAST(med.m_{s} AS DOUBLE)) AS "{s}"' for s in _STAT_LIST)
    + " FROM match_rows m LEFT JOIN med ON m.Div = med.Div"
)

IMPUTE_GLOBAL_MEDIAN_SQL = (
    "WITH tr AS (SELECT * FROM match_rows WHERE row_id NOT IN (SELECT row_id FROM match_predictions)),"
    " med AS (SELECT " + ", ".join(f'median("{s}") AS m_{s}' for s in _STAT_LIST) + " FROM tr)"
    " SELECT m.row_id, "
    + ", ".join(f'coalesce(CAST(m."{s}" AS DOUBLE), CAST(med.m_{s} AS DOUBLE)) AS "{s}"' for s in _STAT_LIST)
    + " FROM match_rows m, med"
)

_ALL_COLS = ["row_id", "source_file", "loaded_at", "Season", "Div", "Date", "Time", "HomeTeam",
             "AwayTeam", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR", "Referee", "HS", "AS", "HST",
             "AST", "HC", "AC", "HF", "AF", "HY", "AY", "HR", "AR"]

MISSING_PROFILE_SQL = (
    "WITH c AS (SELECT count(*) AS n, "
    + ", ".join(f'count(*) - count("{c}") AS "m_{c}"' for c in _ALL_COLS)
    + " FROM match_rows), u AS (UNPIVOT c ON "
    + ", ".join(f'"m_{c}"' for c in _ALL_COLS)
    + " INTO NAME column_name VALUE missing) "
    "SELECT substr(column_name, 3) AS column_name, CAST(missing AS BIGINT) AS missing, "
    "missing / n AS missing_share FROM u WHERE missing > 0 "
    "UNION ALL SELECT '__total__', CAST(sum(missing) AS BIGINT), sum(missing) / (max(n) * 28.0) FROM u"
)

_CLEANED_COLS = [c for c in _ALL_COLS if c not in ("Referee", "Time")]

ASSERT_COMPLETE_SQL = (
    "WITH med AS (SELECT Div, "
    + ", ".join(f'median("{s}") AS m_{s}' for s in _STAT_LIST)
    + " FROM match_rows WHERE Div IS NOT NULL GROUP BY Div), "
    "t AS (SELECT m.row_id, m.source_file, m.loaded_at, m.Season, m.Div, m.Date, m.HomeTeam, "
    "m.AwayTeam, m.FTHG, m.FTAG, m.FTR, coalesce(m.HTHG, 0) AS HTHG, coalesce(m.HTAG, 0) AS HTAG, "
    "coalesce(m.HTR, 'D') AS HTR, "
    + ", ".join(f'coalesce(CAST(m."{s}" AS DOUBLE), med.m_{s}) AS "{s}"' for s in _STAT_LIST)
    + " FROM match_rows m LEFT JOIN med ON m.Div = med.Div), "
    "c AS (SELECT " + ", ".join(f'count(*) - count("{c}") AS "{c}"' for c in _CLEANED_COLS)
    + " FROM t), u AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE nulls) "
    "SELECT column_name, CAST(nulls AS BIGINT) AS nulls FROM u WHERE nulls > 0"
)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with descriptive column names; absent names are skipped."""
    return C.rename_columns(read_table(spark, folder, "match_rows"))


def fill_half_time_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Missing half-time goals become 0 and a missing half-time result a draw."""
    rows = read_table(spark, folder, "match_rows").select("row_id", "HTHG", "HTAG", "HTR")
    return C.fill_defaults(rows, {"HTHG": 0, "HTAG": 0, "HTR": "D"})


def fill_all_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Every missing number becomes 0 and every missing text "0"."""
    return C.fill_all(read_table(spark, folder, "match_rows"))


def impute_league_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing statistics filled with the exact median of the line's league."""
    rows = read_table(spark, folder, "match_rows").select("row_id", "Div", *_STAT_LIST)
    return C.impute_group_median(rows, _STAT_LIST, ["Div"]).select("row_id", *_STAT_LIST)


def impute_global_median(spark: SparkSession, folder: str) -> DataFrame:
    """Missing statistics filled with medians learned on training lines only."""
    imputer = C.MedianImputer(_STAT_LIST).fit(training_lines(spark, folder, ["row_id", *_STAT_LIST]))
    rows = read_table(spark, folder, "match_rows").select("row_id", *_STAT_LIST)
    return imputer.transform(rows)


def missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column of the feed and their share, plus the total."""
    return C.missing_profile(read_table(spark, folder, "match_rows"))


def completed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The feed after half-time defaults, league medians and dropping Referee and Time."""
    rows = read_table(spark, folder, "match_rows")
    rows = C.fill_defaults(rows, {"HTHG": 0, "HTAG": 0, "HTR": "D"})
    rows = C.impute_group_median(rows, _STAT_LIST, ["Div"])
    return rows.drop("Referee", "Time")


def assert_complete(spark: SparkSession, folder: str) -> DataFrame:
    """Columns that still hold NULLs after cleaning, with their counts.

    An empty result means the cleaned table is complete.  Use
    :func:`sparktab.operators.cleaning.assert_complete` to fail a job on a
    non-empty report.
    """
    return C.null_report(completed_lines(spark, folder))


def require_complete(spark: SparkSession, folder: str) -> None:
    """Fail with the list of faulty columns unless the cleaned table is complete."""
    C.assert_complete(completed_lines(spark, folder))

