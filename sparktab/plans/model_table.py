"""The table that classifiers learn from, free of leaks, and its encoded form.

A match is test if any of its deliveries was ever predicted, else training.
Everything that has to be learned (medians of missing statistics, club
strengths, means, deviations and categories) comes from training matches, so no
test match can change a training row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions import dates as D
from sparktab.functions import features as X
from sparktab.operators import cleaning as C
from sparktab.operators.dedupe import MATCH_KEY
from sparktab.operators.encoding import OneHotEncoder, Standardizer
from sparktab.operators.entities import attach_entity_score, entity_strength
from sparktab.plans.common import predicted_ids, with_split
from sparktab.plans.features import LENIENT_DATE_SQL_EXPR, SEASON_START_YEAR_SQL, calendar_columns
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table, store_and_read, write_table

GOALS = ["FTHG", "FTAG", "HTHG", "HTAG"]
CATEGORY = "Match_Time_Category"
KEYS = ["row_id", "split", "League_Division"]

_SPLIT_MATCHES_SQL = f"""
m AS (SELECT *, row_id IN (SELECT row_id FROM match_predictions) AS predicted FROM match_rows),
g AS (SELECT bool_or(predicted) AS test, arg_max(row_id, (loaded_at, row_id)) AS row_id FROM m GROUP BY Div, Season, Date, HomeTeam, AwayTeam),
d AS (SELECT r.*, g.test, {LENIENT_DATE_SQL_EXPR} AS md FROM g JOIN match_rows r USING (row_id)),
t AS (SELECT * FROM d WHERE md IS NOT NULL),
med AS (SELECT {", ".join(f'median("{c}") AS "m_{c}"' for c in C.MATCH_STATS)} FROM t WHERE NOT test),
pts AS (SELECT HomeTeam AS team, CASE upper(trim(FTR)) WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS p FROM t WHERE NOT test
        UNION ALL SELECT AwayTeam, CASE upper(trim(FTR)) WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM t WHERE NOT test),
s AS (SELECT team, avg(p) AS strength FROM pts GROUP BY team)
"""

# A digest of the table's rules: keys, fills, and one column of each kind that is derived from them.
LEAK_FREE_MATCH_TABLE_SQL = f"""
WITH {_SPLIT_MATCHES_SQL}, y AS ({SEASON_START_YEAR_SQL})
SELECT t.row_id, CASE WHEN test THEN 'test' ELSE 'train' END AS split, Div AS League_Division,
  coalesce(FTHG, 0) AS FullTime_Home_Goals, CAST(coalesce(HS, m_HS, 0) AS DOUBLE) AS Home_Shots,
  CAST(coalesce("AS", "m_AS", 0) AS DOUBLE) AS Away_Shots, CAST(coalesce(AR, m_AR, 0) AS DOUBLE) AS Away_Red_Cards,
  CAST(year(md) AS INTEGER) AS Match_Year, coalesce(FTHG, 0) + coalesce(FTAG, 0) AS Total_Goals,
  CASE WHEN upper(trim(FTR)) = upper(trim(coalesce(HTR, 'D'))) AND upper(trim(FTR)) IN ('H', 'D', 'A') THEN 0 ELSE 1 END AS Score_Changed_After_HT,
  coalesce(HC, m_HC, 0) / greatest(coalesce(HC, m_HC, 0) + coalesce(AC, m_AC, 0), CASE WHEN coalesce(HC, m_HC, 0) + coalesce(AC, m_AC, 0) = 0 THEN 1 ELSE 0 END)
    AS Home_Dominance_Corners,
  coalesce(start_year, 0) AS Season_Start_Year,
  coalesce(h.strength, 0.0) - coalesce(a.strength, 0.0) AS Team_Strength_Difference
FROM t CROSS JOIN med LEFT JOIN s h ON h.team = HomeTeam LEFT JOIN s a ON a.team = AwayTeam JOIN y ON y.row_id = t.row_id
"""


def split_matches(rows: DataFrame, test_ids: DataFrame) -> DataFrame:
    """The latest line of each match with a readable date, and whether any of its lines is a test line."""
    others = [c for c in rows.columns if c not in [*MATCH_KEY, "loaded_at", "row_id"]]
    found = with_split(rows, test_ids).groupBy(*MATCH_KEY).agg(
        F.max(F.struct("loaded_at", "row_id", *others)).alias("line"), F.bool_or(F.col("split") == "test").alias("test"))
    return (found.select(*MATCH_KEY, "line.*", F.when(F.col("test"), "test").otherwise("train").alias("split"))
            .withColumn("match_date", D.parse_day_first_lenient("Date")).where(F.col("match_date").isNotNull()))


def build_leak_free_table(rows: DataFrame, test_ids: DataFrame) -> DataFrame:
    """One filled feature row per match, stored; the job stops before it stores a table with a missing cell."""
    spark = rows.sparkSession
    matches = store_and_read(split_matches(rows, test_ids), scratch_path(spark, "split-matches"))
    train = matches.where(F.col("split") == "train")
    filled = C.fill_defaults(matches, {**dict.fromkeys(GOALS, 0), "HTR": "D"})
    filled = C.MedianImputer(C.MATCH_STATS).fit(train).transform(filled)
    filled = attach_entity_score(filled, entity_strength(train))
    calendar, outcome = calendar_columns(F.col("match_date")), X.outcome_columns()
    outcome["score_changed_after_HT"] = outcome.pop("result_changed")
    derived = {
        CATEGORY: X.time_of_day("Time"),
        **{C.FEED_RENAMES[c]: F.col(c) for c in GOALS + C.MATCH_STATS},
        **{_title(name): column for name, column in (calendar | outcome).items()},
        **{_title(name.replace("home_share", "home_dominance")): column for name, column in X.totals_and_shares().items()},
        "Season_Start_Year": X.season_start_year("Season"),
        "Home_Team_Strength": F.col("home_strength"),
        "Away_Team_Strength": F.col("away_strength"),
        "Team_Strength_Difference": F.col("strength_difference"),
    }
    table = filled.select("row_id", "split", F.col("Div").alias("League_Division"), *[column.alias(name) for name, column in derived.items()])
    table = table.fillna(0)
    C.assert_complete(table)
    return store_and_read(table, scratch_path(spark, "leak-free-matches"))


def _title(name: str) -> str:
    return "_".join(part[:1].upper() + part[1:] for part in name.split("_"))


def encode_table(table: DataFrame) -> DataFrame:
    """Scale every number and turn the kick-off category into 0/1 columns, both learned on training rows.

    A category that only test rows have fails the job.
    """
    train = table.where(F.col("split") == "train")
    numbers = [c for c in table.columns if c not in [*KEYS, CATEGORY]]
    scaler, categories = Standardizer(numbers).fit(train), OneHotEncoder(CATEGORY).fit(train)
    return table.select(*KEYS, *[scaler.column(c).alias(c) for c in numbers], *[column.alias(name) for name, column in categories.columns().items()])


def leak_free_match_table(spark: SparkSession, folder: str) -> DataFrame:
    """One filled feature row per match of the feed; test matches are those in the prediction log."""
    return build_leak_free_table(read_table(spark, folder, "match_rows"), predicted_ids(spark, folder))


def encoded_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded table; its features and labels are also stored as two tables, one part for each split."""
    matrix = store_and_read(encode_table(leak_free_match_table(spark, folder)), scratch_path(spark, "encoded-matches"))
    write_table(matrix.drop("League_Division"), scratch_path(spark, "encoded-features"), partition_by=["split"])
    write_table(matrix.select(*KEYS), scratch_path(spark, "encoded-labels"), partition_by=["split"])
    return matrix
