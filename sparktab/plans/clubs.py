"""Club jobs: strength by points per game, strength attached to lines, club list.

Strength is computed over the current line of each match (the latest
delivery), so re-sent corrections replace stale results and repeats do not
count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktab.operators.dedupe import current_lines
from sparktab.operators.entities import attach_entity_score, distinct_entities, entity_strength
from sparktab.sources.tables import read_table

# DuckDB: the latest line per match key (nulls equal), ties by larger row_id.
CURRENT_LINES_SQL = """
SELECT * FROM match_rows
QUALIFY row_number() OVER (PARTITION BY Div, Season, Date, HomeTeam, AwayTeam
                           ORDER BY loaded_at DESC, row_id DESC) = 1
"""

TEAM_STRENGTH_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
res AS (SELECT HomeTeam, AwayTeam,
               CASE WHEN upper(trim(FTR)) IN ('H','D','A') THEN upper(trim(FTR)) END AS r
        FROM cur),
pts AS (
  SELECT HomeTeam AS team, CASE r WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS p FROM res
  UNION ALL
  SELECT AwayTeam AS team, CASE r WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS p FROM res)
SELECT team, CAST(count(*) AS BIGINT) AS games, CAST(sum(p) AS DOUBLE) / count(*) AS strength
FROM pts GROUP BY team
"""

ATTACH_TEAM_STRENGTH_SQL = f"""
WITH s AS ({TEAM_STRENGTH_SQL}),
j AS (
  SELECT m.row_id, coalesce(h.strength, 0.0) AS home_strength,
         coalesce(a.strength, 0.0) AS away_strength
  FROM match_rows m
  LEFT JOIN s h ON m.HomeTeam = h.team
  LEFT JOIN s a ON m.AwayTeam = a.team)
SELECT row_id, home_strength, away_strength, home_strength - away_strength AS strength_difference
FROM j
"""

DISTINCT_TEAMS_SQL = """
WITH r AS (
  SELECT HomeTeam AS team, 1 AS h, 0 AS a, Div FROM match_rows
  UNION ALL
  SELECT AwayTeam AS team, 0 AS h, 1 AS a, Div FROM match_rows)
SELECT team, CAST(sum(h) AS BIGINT) AS home_lines, CAST(sum(a) AS BIGINT) AS away_lines,
       list_sort(list_distinct(list(Div))) AS leagues
FROM r WHERE team IS NOT NULL GROUP BY team
"""


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Points per game of every club over the current line of each match."""
    rows = read_table(spark, folder, "match_rows")
    cur = current_lines(rows, ["HomeTeam", "AwayTeam", "FTR"])
    return entity_strength(cur)


def attach_team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Home and away club strength for every delivered line, and their difference."""
    rows = read_table(spark, folder, "match_rows")
    strength = team_strength(spark, folder)
    out = attach_entity_score(rows.select("row_id", "HomeTeam", "AwayTeam"), strength)
    return out.select("row_id", "home_strength", "away_strength", "strength_difference")


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Every club of the feed with its home and away line counts and its leagues."""
    rows = read_table(spark, folder, "match_rows")
    return distinct_entities(rows.select("HomeTeam", "AwayTeam", "Div"))

