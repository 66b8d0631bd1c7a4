"""What is wrong, was wrong or has shifted in the feed, and club form as it stood before each match."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.functions import dates as D
from sparktab.functions.features import season_start_year
from sparktab.operators.dedupe import MATCH_KEY, current_lines, normalised_result
from sparktab.operators.entities import DEFAULT_POINTS
from sparktab.plans.clubs import CURRENT_LINES_SQL
from sparktab.plans.common import TRAINING_LINES_SQL, training_lines
from sparktab.plans.features import LENIENT_DATE_SQL_EXPR, SEASON_START_YEAR_SQL
from sparktab.sources.tables import read_table

# What a later delivery of a match may correct.
VALUES = ["Time", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR", "Referee", "HS", "AS", "HST", "AST", "HC", "AC", "HF", "AF", "HY", "AY", "HR", "AR"]

FEED_CORRECTIONS_SQL = "WITH d AS (SELECT *, lag(row_id) OVER w AS previous_row_id, " + ", ".join(f'lag("{c}") OVER w AS "old_{c}"' for c in VALUES) + """
  FROM match_rows WINDOW w AS (PARTITION BY Div, Season, Date, HomeTeam, AwayTeam ORDER BY loaded_at, row_id))
""" + " UNION ALL ".join(f"""
SELECT row_id, '{c}' AS column_name, previous_row_id, loaded_at, CAST("old_{c}" AS VARCHAR) AS old_value, CAST("{c}" AS VARCHAR) AS new_value
FROM d WHERE previous_row_id IS NOT NULL AND "old_{c}" IS DISTINCT FROM "{c}" """ for c in VALUES)

_RESULT_SQL = "CASE WHEN upper(trim({0})) IN ('H', 'D', 'A') THEN upper(trim({0})) END"
_SCORE_SQL = "CASE WHEN {0} > {1} THEN 'H' WHEN {0} < {1} THEN 'A' WHEN {0} = {1} THEN 'D' END"

CONTRADICTORY_MATCHES_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}), y AS ({SEASON_START_YEAR_SQL}),
m AS (SELECT cur.*, start_year, year({LENIENT_DATE_SQL_EXPR}) AS played FROM cur JOIN y USING (row_id))
SELECT row_id, 'full_time_result' AS rule, source_file FROM m WHERE {_RESULT_SQL.format("FTR")} <> {_SCORE_SQL.format("FTHG", "FTAG")}
UNION ALL SELECT row_id, 'half_time_result', source_file FROM m WHERE {_RESULT_SQL.format("HTR")} <> {_SCORE_SQL.format("HTHG", "HTAG")}
UNION ALL SELECT row_id, 'half_time_goals', source_file FROM m WHERE HTHG > FTHG OR HTAG > FTAG
UNION ALL SELECT row_id, 'shots_on_target', source_file FROM m WHERE HST > HS OR AST > "AS"
UNION ALL SELECT row_id, 'season', source_file FROM m WHERE played NOT IN (start_year, start_year + 1)
"""

STRENGTH_BEFORE_MATCH_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
m AS (SELECT * FROM (SELECT row_id, HomeTeam, AwayTeam, {_RESULT_SQL.format("FTR")} AS r, {LENIENT_DATE_SQL_EXPR} AS match_date FROM cur) WHERE match_date IS NOT NULL),
a AS (SELECT HomeTeam AS team, match_date AS played, CASE r WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS p FROM m
      UNION ALL SELECT AwayTeam, match_date, CASE r WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM m),
h AS (SELECT row_id, count(p) AS n, coalesce(avg(p), 0.0) AS s FROM m LEFT JOIN a ON team = HomeTeam AND played < match_date GROUP BY row_id),
w AS (SELECT row_id, count(p) AS n, coalesce(avg(p), 0.0) AS s FROM m LEFT JOIN a ON team = AwayTeam AND played < match_date GROUP BY row_id)
SELECT m.row_id, match_date, h.n AS home_games, h.s AS home_strength, w.n AS away_games, w.s AS away_strength, h.s - w.s AS strength_difference
FROM m JOIN h ON h.row_id = m.row_id JOIN w ON w.row_id = m.row_id
"""

MEASURED = ["FTHG", "FTAG", "HTHG", "HTAG", "HS", "AS", "HST", "AST", "HC", "AC", "HF", "AF", "HY", "AY", "HR", "AR"]

FEATURE_DRIFT_BY_SEASON_SQL = f"""
WITH y AS ({SEASON_START_YEAR_SQL}), m AS (SELECT match_rows.*, start_year FROM match_rows JOIN y USING (row_id)),
t AS ({TRAINING_LINES_SQL}), d AS (""" + " UNION ALL ".join(f"""
  SELECT start_year AS season, '{c}' AS feature, count(*) AS lines, 1 - count("{c}") / count(*) AS missing_share, avg("{c}") AS mean, stddev_pop("{c}") AS spread,
         (SELECT 1 - count("{c}") / count(*) FROM t) AS train_missing_share, (SELECT avg("{c}") FROM t) AS train_mean,
         (SELECT stddev_pop("{c}") FROM t) AS train_spread FROM m GROUP BY start_year""" for c in MEASURED) + """)
SELECT *, (mean - train_mean) / nullif(train_spread, 0) AS mean_shift FROM d
"""


def corrections(rows: DataFrame) -> DataFrame:
    """One row per delivery and column whose value differs from the match's delivery just before."""
    order = Window.partitionBy(*MATCH_KEY).orderBy("loaded_at", "row_id")
    before = F.lag(F.struct("row_id", *VALUES)).over(order)
    changes = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").cast("string").alias("old_value"),
                                 F.col(c).cast("string").alias("new_value")) for c in VALUES])
    return (rows.select("row_id", "loaded_at", *VALUES, before.alias("before")).where(F.col("before").isNotNull())
            .select("row_id", F.col("before.row_id").alias("previous_row_id"), "loaded_at",
                    F.inline(F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))))
            .select("row_id", "column_name", "previous_row_id", "loaded_at", "old_value", "new_value"))


def _result_of(home: str, away: str) -> Column:
    return F.when(F.col(home) > F.col(away), "H").when(F.col(home) < F.col(away), "A").when(F.col(home) == F.col(away), "D")


def contradictions(matches: DataFrame) -> DataFrame:
    """Each match and rule that its values break; a missing value breaks none."""
    start, played = season_start_year("Season"), F.year(D.parse_day_first_lenient("Date"))
    rules = {
        "full_time_result": normalised_result("FTR") != _result_of("FTHG", "FTAG"),
        "half_time_result": normalised_result("HTR") != _result_of("HTHG", "HTAG"),
        "half_time_goals": (F.col("HTHG") > F.col("FTHG")) | (F.col("HTAG") > F.col("FTAG")),
        "shots_on_target": (F.col("HST") > F.col("HS")) | (F.col("AST") > F.col("AS")),
        "season": (played != start) & (played != start + 1),
    }
    broken = F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in rules.items()]))
    return matches.select("row_id", F.explode(broken).alias("rule"), "source_file")


def form_before(matches: DataFrame) -> DataFrame:
    """Points per game of both clubs over their games on earlier days.

    Games are first summed by club and day, so a club's running totals pass over
    its days, however many lines it has.
    """
    win, draw, loss = DEFAULT_POINTS
    result = normalised_result("FTR")
    sides = F.array(*[F.struct(F.col(team).alias("team"), F.when(result == own, win).when(result == "D", draw).otherwise(loss).alias("points"))
                      for team, own in (("HomeTeam", "H"), ("AwayTeam", "A"))])
    days = matches.select("match_date", F.inline(sides)).groupBy("team", "match_date").agg(F.count("*").alias("games"), F.sum("points").alias("points"))
    earlier = Window.partitionBy("team").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    games = F.coalesce(F.sum("games").over(earlier), F.lit(0))
    form = days.select("team", "match_date", games.alias("games"), F.coalesce(F.sum("points").over(earlier) / games, F.lit(0.0)).alias("strength"))
    found = matches.select("row_id", "match_date", "HomeTeam", "AwayTeam")
    for side, team in (("home", "HomeTeam"), ("away", "AwayTeam")):
        found = found.join(form.withColumnsRenamed({"team": team, "games": f"{side}_games", "strength": f"{side}_strength"}), [team, "match_date"])
    return found.select("row_id", "match_date", "home_games", "home_strength", "away_games", "away_strength",
                        (F.col("home_strength") - F.col("away_strength")).alias("strength_difference"))


def _moments() -> list[Column]:
    return [F.struct((F.count_if(F.col(c).isNull()) / F.count("*")).alias("missing_share"), F.avg(c).alias("mean"), F.stddev_pop(c).alias("spread")).alias(c)
            for c in MEASURED]


def drift(rows: DataFrame, train: DataFrame) -> DataFrame:
    """Gaps, mean and spread of every measured value by season, next to those of the training lines."""
    learned = train.agg(*_moments()).first()
    seasons = rows.groupBy(season_start_year("Season").alias("season")).agg(F.count("*").alias("lines"), *_moments())
    features = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}.missing_share"), F.col(f"{c}.mean"), F.col(f"{c}.spread"),
                                  *[F.lit(learned[c][part]).cast("double").alias(f"train_{part}") for part in ("missing_share", "mean", "spread")])
                         for c in MEASURED])
    found = seasons.select("season", "lines", F.inline(features))
    shift = (F.col("mean") - F.col("train_mean")) / F.nullif(F.col("train_spread"), F.lit(0.0))
    return found.select("season", "feature", "lines", "missing_share", "mean", "spread", "train_missing_share", "train_mean", "train_spread", shift.alias("mean_shift"))


def feature_drift_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """How far each season's values lie from those of the training lines."""
    return drift(read_table(spark, folder, "match_rows"), training_lines(spark, folder))


def feed_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Every value that a later delivery of a match changed."""
    return corrections(read_table(spark, folder, "match_rows"))


def contradictory_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Current matches whose values contradict each other, with the rule they break."""
    return contradictions(current_lines(read_table(spark, folder, "match_rows")))


def strength_before_match(spark: SparkSession, folder: str) -> DataFrame:
    """Club strengths at each match that don't look into the future."""
    matches = current_lines(read_table(spark, folder, "match_rows"), ["FTR"]).withColumn("match_date", D.parse_day_first_lenient("Date"))
    return form_before(matches.where(F.col("match_date").isNotNull()))
