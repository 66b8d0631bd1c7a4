"""Per-club aggregates: points-per-game strength and the list of clubs.

A line names two clubs (home and away).  Instead of scanning once per role,
each line is turned into two (club, value) rows with ``inline`` over a
two-element array and aggregated once; partial aggregation keeps a club that
plays in a large share of lines from overloading one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.operators.dedupe import normalised_result
from sparktab.operators.joins import lookup_side

DEFAULT_POINTS = (3, 1, 0)


def _role_rows(df: DataFrame, home: str, away: str, result: str,
               points: tuple[int, int, int]) -> DataFrame:
    win, draw, loss = points
    r = normalised_result(result)
    home_pts = (F.when(r == "H", F.lit(win)).when(r == "D", F.lit(draw))
                .otherwise(F.lit(loss)))
    away_pts = (F.when(r == "A", F.lit(win)).when(r == "D", F.lit(draw))
                .otherwise(F.lit(loss)))
    pairs = F.array(
        F.struct(F.col(home).alias("team"), home_pts.alias("points")),
        F.struct(F.col(away).alias("team"), away_pts.alias("points")),
    )
    return df.select(F.inline(pairs))


def entity_strength(df: DataFrame, home: str = "HomeTeam", away: str = "AwayTeam",
                    result: str = "FTR",
                    points: tuple[int, int, int] = DEFAULT_POINTS) -> DataFrame:
    """Points per game of every club over both roles.

    A null or unknown result is a game worth ``points[2]`` to both clubs.
    Output: ``team``, ``games`` (appearances), ``strength`` (points/games).
    """
    return (_role_rows(df, home, away, result, points)
            .where(F.col("team").isNotNull())
            .groupBy("team")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.sum("points").cast("double").alias("_pts"))
            .select("team", "games", (F.col("_pts") / F.col("games")).alias("strength")))


def attach_entity_score(df: DataFrame, scores: DataFrame, home: str = "HomeTeam",
                        away: str = "AwayTeam", score: str = "strength",
                        default: float = 0.0, prefix: str = "") -> DataFrame:
    """Look up a club score for both roles and add their signed difference.

    ``scores`` holds one row per club (``team``, ``score``).  It is computed
    once for both roles and broadcast if it is small, so the lines of a club
    that plays often are not shuffled to one task.
    """
    s = lookup_side(scores.select(F.col("team"), F.col(score).alias("_s")))
    h = s.withColumnRenamed("team", "_home_team").withColumnRenamed("_s", "_hs")
    a = s.withColumnRenamed("team", "_away_team").withColumnRenamed("_s", "_as")
    out = (df.join(h, df[home] == h["_home_team"], "left")
           .join(a, df[away] == a["_away_team"], "left"))
    hs = F.coalesce(F.col("_hs"), F.lit(default))
    as_ = F.coalesce(F.col("_as"), F.lit(default))
    return (out.withColumn(f"{prefix}home_strength", hs)
            .withColumn(f"{prefix}away_strength", as_)
            .withColumn(f"{prefix}strength_difference", hs - as_)
            .drop("_home_team", "_away_team", "_hs", "_as"))


def distinct_entities(df: DataFrame, home: str = "HomeTeam", away: str = "AwayTeam",
                      group: str = "Div") -> DataFrame:
    """Every club seen in either role, with line counts per role and its groups.

    ``leagues`` is the sorted (byte order) set of distinct ``group`` values.
    """
    pairs = F.array(
        F.struct(F.col(home).alias("team"), F.lit(1).alias("h"), F.lit(0).alias("a"),
                 F.col(group).alias("g")),
        F.struct(F.col(away).alias("team"), F.lit(0).alias("h"), F.lit(1).alias("a"),
                 F.col(group).alias("g")),
    )
    return (df.select(F.inline(pairs))
            .where(F.col("team").isNotNull())
            .groupBy("team")
            .agg(F.sum("h").cast("long").alias("home_lines"),
                 F.sum("a").cast("long").alias("away_lines"),
                 F.array_sort(F.collect_set("g")).alias("leagues")))
