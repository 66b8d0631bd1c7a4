"""Feed jobs: repeats, delivery audit, late arrivals, validated ingest, merges.

The feed arrives as season files, some re-sent later with corrections, some
with lines written twice.  These jobs measure and repair that, with
aggregates that partially combine on the map side (a single file or match
key holding a large share of the lines is collapsed before any shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions import dates as D
from sparktab.operators.dedupe import MATCH_KEY, current_lines, exact_repeat_groups, normalised_result
from sparktab.operators.merge import LatestTable
from sparktab.plans.clubs import CURRENT_LINES_SQL
from sparktab.plans.features import MATCH_DATE_SQL_EXPR
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table

# Lines delivered more than this many days after the match day are late.
LATE_AFTER_DAYS = 30

_NON_ID = ("source_file, loaded_at, Season, Div, Date, \"Time\", HomeTeam, AwayTeam, FTHG, FTAG, FTR, "
           "HTHG, HTAG, HTR, Referee, HS, \"AS\", HST, AST, HC, AC, HF, AF, HY, AY, HR, AR")

DROP_EXACT_REPEATS_SQL = f"""
SELECT min(row_id) AS row_id, CAST(count(*) AS BIGINT) AS copies FROM match_rows GROUP BY {_NON_ID}
"""

FEED_DELIVERY_AUDIT_SQL = f"""
WITH m AS (SELECT *, {MATCH_DATE_SQL_EXPR} AS md FROM match_rows),
g AS (SELECT source_file, md, loaded_at, FTR, count(*) AS c FROM m GROUP BY {_NON_ID}, md)
SELECT source_file, CAST(sum(c) AS BIGINT) AS lines, CAST(sum(c - 1) AS BIGINT) AS repeated_lines,
  CAST(sum(CASE WHEN md IS NOT NULL AND epoch_us(loaded_at) - epoch_us(CAST(md AS TIMESTAMP))
                     > 30 * 86400000000 THEN c ELSE 0 END) AS BIGINT) AS late_lines,
  CAST(sum(CASE WHEN md IS NULL THEN c ELSE 0 END) AS BIGINT) AS bad_dates,
  CAST(sum(CASE WHEN upper(trim(FTR)) IN ('H','D','A') THEN 0 ELSE c END) AS BIGINT) AS missing_results,
  source_file LIKE '%\\_resend.csv' ESCAPE '\\' AS is_resend,
  min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM g GROUP BY source_file
"""

LATE_ARRIVALS_BY_LEAGUE_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
d AS (SELECT Div, Season, (epoch_us(loaded_at) - epoch_us(CAST({MATCH_DATE_SQL_EXPR} AS TIMESTAMP)))
                          / 86400000000.0 AS delay
      FROM cur WHERE {MATCH_DATE_SQL_EXPR} IS NOT NULL)
SELECT Div, Season, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE delay > 30) AS BIGINT) AS late_lines,
       max(delay) AS max_delay_days,
       count(*) FILTER (WHERE delay > 30) / count(*) AS late_share
FROM d GROUP BY Div, Season
"""

INGEST_MATCH_FEED_SQL = f"""
WITH m AS (SELECT *, {MATCH_DATE_SQL_EXPR} AS md FROM match_rows)
SELECT row_id, md AS match_date, trim(Div) AS div, Season AS season, trim(HomeTeam) AS home_team,
       trim(AwayTeam) AS away_team, FTHG AS fthg, FTAG AS ftag,
       CASE WHEN upper(trim(FTR)) IN ('H','D','A') THEN upper(trim(FTR)) END AS ftr, loaded_at
FROM m
WHERE coalesce(trim(Div), '') <> '' AND coalesce(trim(HomeTeam), '') <> ''
  AND coalesce(trim(AwayTeam), '') <> '' AND trim(HomeTeam) <> trim(AwayTeam)
  AND md IS NOT NULL
  AND ((FTHG IS NULL AND FTAG IS NULL) OR (FTHG >= 0 AND FTAG >= 0))
"""

UPSERT_LATEST_MATCHES_SQL = """
SELECT row_id, source_file, loaded_at, Season, Div, Date, HomeTeam, AwayTeam, FTHG, FTAG, FTR, HS,
       CAST(lines_seen AS BIGINT) AS lines_seen
FROM (SELECT *, count(*) OVER (PARTITION BY Div, Season, Date, HomeTeam, AwayTeam) AS lines_seen,
             row_number() OVER (PARTITION BY Div, Season, Date, HomeTeam, AwayTeam
                                ORDER BY loaded_at DESC, row_id DESC) AS rn
      FROM match_rows)
WHERE rn = 1
"""


def drop_exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per group of lines equal in all columns but row_id: smallest id, copies."""
    return exact_repeat_groups(read_table(spark, folder, "match_rows"))


def feed_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: lines, repeats, late lines, unreadable dates, missing results.

    Lines are first reduced to groups of identical lines (all columns but
    row_id) with their count; every flag is the same across a group, so the
    per-file totals are sums of group counts.
    """
    rows = read_table(spark, folder, "match_rows")
    others = [c for c in rows.columns if c != "row_id"]
    groups = rows.groupBy(*others).agg(F.count(F.lit(1)).alias("c"))
    md = D.parse_match_date("Date")
    late = md.isNotNull() & D.later_than_days("loaded_at", md, LATE_AFTER_DAYS)
    c = F.col("c")
    return (groups.groupBy("source_file").agg(
        F.sum(c).cast("long").alias("lines"),
        F.sum(c - 1).cast("long").alias("repeated_lines"),
        F.sum(F.when(late, c).otherwise(0)).cast("long").alias("late_lines"),
        F.sum(F.when(md.isNull(), c).otherwise(0)).cast("long").alias("bad_dates"),
        F.sum(F.when(normalised_result("FTR").isNull(), c).otherwise(0)).cast("long")
        .alias("missing_results"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"))
        .select("source_file", "lines", "repeated_lines", "late_lines", "bad_dates",
                "missing_results", F.col("source_file").endswith("_resend.csv").alias("is_resend"),
                "first_loaded", "last_loaded"))


def late_arrivals_by_league(spark: SparkSession, folder: str) -> DataFrame:
    """Per league and season: current lines with a readable date, how many came late, how late."""
    rows = read_table(spark, folder, "match_rows")
    cur = current_lines(rows, ["loaded_at", "row_id"])
    md = D.parse_match_date("Date")
    dated = cur.select("Div", "Season", D.days_after_midnight("loaded_at", md).alias("delay"),
                       md.alias("md")).where(F.col("md").isNotNull())
    late = F.col("delay") > LATE_AFTER_DAYS
    out = dated.groupBy("Div", "Season").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(late).alias("late_lines"),
        F.max("delay").alias("max_delay_days"))
    return out.select("Div", "Season", "lines", "late_lines", "max_delay_days",
                      (F.col("late_lines") / F.col("lines")).alias("late_share"))


def validate_feed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed lines into typed valid lines and quarantined lines with a reason.

    Checks, in order: league and both clubs present after trimming, two
    different clubs, a readable date, and goals both missing or both
    non-negative.  The first failing check is the reason.
    """
    md = D.parse_match_date("Date")
    div, home, away = F.trim("Div"), F.trim("HomeTeam"), F.trim("AwayTeam")
    reason = (F.when(F.coalesce(div, F.lit("")) == "", F.lit("missing league"))
              .when(F.coalesce(home, F.lit("")) == "", F.lit("missing home club"))
              .when(F.coalesce(away, F.lit("")) == "", F.lit("missing away club"))
              .when(home == away, F.lit("same club on both sides"))
              .when(md.isNull(), F.lit("unreadable date"))
              .when(~F.coalesce((F.col("FTHG").isNull() & F.col("FTAG").isNull())
                                | ((F.col("FTHG") >= 0) & (F.col("FTAG") >= 0)), F.lit(False)),
                    F.lit("invalid goals")))
    checked = rows.withColumn("_reason", reason).withColumn("_md", md)
    valid = checked.where(F.col("_reason").isNull()).select(
        "row_id", F.col("_md").alias("match_date"), div.alias("div"), F.col("Season").alias("season"),
        home.alias("home_team"), away.alias("away_team"), F.col("FTHG").alias("fthg"),
        F.col("FTAG").alias("ftag"), normalised_result("FTR").alias("ftr"), "loaded_at")
    quarantine = checked.where(F.col("_reason").isNotNull()).select(
        "row_id", F.col("_reason").alias("reason"))
    return valid, quarantine


def ingest_feed(rows: DataFrame, valid_path: str, quarantine_path: str) -> tuple[int, int]:
    """Validate feed lines and write valid and quarantined lines as two tables.

    The valid table is partitioned by league so later jobs prune by league.
    Returns the two line counts read back from the written tables.
    """
    valid, quarantine = validate_feed(rows)
    valid.write.mode("overwrite").partitionBy("div").parquet(valid_path)
    quarantine.write.mode("overwrite").parquet(quarantine_path)
    spark = rows.sparkSession
    return (spark.read.parquet(valid_path).count(), spark.read.parquet(quarantine_path).count())


def ingest_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, validated match lines; invalid lines go to a quarantine table.

    Both tables are written under the session's work folder; the valid
    lines are returned from the written table.
    """
    rows = read_table(spark, folder, "match_rows")
    base = scratch_path(spark, "ingest")
    ingest_feed(rows, f"{base}/valid", f"{base}/quarantine")
    cols = ["row_id", "match_date", "div", "season", "home_team", "away_team", "fthg", "ftag", "ftr",
            "loaded_at"]
    return spark.read.parquet(f"{base}/valid").select(*cols)


UPSERT_PAYLOAD = ["row_id", "source_file", "Season", "Div", "Date", "HomeTeam", "AwayTeam", "FTHG",
                  "FTAG", "FTR", "HS"]


def latest_match_table(spark: SparkSession, root: str) -> LatestTable:
    """The merge target holding the latest delivery of each match."""
    return LatestTable(spark, root, MATCH_KEY, ["loaded_at", "row_id"],
                       [c for c in UPSERT_PAYLOAD if c not in MATCH_KEY and c != "row_id"])


def upsert_latest_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a match table keyed by match; the latest delivery wins.

    Original season files are merged first and re-sent files after, as two
    merges into the same target, which is what a daily loader does; the
    merge is idempotent, so the batching does not change the result.
    """
    rows = read_table(spark, folder, "match_rows")
    table = latest_match_table(spark, scratch_path(spark, "matches"))
    resend = F.col("source_file").endswith("_resend.csv")
    table.merge(rows.where(~resend))
    table.merge(rows.where(resend))
    cols = ["row_id", "source_file", "loaded_at", "Season", "Div", "Date", "HomeTeam", "AwayTeam",
            "FTHG", "FTAG", "FTR", "HS", "lines_seen"]
    return table.read().select(*cols)
