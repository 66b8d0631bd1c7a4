"""Streaming jobs over a table folder, run to completion with fresh targets.

Each job streams the folder's table with an available-now trigger, so it
processes everything present and stops; the merged table and the stream's
checkpoint go to new sub-folders of the session's shared work folder.
Re-running the library functions in ``sparktab.streaming.feed`` with the
same target and checkpoint paths resumes instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktab.plans.features import MATCH_DATE_SQL_EXPR
from sparktab.session import scratch_path
from sparktab.streaming import feed as S


def incremental_match_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest line per match key, with the number of lines seen, from the streamed feed."""
    return S.ingest_latest_matches(spark, folder, scratch_path(spark, "latest-matches"),
                                   scratch_path(spark, "latest-matches-ckpt"))


def daily_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines loaded per UTC day and league, and how many were over 30 days late."""
    return S.load_counts_stream(spark, folder, scratch_path(spark, "load-counts"),
                                scratch_path(spark, "load-counts-ckpt"))


def training_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Each boosting run's latest state from the streamed round logs."""
    return S.monitor_training_stream(spark, folder, scratch_path(spark, "training-monitor"),
                                     scratch_path(spark, "training-monitor-ckpt"))


INCREMENTAL_MATCH_INGEST_SQL = """
SELECT row_id, loaded_at, FTHG, FTR, lines_seen FROM (
  SELECT row_id, loaded_at, FTHG, FTR,
         row_number() OVER (PARTITION BY Div, Season, Date, HomeTeam, AwayTeam
                            ORDER BY loaded_at DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY Div, Season, Date, HomeTeam, AwayTeam) AS lines_seen
  FROM match_rows)
WHERE rn = 1
"""

DAILY_LOAD_COUNTS_SQL = f"""
WITH d AS (
  SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(loaded_at) / 86400) AS INTEGER) AS DATE) AS load_day,
         Div, {MATCH_DATE_SQL_EXPR} AS md
  FROM match_rows)
SELECT load_day, Div, count(*) AS lines,
       count(*) FILTER (WHERE md IS NOT NULL AND load_day - md > 30) AS late_lines
FROM d GROUP BY load_day, Div
"""

TRAINING_MONITOR_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, iteration
                               ORDER BY logged_at DESC, learn_loss ASC) AS rn,
         count(*) OVER (PARTITION BY run_id, iteration) AS n
  FROM boost_rounds)
SELECT run_id, count(*) AS rounds, max(iteration) AS last_iteration,
       arg_max(learn_loss, iteration) AS last_loss, arg_max(remaining_ms, iteration) AS remaining_ms,
       count(*) FILTER (WHERE n > 1) AS resumed_rounds, max(logged_at) AS last_logged_at
FROM ranked WHERE rn = 1 GROUP BY run_id
"""
