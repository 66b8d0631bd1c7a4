"""Structured Streaming jobs over the match feed and the boosting logs.

Every job reads its table folder with the file source, so progress (which
files were read in which micro-batch) lives in the query's checkpoint.  A
restarted query resumes from the last committed batch; a batch that was
running when the query died is replayed with the same batch id, and the
sinks below write each batch id to its own version, so a replay overwrites
rather than adds.  No watermark is set: late lines are never dropped.

* ``ingest_latest_matches`` merges each batch into a ``LatestTable`` (one
  row per match key, the newest delivery wins, ``lines_seen`` counts).
* ``load_counts_stream`` keeps a streaming aggregate per UTC load day and
  league in the state store and rewrites the small result table each batch.
* ``monitor_training_stream`` keeps the newest line per (run, iteration)
  in a ``LatestTable``; the per-run summary is a batch aggregate over it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparktab.functions.dates import parse_match_date
from sparktab.operators.merge import LatestTable
from sparktab.sources.tables import SCHEMAS, table_path

MATCH_KEY = ["Div", "Season", "Date", "HomeTeam", "AwayTeam"]


def read_table_stream(spark: SparkSession, folder: str, name: str,
                      max_files_per_trigger: int | None = None,
                      pattern: str | None = None) -> DataFrame:
    """Stream the parquet files of table ``name`` found in ``folder`` (declared schema).

    The table is a file or a folder of part files.  When ``folder`` itself
    holds the table's files, as a landing folder does, pass
    ``pattern="*.parquet"``.  New files are picked up as they appear and each
    file is read in exactly one micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        return reader.option("pathGlobFilter", pattern).parquet(folder)
    path = table_path(folder, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # a plain path to a single file is refused, a pattern isn't


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------ latest matches
def match_latest_table(spark: SparkSession, target: str) -> LatestTable:
    return LatestTable(spark, target, key=MATCH_KEY, order=["loaded_at", "row_id"],
                       payload=["FTHG", "FTR"], id_col="row_id", count_as="lines_seen")


def ingest_latest_matches(spark: SparkSession, source_folder: str, target: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the feed stream until no input is left and return the latest-match table.

    ``target`` holds the merged table and ``checkpoint`` the stream's
    progress; calling this again with the same paths resumes where the last
    run stopped and only merges files that were not committed yet.
    """
    table = match_latest_table(spark, target)
    stream = read_table_stream(spark, source_folder, "match_rows", max_files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: table.merge(batch, version=int(batch_id)))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    _run(query)
    return table.read().select("row_id", "loaded_at", "FTHG", "FTR", "lines_seen")


# ------------------------------------------------------------ load counts
def load_counts(lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Lines per UTC load day and league, and those whose match is over ``late_days`` older."""
    day = utc_day("loaded_at")
    late = F.datediff(day, parse_match_date("Date")) > late_days
    return (lines.groupBy(day.alias("load_day"), "Div")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, True)).alias("late_lines")))


def load_counts_stream(spark: SparkSession, source_folder: str, target: str, checkpoint: str,
                       late_days: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed into per-day, per-league counts kept in the state store.

    Each micro-batch rewrites ``target/v=<batch id>`` with the complete
    (small: days x leagues) result and the newest version is returned.
    """
    stream = read_table_stream(spark, source_folder, "match_rows", max_files_per_trigger)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/v={int(batch_id)}")

    query = (load_counts(stream, late_days).writeStream
             .outputMode("complete")
             .foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    _run(query)
    versions = spark.read.parquet(target).select(F.max("v")).first()[0]
    return spark.read.parquet(f"{target.rstrip('/')}/v={versions}").select(
        "load_day", "Div", F.col("lines").cast("long"), F.col("late_lines").cast("long"))


# ------------------------------------------------------------ training monitor
def round_latest_table(spark: SparkSession, target: str) -> LatestTable:
    return LatestTable(spark, target, key=["run_id", "iteration"], order=["logged_at", "_neg_loss"],
                       payload=["learn_loss", "remaining_ms"], id_col=None,
                       count_as="lines_seen")


def _with_order(rounds: DataFrame) -> DataFrame:
    # Ties on logged_at go to the smaller loss, so the loss is negated for a max.
    return rounds.withColumn("_neg_loss", -F.col("learn_loss"))


def training_state(latest: DataFrame) -> DataFrame:
    """Per run: rounds, last iteration with its loss and time left, resumed rounds, last log time."""
    last = F.max(F.struct("iteration", "learn_loss", "remaining_ms")).alias("_last")
    return (latest.groupBy("run_id")
            .agg(F.count(F.lit(1)).alias("rounds"), last,
                 F.count(F.when(F.col("lines_seen") > 1, True)).alias("resumed_rounds"),
                 F.max("logged_at").alias("last_logged_at"))
            .select("run_id", F.col("rounds").cast("long"),
                    F.col("_last.iteration").alias("last_iteration"),
                    F.col("_last.learn_loss").alias("last_loss"),
                    F.col("_last.remaining_ms").alias("remaining_ms"),
                    F.col("resumed_rounds").cast("long"), "last_logged_at"))


def monitor_training_stream(spark: SparkSession, source_folder: str, target: str,
                            checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream boosting logs into the newest line per (run, iteration) and summarise per run."""
    table = round_latest_table(spark, target)
    stream = _with_order(read_table_stream(spark, source_folder, "boost_rounds",
                                             max_files_per_trigger))
    query = (stream.writeStream
             .foreachBatch(lambda batch, batch_id: table.merge(batch, version=int(batch_id)))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    _run(query)
    return training_state(table.read())
