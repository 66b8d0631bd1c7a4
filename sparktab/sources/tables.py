"""Declared-schema readers and writers for the match feed and training logs.

Every table is read with its schema declared up front: inference is slow on
large inputs and guesses wrong on feed text (``15:00`` would become a
timestamp).  Parquet readers still prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_STATS = ["HS", "AS", "HST", "AST", "HC", "AC", "HF", "AF", "HY", "AY", "HR", "AR"]

MATCH_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("Season", T.StringType()),
        T.StructField("Div", T.StringType()),
        T.StructField("Date", T.StringType()),
        T.StructField("Time", T.StringType()),
        T.StructField("HomeTeam", T.StringType()),
        T.StructField("AwayTeam", T.StringType()),
        T.StructField("FTHG", T.IntegerType()),
        T.StructField("FTAG", T.IntegerType()),
        T.StructField("FTR", T.StringType()),
        T.StructField("HTHG", T.IntegerType()),
        T.StructField("HTAG", T.IntegerType()),
        T.StructField("HTR", T.StringType()),
        T.StructField("Referee", T.StringType()),
    ]
    + [T.StructField(s, T.IntegerType()) for s in _STATS]
)

LEAGUES_SCHEMA = T.StructType(
    [
        T.StructField("league", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("tier", T.IntegerType()),
    ]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("params", T.StringType()),
        T.StructField("classes", T.ArrayType(T.StringType())),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)

FOLD_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("trial", T.IntegerType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("train_rows", T.LongType()),
        T.StructField("test_rows", T.LongType()),
        T.StructField("metric", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("train_score", T.DoubleType()),
        T.StructField("test_score", T.DoubleType()),
        T.StructField("fit_seconds", T.DoubleType()),
    ]
)

BOOST_ROUNDS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("iteration", T.IntegerType()),
        T.StructField("learn_loss", T.DoubleType()),
        T.StructField("passed_ms", T.LongType()),
        T.StructField("remaining_ms", T.LongType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

MATCH_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("row_id", T.LongType()),
        T.StructField("y_true", T.StringType()),
        T.StructField("y_pred", T.StringType()),
        T.StructField("probs", T.ArrayType(T.DoubleType())),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "match_rows": MATCH_ROWS_SCHEMA,
    "leagues": LEAGUES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "fold_scores": FOLD_SCORES_SCHEMA,
    "boost_rounds": BOOST_ROUNDS_SCHEMA,
    "match_predictions": MATCH_PREDICTIONS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside ``folder`` (one parquet dataset each)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of a folder with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_match_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered season CSV files with the feed's declared schema.

    Empty cells become NULL.  The header must name the feed's columns in the
    schema's order, else the read fails; the load-time columns (``row_id``, ``source_file``, ``loaded_at``) are added
    by the caller when absent from the files.
    """
    feed_cols = [f for f in MATCH_ROWS_SCHEMA.fields
                 if f.name not in ("row_id", "source_file", "loaded_at")]
    return (spark.read.option("header", True)
            .option("enforceSchema", False)
            .option("mode", "PERMISSIVE")
            .schema(T.StructType(feed_cols))
            .csv(path))


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: list[str] | None = None) -> None:
    """Overwrite a table at ``path`` (parquet by default, CSV with header)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def store_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` and return what was stored, so later steps read it instead of computing it again."""
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
