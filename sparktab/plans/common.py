"""Shared pieces of the jobs: the train/test split given by the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.sources.tables import read_table

# The fourteen numeric match features used for selection and reduction, in order.
NUMERIC_FEATURES = ["HS", "AS", "HST", "AST", "HC", "AC", "HF", "AF", "HY", "AY", "HR", "AR",
                    "FTHG", "FTAG"]

# Columns a model may never read: the label, line bookkeeping and identities.
EXCLUDED_FROM_FEATURES = ["Div", "source_file", "row_id", "loaded_at", "HomeTeam", "AwayTeam",
                          "Referee"]

# DuckDB: lines never predicted are the training lines.
TRAINING_LINES_SQL = """
SELECT * FROM match_rows WHERE row_id NOT IN (SELECT row_id FROM match_predictions)
"""


def predicted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct row ids that appear in the prediction log (the test lines)."""
    return read_table(spark, folder, "match_predictions").select("row_id").distinct()


def with_split(rows: DataFrame, test_ids: DataFrame, col: str = "split") -> DataFrame:
    """Mark each line ``test`` if its id is in ``test_ids``, else ``train``.

    A left join against the distinct ids (a shuffle on row_id for both sides,
    or a broadcast when the planner sees the ids are small).
    """
    marked = test_ids.select("row_id", F.lit(True).alias("_is_test"))
    return (rows.join(marked, "row_id", "left")
            .withColumn(col, F.when(F.col("_is_test"), F.lit("test")).otherwise(F.lit("train")))
            .drop("_is_test"))


def training_lines(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Lines of match_rows whose row_id is absent from the prediction log."""
    rows = read_table(spark, folder, "match_rows")
    if columns is not None:
        rows = rows.select(*columns)
    return rows.join(predicted_ids(spark, folder), "row_id", "left_anti")


def split_lines(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """All lines of match_rows with a ``split`` column from the prediction log."""
    rows = read_table(spark, folder, "match_rows")
    if columns is not None:
        rows = rows.select(*columns)
    return with_split(rows, predicted_ids(spark, folder))
