"""Label profiling and sampling jobs over the match feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators import profiling as P
from sparktab.operators import sampling as S
from sparktab.operators.dedupe import current_lines
from sparktab.plans.clubs import CURRENT_LINES_SQL
from sparktab.plans.common import predicted_ids, training_lines, with_split
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table, store_and_read

CLASS_DISTRIBUTION_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}), c AS (SELECT Div, count(*) AS matches FROM cur GROUP BY Div)
SELECT Div, CAST(matches AS BIGINT) AS matches, 100.0 * matches / sum(matches) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY matches DESC, Div) AS INTEGER) AS position
FROM c
"""

CLASS_IMBALANCE_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}), c AS (SELECT Div, count(*) AS n FROM cur GROUP BY Div),
b AS (SELECT Div, n FROM c ORDER BY n DESC, Div LIMIT 1),
s AS (SELECT Div, n FROM c ORDER BY n, Div LIMIT 1)
SELECT b.Div AS largest_class, CAST(b.n AS BIGINT) AS largest_count, s.Div AS smallest_class,
       CAST(s.n AS BIGINT) AS smallest_count, b.n / s.n AS ratio,
       CASE WHEN b.n / s.n > 10 THEN 'severe' WHEN b.n / s.n > 3 THEN 'moderate' ELSE 'balanced' END
         AS verdict
FROM b, s
"""

DISTINCT_CLASSES_SQL = """
WITH d AS (SELECT DISTINCT Div FROM match_rows WHERE Div IS NOT NULL)
SELECT Div, CAST(row_number() OVER (ORDER BY Div) - 1 AS INTEGER) AS class_index,
       CAST(count(*) OVER () AS INTEGER) AS k, count(*) OVER () > 2 AS multiclass
FROM d
"""

SPLIT_AUDIT_SQL = """
WITH t AS (SELECT Div, row_id IN (SELECT row_id FROM match_predictions) AS is_test FROM match_rows),
c AS (SELECT Div, count(*) FILTER (WHERE NOT is_test) AS train_count,
             count(*) FILTER (WHERE is_test) AS test_count FROM t GROUP BY Div),
p AS (SELECT Div, CAST(train_count AS BIGINT) AS train_count, CAST(test_count AS BIGINT) AS test_count,
             coalesce(100.0 * train_count / nullif(sum(train_count) OVER (), 0), 0.0) AS train_pct,
             coalesce(100.0 * test_count / nullif(sum(test_count) OVER (), 0), 0.0) AS test_pct FROM c),
g AS (SELECT *, abs(train_pct - test_pct) AS gap FROM p)
SELECT *, max(gap) OVER () AS max_gap,
       CASE WHEN max(gap) OVER () < 1 THEN 'excellent' WHEN max(gap) OVER () < 3 THEN 'acceptable'
            ELSE 'alert' END AS verdict
FROM g
"""


def _current(spark: SparkSession, folder: str) -> DataFrame:
    return current_lines(read_table(spark, folder, "match_rows"), ["loaded_at", "row_id"])


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Matches per league over current lines, with percentage and position."""
    return P.class_distribution(_current(spark, folder), "Div", "matches")


def class_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """Largest to smallest league count over current lines, with a verdict."""
    counts = _current(spark, folder).groupBy("Div").agg(F.count(F.lit(1)).alias("n"))
    return P.class_imbalance(counts, "Div", "n")


def distinct_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted league labels with index, class count and multiclass flag."""
    return P.distinct_classes(read_table(spark, folder, "match_rows"), "Div")


def split_audit(spark: SparkSession, folder: str) -> DataFrame:
    """League shares among training lines and among predicted (test) lines."""
    rows = read_table(spark, folder, "match_rows").select("row_id", "Div")
    return P.split_audit(with_split(rows, predicted_ids(spark, folder)), "Div", "split")


def stratified_split(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """A reproducible 70/30 split of all lines that keeps each league's share.

    The lines are stored with their ``split`` at ``out_path`` (by default a
    new table in the work folder), for later stages to read.
    """
    split = S.stratified_split(read_table(spark, folder, "match_rows"), "Div", "row_id", 0.3, 42)
    return store_and_read(split, out_path or scratch_path(spark, "split-lines")).select("row_id", "split")


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Five shuffled stratified folds (seed 42) of the training lines."""
    rows = training_lines(spark, folder, ["row_id", "Div"])
    return S.stratified_folds(rows, "Div", "row_id", 5, 42).select("row_id", "fold")
