"""Leak-free and encoded match tables, and what is wrong in the feed, against SQL and their laws."""

import pytest
from pyspark.sql import functions as F

from sparktab.plans import corrections, evaluation, model_table
from sparktab.plans.common import predicted_ids
from tests.oracle import assert_same, duck

CASES = [
    (corrections.feed_corrections, corrections.FEED_CORRECTIONS_SQL, ["row_id", "column_name"]),
    (corrections.contradictory_matches, corrections.CONTRADICTORY_MATCHES_SQL, ["row_id", "rule"]),
    (corrections.strength_before_match, corrections.STRENGTH_BEFORE_MATCH_SQL, ["row_id"]),
    (evaluation.champion_scores_by_league, evaluation.CHAMPION_SCORES_BY_LEAGUE_SQL, ["league"]),
    (evaluation.blended_predictions, evaluation.BLENDED_PREDICTIONS_SQL, ["row_id"]),
    (corrections.feature_drift_by_season, corrections.FEATURE_DRIFT_BY_SEASON_SQL, ["season", "feature"]),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql, key):
    assert_same(job(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}"), sql, key=key)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_leak_free_table_matches_sql(spark, data_root, folder):
    con = duck(f"{data_root}/{folder}")
    stated = con.execute(model_table.LEAK_FREE_MATCH_TABLE_SQL + " LIMIT 0").fetchdf().columns
    table = model_table.leak_free_match_table(spark, f"{data_root}/{folder}")
    assert len(table.columns) == 46
    assert_same(table.select(*stated), con, model_table.LEAK_FREE_MATCH_TABLE_SQL, key=["row_id"])


def test_test_matches_change_no_training_row(spark, sf_small):
    rows, tests = spark.read.parquet(f"{sf_small}/match_rows.parquet"), predicted_ids(spark, sf_small)
    before = model_table.build_leak_free_table(rows, tests)
    ids = before.where("split = 'test'").select("row_id", F.lit(True).alias("changed"))
    altered = rows.join(ids, "row_id", "left").withColumns({"FTR": F.when(F.col("changed"), "A").otherwise(F.col("FTR")), "HS": F.when(F.col("changed"), 99).otherwise(F.col("HS"))})
    after = model_table.build_leak_free_table(altered.select(*rows.columns), tests)
    assert before.where("split = 'train'").exceptAll(after.where("split = 'train'")).isEmpty()
    assert not before.exceptAll(after).isEmpty()


def test_encoded_columns_are_scaled_on_training_rows(spark, sf_small):
    matrix = model_table.encoded_feature_matrix(spark, sf_small)
    assert len(matrix.columns) == 48 and matrix.columns[-3:] == [f"Match_Time_Category_{c}" for c in ("Evening", "Morning", "Unknown")]
    numbers = matrix.columns[3:-3]
    found = matrix.where("split = 'train'").agg(*[F.avg(c) for c in numbers], *[F.stddev_pop(c) for c in numbers]).first()
    assert all(abs(m) < 1e-6 and min(abs(d), abs(d - 1)) < 1e-6 for m, d in zip(found[:42], found[42:]))
    assert matrix.dropna().count() == matrix.count() > 0


def test_a_category_of_test_rows_only_fails(spark):
    table = spark.createDataFrame([(1, "train", "a", "Morning", 1.0), (2, "train", "b", "Evening", 2.0), (3, "test", "a", "Unknown", 2.0)],
                                  ["row_id", "split", "League_Division", "Match_Time_Category", "Home_Shots"])
    with pytest.raises(Exception, match="unseen category"):
        model_table.encode_table(table).collect()
