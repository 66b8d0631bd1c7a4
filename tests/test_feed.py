import pytest
from pyspark.sql import functions as F

from sparktab.operators.merge import LatestTable
from sparktab.plans import feed
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table
from tests.oracle import assert_same, duck

CASES = [
    (feed.drop_exact_repeats, feed.DROP_EXACT_REPEATS_SQL, ["row_id"]),
    (feed.feed_delivery_audit, feed.FEED_DELIVERY_AUDIT_SQL, ["source_file"]),
    (feed.late_arrivals_by_league, feed.LATE_ARRIVALS_BY_LEAGUE_SQL, ["Div", "Season"]),
    (feed.ingest_match_feed, feed.INGEST_MATCH_FEED_SQL, ["row_id"]),
    (feed.upsert_latest_matches, feed.UPSERT_LATEST_MATCHES_SQL, ["row_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_job_matches_sql(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, key=key)


def test_quarantine_reasons(spark):
    rows = spark.createDataFrame(
        [(1, "L", "A", "B", "01/02/03", 1, 0, "H"),
         (2, " ", "A", "B", "01/02/03", 1, 0, "H"),
         (3, "L", "A", "A ", "01/02/03", 1, 0, "H"),
         (4, "L", "A", "B", "31/02/03", 1, 0, "H"),
         (5, "L", "A", "B", "01/02/03", 1, None, "H"),
         (6, "L", "A", "B", "01/02/03", None, None, None)],
        "row_id long, Div string, HomeTeam string, AwayTeam string, Date string, FTHG int, FTAG int, FTR string",
    ).withColumn("Season", F.lit("02-03")).withColumn("loaded_at", F.current_timestamp())
    valid, quarantine = feed.validate_feed(rows)
    assert sorted(r.row_id for r in valid.collect()) == [1, 6]
    reasons = {r.row_id: r.reason for r in quarantine.collect()}
    assert reasons == {2: "missing league", 3: "same club on both sides", 4: "unreadable date",
                       5: "invalid goals"}


def test_merge_is_idempotent_and_batch_independent(spark, odd_dir):
    rows = read_table(spark, odd_dir, "match_rows")
    one = feed.latest_match_table(spark, scratch_path(spark, "one"))
    one.merge(rows)
    many = feed.latest_match_table(spark, scratch_path(spark, "many"))
    for part in range(3):
        many.merge(rows.where(F.col("row_id") % 3 == part))
    many.merge(rows.where(F.col("row_id") % 2 == 0))  # a replay of lines already applied
    a = sorted(tuple(r) for r in one.read().select("row_id", "lines_seen", "FTR").collect())
    b = sorted(tuple(r) for r in many.read().select("row_id", "lines_seen", "FTR").collect())
    assert a == b
    # Re-running a committed version after a failure rewrites the same state.
    v = many.latest_version()
    many.merge(rows.where(F.col("row_id") % 2 == 0), version=v)
    c = sorted(tuple(r) for r in many.read().select("row_id", "lines_seen", "FTR").collect())
    assert c == a


def test_latest_table_empty_root_raises(spark):
    t = LatestTable(spark, scratch_path(spark, "empty"), ["k"], ["o"], ["v"])
    with pytest.raises(ValueError):
        t.read()
