"""Streaming jobs: equal to their SQL statements, and restarts neither lose nor repeat lines."""

import os

import pytest

from sparktab.plans import streams
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table
from sparktab.streaming import feed as S
from tests.oracle import assert_same, duck

CASES = [
    (streams.incremental_match_ingest, streams.INCREMENTAL_MATCH_INGEST_SQL, ["row_id"]),
    (streams.daily_load_counts, streams.DAILY_LOAD_COUNTS_SQL, ["load_day", "Div"]),
    (streams.training_monitor, streams.TRAINING_MONITOR_SQL, ["run_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_stream_job_matches_sql(spark, data_root, job, sql, key, which):
    folder = os.path.join(data_root, which)
    assert_same(job(spark, folder), duck(folder), sql, key=key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_job_reads_tables_of_several_files(spark, odd_dir, job, sql, key):
    folder = scratch_path(spark, "part-files")
    for name in ("match_rows", "boost_rounds"):
        read_table(spark, odd_dir, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert_same(job(spark, folder), duck(odd_dir), sql, key=key)


def test_restart_resumes_without_double_counting(spark, odd_dir):
    # Deliver the feed as two files; the second arrives after the first run stopped.
    rows = read_table(spark, odd_dir, "match_rows")
    first = rows.where("row_id % 2 = 0")
    second = rows.where("row_id % 2 = 1")
    target, ckpt = scratch_path(spark, "latest"), scratch_path(spark, "latest-ckpt")
    feed_dir = scratch_path(spark, "feed-dir")
    first.coalesce(1).write.parquet(f"{feed_dir}/a")
    second.coalesce(1).write.parquet(f"{feed_dir}/b")
    landing = scratch_path(spark, "landing")
    spark.read.parquet(f"{feed_dir}/a").coalesce(1).write.parquet(landing)

    def run():
        table = S.match_latest_table(spark, target)
        q = (S.read_table_stream(spark, landing, "match_rows", pattern="*.parquet").writeStream
             .foreachBatch(lambda b, i: table.merge(b, version=int(i)))
             .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()
        assert q.exception() is None
        return table.read()

    run()
    spark.read.parquet(f"{feed_dir}/b").coalesce(1).write.mode("append").parquet(landing)
    resumed = run().select("row_id", "loaded_at", "FTHG", "FTR", "lines_seen")
    assert_same(resumed, duck(odd_dir), streams.INCREMENTAL_MATCH_INGEST_SQL, key=["row_id"])
