import math

import pytest
from sparktab.operators.profiling import class_imbalance
from sparktab.plans import profiling
from tests.oracle import assert_same, duck

CASES = [
    (profiling.class_distribution, profiling.CLASS_DISTRIBUTION_SQL, ["Div"]),
    (profiling.class_imbalance, profiling.CLASS_IMBALANCE_SQL, None),
    (profiling.distinct_classes, profiling.DISTINCT_CLASSES_SQL, ["Div"]),
    (profiling.split_audit, profiling.SPLIT_AUDIT_SQL, ["Div"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_profile_matches_sql(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, key=key)


def test_imbalance_verdicts(spark):
    for ratio, verdict in [(3, "balanced"), (10, "moderate"), (10.5, "severe")]:
        df = spark.createDataFrame([("a", float(ratio) * 2), ("b", 2.0)], "c string, n double")
        assert class_imbalance(df, "c", "n").first().verdict == verdict


def test_stratified_split_is_stored_with_the_lines(spark, odd_dir, tmp_path):
    path = str(tmp_path / "lines")
    out = profiling.stratified_split(spark, odd_dir, path)
    stored = spark.read.parquet(path)
    assert {"Div", "HomeTeam", "split"} <= set(stored.columns)
    assert stored.select("row_id", "split").exceptAll(out).isEmpty() and stored.count() == out.count()
