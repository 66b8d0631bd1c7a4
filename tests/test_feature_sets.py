"""Exported feature sets: every set written, split sizes agree with the prediction log."""

from pyspark.sql import functions as F

from sparktab.operators import reduction as R
from sparktab.plans import feature_sets
from sparktab.plans.common import predicted_ids
from sparktab.session import scratch_path


def test_export_round_trip(spark, sf_small):
    root = scratch_path(spark, "sets")
    report = feature_sets.export_feature_sets(spark, sf_small, root).toPandas()
    assert set(report["feature_set"]) == {"original", "processed", "labels", "selected", "principal",
                                          "discriminant"}
    rows = spark.read.parquet(f"{sf_small}/match_rows.parquet")
    test_n = rows.join(predicted_ids(spark, sf_small), "row_id", "left_semi").count()
    orig = report[report["feature_set"] == "original"].set_index("split")["rows"]
    assert orig["test"] == test_n and orig["train"] == rows.count() - test_n
    assert (report.groupby("feature_set")["rows"].sum() == rows.count()).all()  # no set loses a line
    selected = spark.read.parquet(f"{root}/selected")
    assert len(selected.columns) == 2 + 10
    # Standardized columns have mean 0 on the training side.
    proc = spark.read.parquet(f"{root}/processed").where("split = 'train'")
    assert abs(proc.agg(F.avg("HS")).first()[0]) < 1e-9


def test_prepare_model_sets_splits_cleaned_lines(spark, odd_dir):
    report = feature_sets.prepare_model_sets(spark, odd_dir).toPandas()
    assert {"original", "processed", "labels", "selected", "principal"} <= set(report["feature_set"])
    assert (report.loc[report["feature_set"] == "original", "columns"] > 30).all()  # derived columns too
    labels = report[report["feature_set"] == "labels"].set_index("split")["rows"]
    total = labels.sum()
    assert labels["test"] == -(-3 * total // 10)


def test_exported_sets_do_not_join_the_log_again(spark, sf_small, monkeypatch):
    seen = {}
    monkeypatch.setattr(feature_sets, "write_feature_sets", lambda spark, sets, root: seen.update(sets))
    feature_sets.export_feature_sets(spark, sf_small)
    assert len(seen) == 6
    assert not any("Join" in df._jdf.queryExecution().toString() for df in seen.values())


def test_projected_batches_equal_column_expressions(spark):
    df = spark.createDataFrame([(1, 1.0, 2), (2, 4.0, 1), (3, None, 5), (4, 0.5, 9)], "row_id long, a double, b int")
    pca = R.PCAFit(["a", "b"]).fit(df.where("a IS NOT NULL"))
    found = {r[0]: r[1:] for r in R.project(df, ["row_id"], pca.scaler, pca.components, "PC").collect()}
    for row in df.select("row_id", *[c.alias(n) for n, c in pca.projection(2).items()]).collect():
        assert found[row[0]] == (None, None) if row[0] == 3 else abs(found[row[0]][0] - row[1]) + abs(found[row[0]][1] - row[2]) < 1e-12
