"""The cleaned feature table: complete, one row per readable match, derived columns present, nothing learned from test lines."""

from pyspark.sql import functions as F
from sparktab.plans import feature_table


def test_test_lines_do_not_change_training_features(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/match_rows.parquet")
    before = feature_table.build_feature_table(rows)
    test_ids = before.where("split = 'test'").select(F.col("row_id").alias("_id"))
    changed = rows.join(test_ids, rows["row_id"] == F.col("_id"), "left").select(
        *[F.when(F.col("_id").isNotNull(), F.lit(v)).otherwise(F.col(c)).alias(c) if (v := {"HS": 99, "AC": 77, "FTR": "A"}.get(c)) else c
          for c in rows.columns])
    after = feature_table.build_feature_table(changed)
    train, again = (t.where("split = 'train'") for t in (before, after))
    assert train.count() == again.count() > 0 and train.exceptAll(again).isEmpty()
    assert not before.exceptAll(after).isEmpty()
