"""Compare, tune and select on a few small families, and the laws of the backtests."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sparktab.models.base import Classifier
from sparktab.operators.dedupe import current_lines
from sparktab.plans import backtests


def test_suspect_labels_laws(spark, sf_small):
    out = backtests.suspect_league_labels(spark, sf_small).toPandas()
    matches = current_lines(spark.read.parquet(f"{sf_small}/match_rows.parquet"))
    assert len(out) == matches.count() == out["row_id"].nunique()
    assert ((out["league_probability"] >= 0) & (out["league_probability"] <= out["predicted_probability"]) & (out["predicted_probability"] <= 1)).all()
    assert (out["suspect"] == (out["predicted"] != out["league"])).all()
    assert 1 - out["suspect"].mean() > out["league"].value_counts(normalize=True).max()
    sizes = out.groupby(["league", "fold"]).size().unstack(fill_value=0)
    assert (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1


def test_later_seasons_don_t_change_earlier_rows(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/match_rows.parquet")
    late = F.col("Season").isin("23-24", "24-25", "2023-24", "2024-25")
    lines.withColumn("FTHG", F.when(late, 9).otherwise(F.col("FTHG"))).write.parquet(str(tmp_path / "match_rows.parquet"))
    before, after = (backtests.season_backtest(spark, f).orderBy("season").collect() for f in (sf_small, str(tmp_path)))
    assert [r for r in before if r.season < 2023] == [r for r in after if r.season < 2023]
    rows = sum(r.test_rows for r in before)
    assert sum(r.accuracy * r.test_rows for r in before) / rows > sum(r.majority_accuracy * r.test_rows for r in before) / rows
