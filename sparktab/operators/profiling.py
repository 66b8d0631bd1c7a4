"""Label profiles: class counts and shares, imbalance rating, split drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Imbalance verdict thresholds on largest / smallest class count.
SEVERE_RATIO = 10
MODERATE_RATIO = 3
# Split drift verdict thresholds on the largest share gap, in points.
EXCELLENT_GAP = 1
ACCEPTABLE_GAP = 3


def class_distribution(df: DataFrame, label: str, count_as: str = "matches") -> DataFrame:
    """Rows per class, percentage of all rows and position (largest first).

    The per-class aggregate has one row per class, so the window that adds
    the total and the positions runs over a tiny table.
    """
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(
        F.count(F.lit(1)).alias(count_as))
    total = F.sum(count_as).over(Window.partitionBy(F.lit(1)))
    pos = F.row_number().over(Window.orderBy(F.desc(count_as), F.asc(label)))
    return counts.select(label, count_as, (F.lit(100.0) * F.col(count_as) / total).alias("pct"),
                         pos.cast("int").alias("position"))


def class_imbalance(counts: DataFrame, label: str, count: str) -> DataFrame:
    """Largest and smallest class, their ratio and a verdict, from class counts."""
    agg = counts.agg(
        F.min_by(F.struct(F.col(label), F.col(count)), F.struct(-F.col(count), F.col(label))).alias("big"),
        F.min_by(F.struct(F.col(label), F.col(count)), F.struct(F.col(count), F.col(label))).alias("small"))
    ratio = F.col("big")[count].cast("double") / F.col("small")[count].cast("double")
    verdict = (F.when(ratio > SEVERE_RATIO, F.lit("severe"))
               .when(ratio > MODERATE_RATIO, F.lit("moderate")).otherwise(F.lit("balanced")))
    return agg.select(F.col("big")[label].alias("largest_class"),
                      F.col("big")[count].cast("long").alias("largest_count"),
                      F.col("small")[label].alias("smallest_class"),
                      F.col("small")[count].cast("long").alias("smallest_count"),
                      ratio.alias("ratio"), verdict.alias("verdict"))


def distinct_classes(df: DataFrame, label: str) -> DataFrame:
    """Sorted classes with a 0-based index, the class count and the multiclass flag."""
    d = df.where(F.col(label).isNotNull()).select(label).distinct()
    idx = F.row_number().over(Window.orderBy(label)) - 1
    k = F.count(F.lit(1)).over(Window.partitionBy(F.lit(1)))
    return d.select(label, idx.cast("int").alias("class_index"), k.cast("int").alias("k"),
                    (k > 2).alias("multiclass"))


def split_audit(df: DataFrame, label: str, split: str, train: str = "train",
                test: str = "test") -> DataFrame:
    """Class shares per split, their gap in points, the largest gap and a verdict.

    A class absent from one split counts as 0% there.
    """
    counts = (df.groupBy(label).agg(
        F.count_if(F.col(split) == train).alias("train_count"),
        F.count_if(F.col(split) == test).alias("test_count")))
    whole = Window.partitionBy(F.lit(1))
    tr_n = F.sum("train_count").over(whole)
    te_n = F.sum("test_count").over(whole)
    pct = counts.select(
        label, "train_count", "test_count",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("train_count"), tr_n), F.lit(0.0)).alias("train_pct"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("test_count"), te_n), F.lit(0.0)).alias("test_pct"))
    gap = pct.withColumn("gap", F.abs(F.col("train_pct") - F.col("test_pct")))
    mx = F.max("gap").over(whole)
    verdict = (F.when(F.col("max_gap") < EXCELLENT_GAP, F.lit("excellent"))
               .when(F.col("max_gap") < ACCEPTABLE_GAP, F.lit("acceptable")).otherwise(F.lit("alert")))
    return gap.withColumn("max_gap", mx).withColumn("verdict", verdict)
