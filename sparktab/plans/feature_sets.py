"""Export the prepared feature sets as train and test tables.

Six sets are written under one root, each partitioned by ``split`` and
keyed by ``row_id``:

* ``original``     - the numeric columns as delivered;
* ``processed``    - the kick-off category one-hot encoded (first category
  dropped) and the numeric columns standardized, both learned on training
  lines;
* ``labels``       - the league and its 0-based code;
* ``selected``     - the standardized columns of the ten best ANOVA features;
* ``principal``    - the leading principal components reaching 95% of the
  variance;
* ``discriminant`` - the linear discriminant components (only with more
  than two leagues).

Every line is in every set: missing numbers are filled with the medians of the
training lines in all sets but ``original``.
The jobs return one row per written set and split with its rows and
columns, read back from the files.  ``export_feature_sets`` splits the
feed by the prediction log; ``prepare_model_sets`` first builds the cleaned
feature table and splits it 70/30 by league with a seed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparktab.functions.features import time_of_day
from sparktab.operators import encoding as E
from sparktab.operators import reduction as R
from sparktab.operators import selection as S
from sparktab.operators.cleaning import MedianImputer, assert_complete
from sparktab.plans.common import predicted_ids, with_split
from sparktab.plans.feature_table import build_feature_table
from sparktab.plans.preparation import NUMERIC_FEATURES, PCA_VARIANCE, SELECTED_FEATURES
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table, store_and_read, write_table


def numeric_columns(df: DataFrame) -> list[str]:
    """All columns of numbers but the line's id."""
    return [f.name for f in df.schema if isinstance(f.dataType, T.NumericType) and f.name != "row_id"]


def build_feature_sets(lines: DataFrame, features: list[str] = NUMERIC_FEATURES, selected: int = SELECTED_FEATURES,
                       share: float = PCA_VARIANCE) -> dict[str, DataFrame]:
    """The six sets of ``features`` for ``lines`` carrying ``split`` (train / test), fitted on the train side."""
    keep = ["row_id", "split"]
    sets: dict[str, DataFrame] = {"original": lines.select(*keep, *features)}

    imputer = MedianImputer(features).fit(lines.where(F.col("split") == "train"))
    lines = imputer.transform(lines).fillna(0.0, subset=features)  # a feature without any training value
    if "time_category" not in lines.columns:
        lines = lines.withColumn("time_category", time_of_day("Time"))
    train = lines.where(F.col("split") == "train")
    onehot = E.OneHotEncoder("time_category").fit(train)
    scaler = E.Standardizer(features).fit(train)
    sets["processed"] = lines.select(
        *keep, *[c.alias(n) for n, c in onehot.columns().items()],
        *[scaler.column(c).alias(c) for c in features])

    codec = E.LabelCodec("Div").fit(train)
    sets["labels"] = lines.select(*keep, "Div", codec.encode().alias("label_index"))

    table = S.anova_table(train, features, "Div")
    top = [name for name, _, _ in S.top_k_features(table, features, selected)]
    sets["selected"] = lines.select(*keep, *[scaler.column(c).alias(c) for c in top])

    pca = R.PCAFit(features).fit(train)
    m = pca.components_for(share)
    sets["principal"] = R.project(lines, keep, pca.scaler, pca.components[:, :m], "PC")

    k = len(codec.classes)
    if k > 2:
        _, axes, lda_scaler = R.discriminant_axes(train.where(F.col("Div").isNotNull()), features, "Div")
        sets["discriminant"] = R.project(lines, keep, lda_scaler, axes[:, :min(k - 1, len(features))], "LD")
    return sets


def write_feature_sets(spark: SparkSession, sets: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each set under ``root/<name>`` partitioned by split; report rows and columns read back."""
    root = root.rstrip("/")
    report = None
    for name, df in sets.items():
        write_table(df, f"{root}/{name}", partition_by=["split"])
        back = spark.read.parquet(f"{root}/{name}")
        width = len(back.columns) - 1
        part = back.groupBy("split").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("feature_set"), "split", "rows", F.lit(width).alias("columns"))
        report = part if report is None else report.unionByName(part)
    return report


def export_feature_sets(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Six sets of the feed's lines, split by the prediction log (test = predicted lines).

    Lines are joined with the log once, and stored with the columns that the sets need.
    """
    rows = read_table(spark, folder, "match_rows").select("row_id", "Div", "Time", *NUMERIC_FEATURES)
    lines = store_and_read(with_split(rows, predicted_ids(spark, folder)), scratch_path(spark, "split-lines"))
    return write_feature_sets(spark, build_feature_sets(lines), root or scratch_path(spark, "feature-sets"))


def prepare_model_sets(spark: SparkSession, folder: str, root: str | None = None,
                       test_size: float = 0.3, seed: int = 42) -> DataFrame:
    """Clean the feed, split it 70/30 by league (seeded), and export the six sets of the cleaned lines.

    The cleaned table is written once to the work folder, so the several
    fits and the six writes read it instead of re-deriving it.  A missing cell
    in it fails the job before any set is written.
    """
    cleaned = build_feature_table(read_table(spark, folder, "match_rows"), test_size, seed)
    lines = store_and_read(cleaned, scratch_path(spark, "cleaned-matches"))
    assert_complete(lines)
    return write_feature_sets(spark, build_feature_sets(lines, numeric_columns(lines)), root or scratch_path(spark, "model-sets"))
