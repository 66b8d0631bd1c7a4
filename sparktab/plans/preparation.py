"""Preparation jobs: encoders, scaling, feature scores, selection, reduction.

Everything that is learned (categories, classes, means, deviations, scores,
components) is fitted on the training lines only - the lines that do not
appear in the prediction log - and then applied to all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.functions.features import time_of_day
from sparktab.operators import encoding as E
from sparktab.operators import reduction as R
from sparktab.operators import selection as S
from sparktab.operators.cleaning import MATCH_STATS
from sparktab.plans.common import NUMERIC_FEATURES, predicted_ids, training_lines, with_split
from sparktab.sources.tables import read_table

# How many features the selection step keeps, and the variance share PCA must reach.
SELECTED_FEATURES = 10
PCA_VARIANCE = 0.95
# Columns scaled by the standardization job.
SCALED_COLUMNS = ["FTHG", "FTAG", "HS", "AS", "HC", "AC"]

_TRAIN_SQL = "SELECT * FROM match_rows WHERE row_id NOT IN (SELECT row_id FROM match_predictions)"
_TIME_CAT_SQL = """CASE WHEN "Time" IS NULL THEN 'Unknown' WHEN "Time" < '12:00' THEN 'Morning'
                        WHEN "Time" < '18:00' THEN 'Afternoon' ELSE 'Evening' END"""

ONE_HOT_TIME_CATEGORY_SQL = f"""
SELECT row_id, CAST(cat = 'Evening' AS INTEGER) AS time_category_Evening,
       CAST(cat = 'Morning' AS INTEGER) AS time_category_Morning,
       CAST(cat = 'Unknown' AS INTEGER) AS time_category_Unknown
FROM (SELECT row_id, {_TIME_CAT_SQL} AS cat FROM match_rows)
"""

LABEL_CODES_SQL = f"""
WITH c AS (SELECT Div, CAST(row_number() OVER (ORDER BY Div) - 1 AS INTEGER) AS label_index
           FROM (SELECT DISTINCT Div FROM ({_TRAIN_SQL}) WHERE Div IS NOT NULL))
SELECT m.row_id, c.label_index, c.Div AS decoded FROM match_rows m JOIN c USING (Div)
"""

BINARIZE_LABELS_SQL = f"""
WITH c AS (SELECT Div AS class_name, CAST(row_number() OVER (ORDER BY Div) - 1 AS INTEGER) AS class_index
           FROM (SELECT DISTINCT Div FROM ({_TRAIN_SQL}) WHERE Div IS NOT NULL))
SELECT m.row_id, c.class_name, c.class_index, CAST(m.Div IS NOT DISTINCT FROM c.class_name AS INTEGER)
       AS indicator
FROM match_rows m, c WHERE (SELECT count(*) FROM c) > 2
"""

STANDARDIZE_FEATURES_SQL = (
    f"WITH s AS (SELECT "
    + ", ".join(f'avg("{c}") AS m_{c}, CASE WHEN coalesce(stddev_pop("{c}"), 0) = 0 THEN 1.0 '
                f'ELSE stddev_pop("{c}") END AS s_{c}' for c in SCALED_COLUMNS)
    + f" FROM ({_TRAIN_SQL})) SELECT m.row_id, "
    + ", ".join(f'(m."{c}" - s.m_{c}) / s.s_{c} AS z_{c}' for c in SCALED_COLUMNS)
    + " FROM match_rows m, s"
)

_COMPLETE = " AND ".join(f'"{c}" IS NOT NULL' for c in NUMERIC_FEATURES)

ANOVA_F_SQL = (
    f"WITH t AS (SELECT * FROM ({_TRAIN_SQL}) WHERE {_COMPLETE} AND Div IS NOT NULL), "
    "g AS (SELECT Div, count(*) AS n_c, "
    + ", ".join(f'avg("{c}") AS m_{c}, var_pop("{c}") AS v_{c}' for c in NUMERIC_FEATURES)
    + " FROM t GROUP BY Div), tot AS (SELECT sum(n_c) AS n, count(*) AS k, "
    + ", ".join(f"sum(n_c * m_{c}) / sum(n_c) AS gm_{c}" for c in NUMERIC_FEATURES)
    + " FROM g), f AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {i} AS position, "
        f"CASE WHEN sum(n_c * v_{c}) > 0 THEN (sum(n_c * (m_{c} - gm_{c}) ^ 2) / (max(k) - 1)) / "
        f"(sum(n_c * v_{c}) / (max(n) - max(k))) END AS f_score FROM g, tot"
        for i, c in enumerate(NUMERIC_FEATURES))
    + ")"
)

SELECT_TOP_FEATURES_SQL = f"""
{ANOVA_F_SQL}
SELECT feature, CAST(position AS INTEGER) AS position, f_score FROM (
  SELECT *, row_number() OVER (ORDER BY f_score DESC NULLS LAST, position) AS r FROM f)
WHERE r <= {SELECTED_FEATURES}
"""

PREPARATION_SPLIT_ROWS_SQL = """
SELECT CASE WHEN row_id IN (SELECT row_id FROM match_predictions) THEN 'test' ELSE 'train' END AS split,
       CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM match_rows GROUP BY 1
"""


def _time_category(rows: DataFrame) -> DataFrame:
    return rows.select("row_id", time_of_day("Time").alias("time_category"))


def one_hot_time_category(spark: SparkSession, folder: str) -> DataFrame:
    """Kick-off time category as 0/1 columns learned on training lines, first dropped."""
    rows = read_table(spark, folder, "match_rows").select("row_id", "Time")
    enc = E.OneHotEncoder("time_category").fit(
        _time_category(training_lines(spark, folder, ["row_id", "Time"])))
    return _time_category(rows).select("row_id", *[c.alias(n) for n, c in enc.columns().items()])


def label_codes(spark: SparkSession, folder: str) -> DataFrame:
    """League label coded 0..K-1 in sorted order, and decoded back."""
    codec = E.LabelCodec("Div").fit(training_lines(spark, folder, ["row_id", "Div"]))
    rows = read_table(spark, folder, "match_rows").select("row_id", "Div")
    idx = codec.encode()
    return rows.select("row_id", idx.alias("label_index"), codec.decode(idx).alias("decoded"))


def binarize_labels(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest indicators of every line against the training classes."""
    ovr = E.OneVsRest("Div").fit(training_lines(spark, folder, ["row_id", "Div"]))
    rows = read_table(spark, folder, "match_rows").select("row_id", "Div")
    return ovr.transform(rows, ["row_id"])


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Goals, shots and corners scaled by training means and population deviations."""
    sc = E.Standardizer(SCALED_COLUMNS).fit(training_lines(spark, folder, ["row_id", *SCALED_COLUMNS]))
    rows = read_table(spark, folder, "match_rows").select("row_id", *SCALED_COLUMNS)
    return rows.select("row_id", *[sc.column(c).alias(f"z_{c}") for c in SCALED_COLUMNS])


def complete_training_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines with all fourteen numeric features present."""
    t = training_lines(spark, folder, ["row_id", "Div", *NUMERIC_FEATURES])
    return t.dropna(subset=NUMERIC_FEATURES)


def anova_feature_scores(spark: SparkSession, folder: str) -> DataFrame:
    """F statistic and p-value of each numeric feature against the league."""
    return S.anova_scores(complete_training_lines(spark, folder), NUMERIC_FEATURES, "Div")


def insignificant_features(spark: SparkSession, folder: str, alpha: float = 0.05) -> DataFrame:
    """Features whose p-value exceeds ``alpha``; they are reported, not removed."""
    scores = anova_feature_scores(spark, folder)
    return scores.where(F.col("p_value") > alpha).select("feature", "p_value")


def select_top_features(spark: SparkSession, folder: str, k: int = SELECTED_FEATURES) -> DataFrame:
    """The ``k`` highest-F features in their original column order."""
    table = S.anova_table(complete_training_lines(spark, folder), NUMERIC_FEATURES, "Div")
    kept = S.top_k_features(table, NUMERIC_FEATURES, k)
    schema = "feature string, position int, f_score double"
    return spark.createDataFrame(kept, schema)


def fit_pca(spark: SparkSession, folder: str) -> R.PCAFit:
    return R.PCAFit(NUMERIC_FEATURES).fit(complete_training_lines(spark, folder))


def _spectrum_df(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, "component int, ratio double, cumulative double")


def pca_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """Explained-variance ratio of each principal component, singly and cumulatively."""
    pca = fit_pca(spark, folder)
    return _spectrum_df(spark, R.spectrum_rows(pca.eigenvalues, len(NUMERIC_FEATURES)))


def pca_component_count(spark: SparkSession, folder: str, share: float = PCA_VARIANCE) -> DataFrame:
    """Fewest components reaching the variance share, and the share reached."""
    pca = fit_pca(spark, folder)
    m = pca.components_for(share)
    reached = float(pca.ratios()[:m].sum())
    return spark.createDataFrame([(m, reached)], "components int, reached double")


def variance_pca_projection(spark: SparkSession, folder: str, share: float = PCA_VARIANCE) -> DataFrame:
    """Every complete line projected onto the leading components reaching the share."""
    pca = fit_pca(spark, folder)
    m = pca.components_for(share)
    rows = read_table(spark, folder, "match_rows").select("row_id", *NUMERIC_FEATURES).dropna(
        subset=NUMERIC_FEATURES)
    return rows.select("row_id", *[c.alias(n) for n, c in pca.projection(m).items()])


def discriminant_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Share of between-league separation carried by each linear discriminant."""
    train = complete_training_lines(spark, folder)
    k = train.select("Div").distinct().count()
    if k <= 2:
        return _spectrum_df(spark, [])
    scaler = E.Standardizer(NUMERIC_FEATURES).fit(train)
    vals = R.discriminant_values(train, NUMERIC_FEATURES, "Div", scaler)
    return _spectrum_df(spark, R.spectrum_rows(vals, min(k - 1, len(NUMERIC_FEATURES))))


def preparation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and share per split, and feature counts at each preparation step."""
    rows = with_split(read_table(spark, folder, "match_rows").select("row_id"), predicted_ids(spark, folder))
    counts = rows.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    pca = fit_pca(spark, folder)
    k = training_lines(spark, folder, ["row_id", "Div"]).where(F.col("Div").isNotNull()).select(
        "Div").distinct().count()
    lda = min(k - 1, len(NUMERIC_FEATURES)) if k > 2 else 0
    total = F.sum("rows").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        "split", "rows", (F.col("rows") / total).alias("share"),
        F.lit(len(NUMERIC_FEATURES)).alias("numeric_features"),
        F.lit(SELECTED_FEATURES).alias("selected_features"),
        F.lit(pca.components_for(PCA_VARIANCE)).alias("pca_components"),
        F.lit(lda).alias("lda_components"))


def approx_stat_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of each statistic per league (rank error about n / accuracy)."""
    rows = read_table(spark, folder, "match_rows").select("Div", *MATCH_STATS)
    long = rows.unpivot(["Div"], MATCH_STATS, "statistic", "value").where(F.col("value").isNotNull())
    q = long.groupBy("Div", "statistic").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("value").cast("double"), [0.25, 0.5, 0.75], accuracy).alias("q"))
    return q.select("Div", "statistic", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"),
                    F.col("q")[2].alias("q75"))


def approx_distinct_matches(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct match keys per league and season, capped by the line count."""
    rows = read_table(spark, folder, "match_rows").select("Div", "Season", "Date", "HomeTeam", "AwayTeam")
    key = F.struct("Div", "Season", "Date", "HomeTeam", "AwayTeam")
    g = rows.groupBy("Div", "Season").agg(F.count(F.lit(1)).alias("lines"),
                                          F.approx_count_distinct(key, rsd).alias("_est"))
    return g.select("Div", "Season", "lines", F.least("_est", "lines").cast("long").alias("matches"))

