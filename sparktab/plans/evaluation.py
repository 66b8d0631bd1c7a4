"""Evaluation jobs over the logged test predictions of tuned runs.

Prediction lines written twice after a restart are collapsed to one per
(run, line) first; all metrics are grouped by run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.functions.features import map_values
from sparktab.operators import metrics as M
from sparktab.session import scratch_path
from sparktab.sources.tables import read_table, store_and_read

# Country assigned to a league that has no country in the reference list.
DEFAULT_COUNTRY = "Autre"

# Names of the five evaluation metrics in the long form.
METRIC_NAMES = [("accuracy", "Accuracy"), ("precision", "Precision"), ("recall", "Recall"),
                ("f1", "F1 Score"), ("roc_auc", "ROC AUC")]


def predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The prediction log with one row per (run, line)."""
    return M.distinct_predictions(read_table(spark, folder, "match_predictions"))


def _run_classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs").select("run_id", "classes")


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return M.one_vs_rest_scores(predictions(spark, folder), _run_classes(spark, folder))


# ---------------------------------------------------------------- SQL

DISTINCT_PREDICTIONS_SQL = """
SELECT run_id, row_id, any_value(y_true) AS y_true, any_value(y_pred) AS y_pred,
       any_value(probs) AS probs
FROM match_predictions GROUP BY run_id, row_id
"""

_CLASS_SCORES_SQL = f"""
d AS ({DISTINCT_PREDICTIONS_SQL}),
c AS (SELECT DISTINCT run_id, cls FROM (SELECT run_id, y_true AS cls FROM d
                                        UNION ALL SELECT run_id, y_pred FROM d) WHERE cls IS NOT NULL),
t AS (SELECT run_id, y_true AS cls, count(*) AS support,
             count(*) FILTER (WHERE y_pred = y_true) AS correct FROM d GROUP BY ALL),
p AS (SELECT run_id, y_pred AS cls, count(*) AS predicted FROM d GROUP BY ALL),
cs AS (SELECT c.run_id, c.cls, coalesce(t.support, 0) AS support, coalesce(p.predicted, 0) AS predicted,
              coalesce(t.correct, 0) AS correct
       FROM c LEFT JOIN t USING (run_id, cls) LEFT JOIN p USING (run_id, cls)),
m AS (SELECT *, CASE WHEN predicted = 0 THEN 0.0 ELSE correct / predicted END AS pr,
                CASE WHEN support = 0 THEN 0.0 ELSE correct / support END AS rc FROM cs),
f AS (SELECT *, CASE WHEN pr + rc = 0 THEN 0.0 ELSE 2 * pr * rc / (pr + rc) END AS f1 FROM m)
"""

RUN_ACCURACY_SQL = f"""
WITH d AS ({DISTINCT_PREDICTIONS_SQL})
SELECT run_id, CAST(count(*) AS BIGINT) AS predictions,
       CAST(count(*) FILTER (WHERE y_pred = y_true) AS BIGINT) AS correct,
       count(*) FILTER (WHERE y_pred = y_true) / count(*) AS accuracy
FROM d GROUP BY run_id
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_CLASS_SCORES_SQL},
n AS (SELECT run_id, y_true, y_pred, count(*) AS n FROM d GROUP BY ALL)
SELECT a.run_id, a.cls AS y_true, b.cls AS y_pred, CAST(coalesce(n.n, 0) AS BIGINT) AS count
FROM c a JOIN c b USING (run_id)
LEFT JOIN n ON n.run_id = a.run_id AND n.y_true = a.cls AND n.y_pred = b.cls
"""

CLASS_REPORT_SQL = f"""
WITH {_CLASS_SCORES_SQL},
tot AS (SELECT run_id, sum(support) AS n, sum(correct) AS ok, avg(pr) AS mp, avg(rc) AS mr, avg(f1) AS mf,
               sum(pr * support) / sum(support) AS wp, sum(rc * support) / sum(support) AS wr,
               sum(f1 * support) / sum(support) AS wf FROM f GROUP BY run_id)
SELECT run_id, cls AS class, pr AS precision, rc AS recall, f1, CAST(support AS BIGINT) AS support FROM f
UNION ALL SELECT run_id, 'accuracy', ok / n, ok / n, ok / n, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT run_id, 'macro avg', mp, mr, mf, CAST(n AS BIGINT) FROM tot
UNION ALL SELECT run_id, 'weighted avg', wp, wr, wf, CAST(n AS BIGINT) FROM tot
"""

WEIGHTED_SCORES_SQL = f"""
WITH {_CLASS_SCORES_SQL}
SELECT run_id, sum(pr * support) / sum(support) AS precision, sum(rc * support) / sum(support) AS recall,
       sum(f1 * support) / sum(support) AS f1
FROM f GROUP BY run_id
"""

_ROC_COUNTS_SQL = f"""
d AS ({DISTINCT_PREDICTIONS_SQL}),
e AS (SELECT d.run_id, d.y_true, d.probs, r.classes,
             unnest(generate_series(1, len(d.probs))) AS i
      FROM d JOIN model_runs r USING (run_id)),
s AS (SELECT run_id, classes[i] AS class, probs[i] AS score, y_true = classes[i] AS positive FROM e),
g AS (SELECT run_id, class, score, count(*) FILTER (WHERE positive) AS pos,
             count(*) FILTER (WHERE NOT positive) AS neg FROM s GROUP BY ALL),
tt AS (SELECT run_id, class, sum(pos) AS P, sum(neg) AS N FROM g GROUP BY ALL
       HAVING sum(pos) > 0 AND sum(neg) > 0),
cu AS (SELECT g.*, tt.P, tt.N,
              sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg
       FROM g JOIN tt USING (run_id, class)
       WINDOW w AS (PARTITION BY run_id, class ORDER BY score DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""

ROC_CURVE_SQL = f"""
WITH {_ROC_COUNTS_SQL}
SELECT run_id, class, score AS threshold, cum_neg / N AS fpr, cum_pos / P AS tpr FROM cu
UNION ALL
SELECT DISTINCT run_id, class, CAST('Infinity' AS DOUBLE), 0.0, 0.0 FROM cu
"""

CLASS_AUC_SQL = f"""
WITH {_ROC_COUNTS_SQL}
SELECT run_id, class, sum(neg * (cum_pos - pos + pos / 2.0)) / (P * N) AS auc,
       CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives
FROM cu GROUP BY run_id, class, P, N
"""

MACRO_ROC_AUC_SQL = f"""
WITH a AS ({CLASS_AUC_SQL}),
j AS (SELECT a.*, len(r.classes) AS k, r.classes[2] AS second FROM a JOIN model_runs r USING (run_id))
SELECT run_id, avg(auc) AS roc_auc, CAST(count(*) AS INTEGER) AS classes_scored FROM j WHERE k <> 2
GROUP BY run_id
UNION ALL
SELECT run_id, any_value(auc), 1 FROM j WHERE k = 2 AND class = second GROUP BY run_id
"""

EVALUATE_FINAL_RUNS_SQL = f"""
WITH acc AS ({RUN_ACCURACY_SQL}), w AS ({WEIGHTED_SCORES_SQL}),
au AS (SELECT run_id, avg(auc) AS roc_auc FROM ({CLASS_AUC_SQL}) GROUP BY run_id)
SELECT acc.run_id, r.model, acc.accuracy, w.precision, w.recall, w.f1, au.roc_auc
FROM acc JOIN w USING (run_id) LEFT JOIN au USING (run_id) LEFT JOIN model_runs r USING (run_id)
"""

METRIC_LONG_FORM_SQL = f"""
WITH e AS ({EVALUATE_FINAL_RUNS_SQL})
SELECT run_id, model, 'Accuracy' AS metric, accuracy AS score FROM e
UNION ALL SELECT run_id, model, 'Precision', precision FROM e
UNION ALL SELECT run_id, model, 'Recall', recall FROM e
UNION ALL SELECT run_id, model, 'F1 Score', f1 FROM e
UNION ALL SELECT run_id, model, 'ROC AUC', roc_auc FROM e
"""

MISCLASSIFIED_COUNTRIES_SQL = f"""
WITH d AS ({DISTINCT_PREDICTIONS_SQL}),
x AS (SELECT d.run_id, d.row_id, d.y_true, d.y_pred,
             coalesce(lt.country, 'Autre') AS true_country, coalesce(lp.country, 'Autre') AS pred_country
      FROM d LEFT JOIN leagues lt ON lt.league = d.y_true LEFT JOIN leagues lp ON lp.league = d.y_pred
      WHERE d.y_pred <> d.y_true)
SELECT *, true_country = pred_country AS same_country FROM x
"""

SAME_COUNTRY_ERROR_RATE_SQL = f"""
WITH e AS ({MISCLASSIFIED_COUNTRIES_SQL}),
runs AS (SELECT DISTINCT run_id FROM match_predictions),
a AS (SELECT run_id, count(*) AS errors, count(*) FILTER (WHERE same_country) AS same FROM e GROUP BY run_id)
SELECT runs.run_id, CAST(coalesce(a.errors, 0) AS BIGINT) AS errors,
       CAST(coalesce(a.same, 0) AS BIGINT) AS same_country_errors,
       CASE WHEN coalesce(a.errors, 0) = 0 THEN 0.0 ELSE 100.0 * a.same / a.errors END AS same_country_pct
FROM runs LEFT JOIN a USING (run_id)
"""

ERRORS_BY_COUNTRY_SQL = f"""
WITH e AS ({MISCLASSIFIED_COUNTRIES_SQL}),
c AS (SELECT run_id, true_country, count(*) AS errors FROM e GROUP BY ALL)
SELECT run_id, true_country, CAST(errors AS BIGINT) AS errors,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY errors DESC, true_country) AS INTEGER) AS position
FROM c
"""


# ---------------------------------------------------------------- jobs

def run_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Share of correct test predictions per run."""
    return M.accuracy(predictions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction counts per run, true league and predicted league, zeros included."""
    return M.confusion_matrix(predictions(spark, folder))


def class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-league precision, recall, F1 and support per run, with the three summary rows."""
    return M.class_report(predictions(spark, folder))


def weighted_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Support-weighted precision, recall and F1 per run."""
    return M.weighted_scores(predictions(spark, folder))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest ROC points per run and league."""
    return M.roc_curve(_scores(spark, folder))


def class_auc(spark: SparkSession, folder: str) -> DataFrame:
    """One-vs-rest area per run and league, with the positive and negative counts."""
    return M.class_auc(_scores(spark, folder))


def macro_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean of class areas per run; the second class's area for two classes."""
    return M.macro_auc(class_auc(spark, folder), _run_classes(spark, folder))


def evaluate_final_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Model, accuracy, weighted precision, recall, F1 and mean class area per run."""
    pred = predictions(spark, folder)
    acc = M.accuracy(pred).select("run_id", "accuracy")
    w = M.weighted_scores(pred)
    auc = M.macro_auc(M.class_auc(M.one_vs_rest_scores(pred, _run_classes(spark, folder))),
                      _run_classes(spark, folder), binary_rule=False).select("run_id", "roc_auc")
    models = read_table(spark, folder, "model_runs").select("run_id", "model")
    return (acc.join(w, "run_id").join(auc, "run_id", "left").join(models, "run_id", "left")
            .select("run_id", "model", "accuracy", "precision", "recall", "f1", "roc_auc"))


def metric_long_form(spark: SparkSession, folder: str) -> DataFrame:
    """The five evaluation metrics per run as (run, model, metric, score) rows."""
    e = evaluate_final_runs(spark, folder)
    return e.unpivot(["run_id", "model"], [c for c, _ in METRIC_NAMES], "metric", "score").withColumn(
        "metric", map_values("metric", dict(METRIC_NAMES), "")).select("run_id", "model", "metric", "score")


def league_countries(spark: SparkSession, folder: str) -> dict[str, str | None]:
    """League to country from the fixed reference list (a handful of rows)."""
    return {r.league: r.country for r in read_table(spark, folder, "leagues").collect()}


def misclassified(pred: DataFrame, countries: dict[str, str | None]) -> DataFrame:
    """Wrong predictions with true and predicted country and a same-country flag."""
    wrong = pred.where(F.col("y_pred") != F.col("y_true"))
    tc = map_values("y_true", countries, DEFAULT_COUNTRY)
    pc = map_values("y_pred", countries, DEFAULT_COUNTRY)
    return wrong.select("run_id", "row_id", "y_true", "y_pred", tc.alias("true_country"),
                        pc.alias("pred_country"), (tc == pc).alias("same_country"))


def misclassified_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Wrong test predictions with the countries of both leagues."""
    return misclassified(predictions(spark, folder), league_countries(spark, folder))


def same_country_error_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: errors, errors within one country, and their percentage."""
    pred = predictions(spark, folder)
    errs = misclassified(pred, league_countries(spark, folder)).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("errors"), F.count_if("same_country").alias("same"))
    runs = pred.select("run_id").distinct()
    out = runs.join(errs, "run_id", "left")
    e = F.coalesce("errors", F.lit(0)).cast("long")
    s = F.coalesce("same", F.lit(0)).cast("long")
    return out.select("run_id", e.alias("errors"), s.alias("same_country_errors"),
                      F.coalesce(F.try_divide(F.lit(100.0) * s, e), F.lit(0.0)).alias("same_country_pct"))


def errors_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Wrong predictions per run and true country, largest first."""
    errs = misclassified(predictions(spark, folder), league_countries(spark, folder))
    c = errs.groupBy("run_id", "true_country").agg(F.count(F.lit(1)).alias("errors"))
    w = Window.partitionBy("run_id").orderBy(F.desc("errors"), F.asc("true_country"))
    return c.withColumn("position", F.row_number().over(w).cast("int"))


BLENDED_PREDICTIONS_SQL = """
WITH p AS (SELECT run_id, row_id, any_value(y_true) AS y_true, any_value(y_pred) AS y_pred, any_value(probs) AS probs, any_value(classes) AS classes
           FROM match_predictions JOIN model_runs USING (run_id) GROUP BY run_id, row_id),
r AS (SELECT row_id, count(*) AS runs, arg_min(y_true, run_id) AS y_true FROM p GROUP BY row_id),
e AS (SELECT row_id, y_pred, classes, probs, unnest(range(1, len(classes) + 1)) AS i FROM p),
c AS (SELECT row_id, classes[i] AS class, sum(CASE WHEN isnan(probs[i]) THEN 0 ELSE coalesce(probs[i], 0) END) AS total,
             count(*) FILTER (y_pred = classes[i]) AS agreeing_runs FROM e GROUP BY row_id, classes[i]),
b AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY round(total / runs, 9) DESC, class) AS place FROM c JOIN r USING (row_id))
SELECT row_id, y_true, class AS y_pred, total / runs AS probability, runs, agreeing_runs FROM b WHERE place = 1
"""

CHAMPION_SCORES_BY_LEAGUE_SQL = f"""
WITH w AS ({WEIGHTED_SCORES_SQL}), best AS (SELECT run_id FROM w ORDER BY round(f1, 9) DESC, run_id LIMIT 1),
p AS (SELECT DISTINCT row_id, y_true, y_pred FROM match_predictions JOIN best USING (run_id)),
l AS (SELECT y_true AS league FROM p UNION SELECT y_pred FROM p),
wrong AS (SELECT y_true, y_pred, row_number() OVER (PARTITION BY y_true ORDER BY count(*) DESC, y_pred) AS place FROM p WHERE y_true <> y_pred GROUP BY y_true, y_pred),
n AS (SELECT league, count(*) FILTER (y_true = league) AS support, count(*) FILTER (y_pred = league) AS predicted,
             count(*) FILTER (y_true = league AND y_pred = league) AS correct, count(*) AS lines FROM l CROSS JOIN p GROUP BY league)
SELECT league, best.run_id, support, support / lines AS test_share, coalesce(correct / nullif(predicted, 0), 0) AS precision,
       coalesce(correct / nullif(support, 0), 0) AS recall, wrong.y_pred AS confused_with
FROM n CROSS JOIN best LEFT JOIN wrong ON wrong.y_true = league AND place = 1
"""

PAIRED_RUN_COMPARISON_SQL = """
WITH p AS (SELECT run_id, row_id, any_value(y_pred = y_true) AS ok FROM match_predictions GROUP BY run_id, row_id),
c AS (SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS shared_lines, count(*) FILTER (a.ok AND b.ok) AS both_right,
             count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right, count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right,
             count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong
      FROM p a JOIN p b ON a.row_id = b.row_id AND a.run_id < b.run_id GROUP BY ALL)
SELECT *, CASE WHEN only_a_right + only_b_right = 0 THEN 0.0
               ELSE (only_a_right - only_b_right) / sqrt(only_a_right + only_b_right) END AS z FROM c
"""


def compare_runs(predicted: DataFrame) -> DataFrame:
    """For every two runs, how often both, either or none are right on the lines that both predicted.

    Each line becomes one row that says which runs predicted it, and which were
    right.  Tasks turn such rows into two 0/1 matrices, whose products count all
    pairs of runs at once, so predictions are never joined with each other.
    """
    right = F.coalesce(F.col("y_pred") == F.col("y_true"), F.lit(False))
    runs = sorted(r[0] for r in predicted.select("run_id").distinct().collect())
    place = predicted.sparkSession.sparkContext.broadcast({r: i for i, r in enumerate(runs)})
    lines = predicted.groupBy("row_id").agg(F.collect_set("run_id").alias("runs"), F.collect_set(F.when(right, F.col("run_id"))).alias("right"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 2, len(runs), len(runs)), np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 4096):
                tables = np.zeros((2, min(4096, batch.num_rows - first), len(runs)))
                for table, column in zip(tables, batch.slice(first, 4096).columns):
                    lists = column.flatten().to_numpy()
                    table[np.repeat(np.arange(len(column)), column.value_lengths().to_numpy()), [place.value[r] for r in lists.tolist()]] = 1
                total += np.array([[a.T @ b for b in tables] for a in tables]).astype(np.int64)
        a, b = np.nonzero(np.triu(total[0, 0], 1))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (a, b, total[0, 0, a, b], total[1, 1, a, b], total[1, 0, a, b], total[0, 1, a, b])],
                                         names=["a", "b", "shared", "both", "right_a", "right_b"])

    counts = lines.select("runs", "right").mapInArrow(count, "a long, b long, shared long, both long, right_a long, right_b long")
    counts = counts.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in ("shared", "both", "right_a", "right_b")])
    only_a, only_b = F.col("right_a") - F.col("both"), F.col("right_b") - F.col("both")
    name = F.lit(runs)
    return counts.select(
        F.element_at(name, F.col("a").cast("int") + 1).alias("run_a"), F.element_at(name, F.col("b").cast("int") + 1).alias("run_b"),
        F.col("shared").alias("shared_lines"), F.col("both").alias("both_right"), only_a.alias("only_a_right"), only_b.alias("only_b_right"),
        (F.col("shared") - F.col("both") - only_a - only_b).alias("both_wrong"),
        F.coalesce(F.try_divide((only_a - only_b).cast("double"), F.sqrt(only_a + only_b)), F.lit(0.0)).alias("z"))


def paired_run_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Whether one run's lead over another is more than chance, on the lines that both predicted."""
    return compare_runs(read_table(spark, folder, "match_predictions").select("run_id", "row_id", "y_true", "y_pred"))


def champion_scores_by_league(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the best run for each league, with the league it is most often taken for.

    The log is read once; all else follows from its counts by run, true and predicted league.
    """
    log = M.distinct_predictions(read_table(spark, folder, "match_predictions").select("run_id", "row_id", "y_true", "y_pred"))
    counts = store_and_read(M.confusion_counts(log), scratch_path(spark, "confusion-counts"))
    scores = M.scores_of_counts(counts)
    f1 = F.round(F.sum(F.col("f1") * F.col("support")) / F.sum("support"), 9)
    best = scores.groupBy("run_id").agg(f1.alias("f1")).orderBy(F.desc("f1"), "run_id").limit(1).select("run_id")
    wrong = counts.where(F.col("y_true") != F.col("y_pred")).groupBy("run_id", F.col("y_true").alias("class")).agg(
        F.min(F.struct(-F.col("count"), "y_pred"))["y_pred"].alias("confused_with"))
    lines = counts.groupBy("run_id").agg(F.sum("count").alias("lines"))
    found = scores.join(best, "run_id").join(lines, "run_id").join(wrong, ["run_id", "class"], "left")
    return found.select(F.col("class").alias("league"), "run_id", "support", (F.col("support") / F.col("lines")).alias("test_share"),
                        "precision", "recall", "confused_with")


def blend(predictions: DataFrame, runs: DataFrame) -> DataFrame:
    """One prediction per line: the class with the highest mean probability over all runs that predicted it.

    A run gives 0 to a class that it doesn't know, and to one whose probability is missing.
    The log is shuffled by line and sorted once; a line's runs are then summed as they
    pass by, in one column per class, so a task never holds sums of many lines.
    """
    names = sorted({c for r in runs.select(F.explode("classes")).distinct().collect() for c in r if c is not None}, key=str.encode)
    log = predictions.repartition("row_id").groupBy("row_id", "run_id").agg(*[F.any_value(c).alias(c) for c in ("y_true", "y_pred", "probs")])
    known = runs.select("run_id", F.transform(F.lit(names), lambda c: F.array_position("classes", c).cast("int") - 1).alias("places"))
    log = log.join(F.broadcast(known), "run_id")

    def given(i: int) -> Column:
        place = F.get("places", F.lit(i))
        return F.when(place >= 0, F.coalesce(F.nanvl(F.get("probs", place), F.lit(0.0)), F.lit(0.0)))

    totals = [F.sum(given(i)).alias(f"total_{i}") for i in range(len(names))]
    agreeing = [F.count_if((F.col("y_pred") == c) & (F.get("places", F.lit(i)) >= 0)).alias(f"agreeing_{i}") for i, c in enumerate(names)]
    lines = log.groupBy("row_id").agg(F.count("*").alias("runs"), F.min(F.struct("run_id", "y_true"))["y_true"].alias("y_true"), *totals, *agreeing)
    means = [F.col(f"total_{i}") / F.col("runs") for i in range(len(names))]
    classes = [F.when(mean.isNotNull(), F.struct((-F.round(mean, 9)).alias("order"), F.lit(c).alias("y_pred"), mean.alias("probability"),
                                                 F.col(f"agreeing_{i}").alias("agreeing_runs"))) for i, (c, mean) in enumerate(zip(names, means))]
    found = lines.withColumn("best", F.array_min(F.array(*classes))).where("best IS NOT NULL")
    return found.select("row_id", "y_true", "best.y_pred", "best.probability", "runs", "best.agreeing_runs")


def blended_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """The logged runs' probabilities combined into one prediction per match line."""
    log = read_table(spark, folder, "match_predictions").select("run_id", "row_id", "y_true", "y_pred", "probs")
    return blend(log, read_table(spark, folder, "model_runs"))
