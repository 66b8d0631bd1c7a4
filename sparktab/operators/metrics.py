"""Classification metrics over any predictions table, grouped by run.

Every metric starts from aggregated counts, never from rows gathered on the
driver: the confusion counts per (run, truth, prediction) have at most K^2
rows per run, and the ROC counts per (run, class, score) are reduced before
any ordering.  Cumulative sums over scores use the same two-level scheme as
the samplers: totals per score bucket, prefix sums over the buckets, then
running sums within one bucket, so one busy class never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 4096


def _safe_div(a, b):
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def distinct_predictions(pred: DataFrame, run: str = "run_id", key: str = "row_id") -> DataFrame:
    """One row per (run, key); copies of a prediction are identical, so any serves."""
    others = [c for c in pred.columns if c not in (run, key)]
    return pred.groupBy(run, key).agg(*[F.any_value(c).alias(c) for c in others])


def confusion_counts(pred: DataFrame, run: str = "run_id", truth: str = "y_true",
                     guess: str = "y_pred") -> DataFrame:
    """Counts per (run, truth, prediction) over the observed pairs."""
    return pred.groupBy(run, truth, guess).agg(F.count(F.lit(1)).alias("count"))


def run_classes(pred: DataFrame, run: str = "run_id", truth: str = "y_true",
                guess: str = "y_pred") -> DataFrame:
    """The classes of each run: the union of its true and predicted labels."""
    both = pred.select(run, F.explode(F.array(truth, guess)).alias("class"))
    return both.where(F.col("class").isNotNull()).distinct()


def confusion_matrix(pred: DataFrame, run: str = "run_id", truth: str = "y_true",
                     guess: str = "y_pred") -> DataFrame:
    """Every (truth, prediction) cell of each run's class grid, zeros included.

    The grid is the run's class list joined with itself on the run id, so it
    has K^2 rows per run and never pairs rows of different runs.
    """
    counts = confusion_counts(pred, run, truth, guess)
    classes = run_classes(counts, run, truth, guess)
    grid = (classes.withColumnRenamed("class", truth)
            .join(classes.withColumnRenamed("class", guess), run))
    return (grid.join(counts, [run, truth, guess], "left")
            .select(run, truth, guess, F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def class_counts(counts: DataFrame, run: str = "run_id", truth: str = "y_true", guess: str = "y_pred") -> DataFrame:
    """Per (run, class): support (true rows), predicted rows and correct rows, from :func:`confusion_counts`."""
    sides = F.array(
        F.struct(F.col(truth).alias("class"), F.col("count").alias("support"),
                 F.lit(0).cast("long").alias("predicted"),
                 F.when(F.col(truth) == F.col(guess), F.col("count")).otherwise(0).cast("long")
                 .alias("correct")),
        F.struct(F.col(guess).alias("class"), F.lit(0).cast("long").alias("support"),
                 F.col("count").alias("predicted"), F.lit(0).cast("long").alias("correct")))
    return (counts.select(run, F.inline(sides)).where(F.col("class").isNotNull())
            .groupBy(run, "class").agg(F.sum("support").alias("support"),
                                       F.sum("predicted").alias("predicted"),
                                       F.sum("correct").alias("correct")))


def class_scores(pred: DataFrame, run: str = "run_id", truth: str = "y_true",
                 guess: str = "y_pred") -> DataFrame:
    """Precision, recall, F1 and support per (run, class); 0/0 gives 0."""
    return scores_of_counts(confusion_counts(pred, run, truth, guess), run, truth, guess)


def scores_of_counts(counts: DataFrame, run: str = "run_id", truth: str = "y_true", guess: str = "y_pred") -> DataFrame:
    """As :func:`class_scores`, from the counts of each (run, truth, prediction)."""
    c = class_counts(counts, run, truth, guess)
    p = _safe_div(F.col("correct"), F.col("predicted"))
    r = _safe_div(F.col("correct"), F.col("support"))
    scored = c.withColumn("precision", p).withColumn("recall", r)
    f1 = _safe_div(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return scored.withColumn("f1", f1)


def class_report(pred: DataFrame, run: str = "run_id", truth: str = "y_true",
                 guess: str = "y_pred") -> DataFrame:
    """Per-class scores plus accuracy, macro and weighted averages per run."""
    s = class_scores(pred, run, truth, guess)
    per_class = s.select(run, "class", "precision", "recall", "f1", F.col("support").cast("long"))
    totals = s.groupBy(run).agg(
        F.sum("support").alias("n"), F.sum("correct").alias("ok"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    acc = _safe_div(F.col("ok"), F.col("n"))
    rows = F.array(
        F.struct(F.lit("accuracy").alias("class"), acc.alias("precision"), acc.alias("recall"),
                 acc.alias("f1"), F.col("n").cast("long").alias("support")),
        F.struct(F.lit("macro avg").alias("class"), F.col("mp").alias("precision"),
                 F.col("mr").alias("recall"), F.col("mf").alias("f1"),
                 F.col("n").cast("long").alias("support")),
        F.struct(F.lit("weighted avg").alias("class"), _safe_div(F.col("wp"), F.col("n")).alias("precision"),
                 _safe_div(F.col("wr"), F.col("n")).alias("recall"),
                 _safe_div(F.col("wf"), F.col("n")).alias("f1"), F.col("n").cast("long").alias("support")))
    return per_class.unionByName(totals.select(run, F.inline(rows)))


def weighted_scores(pred: DataFrame, run: str = "run_id", truth: str = "y_true",
                    guess: str = "y_pred") -> DataFrame:
    """Support-weighted precision, recall and F1 (per-class F1, then averaged) per run."""
    s = class_scores(pred, run, truth, guess)
    n = F.sum("support")
    return s.groupBy(run).agg(
        _safe_div(F.sum(F.col("precision") * F.col("support")), n).alias("precision"),
        _safe_div(F.sum(F.col("recall") * F.col("support")), n).alias("recall"),
        _safe_div(F.sum(F.col("f1") * F.col("support")), n).alias("f1"))


def accuracy(pred: DataFrame, run: str = "run_id", truth: str = "y_true",
             guess: str = "y_pred") -> DataFrame:
    """Predictions, correct predictions and their share per run."""
    return pred.groupBy(run).agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count_if(F.col(truth) == F.col(guess)).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("predictions"))


# ------------------------------------------------------------------ ROC

def one_vs_rest_scores(pred: DataFrame, classes: DataFrame, run: str = "run_id",
                       truth: str = "y_true", probs: str = "probs") -> DataFrame:
    """Per prediction and class: the class score and whether the row is positive.

    ``classes`` has one row per run with an array column ``classes`` that
    orders the probability vector.
    """
    j = pred.join(classes.select(run, "classes"), run)
    exploded = j.select(run, truth, F.posexplode(probs).alias("_i", "score"), "classes")
    return exploded.select(run, F.element_at("classes", F.col("_i") + 1).alias("class"), "score",
                           (F.col(truth) == F.element_at("classes", F.col("_i") + 1)).alias("positive"))


def score_counts(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """Positives and negatives per (run, class, score), with class totals P and N.

    Classes without positives or without negatives are dropped.
    """
    g = scores.groupBy(run, "class", "score").agg(
        F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg"))
    tot = g.groupBy(run, "class").agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    tot = tot.where((F.col("P") > 0) & (F.col("N") > 0))
    return g.join(tot, [run, "class"])


def descending_cumsums(g: DataFrame, run: str = "run_id", buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Add ``cum_pos``/``cum_neg``: counts with score >= this score in the (run, class).

    Two levels: totals per score bucket, prefix sums over buckets (a small
    table), then running sums inside each (run, class, bucket).
    """
    b = g.withColumn("_b", F.floor(F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
                                   * F.lit(buckets)).cast("int"))
    per_bucket = b.groupBy(run, "class", "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(run, "class").orderBy(F.desc("_b")).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        run, "class", "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_on"))
    inside = Window.partitionBy(run, "class", "_b").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, 0)
    running = b.withColumn("_rp", F.sum("pos").over(inside)).withColumn("_rn", F.sum("neg").over(inside))
    out = running.join(offsets, [run, "class", "_b"])
    return out.withColumn("cum_pos", F.col("_op") + F.col("_rp")).withColumn(
        "cum_neg", F.col("_on") + F.col("_rn")).drop("_b", "_op", "_on", "_rp", "_rn")


def roc_curve(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """False- and true-positive rates at every distinct score, plus the (0, 0) start."""
    c = descending_cumsums(score_counts(scores, run), run)
    pts = c.select(run, "class", F.col("score").alias("threshold"),
                   (F.col("cum_neg") / F.col("N")).alias("fpr"),
                   (F.col("cum_pos") / F.col("P")).alias("tpr"))
    start = c.select(run, "class").distinct().select(
        run, "class", F.lit(float("inf")).alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"))
    return pts.unionByName(start)


def class_auc(scores: DataFrame, run: str = "run_id") -> DataFrame:
    """Area under each one-vs-rest curve: P(positive scores above negative), ties half."""
    c = descending_cumsums(score_counts(scores, run), run)
    above = F.col("cum_pos") - F.col("pos")
    term = F.col("neg").cast("double") * (above.cast("double") + F.col("pos").cast("double") / 2.0)
    return c.groupBy(run, "class").agg(
        (F.sum(term) / (F.first("P").cast("double") * F.first("N").cast("double"))).alias("auc"),
        F.first("P").cast("long").alias("positives"),
        F.first("N").cast("long").alias("negatives"))


def macro_auc(aucs: DataFrame, classes: DataFrame, run: str = "run_id",
              binary_rule: bool = True) -> DataFrame:
    """Unweighted mean of class areas per run; with two classes, the second class's area."""
    k = classes.select(run, F.size("classes").alias("_k"), F.element_at("classes", 2).alias("_second"))
    j = aucs.join(k, run)
    if binary_rule:
        two = j.where(F.col("_k") == 2).where(F.col("class") == F.col("_second")).groupBy(run).agg(
            F.first("auc").alias("roc_auc"), F.lit(1).alias("classes_scored"))
        many = j.where(F.col("_k") != 2).groupBy(run).agg(
            F.avg("auc").alias("roc_auc"), F.count(F.lit(1)).cast("int").alias("classes_scored"))
        return many.unionByName(two)
    return j.groupBy(run).agg(F.avg("auc").alias("roc_auc"),
                              F.count(F.lit(1)).cast("int").alias("classes_scored"))
