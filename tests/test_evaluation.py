import pytest

from sparktab.operators import metrics as M
from sparktab.plans import evaluation as E
from tests.oracle import assert_same, duck

CASES = [
    (E.run_accuracy, E.RUN_ACCURACY_SQL, ["run_id"]),
    (E.confusion_matrix, E.CONFUSION_MATRIX_SQL, ["run_id", "y_true", "y_pred"]),
    (E.class_report, E.CLASS_REPORT_SQL, ["run_id", "class"]),
    (E.weighted_scores, E.WEIGHTED_SCORES_SQL, ["run_id"]),
    (E.roc_curve, E.ROC_CURVE_SQL, ["run_id", "class", "threshold"]),
    (E.class_auc, E.CLASS_AUC_SQL, ["run_id", "class"]),
    (E.macro_roc_auc, E.MACRO_ROC_AUC_SQL, ["run_id"]),
    (E.evaluate_final_runs, E.EVALUATE_FINAL_RUNS_SQL, ["run_id"]),
    (E.metric_long_form, E.METRIC_LONG_FORM_SQL, ["run_id", "metric"]),
    (E.misclassified_countries, E.MISCLASSIFIED_COUNTRIES_SQL, ["run_id", "row_id"]),
    (E.same_country_error_rate, E.SAME_COUNTRY_ERROR_RATE_SQL, ["run_id"]),
    (E.errors_by_country, E.ERRORS_BY_COUNTRY_SQL, ["run_id", "true_country"]),
    (E.paired_run_comparison, E.PAIRED_RUN_COMPARISON_SQL, ["run_a", "run_b"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_evaluation_matches_sql(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), duck(odd_dir), sql, key=key)


def test_hand_worked_scores(spark):
    truth = [0, 0, 0, 1, 1, 2]
    guess = [0, 0, 1, 1, 0, 1]
    df = spark.createDataFrame([(1, i, str(t), str(g)) for i, (t, g) in enumerate(zip(truth, guess))],
                               "run_id long, row_id long, y_true string, y_pred string")
    w = M.weighted_scores(df).first()
    assert abs(w.precision - 4 / 9) < 1e-12 and abs(w.recall - 0.5) < 1e-12 and abs(w.f1 - 7 / 15) < 1e-12
    assert M.accuracy(df).first().accuracy == 0.5


def test_auc_with_ties(spark):
    scores = [0.9, 0.8, 0.8, 0.4, 0.4, 0.1]
    truth = [1, 1, 0, 0, 1, 0]
    df = spark.createDataFrame([(1, "c", s, bool(t)) for s, t in zip(scores, truth)],
                               "run_id long, class string, score double, positive boolean")
    assert abs(M.class_auc(df).first().auc - 7 / 9) < 1e-12
    curve = sorted((r.fpr, r.tpr) for r in M.roc_curve(df).collect())
    assert curve[0] == (0.0, 0.0) and curve[-1] == (1.0, 1.0)


def test_blending_shuffles_the_log_once_and_keeps_lines_whole(spark, odd_dir):
    plan = E.blended_predictions(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "Generate" not in plan


def test_blending_counts_only_classes_that_a_run_knows(spark):
    runs = spark.createDataFrame([(1, ["b", "c"]), (2, ["c", "d"])], "run_id long, classes array<string>")
    log = spark.createDataFrame([(1, 7, "c", "b", [0.6, 0.4]), (1, 7, "c", "b", [0.6, 0.4]), (2, 7, "c", "c", [0.5, None]), (1, 8, "b", "c", [0.0, float("nan")]),
                                 (2, 9, "c", None, None)], "run_id long, row_id long, y_true string, y_pred string, probs array<double>")
    found = {r.row_id: tuple(r)[1:] for r in E.blend(log, runs).collect()}
    assert found == {7: ("c", "c", 0.45, 2, 1), 8: ("b", "b", 0.0, 1, 0), 9: ("c", "c", 0.0, 1, 0)}
