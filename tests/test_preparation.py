import numpy as np
import pytest
from pyspark.sql import functions as F

from sparktab.operators import reduction as R
from sparktab.operators import selection as S
from sparktab.plans import preparation as P
from sparktab.plans.common import NUMERIC_FEATURES
from tests.oracle import assert_same, duck

CASES = [
    (P.one_hot_time_category, P.ONE_HOT_TIME_CATEGORY_SQL, ["row_id"]),
    (P.label_codes, P.LABEL_CODES_SQL, ["row_id"]),
    (P.binarize_labels, P.BINARIZE_LABELS_SQL, ["row_id", "class_name"]),
    (P.standardize_features, P.STANDARDIZE_FEATURES_SQL, ["row_id"]),
    (P.select_top_features, P.SELECT_TOP_FEATURES_SQL, ["feature"]),
]


def _training_matrix(folder):
    con = duck(folder)
    cols = ", ".join(f'"{c}"' for c in NUMERIC_FEATURES)
    df = con.execute(f"SELECT Div, {cols} FROM match_rows WHERE row_id NOT IN "
                     f"(SELECT row_id FROM match_predictions)").fetchdf().dropna()
    return df["Div"].to_numpy(), df[NUMERIC_FEATURES].to_numpy(dtype=float)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_preparation_matches_sql(spark, sf_mid, job, sql, key):
    assert_same(job(spark, sf_mid), duck(sf_mid), sql, key=key)


def test_label_codes_unseen_class_fails(spark):
    from sparktab.operators.encoding import LabelCodec, OneHotEncoder
    train = spark.createDataFrame([("b",), ("a",), ("c",)], "Div string")
    codec = LabelCodec("Div").fit(train)
    assert codec.classes == ["a", "b", "c"]
    ok = spark.createDataFrame([("c",), ("a",)], "Div string").select(codec.encode().alias("i"))
    assert [r.i for r in ok.collect()] == [2, 0]
    bad = spark.createDataFrame([("z",)], "Div string").select(codec.encode().alias("i"))
    with pytest.raises(Exception, match="unseen"):
        bad.collect()
    enc = OneHotEncoder("Div").fit(train)
    assert enc.output_columns == ["Div_b", "Div_c"]
    with pytest.raises(Exception, match="unseen"):
        spark.createDataFrame([("z",)], "Div string").select(*enc.columns().values()).collect()


def test_anova_against_numpy(spark, sf_mid):
    y, x = _training_matrix(sf_mid)
    got = {r.feature: r for r in P.anova_feature_scores(spark, sf_mid).collect()}
    classes = sorted(set(y))
    n, k = len(y), len(classes)
    for j, f in enumerate(NUMERIC_FEATURES):
        groups = [x[y == c, j] for c in classes]
        grand = x[:, j].mean()
        ssb = sum(len(g) * (g.mean() - grand) ** 2 for g in groups)
        ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
        fs = (ssb / (k - 1)) / (ssw / (n - k))
        assert abs(got[f].f_score - fs) <= 1e-8 * max(1, fs)
        assert 0 <= got[f].p_value <= 1


def test_f_tail_goldens():
    assert abs(S.f_upper_tail(3.0711085217, 9, 79449) - 0.00109682) < 1e-8
    assert abs(S.f_upper_tail(0.3627095805, 9, 79449) - 0.95288066) < 1e-8


def test_f_of_two_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 4.0), ("b", 5.0), ("b", 6.0)],
                               "g string, x double")
    assert abs(S.anova_table(df, ["x"], "g")[0]["f_score"] - 13.5) < 1e-12


def test_pca_against_numpy(spark, sf_mid):
    _, x = _training_matrix(sf_mid)
    sd = x.std(axis=0)
    sd[sd == 0] = 1
    z = (x - x.mean(axis=0)) / sd
    vals = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False)))[::-1]
    got = P.pca_spectrum(spark, sf_mid).orderBy("component").collect()
    assert np.allclose([r.ratio for r in got], vals / vals.sum(), atol=1e-9)
    assert abs(got[-1].cumulative - 1) < 1e-9
    m = P.pca_component_count(spark, sf_mid).first().components
    cum = np.cumsum(vals / vals.sum())
    assert m == int(np.argmax(cum >= 0.95)) + 1
    proj = P.variance_pca_projection(spark, sf_mid)
    assert len(proj.columns) == 1 + m


def test_discriminant_against_numpy(spark, sf_mid):
    y, x = _training_matrix(sf_mid)
    sd = x.std(axis=0)
    sd[sd == 0] = 1
    z = (x - x.mean(axis=0)) / sd
    classes = sorted(set(y))
    sw = sum(np.cov(z[y == c], rowvar=False, bias=True) * (y == c).sum() for c in classes)
    gm = z.mean(axis=0)
    sb = sum((y == c).sum() * np.outer(z[y == c].mean(0) - gm, z[y == c].mean(0) - gm) for c in classes)
    vals = np.sort(np.real(np.linalg.eigvals(np.linalg.solve(sw, sb))))[::-1][: len(classes) - 1]
    got = P.discriminant_projection(spark, sf_mid).orderBy("component").collect()
    assert len(got) == len(classes) - 1
    assert np.allclose([r.ratio for r in got], vals / vals.sum(), atol=1e-7)


def test_approx_quantiles_within_rank_error(spark, sf_mid):
    got = P.approx_stat_quantiles(spark, sf_mid).collect()
    con = duck(sf_mid)
    for r in got[:30]:
        vals = np.sort(con.execute(f'SELECT CAST("{r.statistic}" AS DOUBLE) FROM match_rows '
                                   f'WHERE Div = ? AND "{r.statistic}" IS NOT NULL', [r.Div]).fetchnumpy()[
            next(iter(con.execute(f'SELECT CAST("{r.statistic}" AS DOUBLE) FROM match_rows LIMIT 0').fetchnumpy()))])
        assert len(vals) == r.n
        for p, q in [(0.25, r.q25), (0.5, r.q50), (0.75, r.q75)]:
            target = int(np.ceil(p * r.n))
            lo = np.searchsorted(vals, q, "left") + 1
            hi = np.searchsorted(vals, q, "right")
            assert lo - 0.01 * r.n - 1 <= target <= hi + 0.01 * r.n + 1


def test_approx_distinct_close(spark, sf_mid):
    got = {(r.Div, r.Season): r for r in P.approx_distinct_matches(spark, sf_mid).collect()}
    exact = duck(sf_mid).execute(
        "SELECT Div, Season, count(DISTINCT (Date, HomeTeam, AwayTeam)) FROM match_rows GROUP BY ALL").fetchall()
    bad = sum(1 for d, s, e in exact if abs(got[(d, s)].matches - e) > 0.05 * e)
    assert bad <= 0.05 * len(exact)
    assert all(r.matches <= r.lines for r in got.values())


def test_spectrum_rows_sum_to_one():
    rows = R.spectrum_rows(np.array([3.0, 1.0, 0.0]), 2)
    assert rows[-1][2] == 1.0
