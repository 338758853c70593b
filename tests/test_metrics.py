import numpy as np
from pyspark.sql import functions as F

from scorekit.operators import metrics, ranking

SCORES = [.1, .2, .3, .4, .5, .5, .7, .8, .9, .95]
LABELS = [0, 0, 1, 0, 1, 0, 1, 0, 1, 1]


def _df(spark):
    return spark.createDataFrame([("m", "t", s, y) for s, y in zip(SCORES, LABELS)] +
                                 [("m", "t", None, 1), ("m", "t", 0.3, None)],  # made-up odd rows
                                 "model_name string, split string, score double, label int")


def test_golden_auc_confusion_ks(spark):
    ev = metrics.ScoreEvaluation(_df(spark), ["model_name", "split"], parts=4)
    assert ev.auc().collect()[0]["auc"] == 0.78
    t = ev.ks_table().orderBy("seq").collect()
    assert [(r["order_num"], r["bad_num"]) for r in t] == [(2, 0), (2, 1), (3, 2), (3, 2)]
    assert [r["gap"] for r in t] == [40.0, 40.0, 20.0, 0.0]
    assert ev.ks().collect()[0]["ks"] == 40.0
    c = metrics.confusion_matrix(_df(spark), ["model_name", "split"]).collect()[0]
    assert (c["tp"], c["fp"], c["tn"], c["fn"]) == (3, 1, 4, 2)
    assert (c["pos_precision"], c["pos_recall"]) == (0.75, 0.6)


def _brute_auc(s, y):
    s, y = np.asarray(s), np.asarray(y)
    pos, neg = s[y == 1], s[y == 0]
    gt = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
    return gt / (len(pos) * len(neg))


def test_auc_matches_pairwise_count(spark, sf001):
    df = spark.read.parquet(f"{sf001}/scored_orders.parquet")
    got = {(r["model_name"], r["split"]): r["auc"]
           for r in metrics.roc_auc(df, ["model_name", "split"], n_ranges=4).collect()}
    pdf = df.toPandas()
    pdf = pdf[pdf.score.notna() & pdf.label.isin([0, 1])]
    for (m, sp), g in pdf.groupby(["model_name", "split"]):
        assert abs(got[(m, sp)] - _brute_auc(g.score, g.label)) < 1e-12


def test_running_totals_exact_with_ranges(spark):
    rng = np.random.default_rng(7)
    vals = np.round(rng.normal(size=500), 2)
    rows = [("a" if i % 3 else None, float(v), int(c)) for i, (v, c) in
            enumerate(zip(vals, rng.integers(1, 5, 500)))]
    df = spark.createDataFrame(rows, "g string, value double, n long")
    hist = df.groupBy("g", "value").agg(F.sum("n").alias("n"))
    got = ranking.running_totals(hist, ["g"], "value", ["n"], n_ranges=7).toPandas()
    for g, grp in got.groupby("g", dropna=False):
        grp = grp.sort_values("value")
        assert list(grp["cum_n"]) == list(grp["n"].cumsum())
        assert (grp["tot_n"] == grp["n"].sum()).all()


def test_score_quantiles_are_observed_positions(spark):
    df = spark.createDataFrame([("m", float(v)) for v in range(1, 201)], "model_name string, score double")
    q = {r["percentile"]: r["quantile"] for r in metrics.quantiles(df, ["model_name"]).collect()}
    assert q[1] == 2.0 and q[50] == 100.0 and q[99] == 198.0 and len(q) == 99
