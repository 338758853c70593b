import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from scorekit.operators import analysis, drift, histogram
from scorekit.plans import feature_jobs

G1_VALUES = [0, 0, 1, 1, 2, 3, 3, 3, 3, 6, 7, 8, None, None]
G1_LABELS = [0, 0, 0, 0, 0, 1, 0, 1, 0, 1, 0, 1, 1, 0]


def _analysis(spark, values, labels, parts=4):
    df = spark.createDataFrame([(None if v is None else float(v), y) for v, y in zip(values, labels)],
                               "x double, label int")
    hist = histogram.cell_histogram(df, ["x"], histogram.label_counts())
    groups = spark.createDataFrame([("x",)], "feature string")
    return analysis.FeatureAnalysis(hist, groups, ["feature"], parts, 3, n_ranges=3)


def test_golden_bins_ks_woe_iv(spark):
    an = _analysis(spark, G1_VALUES, G1_LABELS)
    rep = [r.asDict() for r in an.bin_report().orderBy("seq").collect()]
    assert [r["span"] for r in rep] == ["Nan", "[0.0,1.0]", "(1.0,3.0]", "(3.0,8.0]"]
    assert [r["order_num"] for r in rep] == [2, 4, 5, 3]
    assert [r["bin_ks"] for r in rep] == [None, 50.0, 37.5, 0.0]
    assert [r["woe"] for r in rep] == [0.5878, 0.0, 0.1823, 1.2809]
    assert [r["bin_iv"] for r in rep] == [0.0522, 0.0, 0.0122, 0.37]
    s = an.summary().collect()[0]
    assert (s["ks"], s["iv"], s["coverage"], s["zero_ratio"]) == (50.0, 0.434, 0.857, 0.167)
    assert (s["class_num"], s["avg_val"], s["min_val"], s["max_val"]) == (7, 3.083, 0.0, 8.0)
    assert (s["seg_25"], s["med"], s["seg_75"]) == (1.0, 3.0, 6.0)
    assert (s["hit_overdue_ratio"], s["miss_overdue_ratio"]) == (0.333, 0.5)


def test_no_good_rows_gives_infinite_woe(spark):
    an = _analysis(spark, [1, 1, 2, 2, 3, 3], [0, 0, 1, 0, 1, 1], parts=3)
    woes = {r["seq"]: r["woe"] for r in an.bin_table().collect()}
    assert woes[3] == math.inf
    assert an.ks_iv().collect()[0]["iv"] == math.inf


def test_constant_and_empty_features(spark):
    an = _analysis(spark, [5, 5, 5, None], [0, 1, 0, 1])
    s = an.summary().collect()[0]
    assert s["ks"] is None and s["iv"] is None and s["avg_val"] is None and s["class_num"] == 1
    assert an.bin_counts().count() == 0
    an = _analysis(spark, [None, None], [0, 1])
    s = an.summary().collect()[0]
    assert s["coverage"] == 0.0 and s["class_num"] == 0 and s["miss_overdue_ratio"] == 0.5
    assert s["zero_ratio"] is None and s["min_val"] is None


def test_fewer_hits_than_parts(spark):
    an = _analysis(spark, [1, 2, 3], [0, 1, 0], parts=10)
    assert an.value_bins().count() == 3
    q = an.quartiles().collect()[0]
    assert q["seg_25"] is None and q["med"] is None


def _psi(spark, base, comp, parts=4):
    rows = [(None if v is None else float(v), 0) for v in base] + \
           [(None if v is None else float(v), 1) for v in comp]
    df = spark.createDataFrame(rows, "x double, sample_split int")
    hist = histogram.cell_histogram(df, ["x"], histogram.split_counts())
    return drift.DriftAnalysis(hist, ["feature"], parts, 3, n_ranges=2).psi().collect()


def test_golden_psi(spark):
    r = _psi(spark, G1_VALUES, [-1, 1, 2, 3, 4, 9, 9, 10, None, None])[0]
    assert (r["psi"], r["sample1_hit_ratio"], r["sample2_hit_ratio"]) == (0.282, 0.857, 0.8)


def test_psi_edge_cases(spark):
    assert _psi(spark, [5, 5, 5], [4, 5, 6, 7])[0]["psi"] == 0.347
    assert _psi(spark, [1, 2, 3, 4], [1, 1, 1, 1])[0]["psi"] == math.inf
    r = _psi(spark, [1, 2, 3, 4], [None, None])[0]
    assert r["psi"] is None and r["sample2_hit_ratio"] == 0.0
    assert _psi(spark, [1, 2, 3, 4, 5, 6, 7, 8], [1, 2, 3, 4, 5, 6, 7, 8])[0]["psi"] == 0.0


def _brute_bins(values, labels, parts):
    """Exact equal-frequency cuts and per-bin counts, computed in pandas."""
    v = np.sort(np.array([x for x in values if x is not None]))
    n = len(v)
    cuts = sorted({v[n * i // parts - 1] for i in range(1, parts + 1) if n * i // parts >= 1})
    counts = {}
    for x, y in zip(values, labels):
        if x is None:
            continue
        b = 1 + sum(c < x for c in cuts)
        counts.setdefault(b, [0, 0])[y] += 1
    return cuts, counts


def test_bins_match_brute_force_on_tables(spark, sf001):
    df = spark.read.parquet(f"{sf001}/order_samples.parquet").filter(F.col("label").isin(0, 1))
    an = feature_jobs.sample_screen(spark, sf001).analysis()
    bins = an.value_bins().toPandas()
    pdf = df.select("order_distance", "total_pickup_num", "label").toPandas()
    for feat in ("order_distance", "total_pickup_num"):
        vals = [None if pd.isna(x) else float(x) for x in pdf[feat]]
        cuts, counts = _brute_bins(vals, list(pdf["label"]), 10)
        got = bins[bins.feature == feat].sort_values("bin")
        assert list(got["upper"]) == cuts
        assert list(got["good_num"]) == [counts[b][0] for b in sorted(counts)]
        assert list(got["bad_num"]) == [counts[b][1] for b in sorted(counts)]
