from decimal import Decimal, getcontext

import numpy as np

from scorekit.operators import correlation
from scorekit.plans import feature_jobs

getcontext().prec = 60


def plain(x, y):
    """Pearson correlation with 60 digits over the rows that have both values."""
    both = [(a, b) for a, b in zip(x, y) if a is not None and b is not None]
    if len(both) < 2 or any(abs(v) == np.inf for p in both for v in p) or min(len(set(c)) for c in zip(*both)) < 2:
        return len(both), None
    a, b = ([Decimal(v) for v in c] for c in zip(*both))
    ma, mb = sum(a) / len(a), sum(b) / len(b)
    cov = sum((p - ma) * (q - mb) for p, q in zip(a, b))
    return len(both), round(float(cov / (sum((p - ma) ** 2 for p in a) * sum((q - mb) ** 2 for q in b)).sqrt()), 6)


def test_correlations_match_exact_arithmetic(spark):
    rng = np.random.default_rng(6)
    base = rng.normal(size=400)
    columns = {
        "a": base, "b": base + rng.normal(size=400), "large_mean": 1e12 + 0.01 * base + 0.004 * rng.normal(size=400),
        "constant": np.full(400, 0.1), "huge": base * 1e200, "tiny": -base * 1e-200, "infinite": np.where(base > 2.5, np.inf, base),
        "far_where_b_is_missing": base.copy(), "rare": rng.normal(size=400), "never": base}
    data = {n: [float(v) for v in c] for n, c in columns.items()}
    for i in range(0, 400, 3):
        data["b"][i], data["far_where_b_is_missing"][i] = None, 1e15
    data["rare"] = [v if i in (5, 8) else None for i, v in enumerate(data["rare"])]
    data["never"] = [None] * 400
    names = list(data)
    df = spark.createDataFrame(list(zip(*data.values())), ", ".join(f"{n} double" for n in names)).repartition(3)
    got = correlation.correlations(df, names).collect()
    assert len(got) == len(names) * (len(names) - 1) // 2
    for r in got:
        assert r["feature_a"] < r["feature_b"]
        rows, value = plain(data[r["feature_a"]], data[r["feature_b"]])
        assert (r["rows"], r["correlation"]) == (rows, value), r
        assert r["near_duplicate"] == (value is not None and abs(value) >= 0.9)
    assert [r["correlation"] for r in correlation.correlations(df.limit(0), ["a", "b"]).collect()] == [None]


def test_chosen_features_are_no_near_duplicates(spark, sf001, monkeypatch):
    paths, real = {}, feature_jobs.scratch_path
    monkeypatch.setattr(feature_jobs, "scratch_path", lambda s, name: paths.setdefault(name, real(s, name)))
    got = feature_jobs.choose_model_features(spark, sf001, least_iv=0.0, greatest_psi=float("inf")).collect()
    twins = {frozenset((r["feature_a"], r["feature_b"])) for r in feature_jobs.feature_correlation_screen(spark, sf001).collect() if r["near_duplicate"]}
    selected = sorted((r for r in got if r["status"] == "selected"), key=lambda r: r["position"])
    names = [r["feature_name"] for r in selected]
    assert not any(frozenset((a, b)) in twins for a in names for b in names if a != b)
    assert [r["iv"] for r in selected] == sorted((r["iv"] for r in selected), reverse=True)
    for r in got:
        if r["status"] == "duplicate":
            assert r["duplicate_of"] == next(n for n in names if frozenset((n, r["feature_name"])) in twins)
    saved = spark.read.parquet(paths["whitelist"]).orderBy("position").collect()
    assert [r["feature_name"] for r in saved] == names
    assert {r["feature_name"] for r in got} == {r["feature_name"] for r in feature_jobs.feature_screening_table(spark, sf001).collect()}


def test_greedy_selection():
    pairs = {frozenset("ab"), frozenset("bc"), frozenset("ad"), frozenset("cd")}
    assert correlation.without_duplicates(list("abcd"), pairs) == {"a": None, "b": "a", "c": None, "d": "a"}


def test_absent_names_are_written_and_left_out(spark, sf001, monkeypatch):
    paths, real = {}, feature_jobs.scratch_path
    monkeypatch.setattr(feature_jobs, "scratch_path", lambda s, name: paths.setdefault(name, real(s, name)))
    got = feature_jobs.select_features(spark, sf001)
    samples = spark.read.parquet(f"{sf001}/order_samples.parquet")
    listed = []
    for r in spark.read.parquet(f"{sf001}/feature_whitelist.parquet").orderBy("position").collect():
        if r["feature_name"].strip() not in listed:
            listed.append(r["feature_name"].strip())
    absent = [r["feature_name"] for r in spark.read.parquet(paths["absent-features"]).collect()]
    assert sorted(absent) == sorted(n for n in listed if n not in samples.columns) and absent
    assert got.columns == [n for n in listed if n in samples.columns]
    assert got.exceptAll(samples.select(*got.columns)).isEmpty() and got.count() == samples.count()
