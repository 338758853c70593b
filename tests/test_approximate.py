"""Approximate quantiles keep their stated rank errors."""

import bisect
import math

from pyspark.sql import functions as F

from scorekit.plans import feature_jobs, score_jobs


def test_quartiles_lie_within_the_rank_error(spark, sf01):
    samples = spark.read.parquet(f"{sf01}/order_samples.parquet").filter("label IN (0, 1)")
    got = {r["feature_name"]: r for r in feature_jobs.approx_feature_quartiles(spark, sf01).collect()}
    assert got.keys() == {r["feature_name"] for r in feature_jobs.feature_quartiles(spark, sf01).collect()}
    for name in ("order_distance", "total_price_fen", "be_favorite_rate"):
        hits = sorted(float(r[0]) for r in samples.select(name).dropna().collect())
        for p, column in ((0.25, "seg_25"), (0.5, "med"), (0.75, "seg_75")):
            first, last = bisect.bisect_left(hits, got[name][column]) + 1, bisect.bisect_right(hits, got[name][column])
            rank, off = math.floor(len(hits) * p) + 1, math.ceil(1e-4 * len(hits))
            assert first <= last and first - off <= rank <= last + off


def test_buckets_are_near_the_exact_ones(spark, sf01):
    exact = {(r["model_name"], r["split"], r["seq"]): r for r in score_jobs.score_ks_table(spark, sf01).collect()}
    job = score_jobs.approx_score_buckets(spark, sf01)
    got = {(r["model_name"], r["split"], r["seq"]): r for r in job.collect()}
    assert got.keys() == exact.keys()
    rows = {tuple(r)[:2]: r["n"] for r in job.groupBy("model_name", "split").agg(F.sum("order_num").alias("n")).collect()}
    for key, r in got.items():
        assert abs(r["gap"] - exact[key]["gap"]) <= 0.5 + 1e-9
        assert r["min_score"] <= r["max_score"] and rows[key[:2]] > 0
        after = got.get((*key[:2], key[2] + 1))
        assert after is None or r["max_score"] < after["min_score"]
