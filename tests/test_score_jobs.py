"""Evaluation jobs on small scored tables, against counts over all pairs of rows."""

import random

import pytest

from scorekit.plans import score_jobs

COLUMNS = ["order_id", "model_name", "split", "score", "label", "order_vehicle_id", "create_hour", "order_type"]
SCHEMA = ("order_id long, model_name string, split string, score double, label int, "
          "order_vehicle_id int, create_hour int, order_type int")


def pair_auc(rows):
    good, bad = ([r["score"] for r in rows if r["label"] == k] for k in (0, 1))
    if not good or not bad:
        return None
    return sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(good) / len(bad)


@pytest.fixture(scope="module")
def scored(spark, tmp_path_factory):
    rnd = random.Random(3)
    rows = [(i, "m", ("train", "test")[i % 2], rnd.randint(0, 400) / 400, int(rnd.random() < 0.3),
             rnd.choice([1, 2, None]), rnd.randint(0, 2), 1) for i in range(600)]
    rows += [(1000, "m", "train", 0.5, 0, 9, 23, 2), (1001, "m", "train", None, 1, 1, 1, 1), (1002, "m", "test", 0.5, None, 1, 1, 1)]
    folder = str(tmp_path_factory.mktemp("scored"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/scored_orders.parquet")
    return folder, [r for r in (dict(zip(COLUMNS, r)) for r in rows) if r["score"] is not None and r["label"] is not None]


def test_auc_of_each_segment(spark, scored):
    folder, rows = scored
    expected = {}
    for r in rows:
        for d in ("order_vehicle_id", "create_hour", "order_type"):
            segment = None if r[d] is None else str(r[d])
            expected.setdefault((r["split"], d, segment), []).append(r)
    got = {(r["split"], r["dimension"], r["segment"]): r for r in score_jobs.auc_by_segment(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, own in expected.items():
        assert got[key]["rows"] == len(own)
        assert got[key]["auc"] == pytest.approx(pair_auc(own)), key


def test_scorecard_joins_all_measures(spark, scored):
    folder, rows = scored
    psi = score_jobs.score_psi(spark, folder).collect()
    card = {r["split"]: r for r in score_jobs.model_scorecard(spark, folder).collect()}
    assert card.keys() == {"train", "test"} and len(psi) == 1
    for split, r in card.items():
        own = [x for x in rows if x["split"] == split]
        flagged = [x for x in own if x["score"] > 0.5]
        hits = sum(x["label"] for x in flagged)
        assert r["rows"] == len(own) and r["bad_rate"] == pytest.approx(sum(x["label"] for x in own) / len(own))
        assert r["auc"] == pytest.approx(pair_auc(own))
        assert r["pos_precision"] == pytest.approx(hits / len(flagged), abs=1e-3)
        assert r["pos_recall"] == pytest.approx(hits / sum(x["label"] for x in own), abs=1e-3)
        assert r["psi"] == psi[0]["psi"]


def test_equal_periods_have_no_drift(spark, tmp_path):
    rows = [(i, m, split, (i + (m == "moved") * (split == "test") * 50) / 200, 0, 1, 1, 1)
            for m in ("same", "moved") for split in ("train", "test") for i in range(100)]
    rows.append((500, "only-train", "train", 0.5, 1, 1, 1, 1))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/scored_orders.parquet")
    got = {r["model_name"]: r for r in score_jobs.score_psi(spark, str(tmp_path)).collect()}
    assert got["same"]["psi"] == 0 and got["moved"]["psi"] > 0.25
    assert got["same"]["sample1_hit_ratio"] == got["same"]["sample2_hit_ratio"] == 1
    assert "only-train" not in got


def test_approximate_buckets_hold_every_row_once(spark, scored):
    folder, rows = scored
    got = score_jobs.approx_score_buckets(spark, folder).collect()
    for split in ("train", "test"):
        own, buckets = [x for x in rows if x["split"] == split], [r for r in got if r["split"] == split]
        assert len(buckets) == 10
        for r in buckets:
            assert abs(r["order_num"] - len(own) / 10) <= 6      # scores tie
        assert sum(r["order_num"] for r in buckets) == len(own)
        assert sum(r["bad_num"] for r in buckets) == sum(x["label"] for x in own)
