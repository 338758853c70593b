"""Preparation and screening jobs on a small sample table."""

import datetime as dt

import pytest

from scorekit.operators import prepare
from scorekit.plans import feature_jobs

TEXTS = ["31", " 40", "", "nan", None, "1d", "+1e1"]


@pytest.fixture(scope="module")
def folder(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("samples"))
    rows = [(i, dt.datetime(2020, 5, 1), dt.date(2020, 5, 1 + i), i % 2, 0, None if i == 3 else i / 2, text)
            for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "order_id long, loaded_at timestamp, dt date, label int, sample_split int, "
                                "order_distance double, driver_age string").write.parquet(f"{path}/order_samples.parquet")
    names = ["driver_age", " order_distance ", "driver_age ", "no_such", "label"]
    spark.createDataFrame(list(enumerate(names, 1)), "position int, feature_name string").write.parquet(f"{path}/feature_whitelist.parquet")
    spark.read.parquet(f"{sf001}/train_settings.parquet").write.parquet(f"{path}/train_settings.parquet")
    return path


def test_whitelist_entries_are_judged(spark, folder):
    got = feature_jobs.whitelist_check(spark, folder).orderBy("position").collect()
    assert [(r["clean_name"], r["padded"], r["status"]) for r in got] == [
        ("driver_age", False, "ok"), ("order_distance", True, "ok"), ("driver_age", True, "duplicate"),
        ("no_such", False, "absent"), ("label", False, "not_feature")]


def test_missing_cells_take_the_sentinel(spark, folder):
    got = feature_jobs.coerce_and_fill(spark, folder).collect()
    value = {(r["feature"], r["order_id"]): r["value"] for r in got}
    assert len(got) == len(value) == 2 * len(TEXTS)
    assert [value["driver_age", i] for i in range(len(TEXTS))] == [31, 40, -999, -999, -999, -999, 10]
    assert [value["order_distance", i] for i in range(len(TEXTS))] == [0, 0.5, 1, -999, 2, 2.5, 3]


def test_date_range_includes_both_ends(spark, folder):
    df = spark.read.parquet(f"{folder}/order_samples.parquet")
    kept = prepare.filter_date_range(df, dt.date(2020, 5, 2), dt.date(2020, 5, 4))
    assert sorted(r["order_id"] for r in kept.collect()) == [1, 2, 3]


def test_a_smoke_sample_is_part_of_the_table(spark, folder, sf01):
    assert feature_jobs.limit_rows(spark, folder).count() == len(TEXTS)
    large, table = feature_jobs.limit_rows(spark, sf01), spark.read.parquet(f"{sf01}/order_samples.parquet")
    assert large.count() == 2000 and large.exceptAll(table).count() == 0


def test_screening_agrees_with_the_summary(spark, sf001):
    table = {r["feature_name"]: r for r in feature_jobs.feature_screening_table(spark, sf001).collect()}
    summary = {r["feature_name"]: r for r in feature_jobs.feature_summary(spark, sf001).collect()}
    screen = {r["feature_name"]: r for r in feature_jobs.screen_numeric_features(spark, sf001).collect()}
    assert table.keys() == screen.keys() and {n for n, r in table.items() if r["kept"]} == summary.keys()
    for name, r in table.items():
        assert r["kept"] == (r["invalid_cells"] == 0) == screen[name]["kept"]
        assert (r["ks"], r["iv"]) == ((summary[name]["ks"], summary[name]["iv"]) if r["kept"] else (None, None))
