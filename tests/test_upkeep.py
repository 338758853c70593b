"""Jobs that keep features, scores and models fit for use."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from scorekit.operators import broken_days, calibration, history, trees
from scorekit.plans import feature_jobs, model_jobs, score_jobs


def test_history_knows_only_what_was_loaded_before_the_day(spark):
    at = lambda day, hour=12: dt.datetime(2020, 5, day, hour, tzinfo=dt.timezone.utc)
    day = lambda d: dt.date(2020, 5, d)
    rows = [(1, at(2), day(1), 7, 70, 1, 1), (1, at(2), day(1), 7, 70, 1, 1),   # a copy
            (1, at(5), day(1), 7, 70, 0, 1),                # corrected on the 5th
            (2, at(4, 0), day(3), 7, None, 1, 0),           # loaded as the 4th began
            (3, at(9), day(4), 7, 70, None, 1), (4, at(9), day(5), 7, 70, 1, 0), (5, at(9), day(6), 8, 70, 1, None)]
    df = spark.createDataFrame(rows, "order_id long, loaded_at timestamp, dt date, user_id long, driver_id long, label int, is_prepaid int")
    got = {(r[0], r[1].astimezone(dt.timezone.utc).day): tuple(r)[2:] for r in history.add_history(df).collect()}
    assert got == {(1, 2): (0, None, None, 0, None, None), (1, 5): (0, None, None, 0, None, None),
                   (2, 4): (1, 1.0, 1.0, None, None, None), (3, 9): (1, 1.0, 1.0, 1, 1.0, 1.0),
                   (4, 9): (2, 1.0, 1.0, 1, 1.0, 1.0), (5, 9): (0, None, None, 1, 0.0, 0.0)}
    assert history.add_history(df.limit(0)).collect() == []


def test_broken_days_of_a_small_table(spark):
    rows = [(dt.date(2020, 5, d), int(i % 4 == 0 and d != 3), None if d == 2 and i % 5 else 1.0, "nan" if d == 4 else "x")
            for d in range(1, 5) for i in range(60)]
    df = spark.createDataFrame(rows, "dt date, label int, a double, b string")
    got = [tuple(r) for r in broken_days.broken_days(df, ["a", "b"]).orderBy("dt").collect()]
    assert got == [(dt.date(2020, 5, 2), "a", 0.8, 0.0), (dt.date(2020, 5, 3), "label", 0.0, 0.25), (dt.date(2020, 5, 4), "b", 1.0, 0.0)]
    assert broken_days.broken_days(df.filter("dt = '2020-05-04'"), ["a", "b"]).isEmpty()


def test_known_failures_are_found(spark, sf01):
    found = feature_jobs.find_broken_days(spark, sf01).collect()
    assert {r["dt"] for r in found} == {dt.date(2020, 6, 17), dt.date(2020, 6, 24)}
    assert {"label", "driver_age"} <= {r["column_name"] for r in found}


def least_squares(points):
    """The never falling fit by its definition: the greatest, over starts up to
    a point, of the least mean over ends from it on."""
    def mean(a, b):
        return sum(n * y for _, n, y in points[a:b + 1]) / sum(n for _, n, _ in points[a:b + 1])
    return [max(min(mean(a, b) for b in range(i, len(points))) for a in range(i + 1)) for i in range(len(points))]


def test_calibration_is_the_least_squares_fit(spark):
    rows = [((i * 37 % 50) // 2 / 25, int((i * 7919) % 50 < i * 37 % 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "score double, label int")
    points = [(r[0], r[1], r[2]) for r in df.groupBy("score").agg(F.count("*"), F.avg("label")).orderBy("score").collect()]
    model, want = calibration.fit(df), least_squares(points)
    between = [(points[k][0] + points[k + 1][0]) / 2 for k in range(len(points) - 1)]
    asked = [p[0] for p in points] + between + [-1.0, 2.0]
    want = want + [(a + b) / 2 for a, b in zip(want, want[1:])] + [want[0], want[-1]]
    got = {r["score"]: r["probability"] for r in calibration.probabilities(spark.createDataFrame([(a,) for a in asked], "score double"), model).collect()}
    assert [got[a] for a in asked] == pytest.approx(want, abs=1e-12)


def test_calibrated_scores_keep_their_order(spark, sf001):
    got = score_jobs.calibrate_scores(spark, sf001).toPandas()
    test = spark.read.parquet(f"{sf001}/scored_orders.parquet").filter("split = 'test' AND score IS NOT NULL AND NOT isnan(score)")
    assert len(got) == test.select("model_name", "order_id").distinct().count() > 0
    for _, own in got.groupby("model_name"):
        assert own.sort_values("score")["probability"].diff().min() >= 0 and own["probability"].between(0, 1).all()


def test_shifts_add_up_to_the_move_of_the_mean_margin(spark, sf001):
    got = model_jobs.explain_score_shift(spark, sf001).collect()
    model = model_jobs.saved_model(spark, sf001)
    assert {r["feature_name"] for r in got} == set(model.used_features())
    samples = spark.read.parquet(f"{sf001}/order_samples.parquet").select("sample_split", *model.used_features())
    mean = {r[0]: r[1] for r in trees.margin_column(samples, model).groupBy("sample_split").agg(F.avg("margin")).collect()}
    assert sum(r["shift"] for r in got) == pytest.approx(mean[1] - mean[0], abs=1e-9)
