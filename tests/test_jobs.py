import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorekit.operators import binning, prepare
from scorekit.plans import feature_jobs, inputs, io_jobs, model_jobs, score_jobs
from scorekit.sources import tables, tsv


def save(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def written(spark, monkeypatch, module):
    """Paths that ``module`` asks for, by name."""
    paths, real = {}, module.scratch_path
    monkeypatch.setattr(module, "scratch_path", lambda s, name: paths.setdefault(name, real(s, name)))
    return paths


def test_each_folder_has_its_own_sample_table(spark, tmp_path):
    for k in (1, 2):
        save(spark, tmp_path / str(k), "order_samples", [(i,) for i in range(k)], "order_id long")
    assert [io_jobs.read_sample_table(spark, str(tmp_path / str(k))).count() for k in (1, 2, 1)] == [1, 2, 1]
    with pytest.raises(AnalysisException):
        tables.read_table(spark, "no_such_table")


def test_text_survives_tsv(spark, tmp_path):
    texts = [" 310", "310 ", "\\N", "\\\\N", "a\tb", 'say "x"', '"', "one\ntwo\r\nthree", "\\n", "\\\\\n", "", None, "NULL", " ", "\\", "é"]
    schema = "n int, text string, day date"
    df = spark.createDataFrame([(i, t, dt.date(2020, 1, 1 + i % 2)) for i, t in enumerate(texts)], schema)
    tsv.write_tsv(df, str(tmp_path / "a"), 2)
    tsv.write_tsv_partitioned(df, str(tmp_path / "b"), ["day"])
    for name, by in (("a", ()), ("b", ("day",))):
        got = tsv.read_tsv(spark, str(tmp_path / name), StructType.fromDDL(schema), by).orderBy("n").collect()
        assert [r["text"] for r in got] == texts


def test_every_file_without_a_header_is_named(spark):
    lines = spark.createDataFrame([(f"f{i}", 1, "no header") for i in range(9)], "path string, line_no long, line string")
    with pytest.raises(tsv.BadHeaderError, match="f0.*f8"):
        tsv.check_headers(lines)


def test_valid_rows_are_filtered_in_the_scan(spark, tmp_path):
    save(spark, tmp_path, "t", [(1, 1), (-1, 1), (None, 2), (2, 3), (2, None), (3, 2)], "order_vehicle_id int, order_type int")
    kept = prepare.filter_valid_rows(spark.read.parquet(f"{tmp_path}/t.parquet"))
    assert sorted(map(tuple, kept.collect())) == [(1, 1), (3, 2)]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Not(EqualTo(order_vehicle_id,-1))" in plan          # a filter pushed to the scan


def test_absent_whitelisted_features_are_an_error(spark, sf001):
    with pytest.raises(prepare.MissingColumnsError, match="vehicle_seat_type_enum.*driver_90d"):
        prepare.select_features(inputs.samples(spark, sf001), inputs.whitelist(spark, sf001))


def test_large_bounds_have_labels(spark):
    df = spark.createDataFrame([(1.0,), (1e37,), (float("inf"),), (None,), (-3.5,)], "x double")
    got = [r[0] for r in df.select(binning.format_bound(F.col("x"))).collect()]
    assert got[0] == "1.0" and len(got[1]) >= 38 and got[2] is not None and got[3:] == [None, "-3.5"]


def test_a_group_with_one_score_is_reported(spark, tmp_path):
    rows = [(i, "a", "train", 0.5, i % 2) for i in range(6)] + [(i, "b", "train", i / 40, i % 2) for i in range(40)]
    save(spark, tmp_path, "scored_orders", rows, "order_id long, model_name string, split string, score double, label int")
    assert sorted(r["model_name"] for r in score_jobs.score_feature_report(spark, str(tmp_path)).collect()) == ["a", "b"]


def test_training_stops_at_the_first_round_past_patience():
    assert model_jobs.stopping_round([.5, .6, .55, .55, .9], 2) == (1, 4)
    assert model_jobs.stopping_round([.5, None, .7], 2) == (2, 3)
    assert model_jobs.stopping_round([], 2) == (0, 0)


def test_what_jobs_write_beside_their_result(spark, sf001, monkeypatch):
    paths = written(spark, monkeypatch, feature_jobs)
    feature_jobs.assemble_features(spark, sf001)
    names = spark.read.parquet(paths["feature-names"]).orderBy("position").collect()
    table = spark.read.parquet(f"{sf001}/order_samples.parquet")
    assert [r["feature_name"] for r in names] == [c for c in table.columns if c in {r["feature_name"] for r in names}]
    feature_jobs.psi_bins(spark, sf001)
    other = table.filter("sample_split is null or sample_split not in (0, 1)").count()
    assert spark.read.parquet(paths["other-flag-rows"]).first()["rows"] == other
    paths = written(spark, monkeypatch, model_jobs)
    scored = model_jobs.predict_scores(spark, sf001)
    auc = spark.read.parquet(paths["prediction-auc"]).first()["auc"]
    own = scored.filter("label in (0, 1)").toPandas()
    rank = own["score"].rank()
    bad = own["label"] == 1
    assert abs(auc - (rank[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())) < 1e-9


def test_scoring_reads_the_model_store(spark, sf001, tmp_path):
    with pytest.raises(AnalysisException):
        model_jobs.load_and_score(spark, sf001, str(tmp_path / "empty"))
    assert model_jobs.load_and_score(spark, sf001).count() > 0


def test_calibration_and_model_comparison(spark, sf001):
    scored = spark.read.parquet(f"{sf001}/scored_orders.parquet").toPandas()
    usable = scored[scored.score.notna() & scored.label.isin([0, 1])]
    got = score_jobs.score_calibration(spark, sf001).toPandas()
    for (model, split), own in usable.groupby(["model_name", "split"]):
        part = got[(got.model_name == model) & (got.split == split)].sort_values("seq")
        assert part.order_num.sum() == len(own) and part.mean_score.is_monotonic_increasing
        assert abs((part.order_num * part.mean_score).sum() - own.score.sum()) < 1e-6
        assert abs((part.order_num * part.bad_rate).sum() - own.label.sum()) < 1e-6
    once = scored[scored.score.notna()].drop_duplicates(["model_name", "order_id"])
    both = once[(once.model_name == "risk_gbt_a") & once.label.isin([0, 1])].merge(once[once.model_name == "risk_gbt_b"], on="order_id", suffixes=("", "_b"))
    for r in score_jobs.compare_models(spark, sf001).collect():
        own = both[both.split == r["split"]]
        only = own[(own.score > .5) & (own.score_b <= .5)]
        assert (r["orders"], r["flagged_a_only"]) == (len(own), len(only))
        assert r["bad_rate_a_only"] is None if only.empty else abs(r["bad_rate_a_only"] - only.label.mean()) < 1e-9


def test_drift_by_day(spark):
    from math import log

    from scorekit.operators import drift
    base = [("f", float(v), "numeric", 1, 0) for v in (1, 2, 3, 4)]
    da = drift.DriftAnalysis(spark.createDataFrame(base, "feature string, value double, state string, base long, comp long"), ["feature"], 2)
    days = [("f", 1, 1.0, "numeric", 3), ("f", 1, 9.0, "numeric", 1), ("f", 1, None, "missing", 4), ("f", 2, 4.0, "numeric", 2), ("f", 3, None, "missing", 1)]
    got = {r["day"]: r for r in da.psi_by(spark.createDataFrame(days, "feature string, day int, value double, state string, n long"), "day").collect()}
    assert (got[1]["rows"], got[1]["hit_ratio"]) == (8, 0.5)
    assert abs(got[1]["psi"] - (-.25 * log(.5 / .75) + .25 * log(.5 / .25))) < 1e-12
    assert got[2]["psi"] == float("inf") and got[3]["psi"] is None
