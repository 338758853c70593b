"""Evaluation jobs over the scored-rows table, per model and split.

The scored input is every row with a score and a 0/1 label, repeats
counted.  Each job takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.functions import parsing
from scorekit.operators import analysis, calibration, drift, metrics
from scorekit.plans import inputs
from scorekit.session import cut_lineage, materialize_small, scratch_path

GROUP = ["model_name", "split"]
DIMENSIONS = ("order_vehicle_id", "create_hour", "order_type")


def threshold_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored row with its predicted class at the 0.5 threshold."""
    s = inputs.scored(spark, folder)
    return s.select("order_id", "model_name", "score", "label",
                    parsing.threshold_score("score", 0.5).alias("predicted"))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(inputs.scored(spark, folder), GROUP)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(inputs.scored(spark, folder), GROUP).select(*GROUP, "auc")


def score_buckets(spark: SparkSession, folder: str) -> DataFrame:
    ev = metrics.ScoreEvaluation(inputs.scored(spark, folder), GROUP)
    return ev.buckets()


def score_ks_table(spark: SparkSession, folder: str) -> DataFrame:
    ev = metrics.ScoreEvaluation(inputs.scored(spark, folder), GROUP)
    return ev.ks_table()


def score_ks(spark: SparkSession, folder: str) -> DataFrame:
    ev = metrics.ScoreEvaluation(inputs.scored(spark, folder), GROUP)
    return ev.ks()


def score_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentile points 1..99 of each model's training scores."""
    s = inputs.scored(spark, folder).filter(F.col("split") == "train")
    return metrics.quantiles(s, ["model_name"], "score", 100)


def auc_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """AUC within each value of each analysis dimension (null is its own
    segment): the dimensions are unpivoted so one histogram serves all."""
    s = metrics.labelled(inputs.scored(spark, folder))
    long = s.select(*GROUP, "score", "label",
                    *[F.col(d).cast("string").alias(d) for d in DIMENSIONS]).unpivot(
        [*GROUP, "score", "label"], list(DIMENSIONS), "dimension", "segment")
    keys = [*GROUP, "dimension", "segment"]
    hist = cut_lineage(metrics.score_histogram(long, keys))
    return metrics.auc_from_histogram(hist, keys).select(*keys, "rows", "auc")


def approx_score_buckets(spark: SparkSession, folder: str, rank_error: float = 1e-3) -> DataFrame:
    """Score buckets and gaps from approximate quantile cuts (one sketch per
    group, ten times tighter than ``rank_error``).  Rows are counted by bucket,
    never by score, so many different scores cost nothing."""
    s = metrics.labelled(inputs.scored(spark, folder))
    # kept, since a sketch may give other cuts when it runs again
    cuts = materialize_small(metrics.approx_bucket_cuts(s, GROUP, "score", 10, int(round(10 / rank_error))))
    rows = s.select(*GROUP, F.col("score").alias("value"), F.lit(1).alias("n"), F.col("label").alias("bad"), (1 - F.col("label")).alias("good"))
    return metrics.ks_table(metrics.buckets(rows, cuts, GROUP), GROUP).select(
        *GROUP, "seq", "min_score", "max_score", "order_num", "bad_num", "gap")


def _score_as_feature(s: DataFrame, keys: list[str], counts: dict) -> DataFrame:
    """Score histogram in the feature-analysis layout: a null score is missing."""
    miss = F.col("score").isNull() | F.isnan("score")
    return (s.select(*keys, F.when(~miss, F.col("score")).alias("value"),
                     F.when(miss, F.lit(parsing.MISSING)).otherwise(F.lit(parsing.NUMERIC))
                     .alias("state"),
                     *[F.when(c, 1).otherwise(0).alias(n) for n, c in counts.items()])
            .groupBy(*keys, "value", "state")
            .agg(*[F.sum(n).cast("long").alias(n) for n in counts]))


def score_feature_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's score analysed like a feature per split: right-closed
    equal-frequency bins (a missing bin first), KS and IV."""
    s = inputs.scored(spark, folder).filter(F.col("label").isin(0, 1))
    hist = _score_as_feature(s, GROUP, {"good": F.col("label") == 0, "bad": F.col("label") == 1})
    groups = s.select(*GROUP).distinct()
    an = analysis.FeatureAnalysis(hist, groups, GROUP, 10, 3)
    kv = groups.join(an.ks_iv(), GROUP, "left")      # a group with one score has no bins
    return kv.select(*GROUP, "bins", F.round("ks", 3).alias("ks"), F.round("iv", 3).alias("iv"))


def score_psi(spark: SparkSession, folder: str) -> DataFrame:
    """Stability of each model's score from its training to its test rows."""
    s = inputs.scored(spark, folder)
    hist = _score_as_feature(s, ["model_name"], {"base": F.col("split") == "train",
                                                 "comp": F.col("split") == "test"})
    return drift.DriftAnalysis(hist, ["model_name"], 10, 3).psi()


def model_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """AUC, KS, precision, recall, bad rate and score PSI side by side."""
    s = inputs.scored(spark, folder)
    ev = metrics.ScoreEvaluation(s, GROUP)
    auc = ev.auc().select(*GROUP, "rows", (F.col("bad") / F.col("rows")).alias("bad_rate"), "auc")
    ks = ev.ks()
    cm = metrics.confusion_matrix(s, GROUP).select(*GROUP, "pos_precision", "pos_recall")
    psi = score_psi(spark, folder).select("model_name", "psi")
    return (auc.join(ks, GROUP, "left").join(cm, GROUP, "left").join(psi, "model_name", "left")
            .select(*GROUP, "rows", "bad_rate", "auc", "ks", "pos_precision", "pos_recall", "psi"))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Observed bad rate against mean score per score decile, to check that
    scores read as probabilities."""
    hist = cut_lineage(metrics.score_histogram(metrics.labelled(inputs.scored(spark, folder)), GROUP))
    return metrics.calibration(hist, metrics.exact_bucket_cuts(hist, GROUP, 10), GROUP)


def calibrate_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of a bad order for every test row, from a mapping learnt on
    each model's training rows.  The mappings are saved for later orders."""
    finite = F.abs("score") < float("inf")      # neither null nor NaN
    once = inputs.scored(spark, folder).filter(finite).dropDuplicates(["model_name", "order_id"])
    train = cut_lineage(once.filter((F.col("split") == "train") & F.col("label").isin(0, 1)).select("model_name", "score", "label"))
    test, saved = once.filter(F.col("split") == "test").select("model_name", "order_id", "score"), scratch_path(spark, "calibration")
    out = test.limit(0).withColumn("probability", F.lit(None).cast("double"))
    for name in sorted(r["model_name"] for r in train.select("model_name").distinct().collect()):
        mapping = calibration.fit(train.filter(F.col("model_name") == name))
        mapping.save(f"{saved}/{name}")
        out = out.unionByName(calibration.probabilities(test.filter(F.col("model_name") == name), mapping))
    return out


def compare_models(spark: SparkSession, folder: str, a: str = "risk_gbt_a", b: str = "risk_gbt_b") -> DataFrame:
    """Both models on just the orders that both scored: their AUCs, and how
    often each is right where only it flags the order."""
    s = inputs.scored(spark, folder).filter(F.col("score").isNotNull() & ~F.isnan("score"))
    once = s.dropDuplicates(["model_name", "order_id"])
    first = once.filter((F.col("model_name") == a) & F.col("label").isin(0, 1)).select(
        "order_id", "split", "label", F.col("score").alias("a"))
    both = cut_lineage(first.join(once.filter(F.col("model_name") == b).select(
        "order_id", F.col("score").alias("b")), "order_id"))
    only = {"a": (F.col("a") > 0.5) & (F.col("b") <= 0.5), "b": (F.col("b") > 0.5) & (F.col("a") <= 0.5)}
    out = both.groupBy("split").agg(
        F.count("*").alias("orders"),
        *[x for m, c in only.items() for x in (F.count(F.when(c, 1)).alias(f"flagged_{m}_only"),
                                               F.avg(F.when(c, F.col("label"))).alias(f"bad_rate_{m}_only"))])
    for m in only:
        out = out.join(metrics.roc_auc(both, ["split"], m).select("split", F.col("auc").alias(f"auc_{m}")), "split", "left")
    return out.select("split", "orders", "auc_a", "auc_b", "flagged_a_only", "bad_rate_a_only",
                      "flagged_b_only", "bad_rate_b_only")
