"""Model evaluation over scored rows: AUC, confusion counts, score buckets,
KS tables and quantiles.

Scores are first aggregated into a histogram ``(group, value, n, bad,
good)``; ties collapse into one row and every later step is exact.  Ranks
come from ``ranking.running_totals``, so no group (a model, a segment that
holds a third of all rows) is ever sorted inside one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.operators import binning, ranking
from scorekit.session import materialize_small, persist


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


def labelled(df: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Rows with a score and a 0/1 label (NaN scores count as missing)."""
    return df.filter(F.col(score).isNotNull() & ~F.isnan(F.col(score)) &
                     F.col(label).isin(0, 1))


def score_histogram(df: DataFrame, keys: list[str], score: str = "score",
                    label: str = "label") -> DataFrame:
    """``keys, value, n, bad, good`` over labelled rows; one row per distinct score."""
    y = F.col(label)
    return (df.groupBy(*keys, F.col(score).alias("value"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.when(y == 1, 1).otherwise(0)).cast("long").alias("bad"),
                 F.sum(F.when(y == 0, 1).otherwise(0)).cast("long").alias("good")))


def auc_from_histogram(hist: DataFrame, keys: list[str],
                       n_ranges: int = ranking.DEFAULT_RANGES) -> DataFrame:
    """``keys, rows, bad, good, auc``: probability that a bad row outscores a
    good one, ties counting one half; null with a single class."""
    ranked = ranking.running_totals(hist, keys, "value", ["good"], n_ranges)
    below = F.col("cum_good") - F.col("good")
    contrib = F.col("bad").cast("double") * (below.cast("double") + F.col("good") / 2.0)
    agg = ranked.groupBy(*keys).agg(
        F.sum("n").alias("rows"), F.sum("bad").alias("bad"), F.sum("good").alias("good"),
        F.sum(contrib).alias("_s"))
    both = (F.col("bad") > 0) & (F.col("good") > 0)
    return agg.select(*keys, "rows", "bad", "good",
                      F.when(both, F.col("_s") / (F.col("bad").cast("double") *
                                                 F.col("good").cast("double"))).alias("auc"))


def roc_auc(df: DataFrame, keys: list[str], score: str = "score", label: str = "label",
            n_ranges: int = ranking.DEFAULT_RANGES) -> DataFrame:
    hist = persist(score_histogram(labelled(df, score, label), keys, score, label))
    return auc_from_histogram(hist, keys, n_ranges)


def confusion_matrix(df: DataFrame, keys: list[str], score: str = "score",
                     label: str = "label", threshold: float = 0.5,
                     decimals: int = 3) -> DataFrame:
    """TP, FP, TN, FN at ``score > threshold`` with positive precision and
    recall rounded half-up; absent cells are 0."""
    s = labelled(df, score, label)
    pos = F.col(score) > F.lit(float(threshold))
    y = F.col(label) == 1

    def cnt(c: Column) -> Column:
        return F.sum(F.when(c, 1).otherwise(0)).cast("long")

    agg = s.groupBy(*keys).agg(cnt(pos & y).alias("tp"), cnt(pos & ~y).alias("fp"),
                               cnt(~pos & ~y).alias("tn"), cnt(~pos & y).alias("fn"))
    return agg.select(
        *keys, "tp", "fp", "tn", "fn",
        F.round(_div(F.col("tp"), F.col("tp") + F.col("fp")), decimals).alias("pos_precision"),
        F.round(_div(F.col("tp"), F.col("tp") + F.col("fn")), decimals).alias("pos_recall"))


def exact_bucket_cuts(hist: DataFrame, keys: list[str], parts: int = 10,
                      n_ranges: int = ranking.DEFAULT_RANGES) -> DataFrame:
    """``keys, cuts``: distinct ``v[ceil(n*i/K)]`` for ``i = 1..K-1``."""
    ranked = binning.ranked_hits(hist.select(*keys, "value", "n"), keys, "n", n_ranges)
    pos = binning.cut_positions(ranked, keys, "n", {"cut": (parts, "ceil", 1, parts - 1)})
    return binning.cut_arrays(pos, keys, "cut")


def approx_bucket_cuts(df: DataFrame, keys: list[str], score: str = "score",
                       parts: int = 10, accuracy: int = 10_000) -> DataFrame:
    """``keys, cuts`` from an approximate quantile sketch per group (rank
    error about ``1 / accuracy`` of the group size), in one aggregation."""
    pct = [i / parts for i in range(1, parts)]
    return (df.groupBy(*keys)
            .agg(F.percentile_approx(score, pct, accuracy).alias("_q"))
            .select(*keys, F.array_sort(F.array_distinct("_q")).alias("cuts")))


def buckets(hist: DataFrame, cuts: DataFrame, keys: list[str]) -> DataFrame:
    """Left-closed buckets (a score's bucket is the number of cuts at or
    below it); empty buckets give no row.  ``keys, seq, min_score,
    max_score, order_num, bad_num, good_num``."""
    b = (ranking.null_safe_join(hist, F.broadcast(cuts), keys)
         .withColumn("_bucket", binning.left_closed_bucket(F.col("value"), F.col("cuts"))))
    agg = b.groupBy(*keys, "_bucket").agg(
        F.min("value").alias("min_score"), F.max("value").alias("max_score"),
        F.sum("n").cast("long").alias("order_num"), F.sum("bad").cast("long").alias("bad_num"),
        F.sum("good").cast("long").alias("good_num"))
    w = Window.partitionBy(*keys).orderBy("_bucket")
    return agg.select(*keys, F.row_number().over(w).alias("seq"), "min_score", "max_score",
                      "order_num", "bad_num", "good_num")


def _pct1(x: Column) -> Column:
    """A share as a percent with one decimal, halves to even."""
    return F.bround(1000 * x, 0) / 10


def ks_table(bk: DataFrame, keys: list[str]) -> DataFrame:
    """Share, bad rate, cumulative bad and good rates and their gap per
    bucket, each rate a one-decimal percent; the gap is taken between the
    rounded rates and rounded to two decimals."""
    wg = Window.partitionBy(*keys)
    wc = (Window.partitionBy(*keys).orderBy("seq")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    t = (bk.withColumn("_N", F.sum("order_num").over(wg))
         .withColumn("_B", F.sum("bad_num").over(wg))
         .withColumn("_G", F.sum("good_num").over(wg))
         .withColumn("_cb", F.sum("bad_num").over(wc))
         .withColumn("_cg", F.sum("good_num").over(wc)))
    t = (t.withColumn("pct", _pct1(_div(F.col("order_num"), F.col("_N"))))
         .withColumn("overdue", _pct1(_div(F.col("bad_num"), F.col("order_num"))))
         .withColumn("cum_bad_rate", _pct1(_div(F.col("_cb"), F.col("_B"))))
         .withColumn("cum_good_rate", _pct1(_div(F.col("_cg"), F.col("_G"))))
         .withColumn("gap", F.round(F.abs(F.col("cum_bad_rate") - F.col("cum_good_rate")), 2)))
    return t.drop("_N", "_B", "_G", "_cb", "_cg")


def score_ks(table: DataFrame, keys: list[str]) -> DataFrame:
    """Largest gap per group; null when the group holds one label class."""
    return (table.groupBy(*keys)
            .agg(F.max("gap").alias("_ks"), F.sum("bad_num").alias("_b"),
                 F.sum("good_num").alias("_g"))
            .select(*keys, F.when((F.col("_b") > 0) & (F.col("_g") > 0), F.col("_ks")).alias("ks")))


class ScoreEvaluation:
    """Shared, persisted score histogram of one scored table."""

    def __init__(self, df: DataFrame, keys: list[str], score: str = "score",
                 label: str = "label", parts: int = 10,
                 n_ranges: int = ranking.DEFAULT_RANGES):
        self.keys = keys
        self.parts = parts
        self.n_ranges = n_ranges
        self.df = df
        self.hist = persist(score_histogram(labelled(df, score, label), keys, score, label))
        self._buckets = None

    def auc(self) -> DataFrame:
        return auc_from_histogram(self.hist, self.keys, self.n_ranges)

    def buckets(self) -> DataFrame:
        if self._buckets is None:
            cuts = materialize_small(exact_bucket_cuts(self.hist, self.keys, self.parts,
                                                       self.n_ranges))
            self._buckets = materialize_small(buckets(self.hist, cuts, self.keys))
        return self._buckets

    def ks_table(self) -> DataFrame:
        return ks_table(self.buckets(), self.keys)

    def ks(self) -> DataFrame:
        return score_ks(self.ks_table(), self.keys)


def quantiles(df: DataFrame, keys: list[str], score: str = "score", parts: int = 100,
              n_ranges: int = ranking.DEFAULT_RANGES) -> DataFrame:
    """``keys, percentile, quantile``: observed ``v[ceil(n*i/parts)]`` for
    ``i = 1..parts-1``."""
    s = df.filter(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
    hist = s.groupBy(*keys, F.col(score).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = binning.ranked_hits(hist, keys, "n", n_ranges)
    pos = binning.cut_positions(ranked, keys, "n", {"q": (parts, "ceil", 1, parts - 1)})
    return pos.select(*keys, F.col("i").alias("percentile"), F.col("value").alias("quantile"))


def calibration(hist: DataFrame, cuts: DataFrame, keys: list[str]) -> DataFrame:
    """Mean score and bad rate of each left-closed bucket: ``keys, seq,
    order_num, mean_score, bad_rate``."""
    b = (ranking.null_safe_join(hist, cuts, keys)
         .withColumn("_bucket", binning.left_closed_bucket(F.col("value"), F.col("cuts")))
         .groupBy(*keys, "_bucket")
         .agg(F.sum("n").cast("long").alias("order_num"), F.sum("bad").alias("_bad"),
              F.sum(F.col("value") * F.col("n")).alias("_total")))
    w = Window.partitionBy(*keys).orderBy("_bucket")        # at most one row per bucket
    return b.select(*keys, F.row_number().over(w).alias("seq"), "order_num",
                    (F.col("_total") / F.col("order_num")).alias("mean_score"),
                    (F.col("_bad") / F.col("order_num")).alias("bad_rate"))
