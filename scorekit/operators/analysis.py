"""Feature screening statistics: profile, quartiles, bins, KS, WOE and IV.

All of them are derived from one labelled value histogram
``(feature, value, state, good, bad)``.  The histogram is persisted once;
everything after the bin assignment works on tables of at most
``features x (K + 1)`` rows.

Conventions (per feature, over rows whose label is 0 or 1):

* a *hit* is a numeric cell; missing cells form a leading ``Nan`` bin;
* value bins are exact, right-closed and equal-frequency (see ``binning``);
* KS uses hits only; WOE and IV use all rows, the missing bin included;
* WOE has no smoothing: no bad rows gives 0, no good rows gives +Infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions import parsing
from scorekit.operators import binning, ranking
from scorekit.session import materialize_small, persist

INF = float("inf")

# Group key columns of the analysis; a plain feature analysis uses
# ["feature"], a per-period or per-model analysis adds its own columns.


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


class FeatureAnalysis:
    """Lazily built, persisted stages of the screening analysis.

    ``hist`` holds ``keys + [value, state, good, bad]`` where ``value`` is null
    for missing cells.  ``groups`` lists the analysed groups (one row per
    key combination) so that a group with no rows still reports.
    """

    def __init__(self, hist: DataFrame, groups: DataFrame, keys: list[str] | None = None,
                 parts: int = 10, decimals: int = 3, n_ranges: int = ranking.DEFAULT_RANGES):
        self.keys = list(keys or ["feature"])
        self.parts = parts
        self.decimals = decimals
        self.n_ranges = n_ranges
        self.groups = groups
        self.hist = persist(
            hist.filter(F.col("state") != parsing.INVALID)
            .withColumn("n", F.col("good") + F.col("bad"))
            .filter(F.col("n") > 0)
            .select(*self.keys, "value", "state", "n", "good", "bad"))
        self._stats = None
        self._positions = None
        self._bins = None
        self._cached = [self.hist]

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()

    # -- per-group totals ------------------------------------------------
    def stats(self) -> DataFrame:
        if self._stats is None:
            hit = F.col("state") == parsing.NUMERIC
            miss = F.col("state") == parsing.MISSING
            agg = self.hist.groupBy(*self.keys).agg(
                F.sum("n").alias("rows"),
                F.sum(F.when(hit, F.col("n"))).alias("hits"),
                F.sum(F.when(hit & (F.col("value") == 0), F.col("n"))).alias("zeros"),
                F.count(F.when(hit, F.col("value"))).alias("class_num"),
                F.sum(F.when(hit, F.col("value") * F.col("n"))).alias("sum_val"),
                F.min(F.when(hit, F.col("value"))).alias("min_val"),
                F.max(F.when(hit, F.col("value"))).alias("max_val"),
                F.sum(F.when(hit, F.col("bad"))).alias("bad_hits"),
                F.sum(F.when(hit, F.col("good"))).alias("good_hits"),
                F.sum("bad").alias("bad_all"),
                F.sum("good").alias("good_all"),
                F.sum(F.when(miss, F.col("n"))).alias("miss_rows"),
                F.sum(F.when(miss, F.col("bad"))).alias("miss_bad"))
            longs = ["rows", "hits", "zeros", "class_num", "bad_hits", "good_hits",
                     "bad_all", "good_all", "miss_rows", "miss_bad"]
            out = ranking.null_safe_join(self.groups, agg, self.keys, "left")
            out = out.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in longs})
            self._stats = materialize_small(out)
        return self._stats

    # -- exact positions: cuts and quartiles in one pass ------------------
    def positions(self) -> DataFrame:
        if self._positions is None:
            hits = (self.hist.filter(F.col("state") == parsing.NUMERIC)
                    .select(*self.keys, "value", "n"))
            ranked = binning.ranked_hits(hits, self.keys, "n", self.n_ranges)
            pos = binning.cut_positions(ranked, self.keys, "n", {
                "cut": (self.parts, "floor", 1, self.parts),
                "quartile": (4, "floor1", 1, 3)})
            self._positions = materialize_small(pos)
        return self._positions

    def cuts(self) -> DataFrame:
        return binning.cut_arrays(self.positions(), self.keys, "cut")

    # -- value bins ---------------------------------------------------------
    def value_bins(self) -> DataFrame:
        """``keys, bin, lower, upper, span, order_num, bad_num, good_num`` for
        every group with at least one hit."""
        if self._bins is None:
            cuts = self.cuts()
            stats = self.stats().select(*self.keys, "min_val")
            hits = self.hist.filter(F.col("state") == parsing.NUMERIC)
            # cuts: at most `parts` values per group, so the broadcast is bounded
            binned = (ranking.null_safe_join(hits, F.broadcast(cuts), self.keys)
                      .withColumn("bin", binning.right_closed_bin(F.col("value"), F.col("cuts"))))
            counts = binned.groupBy(*self.keys, "bin").agg(
                F.sum("n").alias("order_num"), F.sum("bad").alias("bad_num"),
                F.sum("good").alias("good_num"))
            b = ranking.null_safe_join(ranking.null_safe_join(counts, cuts, self.keys), stats, self.keys)
            b = (b.withColumn("upper", F.element_at("cuts", F.col("bin")))
                 .withColumn("lower", F.when(F.col("bin") == 1, F.col("min_val"))
                             .otherwise(F.element_at("cuts", F.col("bin") - 1)))
                 .withColumn("span", binning.span_label(F.col("bin"), F.col("lower"),
                                                        F.col("upper"), self.decimals))
                 .select(*self.keys, F.col("bin").cast("int").alias("bin"), "lower", "upper",
                         "span", "order_num", "bad_num", "good_num"))
            self._bins = materialize_small(b)
        return self._bins

    def bin_counts(self) -> DataFrame:
        """Missing bin (if any) then value bins, for groups with at least two
        distinct hit values: counts, share and bad rate (percent, unrounded)."""
        st = self.stats().filter(F.col("class_num") >= 2)
        vb = ranking.null_safe_join(self.value_bins(), st.select(*self.keys, "rows", "miss_rows"),
                                    self.keys)
        value_rows = vb.select(
            *self.keys,
            (F.col("bin") + F.when(F.col("miss_rows") > 0, 1).otherwise(0)).cast("int").alias("seq"),
            "span", "order_num", "bad_num", "good_num", "rows", F.lit(False).alias("is_missing"))
        miss = (st.filter(F.col("miss_rows") > 0)
                .select(*self.keys, F.lit(1).alias("seq"), F.lit("Nan").alias("span"),
                        F.col("miss_rows").alias("order_num"), F.col("miss_bad").alias("bad_num"),
                        (F.col("miss_rows") - F.col("miss_bad")).alias("good_num"), "rows",
                        F.lit(True).alias("is_missing")))
        allb = value_rows.unionByName(miss)
        return (allb.withColumn("order_ratio", 100 * _div(F.col("order_num"), F.col("rows")))
                .withColumn("overdue_ratio", 100 * _div(F.col("bad_num"), F.col("order_num"))))

    def bin_table(self) -> DataFrame:
        """Bins with cumulative rates, bin KS, WOE and bin IV, plus the
        group's KS and IV on every row.  Unrounded."""
        bc = self.bin_counts()
        st = self.stats().select(*self.keys, "bad_hits", "good_hits", "bad_all", "good_all")
        t = ranking.null_safe_join(bc, st, self.keys)
        w = (Window.partitionBy(*self.keys).orderBy("seq")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        vb = ~F.col("is_missing")
        cum_bad = F.sum(F.when(vb, F.col("bad_num")).otherwise(0)).over(w)
        cum_good = F.sum(F.when(vb, F.col("good_num")).otherwise(0)).over(w)
        one_class_hits = (F.col("bad_hits") == 0) | (F.col("good_hits") == 0)
        t = (t.withColumn("bad_ratio", F.when(vb & ~one_class_hits,
                                              100 * _div(cum_bad, F.col("bad_hits"))))
             .withColumn("good_ratio", F.when(vb & ~one_class_hits,
                                               100 * _div(cum_good, F.col("good_hits"))))
             .withColumn("bin_ks", F.abs(F.col("good_ratio") - F.col("bad_ratio"))))
        one_class = (F.col("bad_all") == 0) | (F.col("good_all") == 0)
        pb = _div(F.col("bad_num"), F.col("bad_all"))
        pg = _div(F.col("good_num"), F.col("good_all"))
        woe = (F.when(one_class, F.lit(None).cast("double"))
               .when(F.col("bad_num") == 0, F.lit(0.0))
               .when(F.col("good_num") == 0, F.lit(INF))
               .otherwise(F.log(_div(pb, pg))))
        t = t.withColumn("woe", woe)
        t = t.withColumn("bin_iv", F.when(F.col("woe").isNull(), F.lit(None).cast("double"))
                         .when(F.col("woe") == 0, F.lit(0.0))
                         .when(F.col("woe") == INF, F.lit(INF))
                         .otherwise((pb - pg) * F.col("woe")))
        wg = Window.partitionBy(*self.keys)
        t = (t.withColumn("ks", F.max("bin_ks").over(wg))
             .withColumn("iv", F.when(~one_class, F.sum("bin_iv").over(wg))))
        return t

    # -- per-group results ------------------------------------------------
    def ks_iv(self) -> DataFrame:
        """``keys, ks, iv`` (unrounded) for groups with bins."""
        return (self.bin_table().groupBy(*self.keys)
                .agg(F.max("ks").alias("ks"), F.max("iv").alias("iv"),
                     F.count(F.lit(1)).cast("int").alias("bins")))

    def quartiles(self) -> DataFrame:
        """``keys, seg_25, med, seg_75``: positional quartiles, null below 4 hits."""
        q = (self.positions().filter(F.col("kind") == "quartile")
             .groupBy(*self.keys)
             .agg(*[F.max(F.when(F.col("i") == i, F.col("value"))).alias(name)
                    for i, name in ((1, "seg_25"), (2, "med"), (3, "seg_75"))]))
        st = self.stats().select(*self.keys, "hits")
        out = ranking.null_safe_join(st, q, self.keys, "left")
        enough = F.col("hits") >= 4
        return out.select(*self.keys, *[F.when(enough, F.col(c)).alias(c)
                                        for c in ("seg_25", "med", "seg_75")])

    def profile(self) -> DataFrame:
        d = self.decimals
        st = self.stats()
        has = F.col("hits") > 0
        return st.select(
            *self.keys, "rows", "hits",
            F.round(F.coalesce(_div(F.col("hits"), F.col("rows")), F.lit(0.0)), d).alias("coverage"),
            F.round(F.when(has, _div(F.col("zeros"), F.col("hits"))), d).alias("zero_ratio"),
            F.col("class_num"),
            F.round(F.when(has, _div(F.col("sum_val"), F.col("hits"))), d).alias("avg_val"),
            "min_val", "max_val")

    def hit_miss(self) -> DataFrame:
        d = self.decimals
        return self.stats().select(
            *self.keys,
            F.round(_div(F.col("bad_hits"), F.col("hits")), d).alias("hit_overdue_ratio"),
            F.round(_div(F.col("miss_bad"), F.col("miss_rows")), d).alias("miss_overdue_ratio"))

    def summary(self) -> DataFrame:
        """One row per group: KS, IV, coverage, zero ratio, distinct count,
        mean, range, quartiles and hit and miss bad rates."""
        d = self.decimals
        prof = self.profile()
        q = self.quartiles()
        hm = self.hit_miss()
        kv = self.ks_iv()
        out = prof
        for other in (q, hm, kv):
            out = ranking.null_safe_join(out, other, self.keys, "left")
        varied = F.col("class_num") >= 2
        return out.select(
            *self.keys,
            F.round(F.when(varied, F.col("ks")), d).alias("ks"),
            F.round(F.when(varied, F.col("iv")), d).alias("iv"),
            "coverage", "zero_ratio", "class_num",
            F.when(varied, F.col("avg_val")).alias("avg_val"),
            "min_val",
            *[F.when(varied, F.col(c)).alias(c) for c in ("seg_25", "med", "seg_75")],
            "max_val", "hit_overdue_ratio", "miss_overdue_ratio")

    def bin_report(self) -> DataFrame:
        """The per-bin report, rounded for reading: percentages to 2 decimals,
        WOE and IV to 4; infinite values stay infinite."""
        t = self.bin_table()
        r2 = ("order_ratio", "overdue_ratio", "bad_ratio", "good_ratio", "bin_ks", "ks")
        r4 = ("woe", "bin_iv", "iv")
        return t.select(*self.keys, "seq", "span", "order_num", "bad_num", "good_num",
                        *[_round_keep_inf(c, 2) for c in r2[:5]],
                        *[_round_keep_inf(c, 4) for c in r4[:2]],
                        _round_keep_inf("ks", 2), _round_keep_inf("iv", 4))


def _round_keep_inf(c: str, d: int):
    col = F.col(c)
    return F.when(F.abs(col) == INF, col).otherwise(F.round(col, d)).alias(c)
