"""Population stability index between a base and a comparison population.

Cuts are the exact equal-frequency cuts of the base population's hits.
Comparison hits below the base minimum fall in the first bin and those
above the last cut in the last bin; with a single cut only comparison
values at or below it count.  ``p`` and ``q`` are shares of each
population's hits, so missingness shows only in the two hit ratios.
``PSI = sum((p - q) * ln(p / q))``; a bin with no comparison hits makes it
+Infinity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions import parsing
from scorekit.operators import binning, ranking
from scorekit.session import materialize_small, persist

INF = float("inf")


def _div(a, b):
    return F.try_divide(a.cast("double"), b.cast("double"))


class DriftAnalysis:
    """``hist`` holds ``keys + [value, state, base, comp]``."""

    def __init__(self, hist: DataFrame, keys: list[str] | None = None, parts: int = 10,
                 decimals: int = 3, n_ranges: int = ranking.DEFAULT_RANGES):
        self.keys = list(keys or ["feature"])
        self.parts = parts
        self.decimals = decimals
        self.n_ranges = n_ranges
        self.hist = persist(
            hist.filter((F.col("state") != parsing.INVALID) &
                        ((F.col("base") > 0) | (F.col("comp") > 0)))
            .select(*self.keys, "value", "state", "base", "comp"))
        self._stats = None
        self._bins = None
        self._cached = [self.hist]

    def unpersist(self) -> None:
        for df in self._cached:
            df.unpersist()

    def stats(self) -> DataFrame:
        if self._stats is None:
            hit = F.col("state") == parsing.NUMERIC
            s = self.hist.groupBy(*self.keys).agg(
                F.sum("base").alias("base_rows"),
                F.sum(F.when(hit, F.col("base"))).alias("base_hits"),
                F.sum("comp").alias("comp_rows"),
                F.sum(F.when(hit, F.col("comp"))).alias("comp_hits"),
                F.min(F.when(hit & (F.col("base") > 0), F.col("value"))).alias("base_min"))
            s = s.withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long")
                               for c in ("base_rows", "base_hits", "comp_rows", "comp_hits")})
            self._stats = materialize_small(s)
        return self._stats

    def cuts(self) -> DataFrame:
        base_hits = (self.hist.filter((F.col("state") == parsing.NUMERIC) & (F.col("base") > 0))
                     .select(*self.keys, "value", "base"))
        ranked = binning.ranked_hits(base_hits, self.keys, "base", self.n_ranges)
        pos = binning.cut_positions(ranked, self.keys, "base",
                                    {"cut": (self.parts, "floor", 1, self.parts)})
        return binning.cut_arrays(pos, self.keys, "cut")

    def bins(self) -> DataFrame:
        """``keys, bin, span, base_num, comp_num, p, q`` (unrounded)."""
        if self._bins is None:
            cuts = materialize_small(self.cuts())
            hits = self.hist.filter(F.col("state") == parsing.NUMERIC)
            ncuts = F.size("cuts")
            raw_bin = binning.right_closed_bin(F.col("value"), F.col("cuts"))
            single_above = (ncuts == 1) & (F.col("value") > F.element_at("cuts", 1))
            # at most `parts` cuts per group: bounded broadcast
            binned = (ranking.null_safe_join(hits, F.broadcast(cuts), self.keys)
                      .withColumn("bin", F.when(~single_above, F.least(raw_bin, ncuts)))
                      .filter(F.col("bin").isNotNull()))
            counts = binned.groupBy(*self.keys, "bin").agg(
                F.sum("base").alias("base_num"), F.sum("comp").alias("comp_num"))
            st = self.stats()
            b = ranking.null_safe_join(ranking.null_safe_join(counts, cuts, self.keys), st, self.keys)
            b = (b.withColumn("upper", F.element_at("cuts", F.col("bin")))
                 .withColumn("lower", F.when(F.col("bin") == 1, F.col("base_min"))
                             .otherwise(F.element_at("cuts", F.col("bin") - 1)))
                 .select(*self.keys, F.col("bin").cast("int").alias("bin"),
                         binning.span_label(F.col("bin"), F.col("lower"), F.col("upper"),
                                            self.decimals).alias("span"),
                         F.col("base_num").cast("long").alias("base_num"),
                         F.col("comp_num").cast("long").alias("comp_num"),
                         _div(F.col("base_num"), F.col("base_hits")).alias("p"),
                         F.when(F.col("comp_hits") > 0,
                                _div(F.col("comp_num"), F.col("comp_hits"))).alias("q")))
            self._bins = materialize_small(b)
        return self._bins

    def psi(self) -> DataFrame:
        """``keys, psi, sample1_hit_ratio, sample2_hit_ratio`` rounded half-up,
        one row per group with base hits and rows in both populations."""
        d = self.decimals
        term = (F.when(F.col("q") == 0, F.lit(INF))
                .otherwise((F.col("p") - F.col("q")) * F.log(_div(F.col("p"), F.col("q")))))
        per = self.bins().groupBy(*self.keys).agg(F.sum(term).alias("psi"))
        st = self.stats().filter((F.col("base_hits") > 0) & (F.col("base_rows") > 0) &
                                 (F.col("comp_rows") > 0))
        out = ranking.null_safe_join(st, per, self.keys, "left")
        psi = F.when(F.col("comp_hits") > 0, F.col("psi"))
        return out.select(
            *self.keys,
            F.when(F.abs(psi) == INF, psi).otherwise(F.round(psi, d)).alias("psi"),
            F.round(_div(F.col("base_hits"), F.col("base_rows")), d).alias("sample1_hit_ratio"),
            F.round(_div(F.col("comp_hits"), F.col("comp_rows")), d).alias("sample2_hit_ratio"))

    def psi_by(self, hist: DataFrame, by: str) -> DataFrame:
        """``keys, by, rows, hit_ratio, psi`` (unrounded): each value of ``by``
        compared with the whole base.  ``hist`` holds ``keys + [by, value,
        state, n]``; psi is null without hits."""
        keys = self.keys
        hit = F.col("state") == parsing.NUMERIC
        hist = hist.filter(F.col("state") != parsing.INVALID)
        total = hist.groupBy(*keys, by).agg(F.sum("n").cast("long").alias("rows"),
                                            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("hits"))
        cuts = materialize_small(self.cuts())
        ncuts = F.size("cuts")
        above = (ncuts == 1) & (F.col("value") > F.element_at("cuts", 1))
        counts = (hist.filter(hit).join(cuts, keys)
                  .withColumn("bin", F.when(~above, F.least(binning.right_closed_bin(F.col("value"), F.col("cuts")), ncuts)))
                  .groupBy(*keys, by, "bin").agg(F.sum("n").alias("n")))
        base = self.bins().filter(F.col("base_num") > 0).select(*keys, "bin", "p")
        q = F.coalesce(F.col("n"), F.lit(0)) / F.col("hits")
        term = F.when(F.col("hits") > 0, F.when(F.col("n").isNull(), F.lit(INF)).otherwise(
            (F.col("p") - q) * F.log(F.col("p") / q)))
        return (total.join(base, keys).join(counts, [*keys, by, "bin"], "left")
                .groupBy(*keys, by, "rows", "hits").agg(F.sum(term).alias("psi"))
                .select(*keys, by, "rows", (F.col("hits") / F.col("rows")).alias("hit_ratio"), "psi"))
