"""Exact equal-frequency cuts and bin labels.

Cuts for ``K`` parts over ``n`` sorted hits ``v[1..n]`` are the distinct
values ``v[floor(n*i/K)]`` for ``i = 1..K`` (rank 0 skipped), so the last
cut is the maximum.  Bins are right-closed, ties never split, and no bin is
empty.  The cut table holds at most ``K`` values per group, which bounds
what is broadcast back to the histogram.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.operators import ranking


def ranked_hits(hits: DataFrame, keys: list[str], weight: str = "n",
                n_ranges: int = ranking.DEFAULT_RANGES) -> DataFrame:
    """Hits histogram with exact running totals ``cum_<weight>`` and the
    group's total ``n_hits``."""
    ranked = ranking.running_totals(hits, keys, "value", [weight], n_ranges)
    return ranked.withColumnRenamed(f"tot_{weight}", "n_hits")


def cut_positions(ranked: DataFrame, keys: list[str], weight: str, parts: dict) -> DataFrame:
    """Rows ``(keys, kind, i, value)`` for several position rules in one pass.

    ``parts`` maps a kind to ``(parts, rule, first, last)``.
    """
    lo = F.col(f"cum_{weight}") - F.col(weight) + 1
    hi = F.col(f"cum_{weight}")
    arrays = []
    for kind, (k, rule, first, last) in parts.items():
        idx = ranking.position_indexes(lo, hi, F.col("n_hits"), k, rule, first, last)
        arrays.append(F.transform(idx, _tagger(kind)))
    allpos = arrays[0] if len(arrays) == 1 else F.concat(*arrays)
    return (ranked.filter(F.col(weight) > 0)
            .select(*keys, "value", F.explode(allpos).alias("_p"))
            .select(*keys, F.col("_p.kind").alias("kind"), F.col("_p.i").alias("i"), "value"))


def _tagger(kind: str):
    def tag(i):
        return F.struct(F.lit(kind).alias("kind"), i.cast("int").alias("i"))
    return tag


def cut_arrays(positions: DataFrame, keys: list[str], kind: str = "cut") -> DataFrame:
    """``(keys, cuts)`` with the sorted distinct cut values of each group."""
    return (positions.filter(F.col("kind") == kind)
            .groupBy(*keys).agg(F.array_sort(F.collect_set("value")).alias("cuts")))


def right_closed_bin(value: Column, cuts: Column) -> Column:
    """1 + the number of cuts strictly below the value."""
    return F.size(F.filter(cuts, lambda c: c < value)) + 1


def left_closed_bucket(value: Column, cuts: Column) -> Column:
    """The number of cuts at or below the value (0-based bucket)."""
    return F.size(F.filter(cuts, lambda c: c <= value))


def format_bound(x: Column, decimals: int = 3) -> Column:
    """A bound rounded half-up and printed in plain decimal form with at
    least one digit after the point, e.g. 1.0, 0.125, -3.5."""
    d = F.coalesce(F.round(x, decimals).try_cast(f"decimal(38,{max(decimals, 1)})").cast("string"),
                   F.format_string("%.1f", x.cast("double")))      # beyond 38 digits, or infinite
    stripped = F.regexp_replace(d, "0+$", "")
    return F.when(x.isNull(), F.lit(None)).otherwise(
        F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped))


def span_label(bin_no: Column, lower: Column, upper: Column, decimals: int = 3) -> Column:
    """'[lo,hi]' for the first bin, '(lo,hi]' after it."""
    return F.concat(F.when(bin_no == 1, F.lit("[")).otherwise(F.lit("(")),
                    format_bound(lower, decimals), F.lit(","),
                    format_bound(upper, decimals), F.lit("]"))
