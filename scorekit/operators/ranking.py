"""Exact ranks over value histograms, without one task per group.

A window ``partitionBy(group).orderBy(value)`` sends all distinct values of a
group (a feature, a model's scores) to a single task, which does not scale
to billions of distinct values.  Here each group is first cut into value
ranges with ``percentile_approx`` over its distinct values; range totals
give exact offsets, and the window runs per ``(group, range)``.  The result
is exact whatever the approximate ranges are, because ranges only decide
which task sums which values.

The range bounds are collected once (their size is groups x ranges) and
fed back as a local relation, so every branch that reads them sees the same
bounds even if a stage is recomputed after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

DEFAULT_RANGES = 64


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as an ordinary key value."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                       for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    out = left.join(r, on=cond, how=how)
    return out.drop(*[f"__r_{k}" for k in keys])


def _range_bounds(hist: DataFrame, keys: list[str], value: str, n_ranges: int) -> DataFrame:
    pct = [i / n_ranges for i in range(1, n_ranges)]
    rows = (hist.groupBy(*keys)
            .agg(F.percentile_approx(value, pct, 2000).alias("_bounds"))
            .collect())
    schema = StructType([hist.schema[k] for k in keys] +
                        [StructField("_bounds", ArrayType(DoubleType()))])
    data = [tuple(r[k] for k in keys) + (sorted(set(float(b) for b in (r["_bounds"] or []))),)
            for r in rows]
    return hist.sparkSession.createDataFrame(data, schema)


def running_totals(hist: DataFrame, keys: list[str], value: str, weights: list[str],
                   n_ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``cum_<w>``: the sum of ``w`` over rows of the same group with a
    value less than or equal to this row's, and ``tot_<w>``, the group's
    total, for each weight column.

    ``hist`` must hold one row per (group, non-null value).  The per-range
    windows hold a slice of a group each; only the range totals (groups x
    ranges rows) are windowed per group.
    """
    if n_ranges <= 1:
        w = (Window.partitionBy(*keys).orderBy(value)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        wg = Window.partitionBy(*keys)
        return hist.withColumns({**{f"cum_{c}": F.sum(c).over(w) for c in weights},
                                 **{f"tot_{c}": F.sum(c).over(wg) for c in weights}})

    bounds = _range_bounds(hist, keys, value, n_ranges)
    ranged = (null_safe_join(hist, F.broadcast(bounds), keys)
              .withColumn("_range", F.size(F.filter("_bounds", lambda b: b < F.col(value))))
              .drop("_bounds"))
    totals = ranged.groupBy(*keys, "_range").agg(*[F.sum(c).alias(f"_tot_{c}") for c in weights])
    wr = (Window.partitionBy(*keys).orderBy("_range")
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    wg = Window.partitionBy(*keys)
    offsets = totals.select(*keys, "_range", *[
        (F.sum(f"_tot_{c}").over(wr) - F.col(f"_tot_{c}")).alias(f"_off_{c}") for c in weights],
        *[F.sum(f"_tot_{c}").over(wg).alias(f"tot_{c}") for c in weights])
    w = (Window.partitionBy(*keys, "_range").orderBy(value)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = null_safe_join(ranged, offsets, keys + ["_range"])
    out = out.withColumns({f"cum_{c}": F.sum(c).over(w) + F.col(f"_off_{c}") for c in weights})
    return out.drop("_range", *[f"_off_{c}" for c in weights])


def _idiv(a: Column, b: Column) -> Column:
    """floor(a / b) for longs with b > 0, exact."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def position_indexes(lo: Column, hi: Column, n: Column, parts: int, rule: str,
                     first: int = 1, last: int | None = None) -> Column:
    """Array of indexes ``i`` whose target rank falls in ``[lo, hi]``.

    Target ranks (1-based) for ``i = first..last`` of ``parts``:

    * ``'floor'``: ``floor(n*i/parts)`` (equal-frequency cuts; rank 0 skipped)
    * ``'ceil'``: ``ceil(n*i/parts)`` (left-closed bucket cuts, quantiles)
    * ``'floor1'``: ``floor(n*i/parts) + 1`` (positional quartiles)

    Only integer arithmetic is used, so the result is exact for any ``n``.
    """
    k = F.lit(parts).cast("long")
    lo = lo.cast("long")
    hi = hi.cast("long")
    n = n.cast("long")
    if last is None:
        last = parts
    if rule == "floor":
        # n*i >= k*lo  and  n*i < k*(hi+1)
        i_lo = _idiv(k * lo + n - 1, n)
        i_hi = _idiv(k * (hi + 1) - 1, n)
    elif rule == "ceil":
        # n*i > k*(lo-1)  and  n*i <= k*hi
        i_lo = _idiv(k * (lo - 1), n) + 1
        i_hi = _idiv(k * hi, n)
    elif rule == "floor1":
        # n*i >= k*(lo-1)  and  n*i < k*hi
        i_lo = _idiv(k * (lo - 1) + n - 1, n)
        i_hi = _idiv(k * hi - 1, n)
    else:
        raise ValueError(rule)
    a = F.greatest(i_lo, F.lit(first).cast("long"))
    b = F.least(i_hi, F.lit(last).cast("long"))
    return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<long>"))


def values_at_positions(ranked: DataFrame, keys: list[str], value: str, weight: str,
                        n: str, parts: int, rule: str, first: int = 1,
                        last: int | None = None) -> DataFrame:
    """(keys, i, value) for each target position, from a ranked histogram that
    carries ``cum_<weight>`` and the group size in column ``n``."""
    lo = F.col(f"cum_{weight}") - F.col(weight) + 1
    hi = F.col(f"cum_{weight}")
    idx = position_indexes(lo, hi, F.col(n), parts, rule, first, last)
    return (ranked.filter(F.col(weight) > 0)
            .select(*keys, F.explode(idx).alias("i"), F.col(value))
            .withColumn("i", F.col("i").cast("int")))
