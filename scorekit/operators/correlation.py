"""Correlation of every pair of features over the rows in which both are present.

Missing values differ from pair to pair, so each pair has its own rows, means
and spreads.  They are found in two passes that Spark adds up from one row per
task and pair: first the pair's counts, sums and ranges, then the moments about
its own means, scaled by its ranges.  Deviations stay exact that way even where
a mean is large against its spread.  The number of pairs depends on the schema,
never on the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.functions import parsing
from scorekit.session import ship_package

NEAR_DUPLICATE = 0.9


def _pair_sums(values: DataFrame, features: list[str], names: list[str], add: dict, of_batch) -> DataFrame:
    """``of_batch(x)`` gives one [feature, feature] array for each of ``names``
    from a value matrix (NaN: missing); tasks merge them with ``add``."""
    count = len(features)
    a, b = np.triu_indices(count, 1)

    def run(batches):
        total = None
        for pdf in batches:
            own = of_batch(pdf.to_numpy(float))
            total = own if total is None else [add.get(n, np.add)(t, o) for n, t, o in zip(names, total, own)]
        if total is not None:
            yield pd.DataFrame({"a": a, "b": b} | {n: t[a, b].astype(float) for n, t in zip(names, total)})

    merged = {np.minimum: F.min, np.maximum: F.max}
    return (values.mapInPandas(run, "a int, b int, " + ", ".join(f"{n} double" for n in names))
            .groupBy("a", "b").agg(*[merged.get(add.get(n), F.sum)(n).alias(n) for n in names]))


def _ranges(x: np.ndarray) -> list[np.ndarray]:
    """For each pair (a, b) over the rows that have both: rows, sums, least and
    greatest values of a and of b."""
    count = x.shape[1]
    has = ~np.isnan(x)
    low, high, sums = np.full((count, count), np.inf), np.full((count, count), -np.inf), np.zeros((count, count))
    for b in range(count):
        rows, present = x[has[:, b]], has[has[:, b]]
        if len(rows):
            low[:, b] = np.where(present, rows, np.inf).min(0)
            high[:, b] = np.where(present, rows, -np.inf).max(0)
            sums[:, b] = np.where(present, rows, 0).sum(0)
    both = has.T.astype(float) @ has.astype(float)
    return [both, sums, sums.T, low, high, low.T, high.T]


def correlations(df: DataFrame, features: list[str], near_duplicate: float = NEAR_DUPLICATE) -> DataFrame:
    """(feature_a, feature_b, rows, correlation, near_duplicate) for every pair
    of ``features``, each with the name that comes first in ``feature_a``.

    correlation is null where fewer than two rows have both values, or where
    one of them is constant or infinite there.
    """
    spark = df.sparkSession
    ship_package(spark)
    features = sorted(features)
    count = len(features)
    schema = "feature_a string, feature_b string, rows long, correlation double, near_duplicate boolean"
    if count < 2:
        return spark.createDataFrame([], schema)
    values = df.selectExpr(*[f"{parsing.value_sql(f, df.schema)} AS _{i}" for i, f in enumerate(features)])
    names = ["n", "sum_a", "sum_b", "low_a", "high_a", "low_b", "high_b"]
    add = {"low_a": np.minimum, "high_a": np.maximum, "low_b": np.minimum, "high_b": np.maximum}
    first = {(r["a"], r["b"]): r for r in _pair_sums(values, features, names, add, _ranges).collect()}      # a row for each pair
    mean, scale = np.zeros((count, count)), np.zeros((count, count))        # of the row's feature beside the column's
    for (a, b), r in first.items():
        if r["n"] > 1 and np.isfinite([r["low_a"], r["high_a"], r["low_b"], r["high_b"]]).all() \
                and r["low_a"] < r["high_a"] and r["low_b"] < r["high_b"]:
            mean[a, b], mean[b, a] = r["sum_a"] / r["n"], r["sum_b"] / r["n"]
            scale[a, b], scale[b, a] = 1 / (r["high_a"] - r["low_a"]), 1 / (r["high_b"] - r["low_b"])

    def moments(x: np.ndarray) -> list[np.ndarray]:
        """Sums of deviations, squares and products for each pair."""
        has = ~np.isnan(x)
        out = np.zeros((5, count, count))
        for a in range(count - 1):
            rows, rest = has[:, a], slice(a + 1, None)
            both = has[rows, rest] & (scale[a, rest] > 0)
            with np.errstate(invalid="ignore"):
                p = np.where(both, (x[rows, a, None] - mean[a, rest]) * scale[a, rest], 0)
                q = np.where(both, (x[rows, rest] - mean[rest, a]) * scale[rest, a], 0)
            out[:, a, rest] = p.sum(0), q.sum(0), (p * p).sum(0), (q * q).sum(0), (p * q).sum(0)
        return list(out)

    second = _pair_sums(values, features, ["p", "q", "pp", "qq", "pq"], {}, moments).collect()
    out = []
    for r in second:
        n, (a, b), value = first[r["a"], r["b"]]["n"], (r["a"], r["b"]), None
        if scale[a, b]:
            spread = (r["pp"] - r["p"] ** 2 / n) * (r["qq"] - r["q"] ** 2 / n)
            value = round(min(1.0, max(-1.0, (r["pq"] - r["p"] * r["q"] / n) / spread ** 0.5)), 6)
        out.append((features[a], features[b], int(n), value, value is not None and abs(value) >= near_duplicate))
    found = {(a, b) for a, b, *_ in out}
    out += [(a, b, 0, None, False) for i, a in enumerate(features) for b in features[i + 1:] if (a, b) not in found]    # an empty table
    return spark.createDataFrame(out, schema)


def without_duplicates(ranked: list[str], duplicates: set[frozenset[str]]) -> dict[str, str | None]:
    """Go through ``ranked`` features, best first, and select each that is no
    near-duplicate of one selected before; the others map to the first such one."""
    selected: list[str] = []
    status: dict[str, str | None] = {}
    for name in ranked:
        status[name] = next((s for s in selected if frozenset((s, name)) in duplicates), None)
        if status[name] is None:
            selected.append(name)
    return status
