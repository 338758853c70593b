"""Wide rows to per-feature value histograms in one pass.

Every analysis of a feature (screening, bins, KS, WOE, IV, quartiles, PSI)
needs only how often each distinct value occurs under each condition (label
0, label 1, base period, ...).  So the wide table is unpivoted and
aggregated once by ``(feature, value, state)`` with one conditional count
per condition.  Spark aggregates partially before the shuffle, so a hot
value (a shipper holding a tenth of the rows, a rate that is mostly zero)
costs one row per map task, not one per occurrence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorekit.functions import parsing


def cells(df: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per input row and feature: ``keep`` columns, ``feature``,
    ``value`` (double or null) and ``state`` ('numeric', 'missing', 'invalid').
    """
    keep = list(keep or [])
    schema = df.schema
    wide = df.selectExpr(*[parsing.quote(k) for k in keep],
                         *[f"{parsing.cell_state_sql(f, schema)} AS {parsing.quote(f)}"
                           for f in features])
    long = wide.unpivot(keep, features, "feature", "_cell")
    return long.select(*keep, "feature", F.col("_cell.value").alias("value"),
                       F.col("_cell.state").alias("state"))


def cell_histogram(df: DataFrame, features: list[str], counts: dict[str, Column],
                   by: dict[str, Column] | None = None) -> DataFrame:
    """``(feature, [by...], value, state, <count>...)`` where each count is the
    number of rows meeting its condition with that cell.  ``by`` adds grouping
    columns (a period, a model) computed from the row."""
    names = list(counts)
    by = by or {}
    flags = [F.when(cond, F.lit(1)).otherwise(F.lit(0)).alias(f"_c_{n}")
             for n, cond in counts.items()]
    # the features pass through untouched; parsing happens in cells()
    flagged = df.select(*[c.alias(k) for k, c in by.items()], *flags, *features)
    long = cells(flagged, features, keep=[*by, *[f"_c_{n}" for n in names]])
    return (long.groupBy("feature", *by, "value", "state")
            .agg(*[F.sum(f"_c_{n}").cast("long").alias(n) for n in names]))


def label_counts(label: str = "label") -> dict[str, Column]:
    """Conditions for the feature analysis: all rows, good (0) and bad (1)."""
    y = F.col(label)
    return {"n_all": F.lit(True), "good": y == 0, "bad": y == 1}


def split_counts(flag: str = "sample_split") -> dict[str, Column]:
    """Conditions for drift: base (0), comparison (1) and any other flag."""
    s = F.col(flag)
    return {"base": s == 0, "comp": s == 1, "other_flag": s.isNull() | ~s.isin(0, 1)}


def screening(hist: DataFrame, features: list[str], total: str = "n_all") -> DataFrame:
    """Numeric, missing and invalid cell counts per feature, and ``kept``
    (true when no cell is invalid).  One row per feature in ``features``."""
    spark = hist.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(features)],
                                  "feature_name string, _pos int")
    agg = (hist.groupBy(F.col("feature").alias("feature_name"))
           .agg(F.sum(total).alias("rows"),
                F.sum(F.when(F.col("state") == parsing.NUMERIC, F.col(total))).alias("numeric_cells"),
                F.sum(F.when(F.col("state") == parsing.MISSING, F.col(total))).alias("missing_cells"),
                F.sum(F.when(F.col("state") == parsing.INVALID, F.col(total))).alias("invalid_cells")))
    out = order.join(agg, "feature_name", "left")
    c = {k: F.coalesce(F.col(k), F.lit(0)).cast("long")
         for k in ("rows", "numeric_cells", "missing_cells", "invalid_cells")}
    return (out.select("feature_name", "_pos", *[v.alias(k) for k, v in c.items()])
            .withColumn("kept", F.col("invalid_cells") == 0)
            .orderBy("_pos").drop("_pos"))
