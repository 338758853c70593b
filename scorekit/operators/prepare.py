"""Preparing a wide sample for analysis and training.

Feature lists are column names, so they live on the driver; every row-level
step is one projection or filter that Catalyst pushes toward the scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.functions import parsing

# Columns that identify, date, label or split a sample row; never features.
NON_FEATURES = ("order_id", "ab_order", "driver_id", "user_id", "dt", "label",
                "sample_split", "loaded_at")


def whitelist_names(whitelist: DataFrame) -> list[tuple[int, str]]:
    """(position, name) rows of a whitelist table, in position order."""
    rows = whitelist.select("position", "feature_name").orderBy("position").collect()
    return [(int(r["position"]), r["feature_name"]) for r in rows]


def whitelist_status(whitelist: DataFrame, columns: list[str],
                     non_features=NON_FEATURES) -> DataFrame:
    """One row per whitelist entry: its clean name and 'ok', 'duplicate',
    'absent' or 'not_feature'."""
    w = Window.partitionBy("clean_name").orderBy("position")
    cols = F.array(*[F.lit(c) for c in columns]) if columns else F.array().cast("array<string>")
    nonf = F.array(*[F.lit(c) for c in non_features])
    clean = parsing.trimmed("feature_name")
    return (whitelist
            .select(F.col("position").cast("int").alias("position"),
                    "feature_name", clean.alias("clean_name"))
            .withColumn("padded", F.col("clean_name") != F.col("feature_name"))
            .withColumn("first_pos", F.min("position").over(w))
            .withColumn("status",
                        F.when(F.col("position") > F.col("first_pos"), F.lit("duplicate"))
                        .when(~F.array_contains(cols, F.col("clean_name")), F.lit("absent"))
                        .when(F.array_contains(nonf, F.col("clean_name")), F.lit("not_feature"))
                        .otherwise(F.lit("ok")))
            .select("position", "feature_name", "clean_name", "padded", "status"))


def clean_whitelist(names: list[tuple[int, str]] | list[str]) -> list[str]:
    """Trimmed names in order, first occurrence only."""
    out: list[str] = []
    for item in names:
        name = item[1] if isinstance(item, tuple) else item
        n = name.strip()
        if n and n not in out:
            out.append(n)
    return out


def feature_list(whitelist: list[str], columns: list[str],
                 non_features=NON_FEATURES) -> list[str]:
    """Whitelist order, keeping names that are feature columns of the table."""
    cols = set(columns)
    return [n for n in clean_whitelist(whitelist) if n in cols and n not in non_features]


def features_in_table_order(whitelist: list[str], columns: list[str],
                            non_features=NON_FEATURES) -> list[str]:
    """Whitelisted feature columns in the table's own column order."""
    wanted = set(feature_list(whitelist, columns, non_features))
    return [c for c in columns if c in wanted]


class MissingColumnsError(ValueError):
    """``names`` are listed but absent from the table."""

    def __init__(self, names: list[str]):
        super().__init__("whitelisted features are not columns of the table: " + ", ".join(names))
        self.names = names


def select_features(df: DataFrame, whitelist: list[str]) -> DataFrame:
    """Project onto the whitelist in whitelist order; absent names are an error."""
    names = clean_whitelist(whitelist)
    absent = [n for n in names if n not in df.columns]
    if absent:
        raise MissingColumnsError(absent)
    return df.select(*names)


def long_values(df: DataFrame, keep: list[str], features: list[str],
                value_of) -> DataFrame:
    """One row per input row and feature: ``keep`` columns, feature, value.

    ``value_of(name, schema)`` gives the double expression of a feature.
    """
    schema = df.schema
    wide = df.select(*keep, *[value_of(f, schema).alias(f) for f in features])
    return wide.unpivot(keep, features, "feature", "value")


def _with_sql(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Replace columns by SQL expressions in one projection."""
    out = []
    for c in df.columns:
        out.append(f"{exprs[c]} AS {parsing.quote(c)}" if c in exprs else parsing.quote(c))
    return df.selectExpr(*out)


def coerce_and_fill(df: DataFrame, features: list[str],
                    missing: float = parsing.TRAINING_MISSING) -> DataFrame:
    """Every feature as a double with ``missing`` for anything absent; other
    columns (ids, label) are left alone."""
    schema = df.schema
    return _with_sql(df, {f: parsing.coerce_and_fill_sql(f, schema, missing) for f in features})


def cast_with_default(df: DataFrame, features: list[str],
                      default: float = parsing.EXPERIMENT_DEFAULT) -> DataFrame:
    schema = df.schema
    return _with_sql(df, {f: parsing.cast_with_default_sql(f, schema, default)
                          for f in features})


def remap_zero(df: DataFrame, features: list[str], replacement: float = -0.1) -> DataFrame:
    return _with_sql(df, {f: parsing.remap_zero_sql(parsing.quote(f), replacement)
                          for f in features})


def assemble_features(df: DataFrame, features: list[str], keep: list[str],
                      output: str = "features") -> DataFrame:
    """Pack prepared double features into one ordered ``array<double>``."""
    return df.select(*keep, F.array(*[F.col(f).cast("double") for f in features]).alias(output))


def filter_date_range(df: DataFrame, begin, end, date_col: str = "dt") -> DataFrame:
    """Rows with ``begin <= dt <= end``; filters on the raw column so it is
    pushed to the scan."""
    return df.filter(F.col(date_col).between(F.lit(begin), F.lit(end)))


def filter_valid_rows(df: DataFrame, vehicle_col: str = "order_vehicle_id",
                      type_col: str = "order_type", unknown: int = -1,
                      lo: int = 1, hi: int = 2) -> DataFrame:
    """Drop rows with an unknown vehicle class or an order type outside
    ``[lo, hi]``; null counts as the unknown value."""
    # a null fails both tests; plain columns let the scan skip rows
    return df.filter((F.col(vehicle_col) != unknown) & F.col(type_col).between(lo, hi))


def period_column(split, date_col: str = "dt") -> Column:
    """'train', 'test' or null for a row's date under out-of-time settings."""
    d = F.col(date_col)
    dirty = [F.lit(x) for x in split.dirty_days]
    clean = ~d.isin(*dirty) if dirty else F.lit(True)
    return (F.when(clean & d.between(F.lit(split.train_begin), F.lit(split.train_end)),
                   F.lit("train"))
            .when(clean & d.between(F.lit(split.test_begin), F.lit(split.test_end)),
                  F.lit("test")))


def split_out_of_time(df: DataFrame, split, date_col: str = "dt",
                      output: str = "period") -> DataFrame:
    """Rows in the train or test period, dirty days left out, tagged by period.

    The date-range predicate is added explicitly so that partitioned or
    statistics-bearing sources prune before the tagging projection.
    """
    lo = min(split.train_begin, split.test_begin)
    hi = max(split.train_end, split.test_end)
    return (df.filter(F.col(date_col).between(F.lit(lo), F.lit(hi)))
            .withColumn(output, period_column(split, date_col))
            .filter(F.col(output).isNotNull()))


def limit_rows(df: DataFrame, n: int = 2000) -> DataFrame:
    """A smoke sample of at most ``n`` rows, in no particular order."""
    return df.limit(n)


def as_date(x) -> _dt.date:
    return x if isinstance(x, _dt.date) else _dt.date.fromisoformat(str(x))
