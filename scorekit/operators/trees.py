"""Boosted-tree models as node tables, and scoring with them.

A model is a table ``(model_name, tree, node, feature, threshold,
missing_left, gain, cover, leaf_value)``: the root is node 1, the children
of node ``k`` are ``2k`` and ``2k + 1``, a row goes left when its value is
``<= threshold`` and a missing value follows ``missing_left``.  A node with a
``leaf_value`` is a leaf; the margin is the sum of the reached leaves and the
score ``1 / (1 + exp(-margin))``.

The node table of a model is small (trees x 2^depth rows), so it is read to
the driver and sent to the tasks as node arrays.  An Arrow-batched pandas UDF
walks them for many rows at a time: scoring is a projection without a shuffle,
the same for a model of any size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from scorekit.functions import parsing
from scorekit.session import ship_package

NODE_SCHEMA = ("model_name string, tree int, node int, feature string, threshold double, "
               "missing_left boolean, gain double, cover double, leaf_value double")
NODE_COLUMNS = ["model_name", "tree", "node", "feature", "threshold", "missing_left",
                "gain", "cover", "leaf_value"]


class BrokenModelError(ValueError):
    pass


@dataclass
class Node:
    node: int
    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    gain: float | None = None
    cover: float | None = None
    leaf_value: float | None = None

    @property
    def is_leaf(self) -> bool:
        return self.leaf_value is not None


@dataclass
class TreeModel:
    """An ensemble read from its node table; ``trees[t]`` maps node -> Node."""
    name: str
    trees: list[dict[int, Node]]
    features: list[str] = field(default_factory=list)

    @staticmethod
    def from_rows(name: str, rows) -> "TreeModel":
        by_tree: dict[int, dict[int, Node]] = {}
        for r in rows:
            lv = r["leaf_value"]
            if lv is not None and isinstance(lv, float) and math.isnan(lv):
                lv = None
            th = r["threshold"]
            if th is not None and isinstance(th, float) and math.isnan(th):
                th = None
            by_tree.setdefault(int(r["tree"]), {})[int(r["node"])] = Node(
                int(r["node"]), r["feature"], th, r["missing_left"], r["gain"], r["cover"], lv)
        n = max(by_tree) + 1 if by_tree else 0
        trees = [by_tree.get(t, {}) for t in range(n)]
        return TreeModel(name, trees)

    @staticmethod
    def load(nodes: DataFrame, name: str) -> "TreeModel":
        rows = nodes.filter(F.col("model_name") == name).collect()
        if not rows:
            raise BrokenModelError(f"no model named {name!r}")
        return TreeModel.from_rows(name, rows)

    def limit(self, k: int) -> "TreeModel":
        """The first ``k`` trees; ``k = -1`` (or more than there are) keeps all."""
        if k is None or k < 0 or k >= len(self.trees):
            return self
        return TreeModel(self.name, self.trees[:k], self.features)

    def used_features(self) -> list[str]:
        seen: list[str] = []
        for t in self.trees:
            for nd in t.values():
                if not nd.is_leaf and nd.feature and nd.feature not in seen:
                    seen.append(nd.feature)
        return seen

    def validate(self, strict: bool = True) -> None:
        """Every split node has both children (and, when ``strict``, a feature
        and a threshold); every node other than the root hangs under a split.
        The error names every node that breaks a rule."""
        faults = []
        for ti, t in enumerate(self.trees):
            if 1 not in t:
                faults.append(f"tree {ti} has no root")
            for k, nd in sorted(t.items()):
                if k != 1 and (k // 2 not in t or t[k // 2].is_leaf):
                    faults.append(f"tree {ti} node {k} has no parent split")
                if nd.is_leaf:
                    continue
                if strict and (nd.feature is None or nd.threshold is None):
                    faults.append(f"tree {ti} node {k} is neither split nor leaf")
                faults += [f"tree {ti} node {k} lacks child {c}" for c in (2 * k, 2 * k + 1) if c not in t]
        if faults:
            raise BrokenModelError("; ".join(faults))

    def rows(self) -> list[tuple]:
        out = []
        for ti, t in enumerate(self.trees):
            for k in sorted(t):
                nd = t[k]
                out.append((self.name, ti, k, nd.feature, nd.threshold, nd.missing_left,
                            nd.gain, nd.cover, nd.leaf_value))
        return out

    def to_df(self, spark) -> DataFrame:
        return spark.createDataFrame(self.rows(), NODE_SCHEMA)


# -- feature values -----------------------------------------------------------

def value_columns(df: DataFrame, features: list[str], missing: float | None = None,
                  prefix: str = "_v_") -> tuple[DataFrame, dict[str, str]]:
    """Add one parsed double column per model feature (null when missing, or
    when equal to the ``missing`` sentinel)."""
    schema = df.schema
    cols = {}
    exprs = []
    for i, f in enumerate(features):
        name = f"{prefix}{i}"
        v = parsing.value_sql(f, schema)
        if missing is not None:
            v = f"nullif({v}, {float(missing)!r})"
        exprs.append(f"{v} AS {name}")
        cols[f] = name
    return df.selectExpr("*", *exprs), cols


def _arrays(model: TreeModel, features: list[str]):
    """Node arrays indexed [tree, node]: feature index, threshold, missing_left,
    is_leaf, leaf value."""
    depth = 1
    for t in model.trees:
        if t:
            depth = max(depth, max(t).bit_length())
    size = 2 ** depth
    n = len(model.trees)
    fi = np.full((n, size), -1, np.int32)
    th = np.zeros((n, size))
    ml = np.zeros((n, size), bool)
    leaf = np.ones((n, size), bool)
    val = np.zeros((n, size))
    index = {f: i for i, f in enumerate(features)}
    for ti, t in enumerate(model.trees):
        for k, nd in t.items():
            if nd.is_leaf:
                val[ti, k] = nd.leaf_value
            else:
                leaf[ti, k] = False
                fi[ti, k] = index[nd.feature] if nd.feature is not None else len(features)
                th[ti, k] = nd.threshold if nd.threshold is not None else np.nan
                ml[ti, k] = bool(nd.missing_left)
    return fi, th, ml, leaf, val, depth


def walk_arrays(x: np.ndarray, arrays) -> np.ndarray:
    """Leaf node per row and tree for a value matrix ``x`` (NaN is missing)."""
    fi, th, ml, leaf, val, depth = arrays
    x = np.column_stack([x, np.full(x.shape[0], np.nan)])   # last column: always missing
    n_rows = x.shape[0]
    out = np.empty((n_rows, fi.shape[0]), np.int64)
    rows = np.arange(n_rows)
    for t in range(fi.shape[0]):
        node = np.ones(n_rows, np.int64)
        for _ in range(depth):
            f = fi[t, node]
            active = ~leaf[t, node]
            if not active.any():
                break
            v = x[rows, np.maximum(f, 0)]
            with np.errstate(invalid="ignore"):
                left = np.where(np.isnan(v), ml[t, node], v <= th[t, node])
            node = np.where(active, 2 * node + (~left).astype(np.int64), node)
        out[:, t] = node
    return out


def _tree_output_udf(model: TreeModel, features: list[str], kind: str):
    arrays = _arrays(model, features)
    val = arrays[4]
    rtype = ArrayType(DoubleType()) if kind == "value" else ArrayType(IntegerType())

    @F.pandas_udf(rtype)
    def walk(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        leaves = walk_arrays(x, arrays)
        if kind == "value":
            out = val[np.arange(leaves.shape[1])[None, :], leaves]
        else:
            out = leaves.astype(np.int32)
        return pd.Series(list(out))

    return walk


def tree_outputs(df: DataFrame, model: TreeModel, features: list[str] | None = None,
                 missing: float | None = None, kind: str = "value",
                 output: str = "_trees") -> DataFrame:
    """Add an array with, per tree in order, the reached leaf's value
    (``kind='value'``) or node number (``kind='node'``).

    Feature parsing stays in SQL.
    """
    feats = features or model.used_features()
    with_vals, cols = value_columns(df, feats, missing)
    ship_package(df.sparkSession)
    # a model of lone leaves has no features, and the UDF needs a column to know the row count
    inputs = [F.col(cols[f]) for f in feats] or [F.lit(None).cast("double")]
    out = with_vals.withColumn(output, _tree_output_udf(model, feats, kind)(*inputs))
    return out.drop(*cols.values())


def margin_sql(trees_col: str = "_trees", limit: int | None = None) -> str:
    """Sum of per-tree leaf values, in tree order, over the first ``limit`` trees."""
    arr = trees_col if limit is None else f"slice({trees_col}, 1, {int(limit)})"
    return f"aggregate({arr}, CAST(0.0 AS DOUBLE), (acc, x) -> acc + x)"


def margin_column(df: DataFrame, model: TreeModel, features: list[str] | None = None,
                  missing: float | None = None, output: str = "margin") -> DataFrame:
    """Add the model's margin (sum of reached leaves; 0 with no trees)."""
    out = tree_outputs(df, model, features, missing, "value", "_trees")
    return out.withColumn(output, F.expr(margin_sql("_trees"))).drop("_trees")


def score_column(df: DataFrame, model: TreeModel, features: list[str] | None = None,
                 missing: float | None = None, output: str = "score") -> DataFrame:
    """Add P(label = 1) = sigmoid(margin)."""
    out = margin_column(df, model, features, missing, "_margin")
    return out.withColumn(output, 1.0 / (1.0 + F.exp(-F.col("_margin")))).drop("_margin")


def leaves_long(df: DataFrame, model: TreeModel, keep: list[str],
                features: list[str] | None = None, missing: float | None = None) -> DataFrame:
    """One row per input row and tree: ``keep`` columns, ``tree``, ``leaf_node``."""
    out = tree_outputs(df, model, features, missing, "node", "_leaves")
    return (out.select(*keep, F.posexplode("_leaves").alias("tree", "leaf_node"))
            .select(*keep, F.col("tree").cast("int").alias("tree"),
                    F.col("leaf_node").cast("int").alias("leaf_node")))


# -- explaining scores --------------------------------------------------------

def node_worths(tree: dict[int, Node]) -> dict[int, float]:
    """A leaf's value; for a split the mean of its children's worths, weighted
    by their cover (alike where neither has any)."""
    worth: dict[int, float] = {}
    for k in sorted(tree, reverse=True):        # children before parents
        if tree[k].is_leaf:
            worth[k] = tree[k].leaf_value
        else:
            a, b = (tree[c].cover or 0.0 for c in (2 * k, 2 * k + 1))
            a, b = (a, b) if a + b > 0 else (1.0, 1.0)
            worth[k] = (a * worth[2 * k] + b * worth[2 * k + 1]) / (a + b)
    return worth


def leaf_contributions(model: TreeModel, features: list[str]) -> np.ndarray:
    """[tree, leaf, feature]: how much the splits on a feature change the worth
    on the way from the root to a leaf."""
    out = np.zeros((len(model.trees), max((max(t) for t in model.trees if t), default=1) + 1, len(features)))
    for i, tree in enumerate(model.trees):
        worth = node_worths(tree)
        for k in sorted(tree):                  # parents before children
            if k > 1:
                out[i, k] = out[i, k // 2]
                out[i, k, features.index(tree[k // 2].feature)] += worth[k] - worth[k // 2]
    return out


def contribution_column(df: DataFrame, model: TreeModel, features: list[str], missing: float | None = None,
                        output: str = "contributions") -> DataFrame:
    """Add an array with the margin and then each feature's contribution to it.
    The contributions and the roots' worths add up to the margin."""
    ship_package(df.sparkSession)
    arrays, shares = _arrays(model, features), leaf_contributions(model, features)
    values = arrays[4]

    @F.pandas_udf(ArrayType(DoubleType()))
    def explain(*cols: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=float, na_value=np.nan) for c in cols])
        out = np.zeros((len(x), 1 + len(features)))
        for t, leaf in enumerate(walk_arrays(x, arrays).T):
            out[:, 0] += values[t, leaf]
            out[:, 1:] += shares[t, leaf]
        return pd.Series(list(out))

    with_values, cols = value_columns(df, features, missing)
    inputs = [F.col(cols[f]) for f in features] or [F.lit(None).cast("double")]
    return with_values.withColumn(output, explain(*inputs)).drop(*cols.values())


def top_reasons(df: DataFrame, model: TreeModel, keep: list[str], most: int = 3, missing: float | None = None) -> DataFrame:
    """``keep``, score, reason (from 1), feature_name and contribution: the
    features that raised each row's score most, at most ``most`` of them."""
    features = sorted(model.used_features())
    names = F.array(*map(F.lit, features)) if features else F.array().cast("array<string>")
    explained = contribution_column(df, model, features, missing, "_c")
    # ascending order of the negated contribution, then of the name
    each = F.transform(F.slice("_c", 2, max(len(features), 1)), lambda c, i: F.struct((-F.round(c, 6)).alias("lost"), names[i].alias("feature_name")))
    top = F.slice(F.array_sort(F.filter(each, lambda r: r["lost"] < 0)), 1, most)
    return (explained.select(*keep, (1.0 / (1.0 + F.exp(-F.col("_c")[0]))).alias("score"), F.posexplode(top).alias("_i", "_r"))
            .select(*keep, "score", (F.col("_i") + 1).cast("int").alias("reason"), "_r.feature_name", (-F.col("_r.lost")).alias("contribution")))


def mean_contributions(df: DataFrame, model: TreeModel, groups: dict[str, Column], missing: float | None = None) -> DataFrame:
    """``feature_name`` and, for each group of rows, the mean contribution of
    every feature that the model splits on (null without rows)."""
    features = sorted(model.used_features())
    if not features:
        return df.sparkSession.createDataFrame([], "feature_name string, " + ", ".join(f"{g} double" for g in groups))
    flagged = df.select(*features, *[c.alias(f"_in_{g}") for g, c in groups.items()])
    explained = contribution_column(flagged, model, features, missing, "_c")
    means = explained.agg(*[F.avg(F.when(F.col(f"_in_{g}"), F.col("_c")[i + 1])).alias(f"{g}_{i}") for g in groups for i in range(len(features))])
    return means.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature_name"), *[F.col(f"{g}_{i}").alias(g) for g in groups])
                                           for i, f in enumerate(features)])))


def feature_importance(nodes: DataFrame) -> DataFrame:
    """Split count per model and feature, ranked ascending by count then name."""
    counts = (nodes.filter(F.col("leaf_value").isNull() & F.col("feature").isNotNull())
              .groupBy("model_name", F.col("feature").alias("feature_name"))
              .agg(F.count(F.lit(1)).alias("feature_score")))
    from pyspark.sql import Window
    w = Window.partitionBy("model_name").orderBy("feature_score", "feature_name")
    return counts.withColumn("rank", F.row_number().over(w))
