"""Connected components of links, without gathering any component in one place."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorekit.llm.common import stored


def star_links(a: np.ndarray, b: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Merge the classes in ``labels`` (each item's class is its smallest
    position) along the links ``a[i] - b[i]``; returns the new labels."""
    while True:
        x, y = labels[a], labels[b]
        apart = x != y
        if not apart.any():
            return labels
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while True:
            nxt = labels[labels]
            if np.array_equal(nxt, labels):
                break
            labels = nxt


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b: long);
    component is the smallest node that links lead to.  Rows with a null end
    are ignored; an empty table gives an empty result.

    Alternates the large-star and small-star steps: each points a node's
    neighbours at the smallest of them, until nothing changes.  Every step is
    an aggregation and a join on node, so the hub of a large component is
    split by Spark like any other frequent join key.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a > b").distinct(), "links")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(
            F.col("a").alias("k"), F.least("a", "m").alias("m"))
        large = (both.join(least, F.col("a") == F.col("k")).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = stored(large.filter("a > b"), "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "k")
        small = (large.join(least, F.col("a") == F.col("k"))
                 .select(F.explode(F.array(F.struct("b", "m"), F.struct(F.col("a").alias("b"), "m"))).alias("e"))
                 .select(F.col("e.b").alias("a"), F.col("e.m").alias("b")).filter("a > b").distinct())
        edges = stored(small, "small-star")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select("b", "b").distinct()))
