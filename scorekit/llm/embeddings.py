"""Near-duplicate vectors through an index of pivot permutations.

Each vector is described by its nearest pivots (reference vectors).  Vectors
that point the same way have mostly the same nearest pivots, so each pivot's
list of vectors is searched for pairs that share several pivots, and those are
verified with the exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.common import stored, table
from scorekit.llm.components import connected_components, star_links

MIN_COSINE = 0.95
NEAREST = 8             # pivots that describe a vector
SHARED = 3              # pivots that a candidate pair has in common, or all if there are fewer
MAX_PIVOTS = 4096       # bounds the sample that the index of each vector length is fitted on
PIVOT_COSINE = 0.8      # pivots closer than this say the same
LIST_CELL = 2048        # vectors of a pivot's list that meet as one block


def unit_vectors(column) -> tuple[np.ndarray, np.ndarray]:
    """Positions and unit vectors (double precision) of the usable rows: not
    null, not zero, every component finite."""
    good, rows = [], []
    for i, v in enumerate(column):
        if v is None or not len(v):
            continue
        x = np.asarray(v, dtype=np.float64)
        top = np.abs(x).max()
        if np.isfinite(top) and top > 0:
            x = x / top
            good.append(i)
            rows.append(x / np.sqrt(x @ x))
    return np.array(good, int), rows


def spread_out(units: np.ndarray) -> np.ndarray:
    """``units`` without those near another one that stays; those in the midst
    of most others stay first.  Otherwise the members of a dense group would
    each have other nearest pivots, all of them from within the group."""
    single = units.astype(np.float32)
    near = single @ single.T >= PIVOT_COSINE
    covered, stay = np.zeros(len(units), bool), []
    for i in np.argsort(-near.sum(1), kind="stable"):
        if not covered[i]:
            stay.append(i)
            covered |= near[i]
    return units[np.sort(stay)]


def choose_pivots(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Reference vectors by dimension: samples by a hash of the vector, about
    one for 16 vectors of a dimension, at least 64 or all and at most
    ``MAX_PIVOTS``, without those near another."""
    sized = vectors.select("embedding", F.size("embedding").alias("dim"))
    wanted = F.least(F.lit(MAX_PIVOTS), F.greatest(F.lit(64), F.col("count") / 16))
    shares = sized.groupBy("dim").count().select("dim", (wanted / F.col("count") * (1 << 30)).alias("share"))
    drawn = sized.join(shares, "dim").filter(F.pmod(F.xxhash64("embedding", F.lit(5)), F.lit(1 << 30)) < F.col("share"))
    _, rows = unit_vectors(r[0] for r in drawn.orderBy(F.xxhash64("embedding")).select("embedding").collect())
    out: dict[int, list] = {}
    for v in rows:
        out.setdefault(len(v), []).append(v)
    return {d: spread_out(np.array(v)) for d, v in out.items()}


def _describe(units: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    near = units.astype(np.float32) @ pivots.astype(np.float32).T
    k = min(NEAREST, near.shape[1])
    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)


def similar_classes(classes: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links between ``classes`` (key, copies, embedding): rows (a, b, links),
    where ``links`` counts the vectors of other classes that class a links
    with directly, and b is a class that a chain of links connects with a.

    A pivot's list may hold any share of the vectors.  It is cut into cells
    that meet pairwise, and a meeting returns one row per class, not its pairs.
    A pair that shares several pivots counts in the list of the lowest one.
    """
    pivots = choose_pivots(classes)
    enough = {d: min(SHARED, len(p)) for d, p in pivots.items()}

    def describe(batches):
        for b in batches:
            good, units = unit_vectors(b["embedding"])
            for d in {len(u) for u in units} & set(pivots):
                own = [i for i, u in enumerate(units) if len(u) == d]
                matrix = np.array([units[i] for i in own])
                order = _describe(matrix, pivots[d])
                yield pd.DataFrame({"key": b["key"].to_numpy()[good[own]], "copies": b["copies"].to_numpy()[good[own]], "dim": d,
                                    "pivots": list(order.astype(np.int32)), "unit": list(matrix)})

    described = stored(classes.mapInPandas(describe, "key long, copies long, dim int, pivots array<int>, unit array<double>"), "pivot-orders")
    sizes = described.select("dim", F.explode("pivots").alias("p")).groupBy("dim", "p").count().collect()   # a row for each pivot
    cells = {(r["dim"], r["p"]): -(-r["count"] // LIST_CELL) for r in sizes}

    def post(batches):
        for b in batches:
            rows = []
            for i, (key, dim, order) in enumerate(zip(b["key"], b["dim"], b["pivots"])):
                for p in order:
                    n = cells[dim, p]
                    own = (key >> 7) % n
                    rows += [(i, p, min(own, other), max(own, other), own > other) for other in range(n)]
            at = pd.DataFrame(rows, columns=["i", "pivot", "lo", "hi", "side"])
            yield b.iloc[at.pop("i")].reset_index(drop=True).join(at)

    def meet(cell: pd.DataFrame) -> pd.DataFrame:
        pivot, same = cell["pivot"].iat[0], cell["lo"].iat[0] == cell["hi"].iat[0]
        shared = enough[cell["dim"].iat[0]]
        cell = cell.sort_values(["side", "key"], ignore_index=True)
        order, unit = np.stack(cell["pivots"]), np.stack(cell["unit"])
        copies = cell["copies"].to_numpy()
        names, ids = np.unique(order, return_inverse=True)
        has = np.zeros((len(cell), len(names)), np.float32)
        has[np.arange(len(cell))[:, None], ids.reshape(order.shape)] = 1
        lower = has[:, names < pivot]
        first_b = 0 if same else int((~cell["side"]).sum())
        labels, links = np.arange(len(cell)), np.zeros(len(cell), np.int64)
        for k in range(0, len(cell) if same else first_b, 512):
            a = slice(k, min(k + 512, len(cell) if same else first_b))
            # candidates: enough shared pivots, none of them below this list's
            found = (has[a] @ has[first_b:].T >= shared) & (lower[a] @ lower[first_b:].T == 0)
            near = found & (unit[a] @ unit[first_b:].T >= min_cosine)
            if same:
                near = np.triu(near, k + 1)
            links[a] += near @ copies[first_b:]
            links[first_b:] += copies[a] @ near
            x, y = np.nonzero(near)
            labels = star_links(x + k, y + first_b, labels)
        linked = links > 0
        key = cell["key"].to_numpy()
        return pd.DataFrame({"a": key[linked], "b": key[labels[linked]], "links": links[linked]})

    return (described.mapInPandas(post, "key long, copies long, dim int, pivots array<int>, unit array<double>, pivot int, lo int, hi int, side boolean")
            .groupBy("dim", "pivot", "lo", "hi").applyInPandas(meet, "a long, b long, links long"))


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two vectors link if their cosine is at least ``min_cosine``; equal ones
    always do.  component_id is the smallest vec_id that links lead to.  Null,
    zero and non-finite vectors link with nothing, vectors of different
    lengths never link, repeated rows count as vectors of their own, rows
    without an id belong to a component but don't name it, and other columns
    are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    usable = (F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    keyed = rows.withColumn("key", F.when(F.coalesce(usable, F.lit(False)), F.xxhash64("embedding")))
    good = keyed.filter("key is not null")
    # the key stands for the vector: copies are one class, so they cost one comparison
    classes = stored(good.groupBy("key").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first_id"),
                                             F.first("embedding").alias("embedding")), "vector-classes")
    links = stored(similar_classes(classes.select("key", "copies", "embedding"), min_cosine), "vector-links")
    found = connected_components(links)
    counts = links.groupBy("a").agg(F.sum("links").alias("links"))
    labelled = (classes.drop("embedding").join(counts, F.col("key") == F.col("a"), "left")
                .join(found, F.col("key") == F.col("node"), "left")
                .select("key", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "key").alias("label")))
    names = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    groups = labelled.join(names, "label").select("key", "n_links", "component_id")
    return (keyed.select("vec_id", "key").join(groups, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("key").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of the ``embeddings`` table."""
    return near_duplicate_vectors(table(spark, folder, "embeddings"))
