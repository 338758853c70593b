"""Exact search for the vectors with the greatest inner products.

Vectors are dealt into shards around reference vectors.  Each shard is a ball
tree: every node has a centre and a radius, so no vector in it can have a
greater product with q than ``q . centre + |q| * radius``.  Nodes are
visited in descending order of that bound, each by the queries whose kth best
score it may still reach.

That score is shared between shards: each query first searches the shard with
the greatest bound, and then takes the score found there to the others whose
bound reaches it.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.llm.common import stored, table

TOP = 5
QUERY_EVERY = 50        # ids divisible by this are queries
SCALE = 256             # components are rounded down to this part of one
CELL_VECTORS = 4096     # vectors for one reference vector, of which there are at most MAX_CELLS
MAX_CELLS = 256
SHARD_VALUES = 1 << 19  # components in one shard, so that a tree fits in a task
LEAF = 128              # vectors of a tree's lowest nodes
LOWEST = -2 ** 63
FOUND = "query long, row long, vec_id long, score long"


# -- one shard ------------------------------------------------------------------

def ball_tree(points: np.ndarray, at: np.ndarray) -> tuple:
    """(centre, radius, members, children) of the points ``at``, halved along
    the way to the farthest one until ``LEAF`` are left."""
    centre = points[at].mean(0)
    away = points[at] - centre
    far = np.einsum("ij,ij->i", away, away)
    halves = ()
    if len(at) > LEAF:
        order = at[np.argsort(away @ away[far.argmax()], kind="stable")]
        halves = ball_tree(points, order[:len(at) // 2]), ball_tree(points, order[len(at) // 2:])
    return centre, float(np.sqrt(far.max())), at, halves


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of integer vectors: in floating point, which is faster,
    where that is exact."""
    x, y = a.astype(float), b.astype(float)
    most = np.sqrt(np.einsum("ij,ij->i", x, x).max() * np.einsum("ij,ij->i", y, y).max())
    return (x @ y.T).astype(np.int64) if most < 2 ** 52 else a @ b.T


class Shard:
    """Vectors of a shard and their ball tree."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        self.rows, self.ids, self.vectors = rows, ids, vectors
        self.tree = ball_tree(vectors.astype(float), np.arange(len(vectors)))

    def search(self, queries: np.ndarray, least: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray]:
        """(scores, positions), best first, of the ``top`` vectors for each
        query that reach its ``least`` score; -1 where there are fewer."""
        lengths = np.sqrt(np.einsum("ij,ij->i", queries.astype(float), queries.astype(float)))
        scores, places = np.full((len(queries), top), LOWEST), np.full((len(queries), top), -1)

        everyone = np.arange(len(queries))
        waiting = [(0.0, 0, self.tree, everyone, np.full(len(queries), np.inf))]    # node with the greatest bound first
        entries = 1
        while waiting:
            _, _, node, who, bound = heappop(waiting)
            who = who[bound >= np.maximum(least[who], scores[who, -1])]
            if not len(who):
                continue
            for half in node[3]:
                bound = queries[who] @ half[0] + lengths[who] * half[1] + 1         # 1: for rounding
                heappush(waiting, (-float(bound.max()), entries, half, who, bound))
                entries += 1
            if node[3]:
                continue
            found = products(queries[who], self.vectors[node[2]])
            better = found.max(1) >= np.maximum(least[who], scores[who, -1])
            who, found = who[better], found[better]
            scored = np.hstack([scores[who], np.where(found >= least[who, None], found, LOWEST)])
            placed = np.hstack([places[who], np.broadcast_to(node[2], found.shape)])
            named = np.where(placed < 0, np.iinfo(np.int64).max, self.ids[placed])
            best = np.lexsort((named, ~scored))[:, :top]        # ~ turns the order round without overflow
            scores[who], places[who] = np.take_along_axis(scored, best, 1), np.take_along_axis(placed, best, 1)
        return scores, np.where(scores == LOWEST, -1, places)


def search_shards(batches, top: int):
    """Rows come shard by shard, a shard's vectors (``query`` -1) before the
    queries sent to it, which stream past its tree."""
    held, now, shard = [], None, None
    for b in batches:
        for name, part in b.groupby(["dim", "cell", "part"], sort=False):
            if name != now:
                held, now, shard = [], name, None
            ask = part["query"] >= 0
            if not ask.all():
                held.append(part[~ask])
            if ask.any() and held:
                if shard is None:
                    own = pd.concat(held)
                    shard = Shard(own["row"].to_numpy(), own["vec_id"].to_numpy(), np.stack(own["x"]))
                part = part[ask]
                scores, places = shard.search(np.stack(part["x"]), part["least"].to_numpy(), top)
                who, which = np.nonzero(places >= 0)
                at = places[who, which]
                yield pd.DataFrame({"query": part["query"].to_numpy()[who], "row": shard.rows[at],
                                    "vec_id": shard.ids[at], "score": scores[who, which]})


# -- all shards ------------------------------------------------------------------

def first_rows(rows: DataFrame, group: str, n: int, *order: Column) -> DataFrame:
    """The first ``n`` rows of each group with their ``rank``.  Spark cuts each
    task's rows to ``n`` a group before it shuffles them."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(F.col("rank") <= n)


def reference_vectors(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Centres of cells by dimension: the null vector, and a sample by a hash
    of the vectors, one for ``CELL_VECTORS`` and at most ``MAX_CELLS``."""
    count = vectors.count()
    cells = min(MAX_CELLS, count // CELL_VECTORS)
    share = F.pmod(F.xxhash64("x"), F.lit(1 << 30)) < int(2 * cells / max(count, 1) * (1 << 30))
    drawn = [np.array(r[0]) for r in vectors.filter(share).select("x").distinct().orderBy(F.xxhash64("x")).limit(cells).collect()]
    lengths = [r[0] for r in vectors.select("dim").distinct().collect()]
    return {d: np.array([np.zeros(d), *[v for v in drawn if len(v) == d]]) for d in lengths}


def best_products(vectors: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """(query, row, vec_id, score): the ``top`` of ``vectors`` (row, vec_id, x,
    dim) for each of ``queries`` (query, x, dim), ties to the smaller vec_id."""
    centres = reference_vectors(vectors)

    def assign(batches):
        for b in batches:
            for d, part in b.groupby("dim"):
                x, c = np.stack(part["x"]).astype(float), centres[d]
                apart = (c * c).sum(1) - 2 * x @ c.T
                cell = apart.argmin(1)
                yield part.assign(cell=cell, away=np.sqrt(((x - c[cell]) ** 2).sum(1)))

    dealt = stored(vectors.mapInPandas(assign, "row long, vec_id long, x array<long>, dim int, cell int, away double"), "vectors-by-cell")
    shards = {d: [] for d in centres}       # (cell, radius, part) by dimension
    parts = [F.lit(""), F.lit(1)]
    for r in dealt.groupBy("dim", "cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():    # a row for each reference vector
        n = -(-r["n"] * r["dim"] // SHARD_VALUES) or 1
        shards[r["dim"]] += [(r["cell"], r["radius"], part) for part in range(n)]
        parts += [F.lit(f"{r['dim']}:{r['cell']}"), F.lit(n)]
    keys = ["dim", "cell", "part"]
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))      # said, so that small shards don't share a task
    members = dealt.select("dim", "cell", F.pmod(F.xxhash64("row"), F.create_map(*parts)[F.concat_ws(":", "dim", "cell")]).cast("int").alias("part"),
                           F.lit(-1).cast("long").alias("query"), F.lit(LOWEST).alias("least"), "row", "vec_id", "x")

    def send(first: bool):
        """Each query to the shard with the greatest bound, or else to all
        others whose bound reaches the query's least score."""
        def run(batches):
            for b in batches:
                for d, part in b.groupby("dim"):
                    if not shards.get(d):
                        continue
                    cell, radius, number = map(np.array, zip(*shards[d]))
                    for k in range(0, len(part), 512):
                        ask = part.iloc[k:k + 512]
                        x = np.stack(ask["x"]).astype(float)
                        bound = x @ centres[d][cell].T + np.sqrt((x * x).sum(1))[:, None] * radius + 1      # 1: for rounding
                        best = bound.argmax(1)
                        open_ = bound >= ask["least"].to_numpy()[:, None]
                        open_[np.arange(len(x)), best] = False
                        who, to = (np.arange(len(x)), best) if first else np.nonzero(open_)
                        yield ask.iloc[who].assign(cell=cell[to], part=number[to], row=-1, vec_id=-1)
        return run

    def searched(asked: DataFrame, first: bool) -> DataFrame:
        sent = asked.mapInPandas(send(first), "dim int, cell int, part int, query long, least long, row long, vec_id long, x array<long>")
        return (members.unionByName(sent).repartition(tasks, *keys).sortWithinPartitions(*keys, "query")
                .mapInPandas(lambda batches: search_shards(batches, top), FOUND))

    queries = queries.withColumn("least", F.lit(LOWEST))
    near = stored(searched(queries, True), "first-shard")
    reached = near.groupBy("query").agg(F.when(F.count("*") >= top, F.min("score")).alias("least"))
    asked = queries.drop("least").join(reached, "query", "left").withColumn("least", F.coalesce("least", F.lit(LOWEST)))
    return first_rows(near.unionByName(searched(asked, False)), "query", top, F.desc("score"), F.col("vec_id"), F.col("row")).drop("rank")


def top_products(vectors: DataFrame, top: int = TOP, query_every: int = QUERY_EVERY) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row of ``vectors`` whose id is
    divisible by ``query_every`` the ``top`` other rows with the greatest inner
    products, all if there are fewer; ties go to the smaller vec_id.

    Components x count as floor(256 * x), so scores are whole numbers (they
    must fit in 64 bits).  Rows without an id or a vector and vectors with null
    or non-finite components take no part, vectors of different lengths don't
    meet, repeated rows are rows of their own, and other columns are ignored.
    """
    usable = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    rows = stored(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
                  .filter(F.col("vec_id").isNotNull() & usable)
                  .select(F.monotonically_increasing_id().alias("row"), "vec_id", F.size("embedding").alias("dim"),
                          F.transform("embedding", lambda v: F.floor(v * SCALE)).alias("x")), "whole-vectors")
    # equal vectors have equal scores: only the first ones can be among the best, and they are searched for once
    different = first_rows(rows, "x", top + 1, F.col("vec_id"), F.col("row")).drop("rank")
    asked = rows.filter(F.col("vec_id") % query_every == 0)
    queries = stored(asked.groupBy("x").agg(F.min("row").alias("query"), F.first("dim").alias("dim")), "queries")
    found = best_products(stored(different, "different-vectors"), queries, top + 1)      # one more: the query itself
    answers = (asked.select("x", F.col("row").alias("own"), F.col("vec_id").alias("query_id")).join(queries, "x").drop("x", "dim")
               .join(found, "query").filter("row != own"))
    return (first_rows(answers, "own", top, F.desc("score"), F.col("vec_id"), F.col("row"))
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Every 50th of the ``embeddings`` with its five best matches among all."""
    return top_products(table(spark, folder, "embeddings"))
