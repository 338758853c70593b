import numpy as np
import pytest

from scorekit.llm import top_products


def plain(vectors, top=5):
    good = [(i, np.floor(256 * np.array(v, float)).astype(np.int64)) for i, v in vectors
            if i is not None and v is not None and None not in v and np.isfinite(v).all()]
    out = []
    for k, (query, x) in enumerate(good):
        if query % 50 == 0:
            scored = sorted((-int(x @ y), i) for j, (i, y) in enumerate(good) if j != k and len(x) == len(y))
            out += [(query, r + 1, i, -s) for r, (s, i) in enumerate(scored[:top])]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_matches_all_products(spark, monkeypatch, small):
    if small:       # many cells and shards
        monkeypatch.setattr(top_products, "CELL_VECTORS", 100)
        monkeypatch.setattr(top_products, "SHARD_VALUES", 600)
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(20, 16)) * 3
    base = np.vstack([rng.normal(size=(700, 16)), centres[rng.integers(0, 20, 900)] + rng.normal(size=(900, 16)) * 0.2])
    vectors = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(base)]
    vectors += [(2000 + i, vectors[3][1]) for i in range(200)]      # copies, queries among them
    odd = [None, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [0.0] * 16, [1.0, 2.0], [-1.0, 0.5], [3.0], []]
    vectors += [(5000 + 50 * i, v) for i, v in enumerate(odd)] + [(None, [1.0] * 16), vectors[50], vectors[50]]
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, row int")
    assert sorted(tuple(r) for r in top_products.top_products(df).collect()) == plain(vectors)


def test_large_values_and_empty_tables(spark):
    vectors = [(50 * i, [x, x / 3]) for i, x in enumerate([1e6, -1e6, 3e6, 1e5, 2.5])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert sorted(tuple(r) for r in top_products.top_products(df).collect()) == plain(vectors)
    assert top_products.top_products(df.limit(0)).collect() == []


def test_tree_leaves_out_nodes_but_no_result():
    rng = np.random.default_rng(2)
    points = (np.repeat(rng.normal(size=(40, 8)) * 9, 100, axis=0) + rng.normal(size=(4000, 8)) * 0.1) * 256
    shard = top_products.Shard(np.arange(4000), np.arange(4000), points.astype(np.int64))
    queries = points[::97].astype(np.int64)
    scores, places = shard.search(queries, np.full(len(queries), top_products.LOWEST), 5)
    want = np.sort(queries @ shard.vectors.T, axis=1)[:, ::-1][:, :5]
    assert (scores == want).all() and (np.take_along_axis(queries @ shard.vectors.T, places, 1) == want).all()
