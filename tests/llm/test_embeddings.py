import numpy as np
import pytest

from scorekit.llm import embeddings


def brute(vectors, budget=0.95):
    ids = [i for i, v in vectors]
    good = {i: np.array(v, float) / np.linalg.norm(np.array(v, float)) for i, v in vectors
            if v is not None and None not in v and np.isfinite(v).all() and np.any(v)}
    keys = list(good)
    m = np.array([good[k] for k in keys])
    near = (m @ m.T >= budget) & ~np.eye(len(m), dtype=bool)
    label = {i: i for i in ids}
    while True:
        new = {k: min([label[k], *[label[keys[j]] for j in np.flatnonzero(near[n])]]) for n, k in enumerate(keys)}
        if all(label[k] == v for k, v in new.items()):
            return {i: (int(near[keys.index(i)].sum()) if i in good else 0, label[i]) for i in ids}
        label.update(new)


@pytest.mark.parametrize("cell", [2048, 40])
def test_links_and_components_match_all_pairs(spark, monkeypatch, cell):
    monkeypatch.setattr(embeddings, "LIST_CELL", cell)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(500, 32))
    near = [base[i % 40] + rng.normal(size=32) * s for i, s in enumerate(np.resize([0.02, 0.1, 0.2, 0.3], 400))]
    vectors = [(i, v.astype(np.float32).tolist()) for i, v in enumerate([*base, *near, *[base[3]] * 60])]
    odd = [None, [0.0] * 32, [float("nan")] + [1.0] * 31, [None] + [1.0] * 31, [float("inf")] * 32, []]
    vectors += [(2000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame([(i, v, 1) for i, v in vectors], "vec_id long, embedding array<float>, key int")
    got = {r["vec_id"]: r for r in embeddings.near_duplicate_vectors(df).collect()}
    want = brute(vectors)
    assert len(got) == len(vectors)
    found, true = sum(r["n_links"] for r in got.values()), sum(n for n, _ in want.values())
    assert all(got[i]["n_links"] <= n for i, (n, _) in want.items())
    assert found >= 0.97 * true
    assert np.mean([got[i]["component_id"] == c for i, (_, c) in want.items()]) > 0.98
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())
    assert embeddings.near_duplicate_vectors(df.limit(0)).collect() == []


def test_links_within_a_large_group_of_near_copies(spark):
    rng = np.random.default_rng(4)
    centre, others = rng.normal(size=64), rng.normal(size=(6000, 64))
    group = centre + rng.normal(size=(4000, 64)) * rng.choice([0.05, 0.15, 0.22], size=(4000, 1))
    vectors = np.vstack([others, group])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.95).sum(1) - 1
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = np.array([r["n_links"] for r in embeddings.near_duplicate_vectors(df).orderBy("vec_id").collect()])
    assert (got <= want).all()
    assert got.sum() >= 0.95 * want.sum()


def test_links_of_few_vectors_of_a_length(spark):
    pair = [[1.0, 0.0, 0.1], [1.0, 0.1, 0.0]]
    many = np.random.default_rng(5).normal(size=(3000, 8)).tolist()
    for vectors in (pair, pair + many):
        df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
        got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_duplicate_vectors(df).filter("vec_id < 2").collect()}
        assert got == {0: (1, 0), 1: (1, 0)}
