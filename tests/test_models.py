import numpy as np
import pytest
from pyspark.sql import functions as F

from scorekit.operators import trees
from scorekit.plans import model_jobs


def _brute_scores(pdf, model):
    """Walk every tree row by row in plain Python."""
    out = []
    for _, row in pdf.iterrows():
        m = 0.0
        for t in model.trees:
            k = 1
            while not t[k].is_leaf:
                nd = t[k]
                v = row[nd.feature]
                try:
                    v = float(str(v).strip()) if v is not None else None
                except ValueError:
                    v = None
                if v is not None and v != v:
                    v = None
                left = (v is None and nd.missing_left) or (v is not None and v <= nd.threshold)
                k = 2 * k if left else 2 * k + 1
            m += t[k].leaf_value
        out.append(1 / (1 + np.exp(-m)))
    return np.array(out)


def test_saved_model_scores_match_brute_force(spark, sf001):
    model = model_jobs.saved_model(spark, sf001)
    got = model_jobs.predict_scores(spark, sf001).toPandas()
    raw = spark.read.parquet(f"{sf001}/order_samples.parquet").toPandas()
    want = _brute_scores(raw, model)
    assert len(got) == len(raw)
    assert np.allclose(np.sort(got.score.to_numpy()), np.sort(want), atol=1e-12)


def test_tree_limit_all_equals_full(spark, sf001):
    lim = model_jobs.predict_tree_limit(spark, sf001).groupBy("tree_limit").agg(F.sum("score").alias("s"))
    full = model_jobs.predict_scores(spark, sf001).agg(F.sum("score")).collect()[0][0]
    s = {r["tree_limit"]: r["s"] for r in lim.collect()}
    assert abs(s[-1] - full) < 1e-9 and s[1] != s[-1]


def test_models_without_splits_or_trees(spark):
    df = spark.createDataFrame([(1, 2.0), (2, None)], "_key long, value double")
    leaf = trees.TreeModel("leaf", [{1: trees.Node(1, leaf_value=0.25)}])
    assert [r["margin"] for r in trees.margin_column(df, leaf).collect()] == [0.25, 0.25]
    assert [r["score"] for r in trees.score_column(df, leaf.limit(0)).collect()] == [0.5, 0.5]
    assert [r["leaf_node"] for r in trees.leaves_long(df, leaf, ["_key"]).collect()] == [1, 1]


def test_leaves_are_leaf_nodes(spark, sf001):
    model = model_jobs.saved_model(spark, sf001, "risk_gbt_b")
    leaves = model_jobs.predict_leaf(spark, sf001).select("tree", "leaf_node").distinct().collect()
    for r in leaves:
        assert model.trees[r["tree"]][r["leaf_node"]].is_leaf


def test_broken_model_is_rejected(spark):
    m = trees.TreeModel.from_rows("bad", [
        {"tree": 0, "node": 1, "feature": "x", "threshold": 1.0, "missing_left": True,
         "gain": 1.0, "cover": 1.0, "leaf_value": None},
        {"tree": 0, "node": 2, "feature": None, "threshold": None, "missing_left": None,
         "gain": None, "cover": 1.0, "leaf_value": 0.1}])
    try:
        m.validate()
        raise AssertionError("a split without its right child must be rejected")
    except trees.BrokenModelError:
        pass


def test_every_broken_node_is_named():
    split = {"feature": "f", "threshold": 1.0, "missing_left": True}
    model = trees.TreeModel("broken", [
        {1: trees.Node(1, **split), 2: trees.Node(2, leaf_value=0.1)},
        {2: trees.Node(2, leaf_value=0.1)}])
    with pytest.raises(trees.BrokenModelError) as error:
        model.validate()
    assert str(error.value) == "tree 0 node 1 lacks child 3; tree 1 has no root; tree 1 node 2 has no parent split"


def test_folds_from_md5(spark):
    df = spark.createDataFrame([(42,)], "order_id long")
    assert df.select(model_jobs.fold_column("order_id", 666, 5)).collect()[0][0] == 2


def test_leaf_vectors_mark_the_reached_leaf_of_each_tree(spark):
    node = trees.Node
    deep = {1: node(1, "x", 5.0, True, 1.0, 1.0, None), 2: node(2, None, None, None, None, 1.0, 0.1),
            3: node(3, "x", 7.0, True, 1.0, 1.0, None), 6: node(6, None, None, None, None, 1.0, 0.2), 7: node(7, None, None, None, None, 1.0, 0.3)}
    model = trees.TreeModel("two", [deep, {1: node(1, None, None, None, None, 1.0, 0.4)}], ["x"])
    rows = spark.createDataFrame([(1, 4.0), (2, 6.0), (3, 8.0), (3, 8.0), (4, None)], "id int, x double")
    found = sorted((r["id"], r["_x"].size, *r["_x"].indices.tolist(), *r["_x"].values.tolist())
                   for r in model_jobs.leaf_vectors(rows, model, ["x"], None, ["id"]).collect())
    assert found == [(1, 16, 2, 9, 1.0, 1.0), (2, 16, 6, 9, 1.0, 1.0), (3, 16, 7, 9, 1.0, 1.0), (3, 16, 7, 9, 1.0, 1.0), (4, 16, 2, 9, 1.0, 1.0)]
