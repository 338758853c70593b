import numpy as np
from pyspark.sql import functions as F

from scorekit.operators import trees
from scorekit.plans import model_jobs


def test_contributions_and_root_worths_add_up_to_the_margin(spark, sf001):
    for name in ("risk_gbt_a", "risk_gbt_b"):
        model = model_jobs.saved_model(spark, sf001, name)
        samples = spark.read.parquet(f"{sf001}/order_samples.parquet").select(*model.used_features())
        rows = trees.contribution_column(samples, model, model.used_features())
        rows = trees.margin_column(rows, model).select("contributions", "margin").collect()
        roots = sum(trees.node_worths(t)[1] for t in model.trees)
        c = np.array([r["contributions"] for r in rows])
        assert np.allclose(c[:, 0], [r["margin"] for r in rows], atol=1e-12)
        assert np.allclose(c[:, 1:].sum(1) + roots, c[:, 0], atol=1e-9)


def test_reasons_of_a_small_model(spark):
    leaf = lambda k, value, cover: trees.Node(k, cover=cover, leaf_value=value)
    split = lambda k, f: trees.Node(k, f, 0.5, True, 1.0, 4.0)
    # first tree: worth of node 3 is (1 * 4 + 3 * 0) / 4 = 1, of the root (4 * -1 + 4 * 1) / 8 = 0
    model = trees.TreeModel("m", [{1: split(1, "b"), 2: leaf(2, -1.0, 4.0), 3: split(3, "a"), 6: leaf(6, 4.0, 1.0), 7: leaf(7, 0.0, 3.0)},
                                  {1: split(1, "c"), 2: leaf(2, 0.0, 0.0), 3: leaf(3, 2.0, 0.0)}, {1: leaf(1, 0.25, 1.0)}])
    df = spark.createDataFrame([(1, 0.0, 1.0, 1.0), (2, 1.0, None, 0.0), (3, None, 1.0, 1.0), (4, 1.0, 1.0, 0.0)], "id long, a double, b double, c double")
    got = {}
    for r in trees.top_reasons(df, model, ["id"], most=2).orderBy("id", "reason").collect():
        got.setdefault(r["id"], []).append((r["reason"], r["feature_name"], r["contribution"]))
    assert got == {1: [(1, "a", 3.0), (2, "b", 1.0)], 3: [(1, "a", 3.0), (2, "b", 1.0)], 4: [(1, "b", 1.0)]}
    all_of_first = trees.top_reasons(df, model, ["id"]).filter("id = 1").select("reason", "feature_name", F.round("score", 6)).collect()
    assert [r["feature_name"] for r in all_of_first] == ["a", "b", "c"]     # b and c raise it alike


def test_explained_orders_have_their_own_scores(spark, sf001):
    got = model_jobs.explain_scores(spark, sf001)
    scores = model_jobs.predict_scores(spark, sf001).select("order_id", "loaded_at", F.round("score", 12).alias("score")).distinct()
    own = got.select("order_id", "loaded_at", F.round("score", 12).alias("score")).distinct()
    assert own.exceptAll(scores).isEmpty() and got.filter("reason > 3 or contribution <= 0").isEmpty()
