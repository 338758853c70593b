import random

import numpy as np

from scorekit.llm import quality


def test_rules_find_a_conjunction():
    rng = np.random.default_rng(1)
    data = {k: rng.random(3000) for k in "abc"}
    y = ((data["a"] > 0.6) & (data["b"] <= 0.5)).astype(float)
    model = quality.fit_rules(data, y)
    margin = model.intercept + sum(w * r.holds(data) for r, w in model.rules)
    assert np.mean((margin > 0) == (y > 0)) > 0.98
    assert len(model.rules) < 120


def test_column_scores_like_the_rules_and_separates_noise(spark):
    rnd = random.Random(2)
    words = ["the", "raining", "of", "mountain", "and", "lesson", "green", "is"]
    def prose():
        return " ".join(rnd.choices(words, k=rnd.randint(5, 80))) + "."
    docs = [(i, prose() if i % 3 else prose().upper().replace(" ", "!! "), i) for i in range(600)]
    odd = [(900, None, 0), (901, "", 0), (None, "words", 0), (2, docs[2][1], 0), (902, "word " * 50_000, 0)]
    df = spark.createDataFrame(docs + odd, "doc_id long, text string, score int")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(0, 600)] + [(5, None, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    rows = quality.document_quality(df, labels).collect()
    assert len(rows) == len(docs) + len(odd)
    held = [r for r in rows if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 600]
    assert np.mean([r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held]) > 0.97
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows)
    blank = quality.document_quality(df, labels.limit(0)).first()
    assert blank["score"] == 0.5
    assert quality.document_quality(df.limit(0), labels).collect() == []

    model = quality.train(df, labels)
    got = df.filter("doc_id < 600").select(quality.statistics().alias("stats"), model.column().alias("p")).select("stats.*", "p").toPandas()
    data = {k: got[k].to_numpy() for k in quality.STATISTICS}
    margin = model.intercept + sum(w * r.holds(data) for r, w in model.rules)
    assert np.allclose(got["p"], 1 / (1 + np.exp(-margin)))
    kept = quality.good_documents(df, labels)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.filter("doc_id between 10 and 599").collect()} == {i for i in range(10, 600) if i % 3}
