import random

import numpy as np

from scorekit.llm import language

# made-up syllables that stand for three languages
SYLLABLES = {"aa": ["the", "ing", "er", "on"], "bb": ["ção", "que", "os", "ã"], "cc": ["sch", "ung", "ü", "ein"]}


def text_in(lang, rnd, words):
    return " ".join("".join(rnd.choices(SYLLABLES[lang], k=rnd.randint(1, 4))) for _ in range(words)) + "."


def test_gradients_equal_finite_differences():
    net = language.ByteGru(["x", "y"], hidden=3)
    for p in net.parameters():
        p[...] = p.astype(np.float32)
    rng = np.random.default_rng(0)
    windows, target = rng.integers(97, 101, (4, 7)).astype(np.uint8), np.array([0, 1, 1, 0])
    windows[0, 5:] = 0
    _, grads = net.gradients(windows, target)
    for p, g in zip(net.parameters(), grads):
        for flat in rng.choice(np.flatnonzero(np.abs(g).ravel() > 1e-3), 6):
            at, old, eps = np.unravel_index(flat, p.shape), p.ravel()[flat], 1e-2
            p[at] = old + eps
            high, _ = net.gradients(windows, target)
            p[at] = old - eps
            low, _ = net.gradients(windows, target)
            p[at] = old
            assert abs((high - low) / (2 * eps) - g[at]) < 0.02 * max(0.1, abs(g[at]))


def test_held_out_documents_get_their_language(spark):
    rnd = random.Random(4)
    rows = [(i, text_in(lang, rnd, rnd.randint(4, 120)), lang) for i, lang in enumerate(rnd.choices(list(SYLLABLES), k=500))]
    odd = [(900, None, "aa"), (901, "", None), (902, "12 !! 34", "bb"), (None, "ingering", None), (1, rows[1][1], rows[1][2]),
           (903, text_in("cc", rnd, 40_000), None)]
    df = spark.createDataFrame([(*r, 5) for r in rows + odd], "doc_id long, text string, lang string, score int")
    got = {r["doc_id"]: r for r in language.document_languages(df).collect()}
    known = [(got[i]["held_out"], got[i]["lang_pred"] == lang) for i, _, lang in rows]
    assert {h for h, _ in known} == {True, False}
    assert np.mean([ok for h, ok in known if h]) > 0.97
    assert [got[i]["lang_pred"] for i in (900, 901, 902, 903)] == ["und"] * 3 + ["cc"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert language.document_languages(df).count() == len(rows) + len(odd)
    kept = language.documents_in_known_languages(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} >= {i for i, _, _ in rows} | {None, 903}
    assert kept.filter("doc_id in (900, 901, 902)").count() == 0
    assert {r["lang_pred"] for r in language.document_languages(df.withColumn("lang", df["lang"].substr(9, 1)).limit(3).filter("false")).collect()} == set()


def test_long_texts_are_read_to_the_end():
    blocks = list(language._blocks(["a" * (language.WINDOW * 5000), "", "b"]))
    assert sum(len(w) for w, _ in blocks) == 5001 and max(len(w) for w, _ in blocks) < 5001


def test_signs_that_are_no_letters():
    assert not any(map(language.has_letter, ["", "½", "² ① Ⅷ", "12_3", "½" * 100_000]))
    assert all(map(language.has_letter, ["½a", "é", "文", "Ⅷ b"]))
