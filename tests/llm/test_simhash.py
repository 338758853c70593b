import random

import numpy as np
import pytest
import xxhash

from scorekit.llm import simhash


def plain_fingerprint(text, k=4):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
             .replace("\n", " ").replace("\t", " ").split(" ") if w]
    if not words:
        return 0
    h = [xxhash.xxh64(" ".join(words[i:i + k]).encode(), seed=42).intdigest()
         for i in range(max(1, len(words) - k + 1))]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


@pytest.mark.parametrize("text", ["", "  \n", "One", "a B c", "a b c d", "É x\ty z A b\nc d e f g h", "w " * 70000])
def test_fingerprint_matches_plain_computation(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def brute_components(bits, budget):
    parent = list(range(len(bits)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i in range(len(bits)):
        for j in range(i):
            if bin(bits[i] ^ bits[j]).count("1") <= budget:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return [root(i) for i in range(len(bits))]


@pytest.mark.parametrize("cell", [8, 100, 4096])
def test_trie_join_finds_the_classes_of_all_pairs(spark, monkeypatch, cell):
    rnd = random.Random(cell)
    base = [rnd.getrandbits(64) for _ in range(60)]
    bits = list(dict.fromkeys([0, 2**64 - 1] + base + [
        b ^ sum(1 << i for i in rnd.sample(range(64), rnd.randint(1, 6))) for b in base[:12] for _ in range(12)]))
    monkeypatch.setattr(simhash, "CELL_SIZE", cell)
    signed = np.array(bits, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(x,) for x in signed], "bits long")
    from scorekit.llm.components import connected_components
    got = {r["node"]: r["component"] for r in connected_components(simhash.links_within(df)).collect()}
    want = brute_components(bits, 4)
    classes = {}
    for x, w in zip(signed, want):
        classes.setdefault(w, set()).add(x)
    found = {}
    for x in signed:
        found.setdefault(got.get(x, x), set()).add(x)
    assert sorted(map(sorted, classes.values())) == sorted(map(sorted, found.values()))


def test_groups_keep_every_row_and_name_the_smallest_id(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(7, text, 1), (3, text.upper(), 2), (3, text.upper(), 2), (9, None, 3), (8, "", 4), (None, text, 5), (1, "other words", 6)]
    df = spark.createDataFrame(rows, "doc_id long, text string, bits int")
    got = sorted((r["doc_id"] or -1, r["component_id"]) for r in simhash.near_duplicate_groups(df).collect())
    assert got == [(-1, 3), (1, 1), (3, 3), (3, 3), (7, 3), (8, 8), (9, 8)]
    assert simhash.near_duplicate_groups(df.limit(0)).collect() == []
    kept = simhash.without_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == [1, 3, 8]


def test_one_row_of_each_group_stays_where_ids_repeat_or_are_missing(spark):
    texts = [" ".join(f"{name}{i * i % 97}" for i in range(80)) for name in "abcd"]
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[2]), (None, texts[2]), (None, texts[0]), (None, texts[3]), (7, texts[3])]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r["text"], r["doc_id"]) for r in kept.collect()) == [(texts[0], 1), (texts[1], 5), (texts[2], None), (texts[3], 7)]
