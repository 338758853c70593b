import random

import numpy as np
import pyarrow as pa

from scorekit.llm import decontaminate as dec


def test_common_subsequence():
    rnd = random.Random(1)
    for _ in range(50):
        a, b = ([rnd.randint(1, 6) for _ in range(rnd.randint(1, 30))] for _ in "ab")
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert dec.common_subsequence(np.array(a), np.array(b)) == table[-1][-1]


def test_copies_and_paraphrases_are_found_and_others_left(spark):
    rnd = random.Random(2)
    syllables = "ka lo mi ter van su pre dol fin gar hel nim ost".split()
    def word():
        return "".join(rnd.choices(syllables, k=rnd.randint(2, 4)))
    usual = [word() for _ in range(2000)]
    def prose(n):
        return [rnd.choice(["the", "of", "and", "is"]) if rnd.random() < 0.4 else rnd.choice(usual) for _ in range(n)]
    items = [(i, " ".join(prose(rnd.randint(16, 60)))) for i in range(40)]
    docs, want = [], set()
    for d in range(600):
        words = prose(rnd.randint(1, 700))
        if d % 6 == 0:
            i, text = rnd.choice(items)
            copy = [w if d % 12 or rnd.random() > 0.12 else "other" for w in text.split()]
            k = rnd.randint(0, len(words))
            words[k:k] = copy
            want.add((d, i))
        docs.append((d, " ".join(words)))
    long = " ".join(prose(60_000)) + " " + items[3][1]
    want |= {(900, 3), (901, 3), (901, 4)}
    docs += [(900, long), (901, items[3][1].upper() + ". " + items[4][1]), (902, None), (903, ""), (None, "words")]
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, item_id string")
    bench = spark.createDataFrame([*items, (50, None), (51, ""), items[0]], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in dec.benchmark_leaks(df, bench).collect()}
    assert got <= want and len(got) >= 0.98 * len(want)
    kept = {r["doc_id"] for r in dec.clean_documents(df, bench).collect()}
    assert kept == {d for d, _ in docs} - {d for d, _ in got}
    assert dec.benchmark_leaks(df, bench.limit(0)).count() == 0 == dec.benchmark_leaks(df.limit(0), bench).count()


def test_group_sums_equal_plain_sums():
    rng = np.random.default_rng(3)
    rows, at = rng.integers(0, 9, (50, 4)).astype(np.float32), rng.integers(0, 50, 2000)
    first = np.array([0, 1, 17, 33, 34, 1200])      # groups of 1 to over 1,000
    want = np.add.reduceat(rows[at], first, axis=0)
    assert (dec._summed(rows, at, first) == want).all()


def test_an_item_in_a_third_of_all_documents_is_found(spark):
    rnd = random.Random(4)
    usual = [f"w{i}" for i in range(2000)]
    def prose(n):
        return " ".join(rnd.choice(["the", "of", "and", "is"]) if rnd.random() < 0.4 else rnd.choice(usual) for _ in range(n))
    items = [(i, prose(rnd.randint(16, 60))) for i in range(240)]
    docs, want = [], set()
    for d in range(1500):
        own = [0] * (d % 3 == 0) + [1 + d // 5 % 239] * (d % 5 == 0)
        want |= {(d, i) for i in own}
        docs.append((d, " ".join([prose(rnd.randint(1, 200)), *(items[i][1] + " " + prose(rnd.randint(1, 100)) for i in own)])))
    df, bench = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in dec.benchmark_leaks(df, bench).collect()}
    assert got <= want
    for often in (True, False):
        own = {(d, i) for d, i in want if (i == 0) == often}
        assert len(got & own) >= 0.98 * len(own)


def test_texts_are_read_a_few_at_a_time():
    rows = pa.RecordBatch.from_pydict({"text": [str(i) for i in range(2 * dec.TEXTS_AT_ONCE + 1)]})
    parts = list(dec._slices(iter([rows, rows.slice(0, 0)])))
    assert [p.num_rows for p in parts] == [dec.TEXTS_AT_ONCE] * 2 + [1]
    assert pa.Table.from_batches(parts).to_pydict() == rows.to_pydict()
