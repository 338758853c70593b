import random
import re
from collections import Counter
from itertools import combinations

from scorekit.llm import spelling


def edits(word, letters):
    """All strings one inserted, deleted or replaced letter away."""
    cut = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return {a + b[1:] for a, b in cut if b} | {a + c + b[k:] for a, b in cut for c in letters for k in (0, 1) if k <= len(b)} - {word}


def plain(counts):
    letters = set("".join(counts))
    near = {w: (edits(w, letters) - {w}) & counts.keys() for w in counts}
    form = {}
    for w, others in near.items():
        if others:
            top = min(others, key=lambda o: (-counts[o], o))
            if counts[top] >= 5 * counts[w]:
                form[w] = top
    def root(w):
        return root(form[w]) if w in form else w
    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_groups_match_all_edits(spark):
    rng = random.Random(4)
    stems = ["".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(120)] + ["aaaaaa", "aaaaaaa", "ababababab", "babababab", "ÿþýüûú"]
    words = {}
    for w in stems:
        words[w] = rng.choice([5, 25, 125, 625, 3000])
        for _ in range(6):
            w = rng.choice(sorted(edits(w, "abcdé")))
            if len(w) >= 6:
                words.setdefault(w, rng.choice([5, 7, 25, 130, 700]))
    df = spark.createDataFrame([(w, n, 0) for w, n in words.items()], "word string, n long, other int")
    got = spelling.grouped_spellings(df.select("word", "n")).collect()
    assert len(got) == len(words)
    assert {tuple(r) for r in got} == plain(words)


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(5)
    for _ in range(300):
        ranks = [rng.randint(0, 9) for _ in range(rng.randint(3, 12))]
        a, b = spelling.pivots(ranks)
        assert b - a >= 2
        assert ranks[a] + ranks[b] == min(ranks[i] + ranks[j] for i, j in combinations(range(len(ranks)), 2) if j - i >= 2)


def test_words_of_odd_texts(spark):
    texts = [None, "", "Straße STRASSE strasse ÀÉÎÕÜÝ àéîõüý abc", "naïve_words9words×÷x words'words " * 3, "longword " * 70_000, "12 34"] + ["Strasse"] * 4
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, word int")
    want = Counter()
    for t in texts:
        want.update(w.translate({i: i + 32 for i in range(65, 91)}) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r["word"]: r["n"] for r in spelling.word_counts(df).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    assert {r["word"] for r in spelling.spelling_groups(df).collect()} == set(got)
    assert spelling.spelling_groups(df.limit(0)).collect() == []
