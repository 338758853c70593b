"""Rare spellings of frequent words.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Such an edit can't touch two disjoint bigrams at once, so of any
two disjoint bigrams of a word (its pivots) one is also in every near word.
With all bigrams in one order, rarest first, it is among the near word's first
ones (its prefix) whenever that prefix reaches at least as far in the order as
the word's own.  Pivots are therefore looked up among prefixes only, and every
pair that meets is verified.

The edit lies on one side of the shared bigram; on the other side both words
are alike.  So a bigram is indexed with its position from the start and the
letters before it, and again from the end with the letters after it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.common import stored
from scorekit.session import ship_package

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LENGTH = 6        # letters of a word
LEAST_COUNT = 5         # occurrences of a word
FORM_RATIO = 5          # how much more frequent a word's usual form is
PREFIX = 3              # bigrams that cover two disjoint ones


def word_counts(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the runs of letters in whole texts, A to Z in lower case,
    that are long and frequent enough."""
    runs = docs.select(F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"[{LETTERS}]{{{least_length},}}"), F.lit(0))).alias("run"))
    # each different run is changed to lower case once, not each occurrence
    counts = runs.groupBy("run").count()
    return (counts.groupBy(F.translate("run", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("count").alias("n"))
            .filter(F.col("n") >= least_count))


def pivots(ranks: list[int]) -> tuple[int, int]:
    """Positions of the two disjoint bigrams with the least sum of ranks,
    where ``ranks[i]`` belongs to the bigram at position i."""
    best = first = None     # the best pair so far; the best single bigram that ends before this one
    for at in range(2, len(ranks)):
        if first is None or ranks[at - 2] < ranks[first]:
            first = at - 2
        if best is None or ranks[first] + ranks[at] < ranks[best[0]] + ranks[best[1]]:
            best = first, at
    return best


def bigram_index(words: DataFrame) -> DataFrame:
    """(word, key, reach, pivot): the prefix of each of ``words``, each bigram
    from both ends; ``reach`` is the rank of the prefix's last bigram."""
    grams = words.select(F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("at"), "word").groupBy(F.substring("word", F.col("at"), F.lit(2)).alias("gram"))
    # at most one row for each pair of the 126 letters, whatever the number of words
    order = {r["gram"]: i for i, r in enumerate(grams.count().orderBy("count", "gram").collect())}

    def index(batches):
        for b in batches:
            rows = []
            for word in b["word"]:
                ranks = [order[word[i:i + 2]] for i in range(len(word) - 1)]
                reach = sorted(ranks)[PREFIX - 1]
                prefix = [i for i, r in enumerate(ranks) if r <= reach]
                chosen = pivots([r if r <= reach else 2 * len(order) for r in ranks])     # both within the prefix
                for i in prefix:
                    rows += [(word, f"{word[:i + 2]}>{i}", reach, i in chosen), (word, f"{len(word) - i}<{word[i:]}", reach, i in chosen)]
            yield pd.DataFrame(rows, columns=["word", "key", "reach", "pivot"])
    return words.select("word").mapInPandas(index, "word string, key string, reach int, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """(word, other) for every ordered pair of near words; ``words`` has no
    word twice and none of fewer than four letters."""
    index = stored(bigram_index(words), "bigram-index")
    own = index.filter("pivot").select("key", F.col("word").alias("a"), F.col("reach").alias("reach_a"))
    other = index.select("key", F.col("word").alias("b"), F.col("reach").alias("reach_b"))
    pairs = own.join(other, (own["key"] == other["key"]) & (F.col("reach_a") <= F.col("reach_b")) & (F.col("a") != F.col("b"))
                     & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")
    return (pairs.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("other")),
                                           F.struct(F.col("b").alias("word"), F.col("a").alias("other")))).alias("p"))
            .select("p.*").distinct())


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``forms`` (word, form) from each word ends.
    Each step at least doubles the way, and forms never lead back."""
    found = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = found.join(further, "root", "left")
        if joined.filter("next is not null").isEmpty():
            return found
        found = stored(joined.select("word", F.coalesce("next", "root").alias("root")), "forms")


def grouped_spellings(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of ``words`` (word, n).

    form is the most frequent near word (the first in code-point order among
    equals) if it occurs at least ``ratio`` times as often, else null; root is
    where forms lead in the end, the word itself if it has none.
    """
    ship_package(words.sparkSession)
    words = stored(words, "words")
    pairs = near_words(words)
    near = (pairs.join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
            .groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("top")))
    top_n = -F.col("top.n")
    usual = top_n >= ratio * F.col("n")
    formed = stored(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("top.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, top_n).alias("form_n")), "word-forms")
    roots = last_forms(formed.filter("form is not null"))
    return (formed.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def spelling_groups(docs: DataFrame) -> DataFrame:
    """``grouped_spellings`` of the words in the texts of ``docs``.

    Null and empty texts have no words, repeated rows count each time, other
    columns are ignored, and a table without frequent words gives no rows.
    """
    return grouped_spellings(word_counts(docs))
