"""Find benchmark items in a corpus, copied or paraphrased.

Passages become TF-IDF vectors over the benchmark's words and are compared in
a latent space, the leading directions of the corpus and the benchmark, found
by a randomised decomposition in one pass.  Passages that point the way of an
item are candidates; a leak is one whose words follow the item's in order
(longest common subsequence), the answer at its end included.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.common import stored, table, texts_of

BLOCK = 16              # words; two neighbouring blocks make a passage
RANK = 256
ITEMS_AT_ONCE = 250     # items that share a latent space; more are searched in turn
COMMON = 0.02           # words in more passages than this say little
RAREST = 8              # words of an item's passage that count however common they are
MIN_COSINE = 0.3
MIN_OVERLAP = 0.7       # of an item's words, in order
MIN_ANSWER = 0.5        # of its answer's words, in order
CHUNK_WORDS = 1 << 17
TEXTS_AT_ONCE = 500     # texts of a batch that are in memory as Python strings
SUMMED_ROWS = 32        # rows of a matrix that are added up together
_WORD = re.compile(r"\w+")
_TO_SPACE = {i: " " for i in range(128) if not _WORD.match(chr(i))}     # the fast way for ASCII texts


def words_of(text: str) -> list[str]:
    text = text.lower()
    return text.translate(_TO_SPACE).split() if text.isascii() else _WORD.findall(text)


def answer_length(text: str) -> int:
    """Words in an item's answer: its last sentence, or its last quarter where
    that has fewer than four words."""
    last = len(words_of(re.split(r"[.!?]\s+", text.strip())[-1]))
    n = len(words_of(text))
    return last if 4 <= last < n else max(min(4, n), n // 4)


def common_subsequence(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence, all of the item's positions
    at a time in the bits of one number."""
    where: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item.tolist()):
        where[w] |= 1 << i
    full = left = (1 << len(item)) - 1
    for w in text.tolist():
        if w in where:
            met = left & where[w]
            left = (left + met | left - met) & full
    return len(item) - left.bit_count()


def _summed(rows: np.ndarray, at: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``rows[at]`` over groups, which start at the positions ``first``.

    Adds the n-th members of all groups at a time; groups of more than 16 are
    added up in parts.  With wide rows that takes a tenth of the time of
    ``np.add.reduceat``."""
    size = np.diff(first, append=len(at))
    longest = size.max(initial=0)
    if longest > 16:
        parts = -(-size // 16)
        own = np.cumsum(parts) - parts      # first part of each group
        start = np.repeat(first - 16 * own, parts) + 16 * np.arange(parts.sum())
        return _summed(_summed(rows, at, start), np.arange(len(start)), own)
    order = np.argsort(-size, kind="stable")
    begin = first[order]
    total = rows[at[begin]]
    for n in range(1, longest):
        more = np.count_nonzero(size > n)
        total[:more] += rows[at[begin[:more] + n]]
    out = np.empty_like(total)
    out[order] = total
    return out


def word_ids(text: str, vocabulary: dict[str, int]) -> np.ndarray:
    """The text's words as numbers, 0 for those that the benchmark lacks."""
    words = words_of(text)
    return np.fromiter(map(vocabulary.get, words, repeat(0)), np.int32, len(words))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few enough at a time to hold their texts as Python strings."""
    for b in batches:
        for k in range(0, b.num_rows, TEXTS_AT_ONCE):
            yield b.slice(k, TEXTS_AT_ONCE)


def coded_documents(docs: DataFrame, vocabulary: dict[str, int]) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, words): texts are split once, however
    many passes follow.  The stored table compresses well, being mostly 0."""
    def run(batches):
        for b in _slices(batches):
            words = [word_ids(t, vocabulary).tobytes() for t in texts_of(b.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(words, pa.binary())], ["doc_id", "words"])
    return stored(docs.selectExpr("cast(doc_id as string)", "text").mapInArrow(run, "doc_id string, words binary"), "coded-documents")


def _coded(column) -> list[np.ndarray]:
    return [np.frombuffer(x, np.int32) for x in column]


def _laid_out(texts: list[np.ndarray], local: np.ndarray):
    """Word ids of many texts in one array, in the numbers that ``local`` gives
    them, each text starting a new block after an empty one; yields (ids, first
    block of each text, texts) for some texts at a time.
    """
    parts, starts, owners, n = [], [], [], 0
    for i, words in enumerate(texts):
        ids = local[words]
        parts.append(np.concatenate([ids, np.zeros(BLOCK + -len(ids) % BLOCK, np.int32)]))
        starts.append(n // BLOCK)
        owners.append(i)
        n += len(parts[-1])
        if n >= CHUNK_WORDS:
            yield np.concatenate(parts), np.array(starts), owners
            parts, starts, owners, n = [], [], [], 0
    if parts:
        yield np.concatenate(parts), np.array(starts), owners


def _added(df: DataFrame, run, shape: tuple[int, ...]) -> np.ndarray:
    """Sum of the (rows, values) of an array that ``run`` yields for batches of
    coded texts: per task, then for each ``SUMMED_ROWS`` rows of the array in a
    task of their own, then here."""
    def partial(batches):
        total = np.zeros(shape)
        for b in batches:
            for rows, values in run(_coded(b["words"])):
                total[rows] += values
        starts = range(0, len(total), SUMMED_ROWS)
        yield pd.DataFrame({"first": starts, "part": [total[k:k + SUMMED_ROWS].tobytes() for k in starts]})

    def merge(batches):
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for first, part in zip(b["first"], b["part"]):
                total[first] = total.get(first, 0) + np.frombuffer(part)
        yield pd.DataFrame({"first": total.keys(), "part": [t.tobytes() for t in total.values()]})
    rows = df.select("words").mapInPandas(partial, "first int, part binary").repartition("first").mapInPandas(merge, "first int, part binary")
    out = np.zeros(shape)
    for r in rows.toLocalIterator():
        out[r["first"]:r["first"] + SUMMED_ROWS] = np.frombuffer(r["part"]).reshape(-1, *shape[1:])
    return out


@dataclass
class LeakSearch:
    """A fitted latent space with the benchmark items in it."""
    local: np.ndarray           # number of each of the benchmark's words here, 0 for other items' words
    weight: np.ndarray          # of each word, 0 for common ones that no item needs
    directions: np.ndarray      # (word, rank), weights included
    item_ids: list[int]
    items: list[np.ndarray]
    answers: list[int]
    queries: np.ndarray         # unit passages of the items in the latent space
    owner: np.ndarray           # item of each query

    def leaks(self, texts: list[np.ndarray]) -> list[tuple[int, int, int, float, float]]:
        """(text, item_id, first word, cosine, overlap) of each item found in each text."""
        out = []
        for ids, starts, owners in _laid_out(texts, self.local):
            at = np.flatnonzero(self.weight[ids])
            if not len(at):
                continue
            block, n = at // BLOCK, len(ids) // BLOCK
            first = np.flatnonzero(np.diff(block, prepend=-1))
            place = np.zeros((n + 1, self.directions.shape[1]), np.float32)
            place[block[first]] = _summed(self.directions, ids[at], first)
            size = np.bincount(block, self.weight[ids[at]] ** 2, n + 1)
            count = np.bincount(block, minlength=n + 1)
            passages = np.flatnonzero(count[:-1] + count[1:] >= 2)
            done = set()
            for k in range(0, len(passages), 4096):
                p = passages[k:k + 4096]
                near = (place[p] + place[p + 1]) @ self.queries.T
                near /= np.sqrt(size[p] + size[p + 1])[:, None].astype(np.float32)
                i, q = np.nonzero(near >= MIN_COSINE)
                for passage, item, cosine in sorted(set(zip(p[i].tolist(), self.owner[q].tolist(), near[i, q].tolist())), key=lambda x: -x[2]):
                    text = int(np.searchsorted(starts, passage, side="right")) - 1
                    if (text, item) in done:
                        continue
                    words = self.items[item]
                    begin = max(int(starts[text]) * BLOCK, passage * BLOCK - len(words))
                    end = int(starts[text + 1]) * BLOCK if text + 1 < len(starts) else len(ids)
                    around = ids[begin:min(end, (passage + 2) * BLOCK + len(words))]
                    shared = common_subsequence(words, around) / len(words)
                    if shared >= MIN_OVERLAP and common_subsequence(words[-self.answers[item]:], around) >= MIN_ANSWER * self.answers[item]:
                        done.add((text, item))
                        out.append((owners[text], self.item_ids[item], passage * BLOCK - int(starts[text]) * BLOCK, min(cosine, 1.0), shared))
        return out


def fit(docs: DataFrame, items: list[tuple[int, np.ndarray, int]], words: int, rank: int = RANK) -> LeakSearch:
    """Learn the latent space from all passages of the coded ``docs`` and the
    items (item_id, word ids up to ``words``, words in the answer).

    The benchmark's own passages are rows of the matrix too, with enough weight
    that each has a place among the leading directions."""
    used = np.unique(np.concatenate([ids for _, ids, _ in items]))
    local = np.zeros(words + 1, np.int32)
    local[used] = np.arange(1, len(used) + 1)
    v = len(used) + 1

    def seen(texts):
        for ids, _, _ in _laid_out(texts, local):
            passage = np.arange(len(ids)) // (2 * BLOCK)
            held = np.unique(passage[ids > 0] * v + ids[ids > 0])
            out = np.bincount(held % v, minlength=v).astype(float)
            out[0] = passage[-1] + 1
            yield slice(None), out
    found = _added(docs, seen, (v,))
    coded = [local[ids] for _, ids, _ in items]
    passages = [(i, ids[k:k + 2 * BLOCK]) for i, ids in enumerate(coded) for k in range(0, max(1, len(ids) - 2 * BLOCK + 4), 4)]
    common = found > COMMON * found[0] + 20
    for _, part in passages:    # copies of an item may be what makes its words common
        words = np.unique(part)
        common[words[np.argsort(found[words], kind="stable")[:RAREST]]] = False
    weight = np.log((2 + found[0]) / (1 + np.minimum(found, found[0] / 2)))
    weight[common] = 0
    weight[0] = 0
    own = np.zeros((len(items), v))
    for row, ids in zip(own, coded):
        np.add.at(row, ids, weight[ids])
    rank = min(rank, v)
    rng = np.random.default_rng(11)
    test = rng.normal(size=(v, rank))
    weighted = (test * weight[:, None]).astype(np.float32)

    def sketch(texts):      # A' A test, for the passages A of some texts
        for ids, _, _ in _laid_out(texts, local):
            at = np.flatnonzero(weight[ids])
            if not len(at):
                continue
            passage, terms = at // (2 * BLOCK), ids[at]
            first = np.flatnonzero(np.diff(passage, prepend=-1))
            y = _summed(weighted, terms, first)
            row = np.repeat(np.arange(len(first)), np.diff(first, append=len(at)))
            order = np.argsort(terms, kind="stable")
            start = np.flatnonzero(np.diff(terms[order], prepend=-1))
            met = terms[order][start]
            yield met, _summed(y, row[order], start) * weight[met, None]
    z = _added(docs, sketch, (v, rank))
    scale = 10 * (found[1:] * weight[1:] ** 2).max(initial=1) / max((own ** 2).sum(1).mean() if len(own) else 1, 1e-9)
    z += scale * (own.T @ (own @ test))
    # eigenvectors of A'A from its product with the test matrix alone
    shift = 1e-9 * np.linalg.norm(z) + 1e-12
    z += shift * test
    values, vectors = np.linalg.eigh((test.T @ z + z.T @ test) / 2)
    root = z @ (vectors / np.sqrt(np.maximum(values, values.max() * 1e-12)))
    basis = np.linalg.svd(root, full_matrices=False)[0]
    directions = (basis * weight[:, None]).astype(np.float32)

    queries = [directions[part].sum(0) / np.sqrt((weight[part] ** 2).sum()) for _, part in passages]
    return LeakSearch(local, weight, directions, [i for i, _, _ in items], coded, [n for _, _, n in items],
                      np.array(queries, np.float32).reshape(-1, directions.shape[1]), np.array([i for i, _ in passages], int))


def _searches(docs: DataFrame, benchmark: DataFrame) -> tuple[dict[str, int], DataFrame, list[LeakSearch]]:
    """The benchmark's words, the documents coded in them, and a fitted search
    for each lot of up to ``ITEMS_AT_ONCE`` items."""
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("text rlike '\\\\w'").distinct()
    rows = items.orderBy(F.xxhash64("text"), "item_id", "text").collect()
    vocabulary: dict[str, int] = {}
    for r in rows:
        for w in words_of(r["text"]):
            vocabulary.setdefault(w, len(vocabulary) + 1)
    if not rows:
        return vocabulary, docs.selectExpr("cast(doc_id as string)", "cast(null as binary) words").filter("false"), []
    coded = coded_documents(docs, vocabulary)
    known = [(r["item_id"], word_ids(r["text"], vocabulary), answer_length(r["text"])) for r in rows]
    lots = -(-len(known) // ITEMS_AT_ONCE)
    return vocabulary, coded, [fit(coded, known[k::lots], len(vocabulary)) for k in range(lots)]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, first_word, cosine, overlap) for each benchmark item
    found in each row of ``docs``.

    Items and documents without words match nothing, repeated rows are
    reported as often as they occur, other columns are ignored, and an empty
    table on either side gives no rows.
    """
    _, coded, searches = _searches(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), benchmark)

    def run(batches):
        for b in batches:
            for search in searches:
                found = search.leaks(_coded(b["words"]))
                yield pd.DataFrame({"doc_id": b["doc_id"].iloc[[f[0] for f in found]].to_numpy(),
                                    **{c: [f[k] for f in found] for k, c in enumerate(["item_id", "first_word", "cosine", "overlap"], 1)}})
    return (coded.mapInPandas(run, "doc_id string, item_id long, first_word long, cosine double, overlap double")
            .withColumn("doc_id", F.col("doc_id").cast("long")))


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item.

    All columns stay, rows with a null or empty text and repeated rows too; an
    empty benchmark leaves every row.
    """
    vocabulary, _, searches = _searches(docs.select(F.lit(None).alias("doc_id"), F.col("text").cast("string")), benchmark)
    if not searches:
        return docs

    def run(batches):
        for b in _slices(batches):
            texts = [word_ids(t, vocabulary) for t in texts_of(b.column("text").to_pylist())]
            leaked = {f[0] for search in searches for f in search.leaks(texts)}
            yield b.filter(pa.array([i not in leaked for i in range(b.num_rows)], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table found in the ``documents`` table."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
