"""Near-duplicate documents by SimHash fingerprints, joined as binary tries.

A fingerprint summarises the word shingles of a text in 64 bits; texts that
share most shingles differ in few bits.  All pairs within a bit distance are
found by walking two binary tries together: a pair of nodes carries the number
of bits in which their prefixes differ and is dropped once that exceeds the
budget, so most of the space is never visited.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.common import popcounts, stored, table, texts_of
from scorekit.llm.components import connected_components, star_links

SHINGLE_WORDS = 4
MAX_BITS = 4
CELL_SIZE = 4096        # fingerprints that one side of a join task holds, about


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of one text: words between ASCII white space, A-Z lower-cased,
    XXH64 (seed 42) of each run of ``shingle_words`` words.  A shorter text is
    one shingle; a text without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    k = min(shingle_words, len(words))
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - k + 1].tolist()
    stops = (ends[k - 1:] - 1).tolist()
    set_bits = np.zeros(64, np.int64)
    hash_of = xxhash.xxh64_intdigest
    for i in range(0, len(starts), 1 << 15):
        h = np.array([hash_of(joined[a:b], 42) for a, b in
                      zip(starts[i:i + (1 << 15)], stops[i:i + (1 << 15)])], "<u8")
        set_bits += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(set_bits * 2 > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits) for each row of ``docs``; bits is the fingerprint as a
    signed long.  A null text counts as empty."""
    def run(batches):
        for b in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in texts_of(b["text"])], np.uint64)
            yield pd.DataFrame({"doc_id": b["doc_id"], "bits": bits.view(np.int64)})
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, bits long")


def _pairs_within(a: np.ndarray, b: np.ndarray, same: bool, budget: int, depth: int):
    """Yield arrays (i, j) of positions in the sorted fingerprints ``a`` and
    ``b`` that differ in at most ``budget`` bits.  All share their first
    ``depth`` bits.  With ``same`` both sides are one set and i < j."""
    one = np.array([0]), np.array([len(a)]), np.array([0]), np.array([len(b)]), np.array([0])
    todo = [(63 - depth, one)]
    while todo:
        bit, (a0, a1, b0, b1, dist) = todo.pop()
        if len(a0) > 1 << 18:
            half = len(a0) // 2
            todo += [(bit, tuple(x[half:] for x in (a0, a1, b0, b1, dist))),
                     (bit, tuple(x[:half] for x in (a0, a1, b0, b1, dist)))]
            continue
        sizes = (a1 - a0) * (b1 - b0)
        leaf = (sizes <= 16) | (bit < 0)
        if leaf.any():
            yield from _compare(a, b, a0[leaf], b0[leaf], (b1 - b0)[leaf], sizes[leaf], same, budget)
        a0, a1, b0, b1, dist = (x[~leaf] for x in (a0, a1, b0, b1, dist))
        if not len(a0):
            continue
        shift = np.uint64(bit)
        am = np.clip(np.searchsorted(a, ((a[a0] >> shift) | np.uint64(1)) << shift), a0, a1)
        bm = np.clip(np.searchsorted(b, ((b[b0] >> shift) | np.uint64(1)) << shift), b0, b1)
        parts = [(a0, am, b0, bm, dist), (am, a1, bm, b1, dist), (a0, am, bm, b1, dist + 1), (am, a1, b0, bm, dist + 1)]
        if same:        # a node paired with itself has the mixed branch once
            parts[3] = tuple(x[a0 != b0] for x in parts[3])
        a0, a1, b0, b1, dist = (np.concatenate(x) for x in zip(*parts))
        live = (a1 > a0) & (b1 > b0) & (dist <= budget)
        todo.append((bit - 1, tuple(x[live] for x in (a0, a1, b0, b1, dist))))


def _compare(a, b, a0, b0, width, sizes, same, budget):
    """Compare all members of small node pairs, a few million at a time."""
    group = np.cumsum(sizes) // (1 << 21)
    for g in np.unique(group):
        own = group == g
        n, w = sizes[own], width[own]
        k = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        w = np.repeat(w, n)
        i, j = np.repeat(a0[own], n) + k // w, np.repeat(b0[own], n) + k % w
        near = popcounts(a[i] ^ b[j]) <= budget
        if same:
            near &= i < j
        if near.any():
            yield i[near], j[near]


def links_within(bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect exactly the distinct fingerprints (column
    ``bits``) that a chain of pairs within ``max_bits`` connects.

    Of ``max_bits`` + 1 equal blocks of bits, such a pair shares one whole.  So
    there is a trie for each block, with that block first, and only nodes that
    share the top of a trie are walked together: each fingerprint goes to as
    many tasks as there are blocks, however many fingerprints there are.  A
    crowded top is split into cells that meet one another.  Each task returns a
    star per class instead of all its pairs, so a dense group never costs more
    rows than members.
    """
    blocks = max_bits + 1
    width = 64 // blocks
    n = bits.count()
    depth = min(width, 12, max(0, int(np.ceil(np.log2(max(n, 1) / CELL_SIZE)))))
    counts = np.zeros((blocks, 1 << depth), np.int64)
    for k in range(blocks if depth else 0):     # at most 2^12 rows each
        top = F.shiftrightunsigned(F.shiftleft("bits", k * width), 64 - depth)
        for r in bits.groupBy(top.alias("top")).count().collect():
            counts[k, r["top"]] = r["count"]
    if not depth:
        counts[:] = n
    cells = -(-counts // (4 * CELL_SIZE))

    def turned(v: np.ndarray, by: int) -> np.ndarray:
        return v << np.uint64(by) | v >> np.uint64(64 - by) if by else v

    def deal(batches):
        for batch in batches:
            v = batch["bits"].to_numpy().view(np.uint64)
            mixed = ((v * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64)
            for k in range(blocks):
                own = turned(v, k * width)
                top = (own >> np.uint64(64 - depth)).astype(np.int64) if depth else np.zeros(len(v), np.int64)
                mine = mixed % np.maximum(cells[k, top], 1)
                for other in range(int(cells[k, top].max(initial=0))):
                    there = cells[k, top] > other
                    yield pd.DataFrame({"block": k, "top": top[there], "lo": np.minimum(mine[there], other), "hi": np.maximum(mine[there], other),
                                        "side": mine[there] > other, "bits": own[there].view(np.int64)})

    def join(cell: pd.DataFrame) -> pd.DataFrame:
        v, side = cell["bits"].to_numpy().view(np.uint64), cell["side"].to_numpy()
        same = cell["lo"].iat[0] == cell["hi"].iat[0]
        a = np.sort(v[~side])
        b = a if same else np.sort(v[side])
        both = a if same else np.concatenate([a, b])
        labels = np.arange(len(both))
        if len(a) and len(b):
            for i, j in _pairs_within(a, b, same, max_bits, depth):
                labels = star_links(i, j if same else j + len(a), labels)
        tied = np.flatnonzero(labels != np.arange(len(both)))
        back = turned(both, (64 - int(cell["block"].iat[0]) * width) % 64).view(np.int64)
        return pd.DataFrame({"a": back[tied], "b": back[labels[tied]]})

    return (bits.select("bits").mapInPandas(deal, "block int, top long, lo long, hi long, side boolean, bits long")
            .groupBy("block", "top", "lo", "hi").applyInPandas(join, "a long, b long"))


def _groups(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(bits, label, component_id) of each fingerprint in ``prints``: label is
    the same within a group only, component_id is its smallest doc_id."""
    classes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    found = connected_components(links_within(classes, max_bits))
    label = F.coalesce("component", "bits")
    labelled = classes.join(found, classes["bits"] == found["node"], "left").select("bits", "first_id", label.alias("label"))
    names = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return labelled.join(names, "label").select("bits", "label", "component_id")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                          max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Fingerprints link when they differ in at most ``max_bits`` bits, equal ones
    always; component_id is the smallest doc_id that links lead to.  Null texts
    count as empty, repeated rows are kept, rows without an id belong to their
    group but never name it, and other columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    groups = _groups(prints, max_bits)
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs``, with all columns, with exactly one row of each group: one with
    the group's smallest doc_id, or any if none of its rows has an id."""
    prints = stored(fingerprints(docs), "fingerprints")
    groups = stored(_groups(prints), "fingerprint-groups")
    gone = stored(prints.join(groups, "bits").filter("doc_id != component_id").select("doc_id").distinct(), "duplicate-ids")
    repeated = stored(prints.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    alone = docs.filter("doc_id is not null").join(repeated, "doc_id", "left_anti").join(gone, "doc_id", "left_anti")
    # an id names a row unless it is missing or repeated; few are, so only those are told apart by their text
    bits = F.pandas_udf(lambda texts: pd.Series(np.array([fingerprint(t) for t in texts_of(texts)], np.uint64).view(np.int64)), "long")
    unclear = docs.filter("doc_id is null").unionByName(docs.join(repeated, "doc_id", "left_semi"))
    first = (unclear.select(F.struct(*docs.columns).alias("row"), bits(F.col("text").cast("string")).alias("bits")).join(groups, "bits")
             .filter("component_id is null or row.doc_id = component_id").dropDuplicates(["label"]))
    return alone.select(*docs.columns).union(first.select("row.*"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return near_duplicate_groups(table(spark, folder, "documents"))
