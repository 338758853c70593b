"""Pack documents into as few fixed-length sequences as possible.

Only the number of pieces of each length matters to the packing, and lengths
are bounded by the sequence length.  So Spark counts the lengths, the packing
is planned for the counts (a plan of bounded size, however many documents
there are), and Spark deals the pieces out by their rank within their length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorekit.llm.common import stored, table
from scorekit.llm.tokens import encoded, tokenizer_definition

SEQUENCE_LENGTH = 2048


def document_pieces(docs: DataFrame, definition: str, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids, cut
    into pieces of ``capacity`` where it is longer."""
    def run(batches):
        for b in batches:
            rows = []
            for doc, ids in zip(b["doc_id"], encoded(b["text"], definition)):
                rows += [(doc, i, i * capacity, len(part) // 4, zlib.crc32(part))
                         for i, part in enumerate(ids[k:k + 4 * capacity] for k in range(0, len(ids), 4 * capacity))]
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _dominating_set(size: int, counts: np.ndarray, capacity: int) -> list[int] | None:
    """The set of pieces with ``size`` in it that some best packing contains,
    or None where the dominance tests don't decide.

    A set dominates another if the other's pieces fit, alone or together, into
    the places of its own pieces; exchanging them then costs no sequence.
    """
    room = capacity - size
    counts[size] -= 1
    sizes = np.flatnonzero(counts[:room + 1])
    low = [int(s) for s in sizes[:3] for _ in range(min(3, int(counts[s])))][:3]
    most = int(sizes[-1]) if len(sizes) else 0
    pair = None
    if low and most != room and sum(low[:2]) <= room and not (len(low) > 2 and sum(low) <= room):
        # two more pieces may fit but never three: the largest with its largest partner
        counts[most] -= 1
        partners = np.flatnonzero(counts[:room - most + 1])
        counts[most] += 1
        if len(partners):
            partner = int(partners[-1])
            # no pair of others may have a larger second piece than the partner
            second = [int(s) for s in sizes if s > partner and
                      (counts[s] > 1 and 2 * s <= room or any(s + x <= room for x in sizes[sizes > s][:1]))]
            if not second:
                pair = [size, most, partner]
        elif max((int(s) + int(x) for s in sizes for x in sizes[sizes + s <= room][-1:]
                  if s != x or counts[s] > 1), default=0) <= most:
            pair = [size, most]
    counts[size] += 1
    if not low:
        return [size]
    if most == room or sum(low[:2]) > room or len(low) == 1:
        return [size, most]         # nothing larger and no two pieces can take the room
    return pair


def _reduce(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Take sets out of ``counts`` for good while one dominates all others
    that hold the same piece; returns (how often, [(size, pieces)])."""
    fixed, changed = [], True
    while changed:
        changed = False
        for size in np.flatnonzero(counts)[::-1].tolist():
            while counts[size] and (chosen := _dominating_set(size, counts, capacity)):
                need = {s: chosen.count(s) for s in chosen}
                times = min(int(counts[s]) // n for s, n in need.items())
                for s, n in need.items():
                    counts[s] -= times * n
                fixed.append((times, list(need.items())))
                changed = True
    return fixed


def _best_fit(counts: np.ndarray, capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Best-fit decreasing over sizes with counts.  Sequences filled alike are
    one entry, so the work depends on the number of sizes, not of pieces."""
    alike: dict[int, list] = {}
    rooms: list[int] = []

    def put(room: int, times: int, content: list) -> None:
        if times:
            if room not in alike:
                alike[room] = []
                insort(rooms, room)
            alike[room].append((times, content))

    for size in np.flatnonzero(counts)[::-1].tolist():
        n = int(counts[size])
        while n:
            at = bisect_left(rooms, size)
            if at == len(rooms):
                room, times, content = capacity, -(-n // (capacity // size)), []
            else:
                room = rooms[at]
                times, content = alike[room].pop()
                if not alike[room]:
                    del alike[room], rooms[at]
            each = room // size
            full = min(times, n // each)
            rest = n - full * each if full < times else 0
            put(room - each * size, full, content + [(size, each)])
            put(room - rest * size, int(rest > 0), content + [(size, rest)])
            put(room, times - full - (rest > 0), content)
            n -= full * each + rest
    return [entry for entries in alike.values() for entry in entries]


def plan(counts: np.ndarray, capacity: int = SEQUENCE_LENGTH) -> pd.DataFrame:
    """Where the pieces of each length go: for pieces ranked ``rank`` and on
    of a ``length``, ``each`` at a time from ``offset`` on, one sequence after
    another from ``sequence``.  ``counts[n]`` is the number of pieces of length n."""
    counts = counts.astype(np.int64).copy()
    used, sequence, rows = np.zeros(capacity + 1, np.int64), 0, []
    for times, content in _reduce(counts, capacity) + _best_fit(counts, capacity):
        offset = 0
        for size, each in content:
            rows.append((size, int(used[size]), sequence, each, offset))
            used[size] += times * each
            offset += size * each
        sequence += times
    return (pd.DataFrame(rows, columns=["length", "rank", "sequence", "each", "offset"], dtype=np.int64)
            .sort_values(["length", "rank"], ignore_index=True))


def packed(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with sequence_id and offset.  A length may be that of any
    share of all pieces: ranks are counted in salted parts and then shifted."""
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("length").count().collect():        # at most one row per length
        counts[r["length"]] = r["count"]
    places = plan(counts, capacity)
    salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["doc_id", "piece", "ids_crc32"]
    salted = pieces.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)))
    parts = salted.groupBy("length", "_salt").count()
    shift = F.sum("count").over(Window.partitionBy("length").orderBy("_salt")) - F.col("count")
    ranked = (salted.withColumn("_rank", F.row_number().over(Window.partitionBy("length", "_salt").orderBy(*order)) - 1)
              .join(parts.select("length", "_salt", shift.alias("_shift")), ["length", "_salt"])
              .withColumn("_rank", F.col("_rank") + F.col("_shift")).select(*pieces.columns, "_rank"))
    keys = places["length"].to_numpy() << 48 | places["rank"].to_numpy()
    columns = {c: places[c].to_numpy() for c in ("rank", "sequence", "each", "offset")}

    def place(batches):
        for b in batches:
            rank, length = b.pop("_rank").to_numpy(np.int64), b["length"].to_numpy(np.int64)
            at = np.searchsorted(keys, length << 48 | rank, side="right") - 1
            i, each = rank - columns["rank"][at], columns["each"][at]
            yield b.assign(sequence_id=columns["sequence"][at] + i // each,
                           offset=columns["offset"][at] + i % each * length)
    return ranked.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """One row per piece of each document with its place in a packed sequence.

    Null and empty texts are a piece that holds only the closing id; repeated
    rows are packed as often as they occur; other columns are ignored.
    """
    return packed(stored(document_pieces(docs, tokenizer_definition(tokenizer), capacity), "pieces"), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table packed into sequences of 2048 tokens."""
    return packed_documents(table(spark, folder, "documents"))
