"""Packed matrices of token ids, ready to be fed to a trainer.

Each task packs the documents it reads, a bounded buffer at a time, so token
ids are never shuffled.  What a buffer leaves in half-empty sequences moves on
to the next one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.common import row_numbers, table
from scorekit.llm.tokens import encoded, tokenizer_definition

SEQUENCE_LENGTH = 2048
MATRIX_ROWS = 256
BUFFER_TOKENS = 1 << 22

SCHEMA = ("matrix_id long, n_rows int, row_length int, ids binary, segment_ends array<int>, "
          "position_resets array<int>, doc_ids array<bigint>, doc_starts array<bigint>")


class CapacityTree:
    """Open sequences by free room, in a segment tree over all room sizes;
    finds the tightest sequence that still takes a piece in log(room) steps."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.filled[node] += change
            node >>= 1

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._count(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room >= length."""
        node = length + self.leaves
        while not self.filled[node]:
            while node & 1:             # a right child: go up until there is a right neighbour
                node >>= 1
                if not node:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.open[room].pop()


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Positions of ``lengths`` by sequence, longest first into the tightest room."""
    tree, sequences = CapacityTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, own = tree.take(lengths[i]) or (capacity, len(sequences))
        if own == len(sequences):
            sequences.append([])
        sequences[own].append(i)
        tree.add(room - lengths[i], own)
    return sequences


def _matrix(number: int, sequences: list[list[tuple]], length: int) -> tuple:
    """One output row.  Padding is a segment without a document."""
    ids, ends, docs, starts, at = [], [], [], [], 0
    for k, sequence in enumerate(sequences, 1):
        for doc, start, part in sequence:
            ids.append(part)
            at += len(part) // 4
            ends.append(at)
            docs.append(doc)
            starts.append(start)
        if at < k * length:
            ids.append(bytes(4 * (k * length - at)))
            at = k * length
            ends.append(at)
            docs.append(None)
            starts.append(None)
    return number, len(sequences), length, b"".join(ids), ends, [0, *ends[:-1]], docs, starts


def position_ids(segment_ends) -> np.ndarray:
    """Position of every id of a matrix within its segment."""
    ends = np.asarray(segment_ends, np.int64)
    starts = np.concatenate([[0], ends[:-1]])
    return np.arange(ends[-1]) - np.repeat(starts, ends - starts)


def id_matrices(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_LENGTH,
                rows: int = MATRIX_ROWS) -> DataFrame:
    """Matrices of up to ``rows`` packed sequences of ``length`` ids.

    ids: unsigned 32-bit little-endian, row after row.  segment_ends: cumulative
    lengths of the segments over the whole matrix; positions start again at
    each of position_resets.  doc_ids and doc_starts tell which document a
    segment holds and from which of its ids on, so documents longer than a row
    can be put together again without loss; null marks padding.

    Null and empty texts hold only the closing id; repeated rows are packed as
    often as they occur; other columns are ignored; no rows give no matrices.
    """
    definition = tokenizer_definition(tokenizer)

    def run(batches):
        numbers, pieces, size, ready = row_numbers(), [], 0, []

        def pack(last: bool):
            nonlocal pieces, size
            packed = [[pieces[i] for i in own] for own in best_fit_decreasing([len(p[2]) // 4 for p in pieces], length)]
            loose = [] if last else [s for s in packed if sum(len(p[2]) for p in s) < 4 * length * 0.98]
            if sum(map(len, loose)) > len(pieces) // 2:     # nothing to gain from waiting
                loose = []
            kept = set(map(id, loose))
            ready.extend(s for s in packed if id(s) not in kept)
            pieces = [p for s in loose for p in s]
            size = sum(len(p[2]) // 4 for p in pieces)
            while len(ready) >= rows or last and ready:
                yield pd.DataFrame([_matrix(next(numbers), ready[:rows], length)], columns=SCHEMA_NAMES)
                del ready[:rows]

        for b in batches:
            for doc, ids in zip(b["doc_id"], encoded(b["text"], definition)):
                doc = None if pd.isna(doc) else int(doc)
                for k in range(0, len(ids), 4 * length):
                    pieces.append((doc, k // 4, ids[k:k + 4 * length]))
                size += len(ids) // 4
                if size >= BUFFER_TOKENS:
                    yield from pack(False)
        yield from pack(True)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(run, SCHEMA)


SCHEMA_NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


def corpus_id_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table as packed matrices of 256 x 2048 ids."""
    return id_matrices(table(spark, folder, "documents"))
