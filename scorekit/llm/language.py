"""Language identification with a small bidirectional gated recurrent network.

The network reads UTF-8 bytes in both directions, names a language at every
byte and averages those probabilities over the document.  It is trained in
NumPy by backpropagation through time, on a bounded sample of labelled text,
and applied to whole texts by Spark's Python workers.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorekit.llm.common import id_remainder, table, texts_of

WINDOW = 96             # bytes that one run of the network sees
UNKNOWN = "und"
SAMPLE_PER_LANGUAGE = 1500
WINDOWS_PER_TEXT = 4
_WORD_SIGN = re.compile(r"[^\W\d_]")       # letters, and signs such as ½ that are none


def has_letter(text: str) -> bool:
    return any(m[0].isalpha() for m in _WORD_SIGN.finditer(text))


class ByteGru:
    """Weights by direction (forward, backward) and gate (update, reset, candidate)."""

    def __init__(self, labels: list[str], hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden
        self.x = (rng.normal(size=(2, 3, 256, hidden)) * 0.3).astype(np.float32)
        self.u = (rng.normal(size=(2, 3, hidden, hidden)) / np.sqrt(hidden)).astype(np.float32)
        self.v = (rng.normal(size=(2, hidden, len(labels))) * 0.3).astype(np.float32)
        self.b = np.zeros(len(labels), np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.x, self.u, self.v, self.b]

    def states(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, direction, window, hidden) of byte windows;
        the backward direction's are in its own order of reading."""
        n, length = windows.shape
        order = np.ascontiguousarray(np.stack([windows.T, windows.T[::-1]], 1))
        out = np.empty((length, 2, n, self.hidden), np.float32)
        h = np.zeros((2, n, self.hidden), np.float32)
        # the gates' logistic function is taken by way of tanh, at half its argument
        half = np.array([0.5, 0.5, 1], np.float32)[None, :, None, None]
        x, u, a = self.x * half, self.u * half, np.empty((2, 3, n, self.hidden), np.float32)
        for t in range(length):
            for d in (0, 1):
                x[d].take(order[t, d], axis=1, out=a[d], mode="clip")
            m, gates = h[:, None] @ u, a[:, :2]
            gates += m[:, :2]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            c = gates[:, 1] * m[:, 2]
            c += a[:, 2]
            np.tanh(c, out=c)
            if keep is not None:
                keep.append((order[t], h, gates[:, 0].copy(), gates[:, 1].copy(), c.copy(), m[:, 2]))
            c -= h
            c *= gates[:, 0]
            np.add(h, c, out=out[t])
            h = out[t]
        return out

    def probabilities(self, windows: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
        """Language probabilities at every byte: (time, window, language)."""
        s = self.states(windows) if states is None else states
        p = s[:, 0] @ self.v[0]
        p += (s[:, 1] @ self.v[1])[::-1]
        p += self.b
        np.clip(p, -40, 40, out=p)
        np.exp(p, out=p)
        p /= p @ np.ones((len(self.b), len(self.b)), np.float32)     # faster than a sum over a short axis
        return p

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over all bytes but padding, and its gradients."""
        keep: list = []
        s = self.states(windows, keep)
        p = self.probabilities(windows, s)
        weight = (windows.T != 0).astype(np.float32)
        weight /= max(weight.sum(), 1)
        at = (np.arange(len(p))[:, None], np.arange(len(target))[None], target[None])
        loss = -float((np.log(p[at] + 1e-9) * weight).sum())
        p[at] -= 1
        p *= weight[..., None]
        ds = np.stack([p @ self.v[0].T, (p @ self.v[1].T)[::-1]], 1)
        dx, du = np.zeros_like(self.x), np.zeros_like(self.u)
        dv = np.stack([np.einsum("tnh,tnl->hl", s[:, 0], p), np.einsum("tnh,tnl->hl", s[:, 1], p[::-1])])
        dh = np.zeros_like(s[0])
        for t in range(len(s) - 1, -1, -1):
            seen, h, z, r, c, m = keep[t]
            dh = dh + ds[t]
            dc = dh * z * (1 - c * c)
            da = np.stack([dh * (c - h) * z * (1 - z), dc * m * r * (1 - r), dc], 1)
            dm = np.stack([da[:, 0], da[:, 1], dc * r], 1)
            for d in (0, 1):
                for g in range(3):
                    np.add.at(dx[d, g], seen[d], da[d, g])
            du += h[:, None].transpose(0, 1, 3, 2) @ dm
            dh = dh * (1 - z) + (dm @ self.u.transpose(0, 1, 3, 2)).sum(1)
        return loss, [dx, du, dv, p.sum((0, 1))]

    def fit(self, windows: np.ndarray, target: np.ndarray, steps: int = 500, batch: int = 192, seed: int = 1) -> "ByteGru":
        """Adam on random batches, each language equally often."""
        rng = np.random.default_rng(seed)
        groups = [np.flatnonzero(target == k) for k in range(len(self.labels))]
        first, second = [np.zeros_like(p) for p in self.parameters()], [np.zeros_like(p) for p in self.parameters()]
        for step in range(1, steps + 1):
            pick = np.array([rng.choice(groups[k]) for k in rng.integers(len(groups), size=batch)])
            _, grads = self.gradients(windows[pick], target[pick])
            norm = np.sqrt(sum(float((g * g).sum()) for g in grads))
            rate = 0.02 * (1 - step / (steps + 1)) * min(1, 1 / (norm + 1e-9))
            for p, g, m, v in zip(self.parameters(), grads, first, second):
                g = g * min(1, 1 / (norm + 1e-9))
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= (rate / min(1, 1 / (norm + 1e-9)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
        return self

    def label_texts(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The most probable language of each whole text and its probability;
        a text without a letter is ``und`` with probability 0."""
        total = np.zeros((len(texts), len(self.labels)))
        size = np.zeros(len(texts))
        for windows, owner in _blocks(texts):
            p, real = self.probabilities(windows), (windows.T != 0)
            np.add.at(total, owner, (p * real[..., None]).sum(0))
            np.add.at(size, owner, real.sum(0))
        share = total / np.maximum(size, 1)[:, None]
        known = np.array([has_letter(t) for t in texts], bool)
        best = share.argmax(1) if len(texts) else np.zeros(0, int)
        return ([self.labels[k] if ok else UNKNOWN for k, ok in zip(best, known)],
                np.where(known, np.minimum(share.max(1, initial=0), 1.0), 0.0))


def text_windows(text: str) -> np.ndarray:
    """Lower-cased UTF-8 bytes in rows of ``WINDOW``, padded with zeros."""
    raw = text.lower().encode("utf-8", "replace")
    return np.frombuffer(raw + bytes(-len(raw) % WINDOW), np.uint8).reshape(-1, WINDOW)


def _blocks(texts: list[str], rows: int = 2048):
    """Windows of all texts, ``rows`` at a time, with the text each belongs to."""
    waiting, owners, n = [], [], 0
    for i, text in enumerate(texts):
        w = text_windows(text)
        for k in range(0, len(w), rows):
            waiting.append(w[k:k + rows])
            owners.append(np.full(len(waiting[-1]), i))
            n += len(waiting[-1])
            if n >= rows:
                yield np.concatenate(waiting), np.concatenate(owners)
                waiting, owners, n = [], [], 0
    if n:
        yield np.concatenate(waiting), np.concatenate(owners)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, steps: int = 500) -> ByteGru | None:
    """Fit the network on ``labelled`` (doc_id, text, lang).  About
    ``per_language`` texts of each language are drawn by a hash of the id, and
    from each ``WINDOWS_PER_TEXT`` windows at hashed places.  None if there is
    no labelled text."""
    rows = labelled.filter("lang is not null and text rlike '\\\\p{L}'")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    places = [F.substring("text", F.lit(1) + F.pmod(F.xxhash64("doc_id", F.lit(k)), F.greatest(
        F.length("text") - WINDOW, F.lit(1))).cast("int"), F.lit(WINDOW)) for k in range(2, 2 + WINDOWS_PER_TEXT)]
    sample = sorted(rows.filter(drawn).select("lang", *places).collect())
    labels = sorted({r[0] for r in sample} or counts)
    windows, target = [], []
    for r in sample:
        for part in r[1:]:
            windows.append(text_windows(part)[:1])
            target.append(labels.index(r[0]))
    net = ByteGru(labels)
    return net.fit(np.concatenate(windows), np.array(target), steps) if windows else net


def predict(docs: DataFrame, net: ByteGru | None) -> DataFrame:
    """``docs`` (any columns) with lang_pred and score from column text."""
    def run(batches):
        for b in batches:
            names, score = net.label_texts(texts_of(b["text"]))
            b = b.drop(columns="text")
            b["lang_pred"], b["score"] = names, score
            yield b
    if net is None:
        return docs.drop("text").withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    rest = docs.drop("text")
    return docs.mapInPandas(run, rest.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema)


def document_languages(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of ``docs``.

    The network learns from rows with a language whose id falls into three of
    four parts; the fourth is held out.  Null texts and texts without letters
    are ``und`` with score 0, and so is everything if no row has a language.
    Repeated rows are kept and other columns ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"))
    held = id_remainder(F.col("doc_id"), 4) == 2
    return predict(rows.select("doc_id", held.alias("held_out"), "text"), train(rows.filter(~held)))


def documents_in_known_languages(docs: DataFrame, min_score: float = 0.4) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text is in a language that
    the labelled rows teach: not ``und``, and with probability ``min_score`` or
    more.  So null and empty texts go, and all rows where none is labelled;
    repeated rows stay."""
    net = train(docs.select("doc_id", "text", "lang"))
    if net is None:
        return docs.filter("false")

    def run(batches):
        for b in batches:
            names, score = net.label_texts(texts_of(b.column("text").to_pylist()))
            yield b.filter(pa.array([n != UNKNOWN and p >= min_score for n, p in zip(names, score)], pa.bool_()))
    return docs.mapInArrow(run, docs.schema)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the ``documents`` table."""
    return document_languages(table(spark, folder, "documents"))
