import os
import random
import zlib
from itertools import permutations

import numpy as np
import pytest

from scorekit.llm import bin_packing, id_matrices
from scorekit.llm.tokens import WordEncoder, tokenizer_definition

TEXTS = ["", None, "One two, THREE. <|endoftext|> <|ENDOFTEXT|> it's x.", "Ça  va\tbien\nİstanbul ΟΔΟΣ ǅ été á.",
         "12 000,5 a,b. ... ,, .", "long word list " * 3000, "tiny"]


def ids_of(text):
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return t.encode(text or "", add_special_tokens=False).ids + [0]


def test_encoder_equals_the_tokenizer():
    encoder = WordEncoder(tokenizer_definition())
    # made up: words met with and without capitals and punctuation of several kinds
    mixed = ["Abc%%% abc.,; ABC' abc's. abc''t ab1%% %%% a%b% 's 're, =\u0338 a=\u0338", "a<|endoftext|>. ªº µm Å ŉ ß, ſt", ",abc abc"]
    for text in [*TEXTS, *mixed, *mixed]:
        assert np.frombuffer(encoder.encode(text or ""), "<u4").tolist() + [0] == ids_of(text)


def fewest_bins(sizes, capacity):
    best = len(sizes)
    for order in set(permutations(sizes)):
        bins = []
        for s in order:
            if bins and bins[-1] + s <= capacity:
                bins[-1] += s
            else:
                bins.append(s)
        best = min(best, len(bins))
    return best


def test_reduction_never_costs_a_sequence():
    rnd = random.Random(5)
    for _ in range(250):
        capacity = rnd.choice([10, 13, 20])
        sizes = [rnd.randint(1, capacity) for _ in range(rnd.randint(1, 7))]
        counts = np.bincount(sizes, minlength=capacity + 1)
        fixed = bin_packing._reduce(counts, capacity)
        rest = [s for s in range(capacity + 1) for _ in range(counts[s])]
        assert all(sum(s * n for s, n in content) <= capacity for _, content in fixed)
        assert sum(t for t, _ in fixed) + (fewest_bins(rest, capacity) if rest else 0) == fewest_bins(sizes, capacity)


def check_places(rows, capacity):
    by = {}
    for r in rows:
        by.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


def test_packed_documents_hold_every_id_once(spark):
    rnd = random.Random(1)
    texts = TEXTS + [" ".join("ab" for _ in range(rnd.randint(0, 900))) for _ in range(300)]
    docs = spark.createDataFrame([(i % 290, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    rows = bin_packing.packed_documents(docs).collect()
    ids = [ids_of(t) for t in texts]
    want = sorted((i % 290, k // 2048, k, len(v[k:k + 2048]), zlib.crc32(np.array(v[k:k + 2048], "<u4").tobytes()))
                  for i, v in enumerate(ids) for k in range(0, len(v), 2048))
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    assert check_places(rows, 2048) <= -(-sum(map(len, ids)) // 2048) + 1
    assert bin_packing.packed_documents(docs.limit(0)).collect() == []


@pytest.mark.parametrize("buffer", [3000, 1 << 22])
def test_matrices_give_the_documents_back(spark, monkeypatch, buffer):
    monkeypatch.setattr(id_matrices, "BUFFER_TOKENS", buffer)
    docs = spark.createDataFrame(list(enumerate(TEXTS * 5)), "doc_id long, text string").repartition(2)
    back = {}
    for m in id_matrices.id_matrices(docs, rows=4).collect():
        ids = np.frombuffer(m["ids"], "<u4")
        assert len(ids) == m["n_rows"] * m["row_length"] == m["segment_ends"][-1]
        assert (np.flatnonzero(id_matrices.position_ids(m["segment_ends"]) == 0) == m["position_resets"]).all()
        for a, b, doc, start in zip(m["position_resets"], m["segment_ends"], m["doc_ids"], m["doc_starts"]):
            assert a // 2048 == (b - 1) // 2048
            if doc is not None:
                back.setdefault(doc, []).append((start, ids[a:b].tolist()))
    assert {d: sum((p for _, p in sorted(v)), []) for d, v in back.items()} == {i: ids_of(t) for i, t in enumerate(TEXTS * 5)}
    assert id_matrices.id_matrices(docs.limit(0)).collect() == []


def test_best_fit_takes_the_tightest_room():
    assert id_matrices.best_fit_decreasing([6, 5, 4, 5, 3], 10) == [[0, 2], [1, 3], [4]]
    rnd = random.Random(2)
    lengths = [rnd.randint(1, 50) for _ in range(500)]
    rooms = []
    for s in sorted(lengths, reverse=True):
        fit = min((r for r in rooms if r >= s), default=None)
        if fit is None:
            rooms.append(50 - s)
        else:
            rooms[rooms.index(fit)] -= s
    got = [50 - sum(lengths[i] for i in own) for own in id_matrices.best_fit_decreasing(lengths, 50)]
    assert sorted(got) == sorted(rooms)
