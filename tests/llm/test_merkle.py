from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from scorekit.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, at):
    """(root, siblings of position ``at``, the way up as functions) of a plain tree."""
    beside, steps = [], []
    while len(nodes) > 1:
        run = nodes[at // 2 * 2:at // 2 * 2 + 2]
        other = [n for i, n in enumerate(run) if i != at % 2]
        beside += other
        steps.append((at % 2, other))
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        at //= 2
    return nodes[0], beside, steps


def up(node, steps):
    for right, other in steps:
        node = h(*other, node) if right else h(node, *other)
    return node


def plain(rows, change):
    """The manifest of ``rows`` (doc_id, source, lang, n_chars, text), tree by tree."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {g: sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in langs}
    subroots = [climb([leaf(r) for r in trees[g]], 0)[0] for g in langs]
    out = []
    for i, g in enumerate(langs):
        root, above, last = climb(subroots, i)
        for k, r in enumerate(trees[g]):
            _, beside, steps = climb([leaf(x) for x in trees[g]], k)
            folded = up(up(leaf(change(r)), steps), last)
            out.append((r[0], leaf(r), subroots[i], root, h(*beside, *above), folded, folded == root))
    return sorted(out, key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, tree int"


@pytest.mark.parametrize("levels", [12, 2])
def test_manifest_matches_a_plain_tree(spark, levels):
    rows = [(i * 7, "web", "en" if i % 3 else "é", i, f"text {i}") for i in range(75)]
    rows += [(2 ** 60 + 1, None, None, None, None), (None, "", "", 0, ""), (None, "a", "en", 3, "no id"), (9, "a", "zz", 5, "x" * 300_000)]
    rows += [rows[5], rows[5]]
    df = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA)
    odd = F.col("doc_id") % 2 == 1
    found = merkle.row_digest(*[F.when(odd, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in merkle.DOCUMENT_COLUMNS])
    got = sorted((tuple(r) for r in merkle.manifest(df, found, levels).collect()), key=str)
    assert got == plain(rows, lambda r: (*r[:3], r[3] + 1, r[4]) if (r[0] or 0) % 2 and r[3] is not None else r)
    assert all(r["verified"] for r in merkle.manifest(df).collect())


def test_small_and_empty_tables(spark):
    one = [(1, "web", "en", 4, "text")]
    got = merkle.manifest(spark.createDataFrame([(*one[0], 0)], SCHEMA)).collect()
    assert [tuple(r) for r in got] == plain(one, lambda r: r)
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_version_shares_all_nodes_beside_the_changed_path():
    tree = merkle.block_tree([h(str(i)) for i in range(8)], 3)
    version = merkle.replaced(tree, 3, 5, h("new"))
    assert version[1] is tree[1] and version[2][2] is tree[2][2] and version[2][1][1] is tree[2][1][1]
    assert version[0] == merkle.block_tree([h("new" if i == 5 else str(i)) for i in range(8)], 3)[0]
