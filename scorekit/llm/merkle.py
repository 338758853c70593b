"""Merkle manifest of a dataset, and what the root becomes when a row changes.

Rows are the leaves of one binary hash tree for each group; the groups' roots
are the leaves of a last tree, whose root stands for the whole dataset.

No tree is ever in one place.  It is cut into aligned blocks of ``LEVELS``
levels.  Going up, each block of a level becomes one node of the next; going
down, each block hands its nodes the siblings on their way to the root.  Within
a block the tree is persistent: a changed leaf gives a new version that copies
only the leaf's ancestors and shares every other node.  The version goes on
above the block along the siblings that were handed down, in the block's own
task, so that no upper block gathers the versions of all rows below it.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorekit.llm.common import stored
from scorekit.session import ship_package

LEVELS = 12             # a block has at most 2 ** LEVELS leaves
DOCUMENT_COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
NODES = "tree string, position long, size long, digest string"
PATHS = "tree string, position long, above array<string>, subroot string, root string"


# -- one block ------------------------------------------------------------------

def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def block_tree(digests: list[str], levels: int) -> tuple:
    """The top node of a block.  A node is (digest, left, right); leaves have
    no children, and the last node of a level may lack a right one."""
    nodes = [(d, None, None) for d in digests]
    for _ in range(levels):
        nodes = [(digest(*(n[0] for n in pair)), *pair, *[None] * (2 - len(pair)))
                 for pair in (nodes[i:i + 2] for i in range(0, len(nodes), 2))]
    return nodes[0]


def replaced(node: tuple, levels: int, position: int, leaf: str) -> tuple:
    """The version of a tree in which one leaf differs: new ancestors of that
    leaf, all other nodes shared with ``node``."""
    if not levels:
        return leaf, None, None
    _, left, right = node
    if position >> levels - 1 & 1:
        right = replaced(right, levels - 1, position, leaf)
    else:
        left = replaced(left, levels - 1, position, leaf)
    return digest(left[0], right[0] if right else ""), left, right


def siblings(node: tuple, levels: int, position: int) -> list[str]:
    """The sibling at each level from the leaf up: ``<digest`` if it stands on
    the left, ``>digest`` on the right, empty if there is none."""
    found = []
    for level in reversed(range(levels)):
        _, left, right = node
        if position >> level & 1:
            found.append("<" + left[0])
            node = right
        else:
            found.append(">" + right[0] if right else "")
            node = left
    return found[::-1]


def continued(node: str, sibling: str) -> str:
    """The parent of ``node``, given its sibling."""
    return digest(sibling[1:], node) if sibling[:1] == "<" else digest(node, sibling[1:])


def height(size: int, levels: int) -> int:
    """Levels that a block of at most ``levels`` has in a tree with ``size`` nodes."""
    return min(levels, (int(size) - 1).bit_length())


# -- whole trees ------------------------------------------------------------------

def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their position (from 0) within their ``tree`` by ``order``
    and the tree's size.  Ranges of rows are sorted apart, so a tree may hold
    any share of all rows."""
    ranges = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("_at", F.monotonically_increasing_id()).withColumn("_range", F.expr("_at >> 33")), "ordered-leaves")
    before = Window.partitionBy("tree").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranges.groupBy("tree", "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
              .withColumn("_before", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
              .withColumn("size", F.sum("_rows").over(Window.partitionBy("tree"))).drop("_rows"))
    return (ranges.join(starts, ["tree", "_range"])
            .withColumn("position", F.col("_at") - F.col("_first") + F.col("_before")).drop("_at", "_range", "_first", "_before"))


def _block(levels: int) -> Column:
    return F.expr(f"position >> {levels}").alias("block")


def levels_above(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The trees' nodes at each height of whole blocks, from ``leaves`` (tree,
    position, size, digest) to one node a tree."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        tree, position, size = block[["tree", "position", "size"]].iloc[0]
        node = block_tree(block["digest"].tolist(), height(size, levels))
        return pd.DataFrame([(tree, position >> levels, -(-size >> levels), node[0])], columns=["tree", "position", "size", "digest"])

    found = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        found.append(stored(found[-1].select("tree", "position", "size", "digest").groupBy("tree", _block(levels)).applyInPandas(top, NODES), "tree-nodes"))
        largest = -(-largest >> levels)
    return found


def _with_path(paths: DataFrame, level: DataFrame, levels: int):
    """Each block of ``level`` beside its own row of ``paths``."""
    return paths.groupBy("tree", F.col("position").alias("block")).cogroup(level.groupBy("tree", _block(levels)))


def _opened(paths: pd.DataFrame, block: pd.DataFrame, levels: int) -> tuple:
    """A block in order, its tree and height, and its row of ``paths``."""
    block, high = block.sort_values("position", ignore_index=True), height(block["size"].iat[0], levels)
    return block, block_tree(block["digest"].tolist(), high), high, paths.iloc[0]


def paths_down(nodes: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The siblings on the way up from each of the lowest of ``nodes``;
    ``tops`` has them for each tree's root."""
    def hand_down(paths: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block, node, high, path = _opened(paths, block, levels)
        return pd.DataFrame({"tree": block["tree"], "position": block["position"],
                             "above": [siblings(node, high, p) + list(path["above"]) for p in block["position"].tolist()],
                             "subroot": path["subroot"], "root": path["root"]})

    for level in reversed(nodes):
        tops = _with_path(tops, level.select("tree", "position", "size", "digest"), levels).applyInPandas(hand_down, PATHS)
    return tops


def folded(rows: DataFrame, levels: int = LEVELS) -> DataFrame:
    """For each row of ``rows`` (tree, key, digest, found): the roots, a digest
    of its siblings, and the root of the version that holds ``found`` instead."""
    # the key only passes through pandas, where a long column with nulls would lose digits
    leaves = numbered(rows, ["key", "digest"]).withColumn("key", F.col("key").cast("string"))
    nodes = levels_above(leaves, levels)
    groups = numbered(nodes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    upper = levels_above(groups, levels)
    root = rows.sparkSession.createDataFrame([("", 0, [], "", r["digest"]) for r in upper[-1].collect()], PATHS)     # one row, or none
    tops = (groups.select("position", "name", "digest").join(paths_down(upper, root, levels), "position")
            .select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("position"), "above", F.col("digest").alias("subroot"), "root"))

    def fold(paths: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        block, node, high, path = _opened(paths, block, levels)
        out = []
        for key, leaf, found, position in zip(block["key"], block["digest"], block["found"], block["position"].tolist()):
            beside = [*siblings(node, high, position), *path["above"]]
            version = node if found == leaf else replaced(node, high, position, found)
            result = reduce(continued, path["above"], version[0])
            out.append((key, leaf, path["subroot"], path["root"], digest(*(s[1:] for s in beside)), result, result == path["root"]))
        return pd.DataFrame(out, columns=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return (_with_path(paths_down(nodes[1:], stored(tops, "group-paths"), levels), leaves, levels)
            .applyInPandas(fold, "key string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
            .withColumn("key", F.col("key").cast("long")))


def row_digest(*values: Column) -> Column:
    """sha256 over values written one after another: ``-`` for null, else the
    length in bytes, a colon and the value, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def manifest(docs: DataFrame, found: Column | None = None, levels: int = LEVELS) -> DataFrame:
    """A proof for each row of ``docs``: (doc_id, leaf, subroot, root,
    proof_sha256, folded_root, verified).

    Leaves are ordered by doc_id within their language, and languages by name,
    a null one first.  ``found`` is the ``row_digest`` of each row's
    ``DOCUMENT_COLUMNS`` as met later, by default that of the row itself:
    folded_root is the root of the dataset in which only this row is as found,
    and verified says whether that is the recorded root.  Null and empty values
    are told apart, rows without an id come first, repeated rows are leaves of
    their own, other columns are ignored and an empty table has no rows.
    """
    ship_package(docs.sparkSession)
    leaf = row_digest(*map(F.col, DOCUMENT_COLUMNS))
    rows = docs.select(F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"), F.col("doc_id").cast("long").alias("key"),
                       leaf.alias("digest"), (leaf if found is None else found).alias("found"))
    return folded(rows, levels).withColumnRenamed("key", "doc_id")
