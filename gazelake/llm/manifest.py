"""A Merkle manifest of a dataset, with a proof for each row that it belongs to it.

Each row's columns are hashed to a leaf. The leaves of one value of the tree column, such as
one language, form a tree in the order of their ids, and the roots of these trees form the
leaves of the last one. Pairs of nodes are hashed to their parent; a last node without a
partner is hashed alone. Two datasets are equal exactly if their roots are.

Trees grow from blocks of 2^10 nodes, each block in one group, so every shuffle raises them by
ten levels. Proofs are made for many leaves at once (an octopus multiproof): each block of wanted leaves
works out the least set of nodes that it lacks, fetches each once, derives the nodes in
between and reads the proofs of all its leaves from them.

Null values have a mark of their own. Rows that repeat an id are ordered by their leaf. An
empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelake.llm.tables import stored
from gazelake.operators.ranking import dense_position

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Levels that one group of nodes grows by, and the size of a block of leaves as a power of 2.
LEVELS = 10
NODE = "tree string, level int, at long, hash string"


def leaf_hash(values: Sequence[Column]) -> Column:
    """The hash of a row: its values with their lengths in bytes, so no two rows are spelled alike."""

    def spelled(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(spelled, values)), 256)


def _parents(hashes: list[str]) -> list[str]:
    return [sha256("".join(hashes[k : k + 2]).encode()).hexdigest() for k in range(0, len(hashes), 2)]


def _height(n: int) -> int:
    """Levels above the leaves of a tree with n of them."""
    return (int(n) - 1).bit_length()


def tree_nodes(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``tree, level, at, hash``: all nodes of all trees, leaves (level 0) included.

    ``leaves`` has ``tree, at, n, hash``: the place in the tree, from 0, and the tree's size.
    """

    def grown(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        hashes, at, n = block["hash"].tolist(), int(block["at"].iloc[0]), int(block["n"].iloc[0])
        found = []
        for step in range(1, min(levels, _height(n)) + 1):
            hashes, at = _parents(hashes), at >> 1
            found.append(pd.DataFrame({"level": step, "at": np.arange(at, at + len(hashes)), "hash": hashes}))
        above = pd.concat(found)
        return above.assign(tree=block["tree"].iloc[0], n=n)[["tree", "level", "at", "hash", "n"]]

    layer, base = leaves.select("tree", "at", "n", "hash"), 0
    nodes = layer.select("tree", F.lit(0).alias("level"), "at", "hash")
    while not (layer := layer.where("n > 1")).isEmpty():
        block = F.shiftright("at", levels).alias("block")
        above = stored(layer.groupBy("tree", block).applyInPandas(grown, f"{NODE}, n long"), "tree-levels")
        nodes = nodes.unionByName(above.select("tree", (F.col("level") + base).alias("level"), "at", "hash"))
        size = F.ceil(F.col("n") / F.lit(1 << levels))
        layer, base = above.where(F.col("level") == levels).select("tree", "at", size.alias("n"), "hash"), base + levels
    return nodes


def tree_roots(leaves: DataFrame, nodes: DataFrame) -> DataFrame:
    """``tree, hash``: the last node of each tree."""
    height = F.when(F.col("n") > 1, F.length(F.bin(F.col("n") - 1))).otherwise(0)
    top = leaves.where("at = 0").select("tree", height.alias("level"), F.lit(0).cast("long").alias("at"))
    return top.join(nodes, ["tree", "level", "at"]).select("tree", "hash")


def missing_nodes(at: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The fewest nodes ``(level, at)`` from which, with the leaves ``at``, the root follows."""
    found = []
    for level in range(_height(n)):
        at = np.unique(at)
        beside = np.setdiff1d(at ^ 1, at)
        found += [(level, int(k)) for k in beside if k < n]
        at, n = at >> 1, (n + 1) // 2
    return found


def _proofs(block: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """The proofs of a block's leaves, from their own hashes and the nodes that they lack."""
    block, n = block.sort_values("at"), int(block["n"].iloc[0])
    outside: dict[int, dict[int, str]] = {}
    for level, at, node in zip(fetched["level"], fetched["node"], fetched["hash"]):
        outside.setdefault(level, {})[at] = node
    known = dict(zip(block["at"].tolist(), block["hash"]))
    place = block["at"].tolist()
    before, after = [[] for _ in place], [[] for _ in place]
    for level in range(_height(n)):
        known |= outside.get(level, {})
        for k, at in enumerate(place):
            beside = known.get(at ^ 1, "")
            before[k].append(beside if at & 1 else "")
            after[k].append("" if at & 1 else beside)
            place[k] = at >> 1
        known = {up: _parents([known[k] for k in (2 * up, 2 * up + 1) if k in known])[0] for up in set(place)}
    return pd.DataFrame({"tree": block["tree"], "at": block["at"], "before": before, "after": after})


def inclusion_proofs(leaves: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """``tree, at, before, after`` for each of ``leaves``, which may be some or all of the trees' leaves.

    A proof has one step for each level, from the leaf up: the hash to put before the
    node's own and the one to put after it, empty where there is none.
    """

    def lacking(block: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(missing_nodes(block["at"].to_numpy(), int(block["n"].iloc[0])), columns=["level", "at"])
        return found.assign(tree=block["tree"].iloc[0], block=block["block"].iloc[0])[["tree", "block", "level", "at"]]

    blocks = leaves.select("tree", "at", "n", "hash", F.shiftright("at", levels).alias("block"))
    wanted = blocks.groupBy("tree", "block").applyInPandas(lacking, "tree string, block long, level int, at long")
    fetched = wanted.join(nodes, ["tree", "level", "at"]).select("tree", "block", "level", F.col("at").alias("node"), "hash")
    both = blocks.groupBy("tree", "block").cogroup(fetched.groupBy("tree", "block"))
    return both.applyInPandas(_proofs, "tree string, at long, before array<string>, after array<string>")


def folded(leaf: str | Column, before: str | Column, after: str | Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(F.arrays_zip(F.col(before).alias("b"), F.col(after).alias("a")), F.col(leaf), lambda node, step: F.sha2(F.concat(step["b"], node, step["a"]), 256))


def audited_rows(documents: DataFrame, received: Mapping[str, Column] | None = None, fields: Sequence[str] = FIELDS, tree: str = "lang") -> DataFrame:
    """Each row's leaf and proof, and whether the row as received still belongs to the dataset.

    ``received`` gives the values to check where they may differ from the dataset's own. Returns
    ``doc_id, leaf, subroot, root, before, after, folded_root, verified``.
    """
    own = {c: F.col(f"`{c}`") for c in fields}
    # null comes first, then all values in the order of their bytes
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit(""))
    hashed = documents.select(F.col("doc_id").cast("long"), key.alias("tree"), leaf_hash(list(own.values())).alias("hash"), leaf_hash(list((own | dict(received or {})).values())).alias("received"))
    placed = _in_trees(dense_position(stored(hashed, "leaf-hashes"), ["doc_id", "hash", "received"], ["tree"], "place"))
    nodes = stored(tree_nodes(placed), "tree-nodes")

    subroots = tree_roots(placed, nodes).select(F.lit("").alias("tree"), F.col("tree").alias("member"), "hash")
    trees = _in_trees(dense_position(stored(subroots, "subroots"), ["member"], ["tree"], "place"))
    top_nodes = tree_nodes(trees)
    top = trees.join(inclusion_proofs(trees, top_nodes), ["tree", "at"]).join(tree_roots(trees, top_nodes).withColumnRenamed("hash", "root"), "tree")
    top = stored(top.select(F.col("member").alias("tree"), F.col("hash").alias("subroot"), "root", F.col("before").alias("top_before"), F.col("after").alias("top_after")), "top-proofs")

    proven = placed.join(inclusion_proofs(placed, nodes), ["tree", "at"]).join(top, "tree")
    whole = proven.select("doc_id", F.col("hash").alias("leaf"), "received", "subroot", "root", F.concat("before", "top_before").alias("before"), F.concat("after", "top_after").alias("after"))
    return whole.withColumn("folded_root", folded("received", "before", "after")).withColumn("verified", F.col("folded_root") == F.col("root")).drop("received")


def _in_trees(ranked: DataFrame) -> DataFrame:
    """Ranked leaves with their place from 0 and the size of their tree."""
    leaves = stored(ranked.withColumn("at", F.col("place") - 1).drop("place"), "leaves")
    # written first, so that its size is known and the leaves aren't shuffled by tree
    sizes = stored(leaves.groupBy("tree").agg(F.count(F.lit(1)).alias("n")), "tree-sizes")
    return leaves.join(sizes, "tree")
