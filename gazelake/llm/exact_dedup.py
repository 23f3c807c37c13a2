"""Exact duplicates by deterministic block naming.

Texts are cut into blocks of a fixed number of bytes. Sorting the distinct blocks
gives each an integer name; then the names of adjacent pairs are named in the same
way, until one name is left for each document. Two documents get the same name at
the same level exactly if their bytes agree.

The text itself is shuffled once, as distinct blocks. After that blocks are known
by a 128-bit key, which the job proves to be free of collisions in this corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelake.llm.tables import hash_pair, stored

BLOCK_BYTES = 4096


def _blocks(data: Column, block_bytes: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes))
    return F.transform(starts, lambda i: F.substr(data, i, F.lit(block_bytes)))


def _named(values: DataFrame, columns: list[str]) -> DataFrame:
    """An integer name for each distinct row, by its place in sorted order."""
    return values.distinct().sortWithinPartitions(*columns).withColumn("name", F.monotonically_increasing_id())


def text_identity(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``row, doc_id, sha, level, name`` for each document; equal texts share (level, name).

    A null text counts as empty. ``sha`` is the SHA-256 of the text's UTF-8 bytes.
    Columns other than doc_id and text are not read.
    """
    data = F.coalesce("text", F.lit("")).cast("binary")
    texts = documents.select("doc_id", data.alias("data"))

    keyed = stored(
        texts.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.unhex(F.sha2("data", 256)).alias("sha"),
            F.transform(
                _blocks(F.col("data"), block_bytes),
                lambda b: F.struct(*(h.alias(k) for k, h in zip(("k1", "k2"), hash_pair(b)))),
            ).alias("keys"),
        ),
        "text-keys",
    )
    blocks = texts.select(F.explode(_blocks(F.col("data"), block_bytes)).alias("block"))
    k1, k2 = hash_pair("block")
    names = stored(_named(blocks.select(k1.alias("k1"), k2.alias("k2"), "block"), ["block"]).drop("block"), "block-names")
    if not names.groupBy("k1", "k2").count().where("count > 1").isEmpty():
        raise ValueError("two different blocks share a 128-bit key; choose another block size")

    units = (
        keyed.select("row", F.size("keys").alias("n"), F.posexplode("keys").alias("pos", "key"))
        .select("row", "n", "pos", "key.k1", "key.k2")
        .join(names, ["k1", "k2"])
        .select("row", "n", "pos", "name")
    )
    level, longest = 0, keyed.agg(F.max(F.size("keys"))).first()[0] or 1
    finished = []
    while True:
        units = stored(units, f"names-{level}")
        finished.append(units.where("n = 1").select("row", F.lit(level).alias("level"), "name"))
        if longest == 1:
            break
        at, second = F.shiftright("pos", 1), F.col("pos") % 2 == 1
        pairs = (
            units.where("n > 1")
            .groupBy("row", at.alias("pos"), F.shiftright(F.col("n") + 1, 1).alias("n"))
            .agg(
                F.max(F.when(~second, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )
        pairs = stored(pairs, f"pairs-{level}")
        pair_names = stored(_named(pairs.select("left", "right"), ["left", "right"]), "pair-names")
        units = pairs.join(pair_names, ["left", "right"]).select("row", "n", "pos", "name")
        level, longest = level + 1, (longest + 1) // 2

    identity = finished[0]
    for more in finished[1:]:
        identity = identity.unionByName(more)
    return stored(keyed.drop("keys").join(identity, "row"), "text-identity")


def exact_duplicates(documents: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest doc_id stays; null ids rank below all
    others, and of rows repeated with one doc_id a single row stays. An empty table
    gives an empty result.
    """
    rows = text_identity(documents, block_bytes)
    groups = rows.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return rows.join(stored(groups, "equal-texts"), ["level", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
