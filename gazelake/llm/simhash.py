"""Near-duplicates by SimHash fingerprints, joined through Golay codewords.

A fingerprint's 64 bits are cut into segments of 23, 23 and 18 bits. If two fingerprints
differ in at most three bits, two of the segments differ in at most one bit each. A
segment is decoded to the nearby codewords; the codewords of two segments together make
a key. Of any two such fingerprints, the key of one's nearest codewords is among the
other's keys, so a shuffle by key brings them together, and counting differing bits
decides. Each key yields links to one fingerprint of each cluster, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelake.llm.components import connected_components
from gazelake.llm.golay import near_codewords
from gazelake.llm.tables import stored

MAX_BITS = 3
#: Lengths of the segments; two of them within one bit each are certain only up to three differing bits.
SEGMENTS = (23, 23, 18)
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
PAIRS_AT_ONCE = 1 << 22
KEY_ROWS = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of the text's word shingles, as a signed 64-bit integer; 0 without words."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts, stops = (ends - lengths)[:n].tolist(), ends[min(shingle, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, stops)), np.uint64, n)
    counts = np.zeros(64, np.int64)
    for k in range(0, n, 4096):  # long texts in pieces
        bits = np.unpackbits(hashes[k : k + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype=np.int32)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.int64)[0])


def with_fingerprint(documents: DataFrame, shingle: int = 3) -> DataFrame:
    @F.pandas_udf("long")
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([fingerprint(t, shingle) for t in batch], dtype="int64")

    return documents.withColumn("fp", of("text"))


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``key, fp, own``: the keys of each fingerprint; its own one has the nearest codewords."""
    for batch in batches:
        for k in range(0, len(batch), 2048):
            fp = batch["fp"].to_numpy(np.int64)[k : k + 2048]
            at, near = 0, []
            for length in SEGMENTS:
                near.append(near_codewords(fp >> at & ((1 << length) - 1)))
                at += length
            for which, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
                a, b = near[i][:, :, None], near[j][:, None, :]
                keys = np.where((a < 0) | (b < 0), -1, which << 24 | a << 12 | b).reshape(len(fp), -1)
                row, col = np.nonzero(keys >= 0)
                yield pd.DataFrame({"key": keys[row, col].astype(np.int32), "fp": fp[row], "own": col == 0})


def _stars(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """The components of the links (a, b), each as links to its smallest member."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[x], label[y])
        after = label.copy()
        for end in (x, y):
            np.minimum.at(after, label[end], low)
            np.minimum.at(after, end, low)
        after = after[after]
        if (after == label).all():
            break
        label = after
    rest = label != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[rest], "b": nodes[label[rest]]})


def _links(key: np.ndarray, fp: np.ndarray, own: np.ndarray) -> Iterator[pd.DataFrame]:
    """Links between own and other rows of the same key; the rows are sorted by key."""
    rows = np.flatnonzero(own)
    first, last = np.searchsorted(key, key[rows]), np.searchsorted(key, key[rows], "right")
    rows, first, last = rows[last - first > 1], first[last - first > 1], last[last - first > 1]
    before = np.concatenate([[0], np.cumsum(last - first)])
    k = 0
    while k < len(rows):
        stop = max(k + 1, int(np.searchsorted(before, before[k] + PAIRS_AT_ONCE, "right")) - 1)
        n = last[k:stop] - first[k:stop]
        a = np.repeat(fp[rows[k:stop]], n)
        b = fp[np.arange(n.sum()) - np.repeat(before[k:stop] - before[k] - first[k:stop], n)]
        near = (np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_BITS) & (a != b)
        if near.any():
            yield _stars(a[near], b[near])
        k = stop


def _linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links of rows sorted by key, own rows first; a key's own rows stay in memory while the others pass."""
    held = None
    for batch in batches:
        now = [batch[c].to_numpy() for c in ("key", "fp", "own")]
        key, fp, own = now if held is None else [np.concatenate(x) for x in zip(held, now)]
        if not len(key):
            continue
        cut = int(np.searchsorted(key, key[-1]))
        yield from _links(key[:cut], fp[:cut], own[:cut])
        held = [key[cut:], fp[cut:], own[cut:]]
        if len(held[0]) > 2 * held[2].sum() + KEY_ROWS:
            yield from _links(*held)
            held = [x[held[2]] for x in held]
    if held is not None:
        yield from _links(*held)


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect exactly the distinct fingerprints ``fp`` within three bits of each other.

    A key with many own rows is dealt to several tasks: each takes a share of the own
    rows and meets all others.
    """
    keys = stored(prints.select("fp").distinct().mapInPandas(_keys, "key int, fp long, own boolean"), "codeword-keys")
    large = keys.where("own").groupBy("key").count().where(F.col("count") > KEY_ROWS)
    shares = stored(large.select("key", F.ceil(F.col("count") / KEY_ROWS).cast("int").alias("shares")), "large-keys")
    if not shares.isEmpty():
        share = F.sequence(F.lit(0), F.coalesce("shares", F.lit(1)) - 1)
        mine = F.array(F.pmod(F.xxhash64("fp"), F.coalesce("shares", F.lit(1))).cast("int"))
        # each own row is a member in one share, and an ordinary row in the others
        keys = (
            keys.join(shares, "key", "left").select("key", "fp", "own", F.explode(share).alias("share"), mine[0].alias("mine"))
            .select("key", "fp", (F.col("own") & (F.col("share") == F.col("mine"))).alias("own"), "share")
        )
    else:
        keys = keys.withColumn("share", F.lit(0))
    # one task may get several shares of a key: sorted apart, they are told apart by the id
    keys = keys.select((F.col("share").cast("long") * (1 << 32) + F.col("key")).alias("key"), "fp", "own")
    return (
        keys.repartition("key").sortWithinPartitions("key", F.desc("own"))
        .mapInPandas(_linked, "a long, b long").distinct()
    )


def near_duplicates(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each document.

    Documents whose fingerprints differ in up to three bits are linked; component_id is
    the smallest doc_id reachable over links. Null and wordless texts have fingerprint
    zero and are linked like any other.
    """
    prints = stored(with_fingerprint(documents.select("doc_id", "text"), shingle).select("doc_id", "fp"), "fingerprints")
    firsts = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    stars = connected_components(near_fingerprints(firsts))
    roots = stored(
        firsts.join(stars, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("component", "fp").alias("root")),
        "roots",
    )
    named = roots.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = stored(roots.join(named, "root").select("fp", "component_id"), "components")
    return prints.join(labels, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def first_of_each_group(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """``documents`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows repeated with that id stay; rows without an id are kept.
    """
    groups = near_duplicates(documents, shingle)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(later, "doc_id", "left_anti")
