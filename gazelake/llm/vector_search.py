"""Exact top-k inner products over a bit-sliced index.

Vectors are quantised to integers. The index holds a block of vectors as bitmaps: for
each dimension and binary digit, one bit per vector. A query adds the slices of all
dimensions, weighted by its own digits, with bitwise operations only; this leaves the
binary digits of every vector's score. The top rows are then taken from the most
significant digit downward, and ties at the boundary go to the smaller ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gazelake.llm.tables import stored

BLOCK_ROWS = 65536
QUERY_ROWS = 256


def quantised(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, v``: each component x as floor(scale * x), for ids and vectors without gaps.

    Left out: null ids and vectors, and vectors with a null, NaN or infinite component.
    Of rows with one id, the smallest vector counts.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(finite)
    v = F.transform(x, lambda c: F.floor(c * scale))
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows as integers; shorter vectors count as padded with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width), np.int64)
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def sliced_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's index: sorted ids, the least component, and a bitmap per digit and dimension."""
    rows = rows.sort_values("vec_id")
    x = _matrix(rows["v"])
    low = int(x.min()) if x.size else 0
    digits = max(1, int(x.max() - low).bit_length()) if x.size else 1
    bits = np.zeros((digits, x.shape[1], -(-len(x) // 64) * 64), np.uint8)
    for k in range(digits):
        bits[k, :, : len(x)] = ((x - low) >> k & 1).T
    return pd.DataFrame({
        "block": [rows["block"].iloc[0]], "ids": [rows["vec_id"].to_numpy(np.int64).tobytes()], "low": [low],
        "digits": [digits], "slices": [np.packbits(bits, axis=2, bitorder="little").tobytes()],
    })


def add_slices(slices: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, int]:
    """Bitmaps of the digits of sum(|q_j| * u_j), and the constant that the true sum has besides.

    ``slices[k, j]`` and ``slices[k, j + dims]`` hold digit k of dimension j and its
    complement; negative weights add the complement. Three bitmaps of one digit turn into
    one of that digit and a carry, until one is left of each.
    """
    digits, dims = slices.shape[0], len(query)
    weight, at = np.abs(query), np.arange(dims) + dims * (query < 0)
    constant = int(query[query < 0].sum()) * ((1 << digits) - 1)
    columns: list[list[np.ndarray]] = [[] for _ in range(int(weight.max(initial=0)).bit_length() + digits)]
    for b in range(len(columns) - digits):
        chosen = at[(weight >> b & 1) == 1]
        if len(chosen):
            for k in range(digits):
                columns[b + k].append(slices[k, chosen])
    total, t = [], 0
    while t < len(columns):
        column = np.concatenate(columns[t]) if columns[t] else np.zeros((1, slices.shape[2]), np.uint64)
        while len(column) > 1:
            if t + 1 == len(columns):
                columns.append([])
            m = len(column) // 3
            if m:
                a, b, c = column[:m], column[m : 2 * m], column[2 * m : 3 * m]
                half = a ^ b
                columns[t + 1].append(a & b | half & c)
                column = np.concatenate([half ^ c, column[3 * m :]])
            else:
                columns[t + 1].append(column[:1] & column[1:])
                column = column[:1] ^ column[1:]
        total.append(column[0])
        t += 1
    return np.array(total), constant


def top_rows(total: np.ndarray, open_rows: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` largest sums among ``open_rows``; ties go to the first places."""
    sure = np.zeros_like(open_rows)
    left = k
    for digit in total[::-1]:
        ones = open_rows & digit
        n = int(np.bitwise_count(ones).sum())
        if n > left:
            open_rows = ones
        else:
            sure, open_rows, left = sure | ones, open_rows & ~digit, left - n
        if not left:
            break
    places = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.concatenate([places(sure), places(open_rows)[:left]])


def _search(k: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                ids = np.frombuffer(block.ids, np.int64)
                words = -(-len(ids) // 64)
                slices = np.frombuffer(block.slices, np.uint64).reshape(block.digits, -1, words)
                dims = slices.shape[1]
                slices = np.concatenate([slices, ~slices], axis=1)
                every = np.packbits(np.arange(words * 64) < len(ids), bitorder="little").view(np.uint64)
                found = []
                for query in block.queries:
                    # components beyond either side's length meet zeros
                    q = np.zeros(dims, np.int64)
                    own = np.asarray(query["v"], np.int64)[:dims]
                    q[: len(own)] = own
                    total, constant = add_slices(slices, q)
                    rows = every.copy()
                    here = int(np.searchsorted(ids, query["vec_id"]))
                    if here < len(ids) and ids[here] == query["vec_id"]:
                        rows[here // 64] &= ~(np.uint64(1) << np.uint64(here % 64))
                    best = top_rows(total, rows, k)
                    digits = total[:, best // 64] >> (best % 64).astype(np.uint64) & np.uint64(1)
                    score = (digits.astype(np.int64) << np.arange(len(total))[:, None]).sum(0) + constant + block.low * int(q.sum())
                    found.append(pd.DataFrame({"query_id": query["vec_id"], "vec_id": ids[best], "score": score}))
                if found:
                    yield pd.concat(found)

    return search


def top_k(vectors: DataFrame, queries: Column, k: int = 20, scale: int = 64, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest integer inner products of each query.

    ``queries`` picks the query rows of ``vectors`` (vec_id, embedding); each meets every
    other row, in blocks. Ties go to smaller ids; fewer rows than ``k`` give all.
    """
    rows = stored(quantised(vectors, scale), "quantised")
    blocks = max(1, -(-rows.count() // block_rows))
    asked = rows.where(queries)
    groups = max(1, -(-asked.count() // QUERY_ROWS))
    hashed = F.xxhash64("vec_id")
    index = stored(
        rows.withColumn("block", F.pmod(hashed, F.lit(blocks)))
        .groupBy("block")
        .applyInPandas(sliced_block, "block long, ids binary, low long, digits int, slices binary"),
        "bit-slices",
    )
    asked = (
        asked.groupBy(F.pmod(hashed, F.lit(groups)).alias("part")).agg(F.collect_list(F.struct("vec_id", "v")).alias("queries"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))
    )
    pairs = index.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<bigint>"))).join(asked, ["block", "part"])
    found = pairs.drop("part", "block").mapInPandas(_search(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
