"""Removal of passages that repeat an earlier one, line by line.

Every document is a sequence of line ids. Prefix doubling sorts the runs of 1, 2, 4, ...
lines that start at each place: a run's rank follows from the ranks of its two halves.
Places whose next n lines agree form an interval of the suffix order with a longest common
prefix of at least n; its first place in document order stays, and the lines of the later
copies go.

A passage counts from ``min_words`` words on. A run of that many words has at most as many
lines, so doubling ends after a few steps, whatever the data; it stops once no passage is longer. Each line belongs to the
shortest passages that start and that end at it; a line lies in a later copy of some longer
passage exactly if one of these is a later copy. Blank lines are skipped. A line that occurs
once ends every repeated run, so only repeated lines take part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazelake.llm.tables import stored

MIN_WORDS = 50
PLACE = ["doc_id", "doc", "at"]
#: 8 MB; up to about ten million documents with cuts, few others are moved along with them.
FILTER_BITS = 26


def _document_key() -> list:
    """A document is known by its id and a hash of its text; rows that repeat both are decided alike."""
    return [F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("doc")]


def _lines(min_words: int):
    """Per line that isn't blank: its number among those and in the text, its id, and the number of
    lines in the shortest passage that starts and that ends at it (0: none)."""

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[list[np.ndarray]] = []
            for row, text in enumerate(batch["text"]):
                every = text.encode("utf-8", "replace").split(b"\n")
                words = np.fromiter((len(x.split()) for x in every), np.int64, len(every))
                line = np.flatnonzero(words)
                n, at = len(line), np.arange(len(line))
                total = np.concatenate([[0], np.cumsum(words[line])])
                ids = np.frombuffer(b"".join(xxhash.xxh3_128_digest(every[k].strip()) for k in line), np.int64).reshape(-1, 2)
                stop = np.searchsorted(total, total[:-1] + min_words)
                start = np.searchsorted(total, total[1:] - min_words, "right") - 1
                out.append([np.full(n, row), at, line, ids[:, 0], ids[:, 1], np.where(stop <= n, stop - at, 0), np.where(start >= 0, at + 1 - start, 0)])
            if out:
                columns = [np.concatenate(c) for c in zip(*out)]
                frame = pd.DataFrame(dict(zip(("row", "at", "line", "k1", "k2", "from_here", "to_here"), columns)))
                frame.insert(0, "doc_id", batch["doc_id"].astype("Int64").array[frame["row"]])
                frame.insert(1, "doc", batch["doc"].to_numpy()[frame["row"]])
                yield frame.drop(columns="row")

    return lines


def _ranked(runs: DataFrame, halves: list[str]) -> DataFrame:
    """A rank for each run that occurs more than once, in the order of its halves' ranks."""
    repeated = runs.groupBy(*halves).count().where("count > 1").select(*halves)
    return stored(repeated.orderBy(*halves).withColumn("rank", F.monotonically_increasing_id()), "run-ranks")


def later_copies(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, doc, first_line, last_line``: line ranges that repeat an earlier passage.

    Passages are ordered by doc_id (null first), then by place.
    """
    schema = "doc_id long, doc long, at int, line int, k1 long, k2 long, from_here int, to_here int"
    texts = documents.where("text IS NOT NULL").select(*_document_key(), "text")
    lines = stored(texts.mapInPandas(_lines(min_words), schema), "lines")
    runs = stored(lines.join(_ranked(lines, ["k1", "k2"]), ["k1", "k2"]).drop("k1", "k2").dropDuplicates(PLACE), "repeated-lines")

    passages = runs.where("from_here > 0").select(*PLACE, F.col("from_here").alias("n")).unionByName(
        runs.where("to_here > 0").select("doc_id", "doc", (F.col("at") + 1 - F.col("to_here")).alias("at"), F.col("to_here").alias("n"))
    )
    passages = stored(passages.distinct(), "passages")
    longest = passages.agg(F.max("n")).first()[0] or 1
    where = runs.select(*PLACE, "line")
    ranks, size, named = runs.select(*PLACE, "rank"), 1, []
    while True:
        # a passage of size to 2 * size - 1 lines is known by the ranks of its first and its last `size` lines
        ranks = ranks.withColumn("place", F.struct(*PLACE))
        second = F.struct("doc_id", "doc", (F.col("at") + F.col("n") - size).alias("at"))
        named.append(
            passages.where(F.col("n").between(size, 2 * size - 1))
            .withColumns({"place": F.struct(*PLACE), "second": second})
            .join(ranks.select("place", F.col("rank").alias("head")), "place")
            .join(ranks.select(F.col("place").alias("second"), F.col("rank").alias("tail")), "second")
            .select("place", "n", "head", "tail")
        )
        if 2 * size > longest:
            break
        after = ranks.select(F.struct("doc_id", "doc", (F.col("at") - size).alias("at")).alias("place"), F.col("rank").alias("tail"))
        pairs = stored(ranks.select("place", F.col("rank").alias("head")).join(after, "place"), "run-pairs")
        doubled = pairs.join(_ranked(pairs, ["head", "tail"]), ["head", "tail"])
        ranks, size = stored(doubled.select("place.*", "rank"), "runs"), 2 * size

    intervals = named[0]
    for more in named[1:]:
        intervals = intervals.unionByName(more)
    intervals = stored(intervals, "intervals")
    firsts = intervals.groupBy("n", "head", "tail").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = stored(firsts.where("copies > 1").drop("copies"), "first-copies")
    later = intervals.join(firsts, ["n", "head", "tail"]).where("place > first").select("place", "n")
    end = F.struct("place.doc_id", "place.doc", (F.col("place.at") + F.col("n") - 1).alias("at"))
    line = where.select(F.struct(*PLACE).alias("place"), "line")
    return (
        later.withColumn("end", end)
        .join(line.withColumnRenamed("line", "first_line"), "place")
        .join(line.select(F.col("place").alias("end"), F.col("line").alias("last_line")), "end")
        .select("place.doc_id", "place.doc", "first_line", "last_line")
    )


def _without(text: str | None, ranges) -> tuple[str | None, int]:
    """The text without the given line ranges, and the number of lines taken out."""
    if text is None or ranges is None or not len(ranges):
        return text, 0
    lines = text.split("\n")
    change = np.zeros(len(lines) + 1, np.int64)
    for r in ranges:
        change[r["first_line"]] += 1
        change[r["last_line"] + 1] -= 1
    keep = np.cumsum(change[:-1]) == 0
    return "\n".join(x for x, k in zip(lines, keep) if k), int((~keep).sum())


def _maybe_in(keys: DataFrame, bits: int = FILTER_BITS):
    """A test of key hashes that is true for all of ``keys`` (``hash long``) and for few others.

    It is a Bloom filter of 2^``bits`` bits, so its size doesn't depend on the number of keys. With far more
    keys than bits it lets everything through; callers must not rely on it to hold others back.
    """
    places = keys.select(F.explode(F.array("hash", F.xxhash64("hash"))).alias("h")).select(F.shiftrightunsigned("h", 64 - bits).alias("bit"))
    words = places.groupBy(F.shiftright("bit", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("bits")).toPandas()
    filled = np.zeros(1 << (bits - 6), np.uint64)
    filled[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)

    @F.pandas_udf("boolean")
    def maybe(first: pd.Series, second: pd.Series) -> pd.Series:
        found = np.ones(len(first), bool)
        for h in (first, second):
            bit = h.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - bits)
            found &= (filled[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
        return pd.Series(found)

    return lambda h: maybe(h, F.xxhash64(h))


def without_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with later copies of passages cut from ``text``, and a column ``removed_lines``.

    The first copy stays. A document that consists of copies only is left with an empty
    text or blank lines. Null texts stay null. Only texts with something to cut are moved to
    where their cuts are; the others stay in place.
    """
    cuts = later_copies(documents, min_words).groupBy("doc_id", "doc").agg(F.collect_list(F.struct("first_line", "last_line")).alias("ranges"))
    cuts = stored(cuts.select(F.struct("doc_id", "doc").alias("cut_key"), "ranges"), "line-ranges")

    @F.pandas_udf("text string, removed_lines int")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, ranges in batches:
            yield pd.DataFrame([_without(t, r) for t, r in zip(texts, ranges)], columns=["text", "removed_lines"])

    columns = [F.col(f"`{c}`") for c in documents.columns]
    maybe = _maybe_in(cuts.select(F.xxhash64("cut_key").alias("hash")))(F.xxhash64(F.struct(*_document_key())))
    whole = documents.where(~maybe).select(*columns, F.lit(0).alias("removed_lines"))
    moved = documents.where(maybe).select(F.struct(*columns).alias("row"), F.struct(*_document_key()).alias("key"))
    done = moved.join(cuts, F.col("key") == F.col("cut_key"), "left").select("row", cut("row.text", "ranges").alias("cut"))
    return done.select(*(F.col("cut.text" if c == "text" else f"row.`{c}`").alias(c) for c in documents.columns), "cut.removed_lines").union(whole)


def deduplicated_documents(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` after the cut, without those of which nothing is left."""
    left = without_repeated_passages(documents, min_words)
    return left.where("removed_lines = 0 OR text RLIKE '[^\\\\s]'").select(*(F.col(f"`{c}`") for c in documents.columns))
