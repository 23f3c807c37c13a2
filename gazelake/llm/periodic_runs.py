"""Runs of words that repeat with a fixed period, such as a phrase written ten times over.

A square is a stretch of words that stands twice in a row. Every completed block of m words,
for m = 1, 2, 4, ..., has a catcher. It waits for the block to return m to 2m - 1 words later, and
on each return compares the words up to there, by their suffixes of m words: if these return as well,
a square ends there. Squares with the same period at neighbouring blocks merge into one run, whose ends are then
found word by word. A run of three periods or more always holds such a square, so none is missed.

All catchers of one block size advance together over the words of a group of texts, as numpy
arrays. Each size costs time in proportion to the number of words, and there are as many sizes as the longest text
has binary digits.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Texts are searched together until they hold this many words; a longer text is searched alone.
WORDS_AT_ONCE = 1 << 17
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    name = first * _MIX[0] + second * _MIX[1]
    return name ^ (name >> np.uint64(31))


def _first_false(same: np.ndarray) -> np.ndarray:
    return same.argmin(axis=1)


def find_runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, end, period`` of each maximal run with at least three periods, none longer than ``longest``.

    ``words`` are numbers; the first and the last one must stand nowhere else.
    """
    n, m = len(words), 1
    name = _mixed(words.astype(np.uint64), np.uint64(1))  # of the m words from each place on
    reach, root = np.zeros(n, np.int64), np.ones(n, np.int64)  # the run through each block that reaches furthest, and its period
    found = []
    while LEAST_PERIODS * m <= longest:
        after = np.append(name, np.zeros(-len(name) % m, np.uint64)).reshape(-1, m)
        block, shift = np.nonzero(after[1:] == after[:-1, :1])
        start, period = block * m, m + shift
        fits = start + 2 * period <= n
        block, start, period = block[fits], start[fits], period[fits]
        end = start + period
        square = name[end - m] == name[end + period - m]
        # a shorter period that runs through both halves makes this one a multiple of it
        square &= (reach[block] < end + period) | (period % root[block] != 0)
        block, start, period = block[square], start[square], period[square]
        if len(start):
            order = np.lexsort((start, period))
            block, start, period = block[order], start[order], period[order]
            opens = np.flatnonzero((np.diff(period, prepend=-1) != 0) | (np.diff(start, prepend=-1) != m))
            closes = np.append(opens[1:], len(start)) - 1
            q, step = period[opens][:, None], np.arange(m)
            left = start[opens][:, None] - 1 - step
            right = np.minimum(start[closes][:, None] + 2 * q + step, n - 1)
            first = start[opens] - _first_false(words[left] == words[left + q])
            last = right[:, 0] + _first_false(words[right] == words[right - q])
            found.append((first, last, q[:, 0]))
            ends = np.repeat(last, closes - opens + 1)
            order = np.argsort(ends, kind="stable")
            order = order[ends[order] > reach[block[order]]]
            reach[block[order]], root[block[order]] = ends[order], period[order]
        name = _mixed(name[:-m], name[m:])
        reach, root, m = reach[::2], root[::2], 2 * m
    if not found:
        return (np.zeros(0, np.int64),) * 3
    start, end, period = (np.concatenate(c) for c in zip(*found))
    long = end - start >= LEAST_PERIODS * period
    return start[long], end[long], period[long]


def _groups(texts: list[list[bytes]]) -> Iterator[list[int]]:
    """Numbers of texts to search together, short ones first, so that a long text doesn't slow down others."""
    group, size = [], 0
    for k in sorted((k for k, words in enumerate(texts) if len(words) >= LEAST_WORDS), key=lambda k: len(texts[k])):
        if group and size + len(texts[k]) > WORDS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(k)
        size += len(texts[k])
    if group:
        yield group


def text_runs(texts: list[list[bytes]], least_words: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """``start, length, period`` of the runs in each text, by start, then period."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for group in _groups(texts):
        number = defaultdict(count(len(group) + 1).__next__)  # smaller numbers stand between texts
        joined = [0]
        for edge, k in enumerate(group, 1):
            joined += map(number.__getitem__, texts[k])
            joined.append(edge)
        lengths = np.array([len(texts[k]) for k in group])
        begins = np.cumsum(lengths + 1) - lengths
        start, end, period = find_runs(np.array(joined, np.int64), int(lengths.max()))
        long = end - start >= least_words
        start, end, period = start[long], end[long], period[long]
        owner = np.searchsorted(begins, start, "right") - 1
        for k, *run in zip(owner.tolist(), (start - begins[owner]).tolist(), (end - start).tolist(), period.tolist()):
            runs[group[k]].append(tuple(run))
    return [sorted(found, key=lambda r: (r[0], r[2])) for found in runs]


def _collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, inside in zip(words, np.cumsum(change).tolist()) if not inside]
    return b" ".join(words).decode()


def periodic_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for each document.

    ``runs`` holds ``start, length, period`` in words, by start, then period. ``collapsed`` is
    the text with one period of each run and one space between words. Words end at ASCII
    white space. Null and wordless texts have no runs and collapse to an empty text.
    """

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [(text or "").encode().split() for text in batch["text"]]
            runs = text_runs(texts)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64").array,
                    "runs": [[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                    "collapsed": list(map(_collapsed, texts, runs)),
                }
            )

    schema = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(searched, schema)
