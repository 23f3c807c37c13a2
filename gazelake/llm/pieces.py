"""SentencePiece encoding with the N best segmentations, and decoding.

Pieces never hold a space after another character, so the lattice of a text falls apart
into those of its words. In each word a forward Viterbi pass finds the best score up to
every place. These scores are an exact heuristic for an A* search from the end backward,
which therefore yields the segmentations in order. The text's N best follow from the words
whose second-best segmentation costs least.

Decoding gives the text back exactly: characters without a piece are spelled in bytes, as
is the space mark itself where a text holds it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush, nsmallest

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"
#: Words with the spaces before them. No piece goes on after a line break or holds one; a written space mark stands alone.
UNITS = re.compile(f"\n|{MARK}| *[^ \n{MARK}]+| +")
LOWEST = -1e300
#: Shift of the ranks in the Zipf-Mandelbrot law. The larger it is, the less frequent short pieces gain over long ones.
SHIFT = 100
#: Text that is encoded together, which bounds a worker's memory.
PART_BYTES = 500_000


def _as_log_probabilities(pieces: dict[str, tuple[int, float]]) -> dict[str, tuple[int, float]]:
    """Scores that can be added up, for a model that lists its pieces by merges.

    Such a model scores a piece by minus its rank, and adding ranks would favour many short pieces. Pieces
    are merged in the order of their frequency, which falls with the rank by the Zipf-Mandelbrot law.
    """
    ranks = {p: SHIFT - s for p, (_, s) in pieces.items() if s > -1e6}
    total = sum(1 / r for r in ranks.values())
    return {p: (i, -float(np.log(ranks[p] * total)) if p in ranks else s) for p, (i, s) in pieces.items()}


class PieceModel:
    """The pieces of a SentencePiece model file with their scores."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        self.texts = [b""] * size
        self.pieces: dict[str, tuple[int, float]] = {}
        self.bytes = [0] * 256
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:-1], 16)
                self.bytes[value], self.texts[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[piece] = (i, model.get_score(i))
                self.texts[i] = piece.replace(MARK, " ").encode()
        if all(s == int(s) for _, s in self.pieces.values()):
            self.pieces = _as_log_probabilities(self.pieces)
        # Some runs of spaces are listed with a score that means "never by merging"; they get the lowest of the others.
        lowest = min(s for _, s in self.pieces.values() if s > -1e6)
        self.pieces = {p: (i, max(s, lowest)) for p, (i, s) in self.pieces.items()}
        self.longest = max(map(len, self.pieces))
        self.byte_score = lowest - 10.0
        # every beginning of a piece, with None where it isn't a piece itself
        self.beginnings = {p[:n]: self.pieces.get(p[:n]) for p in self.pieces for n in range(1, len(p) + 1)}

    def spelled(self, char: str) -> tuple[float, tuple[int, ...]]:
        ids = tuple(self.bytes[x] for x in char.encode("utf-8", "replace"))
        return self.byte_score * len(ids), ids

    def forward(self, word: str) -> tuple[list[float], list[int], float]:
        """Best score up to each place, the ids of the best segmentation, and the loss of the second best."""
        beginnings, length = self.beginnings, len(word)
        best, second = [0.0] + [LOWEST] * length, [LOWEST] * (length + 1)
        back: list = [None] * (length + 1)
        for a in range(length):
            here, other = best[a], second[a]
            for b in range(a + 1, length + 1):
                part = word[a:b]
                if part not in beginnings:
                    break
                piece = beginnings[part]
                if piece:
                    score = here + piece[1]
                    if score > best[b]:
                        second[b] = max(best[b], other + piece[1])
                        best[b], back[b] = score, (a, piece[0])
                    elif score > second[b]:
                        second[b] = score
            if word[a] not in self.pieces:
                score, ids = self.spelled(word[a])
                if here + score > best[a + 1]:
                    best[a + 1], second[a + 1], back[a + 1] = here + score, max(best[a + 1], other + score), (a, ids)
        ids, at = [], length
        while at:
            at, i = back[at]
            ids.extend(i[::-1]) if isinstance(i, tuple) else ids.append(i)
        return best, ids[::-1], best[length] - second[length] if second[length] > LOWEST / 2 else np.inf

    def segment(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word, as (score, piece ids). Spaces are written as space marks.

        The ``n`` best paths go through each place by its own ``n`` best ends, so others are dropped. Of equally good
        paths the longest goes on first.
        """
        best = self.forward(word)[0]
        found: list[tuple[float, list[int]]] = []
        order = 0
        visits = [0] * (len(word) + 1)
        heap: list = [(-best[-1], len(word), 0, 0.0, None)]
        while heap and len(found) < n:
            _, at, _, after, tail = heappop(heap)
            visits[at] += 1
            if visits[at] > n:
                continue
            if not at:
                ids: list[int] = []
                while tail:
                    ids.extend(tail[0])
                    tail = tail[1]
                found.append((after, ids))
                continue
            steps = [(a, p[1], (p[0],)) for a in range(max(0, at - self.longest), at) if (p := self.pieces.get(word[a:at]))]
            if word[at - 1] not in self.pieces:
                steps.append((at - 1, *self.spelled(word[at - 1])))
            for a, score, i in steps:
                order += 1
                heappush(heap, (-round(best[a] + score + after, 9), a, order, score + after, (i, tail)))
        return found

    def decode(self, ids) -> str:
        """The text that was encoded."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "replace")[1:]


class WordLattices:
    """The forward pass for many words at once, over the tree of the pieces' beginnings.

    Takes words of common characters up to ``WIDTH`` characters; the rest goes to ``PieceModel.forward``.
    """

    WIDTH, COMMON = 40, 160

    def __init__(self, model: PieceModel):
        counts = Counter(c for p in model.pieces for c in p)
        chars = [c for c, _ in counts.most_common() if c in model.pieces][: self.COMMON]
        self.of_char = np.zeros(0x110000, np.int16)
        self.of_char[[ord(c) for c in chars]] = np.arange(1, len(chars) + 1)
        known = set(chars)
        nodes = {"": 0} | {p: k for k, p in enumerate((p for p in model.beginnings if known.issuperset(p)), 1)}
        self.next = np.zeros((len(nodes), len(chars) + 1), np.int32)
        self.piece, self.score = np.full(len(nodes), -1, np.int32), np.full(len(nodes), LOWEST)
        for text, k in nodes.items():
            if text:
                self.next[nodes[text[:-1]], self.of_char[ord(text[-1])]] = k
                if model.beginnings[text]:
                    self.piece[k], self.score[k] = model.beginnings[text]

    def forward(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which words it took; of those the ids, their number, the best score and the second best's loss."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        letters = np.array(words, f"U{self.WIDTH}").view(np.uint32).reshape(len(words), -1)
        chars = self.of_char[letters]
        taken = (lengths <= self.WIDTH) & ((chars > 0).sum(1) == lengths)
        chars, lengths = np.ascontiguousarray(chars[taken].T), lengths[taken]
        n, width = len(lengths), int(lengths.max(initial=0))
        best, second = np.full((width + 1, n), LOWEST), np.full((width + 1, n), LOWEST)
        start, piece = np.zeros((width + 1, n), np.int16), np.zeros((width + 1, n), np.int32)
        best[0] = 0
        for a in range(width):
            row = np.flatnonzero(lengths > a)
            node = np.zeros(len(row), np.int32)
            for b in range(a, width):
                node = self.next[node, chars[b, row]]
                on = node > 0
                row, node = row[on], node[on]
                if not len(row):
                    break
                whole = self.piece[node] >= 0
                r, k = row[whole], node[whole]
                new, old = best[a, r] + self.score[k], best[b + 1, r]
                better = new > old
                second[b + 1, r] = np.maximum(np.maximum(second[b + 1, r], np.minimum(new, old)), np.where(better, second[a, r] + self.score[k], LOWEST))
                r, k = r[better], k[better]
                best[b + 1, r], start[b + 1, r], piece[b + 1, r] = new[better], a, self.piece[k]
        at, count, every = lengths.copy(), np.zeros(n, np.int64), np.arange(n)
        ids = np.full((n, width), -1, np.int32)
        for k in range(width - 1, -1, -1):
            row = every[at > 0]
            if not len(row):
                break
            ids[row, k] = piece[at[row], row]
            at[row] = start[at[row], row]
            count[row] += 1
        loss = best[lengths, every] - second[lengths, every]
        return taken, ids[ids >= 0], count, best[lengths, every], np.where(loss > -LOWEST / 2, np.inf, loss)


class Encoder:
    """Encodes batches of texts; each distinct word of a batch is segmented once."""

    def __init__(self, model: PieceModel, n: int):
        self.model, self.n, self.lattices = model, n, WordLattices(model)
        self.segment = lru_cache(10_000)(model.segment)

    def _word(self, unit: str) -> tuple[list[int], float, float]:
        """Best ids, their score, and the loss of the second best."""
        if unit == MARK:  # written in the text itself, not a space
            score, spelled = self.model.spelled(MARK)
            return list(spelled), score, np.inf
        best, ids, loss = self.model.forward(unit.replace(" ", MARK))
        return ids, best[-1], loss

    def _words(self, units: list[str]) -> tuple[np.ndarray, ...]:
        """All ids in a row, and for each word where its ids start, their number, its score and the second best's loss."""
        taken, ids, *columns = self.lattices.forward(["\0" if u == MARK else u.replace(" ", MARK) for u in units])
        rest = [self._word(units[k]) for k in np.flatnonzero(~taken)]
        count, score, loss = np.zeros(len(units), np.int64), np.zeros(len(units)), np.zeros(len(units))
        for column, values, others in zip((count, score, loss), columns, zip(*((len(i), s, x) for i, s, x in rest)) if rest else ((), (), ())):
            column[taken], column[~taken] = values, others
        start = np.zeros(len(units), np.int64)
        for some, before in ((taken, 0), (~taken, len(ids))):
            start[some] = before + np.cumsum(count[some]) - count[some]
        return np.concatenate([ids, np.array([i for w in rest for i in w[0]], np.int32)]), start, count, score, loss

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, list[float], list[np.ndarray]]]:
        """For each text the ids of the best segmentation, the scores of the ``n`` best, and the ids of the others among them."""
        split = [UNITS.findall(" " + text) for text in texts]
        codes, units = pd.factorize(np.array([u for units in split for u in units], object))
        ids, start, count, score, loss = self._words(list(units))
        at = 0
        for words in split:
            own = codes[at : at + len(words)]
            at += len(words)
            n, losses = count[own], loss[own]
            total = float(score[own].sum())
            ways: list[tuple[float, list[tuple[int, list[int]]]]] = [(0.0, [])]
            least = np.argpartition(losses, self.n - 1)[: self.n - 1] if len(losses) >= self.n else np.arange(len(losses))
            for k in least.tolist():
                if losses[k] < np.inf:
                    best, *others = self.segment(words[k].replace(" ", MARK), self.n)
                    more = [(less + best[0] - s, [*swaps, (k, i)]) for less, swaps in ways for s, i in others]
                    ways = nsmallest(self.n, ways + more, key=lambda way: way[0])
            ends = np.cumsum(n)
            best = ids[np.arange(n.sum()) + np.repeat(start[own] - ends + n, n)]
            yield best, [total - less for less, _ in ways], [_swapped(best, ends - n, ends, swaps) for _, swaps in ways[1:]]


def _swapped(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, swaps: list[tuple[int, list[int]]]) -> np.ndarray:
    """``ids`` with other ones for some words, given as (word, ids) pairs."""
    parts, at = [], 0
    for word, other in sorted(swaps):
        parts += [ids[at : starts[word]], np.array(other, ids.dtype)]
        at = ends[word]
    return np.concatenate([*parts, ids[at:]])


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """All rows, in parts of about ``PART_BYTES`` of text; a longer text stays whole."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // PART_BYTES, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


_ENCODERS: dict[tuple[str, int], Encoder] = {}


def encoded_documents(documents: DataFrame, model_file: str, n: int = 3) -> DataFrame:
    """``doc_id, ids, n_pieces, scores, restored, others`` for each document.

    ``ids`` is the best segmentation and ``others`` has the next best, ``n`` in all (fewer if there aren't as many).
    ``scores`` has their total scores, ``restored`` tells that decoding ``ids`` gave the text back.
    Null texts count as empty; an empty text has a single piece, the leading space.
    """
    model = documents.sparkSession.sparkContext.broadcast(PieceModel(model_file))  # the vocabulary, of fixed size

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = (model_file, n)
        if key not in _ENCODERS:  # kept while the worker lives
            _ENCODERS[key] = Encoder(model.value, n)
        encoder = _ENCODERS[key]
        for batch in batches:
            for part in _parts(batch):
                texts = [text or "" for text in part["text"].to_pylist()]
                ids, scores, restored, others, numbers = [], [], [], [], [0]
                for text, (best, totals, more) in zip(texts, encoder.encode(texts)):
                    ids.append(best)
                    scores.append(totals)
                    restored.append(encoder.model.decode(best.tolist()) == text)
                    others += more
                    numbers.append(len(others))
                others = pa.ListArray.from_arrays(pa.array(numbers, pa.int32()), pa.array(others, pa.list_(pa.int32())))
                columns = [part["doc_id"], pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int32()), pa.array(scores, pa.list_(pa.float64())), pa.array(restored), others]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "n_pieces", "scores", "restored", "others"])

    schema = "doc_id long, ids array<int>, n_pieces int, scores array<double>, restored boolean, others array<array<int>>"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, schema)
