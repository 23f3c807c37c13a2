"""License scans: phrases and license notices in every text.

A notice is found by an exact set-similarity join of text blocks with notice templates. A
block is a run of consecutive words, across line breaks, twice as long as the template: a
notice may be wrapped, indented or have some words put in, but words scattered over a text
are none. A block matches if it contains at least a given share of the template's distinct
words. Words are ordered by how often they stand in all documents. A match must hold one of
a template's rarest words (the prefix filter), have enough words around it (the length
filter), and have enough of the template's words there from that one on (the positional
filter); only blocks that pass are compared.

Templates are a parameter of the job, so they travel with the code; the corpus statistics
kept for them are one count for each template word.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases whose consecutive words settle a label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual license notices by label.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
    "provided that the following conditions are met",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License as published by the Free Software Foundation",
    "mit": "Released under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
    "and associated documentation files, to deal in the Software without restriction",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}

#: Words of a block for each word of the template.
SPREAD = 2

#: Words are runs of letters, digits and all characters beyond ASCII; A-Z count as a-z.
WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def normalised(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace").translate(WORDS)


def word_frequencies(documents: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of the given words stands in all documents."""
    known = frozenset(words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(filter(known.__contains__, normalised(text).split()))
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    counts = documents.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in counts.collect()}


class NoticeIndex:
    """Templates with their words in order of frequency, and an index of their prefixes."""

    def __init__(self, notices: Mapping[str, str], frequency: Mapping[bytes, int], threshold: float):
        self.words = {
            label: sorted(set(normalised(text).split()), key=lambda w: (frequency.get(w, 0), w)) for label, text in notices.items()
        }
        self.size = {label: SPREAD * len(normalised(text).split()) for label, text in notices.items()}
        self.least = {label: max(1, math.ceil(threshold * len(words) - 1e-9)) for label, words in self.words.items()}
        self.prefix: dict[bytes, list[tuple[int, str]]] = {}
        for label, words in self.words.items():
            for at, word in enumerate(words[: len(words) - self.least[label] + 1]):
                self.prefix.setdefault(word, []).append((at, label))

    def matches(self, text: list[bytes]) -> dict[str, float]:
        """Labels whose template a block of the text contains to the threshold, with the largest share contained."""
        found: dict[str, int] = {}
        for place, word in enumerate(text):
            for at, label in self.prefix.get(word, ()):
                words, least, size = self.words[label], self.least[label], self.size[label]
                start, end = max(0, place - size + 1), place + size
                around = text[start:end]
                if len(around) < least or found.get(label) == len(words):
                    continue
                near = set(around)
                if sum(w in near for w in words[at:]) >= least:
                    shared = most_shared(around, frozenset(words), size)
                    if shared >= least:
                        found[label] = max(shared, found.get(label, 0))
        return {label: shared / len(self.words[label]) for label, shared in found.items()}


def most_shared(text: list[bytes], words: frozenset[bytes], size: int) -> int:
    """The most of the given words that any ``size`` consecutive words of the text hold."""
    last: dict[bytes, int] = {}
    most = 0
    for place, word in enumerate(text):
        if word in words:
            last[word] = place
            most = max(most, sum(place - p < size for p in last.values()))
    return most


def phrase_places(words: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which the phrase starts; ``words`` are joined, led and ended by single spaces."""
    at, place, counted = words.find(phrase), 0, 0
    while at >= 0:
        place += words.count(b" ", counted, at)
        counted = at
        yield place
        at = words.find(phrase, at + 1)


def scan_licenses(
    documents: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES, threshold: float = 0.9
) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` for each document.

    ``n_base`` counts all places of the phrases, ``first_word`` and ``last_word`` are the
    smallest and largest word number at which one starts (null without any). ``labels``
    adds the notices found. ``score`` is 1 with a phrase, else the largest share of a
    notice found, else 0. Null texts count as empty; labels are joined by commas.
    """
    wanted = set().union(*(normalised(t).split() for t in notices.values()))
    index = NoticeIndex(notices, word_frequencies(documents, wanted), threshold)
    padded = {b" " + b" ".join(normalised(p).split()) + b" ": label for p, label in phrases.items()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                words = normalised(text).split()
                joined = b" " + b" ".join(words) + b" "
                base = [(place, label) for p, label in padded.items() for place in phrase_places(joined, p)]
                extra = {} if index.prefix.keys().isdisjoint(words) else index.matches(words)
                labels = {label for _, label in base}
                out.append((
                    doc_id, len(words), len(base), min(base)[0] if base else None, max(base)[0] if base else None,
                    ",".join(sorted(labels)), ",".join(sorted(labels | extra.keys())), 1.0 if base else max(extra.values(), default=0.0),
                ))
            columns = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            frame = pd.DataFrame(out, columns=columns)
            yield frame.astype({"doc_id": "Int64", "first_word": "Int64", "last_word": "Int64"})

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(scan, schema)
