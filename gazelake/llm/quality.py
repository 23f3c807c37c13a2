"""Quality scores learned from preference pairs (the Bradley-Terry model).

The probability that one document is preferred to another is the logistic function of the
difference of their scores. Scores are linear in features of the text, so the model is
fitted by logistic loss on feature differences of pairs of a good and a poor document.
The cut between accepted and rejected is a quantile of the training scores.

Features are counted in one pass over every whole text. All labelled documents outside the held-out fifth
take part in the bins, the pairs and the cut. Each step of the fit sums over the pairs where they are, and only the sums reach the driver.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazelake.llm.tables import stored
from gazelake.operators.ranking import dense_position

#: Pairs for each row of the more frequent label.
PARTNERS = 3
#: Quantiles are off by one rank in this many at most.
ACCURACY = 100_000
#: A document is accepted from this score on.
ACCEPTED = 0.3
BINS = 6

UPPER, LOWERCASE, DIGITS = range(65, 91), range(97, 123), range(48, 58)
ENDS = (b".", b"!", b"?", b":", b'"')


def text_features(text: str | None) -> list[float]:
    """Shares and averages that describe a text's form, whatever its language."""
    data = (text or "").encode("utf-8", "replace")
    words, lines = data.split(), data.split(b"\n")
    n, w = max(1, len(data)), max(1, len(words))
    of = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, letters = of[UPPER].sum(), of[UPPER].sum() + of[LOWERCASE].sum() + of[128:].sum()
    counts = Counter(words)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    sentence = of[[ord(c) for c in ".!?"]].sum()
    return [
        np.log1p(len(words)),
        len(data) / w,
        letters / n,
        upper / max(1, letters),
        of[DIGITS].sum() / n,
        of[[ord(c) for c in ",.;:'\"?()-"]].sum() / w,
        of[[ord(c) for c in "!"]].sum() / w,
        of[[ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]].sum() / w,
        len(counts) / w,
        len(counts) / w**0.75,
        max(counts.values(), default=0) / w,
        repeats / w,
        sentence / w,
        np.log1p(w / max(1, sentence)),
        np.log1p(w / len(lines)),
        len(set(lines)) / len(lines),
        sum(line.rstrip().endswith(ENDS) for line in lines) / len(lines),
    ]


def with_features(documents: DataFrame) -> DataFrame:
    @F.pandas_udf("array<double>")
    def features(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([text_features(t) for t in batch])

    return documents.withColumn("features", features("text"))


@dataclass(frozen=True)
class PreferenceModel:
    """Binned features with a weight each; ``cut`` is the raw score that maps to ``ACCEPTED``."""

    edges: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return _binned(features, self.edges) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        odds = self.raw(features) - self.cut + np.log(ACCEPTED / (1 - ACCEPTED))
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each feature how far it has passed through each bin, from 0 to 1: piecewise linear in the feature."""
    low, high = edges[:-1], edges[1:]
    width = np.where(high > low, high - low, 1)
    return np.clip((x[:, None, :] - low) / width, 0, 1).reshape(len(x), -1)


def preference_pairs(labelled: DataFrame) -> DataFrame:
    """``better, worse``: the features of a good and a poor row. Every row of ``doc_id, features, good`` is in ``PARTNERS`` pairs at least.

    Rows are numbered in the order of their hashes. The less frequent label's rows are dealt to the others in turn.
    """
    numbered = stored(dense_position(labelled, [F.xxhash64("doc_id"), "doc_id"], ["good"], "number"), "preferences")
    sizes = {r["good"]: r["count"] for r in numbered.groupBy("good").count().collect()}
    few = sizes.get(True, 0) <= sizes.get(False, 0)
    turns = F.explode(F.sequence(F.lit(0), F.lit(PARTNERS - 1)))
    many = numbered.where(F.col("good") != few).select("features", "number", turns.alias("turn"))
    partner = ((F.col("number") - 1) * PARTNERS + F.col("turn")) % max(1, sizes.get(few, 0)) + 1
    partners = numbered.where(F.col("good") == few).select(F.col("features").alias("other"), F.col("number").alias("partner"))
    better, worse = ("other", "features") if few else ("features", "other")
    return many.withColumn("partner", partner).join(partners, "partner").select(F.col(better).alias("better"), F.col(worse).alias("worse"))


def _newton_sums(pairs: DataFrame, edges: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Curvature of the pairs' likelihood at the weights ``w``, and its slope as the last row."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(w) + 1, len(w)))
        for batch in batches:
            if len(batch):
                d = _binned(np.stack(batch["better"]), edges) - _binned(np.stack(batch["worse"]), edges)
                p = 1 / (1 + np.exp(d @ w))
                total[:-1] += (d * (p * (1 - p))[:, None]).T @ d
                total[-1] += d.T @ p
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = pairs.mapInPandas(summed, "sums binary").toLocalIterator()
    return sum((np.frombuffer(r["sums"]).reshape(-1, len(w)) for r in parts), np.zeros((len(w) + 1, len(w))))


def fit_preferences(labelled: DataFrame, penalty: float = 1.0) -> PreferenceModel:
    """Fit weights to pairs of a good and a poor row of ``doc_id, features, good`` by Newton's method.

    The cut is the quantile of the training scores at the share of poor rows. With one kind
    of label only, or no rows, there is nothing to prefer: all weights are zero and every
    document is accepted if any label was good, or there were none.
    """
    size = len(text_features(""))
    shares = F.array(*(F.lit(k / BINS) for k in range(BINS + 1)))
    quantiles = [F.percentile_approx(F.col("features")[k], shares, ACCURACY).alias(f"q{k}") for k in range(size)]
    found = labelled.agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("poor"), *quantiles).first()
    w = np.zeros(size * BINS)
    if not found["good"] or not found["poor"]:
        return PreferenceModel(np.zeros((BINS + 1, size)), w, 1.0 if found["poor"] else 0.0)
    edges = np.array([found[f"q{k}"] for k in range(size)]).T
    pairs = stored(preference_pairs(labelled), "preference-pairs")
    for _ in range(25):
        sums = _newton_sums(pairs, edges, w)
        step = np.linalg.solve(sums[:-1] + penalty * np.eye(len(w)), sums[-1] - penalty * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    model, n = PreferenceModel(edges, w, 0.0), found["good"] + found["poor"]

    @F.pandas_udf("double")
    def raw(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.raw(np.stack(batch)) if len(batch) else [], dtype=float)

    around = F.array(F.lit((found["poor"] - 0.5) / n), F.lit((found["poor"] + 0.5) / n))
    cut = labelled.select(raw("features").alias("raw")).agg(F.percentile_approx("raw", around, ACCURACY)).first()[0]
    return PreferenceModel(edges, w, sum(cut) / 2)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """A fifth of the documents, by a checksum of the id, never seen in training."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document.

    ``labels`` has doc_id and quality (1 good, 0 poor; null ignored). Held-out documents
    take no part in the fit. Null texts count as empty and get a score like any other.
    """
    rows = stored(with_features(documents.select("doc_id", "text")).select("doc_id", "features"), "text-features")
    known = labels.where("quality IS NOT NULL").where(~held_out()).select("doc_id", "quality").distinct()
    labelled = rows.join(known, "doc_id").select("doc_id", "features", (F.col("quality") == 1).alias("good"))
    model = fit_preferences(stored(labelled, "labelled-features"))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(model.score(np.stack(batch)) if len(batch) else [], dtype=float)

    return rows.select("doc_id", held_out().alias("held_out"), score("features").alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int")
    )


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` without those whose predicted quality is poor; rows without an id stay."""
    poor = quality_scores(documents, labels).where("predicted = 0").select("doc_id").distinct()
    return documents.join(poor, "doc_id", "left_anti")
