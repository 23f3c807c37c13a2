"""Exact vector search against brute force, and segmentations against all of a word's."""

import os
import time

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from gazelake.llm import pieces, queries, vector_search


def test_top_k_is_exact_with_ties_and_odd_vectors(spark):
    pick = np.random.default_rng(6)
    rows = [(k, [float(x) for x in pick.normal(0, 0.2, 8)]) for k in range(300)] + [(300 + k, [0.5] * 8) for k in range(100)]
    odd = [(900, None), (920, [1.0, None]), (940, [float("nan")] * 8), (None, [1.0] * 8), (960, [0.25, -1.5]), (980, [])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("block", F.lit("x"))
    x = {k: np.floor(64 * np.pad(v, (0, 8 - len(v)))).astype(int) for k, v in [*rows, *odd[-2:]]}
    want = []
    for q in (k for k in x if k % 20 == 0):
        best = sorted((-int(x[q] @ v), k) for k, v in x.items() if k != q)[:20]
        want += [(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    got = vector_search.top_k(df, F.col("vec_id") % 20 == 0, block_rows=150)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert vector_search.top_k(df.where("false"), F.col("vec_id") % 20 == 0).count() == 0


@pytest.fixture(scope="module")
def model():
    return pieces.PieceModel(queries.piece_model_file())


def every_score(model, word):
    if not word:
        return [0.0]
    found = [model.pieces[word[:n]][1] + s for n in range(1, len(word) + 1) if word[:n] in model.pieces for s in every_score(model, word[n:])]
    if word[0] not in model.pieces:
        found += [model.spelled(word[0])[0] + s for s in every_score(model, word[1:])]
    return found


def test_the_best_segmentations_come_in_order(model):
    for text in ("an one", "ü☃ xy", "a  b"):
        want = sorted(every_score(model, "▁" + text.replace(" ", "▁")), reverse=True)[:4]
        assert next(pieces.Encoder(model, 4).encode([text]))[1] == pytest.approx(want)


def test_common_words_are_single_pieces_and_long_lines_are_fast(model):
    encoder = pieces.Encoder(model, 3)
    own = sentencepiece.SentencePieceProcessor(model_file=queries.piece_model_file())
    for text in ("The quick brown fox jumps over the lazy dog", "a house with a green garden and 17 trees"):
        ids, scores, _ = next(encoder.encode([text]))
        assert len(ids) <= len(own.encode(text)) and scores == sorted(scores, reverse=True)
    assert [model.texts[i] for i in next(encoder.encode(["The people"]))[0]] == [b" The", b" people"]
    start = time.perf_counter()
    assert len(next(encoder.encode(["-" * 10000]))[1]) == 3
    assert time.perf_counter() - start < 5


def test_decoding_gives_every_text_back(spark, model):
    texts = ["", " ", "the cat  sat\n on ▁ mat ", "  ☃ü▁▁x\t", "\0x", "word" * 5000, None, "a" * 39 + " b"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = pieces.encoded_documents(df, os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)).orderBy("doc_id").collect()
    assert all(r.restored and r.n_pieces == len(r.ids) for r in rows)
    assert [model.decode(r.ids) for r in rows] == [t or "" for t in texts]


def test_the_next_best_segmentations_are_returned(spark, model):
    texts = ["The quick brown fox\n jumps over ☃ dogs", "", "a"]
    rows = pieces.encoded_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), queries.piece_model_file(), n=4).orderBy("doc_id").collect()
    cost = {i: s for i, s in model.pieces.values()} | {i: model.byte_score for i in model.bytes}
    for text, r in zip(texts, rows):
        ways = [r.ids, *r.others]
        assert {model.decode(ids) for ids in ways} == {text} and len({tuple(ids) for ids in ways}) == len(ways)
        assert [sum(cost[i] for i in ids) for ids in ways] == pytest.approx(r.scores)
    assert len(rows[0].others) == 3
