"""The corpus pipeline from documents to pieces, on made-up documents with copies, junk and a shared passage."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from gazelake.llm import pieces, queries


def test_each_stage_takes_effect(spark, tmp_path):
    pick = random.Random(9)
    stock = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(3, 9))) for _ in range(3000)]
    prose = [" ".join(pick.choices(stock, k=120)) + "." for _ in range(80)]
    junk = ["$$$ BUY %d!!! " % k * 30 for k in range(40)]
    passage = " ".join(pick.choices(stock, k=60))
    texts = prose + junk + [prose[0]] * 5 + [prose[1] + "\n" + passage + "\n" + prose[2][::-1], prose[3][::-1] + "\n" + passage] + [None, ""]
    rows = [(k, t, "en", "ab"[k % 2], len(t or "")) for k, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(k, int(k < 80), 0) for k in range(120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == documents.columns
        kept[name] = docs.toPandas()
    assert not set(kept["quality"].doc_id) & set(range(80, 120)) and set(range(80)) <= set(kept["quality"].doc_id)
    assert sum(passage in (t or "") for t in kept["passages"].text) <= 1
    assert set(range(1, 80)) <= set(kept["near-duplicates"].doc_id)
    assert (kept["near-duplicates"].text == prose[0]).sum() == 1
    words = {name: kept[name].text.str.split().str.len().sum() for name in ("near-duplicates", "mix")}
    assert abs(words["mix"] / words["near-duplicates"] - 1.5) < 0.05

    got = corpus_pipeline.run(spark, str(tmp_path)).where(F.col("restored")).toPandas()
    model = pieces.PieceModel(queries.piece_model_file())
    assert sorted(model.decode(ids) for ids in got.ids) == sorted(kept["mix"].text.fillna(""))
