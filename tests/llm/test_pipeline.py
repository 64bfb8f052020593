"""The stages together, and each stage's effect on odd rows."""

import random

import pytest

pipeline = pytest.importorskip("corpus_pipeline")


def test_stages_keep_columns_and_leave_sequences(spark, small_docs, tokenizer_dir):
    docs = small_docs.withColumn("language", small_docs.lang).withColumn("_group", small_docs.doc_id)
    counts = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        out = pipeline.stored(stage(spark, docs, ""), name)
        assert out.columns == docs.columns
        docs = out
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4] > 0.6 * counts[0]
    pieces = pipeline.STAGES[-1][1](spark, docs, "")
    rows = pieces.select("doc_id", "length", "sequence_id", "offset", "ids").collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in docs.select("doc_id").collect()}
    assert all(len(r.ids) == 4 * r.length for r in rows)


def test_repeated_passages_of_over_fifty_words_go(spark):
    # Made-up texts around passages that two documents share.
    rnd = random.Random(4)
    write = lambda n: " ".join(f"{rnd.randrange(16**5):05x}" for _ in range(n))
    long, short = write(51), write(45)
    own = [write(60) for _ in range(8)]
    texts = [f"{own[0]} {long} {own[1]}", f"{own[2]} {long} {own[3]}", f"{own[4]} {short} {own[5]}", f"{own[6]} {short}", own[7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in dict(pipeline.STAGES)["repeated_passages"](spark, docs, "").collect()}
    for i in (0, 1):
        before, after = own[2 * i], own[2 * i + 1]
        assert got[i].startswith(before[:-5]) and got[i].endswith(after[5:]) and len(got[i]) <= len(before + after)
    assert [got[i] for i in (2, 3, 4)] == texts[2:]


def test_empty_documents(spark, small_docs, tokenizer_dir):
    docs = small_docs.limit(0)
    for name, stage in pipeline.STAGES:
        docs = pipeline.stored(stage(spark, docs, ""), name)
        assert docs.count() == 0
