"""Repeated passages against a search of every position."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm import hashfilter, passages


def removed_by_hand(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(gone[i] and (i == 0 or not gone[i - 1]) for i in range(len(t)))
        kept = bytes(c for c, g in zip(t, gone) if not g)
        out.append((len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts():
    """Texts that share passages around the limit, with chance matches beside them."""
    rnd = random.Random(11)
    write = lambda n: "".join(rnd.choice("ab é") for _ in range(n))
    shared = [write(n) for n in (250, 300, 330, 399, 400, 401, 450, 700, 2500)]
    texts = [None, "", "x" * 399, "é" * 200, "y" * 401, "z" * 5000]
    for _ in range(60):
        texts.append("".join(rnd.choice([write(rnd.choice([1, 30, 600])), rnd.choice(shared)]) for _ in range(5)))
    return texts + texts[-3:]


@pytest.mark.parametrize("block", [1 << 20, 700])
def test_every_repeated_byte_goes_and_no_other(spark, monkeypatch, block):
    monkeypatch.setattr(passages, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in passages.removal_report(docs).collect()}
    want = removed_by_hand([(t or "").encode() for t in texts], 400)
    assert got == dict(enumerate(want))


def test_real_tables(spark, small_docs):
    docs = small_docs.orderBy("doc_id").limit(300)
    rows = docs.collect()
    got = {r.doc_id: tuple(r)[1:] for r in passages.removal_report(docs).collect()}
    assert got == dict(zip([r.doc_id for r in rows], removed_by_hand([(r.text or "").encode() for r in rows], 400)))


def test_clean_texts_and_shorter_repeats_stay_whole(spark):
    # Made-up texts; pairs of them share one passage of 305, 399, 400 or 539 bytes.
    rnd = random.Random(8)
    write = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    texts = []
    for size in (305, 399, 400, 539):
        shared = write(size)
        texts += [f"{write(350)}1{shared}2{write(350)}", f"3{shared}4"]
    texts.append(write(1200))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = passages.removal_report(docs).orderBy("doc_id").collect()
    assert [r.n_bytes for r in got] == [len(t) for t in texts]
    assert [r.n_removed for r in got] == [0, 0, 0, 0, 400, 400, 539, 539, 0]


def test_documents_keep_their_columns(spark):
    same = "é" * 250
    rows = [(1, "a" + same, 7, 1, "p"), (2, same + "b", 7, 1, "p"), (3, None, None, 1, "q"), (3, "own", 3, 1, "q")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, key int, passages string")
    out = passages.without_repeats(docs)
    assert out.schema == docs.schema
    assert sorted(map(tuple, out.collect()), key=str) == sorted([(1, "a", 1, 1, "p"), (2, "b", 1, 1, "p"), rows[2], rows[3]], key=str)
    assert passages.without_repeats(docs.limit(0)).count() == 0


def test_filters_are_as_large_as_their_hashes_need(spark):
    rnd = np.random.default_rng(6)
    others = rnd.integers(-(2**63), 2**63, 100_000)
    for n in (0, 1, 20_000):
        held = rnd.integers(-(2**63), 2**63, n)
        found = hashfilter.build(spark.createDataFrame([(int(h),) for h in held], "h long"), "h")
        assert found(held).all() and found(others).mean() < 0.01
        assert len(found.words) <= max(64, 2 * n)


def test_short_texts_are_hashed_together(monkeypatch):
    hashed = []
    monkeypatch.setattr(passages, "Text", lambda data, plain=passages.Text: hashed.append(len(data)) or plain(data))
    rnd = random.Random(5)
    texts = ["".join(rnd.choice("ab é") for _ in range(rnd.choice([0, 150, 500]))) for _ in range(200)]
    own = lambda r: list(zip(*(x.tolist() for x in (r.first + r.shift, r.last + r.shift, r.piece, r.context))))
    together = [(row, run) for r in passages.all_runs(pa.array(texts), 400) for row, run in zip(r.row.tolist(), own(r))]
    assert len(hashed) <= 1 + sum(hashed) // passages.TOGETHER
    assert together == [(i, run) for i, t in enumerate(texts) for r in passages.all_runs(pa.array([t]), 400) for run in own(r)]


def test_memory_of_shared_contexts_is_bounded():
    recent, values = passages.Recent(places=64), np.array([5, 0, 5, -1, 69])
    assert recent.new(values[:4]).tolist() == [True, True, False, True]
    assert not recent.new(values[:4]).any()
    assert recent.new(values[4:]).all() and recent.new(values[:1]).all()
    recent.new(np.arange(10_000))
    assert len(recent.held) == 64


def test_only_the_result_stays_in_the_shared_folder(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("keyflow.llm.common.new_run_dir", lambda spark, job: f"{tmp_path}/{job}")
    docs = spark.createDataFrame([(1, "a" + "x" * 450), (2, "b" + "x" * 450)], "doc_id long, text string")
    assert {r.n_removed for r in passages.removal_report(docs).collect()} == {450}
    assert [p.name for p in tmp_path.iterdir()] == ["spans"]
