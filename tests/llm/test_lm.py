"""Language model: exact counts against a plain count, and held-out texts."""

import binascii
import math
import re
from collections import Counter

import numpy as np
import pytest

from keyflow.llm import lm


def words(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), None]


@pytest.mark.parametrize("frequent", [50, lm.FREQUENT_WORDS])
def test_base_scores_match_a_plain_count(spark, small_docs, monkeypatch, frequent):
    monkeypatch.setattr(lm, "FREQUENT_WORDS", frequent)
    monkeypatch.setattr(lm, "SLICE_BYTES", 500_000)
    rows = small_docs.select("doc_id", "text").collect()
    held = {r.doc_id: binascii.crc32(str(r.doc_id).encode()) % 7 == 2 for r in rows}
    counts = Counter(w for r in rows if not held[r.doc_id] for w in words(r.text))
    n, v = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in lm.held_out_scores(small_docs).collect()}
    assert len(got) == len(rows)
    for r in rows:
        own, g = words(r.text), got[r.doc_id]
        assert (g.held_out, g.n_tokens, g.train_tokens) == (held[r.doc_id], len(own), n)
        assert g.n_known == sum(counts[w] > 0 for w in own)
        assert g.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    # The pair model tells held-out prose better than the word model does.
    own = [g for g in got.values() if g.held_out]
    assert sum(g.score for g in own) > sum(g.base_score for g in own)
    assert all(g.score <= 0 for g in got.values())


def test_filter_reads_back_powers_of_two():
    rnd = np.random.default_rng(2)
    grams = np.unique(rnd.integers(0, 2**63, 20_000).astype(np.uint64))
    counts = rnd.integers(1, 3000, len(grams))
    bits = lm.filter_segment(grams, counts, 2)
    want = np.where(counts < 2, 0, 2.0 ** np.floor(np.log2(counts)))
    got = lm.level_counts(lm.filter_levels(bits, grams), 2)
    assert (got >= want).all() and (got == want).mean() > 0.97
    assert (lm.filter_levels(bits, lm.mix(grams)) == 0).mean() > 0.97


def test_filter_grows_in_segments_of_one_size(spark, monkeypatch):
    monkeypatch.setattr(lm, "SLICE_BYTES", 5000)
    found = []
    for n in (1000, 10_000):
        texts = [(" ".join(f"w{i}" for i in range(k, k + 100)),) for k in range(0, n, 100)] * 2
        rows = lm.fit(spark.createDataFrame(texts, "text string"))[2].collect()
        found.append((len(rows), max(len(r.bits) for r in rows), sum(len(r.bits) for r in rows)))
    (few, small, all_small), (many, large, all_large) = found
    assert many > 5 * few and large < 2 * small and all_large > 8 * all_small


@pytest.mark.parametrize("asked", [5, lm.ASKED_TOKENS])
def test_every_pair_reaches_the_score(spark, monkeypatch, asked):
    # Made-up words; each pair in the texts occurs once.
    monkeypatch.setattr(lm, "ASKED_TOKENS", asked)
    monkeypatch.setattr(lm, "SLICE_BYTES", 200)
    texts = [" ".join(f"w{(i * step) % 101}" for i in range(1, 101)) for step in (1, 2, 3)]
    fitted = lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"))
    rows = [(0, "w10 w11"), (1, "w11 w10"), (2, "w10 w12"), (3, None), (3, None)]
    got = lm.score_texts(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), *fitted).collect()
    n, v = 303, 101
    power = lambda c: 2 ** int(math.log2(c)) if c else 0
    share = lambda c: ((power(c) * 2**0.5 if c > 1 else c) + 1) / (n + v + 1)
    log = lambda pair, before, c: math.log10((pair + 300 * share(c)) / (power(before) + 300))
    ends = lambda seen: log(0, 3, 3) + log(seen, 3, 3) + log(0, 3, 3)
    want = {0: ends(1), 1: ends(0), 2: ends(1), 3: log(0, 3, 3)}
    assert len(got) == 5
    assert all(r.score == pytest.approx(want[r.doc_id]) for r in got)


def test_bounds_raise_the_least_count():
    assert lm.least_within({1: 100, 2: 10, 3: 5}, 15) == 2
    assert lm.least_within({1: 100, 5000: 10}, 5) > 5000


def test_empty_corpus(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert lm.held_out_scores(docs.limit(0)).count() == 0
    row = lm.score_texts(docs, *lm.fit(docs.limit(0))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (1, 0, 0, 0.0)
