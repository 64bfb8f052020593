"""Each operator against a brute-force version or a public library."""

import binascii
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from keyflow.llm import bpe, exact, language, packing, quality, urls
from keyflow.llm.jobs import URL_RULES

DOCS = "doc_id long, text string, lang string, source string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


# -- tokens ---------------------------------------------------------------


def test_tokens_equal_the_library(spark, small_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    # Made-up texts with special tokens, odd white space and combining marks.
    odd = ["<|endoftext|>Hi<|startoftext|> ΑΣ", "it's we'll''s", "aaaaaaaa" * 40, "\x1c x\u200b\u3000é\u0301 ½²", None, ""]
    docs = small_docs.select("doc_id", "text").union(
        spark.createDataFrame(list(enumerate(odd, -len(odd))), "doc_id long, text string")
    )
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in bpe.token_digests(docs, path).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == sha(" ".join(map(str, ids)))
        assert r.decoded_sha256 == sha(library.decode(ids, skip_special_tokens=False))


def test_leftmost_of_equal_pairs_merges_first():
    letters = bpe.byte_letters()
    vocab = {x: i for i, x in enumerate(letters)} | {"aa": 300}
    spec = {"model": {"vocab": vocab, "merges": [["a", "a"]], "end_of_word_suffix": ""}, "added_tokens": []}
    import json

    coder = bpe.BytePairCoder(json.dumps(spec))
    assert coder.merge("aaaaa") == [300, 300, vocab["a"]]


# -- packing ----------------------------------------------------------------


def test_packed_pieces_match_the_library_and_leave_no_gaps(spark, small_docs, tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = small_docs.select("doc_id", "text")
    rows = packing.packed_layout(docs, path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc in docs.collect():
        ids = np.array([*library.encode(doc.text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted(pieces[doc.doc_id], key=lambda r: r.piece)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1].tolist()]
        assert sum(r.length for r in own) == len(ids)
        assert all(r.length == 1024 for r in own[1:])
        for r in own:
            assert r.ids_crc32 == binascii.crc32(ids[r.start : r.start + r.length].tobytes())
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / 1024 + 1


def test_very_long_texts_have_the_library_s_tokens(tokenizer_dir):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation(), library.no_padding()
    definition = open(path, encoding="utf-8").read()
    special = sorted(packing.byte_level_encoding(definition).special_tokens_set)[0]
    space = " " * 1_000_000
    for text in [space, f"a b{space}c  d", "\n" * 1_000_000 + "x", f"a{space}\n{special}{space}b{special}", "word 12, " * 100_000]:
        assert packing.encode(definition, text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_plan_uses_every_piece_once_in_few_sequences():
    rng = np.random.default_rng(5)
    for lengths in (rng.integers(1, 1025, 4000), np.full(70, 600), np.array([1]), np.array([], int)):
        counts = Counter(lengths.tolist())
        made = packing.plan(counts)
        used = Counter()
        for shape, n in made:
            assert sum(shape) <= 1024
            for x in shape:
                used[x] += n
        assert used == counts
        over_half = int((lengths > 512).sum())
        assert sum(n for _, n in made) <= max(over_half, -(-int(lengths.sum()) // 1024)) * 1.01 + 1


# -- exact copies -------------------------------------------------------------


def test_exact_copies_match_grouping_by_text(spark, small_docs):
    extra = spark.createDataFrame([(5000, "", None, None), (5001, None, None, None), (5002, "a" * 200_000, None, None)], DOCS)
    docs = small_docs.select("doc_id", "text", "lang", "source").union(extra)
    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    want = {(i, max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    assert {tuple(r) for r in exact.copy_groups(docs).collect()} == want


def test_one_of_repeated_rows_stays_and_columns_pass_through(spark):
    rows = [(1, "x", "kept", 1), (1, "x", "kept", 1), (None, "x", "n", 2), (2, None, "k", 3), (None, "y", "z", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copies string, key int")
    out = exact.without_copies(docs)
    assert out.columns == docs.columns
    assert sorted(out.collect(), key=str) == sorted([docs.collect()[i] for i in (0, 3, 4)], key=str)
    assert exact.without_copies(docs.limit(0)).count() == 0


def test_directory_splits_only_overfull_buckets(spark):
    keys = spark.range(4000).select(F.expr("if(id < 3000, id * 1000, xxhash64(id))").alias("key"))
    rows = exact.directory(keys, bucket_keys=500).join(keys.groupBy(exact._cell("key").alias("cell")).count(), "cell")
    sizes = {r.bucket: r.n for r in rows.groupBy("bucket").agg(F.sum("count").alias("n")).collect()}
    assert sum(sizes.values()) == 4000
    # 3000 keys share their first bits; no split can part them.
    assert sorted(sizes.values())[-1] == 3000 and sorted(sizes.values())[-2] <= 500


# -- urls ---------------------------------------------------------------------


def judged_by_hand(url):
    if url is None or "://" not in url:
        return "", "", None, None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), h + p, v) for h, p, v in URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    _, rule, verdict = max(fits, default=(0, None, None))
    return host, path, rule, verdict


def test_url_rules(spark, tables_root):
    pages = spark.read.parquet(f"{tables_root}/odd/pages.parquet").select("page_id", "url")
    # Made-up addresses.
    odd = ["HTTP://A.Example.NET/en/x", "x", "http://net", "http://net?a://b/", "http://anet/", "", "s://org/fr/é#/", "a://b.com/de/://"]
    pages = pages.union(spark.createDataFrame(list(enumerate(odd, 10_000)), "page_id long, url string"))
    outcomes = spark.createDataFrame([(1, 1), (1, 0), (2, None)], "page_id long, good int")
    got = {r.page_id: r for r in urls.judge_urls(pages, outcomes, URL_RULES).collect()}
    rows = pages.collect()
    assert len(got) == len({r.page_id for r in rows})
    for r in rows:
        host, path, rule, verdict = judged_by_hand(r.url)
        g = got[r.page_id]
        assert (g.host, g.path, g.rule) == (host, path, rule)
        assert g.verdict == (verdict or "allow")


def test_bad_hosts_are_blocked_and_unseen_ones_follow_their_domain(spark):
    rows, labels = [], []
    for i in range(400):
        host = ["good.site.com", "bad.spam.com", "worse.spam.com", "fine.shop.org"][i % 4]
        rows.append((i, f"http://{host}/{i}"))
        labels.append((i, int("spam" not in host)))
    rows += [(900, "http://new.spam.com/"), (901, "http://new.site.com/"), (902, "http://unseen.info/"), (903, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r.verdict for r in urls.judge_urls(pages, spark.createDataFrame(labels, "page_id long, good int"), []).collect()}
    assert got[0] == "allow" and got[1] == "block" and got[2] == "block"
    assert got[900] == "block" and got[901] == "allow" and got[902] == "allow" and got[903] == "allow"


def test_ports_and_addresses_in_reputation(spark):
    want = {
        "a.shop.com:8080": ("shop.com", "com"), "a.shop.co.uk:": ("shop.co.uk", "co.uk"), "localhost:80": ("localhost", "localhost"),
        "10.0.0.1": ("10.0.0.1", "(address)"), "9.9.0.1:81": ("9.9.0.1", "(address)"), "[::1]:8080": ("[::1]", "(address)"), "": ("", ""),
    }
    hosts = spark.createDataFrame([(h,) for h in want], "host string").withColumn("domain", urls.registered_domain(F.col("host")))
    assert {r.host: (r.domain, r.suffix) for r in hosts.withColumn("suffix", urls.public_suffix(F.col("domain"))).collect()} == want


def test_urls_of_an_empty_table(spark):
    pages, outcomes = (spark.createDataFrame([], s) for s in ("page_id long, url string", "page_id long, good int"))
    assert urls.judge_urls(pages, outcomes, URL_RULES).count() == 0


# -- language -----------------------------------------------------------------


def test_held_out_language_accuracy(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.01/documents.parquet")
    rows = language.held_out_languages(docs).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in rows if r.held_out]
    assert all(r.held_out == (binascii.crc32(str(r.doc_id).encode()) % 4 == 2) for r in rows)
    assert np.mean([r.lang_pred == r.lang for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_have_no_language(spark, small_docs):
    model = language.fit_from(small_docs)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ ²!"), (4, "漢字"), (5, "the"), (6, "the " * 50_000)], "doc_id long, text string")
    got = {r.doc_id: r.language for r in language.identify(docs, model).collect()}
    assert [got[i].lang for i in (1, 2, 3)] == ["und"] * 3
    assert got[4].lang in model.languages and got[4].rejected
    assert got[5].lang == got[6].lang == "en" and not got[5].rejected
    empty = language.fit_from(small_docs.limit(0))
    assert {r.language.lang for r in language.identify(docs, empty).collect()} == {"und"}


# -- quality ------------------------------------------------------------------


def measured_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines, copies = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            copies += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), copies, len(inside))


def test_quality_measures_match_a_plain_count(spark, small_docs):
    labels = small_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    # Made-up texts: repeats that overlap, wide white space, long text.
    odd = ["a b c d e f " * 9, "x\u00a0y\x1cz\x0b\x0cq\r\n \r\n\na\na\n", "é|<>" * 3, "", None, "w " * 100_000]
    docs = small_docs.select("doc_id", "text").union(
        spark.createDataFrame(list(enumerate(odd, 5000)), "doc_id long, text string")
    )
    got = {r.doc_id: r for r in quality.quality_report(docs, labels).collect()}
    for doc in docs.collect():
        want = measured_by_hand(doc.text)
        r = got[doc.doc_id]
        assert tuple(r[1:6]) == want
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed and r.probability >= 0.5)


def test_quality_classifier_on_documents_it_did_not_learn_from(spark, tables_root):
    docs = spark.read.parquet(f"{tables_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{tables_root}/sf0.1/labels.parquet")
    model = quality.fit_from(docs, labels.where("doc_id % 4 != 0"))
    rows = quality.assess(docs.join(labels.where("doc_id % 4 = 0"), "doc_id"), model, out="q").select("quality", "q.probability").collect()
    for kind in (0, 1):
        assert np.mean([(r.probability >= 0.5) == kind for r in rows if r.quality == kind]) > 0.85
    # Calibrated: the mean probability is near the share of good documents among a balanced set.
    good = [r.probability for r in rows if r.quality == 1]
    bad = [r.probability for r in rows if r.quality == 0]
    assert np.mean(good) > 0.8 > 0.3 > np.mean(bad)


def test_quality_is_learned_from_a_single_good_text():
    # Made-up texts: one good label among twelve.
    texts = ["the river runs past the old mill and the quiet town"] + [f"### $$ || {i} %% ## {i} ||" for i in range(11)]
    for place in (0, 4, 11):
        order = texts[1 : place + 1] + texts[:1] + texts[place + 1 :]
        model = quality.fit(order, np.array([t is texts[0] for t in order]).astype(np.int64))
        good, bad = (model.probability(t.encode(), quality.word_hashes(t.encode().split())) for t in ("the old town past the river", "## || $$ %%"))
        assert good > 0.5 > bad
