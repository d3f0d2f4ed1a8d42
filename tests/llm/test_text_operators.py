"""Text-corpus operators on small rows, held against plain Python versions.

All texts, URLs and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import bpe, embedding_dedup, language, line_dedup, packing, quality, simhash, toxicity, url_filter, warc
from orderlake.llm.queries import URL_RULES, tokenizer_file

SPACES = re.compile(r"[\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "é ñ x", "x\r\n\r\nx", "<|endoftext|> it's  fine\n\n\n!", "日本語🙂 ½ Ⅷ", "\x1ca\x85b", "word " * 3000]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(["alpha", "be", "Cedar", "dune", "elm", "fog"]) + str(rng.randrange(40)) + rng.choice("    \n") for _ in range(words))


TEXTS = ODD + [prose(n % 9, 30 + n) for n in range(40)] + [prose(1, 400), prose(1, 400) + "x"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, f"s{n % 3}" if n % 7 else None, "clash") for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(5).cache()


def groups(ids, links) -> dict:
    low = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def words(text) -> list[str]:
    return [w for w in SPACES.split(text or "") if w]


def test_simhash_groups(docs):
    prints = {}
    for n, text in enumerate(TEXTS):
        found = [w.encode().lower() for w in words(text)]
        windows = [b" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxhash.xxh64_intdigest(w, seed=42) for w in windows]
        prints[n] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    links = [(a, b) for a in prints for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 2]
    low = groups(prints, links)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {n: (prints[n], low[n]) for n in prints}


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_planes_give_all_near_pairs(radius):
    rng = np.random.default_rng(radius)
    base = rng.integers(0, 2**63, 12, np.uint64).repeat(25)
    flips = np.array([sum(1 << int(b) for b in rng.integers(0, 64, rng.integers(0, 5))) for _ in base], np.uint64)
    prints = base ^ flips
    left, right = simhash.links_within(prints, radius)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius
    np.fill_diagonal(near, False)
    assert set(zip(left.tolist(), right.tolist())) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_repeated_lines(docs, spark):
    key = lambda line: line.encode().strip(b" \t\n\x0b\f\r").lower()
    holders = defaultdict(set)
    for n, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[key(line)].add(n)
    gone = lambda n, line: len(key(line).decode()) >= 20 and len(holders[key(line)]) >= 3 and max(holders[key(line)]) != n
    marks = line_dedup.repeated_lines(docs)
    cut = line_dedup.without_repeated_lines(docs, marks)
    assert cut.columns == docs.columns
    expected = {n: None if t is None else "\n".join(x for x in t.split("\n") if not gone(n, x)) for n, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in cut.collect()} == expected
    assert any(expected[n] != t for n, t in enumerate(TEXTS))
    assert line_dedup.repeated_lines(docs.limit(0)).count() == 0


def test_bpe_equals_the_library_and_round_trips(docs):
    library = Tokenizer.from_file(tokenizer_file())
    for row in bpe.decode_ids(bpe.encode_texts(docs, tokenizer_file()), tokenizer_file()).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def test_packing_keeps_every_token_without_padding(docs):
    library = Tokenizer.from_file(tokenizer_file())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in packing.packed(docs, tokenizer_file()).collect():
        pieces[row.doc_id].append((row.start, np.frombuffer(row.ids, "<u4").tolist()))
        sequences[row.sequence_id].append((row.offset, row.length))
    for n, text in enumerate(TEXTS):
        parts = sorted(pieces[n])
        assert sum((ids for _, ids in parts), []) == library.encode(text or "", add_special_tokens=False).ids + [0]
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] <= 1024 and ends[-1].bit_count() == 1
    assert packing.packed(docs.limit(0), tokenizer_file()).count() == 0


def test_packing_mixes_sources_by_their_shares(spark):
    rows = [(n, "tree " * 60, "large" if n % 4 else "small") for n in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    tokens = defaultdict(lambda: defaultdict(int))
    for row in packing.packed(docs, tokenizer_file()).collect():
        tokens[row.sequence_id]["large" if row.doc_id % 4 else "small"] += row.length
    whole = [t for t in tokens.values() if sum(t.values()) == 1024]
    assert len(whole) > 40
    assert all(abs(t["small"] / 1024 - 0.25) < 0.15 for t in whole)


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    rows = [(n, (centres[n % 12] + rng.standard_normal(16) * rng.choice([0.0, 0.05, 0.12])).tolist(), n % 2) for n in range(240)]
    rows += [(300, None, 0), (301, [], 0), (302, [0.0] * 16, 0), (303, [1.0, None], 0), (304, [float("nan")] * 16, 0), (305, rows[0][1], None)]
    vectors = np.array([r[1] for r in rows[:240]], np.float32).astype(float)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    near = np.triu(vectors @ vectors.T >= 0.98, 1)
    links = [(a, b) for a, b in zip(*np.nonzero(near)) if a % 2 == b % 2]
    low = groups([r[0] for r in rows], links)
    count = {r[0]: sum(r[0] in link for link in links) for r in rows}
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.near_duplicate_vectors(frame).collect()}
    assert got == {i: (count[i], low[i]) for i in low}


def test_large_buckets_are_split_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 8)
    rows = [(n, [1.0, n / 10_000], 1) for n in range(60)]
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(59, 0)}


def test_archives_round_trip(spark, scratch):
    pages = ["<p>a</p>", None, "", "<p>a</p>", "é" * 900_000, "b", "b"]
    frame = spark.createDataFrame([(n, f"http://x/{n}\n é" if n else None, p) for n, p in enumerate(pages)], "page_id long, url string, html string")
    index = warc.write_archives(frame, scratch)
    got = {r.page_id: r for r in warc.read_archives(index, scratch).collect()}
    assert {n: r.refers_to for n, r in got.items()} == {0: None, 1: None, 2: 1, 3: 0, 4: None, 5: None, 6: 5}
    for n, page in enumerate(pages):
        assert got[n].payload_bytes == len((page or "").encode())
        assert got[n].payload == (None if got[n].refers_to is not None else (page or "").encode())
    assert warc.write_archives(frame.limit(0), scratch).count() == 0


def test_another_attempt_leaves_indexed_bundles_alone(spark, scratch):
    """Two attempts of the same tasks write to one folder, with the records in another order."""
    rows = [(n, f"http://x/{n}", f"page {n}" * (n + 1)) for n in range(40)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    first = warc.write_archives(frame, scratch)
    second = warc.write_archives(frame.sortWithinPartitions(F.desc("page_id")), scratch)
    for index in (first, second):
        assert {r.page_id: r.payload.decode() for r in warc.read_archives(index, scratch).collect()} == {n: html for n, _, html in rows}


def test_archives_lie_in_the_default_file_system(spark):
    assert warc.qualified(spark, "/a/b") == "file:/a/b" and warc.qualified(spark, "file:///a/b") == "file:/a/b"


def test_packing_follows_given_shares(spark):
    rows = [(n, "tree " * 60, "a" if n % 2 else "b") for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    first = defaultdict(int)
    for row in packing.packed(docs, tokenizer_file(), shares={"a": 0.8, "b": 0.2}).where("sequence_id < 12").collect():
        first[row.doc_id % 2] += row.length
    assert abs(first[1] / sum(first.values()) - 0.8) < 0.1
    with pytest.raises(ValueError):
        packing.packed(docs, tokenizer_file(), shares={"a": 1.0, "b": 0.0})


def test_the_first_of_equally_long_url_rules_wins(spark):
    frame = spark.createDataFrame([(1, "http://a.b/x/1")], "page_id long, url string")
    for rules in ([("allow", "b/x/"), ("block", "b/x/")], [("block", "b/x/"), ("allow", "b/x/")]):
        assert url_filter.filtered_urls(frame, rules).first().verdict == rules[0][0]


def test_rows_without_id_and_repeated_rows(spark, scratch):
    line = "a line that stands in all of these texts"
    rows = [(1, f"{line}\none"), (1, f"{line}\none"), (2, f"{line}\ntwo"), (None, f"{line}\nthree"), (None, "alone"), (None, None)]
    docs = spark.createDataFrame([(*row, "en", "s", 1) for row in rows], "doc_id long, text string, lang string, source string, score int")
    cut = line_dedup.without_repeated_lines(docs, line_dedup.repeated_lines(docs))
    assert sorted(str(r.text) for r in cut.collect()) == sorted(["one", "one", rows[2][1], rows[3][1], "alone", "None"])
    assert sorted(r.component_id or 0 for r in simhash.near_duplicates(docs).collect()) == [0, 0, 0, 1, 1, 2]
    assert sum(r.length for r in packing.packed(docs, tokenizer_file()).where("doc_id = 1").collect()) % 2 == 0
    assert {r.lang_pred for r in language.identified(docs, language.train_languages(docs)).collect()} == {"en", "und"}
    vectors = spark.createDataFrame([(1, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (None, [1.0, 0.0], 1), (None, [0.9999, 0.001], 1)], "vec_id long, embedding array<float>, label int")
    found = embedding_dedup.near_duplicate_vectors(vectors).collect()
    assert sorted((r.n_links, r.component_id or 0) for r in found) == [(0, 0), (2, 1), (2, 1), (2, 1)]
    pages = docs.select(F.col("doc_id").alias("page_id"), F.lit("http://x").alias("url"), F.col("text").alias("html"))
    archived = warc.read_archives(warc.write_archives(pages, scratch), scratch).collect()
    assert sorted((r.page_id or 0, r.record_type) for r in archived) == sorted((i or 0, "response") for i, _ in rows)


def test_pipeline_keeps_clean_documents_without_any_label(spark, small):
    rows = [(1, prose(1, 60), None, "a", 1), (2, prose(2, 60), None, None, 1), (3, None, None, "a", None), (4, "12 !", "", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, small)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
    assert corpus_pipeline.drop_toxic(spark, docs, small).columns == docs.columns


def test_pipeline_keeps_one_row_of_each_group_of_copies(spark, small):
    texts = [(5, prose(1, 60)), (5, prose(1, 60)), (7, prose(1, 60)), (None, prose(1, 60)), (None, prose(2, 60)), (None, prose(2, 60)), (5, prose(3, 60))]
    docs = spark.createDataFrame([(*row, "s") for row in texts], "doc_id long, text string, source string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, small)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(5, prose(1, 60)), (0, prose(2, 60)), (5, prose(3, 60))])


def test_quality_figures(docs):
    for row in quality.quality_checked(docs).collect():
        text, found = TEXTS[row.doc_id] or "", words(TEXTS[row.doc_id])
        places = defaultdict(list)
        for k in range(len(found) - 2):
            places[tuple(found[k : k + 3])].append(k)
        repeated = {k + j for v in places.values() if len(v) > 1 for k in v for j in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        assert (row.n_words, row.word_chars) == (len(found), sum(map(len, found)))
        assert (row.n_repeat_words, row.n_dup_lines) == (len(repeated), len(lines) - len(set(lines)))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_url_rules_and_what_they_teach(spark):
    urls = [None, "no scheme", "HTTP://WWW.Example.com/en/1?q", "http://a.example.com/en/2", "http://badexample.com/en/", "http://x.net/es/#f", "http://"]
    urls += [f"http://h{n}.example.com/en/{n}" for n in range(40)] + ["http://z.example.org/en/7"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filtered_urls(frame, URL_RULES).collect()}
    assert [got[n].rule for n in range(7)] == [None, None, "www.example.com/en/", "example.com/en/", "com/", "net/es/", None]
    assert [got[n].verdict for n in range(7)] == ["allow", "allow", "allow", "block", "allow", "block", "allow"]
    assert (got[2].host, got[2].path) == ("www.example.com", "/en/1")
    assert got[47].rule is None and got[47].verdict == "block" and got[47].mined
    assert url_filter.filtered_urls(frame.limit(0), URL_RULES).count() == 0


def test_url_rules_are_mined_from_deep_paths_and_hosts(spark):
    """Only the third path segment, or the fifth host label, tells blocked URLs from allowed ones."""
    rules = [("block", "one.example/a/b/bad/"), ("allow", "one.example/a/b/good/"), ("block", "bad.w.x.y.example/"), ("allow", "good.w.x.y.example/")]
    urls = [f"http://one.example/a/b/{kind}/{n}" for kind in ("bad", "good") for n in range(20)]
    urls += [f"http://{kind}.w.x.y.example/{n}" for kind in ("bad", "good") for n in range(20)]
    urls += ["http://two.example/a/b/bad/1", "http://two.example/a/b/good/1", "http://bad.w.x.z.example/1", "http://good.w.x.z.example/1"]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in url_filter.filtered_urls(frame, rules).where("page_id >= 80").collect()}
    assert [(got[n].rule, got[n].verdict) for n in range(80, 84)] == [(None, "block"), (None, "allow")] * 2


def test_languages_are_told_apart_on_unseen_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    model = language.train_languages(docs.where("doc_id % 3 <> 0"))
    unseen = docs.where("doc_id % 3 = 0 and lang is not null and length(text) > 100")
    got = language.identified(unseen, model).join(unseen.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)
    assert all(0 <= r.score <= 1 for r in got)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {r.lang_pred for r in language.identified(odd, model).collect()} == {"und"}
    assert language.train_languages(docs.limit(0)).predict("text") == ("und", 0.0)


def test_toxic_words_are_learned(spark):
    rows = [(n, prose(n, 40) + (" gribbly!" if n % 5 == 0 else "")) for n in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(n, 0, int(n % 5 == 0)) for n in range(200)] + [(250, None, 1)], "doc_id long, rude int, toxic int")
    chain = toxicity.train_chain(docs, labels, ["rude", "toxic"])
    got = {r.doc_id: r for r in toxicity.toxicity(docs, chain).collect()}
    assert len(got) == len(rows)
    assert all((got[n].toxic > 0.5) == (n % 5 == 0) for n in range(300))
    assert all(r.rude < 0.01 for r in got.values()) and got[900].toxic < 0.5
