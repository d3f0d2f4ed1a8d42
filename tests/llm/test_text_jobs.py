"""Every ready-to-run text job over small tables, held against plain Python versions.

All texts, URLs, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import json
import math
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from orderlake.llm import queries

SPACES = re.compile(r"[\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SHARED = "This line stands in several of the documents."
TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, _doc int, _keep int, _row int, part int, chunk int, ids int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string, sha1 string, first int",
    "embeddings": "vec_id long, embedding array<float>, label int, cell int",
}


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return "".join(rng.choice(["Alder", "birch", "Cedar", "dune", "elm", "fog"]) + rng.choice(["", "s", "ing", "é"]) + rng.choice("    \n") for _ in range(words))


ODD = [
    None, "", " \n\t", "a", "x\r\n\r\nx", "<|endoftext|> it's  fine\n\n!", "日本語🙂 ½", "\x1ca\x85b\x00", "▁ under", "12 ! 34", "word " * 3000, "Word " * 3000,
    f"{SHARED}\n  {SHARED.upper()}\t\nend", f"start\n{SHARED}", SHARED, "| # $ " * 30, "</s> <unk> <s>",
]
TEXTS = ODD + [prose(n % 30, 20 + 2 * n) for n in range(60)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(5)
    docs = [(n, t, "en" if n % 4 else None, f"s{n % 3}" if n % 7 else None, len(t or ""), 1, 1, 1, 1, 1, 1) for n, t in enumerate(TEXTS)]
    vectors = [(n, (np.eye(8)[n % 5] + rng.normal(0, 0.02, 8)).tolist(), n % 2 if n % 9 else None, 1) for n in range(50)]
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 1000, "b"]
    urls = ["http://www.example.com/en/1", "HTTP://A.example.com/en/2?q", "https://b.net/es", "https://b.net/es/3#x", None, "no scheme"]
    return {
        "documents": docs, "labels": [(n, int(n % 5 > 0), int(n % 6 == 0)) for n in range(len(docs))] + [(None, 1, 0), (900, None, None)],
        "benchmark": [(1, "Cedar fog, dune-elm 7"), (2, None), (3, "")], "pages": [(n, urls[n % 6], html[n * n % 6], "x", 1) for n in range(30)],
        "embeddings": vectors + [(90, None, 0, 1), (91, [0.0] * 8, 0, 1)],
    }


@pytest.fixture(scope="module")
def tables(spark, rows):
    folder = tempfile.mkdtemp(prefix="orderlake-text-tables-")
    for name, schema in TABLES.items():
        spark.createDataFrame(rows[name], schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="orderlake-text-tables-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def words(text: str | None) -> list[str]:
    return [w for w in SPACES.split(text or "") if w]


def sha(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def by_id(frame) -> dict:
    found = {r[0]: r for r in frame.collect()}
    assert len(found) == frame.count()
    return found


def remainder(doc_id: int, of: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % of


def test_url_verdicts(spark, tables, rows):
    got = by_id(queries.filter_urls(spark, tables))
    expected = {"http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"), "HTTP://A.example.com/en/2?q": ("a.example.com", "/en/2", "example.com/en/", "block"),
                "https://b.net/es/3#x": ("b.net", "/es/3", "net/es/", "block"), "https://b.net/es": ("b.net", "/es", None, None), None: ("", "", None, None), "no scheme": ("", "", None, None)}
    for page, url, *_ in rows["pages"]:
        host, path, rule, verdict = expected[url]
        assert (got[page].host, got[page].path, got[page].rule) == (host, path, rule)
        assert got[page].verdict == verdict or verdict is None and got[page].verdict in ("allow", "block")


def test_quality_figures_and_base_rule(spark, tables):
    got = by_id(queries.check_quality(spark, tables))
    assert len(got) == len(TEXTS)
    for n, text in enumerate(TEXTS):
        found, places = words(text), defaultdict(list)
        for k in range(len(found) - 2):
            places[tuple(found[k : k + 3])].append(k)
        repeated = len({k + j for v in places.values() if len(v) > 1 for k in v for j in range(3)})
        failed = len(found) < 50 or 100 * repeated > 50 * len(found)
        assert (got[n].n_words, got[n].n_repeat_words, got[n].base_failed) == (len(found), repeated, failed)
        assert not (failed and got[n].kept)


def test_line_counts_and_digests(spark, tables):
    keys, holders = (lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)), defaultdict(set)
    for n, text in enumerate(TEXTS):
        for line in (text or "").split("\n"):
            holders[keys(line)].add(n)
    got = by_id(queries.dedup_lines(spark, tables))
    for n, text in enumerate(TEXTS):
        lines = (text or "").split("\n")
        kept = [x for x in lines if not (len(keys(x)) >= 20 and len(holders[keys(x)]) >= 3 and max(holders[keys(x)]) != n)]
        assert (got[n].n_lines, got[n].n_dropped, got[n].kept_sha256) == (len(lines), len(lines) - len(kept), sha("\n".join(kept)))
    assert got[12].n_dropped == 2


def test_languages_and_held_out_rows(spark, tables):
    got = by_id(queries.identify_languages(spark, tables))
    assert all(r.held_out == (remainder(n, 5) == 0) and 0 <= r.score <= 1 for n, r in got.items())
    assert {n: r.lang_pred for n, r in got.items()} == {n: "en" if any(c.isalpha() for c in t or "") else "und" for n, t in enumerate(TEXTS)}


def test_near_vectors(spark, tables, rows):
    got = by_id(queries.dedup_embeddings(spark, tables))
    low = {i: i for i, *_ in rows["embeddings"]}
    links, vectors = Counter(), {i: np.array(v, np.float32).astype(float) for i, v, *_ in rows["embeddings"][:50]}
    near = [
        (a, b) for a in vectors for b in range(a)
        if rows["embeddings"][a][2] == rows["embeddings"][b][2] is not None and vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b]) >= 0.98
    ]
    for a, b in near * 8:
        low[a] = low[b] = min(low[a], low[b])
    for pair in near:
        links.update(pair)
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in got.items()} == {i: (links[i], c, c == i) for i, c in low.items()}


def test_archived_pages(spark, tables, rows):
    first: dict[str, int] = {}
    got = by_id(queries.archive_pages(spark, tables))
    for page, _, html, *_ in rows["pages"]:
        data = (html or "").encode()
        owner = first.setdefault(html or "", page)
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert tuple(got[page]) == (page, len(data), digest, *(("response", None) if owner == page else ("revisit", owner)))


def test_toxicity_columns(spark, tables):
    got = by_id(queries.score_toxicity(spark, tables))
    assert len(got) == len(TEXTS) and all(0 <= r.score <= 1 and r.toxic == (r.score >= 0.5) != r.kept for r in got.values())


def test_token_digests(spark, tables):
    library = Tokenizer.from_file(queries.tokenizer_file())
    got = by_id(queries.encode_documents(spark, tables))
    for n, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert tuple(got[n]) == (n, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded))


def test_fingerprints(spark, tables):
    prints = {}
    for n, text in enumerate(TEXTS):
        found = [w.translate(LOWER) for w in words(text)]
        hashes = [xxhash.xxh64_intdigest(" ".join(found[k : k + 3]).encode(), seed=42) for k in range(max(1, len(found) - 2))] if found else []
        prints[n] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    low = {n: n for n in prints}
    for _ in range(4):
        for a in prints:
            for b in range(a):
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    low[a] = low[b] = min(low[a], low[b])
    got = by_id(queries.dedup_near_copies(spark, tables))
    assert {n: tuple(r)[1:] for n, r in got.items()} == {n: (f"{p:016x}", low[n]) for n, p in prints.items()}


def test_packed_pieces(spark, tables):
    library = Tokenizer.from_file(queries.tokenizer_file())
    ids = {n: np.array([*library.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for n, t in enumerate(TEXTS)}
    covered, sequences = defaultdict(list), defaultdict(list)
    for r in queries.pack_documents(spark, tables).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        covered[r.doc_id].append((r.start, r.start + r.length))
        sequences[r.sequence_id].append((r.offset, r.offset + r.length))
    for parts, size in [*((covered[n], len(i)) for n, i in ids.items()), *((p, max(e for _, e in p)) for p in sequences.values())]:
        parts = sorted(parts)
        assert parts[0][0] == 0 and parts[-1][1] == size and all(a[1] == b[0] for a, b in zip(parts, parts[1:]))
    assert all(max(e for _, e in p) <= 1024 for p in sequences.values())


def test_documents_drawn_like_the_benchmark(spark, tables, rows):
    between = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    buckets = lambda text: [zlib.crc32(w.encode()) % 10000 for w in between.findall((text or "").translate(LOWER))]
    docs, target = {n: buckets(t) for n, t in enumerate(TEXTS)}, Counter(b for _, t in rows["benchmark"] for b in buckets(t))
    source = Counter(b for found in docs.values() for b in found)
    all_source, all_target = source.total() + 10000, target.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((target[b] + 1) * all_source / ((source[b] + 1) * all_target)))
    expected = {}
    for n, found in docs.items():
        h = int(sha(f"2024:{n}")[:8], 16)
        weight = sum(map(gain, found))
        expected[n] = (len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))))
    long = sorted((n for n in docs if len(docs[n]) >= 20), key=lambda n: (-expected[n][2], n))
    ranks = {n: k for k, n in enumerate(long[: 10 * len(long) // 100], 1)}
    assert ranks
    assert {n: tuple(r)[1:] for n, r in by_id(queries.draw_like_benchmark(spark, tables)).items()} == {n: (*e, ranks.get(n)) for n, e in expected.items()}


def test_aligned_tokens(spark, tables):
    a_library, b_library = Tokenizer.from_file(queries.tokenizer_file()), sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    a_library.encode_special_tokens = True
    b_bytes = lambda i: bytes([int(b_library.id_to_piece(i)[3:5], 16)]) if b_library.is_byte(i) else b_library.id_to_piece(i).replace("▁", " ").encode()
    with open(queries.tokenizer_file(), encoding="utf-8") as file:
        letters = {i: token for token, i in json.load(file)["model"]["vocab"].items()}
    links: dict[int, list] = {}
    figures = {}
    for n, text in enumerate(TEXTS):
        a = a_library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_library.encode(text) if text else []
        if b"".join(map(b_bytes, b)) != (f" {text}".encode() if text else b""):
            a = b = []
        ends_a, ends_b = np.cumsum([len(letters[i]) for i in a]).tolist(), np.cumsum([len(b_bytes(i)) for i in b]).tolist()
        spans = lambda ends, ids: list(zip([0, *ends], ends, ids))
        links[n] = [(x, y) for s, e, x in spans(ends_a, a) for t, f, y in spans(ends_b, b) if max(s, t) < min(e, f)] if len(a) < 2000 else list(zip(a, b))
        common = sorted(set(ends_a) & set(ends_b))
        inside = lambda ends, ids, low, high: ",".join(str(i) for e, i in zip(ends, ids) if low < e <= high)
        groups = ";".join(f"{inside(ends_a, a, low, high)}|{inside(ends_b, b, low, high)}" for low, high in zip([0, *common], common)) if len(a) < 2000 else None
        figures[n] = (len(a), len(b), len(common), len(links[n]), groups)
    counts = Counter(pair for found in links.values() for pair in found)
    best = defaultdict(int)
    for (_, b), count in counts.items():
        best[b] = max(best[b], count)
    got = by_id(queries.align_tokenizers(spark, tables))
    assert figures[0][:4] == figures[8][:4] == (0, 0, 0, 0) and len(got) == len(TEXTS)
    for n, (n_a, n_b, n_groups, n_links, groups) in figures.items():
        assert (got[n].n_a, got[n].n_b, got[n].n_groups, got[n].n_links) == (n_a, n_b, n_groups, n_links)
        assert (got[n].n_best, got[n].count_sum) == (sum(counts[p] == best[p[1]] for p in links[n]), sum(counts[p] for p in links[n]))
        if groups is not None:
            assert got[n].groups_sha256 == (sha(groups) if groups else "")


def test_quality_scores(spark, tables):
    got = by_id(queries.score_quality(spark, tables))
    assert len(got) == len(TEXTS)
    for n, r in got.items():
        assert r.held_out == (remainder(n, 3) == 1) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


JOBS = [
    queries.filter_urls, queries.check_quality, queries.dedup_lines, queries.identify_languages, queries.dedup_embeddings, queries.archive_pages, queries.score_toxicity,
    queries.encode_documents, queries.dedup_near_copies, queries.pack_documents, queries.draw_like_benchmark, queries.align_tokenizers, queries.score_quality, corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


def test_pipeline_runs_over_odd_documents(spark, tables):
    packed = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= set(range(len(TEXTS)))
