"""Alignment of two tokenizers: which tokens cover the same bytes, and how often over the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heapreplace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import slices_of_texts, stored
from orderlake.llm.packing import fast_tokenizer

#: An id pair is one number: the second tokenizer's id, then the first one's in so many bits.
ID_BITS = 20
#: Parts into which pairs are dealt by the second tokenizer's id.
RADIX = 64
#: Pair-document records of a chunk of documents, and runs that one merge reads.
CHUNK_RECORDS, RUNS_AT_ONCE = 1_000_000, 256
SLICE_BYTES = 2 << 20
ALIGNED_ROWS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, chunk long, pairs binary"


class TokenizerPair:
    """The byte-level tokenizer of a JSON file (A) and a sentencepiece model (B), with the bytes of their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        self.a, self.b = fast_tokenizer(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
        size_a, size_b = self.a.n_vocab, self.b.vocab_size()
        if max(size_a, size_b) >> ID_BITS:
            raise ValueError(f"token ids must be below {1 << ID_BITS}")
        known = {i: self.a.decode_single_token_bytes(i) for i in map(self.a.encode_single_token, self.a.token_byte_values())}
        self.bytes_a = pa.array([known.get(i, b"") for i in range(size_a)], pa.large_binary())
        pieces = [self.b.id_to_piece(i) for i in range(size_b)]
        self.bytes_b = pa.array(
            [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)], pa.large_binary()
        )
        # The text of each token within a group, with what follows it there.
        self.written = pa.array([f"{i}{end}" for size, ends in ((size_a, ",|"), (size_b, ",;")) for end in ends for i in range(size)], pa.large_string())

    def aligned(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Per text: tokens of A and of B, groups and links; the groups' text; and each link's text number and id pair."""
        raws = [f" {t}".encode() if t else b"" for t in texts]
        ids_a = [self.a.encode_to_numpy(f" {t}", disallowed_special=()) if t else () for t in texts]
        ids_b = self.b.encode(texts, num_threads=1)
        same = [a and b for a, b in zip(_spells(self.bytes_a, ids_a, raws), _spells(self.bytes_b, ids_b, raws))]
        a, n_a = _joined([ids if ok else () for ids, ok in zip(ids_a, same)])
        b, n_b = _joined([ids if ok else () for ids, ok in zip(ids_b, same)])
        ends_a, ends_b = (np.cumsum(_lengths(table)[ids]) for table, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        text_ends = np.cumsum([len(raw) if ok else 0 for raw, ok in zip(raws, same)])
        # Each stretch between neighbouring token ends lies in one token of A and one of B: their link.
        ends = np.union1d(ends_a, ends_b)
        link_a, link_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        group_ends = ends[(ends_a[link_a] == ends) & (ends_b[link_b] == ends)] if len(ends) else ends
        n_links, n_groups = (np.diff(np.searchsorted(e, text_ends, "right"), prepend=0) for e in (ends, group_ends))
        owner = np.repeat(np.arange(len(texts)), n_links)
        pairs = (b[link_b].astype(np.int64) << ID_BITS) | a[link_a]
        return n_a, n_b, n_groups, n_links, self._groups(a, b, ends_a, ends_b, group_ends, n_a + n_b), owner, pairs

    def _groups(self, a, b, ends_a, ends_b, group_ends, sizes) -> pa.Array:
        """The ids of each text as ``a1,a2|b1;a3|b2,b3``: groups in order, A before B."""
        in_a, in_b = np.searchsorted(group_ends, ends_a), np.searchsorted(group_ends, ends_b)
        until_a, until_b = np.searchsorted(ends_a, group_ends, "right"), np.searchsorted(ends_b, group_ends, "right")
        order = np.empty(len(a) + len(b), np.int64)
        last_a, last_b = (g[i] == e if len(g) else np.zeros(0, bool) for g, i, e in ((group_ends, in_a, ends_a), (group_ends, in_b, ends_b)))
        size_a, size_b = len(self.bytes_a), len(self.bytes_b)
        order[np.arange(len(a)) + np.append(0, until_b)[in_a]] = a + last_a * size_a
        order[np.arange(len(b)) + (until_a[in_b] if len(b) else 0)] = b + 2 * size_a + last_b * size_b
        tokens = self.written.take(pa.array(order))
        borders = np.frombuffer(tokens.buffers()[1], np.int64)[np.append(0, np.cumsum(sizes))]
        joined = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(borders.tobytes()), tokens.buffers()[2])
        return pc.ascii_rtrim(joined, ";")


def _joined(ids: list) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([np.asarray(i, np.int64) for i in ids]), np.array([len(i) for i in ids], np.int64)


def _lengths(table: pa.Array) -> np.ndarray:
    return pc.binary_length(table).to_numpy()


def _spells(table: pa.Array, ids: list, raws: list[bytes]) -> list[bool]:
    """Whether the tokens of each text join to its bytes."""
    tokens, counts = _joined(ids)
    found = table.take(pa.array(tokens))
    borders = np.frombuffer(found.buffers()[1], np.int64)[np.append(0, np.cumsum(counts))]
    data = memoryview(found.buffers()[2] or b"").cast("B")
    return [data[start:stop] == raw for start, stop, raw in zip(borders, borders[1:], raws)]


@cache
def tokenizer_pair(byte_file: str, piece_file: str) -> TokenizerPair:
    """One pair for each two files and Python process."""
    return TokenizerPair(byte_file, piece_file)


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) on every whole text.

    Both encode a space and the text, without special tokens.  Where a token of
    A and one of B end at the same byte, a group ends.  A token of A and one of
    B are linked if they share bytes.  Returns per document ``doc_id``, ``n_a``
    and ``n_b`` tokens, ``n_groups``, ``n_links``, and ``groups``: the ids as
    ``a1,a2|b1;a3|b2,b3``.  ``chunk`` and ``pairs`` serve :func:`with_link_counts`.

    Null and empty texts, and texts that one of the tokenizers doesn't give back
    byte for byte, have no tokens.  Repeated rows are aligned one by one; no
    documents give no rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = tokenizer_pair(byte_file, piece_file)
        pack = zstandard.ZstdCompressor(level=1).compress
        chunk, records = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            for start, part in slices_of_texts(batch.column(1), SLICE_BYTES):
                *figures, groups, owner, pairs = both.aligned(part.to_pylist())
                # One record per document and pair, sorted by both, with the number of links.
                records_here, counts = np.unique((owner << 2 * ID_BITS) | pairs, return_counts=True)
                borders = np.searchsorted(records_here, np.arange(len(part) + 1) << 2 * ID_BITS)
                pairs = records_here & ((1 << 2 * ID_BITS) - 1)
                packed = [pack(_run(pairs[i:j], counts[i:j])) for i, j in zip(borders, borders[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(part)), *map(pa.array, figures), groups.cast(pa.string()),
                     pa.array([chunk] * len(part), pa.int64()), pa.array(packed, pa.binary())],
                    [field.split()[0] for field in ALIGNED_ROWS.split(", ")],
                )
                records += len(pairs)
                if records >= CHUNK_RECORDS:
                    chunk, records = chunk + 1, 0

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(run, ALIGNED_ROWS)


def _run(pairs: np.ndarray, counts: np.ndarray) -> bytes:
    """Sorted pairs, as steps, and a number for each."""
    return np.concatenate([np.diff(pairs, prepend=0), counts]).astype("<i8").tobytes()


def _opened(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = np.frombuffer(zstandard.decompress(run), "<i8").reshape(2, -1)
    return np.cumsum(steps), counts


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge runs of sorted pairs with a heap: each pair once, its total, and whether that is its B id's highest.

    Pairs are sorted by B id first, so all pairs of one B id leave the heap
    together and their highest total is known at once.
    """
    cursors = []
    for number, (pairs, _) in enumerate(runs):
        sides = pairs >> ID_BITS
        starts = np.flatnonzero(np.append(True, sides[1:] != sides[:-1])[: len(sides)])
        if len(starts):
            stretches = iter(zip(sides[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(pairs)]))
            cursors.append((*next(stretches), number, stretches))
    heapify(cursors)
    out = []
    while cursors:
        side, found = cursors[0][0], []
        while cursors and cursors[0][0] == side:
            _, start, stop, number, stretches = cursors[0]
            found.append((runs[number][0][start:stop], runs[number][1][start:stop]))
            following = next(stretches, None)
            if following:
                heapreplace(cursors, (*following, number, stretches))
            else:
                heappop(cursors)
        pairs, places = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
        totals = np.bincount(places, np.concatenate([c for _, c in found])).astype(np.int64)
        out.append((pairs, totals, totals == totals.max()))
    if not out:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    return tuple(np.concatenate(columns) for columns in zip(*out))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to :func:`aligned_texts`, and leave out ``chunk`` and ``pairs``.

    An id pair's count is the number of links in the whole corpus that hold it.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` are its
    links whose count is the highest that their B id has with any A id, ties included.

    Counting is external: each chunk of documents gives a sorted, compressed run
    of its pairs for each radix part of the B ids, in which a pair stands once
    however many documents hold it.  Runs are merged with a heap, at most
    ``RUNS_AT_ONCE`` together, until one run of totals is left for each part.
    Totals then go back to the chunks, and from there to the documents.
    """
    rows = stored(aligned, "aligned-texts")

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, records, at = [], 0, None

        def close() -> Iterator[pa.RecordBatch]:
            pairs, places = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            totals = np.bincount(places, np.concatenate([c for _, c in held]), len(pairs)).astype(np.int64)
            parts = (pairs >> ID_BITS) % RADIX
            used = np.unique(parts)
            runs = [zstandard.compress(_run(pairs[parts == p], totals[parts == p]), 1) for p in used]
            yield pa.RecordBatch.from_arrays([pa.array([at] * len(used), pa.int64()), pa.array(used), pa.array(runs, pa.binary())], ["chunk", "radix", "run"])

        for batch in batches:
            for chunk, run in zip(batch.column(0).to_pylist(), batch.column(1)):
                if held and (chunk != at or records >= 2 * CHUNK_RECORDS):
                    yield from close()
                    held, records = [], 0
                at = chunk
                held.append(_opened(run.as_py()))
                records += len(held[-1][0])
        if held:
            yield from close()

    runs = stored(rows.select("chunk", "pairs").mapInArrow(spill, "chunk long, radix long, run binary"), "pair-runs")
    most = runs.groupBy("radix").count().agg(F.max("count")).first()[0] or 0
    groups = -(-most // (RUNS_AT_ONCE // 2)) or 1
    runs = runs.withColumn("part", F.pmod(F.xxhash64("chunk"), F.lit(groups)))

    def merge(table: pa.Table) -> pa.Table:
        pairs, totals, best = merged([_opened(run.as_py()) for run in table.column("run")])
        return pa.table({
            "radix": table.column("radix")[:1], "part": table.column("part")[:1],
            "run": pa.array([zstandard.compress(_run(pairs, totals), 1)], pa.binary()), "best": pa.array([zstandard.compress(np.packbits(best).tobytes(), 1)], pa.binary()),
        })

    totals, left = runs.select("radix", "part", "run"), groups
    while True:
        totals = stored(totals.groupBy("radix", "part").applyInArrow(merge, "radix long, part long, run binary, best binary"), "pair-totals")
        if left == 1:
            break
        left = -(-left // RUNS_AT_ONCE)
        totals = totals.select("radix", F.floor(F.col("part") / RUNS_AT_ONCE).alias("part"), "run")
    totals = totals.select("radix", F.explode(F.expr(f"sequence(0L, {groups - 1}L)")).alias("part"), "run", "best")

    def send_back(asked: pa.Table, found: pa.Table) -> pa.Table:
        pairs, counts = _opened(found.column("run")[0].as_py())
        best = np.unpackbits(np.frombuffer(zstandard.decompress(found.column("best")[0].as_py()), np.uint8), count=len(pairs))
        answers = []
        for run in asked.column("run"):
            wanted, _ = _opened(run.as_py())
            places = np.searchsorted(pairs, wanted)
            answers.append(zstandard.compress(_run(wanted, counts[places] << 1 | best[places]), 1))
        return pa.table({"chunk": asked.column("chunk"), "run": pa.array(answers, pa.binary())})

    answers = runs.groupBy("radix", "part").cogroup(totals.groupBy("radix", "part")).applyInArrow(send_back, "chunk long, run binary")
    kept = [c for c in rows.columns if c not in ("chunk", "pairs")]

    def credit(documents: pa.Table, answered: pa.Table) -> pa.Table:
        known, values = (np.concatenate(x) for x in zip(*(_opened(run.as_py()) for run in answered.column("run")))) if len(answered) else (np.zeros(0, np.int64),) * 2
        order = np.argsort(known, kind="stable")
        known, values = known[order], values[order]
        n_best, count_sum = [], []
        for run in documents.column("pairs"):
            pairs, links = _opened(run.as_py())
            found = values[np.searchsorted(known, pairs)]
            n_best.append(int(links @ (found & 1)))
            count_sum.append(int(links @ (found >> 1)))
        return documents.select(kept).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    schema = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept) + ", n_best long, count_sum long"
    return rows.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(credit, schema)
