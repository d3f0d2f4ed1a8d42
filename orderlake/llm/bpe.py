"""Byte-level BPE: encoding by a queue of merges, decoding from the vocabulary."""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is cut before merging; merges never cross these borders.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space other than single spaces and line ends between words.
UNUSUAL_SPACE = regex.compile(r"[^\S \n]|[ \n][ \n]|^[ \n]|[ \n]$|[\x1c-\x1f\x85]")
#: Words whose ids are remembered by each Python process.
MAX_REMEMBERED = 400_000


@cache
def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class BytePairCodec:
    """Encodes and decodes texts with the vocabulary and merges of a tokenizer file.

    The file is JSON with a byte-level BPE model, without normaliser or prefix
    space.  Its special tokens are found in texts and get their own ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters = byte_letters()
        to_byte = {letter: byte for byte, letter in letters.items()}
        vocab = content["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.strings = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items() if token not in self.special}
        self.strings |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = [vocab[letters[b]] for b in range(256)]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[left], vocab[right]] = (rank, vocab[left + right])
        self.special_pattern = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.words = _Remembered(self._encode_word)
        self.spaced = _Remembered(lambda word: self._encode_word(" " + word))
        self.line_end = self._encode_word("\n")

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        out: list[bytes] = []
        start = 0
        if self.special_pattern:
            for match in self.special_pattern.finditer(text):
                self._encode_plain(text[start : match.start()], out)
                out.append(array("I", [self.special[match[0]]]).tobytes())
                start = match.end()
        self._encode_plain(text[start:] if start else text, out)
        return b"".join(out)

    def _encode_plain(self, text: str, out: list[bytes]) -> None:
        if not text:
            return
        if UNUSUAL_SPACE.search(text):
            out.extend(map(self.words.__getitem__, PIECES.findall(text)))
            return
        # Only single spaces and line ends: no piece crosses a word, so whole words can be looked up.
        for number, line in enumerate(text.split("\n")):
            if number:
                out.append(self.line_end)
            first, *rest = line.split(" ")
            out.append(self.words[first])
            out.extend(map(self.spaced.__getitem__, rest))

    def _encode_word(self, word: str) -> bytes:
        return array("I", [i for piece in PIECES.findall(word) for i in self.merged(piece.encode())]).tobytes()

    def merged(self, piece: bytes) -> list[int]:
        """Apply the merges to one piece, lowest rank first, leftmost first among equals.

        Symbols form a doubly linked list and possible merges wait in a heap.  An
        entry is stale, and skipped, if one of its symbols has changed since.
        """
        ids = [self.byte_ids[b] for b in piece]
        size = len(ids)
        merges = self.merges
        heap = []
        for at in range(size - 1):
            found = merges.get((ids[at], ids[at + 1]))
            if found:
                heap.append((found[0], at, ids[at], ids[at + 1], found[1]))
        if not heap:
            return ids
        heapify(heap)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        while heap:
            _, at, left, right, joined = heappop(heap)
            other = after[at]
            if ids[at] != left or other >= size or ids[other] != right:
                continue
            ids[at], ids[other] = joined, -1
            behind = after[at] = after[other]
            if behind < size:
                before[behind] = at
                found = merges.get((joined, ids[behind]))
                if found:
                    heappush(heap, (found[0], at, joined, ids[behind], found[1]))
            ahead = before[at]
            if ahead >= 0:
                found = merges.get((ids[ahead], joined))
                if found:
                    heappush(heap, (found[0], ahead, ids[ahead], joined, found[1]))
        return [i for i in ids if i >= 0]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian unsigned 32-bit ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.strings.__getitem__, array("I", ids))).decode("utf-8", "replace")


class _Remembered(dict):
    """Results by word; once it is full, further words are worked out each time."""

    def __init__(self, work):
        self.work = work

    def __missing__(self, word: str) -> bytes:
        result = self.work(word)
        if len(self) < MAX_REMEMBERED and len(word) < 64:
            self[word] = result
        return result


@cache
def codec(path: str) -> BytePairCodec:
    """One codec for each file and Python process."""
    return BytePairCodec(path)


def encode_texts(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Columns ``doc_id`` and ``ids``: each text's ids as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level BPE file that every executor can
    read.  Null and empty texts have no ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer).encode
        for batch in batches:
            ids = pa.array([encode(t.as_py() or "") for t in batch.column(1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids], ["doc_id", "ids"])

    return docs.select(F.col(doc_id).alias("doc_id"), text).mapInArrow(run, _schema(docs, doc_id, "ids binary"))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """The rows of :func:`encode_texts` with the decoded text as a further column ``decoded``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = codec(tokenizer).decode
        for batch in batches:
            texts = pa.array([decode(i.as_py()) for i in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, _schema(encoded, "doc_id", "ids binary, decoded string"))


def _schema(df: DataFrame, doc_id: str, more: str) -> str:
    return f"doc_id {df.schema[doc_id].dataType.simpleString()}, {more}"
