"""Near-duplicate texts by SimHash fingerprints, compared in bit planes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderlake.llm.common import blocks_of_cells, deal_into_cells, lowest_reachable, stored, utf8
from orderlake.llm.components import connected_components

BITS = 64
#: Rows compared at once; a larger bucket is split into blocks of this size.
BLOCK_ROWS = 1024
#: Small buckets are compared together in blocks of at least this many rows.
SHARED_ROWS = 256
SEED = 42


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """A 64-bit SimHash per document, as columns ``doc_id`` and ``fingerprint`` (signed).

    Texts are lower-cased in A-Z and split at ASCII white space.  Each window of
    ``shingle_words`` words, repeats included, votes with the bits of its XXH64;
    a bit is set if more than half of the windows set it.  A shorter text is one
    window; a null, empty or blank text has fingerprint 0.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(raw, shingle_words) for raw in utf8(batch.column(1))), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col(doc_id).cast("long"), text).mapInArrow(hashed, "doc_id long, fingerprint long")


def simhash(raw: bytes, shingle_words: int) -> int:
    words = raw.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        windows, count = iter([b" ".join(words)]), 1
    else:
        windows = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, windows, repeat(SEED)), ">u8", count)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, count, 8192):
        part = hashes[start : start + 8192].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > count).tobytes(), "big")


def links_within(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of rows whose fingerprints differ in at most ``radius`` bits.

    Plane k holds bit k of every fingerprint side by side.  XOR with one
    fingerprint's bit k marks the rows that differ there, and a carry-save
    adder adds these marks to the distances of 64 rows per machine word.
    Comparison stops as soon as every distance but a row's own is over the radius.
    """
    size = len(prints)
    bits = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    width = -(-size // 64) * 64
    columns = np.ascontiguousarray(np.pad(bits, ((0, width - size), (0, 0))).T)
    planes = np.ascontiguousarray(np.packbits(columns, axis=1, bitorder="little")).view("<u8")
    rows = np.arange(size)
    live = rows
    # Counters start so that they overflow at radius + 1.
    digits = radius.bit_length()
    start = (1 << digits) - 1 - radius
    every = np.uint64(0xFFFFFFFFFFFFFFFF)
    sums = [np.full((size, planes.shape[1]), every if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    over = np.zeros((size, planes.shape[1]), np.uint64)
    if width > size:
        over[:, -1] = every << np.uint64(64 - (width - size))
    own = np.uint64(1) << (rows % 64).astype(np.uint64)
    over[rows, rows // 64] |= own
    for k in range(BITS):
        carry = planes[k] ^ np.where(bits[live, k], every, np.uint64(0))[:, None]
        for d in range(digits):
            sums[d], carry = sums[d] ^ carry, sums[d] & carry
        over |= carry
        if k % 8 == 7:
            near = (over != every).any(axis=1)
            if not near.any():
                return rows[:0], rows[:0]
            if not near.all():
                live, over, sums = live[near], over[near], [s[near] for s in sums]
    found = np.unpackbits(np.ascontiguousarray(~over).view(np.uint8), axis=1, bitorder="little")
    left, right = np.nonzero(found)
    return live[left], right


def near_duplicate_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``u``-``v`` that join all fingerprints within ``radius`` bits, directly or in steps.

    ``distinct`` has one row per fingerprint: ``fingerprint`` and ``node``.  The
    bits are cut into radius + 2 parts; two fingerprints within the radius
    agree in at least two parts, so they meet in a bucket of some pair of parts.
    """
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    parts = [
        F.shiftrightunsigned("fingerprint", int(low)).bitwiseAND(F.lit((1 << int(high - low)) - 1))
        for low, high in zip(edges, edges[1:])
    ]
    keys = [F.xxhash64(F.lit(n), parts[a], parts[b]) for n, (a, b) in enumerate(combinations(range(radius + 2), 2))]
    dealt = deal_into_cells(distinct.withColumn("bucket", F.explode(F.array(*keys))), ["bucket"], "fingerprint", BLOCK_ROWS)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks_of_cells(batches, "cell", SHARED_ROWS):
            cells = table["cell"].to_numpy()
            alone = np.concatenate(([True], cells[1:] != cells[:-1]))
            alone &= np.concatenate((alone[1:], [True]))
            node = table["node"].to_numpy()[~alone]
            if not len(node):
                continue
            left, right = links_within(table["fingerprint"].to_numpy()[~alone].view(np.uint64), radius)
            low = lowest_reachable(len(node), left, right)
            moved = np.flatnonzero(low != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[low[moved]])], ["u", "v"])

    return (
        dealt.select("cell", "node", "fingerprint").repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(compared, "u long, v long")
    )


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Groups of texts whose SimHash fingerprints are linked within ``radius`` bits.

    Returns one row per document: ``doc_id``, ``fingerprint`` (signed 64-bit)
    and ``component_id``, the smallest document id reachable over links.
    Equal fingerprints are compared once, through their smallest document id.
    Null, empty and blank texts share fingerprint 0 and so one group.  An empty
    table gives an empty result; other columns of ``docs`` are not read.  Repeated
    rows stay.  A row without an id joins the group of its own fingerprint only.
    """
    prints = stored(fingerprints(docs, doc_id, text, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    merged = connected_components(near_duplicate_links(distinct.where("node is not null"), radius))
    groups = stored(
        distinct.join(merged, "node", "left")
        .select("fingerprint", F.coalesce("component", "node").alias("component_id")),
        "fingerprint-groups",
    )
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
