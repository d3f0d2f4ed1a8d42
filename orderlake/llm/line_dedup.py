"""Removal of lines that repeat across documents, as one keep bitmap per document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from orderlake.llm.common import ASCII_SPACE, stored, utf8

MIN_CHARS = 20
MIN_DOCS = 3
#: Lines handed to Spark at once.
ROWS_AT_ONCE = 20_000
LINE_ROWS = "hash binary, doc_id long, n_lines int, places array<int>"


def repeated_lines(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS
) -> DataFrame:
    """A keep bitmap for each document that loses lines.

    Lines are compared by a key: stripped of ASCII white space at both ends,
    A-Z lower-cased.  A key of at least ``min_chars`` characters found in at
    least ``min_docs`` documents keeps its lines only in the document with the
    largest id.  Returns ``doc_id``, ``n_lines``, ``n_dropped`` and ``keep``, a
    compressed bitmap with one bit per line (read by :func:`kept_text`).
    Documents that keep all lines have no row; null and empty texts are among
    them.  Repeated rows count as several documents and keep or lose the same
    lines; different texts need different ids.  Rows without an id keep all lines.

    The keys' hashes are range-partitioned with the document id behind them, so
    that a line found in very many documents is spread over many tasks.  Each
    task streams its sorted range and passes on only what follows a hash's
    first occurrence; most lines occur once and end there.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, raw in zip(batch.column(0).to_pylist(), utf8(batch.column(1))):
                lines = raw.split(b"\n")
                rows += [(key, doc, len(lines), places) for key, places in _long_keys(lines, min_chars).items()]
                if len(rows) >= ROWS_AT_ONCE:
                    yield _line_rows(rows)
                    rows = []
            yield _line_rows(rows)

    lines = docs.select(F.col(doc_id).cast("long"), text).mapInArrow(hashed, LINE_ROWS)
    order = [F.col("hash"), F.col("doc_id").desc()]
    repeats = stored(
        lines.repartitionByRange(*order).sortWithinPartitions(*order)
        .mapInArrow(later_occurrences, f"{LINE_ROWS}, first boolean"),
        "repeated-lines",
    )
    # Where a hash's first occurrence was passed on too, it is in the table and counts itself.
    common = stored(
        repeats.groupBy("hash").agg(F.count("*").alias("n"), F.max("first").alias("whole"), F.max("doc_id").alias("last"))
        .where(F.col("n") + F.when(F.col("whole"), 0).otherwise(1) >= min_docs)
        .select("hash", F.when(F.col("whole"), F.col("last")).alias("keeper")),
        "common-lines",
    )
    dropped = repeats.join(common, "hash").where("keeper is null or doc_id <> keeper")
    bitmap = F.pandas_udf(_bitmaps, "binary")
    return (
        dropped.where("doc_id is not null").groupBy("doc_id", "n_lines").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
        .select("doc_id", "n_lines", F.size("places").alias("n_dropped"), bitmap("n_lines", "places").alias("keep"))
    )


def _long_keys(lines: list[bytes], min_chars: int) -> dict[bytes, list[int]]:
    """The places of each key of a text that is long enough, by the key's hash."""
    found: dict[bytes, list[int]] = {}
    for place, line in enumerate(lines):
        if len(line) >= min_chars:
            key = line.strip(ASCII_SPACE).lower()
            if len(key) >= min_chars and (key.isascii() or len(key.decode()) >= min_chars):
                found.setdefault(xxh3_128_digest(key), []).append(place)
    return found


def _line_rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"hash": pa.binary(), "doc_id": pa.int64(), "n_lines": pa.int32(), "places": pa.list_(pa.int32())}
    columns = zip(*rows) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those that follow another row with their hash.

    The first and the last hash of a range may go on in a neighbouring range,
    so their first rows are passed on as well, marked ``first``.
    """
    opener = None  # the first row of the hash that is read just now
    passed = True  # whether that row has been passed on
    for batch in batches:
        if not batch.num_rows:
            continue
        hashes = batch.column(0).cast(pa.binary())
        repeated = np.zeros(batch.num_rows, bool)
        repeated[1:] = pc.equal(hashes[1:], hashes[:-1]).to_numpy(zero_copy_only=False)
        if opener is None:
            yield _passed_on(batch.slice(0, 1), True)
        else:
            repeated[0] = opener.column(0)[0].as_py() == hashes[0].as_py()
        yield _passed_on(batch.filter(pa.array(repeated)), False)
        firsts = np.flatnonzero(~repeated)
        if len(firsts):
            passed = opener is None and len(firsts) == 1
            opener = batch.slice(int(firsts[-1]), 1)
    if not passed:
        yield _passed_on(opener, True)


def _passed_on(rows: pa.RecordBatch, first: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*rows.columns, pa.array([first] * rows.num_rows, pa.bool_())], [*rows.schema.names, "first"])


def _bitmaps(n_lines: pd.Series, places: pd.Series) -> pd.Series:
    def packed(size: int, dropped: np.ndarray) -> bytes:
        keep = np.ones(size, bool)
        keep[np.asarray(dropped, int)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([packed(n, p) for n, p in zip(n_lines, places)])


def kept_text(text: str, keep: bytes) -> str:
    """The lines of ``text`` whose bit is set in ``keep``, joined again."""
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join(line for line, bit in zip(lines, bits) if bit)


def without_repeated_lines(
    docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text", n_dropped: str | None = None
) -> DataFrame:
    """``docs`` with the lines left out that ``bitmaps`` drop; columns and other texts stay as they are.

    With ``n_dropped``, a column of this name with the number of lines left out is added.
    """

    @F.pandas_udf("string")
    def cut(texts: pd.Series, keeps: pd.Series) -> pd.Series:
        return pd.Series([None if k is None else kept_text(t, k) for t, k in zip(texts, keeps)], dtype=object)

    # Both sides are structs, so no column of the documents can clash with the bitmaps'.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(bitmaps.select(F.struct("doc_id", "keep", "n_dropped").alias("mark")), F.col("row")[doc_id] == F.col("mark.doc_id"), "left")
    shorter = cut(F.when(F.col("mark").isNotNull(), F.col("row")[text]), F.col("mark.keep"))
    columns = [F.coalesce(shorter, F.col("row")[c]).alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    if n_dropped:
        columns.append(F.coalesce("mark.n_dropped", F.lit(0)).cast("long").alias(n_dropped))
    return joined.select(*columns)
