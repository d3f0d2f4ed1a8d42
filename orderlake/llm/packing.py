"""Packing of tokenized documents into fixed windows with a steady mixture of sources."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.bpe import byte_letters
from orderlake.llm.common import stored

WINDOW_TOKENS = 1024
#: Rounds of the scheduler that one bundle of windows holds; a bundle is packed by one task.
BUNDLE_ROUNDS = 512
#: How a text is cut before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def fast_tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer of a JSON file, whose ids follow the order of its merges."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    to_byte = {letter: byte for byte, letter in byte_letters().items()}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(to_byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)


def tokenized(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Each document's ids with id 0 behind them, and its place in its source's queue.

    ``before`` counts the tokens of the same source that come earlier in the
    same input part ``part``.  ``ids`` are compressed; they take two bytes each
    where that is enough.  A null text is empty; a null source is a source.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = fast_tokenizer(tokenizer)
        squeeze = zstandard.ZstdCompressor(level=1).compress
        part = TaskContext.get().partitionId()
        queued: dict = defaultdict(int)
        for batch in batches:
            ids, counts, before = [], [], []
            for text_value, name in zip(batch.column(1), batch.column(2).to_pylist()):
                tokens = encoding.encode_to_numpy(text_value.as_py() or "", allowed_special="all")
                tokens = np.append(tokens, 0).astype("<u4")
                ids.append(squeeze((tokens.astype("<u2") if tokens.max() < 65536 else tokens).tobytes()))
                counts.append(len(tokens))
                before.append(queued[name])
                queued[name] += len(tokens)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([part] * len(ids), pa.int32()), pa.array(before, pa.int64()),
                 pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "source", "part", "before", "n_tokens", "ids"],
            )

    return docs.select(F.col(doc_id).cast("long"), text, F.col(source).cast("string")).mapInArrow(
        run, "doc_id long, source string, part int, before long, n_tokens long, ids binary"
    )


def packed(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", source: str = "source",
    window: int = WINDOW_TOKENS, shares: dict[str, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens, by deficit round-robin.

    Every source is a queue of documents.  In each round a queue gains credit:
    its share of one window.  It sends documents while its credit covers them
    and carries the rest, its deficit, into the next rounds, so each window
    comes as near to the shares as whole documents allow and long runs meet
    them.  ``shares`` maps sources to their target part of the tokens, above 0; without
    it, and for sources it leaves out, this is their part of the corpus.

    A document is sent in the round in which the credit since the start first
    covers all tokens of its queue up to its end.  So rounds follow from running
    sums, which are taken within input parts first and then over the parts'
    totals; deficits carry over between parts and tasks without a scheduler
    that sees every row.  ``BUNDLE_ROUNDS`` rounds are cut into windows together.
    What is left over at their end goes into sequences whose lengths are powers
    of two, so no sequence needs padding.

    Returns a row per piece: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  An empty or null text is
    the single id 0.  An empty table gives no rows.
    """
    if shares and min(shares.values()) <= 0:
        raise ValueError("every share must be above 0; leave out the documents of a source that isn't wanted")
    queue = stored(tokenized(docs, tokenizer, doc_id, text, source), "tokens")
    totals = queue.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    corpus = queue.agg(F.sum("n_tokens")).first()[0] or 1
    share = F.sum("tokens").over(Window.partitionBy("source")) / F.lit(corpus)
    if shares:
        given = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))
        share = F.coalesce(F.try_element_at(given, F.coalesce("source", F.lit(""))), share)
    starts = stored(
        totals.select(
            F.col("source").alias("_source"), F.col("part").alias("_part"),
            F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("_base"), (share * window).alias("_credit"),
        ),
        "queue-starts",
    )
    placed = (
        queue.join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
        .withColumn("end", F.col("_base") + F.col("before") + F.col("n_tokens"))
        .withColumn("round", F.ceil(F.col("end") / F.col("_credit")))
        .withColumn("bundle", F.floor((F.col("round") - 1) / BUNDLE_ROUNDS))
        .select("bundle", "round", "source", "end", "doc_id", "n_tokens", "ids")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restore = zstandard.ZstdDecompressor().decompress
        open_bundle, waiting, held, sequence = None, [], 0, 0
        out: list[tuple] = []

        def close(length: int) -> None:
            """Fill one sequence of ``length`` tokens from the documents that wait."""
            nonlocal held, sequence
            offset = 0
            while offset < length:
                doc, ids, start = waiting[0]
                taken = min(length - offset, len(ids) - start)
                piece = ids[start : start + taken]
                out.append((doc, start, taken, piece.tobytes(), len(ids), (open_bundle << 32) + sequence, offset))
                offset += taken
                if start + taken == len(ids):
                    waiting.pop(0)
                else:
                    waiting[0] = (doc, ids, start + taken)
            held -= length
            sequence += 1

        def finish() -> None:
            while held:
                close(1 << held.bit_length() - 1)

        for batch in batches:
            columns = (batch.column(name).to_pylist() for name in ("bundle", "doc_id", "n_tokens", "ids"))
            for bundle, doc, size, raw in zip(*columns):
                if bundle != open_bundle:
                    finish()
                    open_bundle, sequence = bundle, 0
                ids = restore(raw)
                waiting.append((doc, np.frombuffer(ids, f"<u{len(ids) // size}").astype("<u4"), 0))
                held += size
                while held >= window:
                    close(window)
                if len(out) >= 5000:
                    yield _pieces(out)
                    out.clear()
        finish()
        yield _pieces(out)

    return (
        placed.repartition("bundle").sortWithinPartitions("bundle", "round", "source", "end")
        .mapInArrow(cut, PIECE_ROWS)
    )


PIECE_ROWS = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    names = [field.split()[0] for field in PIECE_ROWS.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if n == "ids" else pa.int64()) for n, c in zip(names, columns)], names
    )
