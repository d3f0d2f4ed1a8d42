"""Importance resampling: draw documents that look like a target corpus."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import slices_of_texts, stored

#: Everything between words: ASCII characters other than digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Buckets into which features are hashed; both corpora are counted per bucket.
BUCKETS = 10_000
#: Bytes of text that the kernels work on at once.
SLICE_BYTES = 4 << 20


def hashed_features(texts: pa.Array, shortest: int, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature length: the text number and the bucket of every feature, in order.

    Words are the text's runs of digits, letters and non-ASCII characters, with
    A-Z lower-cased.  A feature is a run of ``shortest`` to ``longest`` words
    joined by one space; its bucket is the CRC-32 of its UTF-8 bytes modulo
    ``buckets``.  Checksums are worked out once for each distinct feature.
    """
    split = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS)
    owners = pc.list_parent_indices(split).to_numpy(zero_copy_only=False)
    encoded = pc.list_flatten(split).dictionary_encode()
    words = [w.as_py().encode() for w in encoded.dictionary]
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    if b"" in words:  # a text that starts or ends between words
        full = codes != words.index(b"")
        owners, codes = owners[full], codes[full]
    last_words = codes.astype(np.int64)
    grams = last_words
    sums = np.array([crc32(w) for w in words], np.int64)
    for length in range(1, longest + 1):
        if length > 1:
            # A longer feature is a shorter one and the word behind it, if both stand in one text.
            within = owners[length - 1 :] == owners[: len(owners) - length + 1]
            pairs = grams[: len(within)] * len(words) + last_words[length - 1 :]
            distinct, grams = np.unique(pairs, return_inverse=True)
            heads, tails = np.divmod(distinct, max(1, len(words)))
            sums = np.array([crc32(words[t], crc32(b" ", int(sums[h]))) for h, t in zip(heads, tails)], np.int64)
        else:
            within = np.ones(len(owners), bool)
        if length >= shortest:
            yield owners[: len(within)][within], (sums % buckets)[grams[within]] if len(sums) else grams[within]


def bucket_counts(texts: DataFrame, shortest: int, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one column) fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, part in slices_of_texts(batch.column(0), SLICE_BYTES):
                for _, found in hashed_features(part, shortest, longest, buckets):
                    totals += np.bincount(found, minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    counts = np.zeros(buckets)
    for bucket, n in texts.mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to its share in the source, rounded down."""
    all_source, all_target = source.sum() + len(source), target.sum() + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source.tolist(), target.tolist())], float)


def noise(seed: int, doc_id: int | None) -> int:
    """Gumbel noise in thousandths, rounded down; it depends on the seed and the id alone."""
    number = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, shortest: int = 1, longest: int = 1,
    buckets: int = BUCKETS, seed: int = 2024, doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Draw ``percent`` % of the documents so that they look like the texts of ``target``.

    A document's ``weight`` is the sum of its features' gains: how much more
    common each one's bucket is in the target corpus than among ``docs``.  With
    Gumbel noise added this is its ``score``, and the highest scores are a draw
    without replacement in proportion to the importance weights.  Only documents
    of at least ``min_words`` words are drawn; ties go to the smaller id.

    Returns a row per document: ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank`` (1 for the highest score, null if not drawn).  Null and empty
    texts have no features and weight 0.  Repeated rows are drawn one by one;
    rows without an id share their noise and stand behind others on a tie.  An
    empty ``docs`` gives no rows; with an empty ``target`` the rarest features
    weigh most.

    Only the counts per bucket reach the driver.  Documents are ranked by a
    range partitioning over all tasks.
    """
    texts = docs.select(text)
    target_counts = bucket_counts(target.select(text), shortest, longest, buckets)
    gains = bucket_gains(bucket_counts(texts, shortest, longest, buckets), target_counts)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            n_words, n_features = np.zeros(size, np.int64), np.zeros(size, np.int64)
            weights = np.zeros(size)
            for start, part in slices_of_texts(batch.column(1), SLICE_BYTES):
                here = slice(start, start + len(part))
                for length, (owners, found) in enumerate(hashed_features(part, 1, longest, buckets), 1):
                    counts = np.bincount(owners, minlength=len(part))
                    if length == 1:
                        n_words[here] = counts
                    if length >= shortest:
                        n_features[here] += counts
                        weights[here] += np.bincount(owners, gains[found], len(part))
            weight = weights.astype(np.int64)
            score = weight + np.array([noise(seed, i) for i in batch.column(0).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, (n_features, weight, score, n_words >= min_words))],
                ["doc_id", "n_features", "weight", "score", "eligible"],
            )

    scored = stored(
        docs.select(F.col(doc_id).cast("long"), text)
        .mapInArrow(weighed, "doc_id long, n_features long, weight long, score long, eligible boolean"),
        "resampling-scores",
    )
    drawn = scored.where("eligible").count() * percent // 100
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    # Ranges are sorted and numbered on their own; the sizes of the ranges before them complete the ranks.
    numbered = stored(
        scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
        .withColumn("_range", F.shiftright("_at", 33)).withColumn("_at", F.col("_at").bitwiseAND((1 << 33) - 1)),
        "resampling-order",
    )
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = numbered.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at") + 1
    return numbered.join(starts, "_range").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (place <= drawn), place).alias("rank")
    )
