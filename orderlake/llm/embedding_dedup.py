"""Near-duplicate vectors: random-hyperplane hashing, exact cosines and connected components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from orderlake.llm.common import blocks_of_cells, deal_into_cells, lowest_reachable, stored
from orderlake.llm.components import connected_components

THRESHOLD = 0.98
#: Chance that hashing misses a pair whose cosine is exactly the threshold; closer pairs are missed less.
MISSED = 1e-4
#: Vectors that a bucket is meant to hold, which sets the number of hash bits.
BUCKET_ROWS = 64
BLOCK_ROWS = 1024
SEED = 7


def hash_tables(vectors: int, threshold: float, missed: float = MISSED) -> tuple[int, int]:
    """Bits per hash and number of tables that keep buckets small and find nearly all pairs."""
    bits = min(30, max(4, round(math.log2(max(1, vectors) / BUCKET_ROWS)) if vectors > BUCKET_ROWS else 4))
    same = (1 - math.acos(min(1.0, threshold)) / math.pi) ** bits
    return bits, 1 if same >= 1 else math.ceil(math.log(missed) / math.log1p(-same))


def near_duplicate_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Vectors of equal label linked at a cosine of at least ``threshold``.

    Several tables hash the signs of projections on random hyperplanes; vectors
    that share a bucket are compared exactly, in double precision.  A pair is
    counted in the first table in which it meets.  Equal vectors are compared
    once, with their number of copies.

    Returns a row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly) and ``component_id``, the smallest id reachable over links.
    Vectors with a null label, or that are null, empty, zero or hold null or
    non-finite numbers, link with nothing; neither do vectors of unlike length.
    A row without an id is linked with equal vectors only.
    """
    rows = vectors.select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(label).alias("label"), F.col(embedding).alias("embedding")
    )
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("usable", usable)
    distinct = stored(
        rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    bits, tables = hash_tables(distinct.count(), threshold)
    linked = stored(_compared(distinct.where("node is not null"), bits, tables, threshold), "vector-links")
    merged = connected_components(linked.select(F.col("node").alias("u"), F.col("low").alias("v")))
    counts = linked.groupBy("node").agg(F.sum("links").alias("links"))
    groups = stored(
        distinct.join(counts, "node", "left").join(merged, "node", "left").select(
            "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        ),
        "vector-groups",
    )
    return (
        rows.where("usable").join(groups, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
        .union(rows.where("not usable").select("vec_id", F.lit(0).cast("long"), "vec_id"))
    )


def _compared(distinct: DataFrame, bits: int, tables: int, threshold: float) -> DataFrame:
    """For each vector and cell: its links counted there and the lowest node it reaches there."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        powers = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            hashes = []
            for vector in batch.column("embedding"):
                values = np.asarray(vector.values, np.float64)
                size = len(values)
                if size not in planes:
                    planes[size] = np.random.default_rng([SEED, size]).standard_normal((tables * bits, size))
                signs = (planes[size] @ (values / np.abs(values).max()) > 0).reshape(tables, bits)
                hashes.append(signs @ powers)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hashes, pa.list_(pa.int64()))], [*batch.schema.names, "hashes"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks_of_cells(batches, "cell", 1):
            if len(table) < 2:
                continue
            node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            here = table["in_table"][0].as_py()
            vectors = np.array(table["embedding"].to_pylist(), np.float64)
            vectors /= np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            left, right = np.nonzero(np.triu(vectors @ vectors.T >= threshold, 1))
            if not len(left):
                continue
            hashes = np.array(table["hashes"].to_pylist())
            block = table["block"].to_numpy()
            # In a cell of two blocks only pairs across them count; each block has a cell of its own.
            meets = (block[left] != block[right]) | (block.min() == block.max())
            for earlier in range(here):
                meets &= hashes[left, earlier] != hashes[right, earlier]
            left, right = left[meets], right[meets]
            links = np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node))
            low = node[lowest_reachable(len(node), left, right)]
            rows = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[rows]), pa.array(links[rows].astype(np.int64)), pa.array(low[rows])], ["node", "links", "low"]
            )

    with_hashes = distinct.mapInArrow(hashed, StructType([*distinct.schema, StructField("hashes", ArrayType(LongType()))]))
    buckets = with_hashes.select("*", F.posexplode("hashes").alias("in_table", "hash")).withColumn("size", F.size("embedding"))
    dealt = deal_into_cells(buckets, ["label", "size", "in_table", "hash"], "node", BLOCK_ROWS)
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(compared, "node long, links long, low long")
