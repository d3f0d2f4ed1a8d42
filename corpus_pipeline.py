"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import language, line_dedup, packing, simhash, toxicity
from orderlake.llm.common import read_table, stored
from orderlake.llm.queries import TOXIC_FROM, quality_and_toxicity_labels, tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the toxicity chain finds toxic."""
    labels = quality_and_toxicity_labels(spark, tables_dir)
    chain = toxicity.train_chain(docs, labels, ["low_quality", "toxic"])
    return docs.where(toxicity.toxicity_of(F.col("text"), chain)["toxic"] < TOXIC_FROM)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents in no known language: null texts and texts without letters.

    ``lang`` stays as it came.  Without any labelled document nothing can be
    told apart, and only texts without letters go.
    """
    model = language.train_languages(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(F.col("text"), model)["lang_pred"] != language.UNKNOWN)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out lines that a document with a larger id holds too; ``n_chars`` follows the text."""
    cut = line_dedup.without_repeated_lines(docs, line_dedup.repeated_lines(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id.

    Rows are numbered first, so of rows with equal ids, or of a group without
    any id, one stays too.  Rows whose texts differ stay even if their ids are equal.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered-documents")
    texts = rows.select("row", "doc.text")
    groups = simhash.near_duplicates(texts, "row", shingle_words=3, radius=2).select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component_id").agg(F.min_by("row", order).alias("row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences for training, as pieces of documents with their ids."""
    return packing.packed(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, writing each result before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
