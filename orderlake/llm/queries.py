"""Ready-to-run text jobs: functions of (spark, tables_dir) over the whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import (
    alignment, bpe, embedding_dedup, language, line_dedup, packing, passage_quality, quality, resampling, simhash, toxicity, url_filter, warc,
)
from orderlake.llm.common import read_table

#: URL rules: a verdict and a host (with all subdomains) with the start of a path.
URL_RULES = [
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
]
#: A text is toxic from this probability on.
TOXIC_FROM = 0.5


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file, that of the byte-level BPE by default, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return url_filter.filtered_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def check_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold every document against the quality rules."""
    base = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"
    return quality.quality_checked(read_table(spark, tables_dir, "documents"), base=base)


def dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document before and after repeated ones go, and a digest of what is left."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    marks = line_dedup.repeated_lines(docs)
    lines = F.octet_length("text") - F.octet_length(F.replace(F.col("text"), F.lit("\n"), F.lit(""))) + 1
    counted = docs.withColumn("n_lines", lines.cast("long"))
    cut = line_dedup.without_repeated_lines(counted, marks, n_dropped="n_dropped")
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train_languages(docs.where(~held_out))
    found = language.identified(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def dedup_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors, of which the one with the smallest id is kept."""
    groups = embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC bundles and read the records back."""
    folder = warc.new_archive_folder(spark)
    index = warc.write_archives(read_table(spark, tables_dir, "pages"), folder)
    return warc.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_and_toxicity_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled documents with the categories of the toxicity chain as 0/1 columns."""
    labels = read_table(spark, tables_dir, "labels")
    return labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of low quality and then, knowing this, that it is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    labels = quality_and_toxicity_labels(spark, tables_dir)
    scores = toxicity.toxicity(docs, toxicity.train_chain(docs, labels, ["low_quality", "toxic"]))
    toxic = F.col("toxic") >= TOXIC_FROM
    return scores.select("doc_id", "low_quality", F.col("toxic").alias("score"), toxic.alias("toxic"), (~toxic).alias("kept"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests of both."""
    ids = bpe.encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return bpe.decode_ids(ids, tokenizer_file()).select(
        "doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def dedup_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into training sequences; a digest of the ids of each piece."""
    pieces = packing.packed(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the documents by how much they look like the benchmark's texts."""
    return resampling.resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align byte-level and sentencepiece tokens on every document; a digest of the groups, and corpus-wide link counts."""
    docs = read_table(spark, tables_dir, "documents")
    aligned = alignment.aligned_texts(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.with_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality, learned from two thirds of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = passage_quality.train_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), passage_quality.quality_of(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
