"""The operators applied to the landed tables, one function for each query."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.llm import (collocations, decontamination, jaccard_join, kernel_quality, line_runs, packing,
                             paragraph_dedup, rule_lists, signature_join, site_tree, token_alignment,
                             token_counts)
from media_pulse.session import checkpointed


def tokenizer_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_file() -> str:
    """The SentencePiece model in that folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component under 90 % similarity of three-word shingles."""
    return jaccard_join.jaccard_groups(_table(spark, folder, "documents"))


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and byte-level BPE tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file())


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the benchmark items found in it."""
    found = decontamination.find_contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"))


def repeated_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that belongs to a later copy of a repeated run of lines, with the words of that run."""
    return line_runs.repeated_lines(_table(spark, folder, "documents")).withColumnRenamed("key", "doc_id")


def repeated_document_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Every paragraph that has a near copy, with the first of its cluster."""
    return paragraph_dedup.repeated_paragraphs(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document in its training sequence."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _held_out() -> Column:
    """The third of all documents whose labels are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def quality_model(docs: DataFrame, labels: DataFrame) -> kernel_quality.QualityModel:
    """A model fitted on the labelled documents that are not held out."""
    known = labels.where(~_held_out()).select("doc_id", F.col("quality").alias("label"))
    return kernel_quality.train_quality(docs.select("doc_id", "text").join(kernel_quality.bounded_labels(known), "doc_id"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score."""
    docs = _table(spark, folder, "documents")
    scored = kernel_quality.score_quality(docs, quality_model(docs, _table(spark, folder, "labels")), columns=["doc_id"])
    return scored.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def documents_by_learned_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics, and whether the base rules and the learned ones keep it."""
    found = checkpointed(rule_lists.document_statistics(_table(spark, folder, "documents")))
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    rules = rule_lists.learn_rules(found.where(~rule_lists.fails_base()).join(labels, "doc_id"))
    failed = rule_lists.fails_base()
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & rule_lists.verdict(rules)).alias("kept"))


def article_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text."""
    return site_tree.main_text(_table(spark, folder, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's component under 80 % similarity of four-word shingles."""
    return signature_join.near_copies(_table(spark, folder, "documents"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens under two tokenizers, cut into corresponding groups."""
    found = token_alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_file(), piece_file())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.top_collocations(_table(spark, folder, "documents"))
