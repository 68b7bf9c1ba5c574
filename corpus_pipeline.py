"""From crawled documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder of the landed tables); its result is written before
the next one reads it.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from media_pulse.llm import decontamination, jaccard_join, kernel_quality, line_runs, packing, queries
from media_pulse.session import new_work_dir

# Near copies in training data: sets of five-word shingles that are 80 % alike.
COPY_WORDS = 5
COPY_SIMILARITY = 80


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = queries.quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return kernel_quality.score_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Delete later copies of line runs that repeat, and documents that consist of nothing else."""
    return line_runs.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.first_of_each_group(docs, words=COPY_WORDS, similarity=COPY_SIMILARITY)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.where(decontamination.is_contaminated()).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into training sequences, next to similar documents."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_similar_documents),
    ("benchmark decontamination", drop_contaminated_documents),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
