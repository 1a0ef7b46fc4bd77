"""From raw documents to packed training sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the corpus tables, and returns a table that is written and read again
before the next stage.  All but the last keep the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.decontamination import without_passages
from thermocline.llm.jobs import LEAST_QUALITY
from thermocline.llm.near_duplicates import near_duplicate_classes
from thermocline.llm.packing import pack_documents
from thermocline.llm.quality import fit_quality, quality_score
from thermocline.llm.secret_scan import redacted
from thermocline.llm.tables import corpus_table, written


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines look like those of badly rated ones."""
    model = fit_quality(docs, corpus_table(spark, folder, "labels"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each class.  Of rows repeated
    under one id one stays; rows without an id all do."""
    classes = near_duplicate_classes(docs)
    kept = classes.where(F.col("doc_id") == F.col("class_id")).select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return without_passages(docs, corpus_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; every document stays."""
    return docs.withColumn("text", redacted(F.col("text"))).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    table = corpus_table(spark, folder, "documents")
    for name, stage in STAGES:
        table = written(stage(spark, table, folder), name)
    return table
