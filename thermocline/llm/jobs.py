"""Corpus jobs: each applies one operator to a whole table of ``folder``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermocline.llm.bpe import encode_documents
from thermocline.llm.decontamination import find_contamination
from thermocline.llm.language_model import score_documents
from thermocline.llm.lexical_search import best_documents
from thermocline.llm.license_scan import NAMES, scan_licenses
from thermocline.llm.main_text import extract_main_text
from thermocline.llm.near_duplicates import near_duplicate_classes
from thermocline.llm.packing import pack_documents
from thermocline.llm.quality import fit_quality, quality_score
from thermocline.llm.secret_scan import ACCESS, ASSIGN, HEX, find_secrets
from thermocline.llm.tables import corpus_table
from thermocline.llm.vector_search import nearest_by_inner_product

#: A document scoring less than this is of bad quality.
LEAST_QUALITY = 0.3


def fold(parts: int):
    """A stable fold number of each document, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def best_matching_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, by the
    inner product of components in units of 1/256.  Vectors with a null or
    non-finite component take no part."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    vectors = corpus_table(spark, folder, "embeddings").select(
        "vec_id", F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))).alias("vector"))
    return nearest_by_inner_product(vectors, F.col("vec_id") % 50 == 0)


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or states: number and first and last
    place of plain licence names, their labels, all labels, and the share of the
    best-matching statement."""
    def labels(places):
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p.label))), ",")

    named = F.filter("places", lambda p: p.key.isin([s.key for s in NAMES]))
    found = scan_licenses(corpus_table(spark, folder, "documents")).withColumn("named", named)
    starts = F.transform("named", lambda p: p.start)
    return found.select("doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels("named").alias("base_labels"), labels("places").alias("labels"),
                        F.coalesce(F.array_max(F.transform("places", lambda p: p.share)), F.lit(0.0)).alias("score"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document packed into training sequences of 2048 tokens."""
    return pack_documents(corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(corpus_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_main_text(corpus_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in documents, edited ones included."""
    return find_contamination(corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "benchmark"))


def secrets_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: numbers by kind, a digest of the spans of the
    base kinds, and all spans as kind:start:end."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def of_kinds(*kinds):
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    base = [ASSIGN.kind, ACCESS.kind, HEX.kind]
    found = find_secrets(corpus_table(spark, folder, "documents"))
    # a helper row keeps the scan from running once for each column
    return found.select("doc_id", F.explode(F.array("spans")).alias("spans")).select(
        "doc_id",
        *[F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(of_kinds(*base)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document from a model that learns from the labels
    of all folds but 0 of 5."""
    docs, labels = corpus_table(spark, folder, "documents"), corpus_table(spark, folder, "labels")
    score = quality_score(F.col("text"), fit_quality(docs, labels.where(fold(5) != 0)))
    return docs.select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under models learnt from the others'
    folds; fold 2 of 7 is held out."""
    return score_documents(corpus_table(spark, folder, "documents"), fold(7) == 2)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number of token ids of every document, a digest of them, and a digest of the
    text that they decode to."""
    ids = encode_documents(corpus_table(spark, folder, "documents"), read_back=True)
    return ids.select("doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return best_documents(corpus_table(spark, folder, "benchmark"), corpus_table(spark, folder, "documents"))
