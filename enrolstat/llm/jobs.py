"""The training-data jobs over a folder of Parquet tables.

Each job reads the tables it needs from ``<data_dir>/<table>.parquet``.  Those
that tokenize read a tokenizer file in the folder that the environment variable
TOKENIZER_DIR names, which every executor must have at the same path.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolstat.llm import for_texts
from enrolstat.llm.decontamination import contaminated_documents
from enrolstat.llm.disclosure import disclosure_report
from enrolstat.llm.filter_audit import audit_orders, count_failures
from enrolstat.llm.jaccard_join import similar_documents
from enrolstat.llm.language import fit_language_model, predict_language
from enrolstat.llm.neighbours import nearest_neighbours
from enrolstat.llm.packing import pack_documents
from enrolstat.llm.perplexity import assess_quality
from enrolstat.llm.perspectives import rotate_perspectives
from enrolstat.llm.source_mix import mix_sources
from enrolstat.llm.token_counts import token_counts
from enrolstat.llm.toxicity import expected_severity, fit_severity_model
from enrolstat.llm.vector_codes import encode_vectors, fit_codebooks
from enrolstat.operators.joins import broadcast_if_small
from enrolstat.session import materialize

# Labelled documents of each grade that the severity model is fitted to.
GRADE_SAMPLE = 4000
# Expected grade from which a document is reported as toxic.
TOXIC_FROM = 0.25


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return for_texts(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.  A quarter of the documents is held
    out from learning, by a checksum of doc_id, to measure accuracy on."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_language_model(documents.where(~held_out))
    return (documents.select("doc_id", held_out.alias("held_out"), predict_language(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", "found.*"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which have more than 1024 tokens."""
    return token_counts(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as training text from each participant's side."""
    return rotate_perspectives(_table(spark, data_dir, "conversations"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding."""
    return nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good, and
    whether it stays within what is usual for its language."""
    documents = _table(spark, data_dir, "documents")
    return (assess_quality(documents, trusted_ids(spark, data_dir))
            .select("doc_id", "lang", "log_perplexity", "keep"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold at least half of a benchmark item, with the items."""
    return contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_disclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document and the words that disclose it."""
    return disclosure_report(_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and which are toxic.  The grades are
    those of the labels, of which a sample of each is learned from."""
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("grade")).where("grade IS NOT NULL")
    found = {r["grade"]: r["n"] for r in labels.groupBy("grade").agg(F.count("*").alias("n")).collect()}
    share = F.create_map(*[F.lit(x) for grade, n in found.items() for x in (grade, min(1.0, GRADE_SAMPLE / n))]) \
        if found else F.lit(None)
    sample = labels.where(F.crc32(F.col("doc_id").cast("string")) / float(1 << 32) < share[F.col("grade")]) if found else labels
    model = fit_severity_model(documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    return (documents.select("doc_id", expected_severity(F.col("text"), model).alias("expected_severity"))
            .withColumn("toxic", F.col("expected_severity") >= TOXIC_FROM))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, whatever the way there."""
    return similar_documents(_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document go into a mix of the sources."""
    return mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with their errors, those of all with the
    same label, and a checksum of the codebooks."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors)
    if books is None:
        return vectors.where("false").select("vec_id", F.lit("").alias("code"), *[F.lit(0).cast("long").alias(c) for c in (
            "error", "label_error")], F.lit("").alias("codebooks_sha256"))
    coded = materialize(encode_vectors(vectors, books), "vector-codes")
    longest = F.lit((1 << 63) - 1)
    labels = coded.groupBy(F.col("label").alias("_label")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), longest).cast("long").alias("label_error"))
    numbers = ",".join(str(x) for part in books.parts for x in part.ravel())
    return coded.join(broadcast_if_small(labels), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each language in each of their orders."""
    return audit_orders(count_failures(spark, f"{data_dir}/documents.parquet", _table(spark, data_dir, "labels")))
