"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept, as
``(spark, documents, data_dir)``; ``data_dir`` holds the tables with labels and
benchmark items.  All but the last return documents again.  ``run`` writes each
stage's result to the shared checkpoint folder before the next one reads it, so
a lost executor costs part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrolstat.llm import for_texts, jobs
from enrolstat.llm.decontamination import benchmark_overlaps
from enrolstat.llm.disclosure import sanitise
from enrolstat.llm.jaccard_join import one_of_each_group
from enrolstat.llm.packing import pack_documents
from enrolstat.llm.perplexity import assess_quality
from enrolstat.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents whose perplexity is unlike that of good text."""
    return assess_quality(docs, jobs.trusted_ids(spark, data_dir)).where("keep").select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    for_texts(spark)
    return one_of_each_group(docs)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Without the documents that give away half of a benchmark item or more."""
    benchmark = for_texts(spark).read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(benchmark_overlaps(F.col("text"), benchmark)) == 0)


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """With personal data, and what would disclose it, taken out of the texts."""
    return sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    for_texts(spark)
    return pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_copy),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("personal data", remove_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
