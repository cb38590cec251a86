"""How text filters act together, whatever order they are applied in.

A document fails any of five filters; the last fails copies of a text with a
smaller id.  Which document that is can change while files arrive, so they are
read as a stream, a few at a time.  State that is kept for every text holds the
smallest id so far and what the documents with it fail.  When a smaller id
arrives, what was counted for them is taken back and counted again as a copy.
Some hundreds of texts share a key of the state, as Python is called once per key.

What arrives in counters is small: documents by part of the corpus, by the set of
filters that they fail and by label.  Any order of the filters follows from these.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from enrolstat.session import new_work_dir
from enrolstat.streaming.feed_stream import single_file_source

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
# Texts that share a key of the state, on average, and files that share a store of it.
TEXTS_PER_KEY = 500
FILES_PER_STORE = 64
_SPACE = r"\x20\x09-\x0D"

# Bits of ``marks``: what a document fails, and its labels.
GOOD, TOXIC = 32, 64
_CHANGES = "part string, marks int, n long"
_STATE = "text_key array<binary>, doc_id array<long>, part array<string>, marks array<int>, n array<long>"


def failed_alone(text: Column) -> Column:
    """The filters A to D that a text fails, as bits 1, 2, 4 and 8.

    A: under 200 words; B: fewer than half of the words differ; C: capitals A-Z
    are over 3% of the characters; D: any of #$%&*| occurs.  A null counts as an
    empty text, which fails A only.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, f"[{_SPACE}]+"), lambda w: w != "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]+", ""))
    counts = F.struct(F.size(words).alias("words"), F.size(F.array_distinct(words)).alias("distinct"))
    conditions = [counts["words"] < 200, 100 * counts["distinct"] < 50 * counts["words"],
                  100 * capitals > 3 * F.char_length(text), F.rlike(text, F.lit("[#$%&*|]"))]
    return sum((c.cast("int") * (1 << k) for k, c in enumerate(conditions)), F.lit(0))


def _gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows that say the same of one text, as one row with their number.

    Of the copies that come together, those with the smallest id stay apart.  The
    others need no ids of their own any more: they are copies in any case.
    """
    for rows in frames:
        rows["n"] = 1
        if not rows["text_key"].is_unique:
            rows["first"] = rows["doc_id"] == rows.groupby("text_key")["doc_id"].transform("min")
            rows = rows.groupby(["state_key", "text_key", "first", "part", "marks"], as_index=False).agg(
                doc_id=("doc_id", "min"), n=("n", "sum"))
        yield rows[["state_key", "text_key", "doc_id", "part", "marks", "n"]]


def _settle(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What newly arrived documents change in the counters."""
    # For each text, the smallest id and the documents that have it, by part and marks.
    texts: dict[bytes, tuple[int, Counter]] = {}
    for text, doc_id, part, marks, n in zip(*state.get) if state.exists else ():
        texts.setdefault(text, (doc_id, Counter()))[1][part, marks] += n
    changes: Counter = Counter()
    for rows in frames:
        for text, doc_id, part, marks, n in zip(*(rows[c].tolist() for c in ("text_key", "doc_id", "part", "marks", "n"))):
            least, first = texts.get(text, (None, {}))
            if least is None or doc_id < least:
                for (p, m), before in first.items():
                    changes[p, m] -= before
                    changes[p, m | COPY] += before
                least, first = texts[text] = doc_id, Counter()
            if doc_id == least:
                first[part, marks] += n
                changes[part, marks] += n
            else:
                changes[part, marks | COPY] += n
    kept = [(text, least, *cell, n) for text, (least, first) in texts.items() for cell, n in first.items()]
    state.update(tuple(map(list, zip(*kept))))
    yield pd.DataFrame([(*cell, n) for cell, n in changes.items()], columns=["part", "marks", "n"])


def count_failures(spark: SparkSession, documents_path: str, labels: DataFrame, batches: int = 4) -> DataFrame:
    """Documents by part, ``failed`` (bits 1 to 16 for filters A to E), good and toxic.

    All files at ``documents_path`` (doc_id, text, lang) are read once, in about
    ``batches`` batches.  ``part`` is lang, with a null as empty text.  ``labels``
    (doc_id, quality, toxic) says which documents are good and which are toxic; of
    repeated labels, any 1 counts.  A document fails E if its text is that of one
    with a smaller id; a null id counts as the greatest.  Progress and counters lie
    in a new shared folder, and a batch that runs again replaces what it wrote.
    """
    home = new_work_dir(spark, "filter-audit")
    changes_dir = f"{home}/changes"
    table = spark.read.parquet(documents_path)
    files = len(table.inputFiles())
    session = _streaming_session(spark, files)
    (labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_id"))
     .agg((F.max(F.when(F.col("quality") == 1, GOOD).otherwise(0))
           + F.max(F.when(F.col("toxic") == 1, TOXIC).otherwise(0))).alias("labels"))
     .write.parquet(f"{home}/labels"))
    spark.createDataFrame([], _CHANGES).write.parquet(f"{changes_dir}/batch=-1")

    stream = (session.readStream.schema(table.schema)
              .option("maxFilesPerTrigger", max(1, math.ceil(files / batches)))
              .parquet(single_file_source(documents_path)))
    texts = stream.select(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("text_key"), "doc_id",
                          F.coalesce("lang", F.lit("")).alias("part"), failed_alone(F.col("text")).alias("failed"))
    rows = texts.join(session.read.parquet(f"{home}/labels"), F.col("doc_id") == F.col("_id"), "left").select(
        F.pmod(F.xxhash64("text_key"), F.lit(table.count() // TEXTS_PER_KEY + 1)).alias("state_key"), "text_key",
        F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("doc_id"), "part",
        (F.col("failed") + F.coalesce("labels", F.lit(0))).alias("marks"))
    changes = (rows.mapInPandas(_gathered, f"state_key long, text_key binary, doc_id long, {_CHANGES}").groupBy("state_key")
               .applyInPandasWithState(_settle, _CHANGES, _STATE, "update", GroupStateTimeout.NoTimeout))

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("part", "marks").agg(F.sum("n").alias("n"))
         .write.mode("overwrite").parquet(f"{changes_dir}/batch={batch_id}"))

    (changes.writeStream.outputMode("update").option("checkpointLocation", f"{home}/progress")
     .trigger(availableNow=True).foreachBatch(write).start().awaitTermination())
    found = spark.read.schema(f"{_CHANGES}, batch long").parquet(changes_dir)
    marks = F.col("marks")
    return found.groupBy("part", "marks").agg(F.sum("n").alias("n")).where("n > 0").select(
        "part", marks.bitwiseAND(GOOD - 1).alias("failed"), (marks.bitwiseAND(GOOD) > 0).alias("good"),
        (marks.bitwiseAND(TOXIC) > 0).alias("toxic"), "n")


def _streaming_session(spark: SparkSession, files: int) -> SparkSession:
    """A session of its own, in which the texts' state may exceed the memory.  It is
    spread over one store per core at least, and more for many files: a stream keeps
    their number, so it cannot be left to adaptive execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", max(spark.sparkContext.defaultParallelism, files // FILES_PER_STORE))
    state = "spark.sql.streaming.stateStore"
    session.conf.set(f"{state}.providerClass",
                     "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    for name, value in (("boundedMemoryUsage", "true"), ("changelogCheckpointing.enabled", "true"), ("allowFAllocate", "false")):
        session.conf.set(f"{state}.rocksdb.{name}", value)
    return session


def audit_orders(failures: DataFrame) -> DataFrame:
    """What each filter does at each place of each order of the five filters.

    ``failures`` is the result of ``count_failures``.  Per part, ``filter_order``
    (such as BADCE, applied left to right) and ``step``: documents ``kept`` after
    the step; ``removed`` by it; ``redundant``, failing its filter but gone before;
    ``unique_fails``, failing no other filter; ``good_lost`` and ``toxic_lost``
    among the removed; and ``shapley``, what its filter removes over all 120 orders.
    """
    steps = [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(k + 1).alias("step"),
                      F.lit(1 << FILTERS.index(name)).alias("own"),
                      F.lit(sum(1 << FILTERS.index(f) for f in order[:k])).alias("earlier"))
             for order in permutations(FILTERS) for k, name in enumerate(order)]
    cells = failures.groupBy("part", "failed").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")])
    fails, gone = F.col("failed").bitwiseAND(F.col("own")) > 0, F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def total(condition: Column, value: str, name: str) -> Column:
        return F.sum(F.when(condition, F.col(value)).otherwise(0)).alias(name)

    # A filter is the first to meet a document in an equal part of all orders of those it fails.
    orders = math.factorial(len(FILTERS))
    share = F.col("n") * F.expr(f"{orders} div greatest(bit_count(failed), 1)")
    return (cells.select("*", F.inline(F.array(*steps))).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone, "n", "kept"), total(fails & ~gone, "n", "removed"), total(fails & gone, "n", "redundant"),
        total(F.col("failed") == F.col("own"), "n", "unique_fails"),
        total(fails & ~gone, "good", "good_lost"), total(fails & ~gone, "toxic", "toxic_lost"),
        F.sum(F.when(fails, share).otherwise(0)).alias("shapley")))
