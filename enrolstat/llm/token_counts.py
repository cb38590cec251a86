"""Token counts of texts, without tokenizing what is known to be one token."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolstat.llm.tokens import encoded, whole_words, word_tokens


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each text, exactly as the tokenizer gives them.

    The tokenizer is a ``.json`` file of the ``tokenizers`` library with
    byte-level merges, at a path that every executor has.  Which vocabulary
    strings encode alone as one token is proven once, beforehand; words among
    them are counted at sight and only the others are merged.  No tokens are
    added; special strings inside a text count as one token each.  A null or
    empty text has 0 tokens.
    """
    proven = whole_words(tokenizer_path)

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        known = word_tokens(tokenizer_path, proven)
        before = len(known.line_break)
        return pa.array([(sum(map(len, ids)) - before) // 4 for ids in encoded(texts, known)],
                        pa.int64())

    return tokens(text)


def token_counts(documents: DataFrame, tokenizer_path: str, limit: int = 1024) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): bytes, tokens, and whether there
    are more than ``limit`` tokens.  Other columns are ignored."""
    return (documents.select("doc_id", "text")
            .withColumn("n_tokens", count_tokens(F.col("text"), tokenizer_path))
            .select("doc_id",
                    F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
