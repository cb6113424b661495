"""Token counts per document, by looking pre-tokens up instead of encoding texts.

Two tiers of lookup run inside the scan of the documents, so no pre-token is ever shuffled: a
table of the lengths of frequent pre-tokens is broadcast, and a pre-token that it lacks is encoded
once per worker and kept in that worker's cache. The vocabulary of a byte-pair encoder lists the
strings that its training text held most often, so the table is made of it; its size depends on
the tokenizer only.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import tokenizer as tok
from gridpulse.sources.tables import read_table


def frequent_lengths(content: str) -> dict[str, int]:
    """Token counts of the pre-tokens that the vocabulary holds."""
    tokenizer = tok.load(content)
    special = tok.added_strings(content)
    entries = [tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())]
    whole = [e for e in entries if e and "�" not in e and e not in special and tok.spaced_words(e) == [e]]
    return {e: len(x.ids) for e, x in zip(whole, tokenizer.encode_batch(whole, add_special_tokens=False))}


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id, text``).

    ``n_tokens`` is what the tokenizers library gives for the whole text without begin, end or
    other added tokens. A null or empty text has no bytes and no tokens; rows with a null or
    repeated id are counted like any other. Other columns are not read.
    """
    spark = docs.sparkSession
    content = tok.read_tokenizer(tokenizer_file)
    by_words = tok.splits_before_spaces(content)
    shared = spark.sparkContext.broadcast((content, frequent_lengths(content) if by_words else {}))
    special = tok.added_strings(content)

    def count(batches):
        content, frequent = shared.value
        tokenizer = tok.load(content)

        def length(text):
            return len(tokenizer.encode(text, add_special_tokens=False))

        rare = tok.worker_lengths(content)

        def n_tokens(text):
            if not text:
                return 0
            if not by_words or any(s in text for s in special):
                return length(text)
            return sum(frequent.get(p) or rare[p] for p in tok.spaced_words(text))

        for batch in batches:
            texts = batch.column("text")
            counts = pa.array((n_tokens(t.as_py()) for t in texts), pa.int64())
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, counts], ["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document under the byte-level vocabulary, and which exceed 512 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return token_counts(read_table(spark, tables_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"))
