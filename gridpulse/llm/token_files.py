"""Token-id tables: encoded documents as Parquet files that can be read in parts.

Each row is one document: its id, where its tokens start in the file, how many there are, and the
ids as a list column. Token ids repeat, so they are dictionary encoded; ids and positions ascend, so
they are delta encoded. Small row groups and pages with an index let a reader fetch some documents, or the
metadata without any token, and skip the rest.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm import tokenizer as tok
from gridpulse.session import new_run_dir
from gridpulse.sources.tables import read_table

ROW_GROUP_BYTES = 32 * 1024 * 1024
PAGE_ROWS = 1000
PART_BYTES = 4 * 1024 * 1024
ASCENDING = ("doc_id", "first", "n_tokens")

SCHEMA = "part int, doc_id long, first long, n_tokens long, ids array<int>"


def parts_of(batches):
    """The ids and texts of the batches in turn, about ``PART_BYTES`` of whole texts at a time; null texts are empty."""
    for batch in batches:
        texts = pc.fill_null(batch.column("text"), "")
        part = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // PART_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                yield batch.column("doc_id")[a:b], texts[a:b]


def encode_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """The rows of a token table, partition by partition in ascending ``doc_id`` order.

    ``part`` is the partition and ``first`` the number of ids before the document in it. A null or
    empty text has only the end id. Rows with a null id come first; rows that share an id are
    ordered by text.
    """
    content = tok.read_tokenizer(tokenizer_file)
    shared = docs.sparkSession.sparkContext.broadcast(content)
    apart = [*tok.added_strings(content), *tok.ONLY_PYTHON_SPACE]
    by_words = tok.drops_spaces(tok.load(content))

    def encode(batches):
        tokenizer = tok.load(shared.value)
        part = TaskContext.get().partitionId()
        end = np.int32(end_id).tobytes()
        first = 0

        def as_bytes(text):
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

        pieces = tok.worker_ids(shared.value)

        for doc_ids, texts in parts_of(batches):
            encoded = tok.encode_words(texts, pieces) if by_words else [b""] * len(texts)
            for i, text in enumerate(texts.to_pylist()):
                if not by_words or any(s in text for s in apart):
                    encoded[i] = as_bytes(text)
            counts = np.array([len(e) // 4 + 1 for e in encoded], np.int64)
            ends = np.cumsum(counts)
            values = np.frombuffer(end.join([*encoded, b""]), np.int32)
            lists = pa.LargeListArray.from_arrays(np.append(0, ends), pa.array(values))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(len(counts), part, np.int32)),
                    doc_ids,
                    pa.array(first + ends - counts),
                    pa.array(counts),
                    lists.cast(pa.list_(pa.int32())),
                ],
                ["part", "doc_id", "first", "n_tokens", "ids"],
            )
            first += int(counts.sum())

    return (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(encode, SCHEMA)
    )


def write_token_table(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = 1) -> None:
    """Encode ``docs`` (``doc_id, text``) and write the token table to the new folder ``path``."""
    writer = (
        encode_documents(docs, tokenizer_file, end_id)
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "PARQUET_2_0")
        .option("parquet.block.size", ROW_GROUP_BYTES)
        .option("parquet.page.row.count.limit", PAGE_ROWS)
    )
    for column in ASCENDING:
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``; ``start`` counts the ids of all documents before."""
    rows = spark.read.schema(SCHEMA).parquet(path)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    offsets = (
        rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.sum("n").over(earlier).alias("before"))
    )
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("first") + F.coalesce("before", F.lit(0))).alias("start"), "n_tokens", "ids"
    )


def ids_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by the unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum(batches):
        for batch in batches:
            lists = batch.column("ids")
            values = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            borders = lists.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(borders[:-1], borders[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_table(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token table of all documents, read it back and return a checksum per document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    path = new_run_dir(spark, "tokens")
    write_token_table(read_table(spark, tables_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"), path)
    return ids_checksum(read_token_table(spark, path))
