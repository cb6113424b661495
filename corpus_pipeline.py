"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept and returns documents with the same columns; the last
returns token ids. ``run`` writes every stage's result to the shared folder before the next reads it. Tables that a
stage needs on the way are deleted when a later one begins, unless its documents are still read from them.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm import language_id, minhash_dedup, passage_dedup, source_mix, subword_pieces
from gridpulse.session import checkpointed, drop_tables, recorded_tables
from gridpulse.sources.tables import read_table


def drop_unreadable(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a letter. A missing ``lang`` is filled in if there are labels to learn from."""
    samples = language_id.labelled_sample(docs, F.lit(True))
    found = language_id.identify(docs, samples, tuple(docs.columns))
    filled = F.coalesce("row.lang", F.nullif("lang_pred", F.lit(language_id.UNDETERMINED))).alias("lang")
    columns = [filled if c == "lang" else F.col(f"row.{c}") for c in docs.columns]
    return found.where(F.col("row.text").rlike(r"\p{L}")).select(columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80 percent of its five-word shingles: the one of the smallest id.

    Rows are told apart by a key of their own, so ids may be missing or stand twice. A row with an id goes before
    one without.
    """
    # written once, as the keys would differ when computed again
    keyed = checkpointed(docs.select(F.monotonically_increasing_id().alias("key"), F.struct(*docs.columns).alias("row")))
    found = minhash_dedup.near_duplicates(keyed.select(F.col("key").alias("doc_id"), F.col("row.text").alias("text")))
    ids = keyed.select("key", F.col("row.doc_id").alias("id"))
    grouped = checkpointed(found.select(F.col("doc_id").alias("key"), "component_id").join(ids, "key"))
    stays = F.min(F.struct(F.isnull("id").alias("missing"), "id", "key"))["key"].alias("stays")
    several = grouped.groupBy("component_id").agg(stays, F.count("*").alias("n")).where("n > 1")
    gone = grouped.join(several, "component_id").where("key != stays").select("key")
    return keyed.join(gone, "key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand earlier; documents left without a word go."""
    return passage_dedup.cut_repeats(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for."""
    return source_mix.mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with its source and language."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return subword_pieces.encode_pieces(docs, model, ("source", "lang"))


_on_the_way: list[str] = []  # tables of the stages so far


def tidy(stage):
    """The stage, with the intermediate tables of earlier ones deleted before it begins."""

    @functools.wraps(stage)
    def begin(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        drop_tables(_on_the_way, unless_read_by=docs)
        with recorded_tables(_on_the_way):
            return stage(spark, docs, sf_dir)

    return begin


STAGES = [
    ("language", tidy(drop_unreadable)),
    ("near duplicates", tidy(drop_near_duplicates)),
    ("repeated passages", tidy(cut_repeated_passages)),
    ("source mix", tidy(mix)),
    ("token ids", tidy(encode)),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return docs
