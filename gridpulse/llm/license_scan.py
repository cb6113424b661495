"""Find license phrases and notices in texts by diagonal voting.

Every run of two words is hashed and joined with the runs of the templates. A hit at word ``i`` of a
document and word ``j`` of a template votes for the diagonal ``i - j``, the place where the template
would begin. A phrase stands where one diagonal has a vote from each of its runs. A notice may have words added
or left out, which moves the rest of it to a neighbouring diagonal, so the votes of neighbours are put
together. Such a span is then read in order: words of the notice that follow one another count for it, words that stand
between them count against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.session import checkpointed
from gridpulse.sources.tables import read_table

# Phrases that name a license; each must stand word for word.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Notices that name or grant a license; most of their words must stand in order.
NOTICES = {
    "licensed under cc by": "cc",
    "creative commons attribution": "cc",
    "released under the mit license": "mit",
    "licensed under the apache license version 2 0": "apache",
    "licensed under the gnu general public license version": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
}

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN_WORDS = 2
# Diagonals this close may belong to one notice; the share of its words that must stand in order.
MAX_SHIFT = 2
MIN_COVERAGE = 0.75


def text_words(text: Column) -> Column:
    """Words of a text with A-Z in lower case: ASCII letters and digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD), "")


def runs(words: Column, length: int = RUN_WORDS) -> Column:
    """Hashes of all runs of ``length`` words, by their first word."""
    joined = F.transform(words, lambda w, i: F.xxhash64(w, *(F.get(words, i + k) for k in range(1, length))))
    return F.slice(joined, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(0)))


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """``run, template, label, exact, at, runs, covered`` for each run of each template.

    In notices, runs of short words only, such as ``of the``, stand in every text and don't vote. ``covered`` is the
    number of words in the runs that do.
    """
    rows = [
        F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
        for templates, exact in ((phrases, True), (notices, False))
        for text, label in templates.items()
    ]
    hashed = (
        spark.range(1)
        .select(F.inline(F.array(*rows)))
        .withColumn("words", F.split("template", " "))
        .select("*", F.posexplode(F.transform(F.array("words"), lambda w: runs(w))[0]).alias("at", "run"))
        .where("exact or length(words[at]) > 3 or length(words[at + 1]) > 3")
    )
    of_template = Window.partitionBy("template", "exact")
    places = F.flatten(F.transform(F.collect_set("at").over(of_template), lambda at: F.array(at, at + 1)))
    return (
        hashed.withColumn("runs", F.count("*").over(of_template))
        .withColumn("covered", F.size(F.array_distinct(places)))
        .drop("words")
    )


def words_in_order(votes: Column, covered: Column) -> Column:
    """The largest part of a notice's words that stands in order somewhere among ``votes`` (``position, at``).

    Each word that a text adds between them takes one away. A vote only follows votes that are near enough
    to reach ``MIN_COVERAGE`` with it, so long texts full of a notice's words take no longer for each.
    """

    def gain(last, vote):
        ahead, moved = vote["at"] - last["at"], vote["position"] - last["position"]
        follows = (ahead > 0) & (moved > 0)
        words = F.least(ahead, moved, F.lit(RUN_WORDS)) - F.greatest(moved - ahead, F.lit(0))
        return F.when(follows, last["words"] + words).otherwise(RUN_WORDS)

    def read(state, vote):
        near = F.filter(state["near"], lambda last: vote["position"] - last["position"] <= 2 * covered)
        words = F.array_max(F.concat(F.array(F.lit(RUN_WORDS)), F.transform(near, lambda last: gain(last, vote).cast("int"))))
        return F.transform(
            F.array(F.struct(near.alias("near"), words.alias("words"))),
            lambda x: F.struct(
                F.concat(
                    x["near"],
                    F.array(F.struct(vote["position"].alias("position"), vote["at"].alias("at"), x["words"].alias("words"))),
                ).alias("near"),
                F.greatest(state["most"], x["words"]).alias("most"),
            ),
        )[0]

    none = F.expr("cast(array() as array<struct<position: int, at: int, words: int>>)")
    start = F.struct(none.alias("near"), F.lit(0).alias("most"))
    return F.aggregate(F.array_sort(votes), start, read, lambda state: state["most"] / covered)


def license_places(docs: DataFrame, phrases=None, notices=None) -> DataFrame:
    """``doc_id, text_hash, label, exact, start, coverage`` for each place of a phrase or notice."""
    templates = template_runs(docs.sparkSession, phrases or PHRASES, notices or NOTICES)
    hashed = docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.posexplode(F.transform(F.array(text_words(F.col("text"))), lambda w: runs(w))[0]).alias("position", "run"),
    )
    votes = checkpointed(
        hashed.join(F.broadcast(templates), "run")  # one row per run of a template
        .groupBy(
            *("doc_id", "text_hash", "template", "label", "exact", "runs", "covered"),
            (F.col("position") - F.col("at")).alias("diagonal"),
        )
        .agg(F.collect_set("at").alias("ats"))
    )
    exact = votes.where("exact and size(ats) = runs").withColumn("coverage", F.lit(1.0))
    near = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(near) > MAX_SHIFT, F.lit(True))
    diagonal = F.col("diagonal")
    on_diagonal = F.transform("ats", lambda at: F.struct((diagonal + at).alias("position"), at.alias("at")))
    merged = (
        votes.where("not exact")
        .withColumn("apart", apart.cast("int"))
        .withColumn("group", F.sum("apart").over(near))
        .withColumn("votes", on_diagonal)
        .groupBy("doc_id", "text_hash", "template", "label", "exact", "runs", "covered", "group")
        .agg(F.min("diagonal").alias("diagonal"), F.flatten(F.collect_list("votes")).alias("votes"))
        # a changed word takes two runs, so half of them are enough to look closer
        .where(F.size(F.array_distinct("votes.at")) * 2 >= F.col("runs"))
        .withColumn("coverage", words_in_order(F.col("votes"), F.col("covered")))
        .where(F.col("coverage") >= MIN_COVERAGE)
    )
    columns = ["doc_id", "text_hash", "label", "exact", F.col("diagonal").alias("start"), "coverage"]
    return exact.select(columns).unionByName(merged.select(columns))


def scan_licenses(docs: DataFrame, phrases=None, notices=None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id, text``) with the licenses that its whole text names.

    ``n_base`` counts the places of phrases, ``first_word`` and ``last_word`` are the smallest and
    largest word where one begins, ``labels`` adds what notices show, ``score`` is the largest coverage.
    A null or empty text has no words and no labels. Repeated rows get equal results. Very long texts are read whole.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = (
        license_places(read, phrases, notices)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.count_if("exact").alias("n_base"),
            F.min(F.when(F.col("exact"), F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(F.col("exact"), F.col("start"))).cast("long").alias("last_word"),
            F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
            F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
            F.max("coverage").alias("score"),
        )
    )
    word = "[^" + NOT_WORD[1:]
    sizes = read.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.regexp_count(F.translate("text", UPPER, LOWER), F.lit(word)).alias("n")
    )
    same = F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d.text_hash") == F.col("f.text_hash"))
    return (
        sizes.alias("d")
        .join(found.alias("f"), same, "left")
        .select(
            "d.doc_id",
            F.col("n").cast("long").alias("n_words"),
            F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
            "first_word",
            "last_word",
            F.coalesce("base_labels", F.lit("")).alias("base_labels"),
            F.coalesce("labels", F.lit("")).alias("labels"),
            F.coalesce("score", F.lit(0.0)).alias("score"),
        )
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and notices in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


# Phrase places alone, stated in SQL; the labels of notices have no exact statement.
LICENSE_PHRASES_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM documents
), places AS (
    SELECT doc_id, w, unnest(range(1, len(w) + 1)) AS i FROM words
), hits AS (
    SELECT doc_id, i - 1 AS start, CASE
        WHEN w[i] = 'mit' AND w[i + 1] = 'license' THEN 'mit'
        WHEN w[i] = 'apache' AND w[i + 1] = 'license' THEN 'apache'
        WHEN w[i] = 'general' AND w[i + 1] = 'public' AND w[i + 2] = 'license' THEN 'gpl' END AS label
    FROM places
)
SELECT doc_id, len(w) AS n_words, count(label) AS n_base,
    min(start) FILTER (label IS NOT NULL) AS first_word, max(start) FILTER (label IS NOT NULL) AS last_word,
    coalesce(array_to_string(list_sort(list(DISTINCT label) FILTER (label IS NOT NULL)), ','), '') AS base_labels
FROM words LEFT JOIN hits USING (doc_id) GROUP BY doc_id, w
"""
