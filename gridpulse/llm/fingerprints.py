"""Document fingerprints: every shingle hash below a fraction of the hash range.

The fraction is the same for all but short documents, so a fingerprint grows with its document. Short ones keep a
larger fraction, or near copies of a few words could have no hash in common. What a larger fraction keeps below a
smaller one is what the smaller keeps, so two fingerprints are compared at the smaller of both. That makes
fingerprints mergeable (the fingerprint of a collection is the union of its documents' at their smallest
fraction) and lets a short document be found inside a long one, which sketches of fixed size do not allow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.session import checkpointed
from gridpulse.sources.tables import read_table

SHINGLE_WORDS = 5
# One in KEPT_ONE_IN shingle hashes is kept, a power of two; a smaller one where fewer than about LEAST_KEPT would be left.
KEPT_ONE_IN = 8
LEAST_KEPT = 16


def _below(x: Column, one_in: Column) -> Column:
    """Whether a hash, read without sign, lies in the first ``1 / one_in`` of the range."""
    return F.shiftrightunsigned(x, 1) <= F.call_function("div", F.lit((1 << 63) - 1), one_in)


def sketch(text: Column, words: int = SHINGLE_WORDS, one_in: int = KEPT_ONE_IN) -> Column:
    """``one_in, hashes``: the fraction kept and the sorted distinct hashes below it of all runs of ``words`` words.

    A text with fewer words counts as one run; a null text is empty.
    """
    hashes = F.transform(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: F.xxhash64(w))
    fractions = [1 << k for k in range(one_in.bit_length())]

    def runs(h):
        run = F.transform(h, lambda x, i: F.xxhash64(x, *(F.get(h, i + k) for k in range(1, words))))
        return F.slice(run, F.lit(1), F.greatest(F.size(h) - (words - 1), F.lit(1)))

    def kept(run):
        share = F.greatest(F.lit(1), *(F.when(F.size(run) >= k * LEAST_KEPT, k) for k in fractions))
        return F.struct(share.alias("one_in"), F.array_sort(F.filter(run, lambda x: _below(x, share))).alias("hashes"))

    different = F.transform(F.array(hashes), lambda h: F.array_distinct(runs(h)))
    return F.transform(different, kept)[0]


def as_text(a: Column, text: Column) -> Column:
    """The fingerprint as a string: a hash of the whole text, one in how many is kept, then the kept shingle hashes."""
    return F.concat_ws(" ", F.hex(F.xxhash64(text)), a["one_in"].cast("string"), F.transform(a["hashes"], lambda h: F.hex(h)))


def _comparable(a: Column, b: Column) -> tuple[Column, Column]:
    """The hashes of both sketches at the smaller fraction of the two."""
    one_in = F.greatest(a["one_in"], b["one_in"])
    return tuple(F.filter(x["hashes"], lambda h: _below(h, one_in)) for x in (a, b))


def likeness(a: Column, b: Column, same_text: Column) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1.

    Equal texts give 1. For two short texts, which keep all hashes, the share is exact.
    """
    a, b = _comparable(a, b)
    shared = F.size(F.array_intersect(a, b))
    return F.when(same_text, 1.0).otherwise(F.coalesce(shared / F.nullif(F.size(a) + F.size(b) - shared, F.lit(0)), F.lit(0.0)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` has too; null when ``a`` has none at the fraction of ``b``."""
    a, b = _comparable(a, b)
    return F.size(F.array_intersect(a, b)) / F.nullif(F.size(a), F.lit(0))


def neighbours(docs: DataFrame) -> DataFrame:
    """Who comes before each document in descending ``doc_id`` order, from lengths and ids only.

    ``doc_id, text_hash, asker_id, asker_hash, asker_chars``; the first document follows the last.
    Rows with the same id and text count as one document. Ids are numbered in ranges, so that a window holds
    one range; a table with one row per range links them.
    """
    ids = checkpointed(
        docs.groupBy("doc_id", "text_hash")
        .agg(F.first("n_chars").alias("n_chars"))
        .repartitionByRange("doc_id", "text_hash")
        .withColumn("part", F.spark_partition_id())
    )
    row = F.struct("doc_id", "text_hash", "n_chars")
    ranges = ids.groupBy("part").agg(F.min(row).alias("first"))
    overall = F.min("first").over(Window.partitionBy())
    starts = ranges.select("part", F.coalesce(F.lead("first").over(Window.orderBy("part")), overall).alias("after"))
    ascending = Window.partitionBy("part").orderBy("doc_id", "text_hash")
    return (
        ids.withColumn("asker", F.lead(row).over(ascending))
        .join(starts, "part")
        .withColumn("asker", F.coalesce("asker", "after"))
        .select(
            "doc_id",
            "text_hash",
            F.col("asker.doc_id").alias("asker_id"),
            F.col("asker.text_hash").alias("asker_hash"),
            F.col("asker.n_chars").alias("asker_chars"),
        )
    )


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited copy whose last third comes from the next document.

    The next document is the one with the next smaller id; the last is followed by the first. A
    null text is empty. Rows with a null id sort as the smallest; repeated rows get equal results.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    read = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("text_hash", F.xxhash64("text"))
    order = checkpointed(
        neighbours(read.select("doc_id", "text_hash", F.char_length("text").cast("long").alias("n_chars")))
    )
    # both joins below read the same columns by the same keys, so the texts are shuffled once; sketches are made
    # after it, as their hashes take more room than they save
    own_sketch = sketch(F.col("text"))
    wanted = F.expr("left(text, cast(floor(asker_chars / 3) as int))")
    following = (
        read.alias("d")
        .join(order.alias("o"), F.col("d.doc_id").eqNullSafe(F.col("o.doc_id")) & (F.col("d.text_hash") == F.col("o.text_hash")))
        .select("d.*", "asker_id", "asker_hash", "asker_chars")
        .groupBy("asker_id", "asker_hash")
        .agg(F.first(F.struct(wanted.alias("text"), own_sketch.alias("sketch"), "text_hash")).alias("next"))
    )
    kept = F.expr("left(text, cast(n_chars - floor(n_chars / 3) as int))")
    edited = F.concat(kept, F.col("next.text"))
    return (
        read.join(following, F.col("doc_id").eqNullSafe(F.col("asker_id")) & (F.col("text_hash") == F.col("asker_hash")))
        .withColumns({"n_chars": F.char_length("text").cast("long"), "sketch": own_sketch})
        .withColumn("edited", edited)
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(
            "doc_id",
            "n_chars",
            F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
            as_text(F.col("sketch"), F.col("text")).alias("fingerprint"),
            as_text(F.col("edited_sketch"), F.col("edited")).alias("edited_fingerprint"),
            likeness(F.col("sketch"), F.col("edited_sketch"), F.col("text") == F.col("edited")).alias("near_edited"),
            likeness(F.col("sketch"), F.col("next.sketch"), F.col("text_hash") == F.col("next.text_hash")).alias("near_next"),
            containment(F.col("sketch"), F.col("edited_sketch")).alias("within_edited"),
            containment(F.col("sketch"), F.col("next.sketch")).alias("within_next"),
        )
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, with how alike they are."""
    return fingerprints_with_edits(read_table(spark, tables_dir, "documents"))
