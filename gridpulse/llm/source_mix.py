"""Mix sources to target weights by choosing how often each document is taken.

A source that should give 1.4 times its words needs every document once and four tenths of them
twice. Those fractions are rounded by the pivotal method: two documents meet, words move at random from
one to the other until one of them has a whole number of copies, and the other goes on to the
next meeting. No meeting changes the expected copies of a document or the words of the source.
Meetings run in groups of bounded size; what each group leaves open meets in the groups of the next
level, as in a tree, and the last one open is rounded to the nearer side.

Documents that hold a good part of their source's words can't make up for one another there. They go first:
each, from the longest on, meets all shorter ones of its source together, which then share what it left. If only
one of its two ends can still bring the source to its target, it takes that one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.session import checkpointed
from gridpulse.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Documents that meet in one group; groups of one level are independent of each other.
GROUP_SIZE = 64
# A document is long if it has more than this part of its source's words; so a source has fewer than 512.
LONG_PART = 1 / 512
SEED = 20_11

UNIT = ["source", "doc_id", "text_hash"]


def document_sizes(docs: DataFrame) -> DataFrame:
    """``source, doc_id, text_hash, size`` per row; ``size`` counts words, none for a null text."""
    return docs.select(
        F.col("source").cast("string"),
        F.col("doc_id").cast("long"),
        F.xxhash64("text").alias("text_hash"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, target`` with one row per source.

    Sources in code point order, null last, take the weights in turn and share all words in that
    proportion. No target exceeds ``max_repeats`` times its source; what is over goes to the
    others by weight. That gives every source its weight times one common level or its limit,
    whichever is less. The windows run over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
            / F.sum("weight").over(rest),
        )
        .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _with_share(unit: Column, share: Column) -> Column:
    kept = [unit[c].alias(c) for c in ("order", "draw", *UNIT, "words")]
    return F.struct(*kept, share.alias("share"))


def _meet(state: Column, other: Column) -> Column:
    """One meeting of the open document with the next: one of both ends with share 0 or 1."""
    unit = state["open"]
    up_own, up_other = (1 - unit["share"]) * unit["words"], other["share"] * other["words"]
    down_own, down_other = unit["share"] * unit["words"], (1 - other["share"]) * other["words"]
    chance = F.pmod(F.xxhash64(unit["draw"], other["draw"]), F.lit(1 << 52)) / F.lit(float(1 << 52))

    def move(m):
        rises = chance * (m["up"] + m["down"]) < m["down"]
        own = F.when(
            rises, F.when(up_own <= up_other, 1.0).otherwise(unit["share"] + m["up"] / unit["words"])
        ).otherwise(F.when(down_own <= down_other, 0.0).otherwise(unit["share"] - m["down"] / unit["words"]))
        others = F.when(
            rises, F.when(up_other <= up_own, 0.0).otherwise(other["share"] - m["up"] / other["words"])
        ).otherwise(F.when(down_other <= down_own, 1.0).otherwise(other["share"] + m["down"] / other["words"]))
        return F.struct(_with_share(unit, own).alias("a"), _with_share(other, others).alias("b"))

    def settle(pair):
        first_done = pair["a"]["share"].isin(0.0, 1.0)
        return F.struct(
            F.when(first_done, pair["b"]).otherwise(pair["a"]).alias("open"),
            F.concat(state["done"], F.array(F.when(first_done, pair["a"]).otherwise(pair["b"]))).alias("done"),
        )

    limits = F.struct(F.least(up_own, up_other).alias("up"), F.least(down_own, down_other).alias("down"))
    return _let(_let(limits, move), settle)


def round_shares(units: DataFrame, largest_source: int, group_size: int = GROUP_SIZE) -> DataFrame:
    """Turn each unit's ``share`` (0 to 1) into 0 or 1, keeping each source's sum of share x words.

    ``largest_source`` is the number of units of the largest source; it sets the tree's height.
    Each level is written out, so a lost executor repeats a part of one level only.
    """
    height = 1
    while group_size**height < largest_source:
        height += 1
    level = units.withColumn("branch", F.pmod(F.xxhash64(F.lit(SEED), *UNIT), F.lit(group_size ** (height - 1))))
    settled = None
    for k in range(height):
        draw = F.xxhash64(F.lit(SEED + k + 1), *UNIT).alias("draw")
        short = (-F.col("words")).alias("order")
        groups = level.groupBy("source", "branch").agg(
            F.array_sort(F.collect_list(F.struct(short, draw, *UNIT, "words", "share"))).alias("units")
        )
        first = F.struct(F.col("units")[0].alias("open"), F.slice("units", 1, 0).alias("done"))
        met = groups.select("branch", F.aggregate(F.expr("slice(units, 2, size(units))"), first, _meet).alias("s"))
        rows = checkpointed(
            met.select(
                "branch",
                F.explode(
                    F.concat(
                        F.transform("s.done", lambda u: F.struct(u.alias("u"), F.lit(True).alias("settled"))),
                        F.array(F.struct(F.col("s.open").alias("u"), F.lit(False).alias("settled"))),
                    )
                ).alias("x"),
            ).select("branch", "x.settled", "x.u.*")
        )
        done = rows.where("settled")
        settled = done if settled is None else settled.unionByName(done)
        level = rows.where("not settled").withColumn("branch", F.floor(F.col("branch") / group_size))
    last = level.withColumn("share", F.round("share")).select(settled.columns)
    return settled.unionByName(last).select(*UNIT, "share")


def settle_long(shared: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Long units of ``shared`` with share 0 or 1, and the short ones with the share that this leaves them."""
    long = F.col("words") > F.col("source_size") * LONG_PART
    unit = F.struct((-F.col("words")).alias("order"), F.xxhash64(F.lit(SEED), *UNIT).alias("draw"), *UNIT[1:], "words")

    def decide(state, u):
        rest = state["words"] - u["words"]
        over, under = F.greatest(u["words"] - state["open"], F.lit(0.0)), F.greatest(state["open"] - rest, F.lit(0.0))
        chance = F.pmod(u["draw"], F.lit(1 << 52)) / F.lit(float(1 << 52))
        taken = F.when(over == under, chance * state["words"] < state["open"]).otherwise(over < under)
        return _let(
            taken,
            lambda t: F.struct(
                F.when(t, F.greatest(state["open"] - u["words"], F.lit(0.0))).otherwise(F.least(state["open"], rest)).alias("open"),
                rest.alias("words"),
                F.concat(
                    state["done"],
                    F.array(F.struct(*(u[c].alias(c) for c in UNIT[1:]), t.cast("double").alias("share"))),
                ).alias("done"),
            ),
        )

    none = F.expr("cast(array() as array<struct<doc_id: bigint, text_hash: bigint, share: double>>)")
    sources = checkpointed(
        shared.groupBy("source")
        .agg(
            F.sum(F.col("words") * F.col("share")).alias("open"),
            F.sum("words").alias("words"),
            F.array_sort(F.collect_list(F.when(long, unit))).alias("long"),
        )
        .select("source", F.aggregate("long", F.struct("open", "words", none.alias("done")), decide).alias("s"))
    )
    short = (
        shared.where(~long)
        .alias("u")
        .join(sources.alias("s"), F.col("u.source").eqNullSafe(F.col("s.source")))
        .select(*(f"u.{c}" for c in UNIT), "u.words", F.least(F.col("s.s.open") / F.col("s.s.words"), F.lit(1.0)).alias("share"))
    )
    return sources.select("source", F.inline("s.done")), short


def copy_counts(sizes: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, doc_id, text_hash, source_size, target, copies`` for what ``document_sizes`` gives.

    One row per distinct source, id and text: repeated rows are taken equally often. Documents
    without words add nothing to a mix and get 0 copies. The choice depends only on the rows,
    so a second run agrees.
    """
    targets = checkpointed(source_targets(sizes, weights, max_repeats))
    rate = F.when(F.col("words") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = checkpointed(
        sizes.groupBy(*UNIT)
        .agg(F.sum("size").alias("words"))
        .alias("u")
        .join(targets.alias("t"), F.col("u.source").eqNullSafe(F.col("t.source")))
        .select(*(f"u.{c}" for c in UNIT), "words", "source_size", "target", rate.alias("rate"))
        .withColumn("whole", F.floor("rate"))
    )
    shared = units.where("rate > whole").select(
        *UNIT, F.col("words").cast("double").alias("words"), "source_size", (F.col("rate") - F.col("whole")).alias("share")
    )
    largest = shared.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    long, short = settle_long(shared)
    rounded = long.unionByName(round_shares(short, largest))
    return (
        units.alias("u")
        .join(rounded.alias("r"), _same_unit("u", "r"), "left")
        .select(
            *(f"u.{c}" for c in UNIT),
            "source_size",
            "target",
            (F.col("whole") + F.coalesce("share", F.lit(0.0))).cast("long").alias("copies"),
        )
    )


def _same_unit(left: str, right: str) -> Column:
    a, b = ([F.col(f"{side}.{c}") for c in UNIT] for side in (left, right))
    return a[0].eqNullSafe(b[0]) & a[1].eqNullSafe(b[1]) & (a[2] == b[2])


def mix_sources(docs: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; columns unchanged."""
    copies = copy_counts(checkpointed(document_sizes(docs)), weights, max_repeats).where("copies > 0")
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.col("source").cast("string").alias("source"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    return (
        keyed.alias("d")
        .join(copies.alias("c"), _same_unit("d", "c"))
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def mixed_document_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, with its source's size and target."""
    sizes = checkpointed(document_sizes(read_table(spark, tables_dir, "documents")))
    return (
        sizes.alias("d")
        .join(copy_counts(sizes).alias("c"), _same_unit("d", "c"))
        .select(
            "d.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "d.source"
        )
    )
