"""Hard negatives of anchor vectors: rows of another label that score nearly as high as a row of the same label.

Scores are inner products of whole numbers. Several candidates are packed into one wide whole number per component: each
gets a field of bits of its own, and a bias makes its component positive, so that fields never borrow from each other. One
product with the anchor's component then adds to the scores of all of them, and after the last component
the fields are cut apart and the bias is taken off. Doubles hold whole numbers up to 2**53 exactly, so the products run as
matrix products.

Anchors and candidates are dealt into blocks, and each pair of blocks is one tile that returns the best few rows per anchor.
The first pass finds each anchor's positives, the second the negatives in the window that each positive opens.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.session import checkpointed
from gridpulse.sources.tables import read_table

ANCHORS, CANDIDATES = 4096, 8192  # rows of a block
_EXACT_BITS = 53
_SCORES = 2_000_000  # scores that a task holds at once


def packed_scores(anchors: np.ndarray, candidates: np.ndarray):
    """Inner products of ``anchors`` with all ``candidates``, both whole numbers: some anchors at a time, with their place."""
    bias = int(-candidates.min(initial=0))
    top = int(candidates.max(initial=0)) + bias
    reach = int(np.abs(anchors).sum(axis=1).max(initial=0)) * top  # no field's sum goes beyond, up or down
    bits = (2 * reach + 1).bit_length()
    fields = max(1, _EXACT_BITS // bits)
    n = -(-len(candidates) // fields)
    filled = np.zeros((fields * n, candidates.shape[1]), np.int64)
    filled[: len(candidates)] = candidates + bias
    wide = sum(filled[f * n : (f + 1) * n] << (bits * f) for f in range(fields)).T.astype(np.float64)
    lift = sum(reach << (bits * f) for f in range(fields))  # with reach added no field is negative
    step = max(1, _SCORES // len(candidates))
    for at in range(0, len(anchors), step):
        some = anchors[at : at + step]
        total = (some.astype(np.float64) @ wide).astype(np.int64) + lift
        parts = [((total >> (bits * f)) & ((1 << bits) - 1)) - reach for f in range(fields)]
        scores = np.concatenate(parts, axis=1)[:, : len(candidates)] - bias * some.sum(axis=1)[:, None]
        yield slice(at, at + step), scores


def best_per_row(scores: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``n`` highest allowed scores of each row; ties go to the earlier column."""
    ranked = np.where(allowed, scores, np.iinfo(np.int64).min)
    if ranked.shape[1] > n:
        least = np.partition(ranked, -n, axis=1)[:, -n]
        allowed = allowed & (ranked >= least[:, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -ranked[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < n], column[place < n]


def _vectors(table: pa.Table) -> np.ndarray:
    width = table.column("width")[0].as_py()
    return table.column("whole").combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(table), width)


def _sides(table: pa.Table):
    """The anchors of a tile and its candidates, which are in order of their ids."""
    is_anchor = table.column("is_anchor")
    anchors, rest = table.filter(is_anchor), table.filter(pc.invert(is_anchor))
    return anchors, rest.sort_by([("vec_id", "ascending"), ("row", "ascending")])


def _positives(table: pa.Table, n: int) -> pa.Table:
    """The best rows of the anchor's own label in this tile."""
    anchors, rest = _sides(table)
    found = [(np.zeros(0, np.int64),) * 3]
    if len(anchors) and len(rest):
        rows, others = anchors.column("row").to_numpy(), rest.column("row").to_numpy()
        for part, scores in packed_scores(_vectors(anchors), _vectors(rest)):
            i, j = best_per_row(scores, rows[part, None] != others, n)
            found.append((rows[part][i], rest.column("vec_id").to_numpy()[j], scores[i, j]))
    return pa.table(dict(zip(("row", "positive_id", "positive_score"), map(np.concatenate, zip(*found)))))


def _negatives(table: pa.Table, n: int, least: int, most: int) -> pa.Table:
    """For each positive of an anchor, the best rows of other labels in its window in this tile."""
    anchors, rest = _sides(table)
    found = [(np.zeros(0, np.int64),) * 4]
    if len(anchors) and len(rest):
        rows, ids = anchors.column("row").to_numpy(), rest.column("vec_id").to_numpy()
        labels, others = anchors.column("label").to_numpy(), rest.column("label").to_numpy()
        windows = anchors.column("positive_scores").to_pylist()
        for part, scores in packed_scores(_vectors(anchors), _vectors(rest)):
            different = labels[part, None] != others
            own = windows[part]
            for p in range(max(map(len, own))):
                score = np.array([w[p] if p < len(w) else -1 for w in own])  # a score below 0 has an empty window
                low, high = -(-least * score // 100), most * score // 100
                inside = different & (scores <= high[:, None]) & (scores >= low[:, None])
                i, j = best_per_row(scores, inside, n)
                found.append((rows[part][i], np.full(len(i), p), ids[j], scores[i, j]))
    return pa.table(dict(zip(("row", "place", "negative_id", "negative_score"), map(np.concatenate, zip(*found)))))


def _tiles(anchors: DataFrame, candidates: DataFrame, group: list[str]) -> DataFrame:
    """Anchors and candidates of each group in pairs of blocks; a row goes to as many tiles as the other side has blocks."""
    def blocks(side: DataFrame, size: int, name: str) -> DataFrame:
        return side.groupBy(*group).agg(F.ceil(F.count("*") / size).cast("int").alias(name))

    sizes = blocks(anchors, ANCHORS, "a_blocks").join(blocks(candidates, CANDIDATES, "c_blocks"), group)

    def dealt(side: DataFrame, own: str, other: str, block: str, spread: str) -> DataFrame:
        return (
            side.join(sizes, group)
            .withColumn(block, F.pmod(F.xxhash64("row"), own).cast("int"))
            .withColumn(spread, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
            .drop("a_blocks", "c_blocks")
        )

    left = dealt(anchors, "a_blocks", "c_blocks", "a_block", "c_block").withColumn("is_anchor", F.lit(True))
    right = dealt(candidates, "c_blocks", "a_blocks", "c_block", "a_block").withColumn("is_anchor", F.lit(False))
    tile = [*group, "a_block", "c_block"]
    # a fixed number of tasks: tiles are small to read but long to compute, and would else be put together in few tasks
    tasks = int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.unionByName(right, allowMissingColumns=True).repartition(tasks, *tile).groupBy(*tile)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95,
                   scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``vectors``.

    ``vectors`` has ``vec_id, embedding, label``, and ``is_anchor`` is a condition on its ``vec_id`` and ``label``. Components
    count as floor(``scale`` * x); a score is an inner product. An anchor's positives are the ``positives`` other rows of
    its label that score highest, and a negative is one of the ``negatives`` highest rows of another label between
    ``least`` and ``most`` percent of a positive's score. Ties go to the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component take no part. Rows that are equal in id, label
    and vector are one row. Only vectors of equal length are compared. Components too large for exact scores count as
    the largest that is exact, 16,384 for 64 components at scale 256.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite
    # with this bound an anchor's sum over all components stays below 2**52
    bound = F.floor(F.sqrt(F.lit(2.0**_EXACT_BITS / 8) / F.greatest("width", F.lit(1))))
    whole = F.transform("x", lambda v: F.floor(F.greatest(F.least(v * scale, bound), -bound)).cast("int"))
    # stored once, as the numbers would differ when computed again
    rows = checkpointed(
        vectors.where(usable)
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), x.alias("x"), F.size("embedding").alias("width"), is_anchor.alias("asks"))
        .select("vec_id", "label", "width", "asks", whole.alias("whole"))
        .distinct()
        .withColumn("row", F.monotonically_increasing_id())
    )
    anchors, candidates = rows.where("asks").drop("asks"), rows.drop("asks")

    near = _tiles(anchors, candidates, ["width", "label"]).applyInArrow(
        lambda t: _positives(t, positives), "row long, positive_id long, positive_score long"
    )
    best = Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id")
    near = checkpointed(near.withColumn("place", (F.row_number().over(best) - 1).cast("long")).where(F.col("place") < positives))
    scores = near.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"].alias("positive_scores"))

    far = _tiles(anchors.join(scores, "row"), candidates, ["width"]).applyInArrow(
        lambda t: _negatives(t, negatives, least, most), "row long, place long, negative_id long, negative_score long"
    )
    best = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    return (
        far.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= negatives)
        .join(near, ["row", "place"])
        .join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three hard negatives for each of the five positives of every fiftieth vector.

    Every seventh vector gets the next label first, so that labels are not simply the clusters of the vectors.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select("vec_id", "embedding", label.alias("label")), F.col("vec_id") % 50 == 0)
