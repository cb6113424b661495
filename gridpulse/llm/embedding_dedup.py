"""Near-duplicate embeddings: exact links above a cosine, found with 8-bit products.

Vectors of one label are dealt into blocks, and each pair of blocks is one tile. A tile multiplies the vectors
rounded to 8 bits. The length of what rounding took from a vector bounds how far its products can be off, so a
pair that stays below the threshold even with both bounds added is surely no link; only the others are computed in
double precision. A tile returns counts and a few links that connect its groups, never its pairs. Equal
vectors are one vector with a number of copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.components import connected_components
from gridpulse.llm.components import spread_smallest
from gridpulse.session import checkpointed
from gridpulse.sources.tables import read_table

BLOCK = 2048
_PAIRS = 200_000  # pairs that are computed in full precision at once


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; a power of two taken out first keeps squares of very large or small components finite."""
    _, exponent = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    near_one = np.ldexp(vectors, -exponent)
    return near_one / np.linalg.norm(near_one, axis=1, keepdims=True)


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers from -127 to 127, their scales and the lengths of their errors."""
    scale = np.abs(unit).max(axis=1) / 127
    whole = np.rint(unit / scale[:, None])
    return whole.astype(np.int8), scale, np.linalg.norm(unit - whole * scale[:, None], axis=1)


def linked_pairs(a: np.ndarray, b: np.ndarray, threshold: float, same: bool):
    """Row numbers of the vectors of ``a`` and ``b`` with a cosine of at least ``threshold``.

    With ``same``, ``a`` and ``b`` are one block and each pair comes once.
    """
    unit_a, unit_b = unit_vectors(a), unit_vectors(b)
    (qa, scale_a, err_a), (qb, scale_b, err_b) = quantised(unit_a), quantised(unit_b)
    # products of whole numbers are exact in single precision up to 2**24, so BLAS can take them
    kind = np.float32 if a.shape[1] * 127 * 127 < 1 << 24 else np.float64
    right = qb.astype(kind).T
    step = max(1, 2_000_000 // len(b))
    for at in range(0, len(a), step):
        rows = slice(at, at + step)
        most = (qa[rows].astype(kind) @ right) * scale_a[rows, None] * scale_b
        # |xy - x'y'| <= |x - x'| |y| + |x'| |y - y'|, and |x'| <= 1 + |x - x'|
        most += err_a[rows, None] + (1 + err_a[rows, None]) * err_b + 1e-6
        i, j = np.nonzero(most >= threshold)
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), _PAIRS):
            x, y = i[k : k + _PAIRS], j[k : k + _PAIRS]
            close = np.einsum("ij,ij->i", unit_a[x], unit_b[y]) >= threshold
            yield x[close], y[close]


def _tile(table: pa.Table, threshold: float) -> pa.Table:
    """``vec_id, n_links, root``: links of each vector inside the tile, and a vector that it is connected with."""
    ids, copies, blocks = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
    data = table.column("embedding").combine_chunks()
    vectors = data.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(ids), -1)
    first = np.flatnonzero(blocks == table.column("low")[0].as_py())
    second = np.flatnonzero(blocks == table.column("high")[0].as_py())
    same = table.column("low")[0] == table.column("high")[0]
    n_links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    if len(first) and len(second):
        for x, y in linked_pairs(vectors[first], vectors[second], threshold, same):
            x, y = first[x], second[y]
            n_links += np.bincount(x, copies[y], len(ids)).astype(np.int64) + np.bincount(y, copies[x], len(ids)).astype(np.int64)
            root = spread_smallest(root, x, y)
    linked = n_links > 0
    return pa.table({"vec_id": ids[linked], "n_links": n_links[linked], "root": ids[root[linked]]})


def linked_embeddings(vectors: DataFrame, threshold: float = 0.98, block: int = BLOCK) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Vectors are compared when their labels are equal and they have as many components. A null label or vector, a
    vector of zeros and one with null or non-finite components are linked with nothing. ``component_id`` is the smallest
    id that links lead to. Rows with a null id have no group and are kept. Ids are taken to be unique: rows of one id with
    different vectors count as one in links and groups.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    distinct = checkpointed(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
    )
    group = ["label", F.size("embedding").alias("width")]
    blocks = distinct.groupBy(*group).agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = (
        distinct.withColumn("width", F.size("embedding"))
        .join(F.broadcast(blocks), ["label", "width"])  # one row per label
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    )
    tiles = checkpointed(
        dealt.select("label", "width", "low", "high", "block", "vec_id", "copies", "embedding")
        .groupBy("label", "width", "low", "high")
        .applyInArrow(lambda t: _tile(t, threshold), "vec_id long, n_links long, root long")
    )
    groups = connected_components(tiles.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    found = (
        distinct.join(tiles.groupBy("vec_id").agg(F.sum("n_links").alias("n")), "vec_id", "left")
        .join(groups.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select(
            "label",
            "embedding",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    unlinked = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return (
        rows.where(usable)
        .join(found, ["label", "embedding"])
        .select("vec_id", "n_links", "component_id")
        .unionByName(unlinked)
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
    )


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of all embeddings with equal labels at a cosine of 0.98 or more."""
    return linked_embeddings(read_table(spark, tables_dir, "embeddings"))
