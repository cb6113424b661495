"""Near-duplicate documents by min-max hashing.

Each permutation of the shingle hashes gives two signature values, its smallest and its largest hash,
so half the permutations do. Documents that agree in all values of some band are candidates, and each
candidate link is confirmed on the full shingle sets. Equal sets are one node from the start. The
documents of a band are first compared with one of them, turn by turn with another; in the end just
those are compared with each other that are still not connected. So a group of thousands of copies
costs thousands of comparisons, not millions.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions.components import connected_components
from gridpulse.llm.components import spread_smallest
from gridpulse.session import checkpointed
from gridpulse.sources.tables import read_table

# At a similarity of 0.85, 32 bands of 6 values miss 3 pairs in 10 million; at 0.8, 6 in 100,000.
PERMUTATIONS = 96
BAND_VALUES = 6

# Up to FEW members of a band are compared pair by pair, more in tiles of two blocks.
FEW = 12
BLOCK = 512
_COLUMNS = 4096

_MIX = np.uint64(0xBF58476D1CE4E5B9)
_MIX2 = np.uint64(0x94D049BB133111EB)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _MIX
    x = (x ^ (x >> np.uint64(27))) * _MIX2
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z in lower case.

    A text with fewer words is one run; without words there is none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()  # both treat ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    runs = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        runs = _mixed(runs + hashes[k : len(hashes) - size + 1 + k])
    return np.unique(runs)


@lru_cache(maxsize=4)
def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(10)
    factors = rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)
    return factors[:, None], rng.integers(0, 1 << 63, n, np.uint64)[:, None]


def band_hashes(shingles: np.ndarray, permutations: int = PERMUTATIONS, band_values: int = BAND_VALUES) -> np.ndarray:
    """One hash per band of the min-max signature."""
    factors, shifts = _permutations(permutations)
    least = np.full(permutations, np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(permutations, np.uint64)
    for at in range(0, len(shingles), 4096):
        permuted = shingles[at : at + 4096] * factors + shifts
        least = np.minimum(least, permuted.min(axis=1))
        most = np.maximum(most, permuted.max(axis=1))
    bands = np.stack([least, most], axis=1).reshape(-1, band_values)
    hashes = np.arange(len(bands), dtype=np.uint64)
    for k in range(band_values):
        hashes = _mixed(hashes + bands[:, k])
    return hashes.view(np.int64)


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, set_hash2, bands`` for every row of ``docs``, by whole text."""

    def sign(batches):
        for batch in batches:
            sizes, first, second, bands = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), shingle_words)
                sizes.append(len(shingles))
                first.append(np.sum(_mixed(shingles), dtype=np.uint64))
                second.append(np.sum(_mixed(shingles ^ _MIX), dtype=np.uint64))
                bands.append(band_hashes(shingles) if len(shingles) else np.zeros(0, np.int64))
            ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(bands) if bands else [], pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_hash", "set_hash2", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        sign, "doc_id long, n_shingles long, set_hash long, set_hash2 long, bands array<long>"
    )


def stored_sets(docs: DataFrame, ids: DataFrame, shingle_words: int) -> DataFrame:
    """``id, shingles`` (sorted 64-bit hashes as bytes) of the documents in ``ids``."""

    def store(batches):
        for batch in batches:
            sets = pa.array((shingle_set(t.as_py(), shingle_words).tobytes() for t in batch.column("text")), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sets], ["id", "shingles"])

    wanted = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string")).join(ids, "id", "left_semi")
    return checkpointed(wanted.mapInArrow(store, "id long, shingles binary").dropDuplicates(["id"]))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (``a, b``) whose sets have ``100 * intersection >= percent * union``."""

    def compare(batches):
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
                both = np.sort(np.concatenate([a, b]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (
        pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .select("a", "b", "set_a", "set_b")
        .mapInArrow(compare, "a long, b long")
    )


def _connect(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` after comparing all ``members`` (``band, node, n``) that share a band.

    In each turn every band names one member, and those not yet connected with it are compared with it. Large groups
    grow together in a few turns, each in proportion to the members. When few pairs are left
    between the components of the bands, or turns no longer help, all of those are compared.
    """
    alike = f"100 * least(n, other_n) >= {percent} * greatest(n, other_n)"
    pair = [F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")]
    placed = members.withColumn("component", F.col("node"))
    links, groups = None, None
    size, left, turn = members.count(), None, 0
    while True:
        parts = placed.groupBy("band", "component").agg(F.count("*").cast("double").alias("k"))
        before = left
        left = parts.groupBy("band").agg((F.pow(F.sum("k"), 2) - F.sum(F.pow("k", F.lit(2)))).alias("p")).agg(F.sum("p")).first()[0] or 0
        if turn and (left <= size or left > 0.9 * before):
            break
        named = placed.groupBy("band").agg(
            F.min_by(F.struct("node", "n", "component"), F.xxhash64(F.lit(turn), "band", "node")).alias("named")
        )
        to_named = (
            placed.join(named, "band")
            .where("component != named.component")
            .select("node", "n", F.col("named.node").alias("other"), F.col("named.n").alias("other_n"))
            .where(alike)
        )
        new = checkpointed(confirmed(to_named.select(pair).distinct(), sets, percent))
        links = new if links is None else links.unionByName(new)
        groups = checkpointed(connected_components(links)).withColumnRenamed("id", "node")
        placed = checkpointed(
            members.join(groups, "node", "left").select("band", "node", "n", F.coalesce("component", "node").alias("component"))
        )
        turn += 1
    split = (
        placed.groupBy("band")
        .agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count("*").alias("size"))
        .where("x < y")
        .select("band", "size")
    )
    rest = checkpointed(placed.join(split, "band"))
    few = rest.where(f"size <= {FEW}")
    others = few.select("band", F.col("node").alias("other"), F.col("n").alias("other_n"), F.col("component").alias("c"))
    between = few.join(others, "band").where("component < c").where(alike).select(pair).distinct()
    many = (
        rest.where(f"size > {FEW}")
        .withColumn("blocks", F.ceil(F.col("size") / BLOCK))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .join(sets.withColumnRenamed("id", "node"), "node")
        .select("band", "low", "high", "node", "shingles")
        .groupBy("band", "low", "high")
        .applyInArrow(lambda t: _tile(t, percent), "a long, b long")
    )
    return connected_components(links.unionByName(confirmed(between, sets, percent)).unionByName(many)).withColumnRenamed(
        "id", "node"
    )


def _tile(table: pa.Table, percent: int) -> pa.Table:
    """Links that connect the documents of two blocks as all their confirmed links would."""
    ids = table.column("node").to_numpy()
    sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
    sizes = np.array(list(map(len, sets)))
    _, number, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.cumsum(count > 1) - 1  # shingles of one document only can't be shared
    row, column = np.repeat(np.arange(len(ids)), sizes)[count[number] > 1], order[number[count[number] > 1]]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    shared = np.zeros((len(ids), len(ids)), np.float32)
    for at in range(0, int(order[-1]) + 1, _COLUMNS):
        part = slice(*np.searchsorted(column, (at, at + _COLUMNS)))
        holds = np.zeros((len(ids), _COLUMNS), np.float32)
        holds[row[part], column[part] - at] = 1
        shared += holds @ holds.T
    x, y = np.nonzero(np.triu(100 * shared >= percent * (sizes[:, None] + sizes - shared), 1))
    root = spread_smallest(np.arange(len(ids)), x, y)
    return pa.table({"a": ids, "b": ids[root]})


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs`` (``doc_id, text``).

    Documents are linked when they share ``percent`` of all their shingles, and belong together when
    links connect them; ``component_id`` is the smallest id of such a group and ``kept`` marks it.
    A text without words is linked with nothing. Rows with a null id are never linked with others; rows
    that share an id share its group.
    """
    signed = checkpointed(signatures(docs, shingle_words))
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = ["n_shingles", "set_hash", "set_hash2"]
    nodes = checkpointed(
        filled.groupBy(*same_set).agg(F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"))
    )
    members = nodes.select("node", F.col("n_shingles").alias("n"), F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    members = checkpointed(members.join(shared, "band").select("band", "node", "n"))
    sets = stored_sets(docs, members.select(F.col("node").alias("id")).distinct(), shingle_words)
    joined = _connect(members, sets, percent)
    found = nodes.join(joined, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    return (
        signed.drop("bands")
        .join(found, same_set, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, percent=85)
