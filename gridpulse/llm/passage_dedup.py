"""Remove long passages that stand earlier in the corpus, byte for byte.

A suffix array of the whole corpus would bring equal passages together, but only passages that occur twice
matter. So the work is cut down before it is sorted:

1. Of all short strings inside a window of ``LENGTH`` bytes, the one with the smallest hash is the window's
   anchor. Equal windows have equal anchors, and neighbouring windows mostly share one. Anchors
   that occur once in the corpus are set aside.
2. The windows around each repeated anchor are sent to the place of its hash, as one string, and sorted. Of equal
   strings the first in the corpus stays.
3. What is left there are different strings with some windows in common. Their suffixes are
   sorted by bucket-pointer refinement: buckets of equal 8-byte prefixes are refined by the bucket numbers
   of the suffixes 8, then 16, 32 and 36 bytes further on, each pass using the numbers that the one before gave.
   Suffixes alone in their bucket are done. A bucket that is left holds one window of 100 bytes; its first place
   in the corpus stays and the others go.

An anchor that is too common for step 3, such as a phrase with other words around it in many documents, has each of
its windows sent on its own, as 128 bits of hash, to the place of that hash. There the first stays, and no group
is held in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.sources.tables import read_table

LENGTH = 100
_GRAM = 24  # bytes of an anchor
_PART = 1 << 20  # bytes of a text that are looked through at once; a task needs some 50 times as much memory
_PLACE = np.uint64((1 << 24) - 1)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xBF58476D1CE4E5B9)
_SORT_BYTES = 2_000_000  # bytes of strings whose suffixes are sorted together
_COMMON = _SORT_BYTES // (2 * LENGTH - _GRAM)  # an anchor with more places could have more bytes of strings than that


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    x = data.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | (x[step:] << np.uint64(8 * step))
    return x


def _anchors(data: np.ndarray):
    """For each run of windows with one anchor: hash of the anchor, first window, number of windows."""
    eights = _eights(data)
    n = len(data) - _GRAM + 1
    h = eights[:n] * _MIX
    for k in (8, 16):
        h = ((h ^ (h >> np.uint64(29))) + eights[k : k + n]) * _MIX
    h ^= h >> np.uint64(32)
    h *= _MIX
    least = (h & ~_PLACE) | np.arange(n, dtype=np.uint64)
    width, size = LENGTH - _GRAM + 1, 1
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < width:
        least = np.minimum(least[: size - width], least[width - size :])
    place = (least & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    return h[place[first]].view(np.int64), first, np.diff(np.append(first, len(place)))


def anchor_runs(text: bytes):
    """``_anchors`` of a whole text; long texts go part by part, with no window lost or doubled."""
    found = []
    for at in range(0, max(len(text) - LENGTH + 1, 0), _PART):
        h, first, count = _anchors(np.frombuffer(text[at : at + _PART + LENGTH - 1], np.uint8))
        found.append((h, first + at, count))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found))


def window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the window at each position."""
    eights, n = _eights(data), len(data) - LENGTH + 1
    found = []
    for factor in (_MIX, _MIX2):
        h = np.full(n, factor)
        for k in (*range(0, LENGTH - 8, 8), LENGTH - 8):
            h = (h ^ eights[k : k + n]) * factor
            h ^= h >> np.uint64(32)
        found.append(h * factor)
    return tuple(found)


def _list_anchors(batches):
    for batch in batches:
        for id_, version, text in zip(*(batch.column(c) for c in ("id", "version", "text"))):
            h, first, _ = anchor_runs((text.as_py() or "").encode("utf-8", "replace"))
            if len(h):
                keys = [pa.array(np.full(len(h), k.as_py())) for k in (id_, version)]
                yield pa.RecordBatch.from_arrays([pa.array(h), *keys, pa.array(first)], ["anchor", "id", "version", "first"])


def _merged(batches, rows: int = 50_000):
    """The same rows in fewer batches."""
    some, size = [], 0
    for b in batches:
        some.append(b)
        size += b.num_rows
        if size >= rows:
            yield from pa.Table.from_batches(some).combine_chunks().to_batches()
            some, size = [], 0
    if some:
        yield from pa.Table.from_batches(some).combine_chunks().to_batches()


def _cut_strings(batches):
    """The windows around each repeated anchor as one string, those of common anchors one by one as hashes.

    Of equal rows only the first gives strings.
    """
    columns = ("id", "version", "copy", "text", "firsts", "common")
    for batch in batches:
        for id_, version, copy, text, firsts, common in zip(*map(batch.column, columns)):
            if copy.as_py() > 1:
                continue
            data = text.as_py().encode("utf-8", "replace")
            h, first, count = anchor_runs(data)
            one_by_one = np.isin(first, common.values.to_numpy())
            repeated = np.isin(first, firsts.values.to_numpy()) & ~one_by_one
            parts = [_strings(data, h[repeated], first[repeated], count[repeated])]
            parts += (_hashed_windows(data, a, n) for a, n in zip(first[one_by_one].tolist(), count[one_by_one].tolist()))
            for anchors, strings, places in parts:
                keys = [pa.array(np.full(len(places), k.as_py())) for k in (id_, version)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array(strings, pa.binary()), *keys, pa.array(places)],
                    ["anchor", "string", "id", "version", "first"],
                )


def _strings(data: bytes, h: np.ndarray, first: np.ndarray, count: np.ndarray):
    return h, [data[a : a + n + LENGTH - 1] for a, n in zip(first.tolist(), count.tolist())], first


def _hashed_windows(data: bytes, first: int, count: int):
    """One hash of each window in place of its anchor, the other as its string."""
    one, two = window_hashes(np.frombuffer(data[first : first + count + LENGTH - 1], np.uint8))
    packed = two.tobytes()
    return one.view(np.int64), [packed[k : k + 8] for k in range(0, len(packed), 8)], np.arange(first, first + count)


def _ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket number of each key, and the size of its bucket."""
    _, number, size = np.unique(keys, return_inverse=True, return_counts=True)
    return number, size[number]


def repeated_windows(strings: list[bytes], ids: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
    """``id, first, count`` of the runs of windows in ``strings`` that stand earlier in another of them."""
    sizes = np.array(list(map(len, strings)))
    data = np.frombuffer(b"".join(strings) + bytes(LENGTH), np.uint8)
    owner = np.repeat(np.arange(len(strings)), sizes)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    # suffixes that can't be told apart so far; each pass keeps those that share their bucket
    bucket = np.zeros(len(data), np.int64)
    eights = _eights(data)
    number, _ = _ranks(eights)
    bucket[: len(number)] = number
    open_ = np.flatnonzero(inside + LENGTH <= sizes[owner])
    _, size = _ranks(bucket[open_])
    open_ = open_[size > 1]
    for further in (8, 16, 32, 36):
        # every suffix that a later pass may ask for gets its new number
        upto = np.arange(len(data) - further)
        number, _ = _ranks(bucket[upto] * len(data) + bucket[upto + further])
        bucket[upto] = number
        _, size = _ranks(bucket[open_])
        open_ = open_[size > 1]
        if not len(open_):
            return []
    at, doc = firsts[owner[open_]] + inside[open_], ids[owner[open_]]
    order = np.lexsort((at, doc, bucket[open_]))
    later = np.append(False, np.diff(bucket[open_][order]) == 0)
    gone = np.sort(open_[order][later])
    if not len(gone):
        return []
    starts = np.flatnonzero(np.append(True, (np.diff(gone) != 1) | (np.diff(owner[gone]) != 0)))
    counts = np.diff(np.append(starts, len(gone)))
    run = gone[starts]
    return list(zip(ids[owner[run]].tolist(), (firsts[owner[run]] + inside[run]).tolist(), counts.tolist()))


def _find_repeats(batches):
    """Runs of windows that stand earlier; rows come sorted by anchor, string and place."""
    group: list[tuple[bytes, tuple[int, int], int]] = []  # different strings of the anchor at hand
    waiting: list[tuple[bytes, tuple[int, int], int]] = []  # those of earlier anchors, where there are several
    anchor, last, size, found = None, None, 0, []

    def flush():
        strings, keys, firsts = zip(*waiting)
        places = sorted(set(keys))
        number = {key: n for n, key in enumerate(places)}
        runs = repeated_windows(list(strings), np.array([number[key] for key in keys]), np.array(firsts))
        found.extend((*places[n], first, count) for n, first, count in runs)
        waiting.clear()

    def result():
        columns = list(zip(*found)) or [(), (), (), ()]
        found.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["id", "version", "first", "count"])

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("anchor", "string", "id", "version", "first"))
        for h, string, id_, version, first in zip(*columns):
            if h != anchor:
                if len(group) > 1:
                    waiting.extend(group)
                    size += sum(len(s) for s, _, _ in group)
                    if size > _SORT_BYTES:
                        flush()
                        size = 0
                anchor, last, group = h, None, []
            if string == last:
                found.append((id_, version, first, max(len(string) - LENGTH + 1, 1)))  # a hash is one window
            else:
                group.append((string, (id_, version), first))
                last = string
        yield result()
    if len(group) > 1:
        waiting.extend(group)
    if waiting:
        flush()
    yield result()


def _covered(data: bytes, runs: list[dict]) -> tuple[bytes, int, int]:
    """What is left of a text, the number of bytes removed and of the runs they form."""
    kept, end, spans = [], 0, 0
    begun = None
    for r in sorted(runs, key=lambda r: r["first"]):
        if begun is None or r["first"] > end:
            kept.append(data[end : r["first"]])
            spans += 1
            begun = r["first"]
        end = max(end, r["first"] + r["count"] + LENGTH - 1)
    kept.append(data[end:])
    rest = b"".join(kept)
    return rest, len(data) - len(rest), spans


def without_repeats(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``id, n_bytes, n_removed, n_spans, kept`` (bytes) for every row of ``docs`` (``doc_id, text``).

    Columns named in ``carried`` come along in a struct, ``row``.

    A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a document with a smaller id, or
    before it in the same one. Strings are judged on the whole texts, not on what is left. A null text is
    empty. A null id sorts before all others; different texts under one id are ordered by a hash. Of rows with
    the same id and text one comes first, and the others repeat it.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *([F.struct(*carried).alias("row")] if carried else []),
    ).withColumn("version", F.xxhash64("text"))
    key = ["id", "version"]
    # both joins below read the same columns by the same keys, so the texts are shuffled once
    numbered = texts.withColumn("copy", F.row_number().over(Window.partitionBy(key).orderBy("version")))
    anchors = texts.select(*key, "text").mapInArrow(
        lambda b: _merged(_list_anchors(b)), "anchor long, id long, version long, first long"
    )
    repeated = anchors.select(*key, "first", F.count("*").over(Window.partitionBy("anchor")).alias("places")).where("places > 1")
    by_document = repeated.groupBy(key).agg(
        F.collect_set("first").alias("firsts"), F.collect_set(F.when(F.col("places") > _COMMON, F.col("first"))).alias("common")
    )
    kept_row = ["row"] if carried else []
    strings = (
        numbered.join(by_document, key)
        .select(*key, "copy", "text", "firsts", "common", *kept_row)
        .mapInArrow(lambda b: _merged(_cut_strings(b), 5000), "anchor long, string binary, id long, version long, first long")
        .repartition("anchor")
        .sortWithinPartitions("anchor", "string", *key, "first")
    )
    runs = (
        strings.mapInArrow(_find_repeats, "id long, version long, first long, count long")
        .groupBy(key)
        .agg(F.collect_list(F.struct("first", "count")).alias("runs"))
    )

    def cut(batches):
        for batch in batches:
            rows = []
            for text, copy, found in zip(batch.column("text"), *(batch.column(c).to_pylist() for c in ("copy", "runs"))):
                data = text.as_py().encode("utf-8", "replace")
                if copy > 1 and len(data) >= LENGTH:
                    found = [{"first": 0, "count": len(data) - LENGTH + 1}]
                rest, removed, spans = _covered(data, found or [])
                rows.append((len(data), removed, spans, rest))
            n, removed, spans, rest = zip(*rows) if rows else ((), (), (), ())
            numbers = [pa.array(x, pa.int64()) for x in (n, removed, spans)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *numbers, pa.array(rest, pa.binary()), *map(batch.column, kept_row)],
                ["id", "n_bytes", "n_removed", "n_spans", "kept", *kept_row],
            )

    row = f", row {texts.schema['row'].dataType.simpleString()}" if carried else ""
    return numbered.join(runs, key, "left").mapInArrow(
        cut, f"id long, n_bytes long, n_removed long, n_spans long, kept binary{row}"
    )


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with what repeats cut from ``text``; documents of which no letter or digit is left go.

    A character that is cut in part goes whole. Rows in which nothing repeats stay as they are, also
    those without text.
    """
    others = [c for c in docs.columns if c != "text"]
    cut = without_repeats(docs.withColumn("without_text", F.isnull("text")), (*others, "without_text"))
    whole = F.when(~F.col("row.without_text"), F.col("kept").cast("string"))
    text = F.when(F.col("n_removed") > 0, _text("kept")).otherwise(whole)
    columns = [text.alias(c) if c == "text" else F.col(f"row.{c}").alias(c) for c in docs.columns]
    return cut.select(*columns, "n_removed").where((F.col("n_removed") == 0) | F.col("text").rlike(r"[\p{L}\p{N}]")).drop("n_removed")


def _text(column: str):
    """Bytes as text without the rests of cut characters, which ``make_valid_utf8`` marks."""
    return F.replace(F.make_valid_utf8(F.col(column).cast("string")), F.lit("\ufffd"), F.lit(""))


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, and a checksum of the rest."""
    return without_repeats(read_table(spark, tables_dir, "documents")).select(
        F.when(F.col("id") > -(1 << 63), F.col("id")).alias("doc_id"),
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
