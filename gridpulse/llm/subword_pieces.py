"""SentencePiece encoding and decoding of whole texts with batched numpy.

Texts are cut between any two characters that no piece holds side by side, since nothing merges
across such a border, and every distinct part is encoded once. Parts of equal length are encoded
together. Hashes of all their substrings are looked up among the sorted keys of the pieces; then one
pass over the positions keeps, for every part at once, the last piece of each prefix and where it begins.

A byte-pair model does not seek the segmentation with the highest sum of scores: it merges the
best neighbours again and again. A sequence of pieces is what merging ends with exactly if
merging the text of any two neighbours ends with those two. So a piece may follow another only if that
holds; each prefix then has one possible last piece, and the pass finds what the sentencepiece
library gives.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.sources.tables import read_table

SPACE = "▁"
# Entries that a worker keeps of encoded parts and of neighbouring pieces; most characters of a part
# that is kept; characters handled at a time.
CACHE_LIMIT = 200_000
LONGEST = 64
CHUNK_CHARS = 1_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FILTER_BITS = 22
_RECENT_BITS = 20


class PieceModel:
    """Pieces of a byte-pair model, their scores and the lookup tables of the encoder."""

    def __init__(self, model_proto: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        lib, n = self.library, len(self.library)
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.byte_ids = np.zeros(256, np.int32)
        for i in range(n):
            piece = lib.id_to_piece(i)
            if lib.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (lib.is_control(i) or lib.is_unknown(i)):
                self.ids[piece], self.scores[piece] = i, lib.get_score(i)
        self.pieces = {i: p for p, i in self.ids.items()}
        neighbours = {pair for p in self.ids for pair in pairwise(p)}
        joined = sorted({c for pair in neighbours for c in pair})
        if not self.ids.keys() >= set(joined):
            raise ValueError("pieces with characters that are no pieces themselves are not supported")
        self.ranks = np.zeros(0x110000, np.int32)  # of characters in longer pieces; 0 for all others
        self.ranks[[ord(c) for c in joined]] = np.arange(1, len(joined) + 1)
        self.joins = np.zeros((len(joined) + 1, len(joined) + 1), bool)
        for a, b in neighbours:
            self.joins[self.ranks[ord(a)], self.ranks[ord(b)]] = True
        self.start = n  # the beginning of a part
        self.longest = max(map(len, self.ids))
        keys = np.array([_hash_one(p) for p in self.ids], np.uint64)
        order = np.argsort(keys)
        self.keys, self.key_ids = keys[order], np.fromiter(self.ids.values(), np.int64, len(keys))[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[keys >> np.uint64(64 - _FILTER_BITS)] = True
        self.fits: dict[int, bool] = {}
        self.recent = np.full(1 << _RECENT_BITS, -1, np.int64)
        self.recent_fits = np.zeros(1 << _RECENT_BITS, bool)
        self.parts: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """What merging the best neighbours makes of a short text."""
        parts = list(text)
        while True:
            options = [(-s, i) for i in range(len(parts) - 1) if (s := self.scores.get(parts[i] + parts[i + 1])) is not None]
            if not options:
                return parts
            i = min(options)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, pair: int) -> bool:
        """Whether the second piece of a pair, packed into one number, may follow the first."""
        known = self.fits.get(pair)
        if known is None:
            before, piece = divmod(pair, self.start + 1)
            own = self.pieces[piece]
            other = [self.pieces[before]] if before < self.start else []
            known = self.merge("".join(other) + own) == [*other, own]
            if len(self.fits) > CACHE_LIMIT:
                self.fits.clear()
            self.fits[pair] = known
        return known

    def all_follow(self, pairs: np.ndarray) -> np.ndarray:
        """``may_follow`` for an array of pairs; most are found in a table of recent ones."""
        slots = (pairs.astype(np.uint64) * _MULTIPLIER) >> np.uint64(64 - _RECENT_BITS)
        fits = self.recent_fits[slots]
        new = np.nonzero(self.recent[slots] != pairs)[0]
        if len(new):
            distinct, back = np.unique(pairs[new], return_inverse=True)
            fits[new] = np.fromiter(map(self.may_follow, distinct.tolist()), bool, len(distinct))[back]
            self.recent[slots[new]] = pairs[new]
            self.recent_fits[slots[new]] = fits[new]
        return fits

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Piece ids of substring hashes, -1 where there is no such piece."""
        found = np.full(hashes.shape, -1, np.int64)
        at = np.nonzero(self.filter[hashes >> np.uint64(64 - _FILTER_BITS)])
        wanted = hashes[at]
        k = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        found[at] = np.where(self.keys[k] == wanted, self.key_ids[k], -1)
        return found

    def encode_equal(self, parts: list[bytes], length: int) -> list[bytes]:
        """Ids of parts that all have ``length`` characters, as 32-bit integers."""
        if length == 1:
            return [self.encode_character(p.decode("utf-32-le", "surrogatepass")) for p in parts]
        chars = np.frombuffer(b"".join(parts), np.uint32).reshape(len(parts), length).astype(np.uint64)
        widest = min(self.longest, length)
        # ending[e, p, k]: the piece of k + 1 characters that ends before position e
        ending = np.full((length + 1, len(parts), widest), -1, np.int64)
        hashes = np.zeros((len(parts), length), np.uint64)
        for k in range(widest):
            hashes = _extend(hashes[:, : length - k], chars[:, k:])
            ending[k + 1 :, :, k] = self.lookup(_finish(hashes)).T
        last = np.full((length + 1, len(parts)), self.start, np.int64)
        width = np.zeros((length + 1, len(parts)), np.int64)
        for end in range(1, length + 1):
            part, k = np.nonzero(ending[end] >= 0)
            piece = ending[end, part, k]
            fits = self.all_follow(last[end - 1 - k, part] * (self.start + 1) + piece)
            last[end, part[fits]] = piece[fits]
            width[end, part[fits]] = k[fits] + 1
        steps, end, every = [], np.full(len(parts), length), np.arange(len(parts))
        while end.any():
            steps.append(np.where(end > 0, last[end, every], -1))
            end -= width[end, every]
        ids = np.array(steps[::-1], np.int32).T
        borders = np.append(0, np.cumsum((ids >= 0).sum(axis=1) * 4)).tolist()
        joined = ids[ids >= 0].tobytes()
        return [joined[a:b] for a, b in pairwise(borders)]

    def encode_character(self, char: str) -> bytes:
        if char in self.ids:
            return np.int32(self.ids[char]).tobytes()
        return self.byte_ids[list(char.encode("utf-8", "replace"))].tobytes()

    def encode_parts(self, parts: list[bytes]) -> list[bytes]:
        """Ids of distinct parts; new ones are encoded group by group.

        When the cache is full, what it holds becomes the older half, from which frequent parts come back.
        """
        if len(self.parts) >= CACHE_LIMIT // 2:
            self.older, self.parts = self.parts, {}
        found = {p: ids for p in parts if (ids := self.parts.get(p) or self.older.get(p)) is not None}
        by_length: dict[int, list[bytes]] = {}
        for p in parts:
            if p not in found:
                by_length.setdefault(len(p) // 4, []).append(p)
        for length, group in by_length.items():
            size = max(1, 100_000 // length)
            for i in range(0, len(group), size):
                found.update(zip(group[i : i + size], self.encode_equal(group[i : i + size], length)))
        self.parts.update((p, ids) for p, ids in found.items() if len(p) <= 4 * LONGEST)
        return [found[p] for p in parts]

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, as the bytes of their characters, and how many come before each text and in all."""
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = np.append(0, np.cumsum([len(t) for t in texts]))
        ranks = self.ranks[chars]
        border = np.ones(len(chars) + 1, bool)
        border[1:-1] = ~self.joins[ranks[:-1], ranks[1:]]
        border[begins] = True
        places = np.flatnonzero(border)
        buffers = [None, pa.py_buffer(places * 4), pa.py_buffer(chars)]
        parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(places) - 1, buffers)
        return parts, np.searchsorted(places, begins)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Ids of whole texts."""
        parts, borders = self.split([self.library.normalize(t) for t in texts])
        parts = parts.dictionary_encode()
        encoded = self.encode_parts(parts.dictionary.to_pylist())
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
        ids = lists.take(parts.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(borders)), ids.values)


@lru_cache(maxsize=1)
def worker_model(model_proto: bytes) -> PieceModel:
    """The model with its encoded parts, which a worker keeps from task to task."""
    return PieceModel(model_proto)


@lru_cache(maxsize=1)
def worker_bytes(model_proto: bytes) -> list[bytes]:
    """The bytes that each id stands for: all that decoding needs, and far smaller than the encoder's tables."""
    lib = sentencepiece.SentencePieceProcessor(model_proto=model_proto)

    def meaning(i: int) -> bytes:
        if lib.is_byte(i):
            return bytes([int(lib.id_to_piece(i)[3:5], 16)])
        return b"" if lib.is_control(i) or lib.is_unknown(i) else lib.id_to_piece(i).encode()

    return [meaning(i) for i in range(len(lib))]


def decode_ids(ids: np.ndarray, bytes_of: list[bytes]) -> str:
    text = b"".join(map(bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
    return text.replace(SPACE, " ").removeprefix(" ")


def _extend(hashes: np.ndarray, chars: np.ndarray) -> np.ndarray:
    mixed = (hashes + chars + np.uint64(1)) * _MULTIPLIER
    return mixed ^ (mixed >> np.uint64(29))


def _finish(hashes: np.ndarray) -> np.ndarray:
    return hashes * _MULTIPLIER


def _hash_one(piece: str) -> int:
    hashes = np.zeros(1, np.uint64)
    for c in piece:
        hashes = _extend(hashes, np.array([ord(c)], np.uint64))
    return int(_finish(hashes)[0])


def _chunks(texts: pa.Array):
    """Whole texts in turn, about ``CHUNK_CHARS`` characters at a time."""
    some, size = [], 0
    for t in texts:
        some.append(t.as_py() or "")
        size += len(some[-1])
        if size >= CHUNK_CHARS:
            yield some
            some, size = [], 0
    if some:
        yield some


def encode_pieces(docs: DataFrame, model_file: str, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, n_pieces, ids`` of every row of ``docs`` (``doc_id, text``), whole texts, then the columns in ``carried``.

    A null or empty text has no ids; null and repeated ids are kept as they are. Characters without a piece
    become their UTF-8 bytes. Other columns are not read.
    """
    shared = _shared_model(docs.sparkSession, model_file)

    def encode(batches):
        model = worker_model(shared.value)
        for batch in batches:
            at = 0
            for texts in _chunks(batch.column("text")):
                ids = model.encode(texts)
                counts = ids.value_lengths()
                others = [batch.column(c).slice(at, len(texts)) for c in carried]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)), counts, ids, *others],
                    ["doc_id", "n_pieces", "ids", *carried],
                )
                at += len(texts)

    types = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried]
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *carried).mapInArrow(
        encode, ", ".join(["doc_id long, n_pieces int, ids array<int>", *types])
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``ids`` stand for, to what ``encode_pieces`` gives.

    The text comes back as it was, but for a literal ``▁``, which stands for a space.
    """
    shared = _shared_model(encoded.sparkSession, model_file)
    columns = ["doc_id", "n_pieces", "ids"]

    def decode(batches):
        bytes_of = worker_bytes(shared.value)
        for batch in batches:
            lists = batch.column("ids")
            values, borders = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            texts = pa.array((decode_ids(values[a:b], bytes_of) for a, b in zip(borders[:-1], borders[1:])), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*columns, "decoded"])

    return encoded.select(columns).mapInArrow(decode, "doc_id long, n_pieces int, ids array<int>, decoded string")


def _shared_model(spark: SparkSession, model_file: str):
    with open(model_file, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and the text that they decode to."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return decode_pieces(encode_pieces(read_table(spark, tables_dir, "documents"), model), model)
