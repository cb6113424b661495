"""Fast exact use of a ``tokenizers`` file inside Spark tasks.

A byte-pair encoder never merges across a pre-token border, so a text can be cut at safe white-space
borders, each distinct piece encoded once per worker, and the results put together. The pieces of
natural text repeat so often that this is several times faster than encoding whole texts, with
the same result.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Unicode White_Space, which is what the tokenizer files mean by \s (Python's \s has four more).
_SPACE = "\t-\r \x85\xa0  -     　"
# A word with the one space before it, or the white space that belongs to no word.
_SPACED_WORDS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
ONLY_PYTHON_SPACE = ("\x1c", "\x1d", "\x1e", "\x1f")

# Entries that a worker keeps at most, with about 200 bytes each.
CACHE_LIMIT = 800_000
LONGEST = 64  # characters of a piece that is kept


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def load(content: str) -> Tokenizer:
    """A tokenizer without truncation or padding that uses one thread, as a Spark task should."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def added_strings(content: str) -> list[str]:
    """Strings that the tokenizer takes out of a text before it splits it."""
    return [t["content"] for t in json.loads(content)["added_tokens"]]


def splits_before_spaces(content: str) -> bool:
    """True for plain byte-level files, whose pre-tokens are words with the space before them."""
    spec = json.loads(content)
    pre = spec["pre_tokenizer"] or {}
    return (
        spec["normalizer"] is None
        and pre.get("type") == "ByteLevel"
        and pre.get("use_regex", True)
        and not pre.get("add_prefix_space")
    )


def drops_spaces(tokenizer: Tokenizer) -> bool:
    """True when white space only separates words, so that words can be encoded one by one."""

    def ids(text):
        return tokenizer.encode(text, add_special_tokens=False).ids

    apart = ids("a") + ids("b1,") + ids("c")
    return all(ids(f"{s}a{s}b1,{s}{s}c{s}") == apart for s in (" ", "\n", "\t", " "))


def plain_letters(tokenizer: Tokenizer) -> dict[int, str]:
    """Latin letters that the tokenizer neither changes nor splits words at, and how its model gets them.

    The model alone can encode a word of such letters, which saves most of the time of ``encode``.
    """
    found = {}
    for c in map(chr, range(ord("a"), 0x250)):
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(f"a{c}a") if tokenizer.pre_tokenizer else []
        same = tokenizer.normalizer is None or tokenizer.normalizer.normalize_str(c) == c
        if same and c.isalpha() and len(pieces) == 1:
            found[ord(c)] = pieces[0][0][1:-1]
    return found


def spaced_words(text: str) -> list[str]:
    return _SPACED_WORDS.findall(text)


def encode_words(texts: pa.Array, pieces: PieceCache) -> list[bytes]:
    """What ``pieces`` gives for the words of each text, put together; every distinct word is looked up once.

    White space is what Python takes for it, so texts with ``ONLY_PYTHON_SPACE`` need another way.
    """
    split = pc.utf8_split_whitespace(texts)
    words = split.values.dictionary_encode()
    distinct = words.dictionary.to_numpy(zero_copy_only=False)
    encoded = pa.array([pieces[w] if w else b"" for w in distinct], pa.large_binary())
    lists = pa.ListArray.from_arrays(split.offsets, encoded.take(words.indices))
    return pc.binary_join(lists, pa.scalar(b"", pa.large_binary())).to_pylist()


@lru_cache(maxsize=None)
def stays_letter(char: str) -> bool:
    """False also for letters such as ``İ`` that become a letter and a mark, which goes with punctuation after it."""
    return unicodedata.normalize("NFC", char).lower().isalpha()


class PieceCache(dict):
    """What ``encode`` gives for each piece, mostly computed once.

    When it is full, what it holds becomes the older half: a piece found there comes back, so frequent pieces stay, and the
    rest goes at the next turn. Pieces longer than ``LONGEST`` are not kept, so entries are small and memory is bounded.
    Punctuation after the last letter is a pre-token of its own, so ``word,`` is put together from ``word`` and ``,`` and
    takes no entry.
    """

    def __init__(self, encode, limit: int = CACHE_LIMIT):
        super().__init__()
        self._encode, self._half, self._older = encode, limit // 2, {}

    def __missing__(self, piece: str):
        stem = piece.rstrip(string.punctuation)
        if stem and len(stem) < len(piece) and stays_letter(stem[-1]):
            return self[stem] + self[piece[len(stem) :]]
        value = self._older.get(piece)
        if value is None:
            value = self._encode(piece)
        if len(piece) <= LONGEST:
            if len(self) >= self._half:
                self._older = dict(self)
                self.clear()
            self[piece] = value
        return value


@lru_cache(maxsize=1)
def worker_ids(content: str) -> PieceCache:
    """Ids of words, as the bytes of 32-bit integers; a worker keeps them from task to task."""
    tokenizer = load(content)
    lowers = tokenizer.encode("Ab").ids == tokenizer.encode("ab").ids
    letters, model = plain_letters(tokenizer), tokenizer.model
    known = frozenset(map(chr, letters))

    def encode(piece: str) -> bytes:
        if known.issuperset(piece):
            return array("i", [t.id for t in model.tokenize(piece.translate(letters))]).tobytes()
        if lowers and piece.isascii() and not piece.islower() and piece != piece.lower():
            return cache[piece.lower()]
        return np.array(tokenizer.encode(piece, add_special_tokens=False).ids, np.int32).tobytes()

    cache = PieceCache(encode)
    return cache


@lru_cache(maxsize=1)
def worker_lengths(content: str) -> PieceCache:
    """Token counts of pre-tokens; a worker keeps them from task to task."""
    tokenizer = load(content)
    return PieceCache(lambda piece: len(tokenizer.encode(piece, add_special_tokens=False)))
