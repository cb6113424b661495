"""Language identification by cross-parsing.

A text is read as phrases, each the longest run of letters that also stands somewhere in a sample
of a language. In its own language a text needs few phrases, in others many. A suffix automaton of the sample
follows all its substrings at once: reading a letter is one step, and a phrase ends where no step is left.
A phrase costs the same in every language, so the language that needs fewest for the length of the text wins. A
language with little labelled text explains little of any other text and can't win by being small.

Letters are read as their UTF-8 bytes, which keeps all letters of all scripts apart.
"""

from __future__ import annotations

import functools
import math
import sys
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.sources.tables import read_table

UNDETERMINED = "und"
# What is learnt: the languages with most labelled texts, from so many texts of each, so many passages of so many
# characters from anywhere in those texts.
MAX_LANGUAGES = 100
SAMPLE_DOCS = 150
SAMPLE_PASSAGES = 150
PASSAGE_CHARS = 300

_SPACE = 32
_PAD, _UNKNOWN = 0, 1  # columns of an automaton; those of the sample's bytes come after
_BLOCK = 256  # bytes that are parsed in a row; a phrase ends at the end of a block
_CHUNK_CHARS = 1_000_000


def labelled_sample(docs: DataFrame, learn_from: Column) -> dict[str, str]:
    """Text per language from labelled documents, chosen by hashes of their texts.

    Each of ``SAMPLE_DOCS`` texts gives one passage, then each a second one, until ``SAMPLE_PASSAGES`` are found. So
    samples are equally long, but for languages with less labelled text.
    """
    known = docs.where(learn_from & F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", F.xxhash64("text").alias("hash"), "text"
    )
    different = F.count_distinct("hash").alias("n")  # copies are drawn together and count once
    largest = known.groupBy("lang").agg(different).orderBy(F.desc("n"), "lang").limit(MAX_LANGUAGES)
    sizes = {r["lang"]: r["n"] for r in largest.collect()}
    if not sizes:
        return {}
    drawn = F.pmod("hash", F.lit(1 << 40)) / F.lit(float(1 << 40))
    share = F.element_at(F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, 3.0 * SAMPLE_DOCS / n))), F.col("lang"))
    of_text = Window.partitionBy("lang", "hash").orderBy(F.xxhash64("hash", "at"), "at")
    of_language = Window.partitionBy("lang").orderBy("turn", "drawn", "hash")
    texts = (
        known.withColumn("drawn", drawn)
        .where(F.col("drawn") < share)
        .dropDuplicates(["lang", "hash"])
        .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("drawn", "hash")))
        .where(F.col("n") <= SAMPLE_DOCS)
    )
    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), F.lit(0))
    rows = (
        texts.select("lang", "hash", "drawn", F.posexplode(passages).alias("at", "passage"))
        .withColumn("turn", F.row_number().over(of_text))
        .where(F.col("turn") <= SAMPLE_PASSAGES)
        .withColumn("n", F.row_number().over(of_language))
        .where(F.col("n") <= SAMPLE_PASSAGES)
        .orderBy("lang", "n")
        .collect()  # bounded by the limits above
    )
    return {lang: "\n".join(r["passage"] for r in rows if r["lang"] == lang) for lang in sorted({r["lang"] for r in rows})}


@functools.cache
def letter_table() -> np.ndarray:
    """For each code point, whether it is a letter or a mark on one."""
    points = map(chr, range(sys.maxunicode + 1))
    return np.fromiter((c.isalpha() or unicodedata.category(c)[0] == "M" for c in points), bool, sys.maxunicode + 1)


def letter_bytes(text: str, letters: np.ndarray) -> np.ndarray:
    """Lower-case letters as UTF-8, with one space for all that stands between words."""
    parts = []
    for at in range(0, len(text), _CHUNK_CHARS):
        points = np.frombuffer(text[at : at + _CHUNK_CHARS].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        space = ~letters[points]
        again = space.copy()
        again[1:] &= space[:-1]
        again[:1] = False
        words = np.where(space, np.uint32(_SPACE), points)[~again]
        parts.append(np.frombuffer(words.tobytes().decode("utf-32-le").encode(), np.uint8))
    return np.concatenate(parts) if parts else np.zeros(0, np.uint8)


def suffix_automaton(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Next states as a table ``[state, column]``, and the column of each byte.

    State 1 is the start and -1 says that no step is left. State 0 stands for a byte that the sample doesn't have.
    """
    steps, link, length = [{}, {}], [0, 0], [0, 0]
    last = 1
    for c in sample.tolist():
        new = len(steps)
        steps.append({})
        link.append(1)
        length.append(length[last] + 1)
        p = last
        while p and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p:
            q = steps[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy = len(steps)
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = link[new] = copy
                while p and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
        last = new
    known = np.unique(sample)
    columns = np.full(256, _UNKNOWN, np.int32)
    columns[0] = _PAD  # no letter has this byte
    columns[known] = np.arange(len(known)) + _UNKNOWN + 1
    table = np.full((len(steps), len(known) + _UNKNOWN + 1), -1, np.int32)
    for state, row in enumerate(steps):
        table[state, columns[list(row)]] = list(row.values())
    table[:, _PAD] = np.arange(len(steps))
    return table, columns


def count_phrases(blocks: np.ndarray, automaton: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Phrases that each column of ``blocks`` (bytes by position, then zeros) needs."""
    table, columns = automaton
    width, steps, start = table.shape[1], table.ravel(), np.maximum(table[1], 0)
    state = np.zeros(blocks.shape[1], np.int32)
    phrases = np.zeros(blocks.shape[1], np.int32)
    for row in blocks:
        column = columns.take(row)
        after = steps.take(state * width + column)
        ended = after < 0
        phrases += ended
        state = np.where(ended, start.take(column), after)
    return phrases


def parse_phrases(texts: list[str], letters: np.ndarray, automata: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs in each language, and the bytes of its letters."""
    found = [letter_bytes(t, letters) for t in texts]
    n_blocks = [-(-len(f) // _BLOCK) for f in found]
    starts = np.cumsum([0, *n_blocks])
    flat = np.zeros(starts[-1] * _BLOCK, np.uint8)
    for f, at in zip(found, starts):
        flat[at * _BLOCK : at * _BLOCK + len(f)] = f
    blocks = np.ascontiguousarray(flat.reshape(-1, _BLOCK).T)
    owner = np.repeat(np.arange(len(texts)), n_blocks)
    phrases = [np.bincount(owner, count_phrases(blocks, a), len(texts)) for a in automata]
    return np.array(phrases).T, np.array([len(f) for f in found])


def identify(docs: DataFrame, samples: dict[str, str], carried: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``row, lang_pred, score, cost`` for every row of ``docs``, by its whole ``text``.

    ``row`` is a struct of the columns named in ``carried``, which have no part in the prediction.

    ``score`` is how much cheaper the best language is than the next, 0 to 1; ``cost`` estimates the bits per byte
    of letters. A null text, or one without a letter, is ``und`` with score 0, and so is every text if there are no
    samples. On a tie the first language by name wins. Very long texts are read whole, in parts.
    """
    letters = letter_table()
    encoded = [letter_bytes(text, letters) for text in samples.values()]
    bits = math.log2(max(map(len, encoded), default=0) + 1)  # names a place in the longest sample
    # at most MAX_LANGUAGES tables, each bounded by the length of a sample
    shared = docs.sparkSession.sparkContext.broadcast((list(samples), letters, [suffix_automaton(e) for e in encoded]))

    def predict(texts):
        languages, letters, automata = shared.value
        lettered = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))]
        names = np.full(len(texts), UNDETERMINED, object)
        scores, costs = np.zeros(len(texts)), np.full(len(texts), np.nan)
        if lettered and languages:
            phrases, lengths = parse_phrases([texts[i] for i in lettered], letters, automata)
            found = phrases * bits / lengths[:, None]
            names[lettered] = np.array(languages, object)[found.argmin(axis=1)]
            best = np.sort(found, axis=1)
            costs[lettered] = best[:, 0]
            scores[lettered] = 1 - best[:, 0] / best[:, 1] if len(languages) > 1 else 1.0
        return names, scores, costs

    def run(batches):
        for batch in batches:
            texts, at = batch.column("text").to_pylist(), 0
            while at < len(texts):
                end, size = at, 0
                while end < len(texts) and size < _CHUNK_CHARS:
                    size += len(texts[end] or "")
                    end += 1
                names, scores, costs = predict(texts[at:end])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("row").slice(at, end - at),
                        pa.array(names, pa.string()),
                        pa.array(scores),
                        pa.array(costs, from_pandas=True),
                    ],
                    ["row", "lang_pred", "score", "cost"],
                )
                at = end

    rows = docs.select(F.struct(*carried).alias("row"), F.col("text").cast("string").alias("text"))
    row = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(run, f"row {row}, lang_pred string, score double, cost double")


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, chosen by id, that training never sees."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(4)) == 2, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from the labels of those that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    samples = labelled_sample(docs, ~held_out(F.col("doc_id")))
    return identify(docs, samples).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "lang_pred", "score", "cost"
    )
