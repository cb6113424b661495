"""Near duplicates, repeated passages and embeddings against brute force on small made-up rows."""

import random

import numpy as np
import pytest

from gridpulse.functions.components import connected_components
from gridpulse.llm import embedding_dedup, minhash_dedup, passage_dedup

rng = random.Random(5)
WORDS = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]


def text(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(t, n):
    words = t.split()
    for _ in range(n):
        words[rng.randrange(len(words))] = "edit%d" % rng.randrange(10**6)
    return " ".join(words)


def groups(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: find(i) for i in ids}


@pytest.mark.parametrize("few", [12, 2])
def test_near_duplicates_equal_brute_force(make_docs, monkeypatch, few):
    monkeypatch.setattr(minhash_dedup, "FEW", few)
    base = text(150)
    texts = [edited(base, k % 9) for k in range(60)] + [text(40) for _ in range(30)]
    texts += [None, "", " \n", "two words", "Two WORDS", "one", texts[0], texts[0], texts[61].upper()]
    sets = [set(minhash_dedup.shingle_set(t, 3).tolist()) for t in texts]
    want = groups(range(len(texts)), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]))
    rows = minhash_dedup.near_duplicates(make_docs(texts), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(sets[r.doc_id]) for r in rows)


def test_near_duplicates_of_odd_ids(make_docs):
    rows = minhash_dedup.near_duplicates(make_docs(["a b c d"] * 4, ids=[None, 7, 7, None])).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [(0, 0, True)] * 2 + [(7, 7, True)] * 2
    assert minhash_dedup.near_duplicates(make_docs([])).count() == 0


@pytest.mark.parametrize("common", [passage_dedup._COMMON, 1])
def test_removed_bytes_equal_brute_force(make_docs, monkeypatch, common):
    monkeypatch.setattr(passage_dedup, "_COMMON", common)
    passage = text(60) + " é中"
    texts = [text(30) + passage, passage, edited(passage, 2) + text(9), None, "", "a" * 400, "ab" * 200, "x" * 99, "x" * 100,
             "x" * 100, passage + passage, "é" * 80]
    rows = {r.id: r for r in passage_dedup.without_repeats(make_docs(texts)).collect()}
    seen = set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = np.zeros(len(data) + 1, bool)
        for s in range(len(data) - 99):
            if data[s : s + 100] in seen:
                gone[s : s + 100] = True
            seen.add(data[s : s + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = int(np.count_nonzero(gone[1:] < gone[:-1]))
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, rows[i].kept) == (len(data), int(gone.sum()), spans, kept)


def test_strings_of_a_common_phrase_do_not_meet(make_docs, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_COMMON", 20, raising=False)
    find = passage_dedup._find_repeats

    def watched(batches):
        strings = {}

        def seen():
            for batch in batches:
                for anchor, string in zip(batch.column("anchor").to_pylist(), batch.column("string").to_pylist()):
                    strings.setdefault(anchor, set()).add(string)
                    assert len(strings[anchor]) <= 20
                yield batch

        return find(seen())

    monkeypatch.setattr(passage_dedup, "_find_repeats", watched)
    phrase = text(15)
    rows = passage_dedup.without_repeats(make_docs([f"{text(20)} {phrase} {text(20)}" for _ in range(200)])).collect()
    assert len(rows) == 200 and sum(r.n_removed > 0 for r in rows) < 100


def test_cut_texts_keep_their_columns(make_docs):
    passage = "".join(map(chr, range(0x4E00, 0x4E00 + 40)))
    docs = make_docs([None, passage + " end", "start " + passage, passage])
    cut = passage_dedup.cut_repeats(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: r.text for r in cut.collect()} == {0: None, 1: passage + " end", 2: "start "}


def test_first_of_repeated_rows_stays_whole(make_docs):
    one, other, third = text(40), text(40), text(40)
    docs = make_docs([one, one, other, other, third, one + third, "short", "short"], ids=[7, 7, None, None, None, 7, 8, 8])
    left = [(r.doc_id, r.text) for r in passage_dedup.cut_repeats(docs).collect()]
    assert (None, other) in left and (None, third) in left and left.count((8, "short")) == 2
    assert sum(one in t for _, t in left) == 1
    assert all(sum(t.count(p) for _, t in left) == 1 for p in (one, other, third))


def test_embedding_links_equal_brute_force(spark):
    g = np.random.default_rng(1)
    vectors = [v.tolist() for v in np.repeat(g.normal(size=(12, 8)), 6, axis=0) + g.normal(size=(72, 8)) * 0.12]
    rows = [(i, v, i // 30) for i, v in enumerate(vectors)]
    rows += [(100, vectors[0], 0), (101, vectors[0], None), (102, None, 0), (103, [0.0] * 8, 0), (104, [float("nan")] * 8, 0),
             (105, [None] + [1.0] * 7, 0), (106, [1.0], 0), (107, [2.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    usable = {i: (v, label) for i, v, label in rows if label is not None and i not in (102, 103, 104, 105)}

    def linked(a, b):
        if a not in usable or b not in usable or usable[a][1] != usable[b][1] or len(usable[a][0]) != len(usable[b][0]):
            return False
        x, y = np.array(usable[a][0]), np.array(usable[b][0])
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    ids = [r[0] for r in rows]
    want = groups(ids, linked)
    for block in (2048, 7):
        got = embedding_dedup.linked_embeddings(frame, block=block).collect()
        assert {r.vec_id: r.component_id for r in got} == want
        assert all(r.n_links == sum(linked(r.vec_id, j) for j in ids if j != r.vec_id) for r in got)


def test_components_of_a_long_path(spark):
    path = [(i, i + 1) for i in range(10, 60)] + [(5, 4), (4, 4)]
    found = connected_components(spark.createDataFrame(path, "a long, b long")).collect()
    assert {r.id: r.component for r in found} == {**{i: 10 for i in range(10, 61)}, 4: 4, 5: 4}


def test_long_texts_are_looked_through_in_parts(monkeypatch):
    """Each window has the anchor that it has in the whole text, and none is lost or doubled where parts meet."""
    text = np.random.default_rng(8).integers(97, 101, 3000, np.uint8).tobytes()

    def anchors():
        h, first, count = passage_dedup.anchor_runs(text)
        return np.repeat(first, count), np.repeat(h, count), np.concatenate([np.arange(a, a + n) for a, n in zip(first, count)])

    _, whole, windows = anchors()
    assert windows.tolist() == list(range(len(text) - passage_dedup.LENGTH + 1))
    monkeypatch.setattr(passage_dedup, "_PART", 257)
    _, parts, windows = anchors()
    assert windows.tolist() == list(range(len(text) - passage_dedup.LENGTH + 1)) and parts.tolist() == whole.tolist()


def test_very_large_and_small_components_link(spark):
    vectors = [[1e200, 1e200], [1.0, 1.0], [1e-200, 1e-200], [1e308, -1e308], [5e-324, 0.0], [3.0, 0.0]]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in embedding_dedup.linked_embeddings(rows).collect()}
    assert found == {0: (2, 0), 1: (2, 0), 2: (2, 0), 3: (0, 3), 4: (1, 4), 5: (1, 4)}
