"""Mixing, languages, fingerprints, licenses and the pipeline."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridpulse.llm import fingerprints, language_id, license_scan, source_mix
from tests import compare


def shared_out(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    total, target, full = sum(sizes), [0.0] * len(sizes), set()
    while True:
        rest = total - sum(target[i] for i in full)
        free = [i for i in range(len(sizes)) if i not in full]
        for i in free:
            target[i] = rest * weights[i % len(weights)] / sum(weights[j % len(weights)] for j in free)
        over = {i for i in free if target[i] > most * sizes[i]}
        if not over:
            return target
        for i in over:
            target[i] = most * sizes[i]
        full |= over


def test_mix_meets_its_targets(make_docs):
    names = ["a", "b", "c", "d", None]
    counts = [5, 300, 200, 90, 100]
    sources = [n for n, k in zip(names, counts) for _ in range(k)]
    docs = make_docs([" w" * (1 + i % 13) for i in range(len(sources))], sources=sources)
    sizes = source_mix.document_sizes(docs)
    total = {r.source: r.n for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    want = dict(zip(names, shared_out([total[n] for n in names], (5, 2, 1), 3)))
    taken = {}
    for r in source_mix.mix_sources(docs).collect():
        taken[r.source] = taken.get(r.source, 0) + len(r.text.split())
    for r in source_mix.source_targets(sizes).collect():
        assert r.target == pytest.approx(want[r.source])
        assert abs(taken[r.source] - r.target) <= 13
    assert source_mix.mix_sources(docs).columns == docs.columns


@pytest.mark.parametrize("long", [[4000], [4000, 4000], [900, 70_000, 3000], [1500] * 7])
def test_long_documents_keep_the_target(make_docs, long):
    sizes = [*long, *[10] * 400, 3000, 5000]
    docs = make_docs(["w " * n for n in sizes], sources=["a"] * (len(sizes) - 2) + ["b", "c"])
    counts = source_mix.copy_counts(source_mix.document_sizes(docs)).collect()
    assert sorted(map(tuple, counts), key=str) == sorted(map(tuple, source_mix.copy_counts(source_mix.document_sizes(docs)).collect()), key=str)
    rows = [r for r in counts if r.source == "a"]
    taken, target = sum(sizes[r.doc_id] * r.copies for r in rows), rows[0].target
    assert {r.copies for r in counts} <= {0, 1, 2, 3}
    # what the short documents can add to whole copies of the long ones
    whole = int(target / rows[0].source_size)
    sums = {0}
    for n in long:
        sums |= {x + n for x in sums}
    open_words = target - whole * rows[0].source_size
    nearest = min(max(x - open_words, open_words - x - 4000, 0) for x in sums)
    assert abs(taken - target) <= nearest + 10


def test_query_of_the_mix(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = source_mix.mixed_document_words(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r.size for r in own) / 2


def test_mix_of_odd_rows(make_docs):
    assert source_mix.mix_sources(make_docs([])).count() == 0
    assert source_mix.mix_sources(make_docs([None, "", " "])).count() == 0
    assert source_mix.mix_sources(make_docs(["a b", "a b"], ids=[None, None])).count() == 2


def test_held_out_languages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language_id.document_languages(spark, folder).where("held_out")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    assert found.join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_of_odd_rows(make_docs):
    docs = make_docs([None, "", "12 + 3", "der und die", "the and of", "x"], langs=[None, "en", "en", "de", "en", None])
    samples = language_id.labelled_sample(docs, F.lit(True))
    got = {r.row.doc_id: r.lang_pred for r in language_id.identify(docs, samples).collect()}
    assert [got[i] for i in range(5)] == ["und", "und", "und", "de", "en"]
    assert {r.lang_pred for r in language_id.identify(docs, {}).collect()} == {"und"}


def longest_match_phrases(text, sample):
    """Phrases of a text, found by trying ever longer ones."""
    n, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        n, at = n + 1, end if text[at : at + 1] in sample else at + 1
    return n


def test_phrases_equal_a_plain_parser():
    letters = language_id.letter_table()
    samples = ["the cat sat on the mat and the dog", "кот сидел на ковре", "一只猫坐在垫子上", "𐐨𐐩 ok"]
    texts = ["the dog sat; THE cat!", "кот и пёс на ковре", "猫坐", "zzz", "𐐨𐐩𐐪 the", "a cat on the mat " * 90]
    encoded = [language_id.letter_bytes(s, letters) for s in samples]
    phrases, lengths = language_id.parse_phrases(texts, letters, [language_id.suffix_automaton(e) for e in encoded])
    for i, text in enumerate(texts):
        read = language_id.letter_bytes(text, letters).tobytes()
        blocks = [read[k : k + 256] for k in range(0, len(read), 256)]
        assert lengths[i] == len(read)
        assert list(phrases[i]) == [sum(longest_match_phrases(b, e.tobytes()) for b in blocks) for e in encoded]


def test_a_stray_label_changes_little(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    stray = spark.createDataFrame([(-1, "ok", "xx"), (-2, "une petite note", "yy")], docs.schema)
    out = language_id.held_out(F.col("doc_id"))
    samples = language_id.labelled_sample(docs.where(~out).unionByName(stray), F.lit(True))
    assert {"xx", "yy"} < set(samples)
    found = language_id.identify(docs.where(out), samples, ("lang",))
    assert found.agg(F.avg((F.col("row.lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_equal_costs_take_the_first_name(make_docs):
    sample = language_id.labelled_sample(make_docs(["the cat"] * 2, langs=["b", "a"]), F.lit(True))
    found = language_id.identify(make_docs(["the cat"]), sample).first()
    assert (found.lang_pred, found.score) == ("a", 0.0)


def test_samples_reach_into_whole_texts(make_docs):
    long = "".join(f"{i:04d}" for i in range(20_000))
    sample = language_id.labelled_sample(make_docs([long], langs=["en"]), F.lit(True))["en"].split("\n")
    assert len(sample) == language_id.SAMPLE_PASSAGES and all(p in long for p in sample)
    assert max(long.index(p) for p in sample) > len(long) * 0.8


def test_copies_do_not_shrink_the_sample(make_docs):
    texts = [f"text {i}" for i in range(100)] * 60
    sample = language_id.labelled_sample(make_docs(texts, langs=["en"] * len(texts)), F.lit(True))
    assert sorted(sample["en"].split("\n")) == sorted(set(texts))


def test_edited_copies_and_equal_texts(make_docs):
    texts = ["one two three four five six " * 9, "é中😀" * 11, None, "", "a b", "a b", "x" * 5000]
    rows = {r.doc_id: r for r in fingerprints.fingerprints_with_edits(make_docs(texts)).collect()}
    for i, t in enumerate(texts):
        t, after = t or "", texts[i - 1] or ""
        third = len(t) // 3
        edit = t[: len(t) - third] + after[:third]
        assert rows[i].n_chars == len(t)
        assert rows[i].edited_sha256 == hashlib.sha256(edit.encode()).hexdigest()
    assert rows[4].fingerprint == rows[5].fingerprint and rows[5].near_next == 1.0
    assert fingerprints.fingerprints_with_edits(make_docs([])).count() == 0


def test_short_near_copies_are_alike(spark):
    words = [[f"w{i}x{k}" for k in range(n)] for n in (10, 20) for i in range(60)]
    pairs = spark.createDataFrame([(" ".join(w), " ".join([*w[:-1], "end"])) for w in words], "a string, b string")
    alike = fingerprints.likeness(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b")), F.lit(False))
    assert {round(r[0], 6) for r in pairs.select(alike).collect()} == {round(5 / 7, 6), round(15 / 17, 6)}


def test_fractions_are_compared_at_the_smaller(spark):
    long = " ".join(f"w{k}" for k in range(4000))
    rows = spark.createDataFrame([(long[: len(long) // 80], long)], "a string, b string")
    a, b = fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))
    got = rows.select(a["one_in"], b["one_in"], fingerprints.likeness(a, b, F.lit(False)), F.size(b["hashes"])).first()
    assert (got[0] < got[1] == 8) and got[2] < 0.1 and 350 < got[3] < 650


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_license_phrases_equal_sql(spark, monkeypatch, folder):
    monkeypatch.setattr(compare, "TABLES", ("documents",))
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    found = license_scan.document_licenses(spark, path).drop("labels", "score")
    compare.assert_same(found, compare.duck(path, license_scan.LICENSE_PHRASES_SQL))


def test_notice_with_changed_words(make_docs):
    notice = "Permission is hereby granted, free of any charge, to any person obtaining a copy of this software"
    rows = license_scan.scan_licenses(make_docs(["intro " + notice, "MIT license mit License", None, "mit"])).orderBy("doc_id").collect()
    assert [(r.n_base, r.base_labels, r.labels) for r in rows] == [(0, "", "mit"), (2, "mit", "mit"), (0, "", ""), (0, "", "")]
    assert (rows[1].first_word, rows[1].last_word) == (0, 2)


def test_notices_stand_in_order(make_docs):
    gpl = "this program is free software you can redistribute it and or modify it under the terms of the gnu".split()
    labels = {
        "a creative commons attribution work": "cc",
        "creative commons x commons attribution": "",
        "commons attribution creative commons": "",
        " ".join(gpl): "gpl",
        " ".join(gpl[:5] + ["which"] + gpl[6:]): "gpl",
        " ".join(gpl[:9] + gpl[10:]): "gpl",
        " ".join(gpl[10:] + gpl[:10]): "",
        " ".join(f"{a} {b} word word" for a, b in zip(gpl, gpl[1:])): "",
        "mozilla public " * 3000 + "license": "mpl",
        "public license mozilla public " * 3000: "",
        "public license and mozilla public " * 3000: "",
    }
    rows = license_scan.scan_licenses(make_docs(list(labels))).orderBy("doc_id").collect()
    assert [r.labels for r in rows] == list(labels.values())
    assert all(0 <= r.score <= 1 for r in rows) and rows[0].score == rows[3].score == 1
    assert license_scan.scan_licenses(make_docs([])).count() == 0


def test_documents_without_labels_stay(spark, make_docs):
    docs = make_docs(["der und die", "12 + 3", None, "é", ""])
    assert [(r.doc_id, r.lang) for r in corpus_pipeline.drop_unreadable(spark, docs, "").collect()] == [(0, None), (3, None)]


def test_found_languages_stand_with_the_token_ids(spark):
    rows = [(0, "der Hund und die Katze", "s", "de"), (1, "the dog and the cat", "s", "en"), (2, "die Katze und der Hund", "t", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    encoded = corpus_pipeline.encode(spark, corpus_pipeline.drop_unreadable(spark, docs, ""), "")
    assert sorted((r.doc_id, r.source, r.lang) for r in encoded.collect()) == [(0, "s", "de"), (1, "s", "en"), (2, "t", "de")]


def test_near_duplicates_go_by_row(spark, make_docs):
    one, other, third = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    docs = make_docs([one, one, other, other, one, third, "", ""], ids=[4, 4, None, None, 9, 9, 5, 5])
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(4, one), (None, other), (9, third), (5, ""), (5, "")], key=str)


def test_pipeline_stages_keep_the_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = first = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.checkpointed(stage(spark, docs, folder))
        assert docs.columns == first.columns and docs.count() > 800
    assert corpus_pipeline.STAGES[-1][1](spark, docs, folder).count() == docs.count()
