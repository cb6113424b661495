"""Encoders against the libraries on whole texts, made up to hold odd characters."""

import os
import random
import zlib

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from gridpulse.llm import subword_pieces, token_counts, token_files, tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
rng = random.Random(3)
ODD = [
    None, "", " ", "  \n\n a  b ", "word, word. Word's 12.5,", "a<|endoftext|>b  <|endoftext|> c", "x\x1cy\x85z\xa0w",
    "▁literal", "İstanbul K ﬁ é é", "中文 русский 😀" * 5, "a" * 3000, "the " * 4000, "same", "same",
    *("".join(rng.choice("aabthe  \n.,'éß中😀0") for _ in range(60)) for _ in range(40)),
]


def test_counts_equal_the_library(make_docs):
    lib = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    got = {r.doc_id: tuple(r)[1:] for r in token_counts.token_counts(make_docs(ODD), f"{FOLDER}/byte_bpe_50k.json").collect()}
    for i, text in enumerate(ODD):
        n = len(lib.encode(text or "", add_special_tokens=False))
        assert got[i] == (len((text or "").encode()), n, n > 512)


def test_token_table_reads_back_what_the_library_gives(spark, make_docs, tmp_path):
    lib = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    token_files.write_token_table(make_docs(ODD), f"{FOLDER}/word_bpe_49k.json", f"{tmp_path}/tokens")
    table = token_files.read_token_table(spark, f"{tmp_path}/tokens")
    sums = {r.doc_id: r.ids_crc32 for r in token_files.ids_checksum(table).collect()}
    start = 0
    for i, r in enumerate(table.orderBy("doc_id").collect()):
        ids = lib.encode(ODD[i] or "", add_special_tokens=False).ids + [1]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (i, start, len(ids), ids)
        assert sums[i] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_new_words_of_plain_letters_need_the_model_only(monkeypatch):
    content = tokenizer.read_tokenizer(f"{FOLDER}/word_bpe_49k.json")
    lib, encoded = tokenizer.load(content), []

    class Recording:
        def __getattr__(self, name):
            return getattr(lib, name)

        def encode(self, text, **options):
            encoded.append(text)
            return lib.encode(text, **options)

    monkeypatch.setattr(tokenizer, "load", lambda _: Recording())
    pieces = tokenizer.worker_ids.__wrapped__(content)
    words = ["thonre", "éauxchaux", "wordless&&&", "ñandú,", "a"]
    encoded.clear()
    found = [np.frombuffer(pieces[w], np.int32).tolist() for w in words]
    assert not {w.strip("&,") for w in words} & set(encoded)
    assert found == [lib.encode(w, add_special_tokens=False).ids for w in words]


def test_punctuation_after_letters_that_become_a_mark(make_docs):
    texts = ["İ, x", "क़. x", "Aİ}", "é, É. ß!! x's, 1, a1,"]
    for name in ("word_bpe_49k", "byte_bpe_50k"):
        lib = Tokenizer.from_file(f"{FOLDER}/{name}.json")
        rows = token_files.encode_documents(make_docs(texts), f"{FOLDER}/{name}.json", 1).collect()
        assert {r.doc_id: r.ids for r in rows} == {i: lib.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_pieces_equal_the_library_and_decode_to_the_text(make_docs):
    model = f"{FOLDER}/piece_bpe_32k.model"
    lib = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = subword_pieces.decode_pieces(subword_pieces.encode_pieces(make_docs(ODD), model), model).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r.doc_id] or ""
        assert r.ids == lib.encode(text) and r.decoded == text.replace("▁", " ")


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        model = subword_pieces.PieceModel(f.read())
    encode_equal, encoded = model.encode_equal, []
    monkeypatch.setattr(model, "encode_equal", lambda parts, n: encoded.extend(parts) or encode_equal(parts, n))
    words = ["thonre", "éauxchaux", "enlichberg", "ndorring"]
    ends = ["###", "&&&", "$$$", "%%%", ".\n", "!!", ",", "."]
    text = " ".join(w + e for w in words for e in ends)
    ids = model.encode([text, "", text])
    assert len(encoded) <= len(words) + 2 * len(ends)
    assert ids.to_pylist() == [model.library.encode(text), [], model.library.encode(text)]


def test_pieces_of_made_up_neighbours_equal_the_library():
    with open(f"{FOLDER}/piece_bpe_32k.model", "rb") as f:
        model = subword_pieces.PieceModel(f.read())
    pieces = [p.replace("▁", " ") for p in model.ids]
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(2000)]
    assert model.encode(texts).to_pylist() == model.library.encode(texts)


def test_empty_tables(make_docs):
    assert token_counts.token_counts(make_docs([]), f"{FOLDER}/byte_bpe_50k.json").count() == 0
    assert subword_pieces.encode_pieces(make_docs([]), f"{FOLDER}/piece_bpe_32k.model").count() == 0
