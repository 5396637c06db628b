"""Token encoding, decoding and the compressed token file against the tokenizers library."""

from __future__ import annotations

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ragloom.llm import marked_words, repair, token_store, word_table
from ragloom.llm.tokens import WordEncoder, vocabulary_path
from ragloom.session import scratch_path

ODD_TEXTS = ["", "it's  THE'S don't ÉTÉ naïve x²  ½ İstanbul ΣΑΣ µm ª", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
             "a\tb\x0bc\x1cd e\xa0f", "é éx \n̸", "漢字kana123 12.5% ...!!! foo-bar_baz's,", "x" * 5000, "\r\n a , b .", "👩‍👩‍👧 ÿ ß ẞ"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(vocabulary_path())


def ids_of(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_encoder(tokenizer, odd_rows):
    encoder = WordEncoder(vocabulary_path())
    for text in [*ODD_TEXTS, *(t for _, t in odd_rows)]:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids_of(tokenizer, text)


@pytest.mark.parametrize("table_words", [0, 20, 1000])
def test_encode_and_decode(make_docs, odd_rows, tokenizer, table_words):
    rows = odd_rows + [(100 + i, text) for i, text in enumerate(ODD_TEXTS)]
    docs = make_docs(rows)
    found = word_table.round_trip(docs, vocabulary_path(), table_words=table_words)
    assert found.columns == [c for c in docs.columns if c != "text"] + ["ids", "decoded"]
    want = [(i, ids_of(tokenizer, t)) for i, t in rows]
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["decoded"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted([(i, ids, tokenizer.decode(ids, skip_special_tokens=False)) for i, ids in want], key=repr)
    again = word_table.decode_ids(word_table.encode_texts(docs, vocabulary_path()), vocabulary_path())
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, found.collect()), key=repr)


def test_marked_words(make_docs, odd_rows):
    path = marked_words.vocabulary_path()
    library = SentencePieceProcessor(model_file=path)
    texts = [*ODD_TEXTS, " ", "  lead and trail  ", "▁ mark▁ in ▁text▁", "a\x00b <s> </s> <0x41>", "no " * 3000 + "x" * 3000]
    rows = odd_rows + [(100 + i, text) for i, text in enumerate(texts)]
    docs = make_docs(rows)
    found = marked_words.encode_texts(docs, path, decoded_col="content")
    assert found.columns == ["doc_id", "lang", "source", "digest", "ids", "content"]
    want = [(i, library.encode(t or "", add_bos=True, add_eos=True)) for i, t in rows]
    got = [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), r["content"]) for r in found.collect()]
    assert sorted(got, key=repr) == sorted([(i, ids, library.decode(ids)) for i, ids in want], key=repr)
    bare = marked_words.encode_texts(docs.select("text"), path, ends=False)
    assert bare.columns == ["ids"]
    assert sorted(bytes(r["ids"]) for r in bare.collect()) == sorted(np.array(ids[1:-1], "<u4").tobytes() for _, ids in want)
    again = marked_words.decode_ids(found.drop("content"), path, text_col="content")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, found.collect()), key=repr)


def test_vocabularies_with_pieces_across_words_are_refused(monkeypatch):
    class Crossing:  # a made-up vocabulary
        def get_piece_size(self):
            return 2

        def id_to_piece(self, i):
            return ["▁a", "a▁b"][i]

    monkeypatch.setitem(marked_words._PROCESSORS, "made-up", Crossing())
    with pytest.raises(ValueError, match="cross"):
        marked_words.check_vocabulary("made-up")


def test_grammar_round_trip_and_ranges():
    rng = np.random.default_rng(2)
    for ids in (np.empty(0, np.uint32), np.array([5], np.uint32), np.tile([1, 1, 1, 2], 900), rng.integers(0, 6, 5000), np.full(3000, 7)):
        grammar = repair.compress(ids.astype(np.uint32), 10)
        expander = repair.Expander(grammar)
        assert expander.read(0, len(ids)).tolist() == ids.tolist()
        for start, stop in ((0, 1), (17, 18), (3, 700), (len(ids) - 5, len(ids))):
            if 0 <= start and stop <= len(ids):
                assert expander.read(start, stop).tolist() == ids[start:stop].tolist()
    assert len(repair.compress(np.tile([1, 2, 3, 4], 1000).astype(np.uint32), 10).symbols) < 100


def test_token_file(spark, make_docs, odd_rows, tokenizer):
    path = scratch_path(spark, "test-token-ids")
    token_store.write_token_ids(make_docs(odd_rows), path, vocabulary_path(), 2)
    rows = token_store.read_token_ids(spark, path).orderBy("start").collect()
    order = sorted(odd_rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""))
    assert [r["doc_id"] for r in rows] == [i for i, _ in order]
    start = 0
    for row, (_, text) in zip(rows, order):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["start"] == start and ids == ids_of(tokenizer, text) + [2]
        start += len(ids)
    some = token_store.read_token_ids(spark, path, [3, 40]).collect()
    assert {(r["doc_id"], r["start"], bytes(r["ids"])) for r in some} == {(r["doc_id"], r["start"], bytes(r["ids"])) for r in rows if r["doc_id"] in (3, 40)}


def test_empty_tables(spark, make_docs):
    path = scratch_path(spark, "test-no-token-ids")
    token_store.write_token_ids(make_docs([]), path, vocabulary_path(), 2)
    assert token_store.read_token_ids(spark, path).count() == 0
    assert word_table.round_trip(make_docs([]), vocabulary_path()).count() == 0
    assert marked_words.encode_texts(make_docs([]), marked_words.vocabulary_path()).count() == 0
