"""Byte-pair encoding against the tokenizer itself, and merges against one at a time."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from starforge.llm import word_bpe
from starforge.llm.word_bpe import PairEncoder, decode_ids, encode_texts, tokenizer_file

# Made up for these tests: null, empty, repeated and very long texts, odd spaces and scripts.
TEXTS = [None, "", " \n", "one", "one", "It's 42 o'clock, they'LL say!", "a\x1cb\x85c\xa0d　e",
         "<|endoftext|>in<|startoftext|> a text<|", "Σας ΣΑΣ İstanbul ŞŞ é é 漢字かな 🙂🙂",
         "aaaaaaa" * 3000, "word And more " * 9000, "́ start", "tab\tand\r\nlines\n"]


def plain(text: str | None) -> tuple[list[int], str]:
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_equals_the_tokenizer_on_whole_texts(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)] + [(3, "one", 5)],
                                 "doc_id long, text string, ids int")
    got = decode_ids(encode_texts(docs)).collect()
    assert len(got) == len(TEXTS) + 1
    for row in got:
        ids, text = plain(TEXTS[row.doc_id])
        assert (np.frombuffer(row["ids"], "<u4").tolist(), row.text) == (ids, text), row.doc_id
    assert decode_ids(encode_texts(docs.limit(0))).count() == 0


def test_mixed_texts_with_a_small_cache(monkeypatch):
    monkeypatch.setattr(word_bpe, "CACHE_BYTES", 5000)
    encoder, tokenizer = PairEncoder(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    rng = random.Random(1)
    pieces = ["the", "ing", "Re", " ", "  ", "\n", "7", ",", "'s", "é", "\x1f", "\x85", "<|endoftext|>", "ß"]
    for _ in range(40):
        texts = ["".join(rng.choices(pieces, k=rng.randrange(60))) for _ in range(20)]
        for text, ids in zip(texts, encoder.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(
                text, add_special_tokens=False).ids, repr(text)


def test_long_texts_in_parts(monkeypatch):
    monkeypatch.setattr(word_bpe, "PART_CHARS", 10)
    text = "some words, and  others withoutanyspaceatalltosplit "
    assert "".join(word_bpe._parts(text)) == text and len(list(word_bpe._parts(text))) > 2
