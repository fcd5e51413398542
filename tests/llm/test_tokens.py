"""Token files and packing: exact round trips against the tokenizer itself."""

from __future__ import annotations

import random
from functools import lru_cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm.elias_fano import EliasFano, encode
from starforge.llm.packing import balance, pack, pack_documents
from starforge.llm.token_files import read_token_file, write_token_file
from starforge.llm.tokens import WordTokenizer, tokenizer_file

# Made up for these tests: null, empty, white space in odd places, repeated and very long texts.
TEXTS = [None, "", " ", "one", " lead", "trail ", "a  b", "a   b \n c\t d", "tab\tx \x1c y  z",
         "don't stop, it's 12,345!", "é è ñ 漢字 🙂 x", "<|endoftext|> in text", "same", "same",
         "x" * 5000, "word " * 9000, "Ünï cödé\r\n\r\n  next"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra", 7) for i, t in enumerate(TEXTS)] + [(3, "a repeated id", "extra", 7)]
    random.Random(5).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")


@lru_cache(maxsize=1)
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file())


def plain_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_whole_texts_do(monkeypatch):
    monkeypatch.setattr("starforge.llm.tokens.CACHE_BYTES", 3000)  # the cache empties often
    fast = WordTokenizer(tokenizer_file())
    rng = random.Random(1)
    mixed = ["".join(rng.choices(["ab", " ", "  ", "\n", "7", ",", "'s", "é", "\x85"], k=40))
             for _ in range(300)]
    for text in [t or "" for t in TEXTS] + mixed:
        assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain_ids(text), repr(text)


def test_a_word_is_encoded_once_whatever_sign_follows():
    fast = WordTokenizer(tokenizer_file())
    text = "See later, later. later; later: later! (later)"
    assert np.frombuffer(fast.encode(text), "<u4").tolist() == plain_ids(text)
    assert [p for p in fast.known if p.startswith(" later")] == [" later"]


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 1, 9, 300, 10**12],
                                    list(range(0, 90000, 37))])
def test_elias_fano_returns_its_values(values):
    coded = EliasFano(encode(np.array(values, np.int64)))
    assert coded.to_array().tolist() == values
    assert [coded[i] for i in range(len(coded))] == values
    for start, stop in [(0, 1), (1, 3), (255, 257), (256, 512), (300, 90000 // 37), (4, 4)]:
        if stop <= len(values):
            assert coded.between(start, stop).tolist() == values[start:stop]


def test_token_file_round_trip(spark, docs, scratch):
    write_token_file(docs, f"{scratch}/tokens")
    rows = sorted(read_token_file(spark, f"{scratch}/tokens").collect(),
                  key=lambda r: (r.doc_id, r.start))
    want = sorted(docs.collect(), key=lambda r: (r.doc_id, r.text or ""))
    at = 0
    for got, doc in zip(rows, want, strict=True):
        ids = [*plain_ids(doc.text), 0]
        assert (got.doc_id, got.start, got.n_tokens) == (doc.doc_id, at, len(ids))
        assert np.frombuffer(got.ids, "<u4").tolist() == ids
        at += len(ids)


def test_token_file_looks_up_documents(spark, scratch, monkeypatch):
    monkeypatch.setattr("starforge.llm.token_files.SEGMENT_TOKENS", 50)
    rows = [(i, f"text {i} " * (i % 5)) for i in range(-300, 300, 3)]
    rows += [(9, "again"), (-2**63, "least"), (2**63 - 1, "greatest")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    write_token_file(docs, f"{scratch}/tokens")
    every = read_token_file(spark, f"{scratch}/tokens").collect()
    assert sorted(r.doc_id for r in every) == sorted(i for i, _ in rows)
    wanted = [9, 10, -300, 297, -2**63, 2**63 - 1, 9, 5000]
    found = read_token_file(spark, f"{scratch}/tokens", wanted).collect()
    assert sorted(found) == sorted(r for r in every if r.doc_id in wanted) and len(found) == 6
    assert read_token_file(spark, f"{scratch}/tokens", []).count() == 0


def test_empty_table(spark, docs, scratch):
    write_token_file(docs.limit(0), f"{scratch}/tokens")
    assert read_token_file(spark, f"{scratch}/tokens").count() == 0
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(6))
def test_windows_hold_every_token_once_without_padding(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 2, 255, 256, 257, 2048, 4096, rng.randrange(1, 9000)])
               for _ in range(rng.choice([0, 1, 2, 60]))]
    windows = pack(lengths)
    seen = [np.zeros(n, int) for n in lengths]
    for size, pieces in windows:
        assert size <= 2048 and size & (size - 1) == 0 and sum(n for *_, n in pieces) == size
        for doc, start, n in pieces:
            seen[doc][start:start + n] += 1
    assert all((s == 1).all() for s in seen)
    sizes = [size for size, _ in windows]
    held = np.bincount(balance(sizes, 8192), weights=sizes) if sizes else np.zeros(1)
    assert held.max() - held.min() <= 2048


def test_packed_pieces_join_to_their_documents(docs):
    pieces = {}
    sequences = {}
    for r in pack_documents(docs).collect():
        pieces.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.ids))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.window_tokens))
    want = sorted((d.doc_id, [*plain_ids(d.text), 1]) for d in docs.collect())
    got = sorted((k[0], np.frombuffer(b"".join(ids for _, ids in sorted(v)), "<u4").tolist())
                 for k, v in pieces.items())
    assert got == want
    for parts in sequences.values():
        ends = np.cumsum([n for _, n, _ in sorted(parts)])
        assert [o for o, *_ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] == parts[0][2]
