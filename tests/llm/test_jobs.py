"""Every text job on whole small tables, against a plain version of what it promises."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from starforge.llm import jobs
from starforge.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in sorted(rows)}


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    found = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {d: e.ids for d, e in zip(texts, found)}


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rows_of(job, spark, folder) -> list[tuple]:
    return sorted(map(tuple, job(spark, folder).collect()))


def test_token_file(spark, folder, ids):
    want, start = [], 0
    for doc_id, own in ids.items():
        want.append((doc_id, start, len(own) + 1, crc([*own, 0])))
        start += len(own) + 1
    assert rows_of(jobs.token_file_documents, spark, folder) == want


def test_packing(spark, folder, ids):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in jobs.packed_pieces(spark, folder).collect():
        own = [*ids[r.doc_id], 1]
        assert (r.doc_tokens, r.ids_crc32) == (len(own), crc(own[r.start:r.start + r.length]))
        pieces[r.doc_id].append((r.start, r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == ids.keys()
    for total, spans in [(len(ids[d]) + 1, s) for d, s in pieces.items()] + [(None, s) for s in sequences.values()]:
        end = 0
        for start, length in sorted(spans):
            assert start == end and length > 0
            end += length
        assert end == total or total is None and end <= 2048


def test_shards(spark, folder, texts):
    got = jobs.document_shards(spark, folder).collect()
    slots, groups, held = defaultdict(list), defaultdict(set), defaultdict(int)
    for r in got:
        raw = texts[r.doc_id].encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(raw) + 1, zlib.crc32(raw), "bytes", None)
        slots[r.shard].append(r.slot)
        groups[raw].add(r.shard)
        held[r.shard] += r["size"]
    assert len(got) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    large = sum(held.values()) / 16
    assert all(len(g) == 1 for raw, g in groups.items() if len(raw) < large / 50)


def test_url_verdicts(spark, folder):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = jobs.url_verdicts(spark, folder).collect()
    assert len(got) == len(urls)
    for r in got:
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [k for k in rules for h, p in [k.split("/", 1)]
                if ("." + host).endswith("." + h) and path.startswith("/" + p)]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict == rules.get(rule, r.verdict)


def test_nearest_vectors(spark, folder):
    rows = {r.vec_id: r.embedding for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    whole = {i: np.array([math.floor(1024 * x) for x in v]) for i, v in rows.items()
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for query in sorted(i for i in whole if i % 100 == 0):
        scores = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:10]
        want += [(query, n, i, -score) for n, (score, i) in enumerate(scores, 1)]
    assert rows_of(jobs.nearest_vectors, spark, folder) == want


def luhn(number: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(number))) % 10 == 0


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)}


def test_personal_data(spark, folder, texts):
    for r in jobs.personal_data_spans(spark, folder).collect():
        found = {kind: [f"{kind}:{m.start()}:{m.end()}" for m in re.finditer(pattern, texts[r.doc_id])
                        if valid(m.group())] for kind, (pattern, valid) in BASE.items()}
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [len(s) for s in found.values()]
        base = [span for spans in found.values() for span in spans]
        assert r.base_sha256 == sha(",".join(base)) and set(base) <= set(r.spans.split(",") if base else ())


def test_contamination(spark, folder, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(r.text)
        n = min(13, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            windows[tuple(own[i:i + n])].add(str(r.item_id))
    sizes, want = {len(w) for w in windows}, []
    for doc_id, text in texts.items():
        own, hit, items = words(text), set(), set()
        for n in sizes:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i:i + n])):
                    hit |= set(range(i, i + n))
                    items |= found
        want.append((doc_id, len(own), len(hit), len(items), sha(",".join(sorted(items))),
                     bool(hit) and 20 * len(hit) >= len(own)))
    assert rows_of(jobs.benchmark_contamination, spark, folder) == want


def test_similar_texts(spark, folder, texts):
    sets, group = {}, {}
    for doc_id, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(own[i:i + 4]) for i in range(max(1, len(own) - 3))} if own else set()
        group[doc_id] = doc_id
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b]) if a < b else 0
            if both and 100 * both >= 85 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    assert rows_of(jobs.similar_text_groups, spark, folder) == [(d, len(s), group[d]) for d, s in sets.items()]


def test_quality(spark, folder, texts):
    got = rows_of(jobs.document_quality, spark, folder)
    assert [r[:2] for r in got] == [(d, zlib.crc32(str(d).encode()) % 3 == 1) for d in texts]
    assert all(0 <= score <= 1 and predicted == (score >= 0.5) for _, _, score, predicted in got)


def test_page_texts(spark, folder):
    pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    got = jobs.page_texts(spark, folder).collect()
    assert len(got) == len(pages)
    assert all((r.url, r.n_chars) == (pages[r.page_id].url, len(r.text)) for r in got)


def test_word_bpe_and_middles(spark, folder, texts):
    from starforge.llm.word_bpe import tokenizer_file as word_file
    tokenizer = Tokenizer.from_file(word_file())
    want = []
    for doc_id, text in texts.items():
        own = tokenizer.encode(text, add_special_tokens=False).ids
        want.append((doc_id, len(own), hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest(),
                     sha(tokenizer.decode(own, skip_special_tokens=False))))
    assert rows_of(jobs.word_bpe_round_trip, spark, folder) == want
    for r in jobs.middle_documents(spark, folder).collect():
        assert r.restored_sha256 == sha(texts[r.doc_id])
        assert (r.form == "plain") == (r.output_sha256 == r.restored_sha256)
