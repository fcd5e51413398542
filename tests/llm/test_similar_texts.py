"""The similarity join against comparing every pair of texts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starforge.llm import regions, similar_texts
from starforge.operators.components import connected_components
from starforge.llm.similar_texts import similar_groups


def plain_groups(rows: list[tuple[int, str | None]], percent: int) -> set[tuple[int, int, int]]:
    sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        n = max(1, len(words) - 3)
        sets.append((doc_id, {tuple(words[i:i + 4]) for i in range(n)} if words else set()))
    group = {doc_id: doc_id for doc_id, _ in sets}
    for i, (a, one) in enumerate(sets):
        for b, two in sets[:i]:
            if one and two and 100 * len(one & two) >= percent * len(one | two):
                old, new = sorted((group[a], group[b]), reverse=True)
                group = {k: new if v == old else v for k, v in group.items()}
    return {(doc_id, len(s), group[doc_id]) for doc_id, s in sets}


@pytest.fixture(scope="module")
def rows():
    """Made up for this test: copies, edited copies in chains, a shared passage, odd texts."""
    rng = random.Random(11)

    def word():
        return "".join(rng.choices("abcdefghij", k=4))
    passage = [word() for _ in range(60)]
    texts: list[str | None] = [None, "", " \n ", "one", "ONE", "one two three", "one two three",
                               "a b c d", "A b\tc d", "é è", "É è"]
    for family in range(8):
        words = [word() for _ in range(rng.choice([6, 30, 90, 200]))]
        for _ in range(12 if family else 60):
            words = list(words)
            for _ in range(rng.choice([0, 1, 2, 6])):
                words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    texts += [" ".join([word() for _ in range(40)] + passage + [word() for _ in range(50)])
              for _ in range(40)]
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("common,small,block", [(64, 64, 2048), (5, 4, 16), (10**9, 3, 8)])
def test_groups_equal_comparing_all_pairs(spark, rows, monkeypatch, common, small, block):
    monkeypatch.setattr(similar_texts, "COMMON", common)
    monkeypatch.setattr(similar_texts, "SMALL_REGION", small)
    monkeypatch.setattr(regions, "BLOCK", block)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, size string")
    got = similar_groups(docs).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == plain_groups(rows, 85)
    assert max(Counter(r.component_id for r in got).values()) > 10


def test_pivots_cut_a_group_of_near_copies(spark, monkeypatch):
    """Most pairs of a large group needn't be compared, and no link is lost."""
    monkeypatch.setattr(regions, "BLOCK", 32)
    rng = random.Random(5)
    near, far = range(200), range(1000, 1100)
    # Made up for this test: copies with one own shingle, one with 17, and a second group.
    sets = {i: {*near} | {10_000 + i} for i in range(400)}
    sets[400] = {*near} | {20_000 + i for i in range(34)}
    sets[401] = {*near} | {20_000 + i for i in range(68)}
    sets |= {i: {*far} | {30_000 + i} for i in range(500, 700)}
    rows = [(7, i, len(s), True) for i, s in sets.items()]
    rng.shuffle(rows)
    members = spark.createDataFrame(rows, "region long, doc_id long, size long, far boolean")
    stored = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()],
                                   "doc_id long, first array<long>")
    links, cells = regions.cut_regions(members, stored, 85)
    cells = cells.collect()
    pairs = sum({r.region: r.pairs for r in cells}.values())
    assert pairs < len(sets) ** 2 / 20
    group = {r.id: r.component for r in connected_components(links).collect()}

    def linked(a, b):
        return 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    together = {}
    for r in cells:
        together.setdefault(r.doc_id, set()).add(r.region)
    for a in sets:
        for b in sets:
            if a < b and linked(a, b) and group.get(a, a) != group.get(b, b):
                assert together.get(a, set()) & together.get(b, set()), (a, b)


def test_without_links_or_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (6, None)], "doc_id long, text string")
    assert {tuple(r) for r in similar_groups(docs).collect()} == {(5, 2, 5), (6, 0, 6)}
    assert similar_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 90), (90, 100), (95, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(1, 61)} | {(95, 90), (100, 90)}
