"""URL rules, neighbour search, shards, personal data, contamination, quality and page text."""

from __future__ import annotations

import random
import time
from collections import defaultdict

import numpy as np
import pytest

from starforge.llm import contamination
from starforge.llm.contamination import (PassageAutomaton, find_contamination, remove_contaminated,
                                         remove_passages, words)
from starforge.llm.html_text import Page, extract_text
from starforge.llm.neighbours import top_neighbours
from starforge.llm.personal_data import find_spans, redact, redact_personal_data
from starforge.llm.quality import score_quality
from starforge.llm.sharding import assign_shards
from starforge.llm.url_rules import RuleArray, judge_urls, write_rules


def test_url_rules(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow")]
    want = {  # url: (host, path, rule, verdict)
        None: ("", "", None, "allow"), "no scheme.com/en/": ("", "", None, "allow"),
        "http://A.Example.com/en/x?q=1": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "http://www.example.com/en/#a": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "x://com?a=://b/en/": ("com", "", None, "allow"), "s://é.net/EN/": ("é.net", "/EN/", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(want)), "page_id long, url string")
    got = judge_urls(pages, rules).collect()
    assert [tuple(r)[1:] for r in sorted(got)] == list(want.values())
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_long_hosts_have_few_parents(tmp_path):
    write_rules([("b.com/", "block")], tmp_path / "rules")
    rules = RuleArray(tmp_path / "rules")
    assert rules.keys("a." * 100000 + "b.com", "/x") == ["b.com/", "com/"]


def test_neighbours_equal_scoring_everything(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate([rng.integers(-50, 50, (300, 5)), np.tile([7, -3, 1, 0, 9], (200, 1))])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in sorted(top_neighbours(table, table.where("vec_id % 7 = 0"), 4).collect()):
        got[r.query_id].append((r.vec_id, r.score))
    for query in range(0, 500, 7):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(500) if i != query), key=lambda i: (-scores[i], i))[:4]
        assert got[query] == [(i, int(scores[i])) for i in best]
    assert top_neighbours(table.limit(0), table.limit(0)).count() == 0


def test_neighbours_in_many_shards_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr("starforge.llm.neighbours.SHARD_ROWS", 40)
    vectors = np.random.default_rng(4).integers(-50, 50, (200, 4))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + rows[:60], "vec_id long, vector array<long>")
    got = defaultdict(list)
    for r in sorted(top_neighbours(table, table.where("vec_id % 9 = 0"), 5).collect()):
        got[r.query_id].append((r["rank"], r.vec_id))
    for query in range(0, 200, 9):
        scores = vectors @ vectors[query]
        best = sorted((i for i in range(200) if i != query), key=lambda i: (-scores[i], i))[:5]
        assert got[query] == list(enumerate(best, 1))


def test_shards_hold_equal_bytes_and_whole_keys(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(1 << 60), rng.randrange(1, 900)) for i in range(3000)]
    rows += [(i, 12345, 400) for i in range(3000, 4500)] + [(i, 777, 50) for i in range(4500, 4550)]
    rows += [(4550, None, 9)]
    table = spark.createDataFrame(rows, "id long, key long, size long")
    got = assign_shards(table, 8, "key", "size", "id").collect()
    held, slots, keys = defaultdict(int), defaultdict(list), defaultdict(set)
    for r in got:
        held[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        keys[r.key].add(r.shard)
    assert len(got) == len(rows) and max(held.values()) < 1.01 * min(held.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(found) == 1 for key, found in keys.items() if key != 12345) and len(keys[12345]) > 1
    assert assign_shards(table.limit(0), 8, "key", "size", "id").count() == 0


def test_groups_that_fit_stay_whole_beside_a_hot_key(spark):
    rows = [(i, 5, 100) for i in range(3000)]  # one key with most rows
    rows += [(3000 + i, 10 + i // 20, 100) for i in range(400)] + [(4000 + i, 6, 100) for i in range(300)]
    table = spark.createDataFrame(rows, "id long, key long, size long")
    keys = defaultdict(set)
    for r in assign_shards(table, 8, "key", "size", "id").collect():
        keys[r.key].add(r.shard)
    assert len(keys.pop(5)) == 8 and all(len(found) == 1 for found in keys.values())


def test_personal_data(spark):
    # All persons, numbers and keys here are made up.
    text = ("Write to a.b@mail.example.com or +1 (314) 555-6532 4111111111111111 from 10.0.0.255, "
            "not 300.1.1.1; IBAN GB82 WEST 1234 5698 7654 32, password=abcdef123456")
    found = {(s.kind, text[s.start:s.end]) for s in find_spans(text)}
    assert found == {("email", "a.b@mail.example.com"), ("phone", "+1 (314) 555-6532"),
                     ("card", "4111111111111111"), ("ip", "10.0.0.255"),
                     ("iban", "GB82 WEST 1234 5698 7654 32"), ("secret", "abcdef123456")}
    assert redact("é x@y.zz!") == "é [email]!" and find_spans("9" * 50000 + "@" * 50000) == []
    assert redact("0" * 5000 + "1.1.1.1") == "[ip]"
    assert redact("login password: correcthorse") == "login password: [secret]"
    docs = spark.createDataFrame([(1, "x@y.zz", 6), (2, None, None)], "doc_id long, text string, n_chars long")
    assert {tuple(r) for r in redact_personal_data(docs).collect()} == {(1, "[email]", 7), (2, None, None)}


def plain_hits(text: list[bytes], items: dict[str, list[bytes]], window: int) -> tuple[int, list[str]]:
    hit, found = set(), set()
    for name, item in items.items():
        n = min(window, len(item))
        parts = {tuple(item[i:i + n]) for i in range(len(item) - n + 1)} if item else set()
        for i in range(len(text) - n + 1):
            if tuple(text[i:i + n]) in parts:
                hit |= set(range(i, i + n))
                found.add(name)
    return len(hit), sorted(found)


def test_passages_equal_looking_everywhere():
    rng = random.Random(4)
    for _ in range(200):
        def text(n):
            return [bytes([c]) for c in rng.choices(b"abc", k=n)]
        items = {str(i): text(rng.choice([0, 2, 3, 5, 9, 14])) for i in range(5)}
        document = text(rng.choice([0, 1, 8, 40]))
        spans, found = PassageAutomaton(items.items(), 5).match(document)
        assert (sum(e - s for s, e in spans), found) == plain_hits(document, items, 5)


def test_long_passage_covers_earlier_short_ones():
    text = [b"%d" % i for i in range(13)]
    items = {"a": text[:2], "b": text[5:7], "c": text}
    assert PassageAutomaton(items.items()).match(text) == ([(0, 13)], ["a", "b", "c"])


def test_contaminated_documents_go(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, "Start, " + item.upper() + "!", 5), (2, "clean", 6), (3, None, 7)],
                                 "doc_id long, text string, n_words int")
    items = spark.createDataFrame([(9, item), (8, None)], "item_id long, text string")
    assert [tuple(r) for r in sorted(remove_contaminated(docs, items).collect())] == [
        (2, "clean", 6), (3, None, 7)]
    found = find_contamination(docs, items).where("doc_id = 1").first()
    assert (found.n_words, found.n_hit, found["items"], found.contaminated) == (21, 20, ["9"], True)
    assert words("A-é 1_b") == [b"a", "é".encode(), b"1", b"b"]


def test_items_in_many_parts(spark, monkeypatch):
    rng = random.Random(5)

    def text(n):
        return " ".join(rng.choices("abc", k=n))
    items = spark.createDataFrame([(i, text([0, 2, 9, 60][i % 4])) for i in range(12)],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(i, text(30)) for i in range(40)] + [(40, None), (41, "d")],
                                 "doc_id long, text string")
    whole = sorted(find_contamination(docs, items, 7).collect())
    monkeypatch.setattr(contamination, "PART_WORDS", 100)
    monkeypatch.setattr(contamination, "PIECE_WORDS", 10)
    built, build = [], PassageAutomaton.__init__

    def counted(self, own, window):
        built.append(list(own))
        build(self, built[-1], window)
    monkeypatch.setattr(PassageAutomaton, "__init__", counted)
    assert sorted(find_contamination(docs, items, 7).collect()) == whole
    assert len(built) > 1 and max(sum(len(t) for _, t in part) for part in built) <= 100
    plain = {str(r.item_id): words(r.text) for r in items.collect()}
    assert [(r.n_hit, r["items"]) for r in whole] == [plain_hits(words(r.text), plain, 7) for r in whole]


def test_passages_over_a_limit_go(spark):
    item = " ".join(f"w{i}" for i in range(40))
    short, rest = item[:item.index(" w15")], "é " * 400
    texts = [f"É, {item}! {'é ' * 4000}", f"é {short}. {rest}", f"é {short}. é {short}; é", "é", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "spans long, text string, n_chars int")
    items = spark.createDataFrame([("a", item)], "item_id string, text string")
    want = [f"É, ! {'é ' * 4000}", texts[1], "é . é ; é", "é", None]
    assert [tuple(r) for r in sorted(remove_passages(docs, items).collect())] == [
        (i, t, None if t is None else len(t)) for i, t in enumerate(want)]


def test_page_text(spark):
    frame = ("<html><head><title>no</title></head><body><nav>menu</nav><div class='x'><p>Join us</p></div>"
             "{}<footer>no</footer><script>if (a < b) '</p>'</script></body></html>")
    pages = [(i, f"http://h.org/{i}", frame.format(f"<p>Text {i}<br>goes &amp; on<p>é&nbsp; <b>x</b>y"))
             for i in range(9)]
    pages += [(20, None, None), (21, "http://h.org/", "plain"),
              (22, "http://o.org/", "<article><h1>T</h1><p>a</p><div class='comments'>no</div></article>b")]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert {i: texts[i] for i in range(9)} == {i: f"Text {i} goes & on\né xy" for i in range(9)}
    assert (texts[20], texts[21], texts[22]) == ("", "plain", "T\na")


def test_recurring_plain_blocks_go(spark):
    page = ("<article><h1>Story {0}</h1><span>Sign up</span><p>Own {0} <b>x</b></p><p>Quote {1}</p>"
            "<h2>Follow us</h2><p>All rights reserved</p></article><article>Most read</article>")
    pages = [(i, "http://h.org/", page.format(i, i % 4)) for i in range(24)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Story {i}\nOwn {i} x\nQuote {i % 4}" for i in range(24)}


def test_section_menus_of_a_large_host_go(spark):
    page = "<nav>{0}</nav><div><p>Section {1}</p><p>Its menu</p></div><div><p>Text {2}</p></div>"
    pages = [(i, "http://h.org/", page.format(i, i % 200, i)) for i in range(2000)]
    pages += [(i, "http://h.org/", page.format(i, 0, "under ten addresses")) for i in range(2000, 2010)]
    got = extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {
        i: f"Text {i}" if i < 2000 else "Text under ten addresses" for i in range(2010)}


def test_article_text_stays(spark):
    # A list that six of many articles share, and names that only sound like parts around an article.
    shared = "<ul><li>One part</li><li>Another</li></ul>"
    pages = [(i, f"<article><p>Text {i}</p>{shared * (i < 6)}</article>") for i in range(60)]
    want = {i: f"Text {i}" + "\nOne part\nAnother" * (i < 6) for i in range(60)}
    pages += [(60, "<article><div class='social-history'>a</div><div id='search-trees'>b</div></article>"),
              (61, "<article class='widget-review'>c</article>"), (62, "<div class='site-nav'>no</div>d"),
              (63, "<aside><article>no</article></aside><form><article>e <span class=ad>no</span>f</article></form>"),
              (64, "<article>g<section class='comments'><article>no</article></section></article>"), (64, ""), (65, None)]
    want |= {60: "a\nb", 61: "c", 62: "d", 63: "e f", 64: "", 65: ""}
    table = spark.createDataFrame([(i, "http://h.org/", h, "x") for i, h in pages],
                                  "page_id long, url string, html string, text string")
    got = sorted(map(tuple, extract_text(table).collect()))
    assert got == sorted([(i, "http://h.org/", t) for i, t in want.items()] + [(64, "http://h.org/", "g")])
    assert extract_text(table.limit(0)).count() == 0


@pytest.mark.parametrize("markup", ["<article>a</article>" * 20000, "<div>" * 50000 + "a", "<b><h2>" * 50000 + "a",
                                    "<p>" * 50000 + "</i></section>" * 50000 + "a", "<ul><li>a" * 20000])
def test_large_pages_take_linear_time(markup):
    start = time.process_time()
    page = Page(markup)
    assert page.text(page.subtrees() and []).count("a") == max(1, markup.count(">a<") + markup.endswith("a"))
    assert time.process_time() - start < 3


def test_quality_on_held_out_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scores = score_quality(docs, labels.where("doc_id % 3 != 1"))
    tested = scores.join(labels.where("doc_id % 3 = 1"), "doc_id").toPandas()
    good, bad = (tested.score[tested.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95 and len(bad) > 5


@pytest.mark.parametrize("quality", [None, 0])
def test_quality_without_trusted_texts(spark, quality):
    docs = spark.createDataFrame([(1, None), (2, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, quality)], "doc_id long, quality int")
    assert {tuple(r) for r in score_quality(docs, labels).collect()} == {(1, 0.5), (2, 0.5)}
