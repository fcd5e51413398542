"""Fill-in-the-middle texts against a character-by-character version."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.llm.fill_in_middle import fill_in_middle, inner_bytes, line_ends, original_text


def plainly(doc_id: int | None, text: str | None, percent: int = 100) -> tuple:
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return text, "plain", n, None, None
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (lines[:a], lines[a:b], lines[b:]))
    if h[3] % 100 < 50:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", n, len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", n, len(prefix), len(middle)


@pytest.mark.parametrize("percent", [100, 60])
def test_equals_cutting_lines_one_by_one(spark, percent):
    rng = random.Random(3)
    # Made up: short texts of many lines, markers, wide characters, null, empty and long ones.
    parts = ["\n", "\n", "a", "é", "漢", "🙂", " b", "\x0b\x8a", "<P", ">"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(400)]
    texts += [None, "", "\n", "a <S> b\n", "no line end", "x\n" * 50000, "same\n\n", "same\n\n"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(None, "a\nb\nc\n", "extra"), (5, texts[5], "extra")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    got = fill_in_middle(docs, percent).withColumn("restored", original_text(F.col("text"), F.col("form")))
    want = sorted(((i, *plainly(i, t, percent), t or "") for i, t, _ in rows), key=str)
    assert sorted(map(tuple, got.collect()), key=str) == want
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_marked_bytes_are_counted_and_found():
    text = np.frombuffer("é\n\n漢\x0b\x8a\n----------\n🙂\n\n".encode().ljust(48, b"\0"), np.uint8)
    for marks, want in ((line_ends(text.view("<u8")), text == 10),
                        (inner_bytes(text.view("<u8")), text >> 6 == 2)):
        places = np.flatnonzero(want)
        assert marks.select(np.arange(len(places))).tolist() == places.tolist()
        assert marks.rank(np.arange(49)).tolist() == [0, *np.cumsum(want).tolist()]
