"""Personal data in text: patterns propose spans, checksums and nearby words decide."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.llm.runtime import map_batches, prepare

KINDS = ("email", "ip", "card", "phone", "iban", "secret")
THRESHOLD = 0.5
CONTEXT_CHARS = 40

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# One number alone, for runs of digits that hold more than a phone number.
PHONE_ALONE = re.compile(r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?"
                         r"[0-9]{3,4}(?![0-9])")
PHONE_LOCAL = re.compile(r"\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}(?![0-9])")
IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                  r"(?![A-Za-z0-9])")
ASSIGNED = re.compile(r"(?<![A-Za-z])(?i:password|passwd|secret|token|api[_-]?key)\s{0,3}[:=]\s{0,3}"
                      r"[\"']?([^\s\"']{8,})")
KEY = re.compile(r"(?<![A-Za-z0-9])(?:AKIA[A-Z0-9]{16}|gh[pos]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9]{20,})")
# Words near a span that speak for its kind, and words that speak against any.
FOR = {"email": r"mail|contact|write", "ip": r"\bip\b|address|host|server",
       "card": r"card|visa|credit|payment", "phone": r"phone|tel|call|mobile|fax",
       "iban": r"iban|account|bank", "secret": r"key|login|auth"}
FOR = {kind: re.compile(words, re.I) for kind, words in FOR.items()}
AGAINST = re.compile(r"version|isbn|order no|invoice|section", re.I)


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float
    base: bool  # found by the plain pattern and its check alone


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def mod_97(iban: str) -> bool:
    plain = iban.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        if local and domain:
            yield at - local, domain.end()
        done = domain.end() if local and domain else at + 1
        at = text.find("@", done)


def _cards_within(run: re.Match) -> Iterator[tuple[int, int]]:
    """Card numbers among the groups of a longer run of digits, as printed on cards."""
    groups = [(run.start() + g.start(), run.start() + g.end())
              for g in re.finditer(r"[0-9]+", run.group())]
    i = 0
    while i < len(groups):
        for n in (1, 4, 3):
            own = groups[i:i + n]
            number = _digits(run.string[own[0][0]:own[-1][1]]) if len(own) == n else ""
            layout = [e - s for s, e in own]
            if (13 <= len(number) <= 19 and number[0] in "3456" and luhn(number)
                    and (n == 1 or layout in ([4, 4, 4, 4], [4, 6, 5]))):
                yield own[0][0], own[-1][1]
                i += n - 1
                break
        i += 1


def find_spans(text: str) -> list[Span]:
    """All spans of ``text`` by kind and start, in code points, ``end`` exclusive.

    Base spans always stay. The others start at a score for their pattern and
    checksum; words within 40 characters raise or lower it, and it has to reach 0.5.
    """
    found: list[Span] = []

    def propose(kind: str, start: int, end: int, score: float, base: bool = False) -> None:
        if not base:
            around = text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]
            score += 0.2 * bool(FOR[kind].search(around)) - 0.2 * bool(AGAINST.search(around))
        if base or score >= THRESHOLD:
            found.append(Span(kind, start, end, round(min(1.0, score), 2), base))

    for start, end in _emails(text):
        propose("email", start, end, 1.0, True)
    if re.search("[0-9]", text):
        for m in IP.finditer(text):
            parts = [p.lstrip("0") or "0" for p in m.group().split(".")]
            if all(len(p) <= 3 and int(p) <= 255 for p in parts):
                propose("ip", *m.span(), 0.9, True)
        for m in DIGIT_RUN.finditer(text):
            number = _digits(m.group())
            if 13 <= len(number) <= 19 and luhn(number):
                propose("card", *m.span(), 0.9, True)
            elif len(number) > 13:
                for span in _cards_within(m):
                    propose("card", *span, 0.7)
        taken = []
        for m in PHONE.finditer(text):
            if 9 <= len(_digits(m.group())) <= 15:
                propose("phone", *m.span(), 0.9, True)
                taken.append(m.span())
            elif alone := PHONE_ALONE.match(text, m.start()):
                propose("phone", *alone.span(), 0.7)
                taken.append(alone.span())
        for m in PHONE_LOCAL.finditer(text):
            i = bisect_left(taken, (m.end(),))
            if not i or taken[i - 1][1] <= m.start():
                propose("phone", *m.span(), 0.5)
        for m in IBAN.finditer(text):
            if mod_97(m.group()):
                propose("iban", *m.span(), 0.8)
    for m in ASSIGNED.finditer(text):
        propose("secret", *m.span(1), 0.6 if re.search("[0-9]", m.group(1)) else 0.4)
    for m in KEY.finditer(text):
        propose("secret", *m.span(), 0.9)
    return sorted(found, key=lambda s: (KINDS.index(s.kind), s.start))


def redact(text: str) -> str:
    """``text`` with every span replaced by its kind, such as ``[email]``."""
    parts, done = [], 0
    for s in sorted(find_spans(text), key=lambda s: (s.start, -s.end)):
        if s.start >= done:
            parts += [text[done:s.start], f"[{s.kind}]"]
        done = max(done, s.end)
    return "".join([*parts, text[done:]])


SPANS = "array<struct<kind:string,start:int,end:int,score:double,base:boolean>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                ("score", pa.float64()), ("base", pa.bool_())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[s._asdict() for s in find_spans(t.as_py() or "")] for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, SPAN_TYPE)],
                                         names=["doc_id", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id and its ``spans``.

    A null or empty text has an empty list. Rows are independent, nothing is shuffled.
    """
    prepare(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", "text"), _find, f"doc_id {kind}, spans {SPANS}")


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [None if t is None else redact(t) for t in batch["text"].to_pylist()]
        at = batch.schema.names.index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns, all spans of ``text`` replaced; ``n_chars`` is counted anew."""
    prepare(docs.sparkSession)
    clean = map_batches(docs, _redact, T.StructType(docs.schema.fields))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean
