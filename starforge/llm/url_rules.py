"""URL allow and block rules, probed in a memory-mapped array of sorted digests."""

from __future__ import annotations

import os
import string
import tempfile
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.runtime import map_batches, prepare

MAX_RULE_BYTES = 1 << 30
URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
VERDICTS = ("allow", "block")


def write_rules(rules: Iterable[tuple[str, str]], path: str) -> None:
    """Write (rule, verdict) pairs to one file: sorted digests with the full strings after them.

    A rule is a host and the start of a path, such as ``example.com/en/``. The
    file holds the numbers of rules and of path lengths, then the digests, the
    offsets of the strings, the path lengths, the verdicts and the strings.
    """
    found = {}
    for rule, verdict in rules:
        host, slash, start = rule.partition("/")
        found[host.lower() + slash + start] = VERDICTS.index(verdict)
    order = sorted((xxhash.xxh64_intdigest(r), r, v) for r, v in found.items())
    texts = [r.encode() for _, r, _ in order]
    if sum(map(len, texts)) + 17 * len(texts) > MAX_RULE_BYTES:
        raise ValueError("the rules are too large to send to every executor")
    lengths = sorted({len(r.partition("/")[1] + r.partition("/")[2]) for r in found})
    numbers = [[len(texts), len(lengths)], [d for d, _, _ in order],
               np.cumsum([0, *map(len, texts)]), lengths]
    with open(path, "wb") as out:
        for part in numbers:
            out.write(np.array(part, "<u8").tobytes())
        out.write(bytes(v for _, _, v in order) + b"".join(texts))


class RuleArray:
    """Reads what ``write_rules`` wrote; the file is mapped into memory, not loaded."""

    def __init__(self, path: str):
        data = np.memmap(path, "u1", "r")
        n, k = data[:16].view("<u8").tolist()
        at = np.cumsum([16, 8 * n, 8 * (n + 1), 8 * k, n])
        self.digests, self.ends, lengths = (
            data[i:j].view("<u8") for i, j in zip(at[:3], at[1:4]))
        self.path_lengths = lengths.tolist()
        self.verdicts, self.texts = data[at[3]:at[4]], data[at[4]:]
        self.longest = int(np.diff(self.ends).max()) if n else 0

    def find(self, keys: list[str]) -> np.ndarray:
        """The position of each key's rule, -1 without one."""
        wanted = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        at = np.searchsorted(self.digests, wanted)
        found = np.full(len(keys), -1)
        near = np.flatnonzero(at < len(self.digests))
        for i in near[self.digests[at[near]] == wanted[near]]:
            key, j = keys[i].encode(), int(at[i])
            while j < len(self.digests) and self.digests[j] == wanted[i]:
                if self.text(j) == key:  # equal digests may belong to different strings
                    found[i] = j
                    break
                j += 1
        return found

    def text(self, j: int) -> bytes:
        return self.texts[int(self.ends[j]):int(self.ends[j + 1])].tobytes()

    def keys(self, host: str, path: str) -> list[str]:
        """All rules that could fit, longest first: the host or a parent, with a start of the path."""
        starts = [path[:n] for n in self.path_lengths if n <= len(path)]
        hosts, dot = [], len(host)
        while dot >= 0:
            dot = host.rfind(".", 0, dot)
            if len(host) - dot - 1 > self.longest:  # no rule is as long as this parent
                break
            hosts.append(host[dot + 1:])
        return sorted([h + p for h in hosts for p in starts], key=lambda k: (-len(k), k))


@lru_cache(maxsize=4)
def _rules(name: str) -> RuleArray:
    return RuleArray(SparkFiles.get(name))


def _judge(name: str, default: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = _rules(name)
        for batch in batches:
            keys = [rules.keys(h, p) for h, p in
                    zip(batch["host"].to_pylist(), batch["path"].to_pylist())]
            found = rules.find([k for own in keys for k in own])
            rule, verdict, at = [], [], 0
            for own in keys:
                hits = found[at:at + len(own)]
                at += len(own)
                best = next((int(j) for j in hits if j >= 0), None)
                rule.append(None if best is None else rules.text(best).decode())
                verdict.append(default if best is None else VERDICTS[rules.verdicts[best]])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                names=[*batch.schema.names, "rule", "verdict"])
    return run


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], row_id: str = "page_id",
               url: str = "url", default: str = "allow") -> DataFrame:
    """Judge every row's url: row_id, host, path, rule, verdict.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; the path goes on to ``?``, ``#`` or the end. A rule fits its
    host and all subdomains where the path starts with the rule's path. The
    longest fitting rule decides; without one the verdict is ``default`` and the
    rule null. A null url, or one without ``://``, has an empty host and path.

    ``rules`` (at most 1 GB) go to each executor once as a file; urls aren't shuffled.
    """
    spark: SparkSession = pages.sparkSession
    prepare(spark)
    handle, path_of_rules = tempfile.mkstemp(prefix="url-rules-")
    os.close(handle)
    write_rules(rules, path_of_rules)
    spark.sparkContext.addFile(path_of_rules)  # served to the executors by the driver
    host, path = (F.regexp_extract(F.coalesce(url, F.lit("")), URL, n) for n in (1, 2))
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rows = pages.select(F.col(row_id).alias("row_id"), host.alias("host"), path.alias("path"))
    kind = rows.schema["row_id"].dataType.simpleString()
    return map_batches(
        rows, _judge(os.path.basename(path_of_rules), default),
        f"row_id {kind}, host string, path string, rule string, verdict string",
    ).withColumnRenamed("row_id", row_id)
