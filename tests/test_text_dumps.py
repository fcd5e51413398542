"""Text dumps: exact round trips, and values that don't fit their type."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from starforge.sources.text_dumps import column_profile, read_text_dump, write_text_dump

SCHEMA = "id long, n int, price decimal(5,2), at timestamp_ntz, tags array<string>, text string"
# Made up: everything that a text format could lose.
ROWS = [(1, None, None, None, None, None), (2, -7, Decimal("-0.50"), dt.datetime(2024, 2, 29, 1, 2, 3, 4), [], ""),
        (3, 0, Decimal("999.99"), dt.datetime(1999, 12, 31), ["a\tb", None, 'c"\\'], "\\N"),
        *[(i, 1, Decimal("1.00"), dt.datetime(2024, 3, 31, 2, 30), ["é"], text) for i, text in enumerate(
            (" padded\t", "two\nlines\r\n", r"\t \\n \\", "\\", "\\\n", "é 漢   \x0b", "NULL", '"q", \'q\''), 4)]]


def test_round_trip(spark, scratch):
    table = spark.createDataFrame(ROWS, SCHEMA)
    write_text_dump(table, scratch)
    back = read_text_dump(spark, scratch, "made_up", table.schema)
    assert back.schema == table.schema and sorted(map(tuple, back.collect())) == ROWS
    profile = {r.column_name: tuple(r)[2:] for r in column_profile(back, "made_up").collect()}
    assert profile["price"] == (10, 3, "-0.50", "999.99") and profile["tags"] == (10, 3, None, None)
    assert profile["at"] == (10, 3, "1999-12-31 00:00:00.000000", "2024-03-31 02:30:00.000000")
    assert profile["text"] == (10, 10, "", "é 漢   \x0b")


@pytest.mark.parametrize("line", ["x\t1\t1.00\t\\N\t[]\t", "1\t1\t1.005\t\\N\t[]\t", "1\t1\t1000.00\t\\N\t[]\t",
                                  "1\t 1\t1.00\t\\N\t[]\t", "1\t1\t1.00\t2024-02-30 00:00:00.000000\t[]\t",
                                  "1\t1\t1.00\t\\N\tnone\t", "1\t\t1.00\t\\N\t[]\t", "1\t1\t1.00\t\\N\t[]",
                                  "1\t3000000000\t1.00\t\\N\t[]\t"])
def test_text_that_does_not_fit_fails(spark, scratch, line):
    good = "1\t1\t1.00\t\\N\t[]\t"
    spark.createDataFrame([(good,), (line,)], "value string").write.text(scratch)
    schema = spark.createDataFrame([], SCHEMA).schema
    with pytest.raises(Exception, match="made_up"):
        read_text_dump(spark, scratch, "made_up", schema).collect()
