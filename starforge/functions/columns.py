"""Column expressions used by the builders and reports.

Every function takes and returns ``Column`` objects (or column names), so the
whole expression stays inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# The 29 characters for which Python's str.isspace() is true, in code point order:
# U+0009..U+000D, U+001C..U+001F, U+0020, U+0085, U+00A0, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MICROS_PER_DAY = 86_400_000_000


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_status(c: ColumnOrName, active: str = "Active", inactive: str = "Inactive") -> Column:
    """``active`` when the flag is exactly 1; anything else, NULL included, is inactive."""
    flag = _col(c).cast("int")
    return F.when(flag == 1, F.lit(active)).otherwise(F.lit(inactive))


def late_flag(days: ColumnOrName, allowed: ColumnOrName) -> Column:
    """1 when the whole days held exceed the allowance, else 0 (never NULL).

    An open rental (NULL days) or an unknown allowance (NULL) is on time.
    """
    late = F.coalesce(_col(days), F.lit(0)) > _col(allowed)
    return F.when(late, F.lit(1)).otherwise(F.lit(0))


def fill_text(c: ColumnOrName, default: str = "") -> Column:
    """The text value, or ``default`` when it is NULL."""
    return F.coalesce(_col(c), F.lit(default))


def fill_number(c: ColumnOrName, default: int = 0) -> Column:
    """The integer value, or ``default`` when it is NULL."""
    return F.coalesce(_col(c).cast("int"), F.lit(default))


def cast_key_strict(c: ColumnOrName, what: str) -> Column:
    """Cast an id to BIGINT and fail the job when it is missing."""
    return F.coalesce(_col(c).cast("long"),
                      F.raise_error(F.lit(f"required id {what} is NULL")).cast("long"))


def cast_key_nullable(c: ColumnOrName) -> Column:
    """Cast an optional id to BIGINT, keeping NULL."""
    return _col(c).cast("long")


def strip_text(c: ColumnOrName) -> Column:
    """Remove all leading and trailing Unicode white space (tabs, NBSP, ...)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def concat_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """``first last``; NULL when either part is NULL."""
    return F.concat(_col(first), F.lit(" "), _col(last))


def date_key_nullable(c: ColumnOrName) -> Column:
    """``YYYYMMDD`` of the date part as an INT; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_key(c: ColumnOrName, what: str = "date") -> Column:
    """``YYYYMMDD`` as an INT for a required date; a NULL fails the job."""
    return F.coalesce(date_key_nullable(c),
                      F.raise_error(F.lit(f"required {what} is NULL")).cast("int"))


def calendar_date(c: ColumnOrName) -> Column:
    return F.to_date(_col(c))


def day_name(c: ColumnOrName) -> Column:
    """Full English weekday name, e.g. ``Saturday``."""
    return F.date_format(_col(c), "EEEE")


def day_of_month(c: ColumnOrName) -> Column:
    return F.dayofmonth(_col(c))


def month_number(c: ColumnOrName) -> Column:
    return F.month(_col(c))


def month_name(c: ColumnOrName) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(c), "MMMM")


def quarter(c: ColumnOrName) -> Column:
    return F.quarter(_col(c))


def year(c: ColumnOrName) -> Column:
    return F.year(_col(c))


def elapsed_days(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (negative allowed).

    Exact to the microsecond and independent of the session time zone; NULL
    when either side is NULL.
    """
    seconds = (_col(end) - _col(start)).cast("decimal(20,6)")
    return F.floor(seconds / F.lit(86400)).cast("int")


# Ship this module's code with the one Arrow helper below, so Python workers
# run it without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _nfc_batch(values: pd.Series) -> pd.Series:
    return values.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def nfc(c: ColumnOrName) -> Column:
    """Unicode NFC composition. Spark has no built-in normaliser, so this one
    small helper runs in Arrow batches."""
    return F.pandas_udf(_nfc_batch, "string")(_col(c))


def normalise_text(c: ColumnOrName) -> Column:
    """Unicode NFC, all surrounding white space removed, lower case."""
    return F.lower(strip_text(nfc(c)))
