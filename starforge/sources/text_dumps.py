r"""Text dumps of database tables: one line per row, values separated by tabs.

NULL is ``\N``. A backslash, tab, line feed or carriage return inside a value is
written as ``\\``, ``\t``, ``\n`` or ``\r``, so a line is always a whole row and
large files are read in parallel. Lists of texts are written as JSON.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sources.schemas import EXTRACTS

ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def as_text(value: Column, kind: T.DataType) -> Column:
    """How a dump writes a value of type ``kind``, before escaping."""
    if isinstance(kind, T.ArrayType):
        return F.to_json(value)
    if isinstance(kind, T.TimestampNTZType):
        return F.date_format(value, TIMESTAMP)
    return value.cast("string")


def from_text(text: Column, kind: T.DataType, name: str) -> Column:
    """The value of type ``kind`` that is written as ``text``; any other text fails the job.

    The value is written back to check it, so nothing is rounded, trimmed or
    turned into NULL on the way.
    """
    if isinstance(kind, T.StringType):
        return text
    value = F.from_json(text, kind) if isinstance(kind, T.ArrayType) else text.try_cast(kind)
    message = F.concat(F.lit(f"{name} is no {kind.simpleString()}: "), text)
    return F.when(text.isNull() | (as_text(value, kind) == text), value).otherwise(
        F.raise_error(message).cast(kind))


def write_text_dump(df: DataFrame, path: str) -> None:
    def field(f: T.StructField) -> Column:
        text = F.replace(as_text(F.col(f.name), f.dataType), F.lit("\\"), F.lit(r"\\"))
        for char, escaped in ESCAPES.items():
            text = F.replace(text, F.lit(char), F.lit(escaped))
        return F.coalesce(text, F.lit(r"\N"))
    df.select(F.concat_ws("\t", *map(field, df.schema.fields)).alias("value")).write.option(
        "lineSep", "\n").text(path)


def read_text_dump(spark: SparkSession, path: str, name: str,
                   schema: T.StructType | None = None) -> DataFrame:
    """The table ``name`` from its dump, with its declared types (or those of ``schema``).

    A line with another number of values fails the job, as does a value that
    isn't written as its type is.
    """
    schema = schema or EXTRACTS[name]
    rows = spark.read.option("lineSep", "\n").text(path).select(F.split("value", "\t", -1).alias("fields"))
    wrong = F.raise_error(F.concat(F.lit(f"a line of {name} has "), F.size("fields").cast("string"),
                                   F.lit(f" values, not {len(schema)}")))
    rows = rows.select(F.when(F.size("fields") == len(schema), F.col("fields")).otherwise(
        wrong.cast("array<string>")).alias("fields"))

    def unescape(part: Column) -> Column:
        for char, escaped in ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    def value(i: int, f: T.StructField) -> Column:
        field = F.col("fields")[i]
        # Escaped backslashes go first: what lies between them holds only other escapes.
        text = F.array_join(F.transform(F.split(field, r"\\\\", -1), unescape), "\\")
        return from_text(F.when(field != r"\N", text), f.dataType, f"{name}.{f.name}").alias(f.name)
    return rows.select(*[value(i, f) for i, f in enumerate(schema.fields)])


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``: filled rows, distinct values, lowest and highest value.

    Values are shown as a dump writes them; text is ordered by code point, and lists by nothing.
    """
    def measures(f: T.StructField) -> Column:
        listed = isinstance(f.dataType, T.ArrayType)
        ends = [F.lit(None).cast("string") if listed else as_text(end(f.name), f.dataType)
                for end in (F.min, F.max)]
        return F.struct(F.lit(f.name).alias("column_name"), F.count(f.name).alias("filled_rows"),
                        F.count_distinct(f.name).alias("distinct_values"),
                        ends[0].alias("lowest"), ends[1].alias("highest"))
    # One aggregate per column reads only that column; one for all would copy every row for each.
    return reduce(DataFrame.unionByName, [
        table.agg(measures(f).alias("found")).select(F.lit(name).alias("source_table"), "found.*")
        for f in table.schema.fields])
