"""Choosing rows by their ids, and looking up keys for ids, without shuffling the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators import stage
from starforge.operators.joins import lookup_surrogate

MAX_WORDS = 1 << 21  # tens of megabytes in every executor
MAX_LISTED = 1 << 16  # words with a list of up to 64 keys


class IdSet:
    """The integer ids in ``column`` of ``ids``.

    Business ids lie close together, so 64 of them share one word of bits. The words
    are small enough to broadcast, also for sets too large to send as ids. So tables
    are filtered where they are read, and rows that stay as they are never move. Ids
    scattered too widely for that are joined instead.
    """

    def __init__(self, ids: DataFrame, column: str):
        self.ids, self.column = ids.select(column), column
        bit = F.expr(f"shiftleft(1L, cast({column} & 63 AS int))")
        self.words = stage.materialize(self.ids.where(F.col(column).isNotNull()).groupBy(
            F.shiftright(column, 6).alias("_word")).agg(F.bit_or(bit).alias("_bits")), "ids")
        self.small = self.words.count() <= MAX_WORDS

    def _marked(self, df: DataFrame) -> tuple[DataFrame, Column]:
        rows = df.withColumn("_at", F.shiftright(self.column, 6)).join(
            F.broadcast(self.words), F.col("_at") == F.col("_word"), "left")
        held = F.getbit("_bits", F.col(self.column).bitwiseAND(F.lit(63)).cast("int")) == 1
        return rows, F.coalesce(held, F.lit(False))

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose id is in the set; a NULL id never is."""
        if not self.small:
            return df.join(self.ids, self.column, "left_semi")
        rows, held = self._marked(df)
        return rows.where(held).select(*df.columns)

    def rows_outside(self, df: DataFrame) -> DataFrame:
        """All other rows of ``df``."""
        if not self.small:
            return df.join(self.ids, self.column, "left_anti").select(*df.columns)
        rows, held = self._marked(df)
        return rows.where(~held).select(*df.columns)


class KeyLookup:
    """The surrogate ``key`` that ``table`` has for each ``column``, for lookups from large tables.

    Keys mostly rise one by one with their ids. So a word of 64 ids needs only the first
    key, and the ids before one in its word give the distance; words where keys don't
    rise like that list them. That is small enough to broadcast for tables whose rows
    aren't. Where it isn't, or where an id has several rows, the table is joined instead.
    """

    def __init__(self, table: DataFrame, column: str, key: str):
        self.table, self.column, self.key = table, column, key
        bit = F.expr(f"shiftleft(1L, cast({column} & 63 AS int))")
        pairs = F.sort_array(F.collect_list(F.struct(F.col(column).alias("id"), F.col(key).alias("key"))))
        words = table.where(F.col(column).isNotNull()).groupBy(F.shiftright(column, 6).alias("_word")).agg(
            F.bit_or(bit).alias("_bits"), F.count(F.lit(1)).alias("_rows"), pairs["key"].alias("_keys"))
        rising = F.expr("_keys = transform(_keys, (k, i) -> _keys[0] + i)")
        self.words = stage.materialize(words.select(
            "_word", "_bits", "_rows", F.col("_keys")[0].alias("_first"),
            F.when(~F.coalesce(rising, F.lit(False)), F.col("_keys")).alias("_keys")), "keys")
        found = self.words.agg(F.count(F.lit(1)), F.count("_keys"),
                               F.count_if(F.col("_rows") != F.bit_count("_bits"))).first()
        self.small = found[0] <= MAX_WORDS and found[1] <= MAX_LISTED and not found[2]

    def add_to(self, df: DataFrame, fallback: int) -> DataFrame:
        """``df`` with ``key`` for its ``column``; ``fallback`` for NULL and unknown ids."""
        if not self.small:
            return lookup_surrogate(df, self.table, self.column, self.column, self.key, self.key, fallback)
        rows = df.withColumn("_at", F.shiftright(self.column, 6)).join(
            F.broadcast(self.words.drop("_rows")), F.col("_at") == F.col("_word"), "left")
        place = F.expr(f"cast({self.column} & 63 AS int)")
        before = F.bit_count(F.col("_bits").bitwiseAND(F.expr(f"~shiftleft(-1L, cast({self.column} & 63 AS int))")))
        key = F.when(F.getbit("_bits", place) == 1, F.when(
            F.col("_keys").isNull(), F.col("_first") + before).otherwise(F.get("_keys", before)))
        return rows.select(*df.columns, F.coalesce(key, F.lit(fallback)).cast("long").alias(self.key))
