"""A small filter that tells which rows can't be among given documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter. It is sent to all tasks as at most one row for every 64 bits, however many ids it holds.
BITS = 1 << 24


def flag_possible(rows: DataFrame, ids: DataFrame, flag: str) -> DataFrame:
    """Add a boolean column: false if the row's doc_id is surely not one of ``ids``.

    Joins with the exact ids then need only move the rows that are flagged. Equal hashes may
    flag others, more of them the more ids there are. A null doc_id is never flagged.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    word, bit = F.floor(place / 64), "shiftleft(1L, cast(place % 64 AS int))"
    words = ids.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word")).agg(F.expr(f"bit_or({bit})").alias("bits"))
    found = rows.withColumns({"word": word, "place": place}).join(F.broadcast(words), "word", "left")
    held: Column = F.coalesce(F.expr(f"bits & {bit} != 0"), F.lit(False)) & F.col("doc_id").isNotNull()
    return found.withColumn(flag, held).drop("word", "place", "bits")
