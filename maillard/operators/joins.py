"""Join helpers: an explicit size check before broadcasting, and joins that spread large files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a side may have to be broadcast: small lookup tables only.
BROADCAST_MAX_ROWS = 100_000


def checked_broadcast(side: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``side`` only if it has at most ``max_rows`` rows.

    The count runs on ``side`` alone (a small, filtered table by design), and
    stops early once the limit is passed. Beyond the limit the side is joined
    by shuffle, and adaptive execution may still pick a broadcast from the
    sizes it measures at run time.
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


# Rows of a file that may meet in one task because they have the same join key.
CHUNK_ROWS = 1 << 14


def join_by_chunks(rows: DataFrame, side: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
    """Join rows with facts about their file or table: ``side`` has one row at most for each ``on``.

    One file can hold a tenth of all rows, and a join on its path alone sends them all to one
    task. So they are cut by ``row_index``, and each chunk gets the facts. The result keeps
    the chunk's number as ``chunk``; ``how`` is inner or left_semi.
    """
    cut = rows.withColumn("chunk", F.floor(F.col("row_index") / F.lit(CHUNK_ROWS)))
    chunks = cut.select(*on, "chunk").distinct().join(side, list(on), how)
    return cut.join(chunks, [*on, "chunk"], how)
