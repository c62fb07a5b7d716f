"""Exact search for the rows with the largest inner product, by elimination with pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates that one step of a task compares.
QUERIES, CANDIDATES = 512, 4096


def packed(rows: DataFrame, blocks: int) -> DataFrame:
    """Deal vectors into ``blocks`` blocks, apart by length."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    return rows.groupBy(F.size("v").alias("dims"), block.alias("block")).agg(F.collect_list("vec_id").alias("ids"), F.flatten(F.collect_list("v")).alias("vs"))


def pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """Rows far from each other, so that one of them bounds most candidates well."""
    chosen, far = [0], np.full(len(rows), np.inf)
    while len(chosen) < min(count, len(rows)):
        far = np.minimum(far, np.square(rows - rows[chosen[-1]]).sum(1))
        chosen.append(int(far.argmax()))
    return rows[chosen]


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(np.square(a).sum(1)[:, None] + np.square(b).sum(1) - 2 * a @ b.T, 0))


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, n_pivots: int) -> list[tuple]:
    """The k best rows of a block for each query, as (query, id, score).

    One more component gives all rows the same norm, so that the largest inner product belongs
    to the nearest row. A row's distance to a pivot differs from the query's by at most the
    distance between them; the largest difference over all pivots is its lower bound. Rows are
    scored in the order of their bounds until the next bound lies beyond the k-th best.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    norms = np.square(rows).sum(1)
    top = norms.max()
    level = np.column_stack([rows, np.sqrt(top - norms)]).astype("float64")
    asked = np.column_stack([queries, np.zeros(len(queries))]).astype("float64")
    table = pivots(level, n_pivots)
    from_rows, from_queries = distances(level, table), distances(asked, table)
    out, step = [], max(64, 4 * k)
    for q, own, to in zip(queries, query_ids, from_queries, strict=True):
        bounds = np.abs(from_rows - to).max(1)
        visit = np.argsort(bounds, kind="stable")
        slack = 1e-6 * (np.sqrt(top) + np.linalg.norm(q) + 1)
        scores, found = np.empty(0, "int64"), np.empty(0, "int64")
        for at in range(0, len(visit), step):
            if len(scores) >= k:
                reach = max(float(q @ q) + float(top) - 2.0 * float(scores[k - 1]), 0.0) ** 0.5
                if bounds[visit[at]] > reach + slack:
                    break
            near = visit[at : at + step]
            near = near[ids[near] != own]
            scores, found = np.concatenate([scores, rows[near] @ q]), np.concatenate([found, near])
            best = np.lexsort((found, -scores))[:k]
            scores, found = scores[best], found[best]
        out += [(own, int(ids[i]), int(s)) for i, s in zip(found, scores, strict=True)]
    return out


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, n_pivots: int = 32) -> DataFrame:
    """For each query the k other rows with the largest inner product, exactly.

    Components x count as floor(scale * x). ``is_query`` is an SQL condition on vec_id. Returns query_id, rank
    (from 1), vec_id and score; ties go to the smaller vec_id. Null vectors and those with a null, NaN or
    infinite component take no part; vectors of different lengths are not compared. A repeated vec_id counts
    once, with its least vector. Blocks of queries meet blocks of rows, and only the best k of each
    meeting are passed on.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(scale * x.cast("double")).cast("long"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable)
    rows = rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(whole).alias("v"))
    query_blocks = -(-vectors.filter(is_query).count() // QUERIES) or 1
    asked = packed(rows.filter(is_query), query_blocks).select("dims", "block", F.col("ids").alias("query_ids"), F.col("vs").alias("query_vs"))
    given = packed(rows, -(-vectors.count() // CANDIDATES) or 1).withColumnRenamed("block", "part")
    met = given.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1)))).join(asked, ["dims", "block"])
    met = met.repartition("dims", "block", "part")  # few query blocks shall still keep many tasks busy

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                found = search_block(r.query_vs.reshape(len(r.query_ids), -1), r.query_ids, r.vs.reshape(len(r.ids), -1), r.ids, k, n_pivots)
                yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    near = met.select("ids", "vs", "query_ids", "query_vs").mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
