"""Packing documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.llm.batches import use_small_batches
from maillard.llm.tokens import ids_as_bytes, load_model, shared_encoder

PIECE_COLUMNS = "start long, length long, ids_crc32 long, doc_tokens long"


class CapacityTree:
    """Tournament tree over the free space of bins: each node holds the larger of its two children."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> tuple[int, int]:
        """Put an item into the first bin with room; return the bin and its free space before."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < size:
                node += 1
        before = most[node]
        most[node] = before - size
        found = node - self.leaves
        while node > 1:
            node //= 2
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found, before


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; items go longest first, each into the first bin with room."""
    tree = CapacityTree(len(lengths), capacity)
    bins, offsets = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    for k in np.argsort(-lengths, kind="stable"):
        bins[k], free = tree.place(int(lengths[k]))
        offsets[k] = capacity - free
    return bins, offsets


def pack_documents(
    docs: DataFrame, path: str, capacity: int = 2048, end_id: int = 1, group_size: int = 4096, seed: int = 17
) -> DataFrame:
    """Pack the token ids of all documents, each closed by ``end_id``, into sequences.

    Returns one row per piece: doc_id, start (ids of the document before it), length,
    ids_crc32 (of its ids as little-endian unsigned 32-bit numbers), doc_tokens,
    sequence_id and offset in the sequence. Documents are dealt into random groups of about
    ``group_size``, by a hash of id and text so that a lost task deals them alike when it runs
    again; first-fit decreasing packs each group on its own. A null or empty text is a document
    of one id, the closing one. Repeated rows are packed as often as they occur; an empty table gives no
    rows. Other columns are ignored.
    """
    use_small_batches(docs.sparkSession)
    model = load_model(docs.sparkSession, path)
    groups = max(1, -(-docs.count() // group_size))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    close = ids_as_bytes([end_id])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = shared_encoder(model, ids_as_bytes)
        for batch in batches:
            rows = []
            for doc, group, words in zip(batch["doc_id"], batch["bucket"], encoder.look_up(batch["body"].tolist()), strict=True):
                ids = b"".join(words) + close
                points = [*range(0, n := len(ids) // 4, capacity), n]
                rows += [(doc, group, a, b - a, zlib.crc32(ids[4 * a : 4 * b]), n) for a, b in zip(points, points[1:], strict=False)]
            yield pd.DataFrame(rows, columns=["doc_id", "bucket", "start", "length", "ids_crc32", "doc_tokens"])

    def pack(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        bins, pieces["offset"] = first_fit_decreasing(pieces["length"].to_numpy(), capacity)
        pieces["sequence_id"] = bins * groups + pieces["bucket"]
        return pieces.drop(columns="bucket")

    body = F.coalesce("text", F.lit("")).cast("binary")
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(groups))
    return (
        docs.select("doc_id", bucket.alias("bucket"), body.alias("body"))
        .mapInPandas(encode, f"doc_id {id_type}, bucket long, {PIECE_COLUMNS}")
        .groupBy("bucket")
        .applyInPandas(pack, f"doc_id {id_type}, {PIECE_COLUMNS}, offset long, sequence_id long")
    )
