"""Removing passages that stand anywhere else too, byte by byte.

Sorting the suffixes of a whole corpus is only needed where texts differ. Two equal strings of
``LENGTH`` bytes have equal anchors (see ``anchors``) at the same place, so:

1. anchors that occur once lie in no repeated string and are dropped;
2. where an anchor's surroundings occur twice, every string around it is repeated;
3. the rest, mostly ends of repeated passages, is dealt by anchor, and each task sorts its share's
   suffixes by a difference cover and compares neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.llm.anchors import Anchors
from maillard.llm.batches import use_small_batches
from maillard.llm.suffixes import equal_prefixes
from maillard.session import remove_written, run_folder, written

# Bytes of an anchor, and bytes whose suffixes one task sorts.
PART, SHARE = 120, 1_500_000

TEXT = ["print", "n_bytes"]  # tells texts apart
RUNS = "print long, n_bytes long, first long, last long"


def _find_anchors(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length, PART)
        for batch in batches:
            found = []
            for text, mark in zip(batch["text"], batch["print"].to_pylist()):
                data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.as_buffer() else np.empty(0, np.uint8)
                places = anchors.find(data)
                size = len(places[0])
                found.append((np.full(size, mark), np.full(size, len(data)), *places))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)], ["print", "n_bytes", "place", "anchor", "around"])

    return find


def _cut_surroundings(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, mark, size, wanted in zip(batch["text"], batch["print"], batch["n_bytes"], batch["wanted"]):
                data = text.encode("utf-8")
                for place, anchor, copies in ((w["place"], w["anchor"], w["copies"]) for w in wanted):
                    first = max(place - length + PART, 0)
                    rows.append((anchor, copies, mark, size, first, data[first : place + length]))
            yield pd.DataFrame(rows, columns=["anchor", "copies", "print", "n_bytes", "first", "bytes"])

    return cut


def _repeated_starts(length: int):
    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        sizes = rows["bytes"].map(len).to_numpy()
        begins = np.cumsum(sizes) - sizes
        windows = sizes - length + 1
        row = np.repeat(np.arange(len(rows)), windows)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
        group = equal_prefixes(np.frombuffer(b"".join(rows["bytes"]), np.uint8), begins[row] + offset, length)
        # A string met in the surroundings of two anchors may be one and the same.
        at = rows["first"].to_numpy()[row] + offset
        places = pd.DataFrame({"group": group, "print": rows["print"].to_numpy()[row], "n_bytes": rows["n_bytes"].to_numpy()[row], "at": at})
        several = places.drop_duplicates().groupby("group").size().reindex(np.arange(group.max() + 1), fill_value=0).to_numpy() > 1
        copies = rows["copies"].to_numpy()[row] > 1
        several[group[copies]] = True
        found = places[several[group] & ~copies].assign(row=row[several[group] & ~copies])
        run = ((found["row"].diff() != 0) | (found["at"].diff() != 1)).cumsum()
        return found.groupby(run).agg({"print": "first", "n_bytes": "first", "at": ["first", "last"]}).set_axis(["print", "n_bytes", "first", "last"], axis=1)

    return sort


def repeated_starts(texts: DataFrame, length: int) -> DataFrame:
    """(print, n_bytes, first, last): from where to where strings of ``length`` bytes begin that stand elsewhere too."""
    spark, folder = texts.sparkSession, run_folder(texts.sparkSession, "repeats")
    kinds = "print long, n_bytes long, place long, anchor long, around long"
    anchors = written(texts.select("text", "print").mapInArrow(_find_anchors(length), kinds), f"{folder}/anchors")
    often = anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    shared = written(anchors.join(often, "anchor"), f"{folder}/shared")
    remove_written(spark, f"{folder}/anchors")
    around = shared.groupBy("anchor", "around").agg(F.count("*").alias("copies"), F.min(F.struct(*TEXT, "place")).alias("at"))
    around = written(around.select("anchor", "around", "copies", "at.*"), f"{folder}/around")
    known = shared.join(around.where("copies > 1").select("anchor", "around"), ["anchor", "around"]).select(
        *TEXT, F.greatest(F.col("place") - (length - PART), F.lit(0)).alias("first"), F.least("place", F.col("n_bytes") - length).alias("last")
    )
    differ = around.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    unsure = written(around.join(differ, "anchor"), f"{folder}/unsure")
    parts = unsure.count() * (2 * length - PART) // SHARE + 1
    wanted = unsure.groupBy(*TEXT).agg(F.collect_list(F.struct("place", "anchor", "copies")).alias("wanted"))
    cut = texts.join(wanted, TEXT).select("text", *TEXT, "wanted").mapInPandas(_cut_surroundings(length), "anchor long, copies long, print long, n_bytes long, first long, bytes binary")
    found = cut.groupBy(F.pmod("anchor", F.lit(parts)).alias("part")).applyInPandas(_repeated_starts(length), RUNS)
    return known.unionByName(found)


def _remove(length: int):
    def remove(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            rows = []
            for text, found in zip(texts, runs):
                data, kept, spans, end = text.encode("utf-8"), [], [], 0
                for run in sorted((r["first"], r["last"] + length) for r in ([] if found is None else found)):
                    if spans and run[0] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], run[1])
                    else:
                        spans.append(list(run))
                for a, b in spans:
                    kept.append(data[end:a])
                    end = b
                kept.append(data[end:])
                rows.append((len(data), [{"start": a, "end": b} for a, b in spans], b"".join(kept)))
            yield pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])

    return remove


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Add n_bytes, removed and kept: what is left of each text without its repeated passages.

    Every byte goes that lies in a string of ``length`` bytes which also begins anywhere else in
    the texts, as they came in, also in the same text; copies thus lose all their bytes. ``removed``
    lists start and end in bytes of UTF-8, and ``kept`` is binary, as a cut may split a character.
    Null texts are empty, repeated rows are copies, and columns of these names are replaced.
    """
    use_small_batches(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(text.alias("text"), F.xxhash64(text).alias("print"), F.octet_length(text).cast("long").alias("n_bytes"))
    runs = repeated_starts(texts, length).groupBy(*TEXT).agg(F.collect_set(F.struct("first", "last")).alias("runs"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text.alias("text"), F.xxhash64(text).alias("print"), F.octet_length(text).cast("long").alias("n_bytes"))
    result = "n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    found = rows.join(runs, TEXT, "left").select("row", F.pandas_udf(_remove(length), result)("text", "runs").alias("found"))
    others = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_bytes", "removed", "kept")]
    return found.select(*others, "found.*")
