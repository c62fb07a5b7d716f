"""Phrases whose words stand together far more often than apart."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from maillard.llm.batches import use_small_batches
from maillard.llm.phrase_trie import BITS, END, LONGEST, PhraseTrie, Words, merged_counts, sorted_runs
from maillard.session import run_folder, written

# Windows a task remembers before it spills half of them, words it collects before it counts
# them, and bytes of text whose windows are merged by one task.
ENTRIES, CHUNK, PART_BYTES = 900_000, 200_000, 24_000_000

COUNTED = "lang string, part int, run binary, word string, places long"


def _count_windows(parts: int):
    """Rows with either a run of windows (part, run) or a word and its places."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, tries, waiting, lengths = Words(), defaultdict(PhraseTrie), defaultdict(list), defaultdict(int)
        places = defaultdict(lambda: np.zeros(0, np.int64))

        def insert(lang: str) -> None:
            numbers, lengths[lang] = np.concatenate(waiting.pop(lang)), 0
            found = np.bincount(numbers, minlength=len(places[lang]))
            found[: len(places[lang])] += places[lang]
            places[lang] = found
            tries[lang].add(numbers)

        def spill(keep: int) -> Iterator[pa.RecordBatch]:
            names = list(words)
            for lang, trie in tries.items():
                for part, run in sorted_runs(trie.take(keep), names, parts):
                    yield pa.RecordBatch.from_pylist([{"lang": lang, "part": part, "run": run}], schema)

        def finish() -> Iterator[pa.RecordBatch]:
            for lang in list(waiting):
                insert(lang)
            yield from spill(0)
            names = list(words)
            for lang, found in places.items():
                used = np.flatnonzero(found[END + 1 :]) + END + 1
                rows = len(used)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * rows, pa.string()), pa.nulls(rows, pa.int32()), pa.nulls(rows, pa.binary()),
                    pa.array([names[k].decode("utf-8") for k in used.tolist()], pa.string()), pa.array(found[used], pa.int64()),
                ], schema=schema)
            words.clear()
            words.__init__()
            places.clear()

        schema = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("run", pa.binary()), ("word", pa.string()), ("places", pa.int64())])
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                lang = lang.as_py()
                waiting[lang].append(words.numbers(text.as_py()))
                lengths[lang] += len(waiting[lang][-1])
                if lengths[lang] > CHUNK:
                    insert(lang)
                    if sum(trie.entries for trie in tries.values()) > ENTRIES:
                        yield from spill(ENTRIES // (2 * len(tries)))
                if len(words) > 1 << BITS - 1:
                    yield from finish()
        yield from finish()

    return count


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, f) of all words, and of the phrases of two to four words with ``least`` places.

    Each task counts windows of four words in a trie. What it spills goes, cut by the first two
    words, to the task that merges that part, so a phrase and all its continuations meet there.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    counted = written(texts.mapInArrow(_count_windows(size // PART_BYTES + 1), COUNTED), run_folder(spark, "phrases"))

    def merge(key: tuple, runs: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([(key[0], *row) for row in merged_counts(runs["run"].tolist(), least)], columns=["lang", "phrase", "words", "f"])

    phrases = counted.where("run is not null").groupBy("lang", "part").applyInPandas(merge, "lang string, phrase string, words int, f long")
    words = counted.where("word is not null").groupBy("lang", F.col("word").alias("phrase")).agg(F.lit(1).alias("words"), F.sum("places").alias("f"))
    return written(words.unionByName(phrases), run_folder(spark, "phrase-counts"))


def collocations(docs: DataFrame, least: int = 30, first: int = 2000, inside: int = 80) -> DataFrame:
    """Each language's ``first`` phrases by how closely their words hold together.

    ``score`` is a million times the share of the phrase (``a`` places) in the mean of its two
    parts' places (``l`` and ``r``), at the cut where it is lowest. A phrase is left out if a longer
    one with at least ``inside`` percent of its places contains it. Null texts are empty, a null
    language is ``und``, and repeated rows count each time. Ties in score go by places, then by phrase.
    """
    counts = phrase_counts(docs, least)
    totals = counts.where("words = 1").groupBy("lang").agg(F.sum("f").alias("n"))
    common = counts.where(F.col("f") >= least)
    phrases = common.where("words > 1").withColumnRenamed("f", "a")
    parts = F.split("phrase", " ")
    joined = lambda begin, length: F.array_join(F.slice(parts, begin, length), " ")
    cuts = phrases.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", "a", "k", joined(F.lit(1), F.col("k")).alias("head"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("tail"))
    left = common.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    right = common.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    # Decimals, as the product may pass 64 bits.
    score = F.expr("cast(a as decimal(38,0)) * 2000000 div cast(l + r as decimal(38,0))")
    scored = cuts.join(left, ["lang", "head"]).join(right, ["lang", "tail"]).withColumn("score", score)
    lowest = scored.groupBy("lang", "phrase", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    spans = F.array(*[F.struct(F.lit(b).alias("begin"), F.lit(n).alias("length")) for n in range(2, LONGEST) for b in range(1, LONGEST - n + 2)])
    held = phrases.where("words > 2").select("lang", "phrase", "words", "a", F.explode(spans).alias("span"))
    held = held.where("span.length < words and span.begin + span.length - 1 <= words")
    longer = held.groupBy("lang", joined(F.col("span.begin"), F.col("span.length")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = lowest.join(longer, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * inside, F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    top = own.withColumn("rank", rank).where(F.col("rank") <= first)
    return top.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
