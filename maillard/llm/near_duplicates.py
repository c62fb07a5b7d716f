"""Near-duplicate documents by b-bit MinHash signatures, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillard.llm.batches import use_small_batches
from maillard.llm.graph import connected_components
from maillard.llm.membership import flag_possible
from maillard.session import checkpoint_root

#: Hash functions, and how many neighbouring minima make a band. Two sets with similarity s share
#: a band with the chance 1 - (1 - s**8)**32: 99.99% at 0.85, 99.7% at 0.8.
HASHES, ROWS = 256, 8
#: Buckets of at most so many sets have all their pairs compared at once; larger ones take two steps.
SMALL_BUCKET = 16
#: Sizes of sets within this factor are one class, and cells in which hashed shingles are counted.
SIZE_STEP, CELLS = 1.03, 1 << 18

_random = np.random.RandomState(20)
_times = _random.randint(0, 1 << 32, HASHES, dtype="uint64").astype("uint32") | np.uint32(1)
_plus = _random.randint(0, 1 << 32, HASHES, dtype="uint64").astype("uint32")
_mix = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], dtype="uint64")


def shingles(text: bytes, n: int) -> np.ndarray:
    """Sorted hashes of the distinct n-word shingles of a text in UTF-8, its A-Z in lower case.

    A text of fewer words is one shingle; one without words has none.
    """
    words = text.lower().split()
    if len(words) < n:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else [], dtype="uint64")
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype="uint64", count=len(words))
    mixed = np.zeros(len(words) - n + 1, dtype="uint64")
    for k in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ hashes[k : k + len(mixed)]) * _mix[k % len(_mix)]
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set."""
    low, least = (hashes & np.uint64(0xFFFFFFFF)).astype("uint32"), np.full(HASHES, 0xFFFFFFFF, dtype="uint32")
    space = np.empty((min(512, len(low)), HASHES), dtype="uint32")
    for at in range(0, len(low), 512):
        part = low[at : at + 512, None]
        out = space[: len(part)]
        np.multiply(part, _times, out=out)
        np.add(out, _plus, out=out)
        np.minimum(least, out.min(0), out=least)
    return least


def sketches(n: int):
    """Function of a text: size and 128-bit hash of its set, a hash of each band, and the lowest
    bit of every minimum, packed into 64-bit numbers."""

    @F.pandas_udf("n_shingles long, set_a long, set_b long, bands array<long>, bits array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = shingles(text, n)
                both = xxhash.xxh3_128_digest(found.tobytes())
                least = minima(found)
                bands = [xxhash.xxh3_64_intdigest(least[k : k + ROWS].tobytes(), seed=k) for k in range(0, HASHES, ROWS)] if len(found) else []
                bits = np.packbits((least & 1).astype("uint8")).view("int64")
                rows.append((len(found), *np.frombuffer(both, "int64").tolist(), np.array(bands, "uint64").view("int64"), bits))
            yield pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "bands", "bits"])

    return sketch


def likely(percent: int) -> Column:
    """Whether sets a and b, by their sizes and packed bits, may have ``percent``% in common.

    Unequal minima agree in their lowest bit half of the time, so twice the share of unequal bits
    estimates how much the sets differ. Its standard deviation is at most 1 / sqrt(HASHES); few
    shingles make it less sure.
    """
    unequal = sum((F.bit_count(F.get("bits_a", F.lit(k)).bitwiseXOR(F.get("bits_b", F.lit(k)))) for k in range(HASHES // 64)), F.lit(0))
    least, most = F.least("n_a", "n_b"), F.greatest("n_a", "n_b")
    near = (1 - 2 * unequal / HASHES >= percent / 100 - 6 / HASHES**0.5) | (least < 50)
    return (100 * least >= percent * most) & near


def likely_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    for name in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(name), F.col("n_shingles").alias(f"n_{name}"), F.col("bits").alias(f"bits_{name}")), name)
    return pairs.filter(likely(percent)).select("a", "b")


def buckets(sets: DataFrame) -> DataFrame:
    """The sets of each band of minima that more than one set has: key, size and node."""
    members = sets.select("node", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    # A key made anew is dealt anew, so that Spark can split the most common bands.
    key = F.struct("band").alias("key")
    return members.select(key, "node").join(shared.select(key, "size"), "key").checkpoint()


def first_candidates(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Likely pairs (a, b): all of a small bucket, and each set of a large one with the set that
    shares most buckets with others."""
    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    hubs = members.join(weights, "node").groupBy("key").agg(F.min(F.struct((-F.col("weight")).alias("first"), "node")).alias("hub"))
    large = members.filter(F.col("size") > SMALL_BUCKET).join(hubs.select(F.struct("key").alias("of"), F.col("hub.node").alias("b")), F.struct("key") == F.col("of"))
    small = members.filter(F.col("size") <= SMALL_BUCKET)
    pairs = small.select("key", F.col("node").alias("a")).join(small.select("key", F.col("node").alias("b")), "key").filter("a < b")
    pairs = pairs.select("a", "b").union(large.select(F.least("node", "b"), F.greatest("node", "b"))).filter("a < b").distinct()
    return likely_pairs(pairs, sets, percent)


def full_sets(nodes: DataFrame, docs: DataFrame, n: int) -> DataFrame:
    """The shingle sets of the given documents, as node and set."""

    @F.pandas_udf("array<long>")
    def full(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([shingles(t, n).view("int64") for t in batch], dtype=object)

    involved = flag_possible(docs, nodes.withColumnRenamed("node", "doc_id"), "involved").filter("involved")
    return involved.select(F.col("doc_id").alias("node"), "body").join(nodes, "node").select("node", full("body").alias("set")).checkpoint()


def prefix_keys(rare_first: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray]:
    """Keys of a set as the smaller and as the larger one of a pair.

    If two sets have k shingles in common, the first ``size - k + 1`` of each hold a common one,
    in any order that both follow. How many a similarity of ``share`` needs depends on both sizes,
    so a key is a shingle with the size class of the smaller set, and the larger set has keys for
    each class that its partner may have.
    """
    size, tokens = len(rare_first), rare_first.view("uint64")
    size_class = lambda n: int(np.log(n) / np.log(SIZE_STEP))
    first = lambda other, c: (tokens[: size - int(np.ceil(share / (1 + share) * (size + other) - 1e-6)) + 1] ^ np.uint64(c)) * _mix[0]
    least = max(1, int(share * size))
    larger = [first(max(least, int(SIZE_STEP**c)), c) for c in range(size_class(least), size_class(size) + 1)]
    return first(size, size_class(size)).view("int64"), np.concatenate(larger).view("int64")


def divided(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The sets of large buckets that hold several components, and whether they are ever outside
    the most common one of a bucket."""
    large = members.filter(F.col("size") > SMALL_BUCKET).join(sets.select("node", "component"), "node")
    sizes = large.groupBy("key", "component").count().groupBy("key").agg(F.max(F.struct("count", "component")).alias("main"), F.count("*").alias("components"))
    mixed = large.join(sizes.filter("components > 1").select(F.struct("key").alias("of"), F.col("main.component").alias("main")), F.struct("key") == F.col("of"))
    return mixed.groupBy("node", "component").agg(F.max(F.col("component") != F.col("main")).alias("outside")).checkpoint()


def other_candidates(mixed: DataFrame, sets: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Likely pairs of sets of divided buckets that are in different components so far.

    One of the two is always outside its bucket's most common component, so only those sets are
    compared with others, and only with sets that share one of their rarest shingles. Rarity is
    estimated by counts of hashed shingles; it decides how many pairs are compared, not which are found.
    """
    texts = full_sets(mixed.select("node"), docs, n)
    counted = texts.select(F.explode("set").alias("x")).groupBy(F.col("x").bitwiseAND(CELLS - 1).alias("cell")).count().toPandas()
    counts = np.zeros(CELLS, "int64")
    counts[counted["cell"]] = counted["count"]

    @F.pandas_udf("smaller array<long>, larger array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [prefix_keys(x[np.lexsort((x, counts[x & (CELLS - 1)]))], percent / 100) for x in batch]
            yield pd.DataFrame(rows, columns=["smaller", "larger"])

    found = texts.select("node", keys("set").alias("keys")).join(mixed, "node").checkpoint()
    exploded = lambda rows, name, kind: rows.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}"), F.explode(f"keys.{kind}").alias("key"))
    pairs = [
        exploded(found.filter("outside"), "a", one).join(exploded(found, "b", other), "key").filter("of_a != of_b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        for one, other in (("smaller", "larger"), ("larger", "smaller"))
    ]
    return likely_pairs(pairs[0].union(pairs[1]).distinct(), sets, percent)


def confirmed(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are similar enough."""
    pairs = pairs.checkpoint()
    texts = full_sets(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct(), docs, n)
    for name in "ab":
        pairs = pairs.join(texts.select(F.col("node").alias(name), F.col("set").alias(f"set_{name}")), name)
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.filter(100 * both >= percent * (F.size("set_a") + F.size("set_b") - both)).select("a", "b")


def with_components(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Move each set's component to the least one that links between components reach."""
    moved = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("least"))
    return sets.join(moved, "component", "left").withColumn("component", F.coalesce("least", "component")).drop("least")


def link_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of n-word shingles have at least ``percent``% in common.

    Documents with equal sets are one class and are compared once. Classes that share a band of
    minima are candidates; the packed low bits sort out most of them and full sets decide. In
    large buckets the most central class is compared with all first; then classes that are still
    apart are compared with each other, so that no link between components is missed.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links) and kept
    (whether that is the document itself) for every row. A null or empty text is linked with
    nothing. Rows with equal doc_id share a component; a row without doc_id gets that of an equal set, or null, and
    is kept in the latter case. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    use_small_batches(docs.sparkSession)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("body"))
    rows = docs.select("doc_id", sketches(n)("body").alias("s")).select("doc_id", "s.*").checkpoint()
    classes = rows.filter("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("node"), *[F.min(c).alias(c) for c in ("n_shingles", "bands", "bits")])
    sets = classes.filter("node IS NOT NULL").withColumn("component", F.col("node")).checkpoint()
    members = buckets(sets)
    sets = with_components(sets.drop("bands"), confirmed(first_candidates(members, sets, percent), docs, n, percent)).checkpoint()
    mixed = divided(members, sets)
    if not mixed.isEmpty():
        links = confirmed(other_candidates(mixed, sets, docs, n, percent), docs, n, percent)
        for name in "ab":
            links = links.join(sets.select(F.col("node").alias(name), F.col("component").alias(f"of_{name}")), name)
        sets = with_components(sets, links.select(F.col("of_a").alias("a"), F.col("of_b").alias("b")))
    found = sets.select(F.struct("set_a", "set_b").alias("key"), F.col("component").alias("component_id"))
    ids = rows.withColumn("key", F.struct("set_a", "set_b")).join(found, "key", "left")
    ids = ids.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    return ids.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()))


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the smallest doc_id, once.

    Different texts under one doc_id are different documents, and only real copies go. Documents
    without a doc_id come after all others of their group.
    """
    content = F.xxhash64("text").alias("content")
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", content).alias("doc_id")
    rows = docs.select(key, "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    found = link_near_duplicates(rows, n, percent)
    ids = found.groupBy("doc_id").agg(F.first("kept").alias("kept"), (F.count("*") > 1).alias("repeated")).filter("repeated OR NOT kept").checkpoint()
    rows = flag_possible(rows.select("doc_id", "row"), ids, "listed")
    listed = rows.filter("listed").join(ids.select("doc_id", "kept"), "doc_id", "left")
    once = listed.filter("kept").dropDuplicates(["doc_id"])
    return rows.filter("NOT listed").select("row.*").union(listed.filter("kept IS NULL").select("row.*")).union(once.select("row.*"))
