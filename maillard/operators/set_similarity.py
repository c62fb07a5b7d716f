"""Finding the pairs of sets that share a given part of their items.

Comparing all pairs of sets is out of the question, and so is gathering a set in one
task. Single items narrow the search too little: with many sets, even a rare item stands in
very many that are otherwise different. So sets meet on two items they have in common.
With ``part`` the least share of common items in the union:

- if the larger set has n items, the smaller one has ``part`` times n at least, and so
  have the two in common;
- sets are dealt into fewer small groups of items than that number, in the same way for all
  sets of about one size, so that one of the groups must hold two common items.

Some of the most frequent items of each set are left out of the groups, as many as the
number of common items can spare. Pairs that meet are first judged by the parity of their
items in many slices, which bounds how many items only one of them has. Those left are
counted in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillard.session import run_folder, written

# Items that are equally frequent are ordered by this many slices of their hash. More slices
# join fewer items that aren't needed; they change no result.
SLICES = 64
# Parities are kept in so many whole numbers of 64 bits for each set.
WORDS = 8


def _placed(members: DataFrame) -> DataFrame:
    """(set, item, size, rest) of all items that other sets have, too.

    ``rest`` counts the set's items from this item's place on, where the most frequent ones
    come last. Places are counted from totals by set and place, never by sorting a set.
    """
    sets_with = members.groupBy("item").agg(F.count("*").alias("sets"))
    placed = members.join(sets_with, "item").select(
        "set", "item", "sets", (F.col("sets") * SLICES + F.pmod(F.xxhash64("item"), F.lit(SLICES))).alias("place")
    )
    later = Window.partitionBy("set").orderBy(F.col("place").desc())
    places = placed.groupBy("set", "place").agg(F.count("*").alias("n")).withColumns({
        "rest": F.sum("n").over(later), "size": F.sum("n").over(Window.partitionBy("set")),
    })
    return placed.where("sets > 1").join(places.drop("n"), ["set", "place"]).select("set", "item", "size", "rest")


def _meetings(members: DataFrame, num: int, den: int) -> DataFrame:
    """(meeting, set, size): every similar pair has a meeting in common.

    A meeting is two items of one group, for pairs whose larger set has between 2^k and
    2^(k+1) items. A set takes part for its own k and for those of larger sets it can be
    similar to. Where one common item is enough, an item is a meeting by itself.
    """
    power = lambda k: F.expr(f"shiftleft(1L, {k})")
    levels = F.filter(F.sequence(F.lit(0), F.lit(40)), lambda k: (F.pow(F.lit(2.0), k) * num <= F.col("size") * den) & (F.pow(F.lit(2.0), k + 1) > F.col("size")))
    common = F.ceil(power("level") * num / den)
    spared = F.greatest(F.lit(0), F.least(F.floor(F.col("common") / 2), F.col("common") - 2))
    groups = F.greatest(F.lit(1), F.col("common") - F.col("spared") - 1)
    dealt = (
        _placed(members).withColumn("level", F.explode(levels)).withColumn("common", common).withColumn("spared", spared)
        .where("rest > spared").withColumn("group", F.pmod(F.xxhash64("item"), groups))
    )
    items = dealt.groupBy("set", "size", "level", "common", "group").agg(F.collect_list("item").alias("items"))
    meeting = lambda x, y: F.xxhash64("level", x, y)
    pairs = F.flatten(F.transform("items", lambda x: F.transform(F.filter("items", lambda y: y > x), lambda y: meeting(x, y))))
    single = F.transform("items", lambda x: meeting(x, x))
    return items.select(F.explode(F.when(F.col("common") > 1, pairs).otherwise(single)).alias("meeting"), "set", "size")


def _parities(members: DataFrame) -> DataFrame:
    """(set, parity): for each of many slices of the items' hashes, whether the set has an odd number there."""
    item = F.xxhash64(F.lit("parity"), "item")
    bit = F.expr("shiftleft(1L, cast(pmod(hash, 64) as int))")
    word = F.pmod(F.shiftright("hash", 6), F.lit(WORDS))
    words = [F.bit_xor(F.when(word == w, bit).otherwise(F.lit(0).cast("long"))) for w in range(WORDS)]
    return members.select("set", item.alias("hash")).groupBy("set").agg(*[x.alias(f"w{w}") for w, x in enumerate(words)])


def _differing(a: str, b: str) -> Column:
    """At least so many items are in only one of the two sets."""
    return sum((F.bit_count(F.col(f"{a}.w{w}").bitwiseXOR(F.col(f"{b}.w{w}"))) for w in range(WORDS)), F.lit(0))


def possible_pairs(members: DataFrame, part: tuple[int, int]) -> DataFrame:
    """(a, b, both) for all pairs of sets that can be similar, with the sum of their sizes."""
    num, den = part
    # Written, as both sides of the join read it.
    met = written(_meetings(members, num, den).join(_parities(members), "set"), run_folder(members.sparkSession, "meetings"))
    both = F.col("a.size") + F.col("b.size")
    possible = (
        (F.col("a.set") < F.col("b.set"))
        & (F.least("a.size", "b.size") * den >= F.greatest("a.size", "b.size") * num)
        & (_differing("a", "b") * (num + den) <= both * (den - num))
    )
    pairs = met.alias("a").join(met.alias("b"), F.col("a.meeting") == F.col("b.meeting")).where(possible)
    return pairs.select(F.col("a.set").alias("a"), F.col("b.set").alias("b"), both.alias("both")).distinct()


def similar_sets(members: DataFrame, part: tuple[int, int]) -> DataFrame:
    """(a, b, shared, united) for all pairs of sets with shared / united >= ``part``, a < b.

    ``members`` holds (set, item) without repeats; it is read several times. ``part`` is a
    fraction, as two whole numbers.
    """
    num, den = part
    pairs = possible_pairs(members, part)
    of_a = pairs.join(members.withColumnRenamed("set", "a"), "a")
    shared = of_a.join(members.withColumnRenamed("set", "b"), ["b", "item"]).groupBy("a", "b", "both").agg(F.count("*").alias("shared"))
    counted = shared.select("a", "b", "shared", (F.col("both") - F.col("shared")).alias("united"))
    return counted.where(F.col("shared") * den >= F.col("united") * num)
