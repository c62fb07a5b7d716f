"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from maillard.llm.native import SPACE, text_or_empty

#: Parts into which each source is cut by the rank of its keys; only sums leave a part.
PARTS = 4096


def text_quality() -> Column:
    """Weight of a document between 0.1 and 1, falling with its share of symbols."""
    body = text_or_empty()
    return F.greatest(F.lit(0.1), 1 - 4 * F.regexp_count(body, F.lit(r"[#*$%&|<>!]")) / F.greatest(F.length(body), F.lit(1)))


def source_targets(sources: DataFrame, weights: tuple[int, ...], budget: float, most: float) -> DataFrame:
    """Share ``budget`` times the words of all sources by weight, at most ``most`` times a source's own.

    Sources in the order of their names (null last) take the weights in turn. With sources
    sorted by how soon they are full, the level that the others reach is known in closed form
    at each of them; the first that doesn't fill up sets it for all that follow.
    """
    order = Window.orderBy(F.col("host.source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(order) - 1) % len(weights)) + 1)
    rows = sources.withColumn("weight", weight.cast("double")).withColumn("most", most * F.col("source_size"))
    rows = rows.withColumn("budget", budget * F.sum("source_size").over(everything))
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("host.source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    full, used = F.coalesce(F.sum("most").over(before), F.lit(0.0)), F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = (F.col("budget") - full) / (F.sum("weight").over(everything) - used)
    rows = rows.withColumn("level", level)
    reached = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    level = F.first(reached, ignorenulls=True).over(before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return rows.select("host", "source_size", F.coalesce(F.least("most", level * F.col("weight")), F.col("most")).alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), budget: float = 1.5, most: float = 2.0, quality: Column | None = None, seed: int = 5
) -> DataFrame:
    """Decide how many words of each document a weighted mix of all sources takes.

    A source whose target exceeds its own words is taken whole as often as it fits. The rest is
    drawn without replacement: each document gets the key u ** (1 / quality), u from a hash of
    its id and text, and the highest keys are taken until the target is met, the last of them in
    part. Keys are summed by parts of their range first, so that no task orders a whole source.

    Adds size (words between ASCII white space), source_size, target (its source's words),
    taken (repeats counted), copies (whole ones) and part (words of one more, partial copy).
    Null and empty texts have size 0; null is a source of its own. Repeated rows count as often as
    they occur and have the same key. Existing columns of these names are replaced.
    """
    body = text_or_empty()
    seeded = F.xxhash64(F.lit(seed), "doc_id", body)
    uniform = (F.shiftrightunsigned(seeded, 11) + 0.5) / float(1 << 53)
    added = ("size", "source_size", "target", "taken", "copies", "part")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.struct("source").alias("host"), "doc_id",
        F.regexp_count(body, F.lit(f"[^{SPACE[1:-1]}]+")).cast("long").alias("size"),
        F.pow(uniform, 1 / (text_quality() if quality is None else quality)).alias("key"),
    ).withColumn("at", F.floor(F.col("key") * PARTS))
    parts = rows.groupBy("host", "at").agg(F.sum("size").alias("words"))
    targets = source_targets(parts.groupBy("host").agg(F.sum("words").alias("source_size")), weights, budget, most)
    above = Window.partitionBy("host").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    whole = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0))
    limits = (
        parts.withColumn("above", F.coalesce(F.sum("words").over(above), F.lit(0)))
        .join(targets, "host")
        .select(F.struct("host", "at").alias("where"), "source_size", "target", whole.alias("copies"), (F.round(F.col("target") - whole * F.col("source_size")) - F.col("above")).cast("long").alias("left"))
    )
    higher = Window.partitionBy("where").orderBy(F.desc("key"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    drawn = rows.withColumn("where", F.struct("host", "at")).join(limits, "where")
    left = F.col("left") - F.coalesce(F.sum("size").over(higher), F.lit(0))
    drawn = drawn.withColumn("part", F.least(F.col("size"), F.greatest(left, F.lit(0))))
    return drawn.select("row.*", "size", "source_size", "target", (F.col("copies") * F.col("size") + F.col("part")).alias("taken"), "copies", "part")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, a partial copy cut after its last word."""
    mix = mix_sources(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", "text"))
    pieces = F.split("text", f"(?<=[^{SPACE[1:-1]}])(?={SPACE})")  # each ends with a word
    start = F.when(F.col("part") == F.col("size"), F.col("text")).otherwise(F.array_join(F.slice(pieces, 1, F.col("part").cast("int")), ""))
    texts = F.concat(F.array_repeat("text", F.col("copies").cast("int")), F.when(F.col("part") > 0, F.array(start)).otherwise(F.array()))
    return mix.select("row", F.explode(texts).alias("text")).select(*[F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
