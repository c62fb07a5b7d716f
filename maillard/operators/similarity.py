"""The embedding store and similarity to an anchor text.

Vectors live in a store of (encoder_id, text, embedding, stored_at). The
anchor is one vector per encoder; it is joined on ``encoder_id`` after a size
check, never cross-joined. Distances are built-in array expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.functions.buckets import text_bucket, value_bucket
from maillard.functions.vectors import cosine_distance, is_usable, unusable_reason
from maillard.operators.joins import checked_broadcast
from maillard.operators.scoring import number_rows, top_by

ANCHOR_TEXT = "Food"
# A distance may exceed [0, 1] by this much from rounding alone.
RANGE_SLACK = 1e-9


def current_vectors(store: DataFrame) -> DataFrame:
    """One row per (encoder_id, text): the latest stored vector, kept as stored.

    ``row_number() = 1`` per key is planned as a partial group limit, so each
    task forwards one row per key.
    """
    latest = top_by(store, ["encoder_id", "text"], [F.col("stored_at").desc()], 1, name="_r")
    return latest.select("encoder_id", "text", "embedding", "stored_at")


def invalid_vectors(current: DataFrame) -> DataFrame:
    reason = unusable_reason(F.col("embedding"))
    return current.select(
        "encoder_id", "text", reason.alias("reason"), F.size("embedding").alias("length")
    ).where(F.col("reason").isNotNull()).select(
        "encoder_id", "text", "reason",
        F.when(F.col("reason") == "null", F.lit(None)).otherwise(F.col("length")).cast("int").alias("length"),
    )


def usable_vectors(current: DataFrame) -> DataFrame:
    return current.where(is_usable(F.col("embedding"))).select("encoder_id", "text", "embedding")


def anchors(usable: DataFrame, anchor: str = ANCHOR_TEXT) -> DataFrame:
    """One anchor vector per encoder that has a usable one."""
    return usable.where(F.col("text") == F.lit(anchor)).select(
        "encoder_id", F.col("embedding").alias("anchor_embedding")
    )


def anchor_distances(usable: DataFrame, anchor: str = ANCHOR_TEXT) -> DataFrame:
    a = checked_broadcast(anchors(usable, anchor))
    joined = usable.join(a, "encoder_id", "inner")
    return joined.select(
        "encoder_id", "text",
        cosine_distance(F.col("embedding"), F.col("anchor_embedding")).alias("distance"),
    )


def distance_range_check(distances: DataFrame) -> DataFrame:
    out = (F.col("distance") < -RANGE_SLACK) | (F.col("distance") > 1 + RANGE_SLACK)
    return distances.groupBy("encoder_id").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(out, True)).alias("out_of_range"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    ).withColumn("passed", F.col("out_of_range") == 0)


def text_distances(texts: DataFrame, usable: DataFrame, encoder: str, anchor: str = ANCHOR_TEXT) -> DataFrame:
    """Each text's distance to the anchor of ``encoder``; null without a usable vector.

    Adds ``has_anchor`` so callers can fail when the anchor is missing.
    """
    enc = usable.where(F.col("encoder_id") == F.lit(encoder))
    a = checked_broadcast(anchors(enc, anchor).select("anchor_embedding", F.lit(True).alias("has_anchor")))
    vecs = enc.select("text", "embedding")
    # The anchor table has at most one row; it meets every text on a constant key.
    keyed = texts.join(vecs, "text", "left").withColumn("_k", F.lit(1))
    a = a.withColumn("_k", F.lit(1))
    both = keyed.join(a, "_k", "left").drop("_k")
    return both.select(
        *texts.columns,
        cosine_distance(F.col("embedding"), F.col("anchor_embedding")).alias("distance"),
        F.coalesce(F.col("has_anchor"), F.lit(False)).alias("has_anchor"),
    )


def require_anchor(has_anchor, value):
    return F.when(~has_anchor, F.raise_error(F.lit("the anchor text has no usable vector"))).otherwise(value)


def strict_distance(distance, has_anchor):
    """The distance, failing the job when the anchor is missing or it leaves [0, 1]."""
    bad = (distance < -RANGE_SLACK) | (distance > 1 + RANGE_SLACK)
    checked = (
        F.when(distance.isNull(), F.lit(None).cast("double"))
        .when(bad, F.raise_error(F.concat(F.lit("distance out of [0, 1]: "), distance.cast("string"))))
        .otherwise(F.greatest(distance, F.lit(0.0)))
    )
    return require_anchor(has_anchor, checked)


def centrality(texts: DataFrame, usable: DataFrame, encoder: str, strict: bool = True,
               scale: bool = False, group: list[str] | None = None) -> DataFrame:
    """Score texts 0-100 by nearness to the anchor: 100 (1 - distance).

    With ``scale`` the distances are min-max rescaled (per ``group`` when
    given) and clipped to [0, 1] first. ``strict`` fails the job when a
    distance leaves [0, 1] before scaling; a missing anchor always fails.
    """
    d = text_distances(texts, usable, encoder)
    dist = strict_distance(F.col("distance"), F.col("has_anchor")) if strict else require_anchor(
        F.col("has_anchor"), F.col("distance")
    )
    d = d.withColumn("distance", dist).drop("has_anchor")
    if not scale:
        return d.withColumn("centrality", F.lit(100.0) * (F.lit(1.0) - F.col("distance")))
    group = group or []
    if group:
        bounds = d.groupBy(*group).agg(F.min("distance").alias("lo"), F.max("distance").alias("hi"))
        d = d.join(bounds, group, "left")
    else:
        bounds = d.agg(F.min("distance").alias("lo"), F.max("distance").alias("hi")).withColumn("_k", F.lit(1))
        d = d.withColumn("_k", F.lit(1)).join(F.broadcast(bounds), "_k", "left").drop("_k")
    span = F.col("hi") - F.col("lo")
    scaled = F.when(F.col("distance").isNull(), F.lit(None).cast("double")).when(span == 0, F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("distance") - F.col("lo")) / span))
    )
    return d.withColumn("centrality", F.lit(100.0) * (F.lit(1.0) - scaled)).drop("lo", "hi")


def descending_nulls_last_bucket(value, tiebreak_bucket):
    """Bucket for ordering by ``value`` descending, nulls last; null rows split by ``tiebreak_bucket``."""
    return F.struct(
        F.when(value.isNull(), F.lit(1 << 40)).otherwise(value_bucket(-value)).alias("v"),
        F.when(value.isNull(), tiebreak_bucket).otherwise(F.lit(0)).cast("long").alias("t"),
    )


def centrality_ranking(scores: DataFrame) -> DataFrame:
    c = F.col("centrality")
    ranked = number_rows(
        scores, [], [(-c).asc_nulls_last(), F.col("text")],
        descending_nulls_last_bucket(c, text_bucket(F.col("text"))), "rank",
    )
    return ranked.select("text", "rank", "centrality")
