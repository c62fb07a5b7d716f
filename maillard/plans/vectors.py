"""Jobs over the embedding store: validation, anchor distances, centrality,
neighbours, clusters and filling the store.

The texts are the distinct published food names (from the scored tables),
so every job grows with the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.operators import neighbours as nb
from maillard.operators import similarity as sim
from maillard.operators.joins import checked_broadcast
from maillard.operators.scoring import number_rows
from maillard.operators.embedding import VectorStore, append_vectors, embed_texts, hashed_trigram_encoder, letter_counts
from maillard.plans.extracts import ExtractPlan
from maillard.session import checkpoint_root, run_folder
from maillard.sources.tables import Corpus

POSITIVE_ENCODER = "enc-pos-64"
SIGNED_ENCODER = "enc-signed-64"
LETTERS_ENCODER = "letters-26"
HASHED_ENCODER = "trigram-hash-64"
NEIGHBOURS = 5
CLUSTERS = 8


def _current(spark: SparkSession, root: str) -> DataFrame:
    return sim.current_vectors(Corpus(spark, root).text_vectors())


def _texts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct published food names."""
    return ExtractPlan(spark, root).typed.select(F.col("Food").alias("text")).where(
        F.col("text").isNotNull()
    ).distinct()


def current_text_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One current vector per (encoder, text): the latest stored."""
    return _current(spark, root)


def invalid_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Current vectors no similarity job can use, with the reason."""
    return sim.invalid_vectors(_current(spark, root))


def anchor_distances(spark: SparkSession, root: str) -> DataFrame:
    """Cosine distance of every usable vector to its encoder's anchor vector."""
    return sim.anchor_distances(sim.usable_vectors(_current(spark, root)))


def distance_range_check(spark: SparkSession, root: str) -> DataFrame:
    """Per encoder: whether every anchor distance lies in [0, 1]."""
    return sim.distance_range_check(anchor_distances(spark, root))


def texts_to_embed(spark: SparkSession, root: str) -> DataFrame:
    """(encoder, text) pairs of published names and the anchor lacking a usable vector."""
    current = _current(spark, root)
    encoders = current.select("encoder_id").distinct()
    texts = _texts(spark, root).unionByName(spark.range(1).select(F.lit(sim.ANCHOR_TEXT).alias("text"))).distinct()
    usable = sim.usable_vectors(current).select("encoder_id", "text")
    return _pairs(texts, encoders).join(usable, ["encoder_id", "text"], "left_anti")


def _pairs(texts: DataFrame, encoders: DataFrame) -> DataFrame:
    """Every text once per encoder; the encoder list is small and its size checked."""
    enc = checked_broadcast(encoders.withColumn("_k", F.lit(1)))
    return texts.withColumn("_k", F.lit(1)).join(enc, "_k", "inner").select("encoder_id", "text")


def centrality(spark: SparkSession, root: str) -> DataFrame:
    """Each published name scored 0-100 by nearness to the anchor (strict range check)."""
    usable = sim.usable_vectors(_current(spark, root))
    out = sim.centrality(_texts(spark, root), usable, POSITIVE_ENCODER, strict=True)
    return out.select("text", "distance", "centrality")


def scaled_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Centrality on min-max rescaled distances, for a signed encoder."""
    usable = sim.usable_vectors(_current(spark, root))
    out = sim.centrality(_texts(spark, root), usable, SIGNED_ENCODER, strict=False, scale=True)
    return out.select("text", "distance", "centrality")


def centrality_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Published names ranked from most to least central to the anchor."""
    return sim.centrality_ranking(centrality(spark, root))


def scored_table_with_centrality(spark: SparkSession, root: str) -> DataFrame:
    """Each scored row with its file-scaled food centrality, ranked within the file."""
    plan = ExtractPlan(spark, root)
    scored = plan.scored
    usable = sim.usable_vectors(_current(spark, root))
    texts = scored.select("path", F.col("Food").alias("text")).distinct()
    scores = sim.centrality(texts, usable, POSITIVE_ENCODER, strict=True, scale=True, group=["path"])
    rows = scored.select("path", "row_index", "position", "Food").join(
        scores.select("path", F.col("text").alias("Food"), F.col("centrality").alias("FoodCentrality")),
        ["path", "Food"],
        "left",
    )
    c = F.col("FoodCentrality")
    bucket = sim.descending_nulls_last_bucket(c, F.floor(F.col("position") / F.lit(4096)))
    ranked = number_rows(rows, ["path"], [(-c).asc_nulls_last(), F.col("position")], bucket, "rank")
    return ranked.select("path", "row_index", "Food", "FoodCentrality", "rank")


def _unit_vectors(spark: SparkSession, root: str, encoder: str) -> DataFrame:
    checkpoint_root(spark)
    usable = sim.usable_vectors(_current(spark, root)).where(F.col("encoder_id") == F.lit(encoder))
    vecs = _texts(spark, root).join(usable.select("text", "embedding"), "text", "inner")
    # Iterative jobs re-read these vectors many times: cut the lineage once.
    return nb.unit_vectors(vecs).checkpoint()


def nearest_foods(spark: SparkSession, root: str, k: int = NEIGHBOURS) -> DataFrame:
    """For each published name, the k nearest other names by cosine distance (exact)."""
    return nb.nearest(_unit_vectors(spark, root, POSITIVE_ENCODER), k, exact=True)


def approx_nearest_foods(spark: SparkSession, root: str, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest names found by probing a few cells only."""
    return nb.nearest(_unit_vectors(spark, root, POSITIVE_ENCODER), k, exact=False)


def food_clusters(spark: SparkSession, root: str, k: int = CLUSTERS) -> DataFrame:
    """Published names in k clusters of their unit vectors, at a k-means fixed point."""
    return nb.clusters(_unit_vectors(spark, root, POSITIVE_ENCODER), k)


def incremental_embeddings(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Encode, with the letter-count test encoder, texts the store lacks; append them.

    ``store`` is the folder of a ``VectorStore`` kept beside the input table: with the same
    folder, a later run encodes new texts only. Without one, the run gets a folder of its own.
    Returns the rows appended.
    """
    kept = VectorStore(spark, store or run_folder(spark, "vector-store"))
    texts = _texts(spark, root).unionByName(spark.range(1).select(F.lit(sim.ANCHOR_TEXT).alias("text"))).distinct()
    return append_vectors(
        texts, Corpus(spark, root).text_vectors(), kept, LETTERS_ENCODER,
        lambda df: df.select("text", letter_counts(F.col("text")).alias("embedding")),
    )


def embed_food_names(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Encode published names with a batch text encoder and append them to the store.

    The encoder here is a hashed character-trigram model built inside each
    task; any encoder with the same factory signature plugs in.
    """
    kept = VectorStore(spark, store or run_folder(spark, "vector-store"))
    texts = _texts(spark, root).unionByName(spark.range(1).select(F.lit(sim.ANCHOR_TEXT).alias("text"))).distinct()
    return append_vectors(
        texts, Corpus(spark, root).text_vectors(), kept, HASHED_ENCODER,
        lambda df: embed_texts(df, hashed_trigram_encoder),
        usable_only=True,
    )

