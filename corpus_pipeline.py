"""From raw documents to training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, what the stage before it kept, and the folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.llm.mixing import mixed_documents
from maillard.llm.near_duplicates import drop_near_duplicates
from maillard.llm.packing import pack_documents
from maillard.llm.quality import fit_quality, score_quality
from maillard.llm.queries import TOKENIZER
from maillard.llm.secret_scan import redact_secrets
from maillard.llm.tokens import tokenizer_file
from maillard.session import run_folder
from maillard.sources.tables import Corpus


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the labelled ones, finds poor."""
    model = fit_quality(docs, Corpus(spark, sf_dir).table("labels"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "text")
    return score_quality(rows, model).filter("predicted = 1").select("row.*")


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and draw documents so that the sources get their shares."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences of 2048."""
    return pack_documents(docs, tokenizer_file(TOKENIZER))


STAGES = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", keep_first_of_similar),
    ("secret scans", hide_secrets),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents; each one's result is written before the next reads it."""
    docs, folder = Corpus(spark, sf_dir).table("documents"), run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
