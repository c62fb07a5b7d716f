"""The operators applied to the tables of a corpus folder, with a fixed set of result columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from maillard.llm.collocations import collocations
from maillard.llm.inner_product import top_inner_products
from maillard.llm.language import fit_languages, identify_languages
from maillard.llm.licenses import scan_licenses
from maillard.llm.line_quality import apply_line_rules
from maillard.llm.mixing import mix_sources
from maillard.llm.near_duplicates import link_near_duplicates
from maillard.llm.packing import pack_documents
from maillard.llm.quality import fit_quality, score_quality
from maillard.llm.repeats import remove_repeats
from maillard.llm.secret_scan import find_secrets, listed
from maillard.llm.tokens import count_tokens, tokenizer_file
from maillard.llm.whitening import whiten
from maillard.sources.tables import Corpus

TOKENIZER = "word_bpe_49k.json"


def fold(folds: int) -> Column:
    """Number of the fold that a document belongs to, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents pass the counting rules and keep enough text of their own."""
    found = apply_line_rules(Corpus(spark, tables_dir).table("documents"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "shared_words")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = Corpus(spark, tables_dir).table("documents")
    held_out = fold(3) == 1
    found = identify_languages(docs, fit_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten rows with the largest inner product for every hundredth vector."""
    return top_inner_products(Corpus(spark, tables_dir).table("embeddings"), "vec_id % 100 = 0")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return link_near_duplicates(Corpus(spark, tables_dir).table("documents"), n=3, percent=85)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, cut and placed in sequences of 2048 tokens."""
    return pack_documents(Corpus(spark, tables_dir).table("documents"), tokenizer_file(TOKENIZER))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learned from the labels of four fifths of them."""
    corpus = Corpus(spark, tables_dir)
    model = fit_quality(corpus.table("documents"), corpus.table("labels").filter(fold(5) != 0))
    return score_quality(corpus.table("documents"), model).select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with one and a half times all words takes."""
    return mix_sources(Corpus(spark, tables_dir).table("documents")).select("doc_id", "size", "source_size", "target", "taken")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names."""
    found = scan_licenses(Corpus(spark, tables_dir).table("documents"))
    return found.select(
        "doc_id", "n_words", F.coalesce("phrases.n", F.lit(0).cast("long")).alias("n_base"), F.col("phrases.first").alias("first_word"), F.col("phrases.last").alias("last_word"),
        F.array_join(F.array_sort(F.coalesce("phrases.labels", F.array().cast("array<string>"))), ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score",
    )


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The length of every document in bytes and tokens."""
    docs = Corpus(spark, tables_dir).table("documents")
    return count_tokens(docs, tokenizer_file(TOKENIZER)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, keys and tokens in every document: counts, and where they stand."""
    found = find_secrets(Corpus(spark, tables_dir).table("documents"))
    plain = F.filter("secrets", lambda x: x["depth"] == 0)
    count = lambda kind: F.size(F.filter(plain, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(plain).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable vector on the sixteen main components of all, with equal variance on each."""
    rows = Corpus(spark, tables_dir).table("embeddings")
    finite = "embedding is not null and not exists(embedding, e -> e is null or isnan(e) or abs(e) = double('infinity'))"
    steps = F.transform("embedding", lambda c: F.floor(c.cast("double") * 64) + 1_000_000)
    return whiten(rows.where(finite).select("vec_id", steps.alias("x")))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words hold together most closely."""
    return collocations(Corpus(spark, tables_dir).table("documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of the rest."""
    found = remove_repeats(Corpus(spark, tables_dir).table("documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
