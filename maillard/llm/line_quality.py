"""Quality rules for documents: simple counts, and lines that many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from maillard.llm.native import SPACE, let, text_or_empty, total, words_of

#: Words in a window whose repetition counts.
WINDOW = 8
SYMBOLS = r"[#*$%&|<>]"


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """How many words stand in a window of ``size`` words that the text holds twice or more."""

    def covered(starts: Column) -> Column:
        after = lambda p, i: F.coalesce(F.get(starts, i + 1), p + size)
        return total(F.transform(starts, lambda p, i: F.least(F.lit(size), after(p, i) - p)))

    def repeated(pairs: Column) -> Column:
        same = lambda p, i: F.coalesce(F.get(pairs, i)["hash"] == p["hash"], F.lit(False))
        twice = F.filter(pairs, lambda p, i: same(p, i + 1) | (i > 0) & same(p, F.greatest(i - 1, F.lit(0))))
        return let(F.sort_array(F.transform(twice, lambda p: p["at"])), covered)

    def windows(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(let(pairs, repeated))

    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    hashes = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
    return F.when(F.size(words) <= size, 0).otherwise(let(hashes, windows)).cast("long")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE[1:-1]}]"))


def line_hash(line: Column) -> Column:
    """Hash of a line that ignores case, the amount of white space and the values of digits."""
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(F.regexp_replace(line, SPACE + "+", " "), r"\d", "0"))))


def text_counts(text: Column) -> Column:
    """Struct of the counts that the rules read."""

    def counts(words: Column) -> Column:
        lines = lines_with_words(text)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"),
        )

    return let(words_of(text), counts)


def shared_lines(docs: DataFrame, min_documents: int, share: float) -> tuple[DataFrame, DataFrame]:
    """Each different document's distinct lines, and the lines that stand in more than
    ``min_documents`` different documents and ``share`` of all documents of their host."""
    each = F.transform(lines_with_words(F.col("body")), lambda x: F.struct(line_hash(x).alias("line"), F.size(words_of(x)).alias("words")))
    lines = docs.select("host", "text_id", F.inline(F.array_distinct(each))).distinct()
    limits = docs.groupBy("host").agg(F.greatest(F.lit(min_documents), share * F.count("*")).alias("limit"))
    counts = lines.groupBy("host", "line").agg(F.max("words").alias("words"), F.count("*").alias("documents"))
    often = counts.filter(F.col("documents") > min_documents).join(limits.withColumnRenamed("host", "of"), F.col("host").eqNullSafe(F.col("of")))
    return lines, often.filter(F.col("documents") > F.col("limit")).select("host", "line", "words")


def apply_line_rules(docs: DataFrame, min_documents: int = 20, share: float = 0.01, least_left: float = 0.2) -> DataFrame:
    """Count each text's words, symbols and repetitions, remove shared lines and judge the rest.

    A line is shared if it stands in more than ``min_documents`` different texts and in more than
    ``share`` of the documents of its host (the column source; null is a host of its own). Exact
    copies of a text count once, so that a copied document doesn't make its own lines common.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed (under 20
    words, or over 30% of them in repeated windows), shared_words (of distinct shared lines),
    kept (false if base_failed or if shared lines leave less than ``least_left`` of the words of
    the distinct lines) and cleaned (the text without its shared lines). Null and empty texts
    count 0 everywhere and fail. One row comes back for every row, repeated rows included;
    existing columns of these names are replaced.
    """
    body = text_or_empty()
    text_id = F.struct(F.xxhash64(body).alias("a"), F.xxhash64(F.lit(1), body).alias("b"))
    lines, often = shared_lines(docs.select(F.col("source").alias("host"), text_id.alias("text_id"), body.alias("body")), min_documents, share)
    # A key made anew after the counting is dealt anew, so that Spark can split the most common lines and copies.
    key = F.struct("host", "line").alias("key")
    hits = lines.select(key, "host", "text_id").join(often.select(key, "line", "words"), "key")
    found = hits.groupBy("host", "text_id").agg(F.sum("words").alias("shared"), F.collect_list("line").alias("lines"))
    found = found.select(F.struct("host", "text_id").alias("key"), "shared", "lines").alias("found")

    distinct_words = total(F.transform(F.array_distinct(F.transform(lines_with_words(body), lambda x: F.struct(line_hash(x), F.size(words_of(x)).alias("words")))), lambda x: x["words"]))
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), body.alias("body"), text_counts(body).alias("counts"),
        distinct_words.alias("distinct_words"), F.struct(F.col("source").alias("host"), text_id.alias("text_id")).alias("key"),
    )
    joined = rows.join(found, "key", "left")
    n, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    shared, failed = F.coalesce(F.col("shared"), F.lit(0)), (n < 20) | (100 * repeated > 30 * n)
    left = F.filter(F.split("body", "\n"), lambda x: ~F.coalesce(F.array_contains("lines", line_hash(x)), F.lit(False)))
    new = {c: F.col(f"counts.{c}") for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")} | {
        "base_failed": failed,
        "shared_words": shared.cast("long"),
        "kept": ~failed & (F.col("distinct_words") - shared >= least_left * F.col("distinct_words")),
        "cleaned": F.array_join(left, "\n"),
    }
    return joined.select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in new], *[v.alias(k) for k, v in new.items()])
