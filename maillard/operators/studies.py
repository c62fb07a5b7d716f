"""Which uploads bring the same study, judged by the food names in their tables.

A study is uploaded again with corrected values, so its bytes and its path differ, but most
of its food names stay. All functions take the uploads' names (path, name), each name once.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maillard.functions.text import strip_cell
from maillard.operators.components import least_reachable
from maillard.operators.set_similarity import similar_sets
from maillard.sources.catalogue import NAME_HEADER

# Files with at least this part of their names in common bring the same study.
SAME_STUDY = (1, 2)


def food_names(rows: DataFrame) -> DataFrame:
    """The distinct food names of each file's first table; files without names are absent."""
    table = rows.where("table_index = 0")
    column = F.array_position(F.transform("cells", strip_cell), F.lit(NAME_HEADER)).cast("int")
    heads = table.where("row_index = 0").select("path", column.alias("column")).where("column > 0")
    names = table.where("row_index > 0").join(heads, "path").select("path", strip_cell(F.get("cells", F.col("column") - 1)).alias("name"))
    return names.where("name != ''").distinct()


def name_sets(names: DataFrame) -> DataFrame:
    """(path, set): files with the same names get the least path among them as their set.

    Equal sets are recognised by their size and two sums over the names' hashes, so no set
    is gathered, and many files with the same names are later compared as one.
    """
    prints = names.groupBy("path").agg(
        F.count("*").alias("size"),
        F.sum(F.xxhash64("name").cast("decimal(38,0)")).alias("total"),
        F.bit_xor(F.xxhash64(F.lit("names"), "name")).alias("mixed"),
    )
    kinds = ["size", "total", "mixed"]
    found = prints.join(prints.groupBy(*kinds).agg(F.min("path").alias("set")), kinds).select("path", "set", "size")
    return found.persist(StorageLevel.MEMORY_AND_DISK)


def _members(names: DataFrame, sets: DataFrame) -> DataFrame:
    """(set, item) of every different set, kept because the search for similar ones reads them several times."""
    members = names.join(sets.where("path = set").select("path"), "path").select(F.col("path").alias("set"), F.col("name").alias("item"))
    return members.persist(StorageLevel.MEMORY_AND_DISK)


def similar_files(names: DataFrame, prints: DataFrame) -> DataFrame:
    """Pairs of files with different bytes and enough names in common.

    ``prints`` (path, print) tells the files' bytes apart. Byte-identical files are paired
    with others, not with each other, and never compared with each other.
    """
    sets = name_sets(names)
    same = sets.where("path = set").select(F.col("set").alias("a"), F.col("set").alias("b"), F.col("size").alias("shared"), F.col("size").alias("united"))
    pairs = similar_sets(_members(names, sets), SAME_STUDY).unionByName(same)
    files = sets.join(prints, "path").select("path", "set", "print")
    contents = files.select("set", "print").distinct()
    matched = (
        pairs.join(contents.select(F.col("set").alias("a"), F.col("print").alias("print_a")), "a")
        .join(contents.select(F.col("set").alias("b"), F.col("print").alias("print_b")), "b")
        .where("a != b or print_a < print_b")
    )
    of_a = files.select(F.col("set").alias("a"), F.col("print").alias("print_a"), F.col("path").alias("path_a"))
    of_b = files.select(F.col("set").alias("b"), F.col("print").alias("print_b"), F.col("path").alias("path_b"))
    return matched.join(of_a, ["a", "print_a"]).join(of_b, ["b", "print_b"]).select(
        F.least("path_a", "path_b").alias("path"), F.greatest("path_a", "path_b").alias("other_path"),
        "shared", (F.col("shared") / F.col("united")).alias("similarity"),
    )


def study_of(names: DataFrame) -> DataFrame:
    """(path, study) for every file with names; a study is called by its least path."""
    sets = name_sets(names)
    roots = least_reachable(sets.select(F.col("set").alias("node")), similar_sets(_members(names, sets), SAME_STUDY))
    return sets.join(roots.select(F.col("node").alias("set"), F.col("root").alias("study")), "set").select("path", "study")


def newest(files: DataFrame, group: str) -> DataFrame:
    """The newest file of each group, as (group, newest): by time, then by greatest path."""
    return files.groupBy(group).agg(F.max(F.struct("modification_time", "path"))["path"].alias("newest"), F.count("*").alias("files"))
