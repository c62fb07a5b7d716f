"""Where jobs keep checkpoints and the tables they maintain.

On a cluster ``spark.checkpoint.dir`` names a folder shared by all nodes; jobs
read it from the session and write under it. Only when it is unset (a local
session, as in tests) is a fresh local folder created and set.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all nodes share")
    if not configured:
        configured = tempfile.mkdtemp(prefix="maillard-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """The configured shared folder (the checkpoint folder's parent-level setting)."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    return os.path.dirname(checkpoint_root(spark).rstrip("/"))


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    checkpoint_root(spark)
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


#: Spark's settings while a job writes a table. Shuffle files go with the query that needed them, not
#: when the driver happens to collect garbage. Shuffles are cut fine and joined up to a size that one
#: task holds easily, so its memory does not grow with the input.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "400",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
}


@contextmanager
def writing(spark: SparkSession) -> Iterator[None]:
    """Use the settings for writing tables, and restore the session's own afterwards."""
    before = {name: spark.conf.get(name, None) for name in WRITING}
    try:
        for name, value in WRITING.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def written(df: DataFrame, folder: str) -> DataFrame:
    """``df`` as a table in ``folder``: computed once, the same for every later reader.

    Used instead of a checkpoint where a job loops, as a table that is read has its
    real size, while a checkpoint keeps the planner's estimate, which grows with every join.
    """
    with writing(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def remove_written(spark: SparkSession, folder: str) -> None:
    """Remove a table that this run wrote and nothing reads any more."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


# Stages written in this process: application, input files, plan, table.
_written_stages: list[tuple[str, list[str], DataFrame, DataFrame]] = []


def shared_stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read by every job of this session that needs the same stage.

    It is a table in the shared folder: later jobs read only the columns they use, their
    plans start from the table instead of repeating all steps before it, and nothing is lost
    with an executor. New input files give a new stage.
    """
    app, inputs = df.sparkSession.sparkContext.applicationId, sorted(df.inputFiles())
    for other, files, plan, table in _written_stages:
        if other == app and files == inputs and plan.sameSemantics(df):
            return table
    table = written(df, run_folder(df.sparkSession, name))
    _written_stages.append((app, inputs, df, table))
    return table
