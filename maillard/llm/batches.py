"""How many whole texts go to a Python worker at once."""

from __future__ import annotations

from pyspark.sql import SparkSession

SETTING, TEXTS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def use_small_batches(spark: SparkSession) -> None:
    """Send at most 1000 rows at a time for the rest of the session, unless it has its own setting.

    Spark sends 10,000, which suits numbers. Of whole texts, both the executor and each of its
    Python workers then hold several copies of tens of megabytes.
    """
    if spark.conf.get(SETTING, None) is None:
        spark.conf.set(SETTING, str(TEXTS))
