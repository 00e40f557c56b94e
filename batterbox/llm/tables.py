"""Tables that a job hands on to its next step, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batterbox.plans.common import fresh_output_dir


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return the written table.

    What follows reads files instead of recomputing ``df``, so a lost executor costs only its own tasks.
    """
    path = fresh_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, whose session from now on hands rows to Python in batches of about 4 MB, however long they are.

    Spark's own limit counts rows, so that batches of long texts would fill the memory of JVM and Python worker alike.
    """
    texts.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20)
    return texts
