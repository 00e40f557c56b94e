"""Shared first steps of the report jobs: read the feed, clean it, restrict it to the team's batters."""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from batterbox.config import DEFAULT, ReportConfig
from batterbox.operators.cleaning import clean_pitches, feed_roster_pitches
from batterbox.operators.feed import upsert_pitches
from batterbox.sources.tables import read_pitches
from batterbox.sources.versioned import MergedTable


def load_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_pitches(read_pitches(spark, folder))


def load_roster_pitches(spark: SparkSession, folder: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return feed_roster_pitches(read_pitches(spark, folder), cfg)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, where jobs write the tables they hand on.

    It is read from the session and never invented here: a machine-local temporary folder would not be
    visible to the other executors.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            spark.sparkContext.setCheckpointDir(conf)
            path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    return path


def standing_dir(spark: SparkSession, name: str, table: DataFrame) -> str:
    """The folder where job ``name`` keeps what it has made of a stored ``table``, the same in every run.

    A table that is written anew (its first file has another time) gets another folder; one that only grows keeps it.
    """
    first = min(table.inputFiles())
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(first)
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    key = hashlib.md5(f"{first} {status.getModificationTime()} {status.getLen()}".encode()).hexdigest()
    root = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{root.rstrip('/')}/batterbox/{name}/{key}"


def fresh_output_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint folder for one run of job ``name``."""
    return os.path.join(shared_dir(spark), "batterbox", name, uuid.uuid4().hex)


def merged_feed(spark: SparkSession, feed: DataFrame, name: str, reducer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The standing table ``name`` of a stored feed, which takes in new files of the feed first (see :class:`MergedTable`)."""
    table = MergedTable(spark, standing_dir(spark, name, feed), reducer)
    table.merge_files(feed.inputFiles())
    return table.read()


def current_pitches(spark: SparkSession, folder: str) -> DataFrame:
    """The latest version of every pitch of a feed."""
    return merged_feed(spark, read_pitches(spark, folder), "current_pitches", upsert_pitches)
