"""Intermediate tables on the shared folder that the session names in spark.checkpoint.dir."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN: list[str] = []


def shared_folder(spark: SparkSession) -> str:
    """The folder in spark.checkpoint.dir; without the setting, a new temporary one if all runs on this machine."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir")
    if folder:
        return folder.rstrip("/")
    if not (spark.sparkContext.master or "").startswith("local["):
        raise RuntimeError("spark.checkpoint.dir is not set; executors need a folder that all of them share")
    if not _OWN:
        _OWN.append(tempfile.mkdtemp(prefix="corpus-"))
    return _OWN[0]


def keep(df: DataFrame) -> DataFrame:
    """The rows, written as Parquet to a new folder below the shared one and read from there from now on.

    Lost executors then cost no earlier step again, and the planner sees the true size of the table. The
    folders are named corpus-* and can go when the results that were built on them have been written.
    """
    path = f"{shared_folder(df.sparkSession)}/corpus-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
