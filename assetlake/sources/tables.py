"""Stored tables on plain Parquet: snapshot overwrite and keyed upsert with quarantine.

A keyed table is partitioned by a month or day bucket of its time column and
clustered by (token_id, time) within files.  An upsert rewrites only the
buckets that hold keys of the new rows (dynamic partition overwrite): the
stored rows of those buckets whose key is not in the new rows are carried
over, the accepted new rows are added, and rejected keys (a NULL key part,
or several distinct rows for one key) are left out of the table and
appended, with their reason, to a quarantine table.

Overwriting removes old files before the new ones are in place.  So the new
rows are first written in full beside the table and marked as ready; the next
run puts ready rows in place again if the one before stopped on the way.
The tables beside a table are replaced by each write and do not grow.
"""

from __future__ import annotations

import uuid
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assetlake.operators.keys import repeated_keys, split_by_key

PERIOD = "period"
#: Rows in a page of a bucket's files, the least that a filter on the clustering columns can skip.
PAGE_ROWS = 1000


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table at ``path`` without its bucket column, or None when there is none."""
    df = _stored(spark, path)
    return df if df is None or PERIOD not in df.columns else df.where(F.col("token_id").isNotNull()).drop(PERIOD)


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The files at ``path``, or None when there are none; a table that cannot be read is an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def write_snapshot(df: DataFrame, path: str, cluster_by: Sequence[str] = ("token_id",)) -> None:
    """Replace the whole table with ``df``, clustered by ``cluster_by`` within files."""
    df.sortWithinPartitions(*cluster_by).write.mode("overwrite").parquet(path)


def _period(time_col: str, bucket: str = "month"):
    """Partition bucket of a time: yyyymm for monthly buckets, yyyymmdd for daily ones."""
    month = F.year(time_col) * 100 + F.month(time_col)
    return (month * 100 + F.dayofmonth(time_col) if bucket == "day" else month).alias(PERIOD)


def _beside(path: str, name: str) -> str:
    return f"{path.rstrip('/')}__{name}"


def _mark_ready(spark: SparkSession, path: str, ready: bool) -> None:
    """Note whether rows wait to be put in place; a missing note, left by a stop in here, means none do."""
    spark.createDataFrame([(ready,)], "ready boolean").coalesce(1) \
        .write.mode("overwrite").parquet(_beside(path, "state"))


def _put_in_place(spark: SparkSession, path: str, cluster_by: Sequence[str]) -> None:
    """Overwrite the table, or the buckets that the ready rows have, with the ready rows."""
    rows = spark.read.parquet(_beside(path, "ready"))
    if PERIOD in rows.columns:
        rows.repartitionByRange(PERIOD, *cluster_by).sortWithinPartitions(PERIOD, *cluster_by) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .option("parquet.page.row.count.limit", PAGE_ROWS).partitionBy(PERIOD).parquet(path)
    else:
        write_snapshot(rows, path, cluster_by)
    _mark_ready(spark, path, False)


def recover(spark: SparkSession, path: str, cluster_by: Sequence[str]) -> None:
    """Finish the last ``replace`` of the table if it stopped after its rows were ready."""
    state = _stored(spark, _beside(path, "state"))
    if state is not None and state.where("ready").count():
        _put_in_place(spark, path, cluster_by)


def replace(spark: SparkSession, df: DataFrame, path: str, cluster_by: Sequence[str]) -> None:
    """Overwrite the table, or the buckets that ``df`` has, with ``df``, which may read from it.

    ``recover`` makes good a stop on the way.
    """
    df.write.mode("overwrite").parquet(_beside(path, "ready"))
    _mark_ready(spark, path, True)
    _put_in_place(spark, path, cluster_by)


def merge_buckets(spark: SparkSession, new_rows: DataFrame, path: str, cluster_by: Sequence[str], time_col: str,
                  bucket: str, merge) -> DataFrame | None:
    """Rewrite the buckets that ``new_rows`` touch as ``merge`` of their stored rows (or None) and the new ones.

    A bucket's files are replaced, never added to, so their number stays bounded however many batches come.
    Returns the rows of the touched buckets, or None without new rows.  They are read from the table, so filters on
    the first columns of ``cluster_by`` skip what its files hold of other values.
    """
    recover(spark, path, cluster_by)
    new_rows = new_rows.withColumn(PERIOD, _period(time_col, bucket))
    # The buckets of the new rows are bounded by the calendar span they cover.
    touched = [row[0] for row in new_rows.select(PERIOD).distinct().collect()]
    if not touched:
        return None
    known = F.col(PERIOD).isin([period for period in touched if period is not None])

    def touched_buckets() -> DataFrame | None:
        stored = _stored(spark, path)
        return None if stored is None else stored.where(known | F.col(PERIOD).isNull() if None in touched else known)

    stored = touched_buckets()
    replace(spark, merge(None if stored is None else stored.select(*new_rows.columns), new_rows), path, cluster_by)
    return touched_buckets()


def table_mark(spark: SparkSession, path: str, time_col: str):
    """Greatest ``time_col`` in the stored table, or None for a missing or empty table."""
    recover(spark, path, ("token_id", time_col))
    stored = read_table(spark, path)
    return None if stored is None else stored.agg(F.max(time_col)).first()[0]


def upsert(spark: SparkSession, new_rows: DataFrame, path: str, keys: Sequence[str], time_col: str,
           quarantine_path: str, bucket: str = "month") -> DataFrame:
    """Apply ``new_rows`` to the table at ``path`` by key; returns the table after the run.

    Identical new rows count once.  Stored rows of a key present in the new
    rows are replaced by that key's accepted row, or by nothing when the key
    is rejected; other stored rows stay.
    """
    recover(spark, path, keys)
    new_rows.write.mode("overwrite").parquet(_beside(path, "incoming"))
    incoming = spark.read.schema(new_rows.schema).parquet(_beside(path, "incoming"))
    repeated = repeated_keys(incoming, keys)
    repeated.write.mode("overwrite").parquet(_beside(path, "repeated"))
    accepted, rejected = split_by_key(incoming, keys, spark.read.schema(repeated.schema).parquet(_beside(path, "repeated")))
    rejected.withColumn("run_id", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(quarantine_path)

    result, stored = accepted.withColumn(PERIOD, _period(time_col, bucket)), _stored(spark, path)
    if stored is not None:
        # The buckets of the new rows are bounded by the calendar span they cover.
        touched = [row[0] for row in incoming.select(_period(time_col, bucket)).distinct().collect() if row[0]]
        carried = stored.where(F.col(PERIOD).isin(touched) & F.col("token_id").isNotNull()) \
            .join(incoming.select(*keys).distinct(), list(keys), "left_anti")
        # Overwriting skips absent buckets, and a touched one may be emptied.  So each gets a row without a key, which
        # readers leave out and the next upsert drops.
        keyless = spark.createDataFrame([(period,) for period in touched], f"{PERIOD} int")
        result = carried.select(*result.columns).unionByName(result).unionByName(keyless, allowMissingColumns=True)
    replace(spark, result, path, keys)
    after = read_table(spark, path)
    return read_table(spark, _beside(path, "ready")) if after is None else after
