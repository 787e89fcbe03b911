"""Validated feed readers.

A feed lives at ``<root>/<name>.parquet`` (a file, or a folder of part
files).  Loading checks the stored schema against the declared one and fails
on a missing or mistyped column, then reads with the declared schema so that
column pruning and filter pushdown reach the Parquet scan.

A feed without a file of its own is read from the packed table that holds it:
a row there belongs to the feed whose struct column it fills, and only that
struct is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from assetlake.sources.schemas import ANALYTICS_FEEDS, FEED_SCHEMAS, PACKED_FEEDS


class FeedSchemaError(ValueError):
    """A stored feed lacks a declared column or stores it with another type."""


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored, declared) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"missing column {field.name}")
        elif stored_types[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored_types[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise FeedSchemaError(f"feed {name}: " + "; ".join(problems))


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _packed(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The feed's rows of the packed table that holds it; None without one."""
    for table, names in PACKED_FEEDS.items():
        packed = _stored(spark, feed_path(root, table)) if name in names else None
        if packed is not None:
            key, *others = FEED_SCHEMAS[name].fieldNames()
            time = [c for c in others if c == "date" and c in packed.columns]
            return packed.where(F.col(name).isNotNull()).select(F.col("token_id").alias(key), *time, f"{name}.*")
    return None


def read_feed(spark: SparkSession, root: str, name: str, validate: bool = True) -> DataFrame:
    """Read one feed with its declared schema."""
    declared = FEED_SCHEMAS[name]
    path = feed_path(root, name)
    stored = _stored(spark, path) if validate else None
    if validate and stored is None and (packed := _packed(spark, root, name)) is not None:
        check_schema(name, packed.schema, declared)
        return packed.select(*declared.fieldNames())
    if validate:
        check_schema(name, (stored if stored is not None else spark.read.parquet(path)).schema, declared)
    return spark.read.schema(declared).parquet(path)


class Feeds:
    """Lazily loaded feeds of one folder, each read once per job.

    ``analytics_root`` is the folder of the analytics feeds if it is another one, so that a trial run can read
    production market data with trial grades.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None,
                 analytics_root: str | None = None):
        self.spark = spark
        self.root = root
        self.analytics_root = analytics_root or root
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            root = self.analytics_root if name in ANALYTICS_FEEDS else self.root
            self._frames[name] = read_feed(self.spark, root, name)
        return self._frames[name]

    def __contains__(self, name: str) -> bool:
        return name in self._frames

    def set(self, name: str, df: DataFrame) -> None:
        """Supply a feed from elsewhere (another catalog, a derived frame)."""
        self._frames[name] = df
