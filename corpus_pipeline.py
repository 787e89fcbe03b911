"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before left, written as Parquet and read again, and returns them
with the same columns; the last returns the pieces of token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assetlake.llm import toxicity
from assetlake.llm.mixing import mixed
from assetlake.llm.near_copies import near_copies
from assetlake.llm.packing import packed
from assetlake.llm.samples import labelled
from assetlake.llm.stored import keep
from assetlake.llm.surrogates import with_surrogates


def _small_batches(spark: SparkSession) -> None:
    """Have the session hand texts to Python in batches of 4 MB: both sides hold several of them, by default of 64 MB."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose worst window is likelier harmless than toxic; those without text stay."""
    _small_batches(spark)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    network = toxicity.learned(labelled(docs, labels, "toxic", each=(2000, 1000)))
    return toxicity.rated(docs, network).where("score < 0.5").select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document of smallest id of each group of near copies, once; documents without an id stay."""
    _small_batches(spark)
    groups = keep(near_copies(docs, shingle=5, percent=80))
    copies = keep(groups.where(~F.col("kept")).select("doc_id").distinct())
    repeated = keep(groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id"))
    docs = docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
    once = docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(once)


def with_private_data_replaced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets; the key comes from the session if it has one."""
    _small_batches(spark)
    secret = spark.conf.get("spark.corpus.surrogateKey", "corpus")
    return with_surrogates(docs, secret).select(*docs.columns)


def in_target_proportions(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources mixed by weights 1, 2, 3 in turn: a document comes as often as the mixture takes it."""
    taken = mixed(docs).withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
    return taken.select(*docs.columns)


def in_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents as pieces of sequences of 2048 tokens."""
    _small_batches(spark)
    return packed(docs, length=2048)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("private data", with_private_data_replaced),
    ("source mixture", in_target_proportions),
    ("packing", in_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, folder))
    return docs
