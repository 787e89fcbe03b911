"""The corpus operators over the tables of a folder: one function of (spark, folder) for each job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import language, line_field, toxicity, tree_rules
from .filter_audit import failure_counts, filter_audit
from .learned_partitions import nearest
from .mixing import mixed
from .near_copies import near_copies
from .packing import packed
from .repeats import without_repeats
from .samples import held_out, labelled
from .surrogates import with_surrogates
from .vector_links import vector_links


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 85 % of their five-word shingles, grouped; the smallest id of a group is kept."""
    return near_copies(_table(spark, folder, "documents"), shingle=5, percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in each document without the 50-word passages of earlier ones, as a digest."""
    left = without_repeats(_table(spark, folder, "documents"), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mixture of the sources, weighted 1, 2, 3 in turn, takes from each document."""
    taken = mixed(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as tokens in sequences of 2048, one row for each piece."""
    return packed(_table(spark, folder, "documents"), length=2048)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document, and whether rules learned from labelled ones keep it."""
    docs = _table(spark, folder, "documents")
    trees = tree_rules.learned(labelled(docs, _table(spark, folder, "labels"), "quality", each=(3000, 3000)))
    return tree_rules.judged(docs, trees)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from three quarters of the known ones."""
    docs = _table(spark, folder, "documents")
    out = held_out("doc_id", folds=4, fold=2)
    found = language.identified(docs, language.learned(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of each document from its lines, learned from three quarters of the labelled ones."""
    docs, out = _table(spark, folder, "documents"), held_out("doc_id", folds=4, fold=2)
    sample = labelled(docs, _table(spark, folder, "labels"), "quality", each=(400, 2600), without=out)
    found = line_field.scored(docs, line_field.learned(sample))
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "n_lines", "n_good")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document by its worst window, learned from four fifths of the labelled ones."""
    docs, out = _table(spark, folder, "documents"), held_out("doc_id", folds=5, fold=0)
    sample = labelled(docs, _table(spark, folder, "labels"), "toxic", each=(2000, 1000), without=out)
    found = toxicity.rated(docs.select("doc_id", "text"), toxicity.learned(sample))
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more to others, grouped; the smallest id of a group is kept."""
    return vector_links(_table(spark, folder, "embeddings"), least=0.9)


def replaced_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with surrogates for personal data and secrets; the key is this job's, not one for real data."""
    return with_surrogates(_table(spark, folder, "documents"), secret="corpus").select("doc_id", "n_replaced", "text")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings nearest to each whose vec_id is divisible by 50, by cosine."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five filters remove from each source, step by step, in every order."""
    return filter_audit(failure_counts(_table(spark, folder, "documents"), _table(spark, folder, "labels")))
