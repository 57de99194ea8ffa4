"""Preparation of a training corpus, from raw documents to packed sequences.

Each stage is a function of (spark, docs, folder) that returns a table; the
stages run in order, and every result is written as Parquet and read back as
the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.languages import in_known_languages, learn_languages
from quarry.llm.mixing import keep, mix_sources
from quarry.llm.near_copies import near_copies
from quarry.llm.packing import pack_texts
from quarry.llm.queries import SOURCE_WEIGHTS
from quarry.llm.toxicity import learn_lexicon, toxicity
from quarry.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the lexicon learned from ``labels`` does not call toxic; null and empty texts stay, repeated rows share one fate."""
    lexicon = learn_lexicon(docs, read_table(spark, folder, "labels"), "doc_id", "text", "toxic")
    return docs.where(toxicity(lexicon, "text") < 0.5)


def drop_undetermined_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in known languages, however many they mix; texts without letters, or that no mixture of the languages explains, go."""
    return docs.where(in_known_languages(learn_languages(docs, "doc_id", "text", "lang"), "text"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, once if its row is repeated.

    Documents are told apart by a hash of id and text, so null and shared ids do no harm.
    """
    groups = near_copies(docs.select(F.xxhash64("doc_id", "text").alias("key"), "text"), "key", "text").where("key = component_id")
    kept = keep(groups.groupBy("key").agg(F.count(F.lit(1)).alias("rows")), "kept")
    left = docs.alias("docs").join(kept.alias("kept"), F.xxhash64("docs.doc_id", "docs.text") == F.col("kept.key"), "left_semi")
    return left if kept.where("rows > 1").isEmpty() else left.dropDuplicates(["doc_id", "text"])


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mixture, each as often as it is taken; rows that share an id are taken alike."""
    taken = (mix_sources(docs, "doc_id", "text", "source", SOURCE_WEIGHTS)
             .groupBy("doc_id").agg(F.max("repeats").cast("int").alias("repeats")).where("repeats > 0"))
    rows = docs.alias("docs").join(taken.alias("taken"), F.col("docs.doc_id").eqNullSafe(F.col("taken.doc_id")))
    return rows.select(F.explode(F.array_repeat(F.struct("docs.*"), F.col("taken.repeats"))).alias("row")).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' tokens in sequences of 2,048."""
    return pack_texts(docs, "doc_id", "text").withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_undetermined_languages),
    ("near copies", drop_near_copies),
    ("mixture", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, from the table ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
