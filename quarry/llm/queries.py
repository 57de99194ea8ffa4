"""Training-data queries over a folder of tables, each ``(spark, folder) -> DataFrame``.

``folder`` holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as Parquet.
Learned scores never see the rows that are held out, so their labels can judge them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .fingerprints import fingerprints
from .languages import identify, learn_languages
from .main_text import learn_pages, main_text
from .mixing import mix_sources
from .near_copies import near_copies
from .neighbours import nearest_neighbours
from .packing import pack_texts
from .quality import learn_quality, quality
from .resampling import resample
from .secrets import KINDS, learn_secrets, secrets
from .toxicity import learn_lexicon, toxicity
from .url_rules import judge_urls

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))
SOURCE_WEIGHTS = (3, 1, 2)


def fold_is(folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id as text; a null id belongs to none."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def _with_decision(scored: DataFrame) -> DataFrame:
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality; a third of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = learn_quality(docs, labels.where(~fold_is(3, 1)), "doc_id", "text", "quality")
    return _with_decision(docs.select("doc_id", fold_is(3, 1).alias("held_out"), quality(model, "text").alias("score")))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and the rule that says so."""
    return judge_urls(read_table(spark, folder, "pages"), "page_id", "url", URL_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of the labels is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    lexicon = learn_lexicon(docs, labels.where(~fold_is(5, 0)), "doc_id", "text", "toxic")
    return _with_decision(docs.select("doc_id", fold_is(5, 0).alias("held_out"), toxicity(lexicon, "text").alias("score")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read_table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of each document, compared with an edited copy and with the next document."""
    return fingerprints(read_table(spark, folder, "documents"), "doc_id", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document and its share of the text; a quarter of the known languages is held out."""
    docs = read_table(spark, folder, "documents")
    model = learn_languages(docs.where(~fold_is(4, 2)), "doc_id", "text", "lang")
    found = docs.select("doc_id", fold_is(4, 2).alias("held_out"), identify(model, "text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of one and a half times the corpus takes."""
    return mix_sources(read_table(spark, folder, "documents"), "doc_id", "text", "source", SOURCE_WEIGHTS)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each page as plain text."""
    pages = read_table(spark, folder, "pages")
    found = pages.select("page_id", "url", main_text(learn_pages(pages, "page_id", "html"), "html").alias("text"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(read_table(spark, folder, "documents"), "doc_id", "text")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 tokens."""
    return pack_texts(read_table(spark, folder, "documents"), "doc_id", "text").select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to read like the ``benchmark`` texts."""
    docs, target = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resample(docs, target, "doc_id", "text", "text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document: how many of each kind patterns find, and where they and those of a learned format lie."""
    docs = read_table(spark, folder, "documents")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    found = docs.select("doc_id", secrets(learn_secrets(docs, "text"), "text").alias("all"))
    found = found.withColumn("base", F.filter("all", lambda s: s["score"].isNull()))
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed("base"), 256).alias("base_sha256"), listed("all").alias("spans"))
