"""A training corpus from raw documents, in five stages.

Each stage takes the table that the one before it left and returns one with the
columns of ``documents``; the last returns where each document's tokens lie in
training sequences.  Stages are written to the shared folder as they finish.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.language import fit_centroids, identify
from aerolake.llm.lines import drop_templates
from aerolake.llm.queries import pack_documents
from aerolake.llm.simhash import near_groups
from aerolake.llm.storage import stored
from aerolake.llm.substrings import drop_repeats


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the labelled languages, or have no letters.

    Without any label there is no language to compare with, and all documents stay.
    """
    model = fit_centroids(docs) if "lang" in docs.columns else None
    if model is None:
        return docs
    return identify(docs, model).where(~F.col("lang_rejected")).select(*docs.columns)


def with_length(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns, with ``n_chars`` set to the length that the text has now."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def drop_template_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated lines, and those that follow a common template, out of all but the first document with them."""
    return with_length(drop_templates(docs, min_copies=2), docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates: by smallest id, then by a hash of the text.

    Ids may be missing or shared by different texts; documents without one come last.
    """
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text"))
    groups = near_groups(docs.select(name.alias("doc_id"), "text"), shingle=3, distance=3)
    kept = groups.select(F.col("component_id.doc_id").alias("kept_id"), F.col("component_id.text").alias("kept_text")).distinct()
    named = docs.select(F.struct(*docs.columns).alias("doc"), "doc_id", F.xxhash64("text").alias("hash"))
    found = named.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("hash") == F.col("kept_text")), "left_semi")
    return found.dropDuplicates(["doc_id", "hash"]).select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages of 35 words or more that occur more than once out of the texts."""
    return with_length(drop_repeats(docs, size=35), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2,048."""
    return pack_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_template_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
