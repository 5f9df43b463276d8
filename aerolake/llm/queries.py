"""The corpus jobs by name, each a function of the session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm.alignment import align_tokens, count_links
from aerolake.llm.backoff import score_texts
from aerolake.llm.imatch import band_lexicon, compare_with_next
from aerolake.llm.language import fit_centroids, identify
from aerolake.llm.lines import drop_templates
from aerolake.llm.packing import pack_pieces
from aerolake.llm.simhash import near_groups
from aerolake.llm.storage import shuffle_partitions, stored
from aerolake.llm.substrings import drop_repeats
from aerolake.llm.tokens import decode_ids, encode_texts, token_pieces
from aerolake.llm.vectors import near_vectors
from aerolake.llm.warc import read_packages, write_packages
from aerolake.llm.wrappers import extract_text
from aerolake.session import work_dir


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", *columns)


def _remainder(divisor: int) -> Column:
    """A document's fold: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of 35 words or more that occur elsewhere too."""
    found = drop_repeats(_documents(spark, folder, "text"))
    return found.select("doc_id", F.col("repeat_words").alias("n_words"),
                        F.col("repeat_removed").alias("n_removed"), F.col("repeat_sha256").alias("kept_sha256"))


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under a backoff model; one fold in seven is held out of training."""
    docs = _documents(spark, folder, "text").withColumn("held_out", F.coalesce(_remainder(7) == 2, F.lit(False)))
    found = score_texts(docs, ~F.col("held_out"))
    return found.select("doc_id", "held_out", F.col("lm_tokens").alias("n_tokens"), F.col("lm_known").alias("n_known"),
                        F.col("lm_train_tokens").alias("train_tokens"), F.col("lm_base").alias("base_score"),
                        F.col("lm_score").alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by SimHash: three-word shingles, at most three differing bits between neighbours."""
    found = near_groups(_documents(spark, folder, "text"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2,048 tokens."""
    return pack_documents(_documents(spark, folder, "text"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return pack_pieces(pieces)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids, and of the text that they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ids = encode_texts(_documents(spark, folder, "text"), ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return decode_ids(ids, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("data", 256).alias("decoded_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings with their links at a cosine of 0.9 or more and the component these form."""
    return near_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"), similarity=0.9)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; one fold in three is held out of training."""
    docs = _documents(spark, folder, "text", "lang").withColumn("held_out", F.coalesce(_remainder(3) == 1, F.lit(False)))
    model = fit_centroids(docs.where(~F.col("held_out")))
    found = identify(docs.drop("lang"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_rejected").alias("rejected"))


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of every document and of an edited copy, half of it from the next document."""
    docs = _documents(spark, folder, "text")
    found = compare_with_next(docs, band_lexicon(docs), shuffle_partitions(spark))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
                        "edited_fingerprint", "near_edited", "near_next")


def template_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without repeated lines and those that follow a template found in ten documents or more."""
    found = drop_templates(_documents(spark, folder, "text"), min_copies=2)
    return found.select("doc_id", F.col("line_count").alias("n_lines"), F.col("line_dropped").alias("n_dropped"), "text")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's record after a round trip through packaged web archives."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    found = read_packages(write_packages(pages, work_dir(spark, "archives")))
    kind = pages.schema["page_id"].dataType
    return found.select(F.expr(f"try_cast(own AS {kind.simpleString()})").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast(kind).alias("refers_to"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, and how usual its token pairs are."""
    files = os.environ["TOKENIZER_DIR"]
    found = align_tokens(_documents(spark, folder, "text"), os.path.join(files, "byte_bpe_50k.json"),
                         os.path.join(files, "piece_bpe_32k.model"))
    groups = F.col("token_groups")
    found = found.select(
        "doc_id", "tokens_a", "tokens_b", F.when(groups == "", 0).otherwise(1 + F.length(groups) - F.length(F.replace(groups, F.lit(";")))).cast("long").alias("n_groups"),
        F.size("token_links").cast("long").alias("n_links"),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"), "token_links")
    return count_links(found).select(
        "doc_id", F.col("tokens_a").alias("n_a"), F.col("tokens_b").alias("n_b"), "n_groups", "n_links",
        F.col("link_best").alias("n_best"), F.col("link_sum").alias("count_sum"), "groups_sha256")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without what surrounds it."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
