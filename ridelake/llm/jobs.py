"""Corpus jobs over the tables below a root folder, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.contamination import contaminated_documents
from ridelake.llm.language import identify_languages, learn_profiles
from ridelake.llm.language_model import score_texts
from ridelake.llm.licenses import find_licenses
from ridelake.llm.lines import dedupe_lines
from ridelake.llm.near_duplicates import near_duplicate_classes
from ridelake.llm.page_text import extract_pages
from ridelake.llm.personal_data import PATTERNS, personal_spans
from ridelake.llm.quality import score_quality
from ridelake.llm.sentencepiece_codec import encode_documents
from ridelake.llm.vectors import linked_vectors
from ridelake.plans.catalog import read_input


def _digest(parts: Column) -> Column:
    """Lower-case SHA-256 of an array of strings, joined by commas."""
    return F.sha2(F.array_join(parts, ","), 256)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document, and the one of each class to keep."""
    return near_duplicate_classes(read_input(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are marked as held out."""
    docs = read_input(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The tokens of every document, decoded again to check them.

    The model is ``piece_bpe_32k.model`` in the folder ``TOKENIZER_DIR`` unless a path is given.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read_input(spark, root, "documents", ["doc_id", "text"]), model_path)
    return encoded.select("doc_id", "tokens", "n_tokens", "round_trip", "parity")


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and a digest of the items they are from."""
    found = contaminated_documents(read_input(spark, root, "documents"), read_input(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, with its counts of lines."""
    return dedupe_lines(read_input(spark, root, "documents"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and component of every embedding, by a cosine of 0.9 or more."""
    return linked_vectors(read_input(spark, root, "embeddings"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The text of the article of every web page, and its length in characters."""
    pages = extract_pages(read_input(spark, root, "pages"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts of personal data in every document by kind, a digest of the exact spans, and all spans."""
    spans = personal_spans(read_input(spark, root, "documents"))
    listed = lambda name: F.transform(name, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    every = F.array_sort(F.concat("base", "added"))
    return spans.withColumn("every", every).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        _digest(listed("base")).alias("base_sha256"),
        F.array_join(listed("every"), ",").alias("spans"),
    )


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every licence notice in every document, with its coverage and place."""
    return find_licenses(read_input(spark, root, "documents", ["doc_id", "text"]))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document as two views and both together see it, and whether to keep it."""
    scores = score_quality(read_input(spark, root, "documents"), read_input(spark, root, "labels"))
    return scores.withColumn("kept", F.col("score") >= 0.5)


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is by a language model of four fifths of them; the rest are marked as held out."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1
    docs = read_input(spark, root, "documents", ["doc_id", "text"]).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    return score_texts(docs, docs.where("NOT held_out"))
