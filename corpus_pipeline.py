"""Prepare the ``documents`` of a corpus for training, one stage after another.

Documents whose language cannot be told go; lines that the corpus has earlier
are removed; one document of each near-duplicate class stays; documents with
benchmark passages go; what is left is encoded and checked by decoding it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ridelake.llm.contamination import drop_contaminated
from ridelake.llm.language import keep_identified
from ridelake.llm.lines import drop_repeated_lines
from ridelake.llm.near_duplicates import drop_near_duplicates
from ridelake.llm.sentencepiece_codec import encode_documents
from ridelake.llm.workspace import Workspace
from ridelake.plans.catalog import read_input


def _limit_batches(spark: SparkSession) -> None:
    """Send Python workers 1,000 rows at a time: whole documents are large, and workers keep the memory that they once took."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _limit_batches(spark)
    return keep_identified(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_repeated_lines(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _limit_batches(spark)
    return drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_input(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    _limit_batches(spark)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model).drop("decoded")


STAGES = [
    ("language", identify_language),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("benchmark passages", remove_benchmark_passages),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage; every stage reads what the one before it has written."""
    work = Workspace(spark, "corpus")
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.save(stage(spark, docs, sf_dir))
    return docs
