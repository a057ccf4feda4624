"""Prepare a collection of documents for training, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
stored and read again as the next stage's documents:

1. reject texts that fail the quality rules of their language and source;
2. keep one document of each group of near duplicates;
3. replace secrets in the texts;
4. put the documents in an order that interleaves their sources by weight;
5. encode the texts as token ids, each with its place in that order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finlens.llm import mixing, near_duplicates, quality_rules, secrets, token_ids
from finlens.session import new_work_path
from finlens.sources.tables import Tables


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.one_of_each(docs)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Secrets become a mark, and n_chars follows the new text."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.in_mixed_order(mixing.mix_sources(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids, by the ranks in the folder ``TOKENIZER_DIR``, and mix_place.

    Stored files have no order among them, so each row carries its place in
    the mix.  The same documents always get the same places.
    """
    placed = mixing.mix_sources(docs)
    return token_ids.encode_ids(placed, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), keep=("mix_place",))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("secrets", replace_secrets),
    ("source mix", interleave_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; every stage is stored under the session's shared folder."""
    docs = Tables(spark, sf_dir).documents
    for name, stage in STAGES:
        path = new_work_path(spark, name.replace(" ", "_"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
