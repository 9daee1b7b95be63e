"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, data_dir)``. Its result is stored and
read again as the next stage's documents, so a lost executor costs one stage
at most, and every stage can be inspected.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from towerlens.llm import credentials, neardup, packing, quality
from towerlens.llm.queries import tokenizer_dir
from towerlens.session import output_root
from towerlens.sources.sinks import write_table
from towerlens.sources.tables import read


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.keep_accepted(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return neardup.keep_one_of_each(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials that look live."""
    return credentials.redact_live_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, packed into sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_dir())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``; returns the packed pieces with their token ids."""
    folder = f"{output_root(spark)}/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
