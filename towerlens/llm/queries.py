"""Corpus jobs of ``(spark, data_dir)``: each reads its whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from towerlens.llm import (
    alignment,
    chat,
    copies,
    credentials,
    fingerprints,
    neardup,
    nearest,
    packing,
    pages,
    personal,
    phrases,
    pieces,
    quality,
)
from towerlens.sources.tables import read


def tokenizer_dir() -> str:
    """Folder of the public tokenizer files, named by ``TOKENIZER_DIR``."""
    return os.environ["TOKENIZER_DIR"]


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack_documents(read(spark, data_dir, "documents"), tokenizer_dir(), with_ids=False)


def fingerprint_half_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document, compared with a half-rewritten copy and with the next document."""
    return fingerprints.fingerprint_half_edits(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and which document of each group is kept."""
    return neardup.near_duplicates(read(spark, data_dir, "documents"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document, by pattern and by terms that disclose it."""
    return personal.find_personal_data(read(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, with those that look live marked."""
    return credentials.find_secrets(read(spark, data_dir, "documents"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document by a model of the labelled ones."""
    return quality.score_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(read(spark, data_dir, "pages"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five closest vectors by inner product for every fiftieth vector, searched among all."""
    vectors = nearest.integer_vectors(read(spark, data_dir, "embeddings"))
    return nearest.top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with its roles repaired, rendered turn by turn."""
    return chat.format_conversations(read(spark, data_dir, "conversations"))


def encode_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, their count and checksum, and whether they decode to its text."""
    return pieces.encode_documents(read(spark, data_dir, "documents"), tokenizer_dir())


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, and which document of each group stays."""
    return copies.exact_copies(read(spark, data_dir, "documents"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How byte-level tokens and SentencePiece pieces meet in every document."""
    return alignment.align_documents(read(spark, data_dir, "documents"), tokenizer_dir())


def mine_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of every language in all documents."""
    return phrases.mine_phrases(read(spark, data_dir, "documents"))
