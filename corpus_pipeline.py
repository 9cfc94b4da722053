"""From raw documents to packed training sequences, stage by stage.

Every stage reads the whole result of the one before from Parquet, so a stage can be rerun by itself and a lost
executor costs no more than the tasks it had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callgrade.llm import exact_dedup, language, mixing, near_dedup, packing
from callgrade.llm.frames import documents, stored
from callgrade.llm.tokens import tokenizer_file


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a main language: empty ones, those without letters, and even mixtures."""
    return language.keep_identified(docs, language.fit_languages(docs))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of all documents with the same text."""
    return exact_dedup.drop_copies(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, which share 80 % of their shingles or more."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target; a document taken twice is there twice."""
    return mixing.repeated_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all tokens in sequences of 1024: a row for each piece of a document."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("known_language", known_language),
    ("distinct_texts", distinct_texts),
    ("without_near_duplicates", without_near_duplicates),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
