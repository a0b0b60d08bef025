"""From raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the folder of the landed
tables. Its result is written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.language import drop_unknown_languages, fit_language_model
from tripflow.llm.mixing import WEIGHTS, mix_sources
from tripflow.llm.near_duplicates import drop_near_duplicates
from tripflow.llm.packing import pack_documents
from tripflow.llm.quality import drop_low_quality, fit_quality_model
from tripflow.session import materialize, new_run_dir
from tripflow.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the labels table teaches them."""
    return drop_low_quality(docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels")))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the corpus is labelled with."""
    return drop_unknown_languages(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and drop documents until the sources have their target weights."""
    return mix_sources(docs, WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_quality),
    ("language ID", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the packed sequences."""
    docs, work = read_table(spark, sf_dir, "documents"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{work}/{number}")
    return docs
