"""Prepare a training corpus: filter, de-duplicate, decontaminate and tokenise documents.

Each stage takes ``(spark, docs, tables_dir)``, where ``docs`` is what the stage
before it kept, and returns a DataFrame.  ``run`` applies them in order to the
``documents`` table and stores each result as Parquet under the shared
checkpoint folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import bpe, decontaminate, language, quality, simhash
from millrace.runtime import materialize, read_table


def good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the rules are learned from ``labels``."""
    model = quality.train(docs, read_table(spark, tables_dir, "labels"), F.lit(True))
    return quality.keep_good(docs, model)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return language.keep_identified(docs, language.train(docs, F.lit(True)))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, bits=3)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of ``benchmark``."""
    return decontaminate.remove_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def tokenised(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the ``token_ids`` of each text, by the vocabulary in the folder TOKENIZER_DIR."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmarks),
    ("tokens", tokenised),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus_{name}")
    return docs
