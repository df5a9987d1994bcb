"""Turn a table of documents into token files for training a language model.

Each stage reads all that the stage before it kept, written as Parquet under the shared
work folder, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tablesmith.llm import benchmark_overlap, languages, simhash, source_mix, token_files
from tablesmith.session import run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised."""
    return languages.in_known_language(docs, languages.learn_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.one_of_each_group(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return benchmark_overlap.without_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take documents of each source up to its target, some of them repeatedly."""
    return source_mix.mixed_documents(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write the documents as token ids, and list where each one lies in the files."""
    return token_files.encoded_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE))


STAGES = [
    ("known languages", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``source_dir``."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
