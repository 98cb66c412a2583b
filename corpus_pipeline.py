"""The corpus pipeline: from raw documents to token ids for training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hindcast.llm.mixing import mixed_documents
from hindcast.llm.neardup import first_of_each_group
from hindcast.llm.piece_model import encode_texts, read_piece_model
from hindcast.llm.quality import keep_good_documents
from hindcast.llm.repeats import without_repeats
from hindcast.session import job_dir

# Bytes of the shortest passage to cut; passages of 50 words are longer.
PASSAGE = 240


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are short, repeat themselves or hold mostly symbols."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that says nearly the same."""
    return first_of_each_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stood in an earlier document or earlier in the same one."""
    return without_repeats(docs, PASSAGE)


def source_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources to their target weights; documents may appear up to three times."""
    return mixed_documents(docs)


def piece_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every text by its SentencePiece ids."""
    return encode_texts(docs, read_piece_model())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source weights", source_weights),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    root = job_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(root, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
