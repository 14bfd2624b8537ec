"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables) and returns a DataFrame, which is written as Parquet and read
again as the next stage's documents. All but the last return the columns of the documents they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvartal.llm import quality, rules
from kvartal.llm.frames import read, written
from kvartal.llm.jobs import METADATA, tokenizer_file
from kvartal.llm.near_copies import one_of_each
from kvartal.llm.packing import pack


def good_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model doesn't reject."""
    model = quality.fit(docs, read(spark, tables, "labels"), METADATA)
    return docs.where(quality.score(model, "text", METADATA) >= 0.3)


def pass_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the weighed quality rules keep."""
    return rules.judged(docs).where("kept").select("row.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_of_each(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces of the documents, with their places in training sequences."""
    return pack(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", good_quality),
    ("quality rules", pass_rules),
    ("near copies", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read(spark, tables, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
