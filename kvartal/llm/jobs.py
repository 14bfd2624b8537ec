"""Corpus jobs over a folder of landed tables: one function of (spark, tables) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.llm import conversations, embeddings, licenses, pages, pieces, quality, rules, secrets, toxicity
from kvartal.llm.alignment import aligned
from kvartal.llm.frames import fold, read
from kvartal.llm.likelihood import text_likelihoods
from kvartal.llm.near_copies import near_copies
from kvartal.llm.packing import pack

#: Numeric columns of documents that the quality model reads beside the text.
METADATA = ["n_chars"]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _held_out() -> Column:
    return F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out")


def score_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is of good quality, and whether it passes at 0.3."""
    docs = read(spark, tables, "documents")
    model = quality.fit(docs, read(spark, tables, "labels"), METADATA)
    return (docs.select("doc_id", _held_out(), quality.score(model, "text", METADATA).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is toxic, with its offending sentences."""
    docs = read(spark, tables, "documents")
    model = toxicity.fit(docs, read(spark, tables, "labels"))
    return (docs.select("doc_id", _held_out(), toxicity.score(model).alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"), "found.sentences"))


def pack_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents as token pieces with their places in training sequences of 2048 tokens."""
    return pack(read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))


def link_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of vectors of one label with cosines of 0.98 or more."""
    return embeddings.near_vectors(read(spark, tables, "embeddings"))


def scan_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices and tags of each document."""
    return read(spark, tables, "documents").select("doc_id", licenses.scanned().alias("found")).select("doc_id", "found.*")


def score_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """The log10 probability of each document under word counts and under the subword model."""
    return text_likelihoods(read(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))


def encode_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The piece ids of each document, and whether they decode to the same text."""
    vocabulary = pieces.Vocabulary.load(tokenizer_file("piece_bpe_32k.model"))
    docs = read(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (docs.withColumn("ids", pieces.encoded(vocabulary)).withColumn("restored", pieces.decoded(vocabulary) == F.col("text"))
            .select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored"))


def group_near_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near copies of each document, named by its smallest id, which is kept."""
    return (near_copies(read(spark, tables, "documents"))
            .select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept")))


def judge_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of each document and the verdict of the weighed quality rules."""
    judged = rules.judged(read(spark, tables, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", *rules.MEASURES, "base_failed", "quality", "kept")


def extract_pages(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    return (read(spark, tables, "pages").select("page_id", "url", pages.extracted().alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def repair_conversations(spark: SparkSession, tables: str) -> DataFrame:
    """The faults of each conversation, after some were put in, and the cheapest edits that repair it."""
    return conversations.repaired(conversations.damaged(read(spark, tables, "conversations")))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document, by pattern and by format."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    rows = docs.select("doc_id", secrets.found(secrets.Formats(*secrets.examples(docs))).alias("all"))
    sure = F.filter("all", lambda s: s["kind"] != secrets.FORMAT)
    count = lambda kind: F.size(F.filter("all", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return rows.select("doc_id", *map(count, secrets.PATTERNS), F.sha2(_joined(sure), 256).alias("base_sha256"), _joined(F.col("all")).alias("spans"))


def align_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers cover each other in each document."""
    return aligned(read(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
