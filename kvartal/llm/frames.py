"""Small DataFrame helpers that the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.sources.sinks import new_path, write_table

#: White space between words, as a character class of Java's and Python's regular expressions.
BLANK = r"[\x20\x09-\x0D]"


def fold(doc_id: Column | str, folds: int = 5) -> Column:
    """A stable fold number from 0 for each document id (null for a null id)."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(key.cast("string").cast("binary")) % folds


def nested(rows: DataFrame, text: str = "text") -> DataFrame:
    """Columns ``row`` (all input columns) and ``text`` (never null).

    Work columns added next to ``row`` can't clash with the caller's own columns.
    """
    return rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))


def unnested(rows: DataFrame, *results: str) -> DataFrame:
    """The caller's columns again, then ``results``; a result replaces a column of its name."""
    own = [c for c in rows.schema["row"].dataType.names if c not in results]
    return rows.select(*[F.col("row")[c].alias(c) for c in own], *results)


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a Parquet table in the session's shared folder, reread.

    Cuts the lineage: what follows restarts from files if executors are lost.
    """
    return write_table(rows, new_path(rows.sparkSession, "corpus", name))


def consistent_labels(labels: DataFrame, label: str) -> DataFrame:
    """(doc_id, label) with one row an id; ids without a label or with two different ones are left out."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
            .where("label = _most").select("doc_id", F.col("label").cast("int").alias("label")))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, most: int, columns: list[str] = ()) -> DataFrame:
    """(text, label, columns) of labelled documents outside fold 0: about ``most`` of them at most.

    The sample is taken by a hash of the id, so a rerun takes the same rows.
    """
    known = consistent_labels(labels, label).where(fold("doc_id") != 0)
    n = known.count()
    if n > most:
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(1_000_000 * most / n))
    return docs.select("doc_id", "text", *columns).where("text is not null").join(known, "doc_id").drop("doc_id")


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")
