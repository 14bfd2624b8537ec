"""Writing results: snapshots at fresh paths, published by an atomic pointer switch.

A snapshot is never overwritten in place. Each write goes to a new directory under the
workspace and becomes current only when a small pointer file is replaced by rename, which is
atomic on HDFS-like and POSIX file systems. Readers follow the pointer, so a failed or
half-finished write is never visible.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WORKSPACE_KEY = "spark.checkpoint.dir"


def workspace(spark: SparkSession) -> str:
    """The shared folder for intermediate and published tables: the session's checkpoint dir."""
    root = spark.conf.get(_WORKSPACE_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared workspace: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/")


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    _, fs, jpath = _jvm_fs(spark, path)
    return bool(fs.exists(jpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that readers find either the old text or the new one.

    The text goes to a temporary file beside it, which then takes its place in a single rename.
    """
    jvm, fs, jpath = _jvm_fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(fs.makeQualified(tmp), fs.makeQualified(jpath), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    jvm, fs, jpath = _jvm_fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and read it back.

    Reading back cuts the lineage, so downstream stages start from files rather than
    recomputing the plan (and survive lost executors).
    """
    spark = df.sparkSession
    out = df if partitions is None else df.coalesce(partitions)
    out.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Changes whenever a file under ``paths`` is added, removed or rewritten. Reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h")).first()
    return f"{found.n}-{found.h}"


def new_path(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used path under the workspace."""
    return "/".join([workspace(spark), *parts, uuid.uuid4().hex])


def publish(spark: SparkSession, pointer: str, target: str) -> None:
    """Make ``target`` the current version behind ``pointer`` in one atomic switch."""
    write_text(spark, pointer, target)


def current(spark: SparkSession, pointer: str) -> str | None:
    return read_text(spark, pointer)
