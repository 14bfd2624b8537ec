"""What a stream keeps between micro-batches, in a folder of the caller's.

A table of the state grows by one part a batch. Its rows lie in buckets of a key, so that a batch reads
the rows of the keys that it touches, and few others. A small text file names the last batch, the parts
that count and the snapshot; it is replaced in one rename when all of a batch is written. A batch that
stopped half-way leaves parts that no one reads, and one that is repeated after it was finished does nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal.sources import sinks

BUCKETS = 64


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


class StreamState:
    """The tables and the snapshot as of the last finished batch, while the next one is worked on."""

    def __init__(self, spark: SparkSession, folder: str, batch: int = -1) -> None:
        self.spark, self.folder, self.batch = spark, folder, batch
        found = sinks.current(spark, f"{folder}/CURRENT")
        self.known = json.loads(found) if found else {"batch": -1, "parts": [], "snapshot": None}
        self.part = f"{batch}-{uuid.uuid4().hex}"

    def append(self, table: str, rows: DataFrame, key: str) -> DataFrame:
        """Add the batch's rows to a table in buckets of ``key``, and read them back."""
        schema = T.StructType([*rows.schema.fields, T.StructField("bucket", T.IntegerType())])
        path = f"{self.folder}/{table}/part={self.part}"
        rows.withColumn("bucket", _bucket(key)).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(path)
        return self.spark.read.schema(schema).parquet(path).drop("bucket")

    def read(self, table: str, schema: T.StructType, keys: DataFrame) -> DataFrame:
        """All rows so far that have one of ``keys``, a column that names what the table is bucketed by."""
        [key] = keys.columns
        buckets = [r[0] for r in keys.select(_bucket(key)).distinct().collect()]
        path = f"{self.folder}/{table}"
        if not sinks.path_exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("part", T.StringType()), T.StructField("bucket", T.IntegerType())])
        rows = self.spark.read.schema(stored).parquet(path)
        return (rows.where(F.col("part").isin(*self.known["parts"], self.part) & F.col("bucket").isin(buckets))
                .drop("part", "bucket").join(keys, key, "left_semi"))

    def snapshot(self, otherwise: DataFrame) -> DataFrame:
        path = self.known["snapshot"]
        return self.spark.read.schema(otherwise.schema).parquet(path) if path else otherwise

    def finish(self, snapshot: DataFrame) -> None:
        """Write the snapshot and make it current, with all that the batch appended."""
        path = f"{self.folder}/snapshots/{self.part}"
        snapshot.write.parquet(path)
        known = {"batch": self.batch, "parts": [*self.known["parts"], self.part], "snapshot": path}
        sinks.publish(self.spark, f"{self.folder}/CURRENT", json.dumps(known))


def run(source: DataFrame, folder: str, take: Callable[[DataFrame, StreamState], None]) -> StreamState:
    """Pass all that has arrived to ``take``, batch by batch; returns the state after the last."""
    spark = source.sparkSession

    def handle(batch: DataFrame, number: int) -> None:
        state = StreamState(batch.sparkSession, folder, number)
        if number > state.known["batch"]:
            take(batch, state)

    query = (source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return StreamState(spark, folder)
