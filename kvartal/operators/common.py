"""Relational patterns shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], ts: str, payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row with the latest ``ts``.

    ``tied`` is true when rows that differ in the payload share that latest time; exact copies
    count once. The largest and the smallest hash at that time tell, so the payload itself is
    kept once. Both aggregate partially on the map side, so a key with millions of copies never
    lands whole in one task.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*payload))
    agg = hashed.groupBy(*keys).agg(
        F.max(F.struct(F.col(ts).alias("t"), "_hash", *payload)).alias("_hi"),
        F.max(F.struct(F.col(ts).alias("t"), F.bitwise_not("_hash").alias("inverse"))).alias("_lo"))
    return agg.select(
        *keys,
        F.col("_hi")["t"].alias(ts),
        *[F.col("_hi")[c].alias(c) for c in payload],
        (F.col("_hi")["_hash"] != F.bitwise_not(F.col("_lo")["inverse"])).alias("tied"),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows for costly work on each: dealt out by ``keys`` if they lie in too few partitions to keep all cores busy.

    That is so for a few small files, and for large files written in one piece: Spark splits such a file into many
    partitions, but one of them gets all its rows. Rows that are spread already stay where they are.
    """
    cores, partitions = rows.sparkSession.sparkContext.defaultParallelism, rows.rdd.getNumPartitions()
    if partitions >= cores:
        held = rows.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n")).agg(F.max("n").alias("most"), F.sum("n").alias("total")).first()
        if not held.total or held.most * cores <= 2 * held.total:
            return rows
    return rows.repartition(max(2 * cores, partitions), *keys)


def utc(time: Column | str) -> Column:
    """A time whose date and clock parts are those of UTC, whatever the session's time zone."""
    return F.to_utc_timestamp(time, F.current_timezone())


def is_2xx(status: Column) -> Column:
    return F.coalesce((status >= 200) & (status <= 299), F.lit(False))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """An equi-join in which nulls are equal."""
    named = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    return left.join(named, same, how).drop(*[f"_r_{k}" for k in keys])
