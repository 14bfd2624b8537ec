"""Latest rows with ties, days that don't depend on the session's time zone, and rows dealt out to all cores."""

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kvartal.operators.common import latest_per_key, spread, utc


def test_latest_row_and_ties(spark):
    rows = [("copies", 2, 200, "b"), ("copies", 2, 200, "b"), ("copies", 1, 500, None), ("differ", 2, 200, "b"), ("differ", 2, 200, None),
            ("old tie", 1, 200, "a"), ("old tie", 1, 200, "b"), ("old tie", 3, None, None), ("no time", None, 200, "a"), ("no time", 1, 404, "c")]
    df = spark.createDataFrame(rows, "k string, s int, code int, body string").withColumn("at", F.timestamp_seconds("s"))
    got = {r.k: (r.code, r.body, r.tied) for r in latest_per_key(df, ["k"], "at", ["code", "body"]).collect()}
    assert got.pop("differ")[2]
    assert got == {"copies": (200, "b", False), "old tie": (None, None, False), "no time": (404, "c", False)}


def test_days_are_those_of_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tashkent")
        late = spark.range(1).select(F.to_date(utc(F.timestamp_seconds(F.lit(86399)))).cast("string"))  # a second before midnight in UTC
        assert late.first()[0] == "1970-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_rows_of_a_file_in_one_piece_are_spread(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    pq.write_table(pa.table({"key": range(20_000), "text": [f"{n * 7919:0>40}" for n in range(20_000)]}), tmp_path / "t.parquet", row_group_size=20_000)
    size, cost = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = {key: spark.conf.get(key) for key in (size, cost)}
    try:
        spark.conf.set(size, (tmp_path / "t.parquet").stat().st_size // (2 * cores))
        spark.conf.set(cost, 1)
        rows = spark.read.parquet(str(tmp_path / "t.parquet"))
        assert rows.rdd.getNumPartitions() >= cores
        found = [r["count"] for r in spread(rows, "key").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(found) == 20_000 and max(found) * cores <= 2 * 20_000
