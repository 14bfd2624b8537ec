"""Declared schemas of the landed inputs and the listings table, and their readers.

Every reader takes the folder holding the tables as an argument and reads Parquet with a
declared schema, so a drifting file fails loudly instead of silently changing types, and column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal.sources.sinks import new_path, write_table

OFFER_PAGES = T.StructType([
    T.StructField("crawl_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

CRAWL_RUNS = T.StructType([
    T.StructField("crawl_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("category_url", T.StringType()),
    T.StructField("category_id", T.LongType()),
    T.StructField("max_pages", T.IntegerType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("default_status", T.StringType()),
    T.StructField("usd_to_uzs_rate", T.DoubleType()),
])

POINT = T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])

LISTINGS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("deal_type", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("price_original", T.DecimalType(18, 2)),
    T.StructField("currency_original", T.StringType()),
    T.StructField("price_uzs_normalized", T.DecimalType(18, 2)),
    T.StructField("price_usd_normalized", T.DecimalType(18, 2)),
    T.StructField("land_area_sotix", T.DecimalType(12, 2)),
    T.StructField("living_area_m2", T.DecimalType(12, 2)),
    T.StructField("room_count", T.ShortType()),
    T.StructField("address_raw", T.StringType()),
    T.StructField("district", T.StringType()),
    T.StructField("location", POINT),
    T.StructField("nearest_metro_meters", T.IntegerType()),
    T.StructField("geocode_status", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])
LISTING_COLUMNS = [f.name for f in LISTINGS.fields]

LIVENESS_PROBES = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("source_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("probed_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
])

GEOCODER_RESPONSES = T.StructType([
    T.StructField("query_text", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

STATION_RESPONSES = T.StructType([
    T.StructField("fetch_seq", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

EXCHANGE_RATES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("rate_to_uzs", T.DecimalType(18, 6)),
    T.StructField("rate_date", T.DateType()),
    T.StructField("created_at", T.TimestampType()),
])

STATIONS = T.StructType([
    T.StructField("station_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("lat", T.DoubleType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "offer_pages": OFFER_PAGES,
    "crawl_runs": CRAWL_RUNS,
    "listings": LISTINGS,
    "liveness_probes": LIVENESS_PROBES,
    "geocoder_responses": GEOCODER_RESPONSES,
    "station_responses": STATION_RESPONSES,
    "exchange_rates": EXCHANGE_RATES,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table (``<tables_dir>/<name>.parquet``) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the landed tables under one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        # Landed JSON may repeat a key; the last value counts.
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return f"{self.dir.rstrip('/')}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)


class Arrived(Tables):
    """The tables as one of several runs sees them, each of which takes what arrived since the one before.

    A crawl, and what a probing run found of a listing, belong to the run in whose time their last row arrived.
    Answers of the geocoder and station exports stay usable. Without ``until`` all that is left belongs to the run.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, since: datetime | None, until: datetime | None):
        super().__init__(spark, tables_dir)
        self.since, self.until = since, until

    def _due(self, rows: DataFrame, keys: list[str], time: str) -> DataFrame:
        last = rows.groupBy(*keys).agg(F.max(time).alias("last"))
        due = last.where((F.col("last") > F.lit(self.since) if self.since else F.lit(True)) & (F.col("last") <= F.lit(self.until) if self.until else F.lit(True)))
        # Written, so that Spark knows its size: a small one goes to every task, and the rows stay where they are.
        return rows.join(write_table(due.select(*keys), new_path(self.spark, "due")), keys, "left_semi")

    def __getattr__(self, name: str) -> DataFrame:
        rows = super().__getattr__(name)
        if name == "offer_pages":
            return self._due(rows, ["crawl_id"], "landed_at")
        if name == "liveness_probes":
            return self._due(rows, ["run_id", "source_id"], "probed_at")
        time = {"geocoder_responses": "requested_at", "station_responses": "fetched_at"}.get(name)
        return rows.where(F.col(time) <= F.lit(self.until)) if time and self.until else rows
