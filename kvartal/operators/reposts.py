"""Offers that were taken offline and posted again under a new id.

Offers show the same property if their type, title and address are equal. An offer's predecessor is the
one of the same property that was last seen most recently before the offer appeared. The search runs
over the distinct times of a property, first within a day and then over one row a day, so a property
that a third of all offers share is never sorted in one task. Chains are then followed by doubling
steps: each round reaches twice as far back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.functions.text import full_casefold, strip_ws
from kvartal.sources.sinks import new_path, write_table

PROPERTY = ["property_type", "title", "address"]


def _same_text(text: str) -> Column:
    """Text in which case and white space don't matter; NULL if nothing is left."""
    return F.nullif(strip_ws(F.regexp_replace(full_casefold(F.col(text)), r"(?U)\s+", " ")), F.lit(""))


def postings(clean: DataFrame) -> DataFrame:
    """One row per offer: its property, when it was first and last seen, and its first and last price."""
    order = F.struct("fetched_at", "crawl_id")
    price = F.struct(F.col("price_original").alias("price"), F.col("currency_original").alias("currency"))
    shown = F.struct(F.nullif("property_type", F.lit("")).alias("property_type"), _same_text("title").alias("title"), _same_text("address_raw").alias("address"), price.alias("price"))
    each = clean.groupBy("source_id").agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                                          F.min_by(shown, order).alias("first"), F.max_by(price, order).alias("last_price"))
    return each.select("source_id", "first_seen", "last_seen", "last_price", F.col("first.price").alias("first_price"), *[f"first.{c}" for c in PROPERTY])


def predecessors(offers: DataFrame) -> DataFrame:
    """Offers that have a predecessor, with it as ``previous``: its time, id and last price."""
    placed = offers.dropna(subset=PROPERTY)
    ended = placed.groupBy(*PROPERTY, F.col("last_seen").alias("at")).agg(F.min(F.struct("source_id", "last_price")).alias("end"))
    times = (ended.select(*PROPERTY, "at", F.struct("at", "end.source_id", "end.last_price").alias("end"))
             .unionByName(placed.select(*PROPERTY, F.col("first_seen").alias("at")), allowMissingColumns=True)
             .groupBy(*PROPERTY, "at").agg(F.max("end").alias("end")).withColumn("day", F.to_date("at")))
    earlier = (Window.unboundedPreceding, -1)
    days = (times.groupBy(*PROPERTY, "day").agg(F.max("end").alias("end"))
            .withColumn("before", F.last("end", ignorenulls=True).over(Window.partitionBy(*PROPERTY).orderBy("day").rowsBetween(*earlier))).drop("end"))
    same_day = F.last("end", ignorenulls=True).over(Window.partitionBy(*PROPERTY, "day").orderBy("at").rowsBetween(*earlier))
    found = (times.withColumn("own", same_day).join(days, [*PROPERTY, "day"])
             .select(*PROPERTY, F.col("at").alias("first_seen"), F.coalesce("own", "before").alias("previous")).where("previous is not null"))
    return placed.join(found, [*PROPERTY, "first_seen"])


def _followed(links: DataFrame) -> DataFrame:
    """(source_id, original_id, reposts) at the end of each chain of (source_id, previous_id)."""
    spark = links.sparkSession
    reached = links.select("source_id", F.col("previous_id").alias("original_id"), F.lit(1).alias("reposts"))
    while True:
        further = reached.select(F.col("source_id").alias("original_id"), F.col("original_id").alias("next"), F.col("reposts").alias("more"))
        # An offer that is at its chain's end finds nothing there, and stays.
        step = reached.join(further, "original_id", "left").select(
            "source_id", F.coalesce("next", "original_id").alias("original_id"), (F.col("reposts") + F.coalesce("more", F.lit(0))).alias("reposts"), F.col("next").isNotNull().alias("moved"))
        reached = write_table(step, new_path(spark, "repost_chains"))
        if reached.where("moved").isEmpty():
            return reached.drop("moved")


def chains(clean: DataFrame) -> DataFrame:
    """One row per offer with a predecessor: that, the first offer of the chain, the days offline and the change in price."""
    offers = write_table(postings(clean), new_path(clean.sparkSession, "postings"))
    found = write_table(predecessors(offers).withColumn("previous_id", F.col("previous.source_id")), new_path(clean.sparkSession, "reposts"))
    first, last = F.col("first_price"), F.col("previous.last_price")
    comparable = first["currency"].eqNullSafe(last["currency"]) & (last["price"] != 0)
    away = F.floor((F.unix_micros("first_seen") - F.unix_micros("previous.at")) / 86_400_000_000)
    return found.join(_followed(found), "source_id").select(
        "source_id", "previous_id", "original_id", "reposts", away.cast("int").alias("offline_days"),
        F.when(comparable, (first["price"] - last["price"]) / last["price"]).alias("change_ratio"))
