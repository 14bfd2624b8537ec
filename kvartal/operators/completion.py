"""Filling listing columns that loading leaves empty: the number of rooms and the price in USD."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.functions.text import casefold, first_match, strip_ws
from kvartal.operators import merge, rates
from kvartal.operators.common import utc
from kvartal.sources.tables import LISTING_COLUMNS

#: Names of the offer parameter that states the number of rooms, in lower case.
ROOM_PARAMS = ["количество комнат", "xonalar soni"]
#: A number of rooms in a title, like "3-xonali" or "2 комнатная".
ROOMS_IN_TITLE = r"(?iU)([0-9]+)[\s\-‐‑]*(?:xonali|комнат)"
MOST_ROOMS = 32767


def room_number(text: Column) -> Column:
    """Text of ASCII digits as a number of rooms; NULL for anything else, for 0 and for what the column can't hold."""
    number = F.when(text.rlike(r"\A0*[1-9][0-9]{0,4}\z"), text.try_cast("decimal(38,0)"))
    return F.when(number <= MOST_ROOMS, number.cast("smallint"))


def rooms_of_offers(offers: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """(source, source_id, rooms) from the parameters of the last ingested row of each offer that states them."""
    named = F.filter("params", lambda p: casefold(strip_ws(p["name"])).isin(ROOM_PARAMS))
    usable = F.filter(F.transform(named, lambda p: room_number(strip_ws(p["value"]))), lambda n: n.isNotNull())
    stated = offers.withColumn("rooms", F.get(usable, F.lit(0))).where("rooms is not null")
    order = merge.batch_order(*map(F.col, ("started_at", "crawl_id", "page", "pos")))
    return (stated.join(crawl_runs.select("crawl_id", "started_at"), "crawl_id", "left")
            .groupBy(F.lit("olx").alias("source"), F.col("id").cast("string").alias("source_id")).agg(F.max_by("rooms", order).alias("rooms")))


def usd_rates(exchange_rates: DataFrame) -> DataFrame:
    """(day, rate) for every day from the first to the last published USD rate: one row a day."""
    usd = rates.dedupe_rates(exchange_rates).where("currency_code = 'USD' and rate_date is not null")
    return rates.fill_daily(usd).select(F.col("rate_date").alias("day"), F.col("rate_to_uzs").alias("rate"))


def completed(listings: DataFrame, offers: DataFrame, crawl_runs: DataFrame, exchange_rates: DataFrame, run_ts: Column) -> DataFrame:
    """All listings, with ``room_count`` and ``price_usd_normalized`` filled where they are NULL and can be told.

    Rooms come from the offer's parameters, else from the title. Prices in UZS are converted at the rate in
    force on the day of the listing's last update. A filled row gets ``run_ts`` as its time of update.
    """
    known = usd_rates(exchange_rates)
    last_day = known.select(F.max("day")).scalar()
    joined = (listings.withColumn("day", F.least(F.to_date(utc("updated_at")), last_day))
              .join(rooms_of_offers(offers, crawl_runs), ["source", "source_id"], "left").join(F.broadcast(known), "day", "left"))
    rooms = F.coalesce("room_count", "rooms", room_number(first_match(F.col("title"), ROOMS_IN_TITLE)))
    price = F.col("price_original")
    converted = F.when(F.col("currency_original") == "USD", price).when(
        (F.col("currency_original") == "UZS") & (F.col("rate") > 0), F.round(F.try_divide(price, F.col("rate")), 2).try_cast("decimal(18,2)"))
    # An update time that is NULL has no rate: ``least`` skips NULLs, so the day would be the last one.
    dated = F.when((F.col("currency_original") == "USD") | F.col("updated_at").isNotNull(), converted)
    filled = joined.withColumns({"_rooms": rooms, "_usd": F.coalesce("price_usd_normalized", dated)})
    changed = (F.col("room_count").isNull() & F.col("_rooms").isNotNull()) | (F.col("price_usd_normalized").isNull() & F.col("_usd").isNotNull())
    return merge.conform(filled.withColumns({"updated_at": F.when(changed, run_ts).otherwise(F.col("updated_at")), "room_count": F.col("_rooms"),
                                             "price_usd_normalized": F.col("_usd")}).select(*LISTING_COLUMNS))
