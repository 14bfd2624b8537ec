"""Merging a cleaned batch into the listings snapshot (insert new keys, update a few columns).

Rows of a batch apply in order (crawl start, crawl, page, position), so for a key repeated in
one batch the insert-only columns come from its first row, the overwritten ones from its last
and the address from its last non-NULL row. Those are ``min_by``/``max_by`` aggregates over one
ordering struct: partially aggregated on the map side, so a key repeated millions of times
never gathers in one task. The merge itself is one full outer equi-join on the natural key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.functions.ids import uuid_v7
from kvartal.operators import cleaning
from kvartal.sources.tables import LISTING_COLUMNS, LISTINGS

KEY = ["source", "source_id"]
INSERT_ONLY = ["property_type", "title", "currency_original", "land_area_sotix", "living_area_m2"]
OVERWRITTEN = ["price_original", "price_uzs_normalized", "status"]


def batch_order(started_at: Column, crawl_id: Column, page: Column, pos: Column) -> Column:
    """Apply order of batch rows: crawl start (missing last), crawl, page, position."""
    return F.struct(started_at.isNull().alias("no_start"), started_at.alias("start"),
                    crawl_id.alias("crawl"), page.alias("page"), pos.alias("pos"))


def ordered_batch(offers: DataFrame, crawl_runs: DataFrame) -> DataFrame:
    """Ingested offers as rows ready to merge, with their apply order in ``_order``."""
    stored = cleaning.store_listings(cleaning.clean_offers(offers, crawl_runs), ("started_at", "page", "pos"))
    return stored.withColumn("_order", batch_order(*map(F.col, ("started_at", "crawl_id", "page", "pos"))))


def collapse_batch(stored: DataFrame) -> DataFrame:
    """One row per key: first-row insert-only values, last-row overwritten values and the last
    non-NULL address. ``stored`` needs an ``_order`` column (see :func:`batch_order`)."""
    o = F.col("_order")
    first = F.min_by(F.struct(*[F.col(c) for c in INSERT_ONLY]), o).alias("_first")
    last = F.max_by(F.struct(*[F.col(c) for c in OVERWRITTEN]), o).alias("_last")
    addr = F.max_by(F.col("address_raw"), F.when(F.col("address_raw").isNotNull(), o)).alias("_addr")
    agg = stored.groupBy(*KEY).agg(first, last, addr)
    return agg.select(*KEY, *[F.col("_first")[c].alias(c) for c in INSERT_ONLY],
                      *[F.col("_last")[c].alias(c) for c in OVERWRITTEN], F.col("_addr").alias("address_raw"))


def upsert(listings: DataFrame, batch: DataFrame) -> DataFrame:
    """Full outer merge of a collapsed batch into the snapshot with a ``change`` column.

    All 22 listing columns are returned (old values for columns a merge does not set), plus
    ``change`` = insert / update / keep.
    """
    b = batch.select(*KEY, *[F.col(c).alias("b_" + c) for c in INSERT_ONLY + OVERWRITTEN + ["address_raw"]],
                     F.lit(True).alias("_in_batch"))
    old = listings.withColumn("_in_old", F.lit(True))
    j = old.join(b, KEY, "full_outer")
    in_b = F.coalesce(F.col("_in_batch"), F.lit(False))
    in_old = F.coalesce(F.col("_in_old"), F.lit(False))
    change = F.when(in_b & in_old, F.lit("update")).when(in_b, F.lit("insert")).otherwise(F.lit("keep"))
    cols = []
    for c in LISTING_COLUMNS:
        if c in KEY:
            cols.append(F.col(c))
        elif c in INSERT_ONLY:
            cols.append(F.when(in_old, F.col(c)).otherwise(F.col("b_" + c)).alias(c))
        elif c in OVERWRITTEN:
            cols.append(F.when(in_b, F.col("b_" + c)).otherwise(F.col(c)).alias(c))
        elif c == "address_raw":
            cols.append(F.when(in_b, F.coalesce(F.col("b_address_raw"), F.col(c))).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols, change.alias("change"))


def stamp(merged: DataFrame, run_ts: Column) -> DataFrame:
    """Ids and times: inserts get a UUIDv7 and created/updated = run_ts (status 'active' when
    NULL); updates get updated = run_ts; kept rows are unchanged."""
    ins = F.col("change") == "insert"
    upd = F.col("change") == "update"
    return (merged
            .withColumn("id", F.when(ins, uuid_v7(run_ts, F.col("source"), F.col("source_id"))).otherwise(F.col("id")))
            .withColumn("created_at", F.when(ins, run_ts).otherwise(F.col("created_at")))
            .withColumn("updated_at", F.when(ins | upd, run_ts).otherwise(F.col("updated_at")))
            .withColumn("status", F.when(ins, F.coalesce(F.col("status"), F.lit("active"))).otherwise(F.col("status"))))


def conform(df: DataFrame) -> DataFrame:
    """The 22 listing columns in table order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LISTINGS.fields])


def load(listings: DataFrame, stored: DataFrame, run_ts: Column) -> DataFrame:
    """Next snapshot: merge a stored batch (with ``_order``) into ``listings``, stamped at run_ts."""
    return conform(stamp(upsert(listings, collapse_batch(stored)), run_ts))
