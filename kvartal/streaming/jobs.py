"""Structured Streaming versions of the refresh steps.

Each stream reads a landed table as files arrive, with a declared schema and a checkpoint, so a
restart resumes after the last finished micro-batch. A batch works on what it touches alone: the crawls
of its pages, the offers that it probed, or the addresses that it answers. What these were decided from
before is kept in the stream's state (:mod:`kvartal.streaming.state`), so they are decided anew from all
rows so far, and the snapshot never depends on the order of arrival or on where batches end.

The hourly counts are a plain streaming aggregation over event-time windows in complete mode:
late rows update their own window and nothing is dropped.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kvartal.functions import json as J
from kvartal.functions.places import geocode_query
from kvartal.operators import cleaning, deletions, geocode, merge, offers
from kvartal.operators.common import is_2xx
from kvartal.sources import sinks
from kvartal.sources.tables import GEOCODER_RESPONSES, LIVENESS_PROBES, OFFER_PAGES
from kvartal.streaming.state import StreamState, run


def _stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    """Rows of a table as its files arrive; ``path`` is a folder of part files or a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")  # only as a pattern may a path name a single file


def offer_ingest(spark: SparkSession, path: str, listings: DataFrame, crawl_runs: DataFrame,
                 run_ts: datetime, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Keep the listings snapshot current as offer pages land.

    A page re-opens its own crawl, however old, and no other. The crawl's cut-off and offers are decided
    from all its parsed rows; bodies aren't kept. ``held`` then says for each listing and crawl what the
    crawl gives it now, if anything, and ``keys`` which listings a crawl gave something. Listings that
    a re-opened crawl held or holds are merged from all crawls that hold them; the rest stay as they are.
    """
    ts = F.lit(run_ts).cast("timestamp")

    def take(batch: DataFrame, state: StreamState) -> None:
        parsed = state.append("parsed", offers.parse_offers(batch, state.batch), "crawl_id")
        opened = parsed.select("crawl_id").distinct()
        now = merge.ordered_batch(offers.decide(state.read("parsed", parsed.schema, opened), crawl_runs)["offers"], crawl_runs)
        now = now.select(F.struct(*now.columns).alias("given"), "crawl_id", *merge.KEY, F.lit(state.batch).alias("batch"))
        keys = ["crawl_id", *merge.KEY]
        before = state.read("keys", now.select(*keys).schema, opened).distinct()
        gone = before.join(now, keys, "left_anti").withColumn("batch", F.lit(state.batch))
        held = state.append("held", now.unionByName(gone, allowMissingColumns=True), "source_id")
        state.append("keys", held.where("given is not null").select(*keys), "crawl_id")

        touched = held.select("source_id").distinct()
        latest = (state.read("held", held.schema, touched).groupBy(*keys)
                  .agg(F.max_by(F.struct("given"), "batch").alias("latest")).where("latest.given is not null").select("latest.given.*"))
        merged = merge.load(listings.join(touched, "source_id", "left_semi"), latest, ts)
        state.finish(state.snapshot(merge.conform(listings)).join(touched, "source_id", "left_anti").select(*merged.columns).unionByName(merged))

    return run(_stream(spark, path, OFFER_PAGES, max_files), state_dir, take).snapshot(merge.conform(listings))


def probe_deactivation(spark: SparkSession, path: str, listings: DataFrame, run_ts: datetime,
                       state_dir: str, max_files: int | None = None) -> DataFrame:
    """Deactivate deleted listings as probe results land; each batch decides the offers that it probed anew."""
    ts = F.lit(run_ts).cast("timestamp")

    def take(batch: DataFrame, state: StreamState) -> None:
        probed = state.append("probes", batch, "source_id").select("source_id").distinct()
        probes = state.read("probes", LIVENESS_PROBES, probed)
        decided = merge.conform(deletions.reconcile(listings.join(probed, "source_id", "left_semi"), probes, ts))
        state.finish(state.snapshot(merge.conform(listings)).join(probed, "source_id", "left_anti").select(*decided.columns).unionByName(decided))

    return run(_stream(spark, path, LIVENESS_PROBES, max_files), state_dir, take).snapshot(merge.conform(listings))


def earliest_usable_answers(responses: DataFrame) -> DataFrame:
    """Per query text, the earliest answer that is not failed (rows tied on a time and differing
    count as failed), classified as in :func:`geocode.geocoder_answers`."""
    p = F.struct("http_status", "body")
    per_time = (responses.groupBy("query_text", "requested_at").agg(F.max(p).alias("hi"), F.min(p).alias("lo"))
                .select("query_text", "requested_at", "hi.http_status", "hi.body",
                        (F.col("hi") != F.col("lo")).alias("tied")))
    usable = per_time.where(~F.col("tied") & is_2xx(F.col("http_status")) & J.parse(F.col("body")).isNotNull())
    first = usable.groupBy("query_text").agg(
        F.min_by(F.struct("requested_at", "http_status", "body"), F.col("requested_at")).alias("a"))
    return geocode.geocoder_answers(first.select("query_text", "a.requested_at", "a.http_status", "a.body"))


def geocoder_apply(spark: SparkSession, path: str, listings: DataFrame, run_ts: datetime, state_dir: str,
                   max_files: int | None = None) -> DataFrame:
    """Apply geocoder answers as they land; each batch decides the listings whose address it answers anew."""
    ts = F.lit(run_ts).cast("timestamp")
    candidates = listings.where(geocode.is_candidate(listings)).withColumn("query_text", geocode_query(F.col("address_raw"), F.col("title")))

    def take(batch: DataFrame, state: StreamState) -> None:
        asked = state.append("answers", batch, "query_text").select("query_text").distinct()
        answers = earliest_usable_answers(state.read("answers", GEOCODER_RESPONSES, asked))
        # Listings without any address or title to look up are misses from the first batch on.
        touched = candidates.join(asked, "query_text", "left_semi").unionByName(candidates.where("query_text is null"))
        decided = merge.conform(geocode.apply_outcomes(geocode.candidate_outcomes(touched.drop("query_text"), answers), ts))
        state.finish(state.snapshot(merge.conform(listings)).join(touched.select("id"), "id", "left_anti").select(*decided.columns).unionByName(decided))

    return run(_stream(spark, path, GEOCODER_RESPONSES, max_files), state_dir, take).snapshot(merge.conform(listings))


def hourly_offer_counts(spark: SparkSession, path: str, state_dir: str, max_files: int | None = None) -> DataFrame:
    """Rows, ok pages, offers and late rows per UTC hour of fetch time."""
    src = _stream(spark, path, OFFER_PAGES, max_files)
    data = J.as_array(J.get(J.parse(F.col("body")), "data"))
    ok = is_2xx(F.col("http_status")) & data.isNotNull()
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 1 DAY")
    counts = (src.groupBy(F.window("fetched_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_if(ok).alias("ok_pages"),
                   F.coalesce(F.sum(F.when(ok, F.size(data))), F.lit(0)).cast("bigint").alias("offers"),
                   F.count_if(late).alias("late_rows")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        target = f"{state_dir}/windows/{batch_id}-{uuid.uuid4().hex}"
        batch.select(F.col("w.start").alias("window_start"), "rows", "ok_pages", "offers", "late_rows") \
            .write.parquet(target)
        sinks.publish(spark, f"{state_dir}/CURRENT", target)

    q = (counts.writeStream.outputMode("complete").foreachBatch(handle)
         .option("checkpointLocation", f"{state_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(sinks.current(spark, f"{state_dir}/CURRENT"))
