"""The whole refresh: landed inputs + previous snapshot → next snapshot, resumable.

Steps run in a fixed order, each reading the written output of those before:

    quarantine → batch → stations → load → reconcile deletions → geocode → nearest metro → summary

Each finished step is written under the run's folder in the shared workspace and marked done
by a small marker file; a restarted run skips finished steps and continues from the last one.
A run is known by its inputs' files and its run time, so changed inputs start a new run.
The final snapshot becomes current by one atomic pointer switch, and the previous snapshot is
only ever read. Writing every step also cuts lineage, so a lost executor only recomputes
the step in flight.

Runs that share a ``published`` folder follow each other: each starts from the snapshot that is
current there, and the first from the landed ``listings``.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvartal.operators import deletions, geocode, merge, offers, spatial, stations
from kvartal.sources import sinks
from kvartal.sources.tables import LISTING_COLUMNS, Arrived, Tables

#: Landed tables that a refresh reads.
INPUTS = ["listings", "offer_pages", "crawl_runs", "liveness_probes", "geocoder_responses", "station_responses"]


def stored_batch(t: Tables) -> tuple[dict[str, DataFrame], DataFrame]:
    """Ingest plan and the stored (typed) batch with its apply order."""
    plan = offers.ingest(t.offer_pages, t.crawl_runs)
    return plan, merge.ordered_batch(plan["offers"], t.crawl_runs)


@dataclass
class RefreshRun:
    """One refresh run in the shared workspace, identified by its inputs and run time."""

    spark: SparkSession
    tables_dir: str
    run_ts: datetime
    run_id: str = ""
    published: str = ""
    root: str = ""
    #: With either, the run takes only what arrived in that time (see :class:`Arrived`).
    since: datetime | None = None
    until: datetime | None = None
    outputs: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self):
        if not self.run_id:
            files = sinks.fingerprint(self.spark, [f"{self.tables_dir.rstrip('/')}/{name}.parquet" for name in INPUTS])
            known_by = f"{self.tables_dir}|{self.published}|{self.run_ts.isoformat()}|{self.since}|{self.until}|{files}"
            self.run_id = hashlib.sha256(known_by.encode()).hexdigest()[:16]
        if not self.root:
            self.root = f"{sinks.workspace(self.spark)}/refresh/{self.run_id}"
        self.published = self.published or self.root

    @property
    def tables(self) -> Tables:
        if self.since or self.until:
            return Arrived(self.spark, self.tables_dir, self.since, self.until)
        return Tables(self.spark, self.tables_dir)

    @property
    def ts(self) -> Column:
        return F.lit(self.run_ts).cast("timestamp")

    def _marker(self, step: str) -> str:
        return f"{self.root}/_done_{step}"

    def _done_path(self, step: str) -> str | None:
        return sinks.read_text(self.spark, self._marker(step))

    def _step(self, step: str, build) -> DataFrame:
        done = self._done_path(step)
        if done is None:
            # An attempt folder per try: a half-written attempt is never read or overwritten.
            target = sinks.new_path(self.spark, "refresh", self.run_id, step)
            build().write.parquet(target)
            sinks.write_text(self.spark, self._marker(step), target)
            done = target
        df = self.spark.read.parquet(done)
        self.outputs[step] = df
        return df

    @cached_property
    def _ingested(self) -> tuple[dict[str, DataFrame], DataFrame]:
        return stored_batch(self.tables)

    def _previous(self) -> DataFrame:
        """The snapshot that this run started from, also when it is restarted after others."""
        base = self._done_path("base")
        if base is None:
            base = sinks.current(self.spark, f"{self.published}/CURRENT") or ""
            sinks.write_text(self.spark, self._marker("base"), base)
        return merge.conform(self.spark.read.parquet(base)) if base else Tables(self.spark, self.tables_dir).listings

    def run(self, stop_after: str | None = None) -> DataFrame | None:
        """Run (or resume) every step; ``stop_after`` halts after that step, as an interruption would."""
        t, done = self.tables, self.outputs
        steps = {
            "quarantine": lambda: self._ingested[0]["rejects"],
            "batch": lambda: self._ingested[1],
            "stations": lambda: stations.ingest_stations(stations.extract_stations(t.station_responses)),
            "loaded": lambda: merge.load(self._previous(), done["batch"], self.ts),
            "reconciled": lambda: deletions.reconcile(done["loaded"], t.liveness_probes, self.ts),
            "geocoded": lambda: geocode.geocode(done["reconciled"].select(*LISTING_COLUMNS), t.geocoder_responses, self.ts),
            "final": lambda: spatial.fill_metro_distance(done["geocoded"].select(*LISTING_COLUMNS), done["stations"], self.ts),
            "summary": self._counts,
        }
        for step, build in steps.items():
            self._step(step, build)
            if step == stop_after:
                return None
        if self._done_path("published") is None:
            sinks.publish(self.spark, f"{self.published}/CURRENT", self._done_path("final"))
            sinks.write_text(self.spark, self._marker("published"), self.published)
        return self.snapshot()

    def snapshot(self) -> DataFrame:
        """The listings as this run left them."""
        path = self._done_path("final")
        if path is None:
            raise RuntimeError("refresh run has not finished")
        return merge.conform(self.spark.read.parquet(path))

    def summary(self) -> DataFrame:
        """Counts of a finished run, step by step."""
        return self.outputs["summary"]

    def _counts(self) -> DataFrame:
        o = self.outputs
        batch = o["batch"].select(F.count(F.lit(1)).alias("n"))
        n_batch = batch.scalar()
        active = o["loaded"].where(deletions.active_marketplace(o["loaded"])).select(F.count(F.lit(1))).scalar()
        n_stations = o["stations"].select(F.count(F.lit(1))).scalar()
        deact = o["reconciled"].select(F.count_if(F.col("_deactivated"))).scalar()
        g = o["geocoded"]
        checked = g.select(F.count("_decision")).scalar()
        geocoded_n = g.select(F.count_if(F.col("_decision") == "accepted")).scalar()
        missed = g.select(F.count_if(F.col("_decision") == "missed")).scalar()
        filled = o["final"].select(F.count_if(F.coalesce(F.col("_filled"), F.lit(False)))).scalar()
        return self.spark.range(1).select(
            n_batch.alias("rows_loaded"), n_stations.alias("stations_fetched"), n_batch.alias("rows_upserted"),
            active.alias("active_ids_checked"), deact.alias("rows_deactivated"), checked.alias("listings_checked"),
            geocoded_n.alias("rows_geocoded"), missed.alias("rows_marked_not_found"), filled.alias("rows_updated"))


def snapshot_diff(previous: DataFrame, nxt: DataFrame) -> DataFrame:
    """Keys whose row changed or appeared between two snapshots, with what changed."""
    p = previous.select(*[F.col(c).alias("p_" + c) for c in LISTING_COLUMNS])
    n = nxt.select(*LISTING_COLUMNS)
    j = n.join(p, (n["source"] == p["p_source"]) & (n["source_id"] == p["p_source_id"]), "left")
    inserted = F.col("p_source").isNull()
    same = F.lit(True)
    for c in LISTING_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col("p_" + c))
    price = ~(F.col("price_original").eqNullSafe(F.col("p_price_original"))
              & F.col("price_uzs_normalized").eqNullSafe(F.col("p_price_uzs_normalized")))
    return j.where(inserted | ~same).select(
        "source", "source_id", inserted.alias("inserted"), F.col("p_status").alias("status_before"),
        F.col("status").alias("status_after"),
        F.when(inserted, price).otherwise(price).alias("price_changed"),
        (~F.col("location").eqNullSafe(F.col("p_location"))).alias("location_changed"),
        (~F.col("nearest_metro_meters").eqNullSafe(F.col("p_nearest_metro_meters"))).alias("metro_changed"))
