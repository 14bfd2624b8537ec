"""Streams over tables that grow by part files, with rows made up for these tests."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from kvartal import jobs
from kvartal.sources import sinks
from kvartal.sources.tables import LISTING_COLUMNS, SCHEMAS

DAY = datetime(2026, 3, 1, tzinfo=timezone.utc)
RUN = datetime(2026, 9, 1, tzinfo=timezone.utc)


def land(spark, folder, name, *rows):
    spark.createDataFrame(list(rows), SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def listing(source_id, **values):
    row = {"id": f"id-{source_id}", "source": "olx", "source_id": source_id, "title": f"Hovli {source_id}", "status": "active",
           "price_original": Decimal(3), "created_at": DAY, "updated_at": DAY} | values
    return tuple(row.get(c) for c in LISTING_COLUMNS)


def page(crawl, number, prices, fetched=0, status=200):
    """A fetch ``fetched`` days after the first, with one offer for each id in ``prices``."""
    offers = [{"id": i, "url": f"u{i}", "title": f"Hovli {i}", "price": p} for i, p in prices.items()]
    return (crawl, number, DAY + timedelta(days=fetched), RUN, status, json.dumps({"data": offers}))


@pytest.fixture
def tables(spark, tmp_path):
    land(spark, tmp_path, "listings", listing("1"), listing("2"), listing("8", source="other"))
    land(spark, tmp_path, "crawl_runs", ("spring", DAY, "u", None, 5, "house", "active", None), ("autumn", RUN, "u", None, 5, "house", "active", None))
    return str(tmp_path)


def test_pages_reopen_their_crawls(spark, tables):
    state = sinks.new_path(spark, "streams", "reopened")
    arrivals = [
        [page("autumn", 1, {1: 50, 2: 60}), page("spring", 2, {7: 1})],  # spring lacks its first page so far
        [page("spring", 1, {1: 10, 5: 20})],
        [page("autumn", 1, {}, fetched=9, status=500), page("late", 1, {5: 70})],  # autumn's later fetch failed: it holds nothing any longer
    ]
    prices = []
    for rows in arrivals:
        land(spark, tables, "offer_pages", *rows)
        snapshot = jobs.incremental_stream_offer_ingest(spark, tables, RUN, state)
        whole = jobs.load_listings(spark, tables, RUN)
        assert sorted(map(repr, snapshot.collect())) == sorted(map(repr, whole.collect()))
        prices.append({r.source_id: int(r.price_original) for r in snapshot.collect()})
    assert prices == [{"1": 50, "2": 60, "8": 3}, {"1": 50, "2": 60, "8": 3, "5": 20, "7": 1}, {"1": 10, "2": 3, "8": 3, "5": 70, "7": 1}]

    before = sinks.current(spark, f"{state}/CURRENT")
    jobs.incremental_stream_offer_ingest(spark, tables, RUN, state)
    assert sinks.current(spark, f"{state}/CURRENT") == before  # nothing arrived


def test_late_probes_and_answers(spark, tables):
    land(spark, tables, "listings", listing("3", address_raw="Bogzor 4"), listing("4", title=None))
    hit = [{"lat": "41.2", "lon": "69.1", "display_name": "Bogzor 4, Tashkent", "address": {}}]
    state = sinks.new_path(spark, "streams", "late")
    gone, located = [], []
    for attempt, status, answer in ((2, 404, "[]"), (1, 200, json.dumps(hit))):
        land(spark, tables, "liveness_probes", ("r", "1", attempt, DAY, status), ("r", str(attempt), 3, DAY, 404))
        land(spark, tables, "geocoder_responses", ("Bogzor 4, Tashkent, Uzbekistan", DAY - timedelta(days=len(gone)), 200, answer))
        probed = jobs.stream_probe_deactivation(spark, tables, RUN, f"{state}/probes")
        gone.append({r.source_id for r in probed.where("status = 'inactive'").collect()})
        answered = jobs.stream_geocoder_apply(spark, tables, RUN, f"{state}/answers").collect()
        located.append({r.id: r.geocode_status for r in answered if r.geocode_status})
    assert gone == [{"1", "2"}, {"2"}]  # the earlier attempt, which arrived later, found offer 1 alive
    assert located == [{"id-3": "not_found", "id-4": "not_found"}, {"id-3": "geocoded", "id-4": "not_found"}]


def test_hourly_counts_of_a_growing_table(spark, tables):
    state = sinks.new_path(spark, "streams", "hourly")
    for offers in ({1: 5}, {2: 5, 3: 5}):
        land(spark, tables, "offer_pages", page("spring", 1, offers))
        counts = jobs.stream_hourly_offer_counts(spark, tables, state).first()
    assert (counts["rows"], counts.ok_pages, counts.offers, counts.late_rows) == (2, 2, 3, 2)
