"""Whole refresh runs over a handful of landed rows made up for these tests, with results worked out by hand."""

import json
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from kvartal import jobs
from kvartal.plans.refresh import RefreshRun
from kvartal.sources import sinks
from kvartal.sources.tables import LISTING_COLUMNS, SCHEMAS

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
FIRST, SECOND = datetime(2026, 2, 1, tzinfo=timezone.utc), datetime(2026, 3, 1, tzinfo=timezone.utc)


def _listing(source_id, **values):
    row = {"id": f"id-{source_id}", "source": "olx", "source_id": source_id, "title": f"home {source_id}", "status": "active",
           "price_original": Decimal(1), "created_at": T0, "updated_at": T0} | values
    return tuple(row.get(c) for c in LISTING_COLUMNS)


def _page(crawl, offers):
    return (crawl, 1, T0, T0, 200, json.dumps({"data": offers}))


def _land(spark, folder, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


@pytest.fixture
def landed(spark, tmp_path):
    hit = [{"lat": "41.31", "lon": "69.25", "display_name": "Bogishamol 9, Tashkent", "address": {"suburb": "Yunusobod tumani", "country_code": "uz"}}]
    station = {"type": "node", "id": 5, "lat": 41.32, "lon": 69.25, "tags": {"name": "Bekat"}}
    _land(spark, tmp_path,
          listings=[_listing("1"), _listing("2"), _listing("3", location=(69.25, 41.32)), _listing("4", source="other")],
          offer_pages=[_page("c1", [{"id": 1, "url": "u", "title": "new name", "price": {"value": 10, "currency": "USD"}},
                                    {"id": 9, "url": "u", "title": "nine", "params": [{"name": "Расположение", "value": "Bogishamol 9"}]}])],
          crawl_runs=[("c1", T0, "u", None, 5, "house", "active", 12000.0)],
          liveness_probes=[("r", "2", 1, T0, 404), ("r", "3", 1, T0, 200)],
          geocoder_responses=[("Bogishamol 9, Tashkent, Uzbekistan", T0, 200, json.dumps(hit)), ("home 1, Tashkent, Uzbekistan", T0, 200, "[]")],
          station_responses=[(1, T0, json.dumps({"elements": [station]}))])
    return str(tmp_path)


def _rows(snapshot):
    return {r.source_id: r for r in snapshot.collect()}


def test_steps_runs_and_publishing(spark, landed, monkeypatch):
    published = sinks.new_path(spark, "published")
    first = RefreshRun(spark, landed, FIRST, published=published)
    rows = _rows(first.run())
    assert sorted(rows) == ["1", "2", "3", "4", "9"]
    one, two, three, other, nine = (rows[k] for k in "12349")
    assert (one.title, one.price_original, one.price_uzs_normalized, one.geocode_status) == ("home 1", 10, 120000, "not_found")
    assert (two.status, two.price_original, three.status, three.nearest_metro_meters) == ("inactive", 1, "active", 0)
    assert other.updated_at == T0.replace(tzinfo=None) and two.updated_at == FIRST.replace(tzinfo=None)
    assert (nine.location.lon, nine.location.lat, nine.district, nine.geocode_status) == (69.25, 41.31, "Yunusobod tumani", "geocoded")
    assert abs(nine.nearest_metro_meters - 1112) <= 2  # a hundredth of a degree of latitude
    counts = {"rows_loaded": 2, "stations_fetched": 1, "rows_upserted": 2, "active_ids_checked": 4, "rows_deactivated": 1,
              "listings_checked": 2, "rows_geocoded": 1, "rows_marked_not_found": 1, "rows_updated": 2}
    assert first.summary().first().asDict() == counts

    # New inputs start a new run, which goes on from the first one's snapshot.
    _land(spark, landed, offer_pages=[_page("c2", [{"id": 9, "url": "u", "title": "nine", "price": 7}])],
          crawl_runs=[("c2", SECOND, "u", None, 5, "house", "active", 12000.0)])
    before = sinks.current(spark, f"{published}/CURRENT")
    second = RefreshRun(spark, landed, SECOND, published=published)
    assert second.run_id != first.run_id

    # Stopped before it publishes, the run leaves the old snapshot in place.
    with monkeypatch.context() as stopped:
        stopped.setattr(sinks, "publish", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError, match="stopped"):
            second.run()
    assert sinks.current(spark, f"{published}/CURRENT") == before

    # Restarted, it finishes from its written steps and reads no page.
    monkeypatch.setattr("kvartal.plans.refresh.stored_batch", lambda _: pytest.fail("ingested again"))
    later = _rows(jobs.refresh_listings(spark, landed, SECOND, published))
    assert later["9"].id == nine.id and later["9"].created_at == nine.created_at and later["9"].price_original == 7
    after = sinks.current(spark, f"{published}/CURRENT")
    assert after != before

    # Restarting a finished run doesn't bring its older snapshot back.
    RefreshRun(spark, landed, FIRST, run_id=first.run_id, published=published).run()
    assert sinks.current(spark, f"{published}/CURRENT") == after
