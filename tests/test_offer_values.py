"""Offer addresses and parameter values of any depth, on rows made up for these tests."""

import json
from datetime import datetime, timezone
from urllib.parse import urljoin

from pyspark.sql import functions as F

from kvartal import jobs
from kvartal.operators import offers
from kvartal.sources.tables import OFFER_PAGES

T0 = datetime(2026, 1, 1, tzinfo=timezone.utc)


def _fields(spark, body):
    pages = spark.createDataFrame([("c", 1, T0, T0, 200, json.dumps({"data": body}))], OFFER_PAGES)
    return offers.with_nested_values(offers.landed_offers(pages, offers.offer_fields, "id", "url", "params", "nested")).orderBy("pos").collect()


def test_relative_urls_with_any_number_of_dots(spark):
    refs = ["/a/b/c/d/e/f/g/../../../../../../x", "a/./././././b?q=/../c", "/../../up", "/a/..", "/a/b/.", "..", "", "?p=1",
            "#top", "//host/p", "https://other/x/../y", "/a/.hidden/..b/c", "plain.html"]
    got = spark.createDataFrame([(r,) for r in refs], "r string").select(offers.resolve_relative_url(F.col("r"))).collect()
    assert [g[0] for g in got] == [urljoin(offers.SITE_ROOT, r) for r in refs]


def test_which_address_counts(spark):
    cases = [({"url": "", "full_url": "", "relative_url": "/r"}, ""), ({"url": 0, "relative_url": "/r"}, offers.SITE_ROOT + "/r"),
             ({"url": [], "full_url": 5, "relative_url": "/r"}, None), ({"url": 7, "full_url": "f"}, None),
             ({"url": None, "full_url": None, "relative_url": "r"}, offers.SITE_ROOT + "/r"), ({"url": {}, "full_url": "f"}, "f"),
             ({"relative_url": 3}, None), ({"url": 0.0, "full_url": "f"}, "f"), ({"url": False, "full_url": "f"}, "f")]
    assert [r.url for r in _fields(spark, [c for c, _ in cases])] == [u for _, u in cases]


def test_parameter_values_of_any_depth(spark):
    six = "deep"
    for _ in range(6):
        six = {"label": [six, None, ""]}
    values = [{"label": [{"label": "x"}, {"value": "y"}]}, six, [1, 2.0, True, 10**20], {"label": None, "value": "v"}, 3.0, 12, None]
    texts = ["x, y", "deep", "1, 2.0, True, 100000000000000000000", None, "3.0", "12", None]
    together, *alone = _fields(spark, [{"params": [{"name": "p", "value": v} for v in values]}, *[{"params": [{"key": "k", "value": v}]} for v in values]])
    assert [p.value for p in together.params] == texts
    assert [r.params[0].value for r in alone] == texts


def test_any_valid_json_counts(spark, tmp_path):
    depth = 900  # lists in lists, made up to be deeper than Python's usual limit on recursion
    deep = "[" * depth + '"bottom"' + "]" * depth
    bodies = ['{"data": [{"id": 1, "id": 2, "url": "u", "title": "t"}]}',
              '{"data": [{"id": 3, "url": "u", "title": "t", "params": [{"name": "p", "value": %s}]}]}' % deep]
    rows = [("c", i + 1, T0, T0, 200, body) for i, body in enumerate(bodies)]
    spark.createDataFrame(rows, OFFER_PAGES).write.parquet(f"{tmp_path}/offer_pages.parquet")
    assert {r.id for r in jobs.resolve_offer_identity(spark, str(tmp_path)).collect()} == {2, 3}
    assert [r.value for r in jobs.flatten_offer_params(spark, str(tmp_path)).collect()] == ["bottom"]


def test_lists_of_texts_need_no_python(spark):
    values = [["Balkon", "", "Lift", None], [], [None]]
    pages = spark.createDataFrame([("c", 1, T0, T0, 200, json.dumps({"data": [{"params": [{"name": "p", "value": v} for v in values]}]}))], OFFER_PAGES)
    [row] = offers.landed_offers(pages, offers.offer_fields, "params", "nested").collect()
    assert row.nested is None
    assert [p.value for p in row.params] == ["Balkon, Lift", "", ""]
