"""Landed marketplace pages → validated, de-duplicated offers.

A page fetch lands as one ``offer_pages`` row whose body is the marketplace JSON
``{data: [offer, ...], metadata}``. Offers are polymorphic (ids as numbers or text, three URL
fields, many price shapes, parameters with nested values), so every field is read from the
parsed ``VARIANT`` with kind checks rather than typed casts.

The crawl cut-off replays the page-by-page stop rule of a sequential crawler as set logic:
a page stops the crawl when it is missing, failed, empty, holds an invalid offer or adds no new
id, and the stop page is the minimum of those pages, so no crawl is ever walked in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.functions import json as J
from kvartal.functions.numbers import parse_float_text
from kvartal.functions.text import let
from kvartal.operators.common import is_2xx, spread
from kvartal.sources.sinks import new_path, write_table

# Marketplace site root that relative offer URLs resolve against.
SITE_ROOT = "https://www.olx.uz"
# Parameter whose value stands in for a missing price.
PRICE_PARAM = "Цена"
# Page limit of a crawl that has no settings row.
DEFAULT_MAX_PAGES = 1


# ---------------------------------------------------------------- pages
#
# A body is parsed once, where it is read, and goes no further: its offers are written with the
# fetch they came from. Which fetch of a page counts is then decided on narrow columns.

#: What is known of a fetch, on each of its rows.
FETCH = ["crawl_id", "page", "fetched_at", "http_status", "fetch", "digest", "state", "n_offers", "pos"]


def parse_pages(offer_pages: DataFrame, batch: int = 0) -> DataFrame:
    """One row per element of the ``data`` list of every fetch; a fetch without any has one row with a NULL ``pos``.

    ``state`` is 'failed' (a status outside 2xx, or a body that is not an object with a ``data``
    list), 'empty' (an empty list) or 'ok'. ``fetch`` names the fetch among those of all batches, once
    the rows are written; equal fetches have equal digests.
    """
    data = F.when(is_2xx(F.col("http_status")), F.try_variant_get(J.parse(F.col("body")), J.key_path("data"), "array<variant>"))
    fetches = spread(offer_pages, "crawl_id", "page").select(
        "crawl_id", "page", "fetched_at", "http_status",
        F.struct(F.lit(batch).alias("batch"), F.monotonically_increasing_id().alias("row")).alias("fetch"),
        F.xxhash64("http_status", "body").alias("digest"), data.alias("data"))
    size = F.coalesce(F.size("data"), F.lit(-1))
    state = F.when(size > 0, F.lit("ok")).when(size == 0, F.lit("empty")).otherwise(F.lit("failed"))
    return fetches.select(*FETCH[:6], state.alias("state"), F.greatest(size, F.lit(0)).alias("n_offers"),
                          F.posexplode_outer("data").alias("pos", "offer"))


def latest_pages(parsed: DataFrame) -> DataFrame:
    """One row per (crawl_id, page): its latest fetch. Fetches that differ and share that time make the page 'failed'."""
    rows = parsed.where("pos is null or pos = 0").groupBy("crawl_id", "page").agg(
        F.max(F.struct("fetched_at", "digest", "fetch", "http_status", "state", "n_offers")).alias("hi"),
        F.max(F.struct("fetched_at", F.bitwise_not("digest").alias("inverse"))).alias("lo"))
    tied = F.col("hi.digest") != F.bitwise_not("lo.inverse")
    return rows.select("crawl_id", "page", "hi.fetched_at", "hi.http_status", "hi.fetch",
                       F.when(tied, F.lit("failed")).otherwise(F.col("hi.state")).alias("state"),
                       F.when(tied, F.lit(0)).otherwise(F.col("hi.n_offers")).alias("n_offers"))


def offers_of(parsed: DataFrame, pages: DataFrame) -> DataFrame:
    """The offers that came with the given pages."""
    return parsed.where("pos is not null").join(pages.where("state = 'ok'").select("fetch"), "fetch", "left_semi")


def landed_offers(offer_pages: DataFrame, fields: Callable[[DataFrame], DataFrame], *columns: str) -> DataFrame:
    """Offers of the latest fetch of every page: crawl_id, page, fetched_at, pos and ``columns``, which ``fields`` adds."""
    rows = fields(parse_pages(offer_pages)).select(*FETCH, *columns)
    parsed = write_table(rows, new_path(offer_pages.sparkSession, "parsed"))
    return offers_of(parsed, latest_pages(parsed)).select("crawl_id", "page", "fetched_at", "pos", *columns)


# ---------------------------------------------------------------- per-offer fields
#
# Offer rules read the same sub-values many times. They are staged as columns in a few narrow
# projections, so every rule works on column references: expression trees stay small, no
# lambda nests inside another, and each value is extracted from the variant once.

def _whole_number(raw: Column) -> Column:
    """Integer from a JSON integer, a number without fraction, or sign-and-digits text."""
    def whole(v: Column, kind: Column) -> Column:
        text, fraction = F.try_variant_get(v, "$", "string"), F.try_variant_get(v, "$", "double") % 1
        return (F.when((kind == "integer") | (kind == "number") & (fraction == 0), F.try_variant_get(v, "$", "bigint"))
                .when((kind == "string") & text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")))

    def read(text: Column) -> Column:
        # Whole numbers and such texts read alike.
        return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("bigint")).otherwise(J.by_kind(raw, whole))

    return let(F.try_variant_get(raw, "$", "string"), read)


def _remove_dot_segments(path: Column) -> Column:
    """An absolute path, with its query if any, without its "." and ".." segments."""
    plain, rest = F.regexp_extract(path, r"^/([^?#]*)", 1), F.regexp_extract(path, r"(?s)([?#].*)?$", 1)
    segments = F.when(plain.rlike(r"(^|/)\.\.?$"), F.concat(plain, F.lit("/"))).otherwise(plain)
    left = F.aggregate(
        F.split(segments, "/"), F.array().cast("array<string>"),
        lambda done, s: F.when(s == ".", done)
        .when(s == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0))))
        .otherwise(F.array_append(done, s)))
    return F.when(path.rlike(r"/\.\.?([/?#]|$)"), F.concat(F.lit("/"), F.array_join(left, "/"), rest)).otherwise(path)


def resolve_relative_url(rel: Column, root: str = SITE_ROOT) -> Column:
    """Resolve a relative reference against the site root (absolute and scheme-relative
    references, absolute paths, relative paths, bare queries and fragments)."""
    return let(rel, lambda r: _resolved(r, root))


def _resolved(rel: Column, root: str) -> Column:
    path = F.when(rel.startswith("/"), rel).otherwise(F.concat(F.lit("/"), rel))
    return (
        F.when(rel.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), rel)
        .when(rel.startswith("//"), F.concat(F.lit("https:"), rel))
        .when((rel == "") | rel.startswith("?") | rel.startswith("#"), F.concat(F.lit(root), rel))
        .otherwise(F.concat(F.lit(root), _remove_dot_segments(path)))
    )


def _coerce_amount(value: Column) -> Column:
    """A raw amount as a double: numbers as is, booleans as 1/0, text parsed leniently."""
    other = J.by_kind(value, lambda v, kind: (
        F.when(kind.isin("integer", "number"), F.try_variant_get(v, "$", "double"))
        .when(kind == "boolean", F.try_variant_get(v, "$", "boolean").cast("double"))))
    return let(J.as_string(value), lambda text: F.when(text.isNotNull(), parse_float_text(text)).otherwise(other))


#: Fields of an offer, its price and its parameters that rules read, taken in one pass each.
OFFER_FIELDS = ["id", "sku", "url", "full_url", "relative_url", "title", "price", "params"]
PRICE_FIELDS = ["value", "amount", "price", "currency", "arrange"]
NESTED_PRICE_FIELDS = ["value", "label", "currency"]


def shown_params(params: Column) -> Column:
    """Each parameter's name and what its value shows (see :func:`J.shown_text`), with the value itself if it is a price."""
    def param(e: Column) -> Column:
        return let(J.as_string(F.coalesce(e["name"], e["key"])), lambda name: F.struct(
            e.isNull().alias("odd"), name.alias("name"), (e["name"].isNotNull() & name.eqNullSafe(PRICE_PARAM)).alias("is_price"),
            F.when(name == PRICE_PARAM, e["value"]).alias("value"), J.shown_text(e["value"]).alias("shown")))

    return F.transform(params, param)


def with_nested_values(offers: DataFrame) -> DataFrame:
    """Fill in the texts of nested parameter values. Only the few offers that have some (``nested``) take this way."""
    texts = offers.where("nested is not null").withColumn("_texts", J.nested_texts("nested"))
    filled = texts.withColumn("params", F.transform("params", lambda p, i: F.struct(
        p["name"].alias("name"), F.get("_texts", i).alias("value"))))
    return offers.where("nested is null").drop("nested").unionByName(filled.drop("nested", "_texts"))


def offer_fields(df: DataFrame) -> DataFrame:
    """Add identity, price (with the 'Цена' fallback), parameters and a reject reason to rows
    holding an ``offer`` variant.

    Adds: id, url, title, price_value, price_currency (from ``price`` alone), fb_value,
    fb_currency, price_source (with the fallback), params, nested (see :func:`with_nested_values`),
    reason. Those that the caller drops aren't computed.
    """
    c = F.col
    s1 = df.withColumn("_o", J.fields(c("offer"), OFFER_FIELDS))
    s2 = s1.select(
        "*",
        c("_o").isNotNull().alias("_obj"),
        F.coalesce("_o.id", "_o.sku").alias("_id_raw"), c("_o.url").alias("_u"), c("_o.full_url").alias("_fu"),
        c("_o.price").alias("_p"), J.fields(c("_o.price"), PRICE_FIELDS).alias("_po"),
        shown_params(J.list_of_fields(c("_o.params"), ["name", "key", "value"])).alias("_params"),
    )
    s3 = s2.select(
        "*",
        F.when(c("_po").isNotNull(), F.lit("object")).otherwise(J.kind(c("_p"))).alias("_pk"),
        F.coalesce("_po.value", "_po.amount", "_po.price").alias("_p_raw"),
        F.get(F.filter(c("_params"), lambda e: e["is_price"]), F.lit(0)).alias("_hit"),
    )
    s4 = s3.select(
        "*",
        J.fields(c("_p_raw"), NESTED_PRICE_FIELDS).alias("_pn"), J.fields(c("_hit.value"), NESTED_PRICE_FIELDS).alias("_hn"),
        F.coalesce(F.try_variant_get(F.when(J.is_boolean(c("_po.arrange")), c("_po.arrange")), "$", "boolean"), F.lit(False)).alias("_arranged"))
    as_obj = (c("_pk") == "object") & ~c("_arranged")
    source = (F.when(c("_pk").isin("integer", "number", "string", "boolean"), c("_p"))
              .when(as_obj, F.when(c("_pn").isNotNull(), F.coalesce("_pn.value", "_pn.label")).otherwise(c("_p_raw"))))
    found = c("_hit").isNotNull()
    s5 = s4.select(
        "*",
        source.alias("_p_src"), F.when(as_obj, F.coalesce("_pn.currency", "_po.currency")).alias("_cur_v"),
        F.when(c("_hn").isNotNull(), F.coalesce("_hn.value", "_hn.label")).otherwise(c("_hit.value")).alias("_h_src"),
        (c("_p").isNotNull() & (c("_pk") != "null")).alias("_has_price"), found.alias("_found"))

    # An empty value of any kind gives way to full_url; only a missing one lets relative_url in.
    empty = c("_u").isNull() | F.to_json(c("_u")).rlike(r'^(null|""|false|-?0(\.0*)?(E.*)?|\[\]|\{\})$')
    other_url = J.by_kind(F.when(empty, c("_fu")).otherwise(c("_u")), lambda v, kind: (
        F.when(kind.isNull() | (kind == "null"), resolve_relative_url(J.as_string(c("_o.relative_url"))))
        .when(kind == "string", F.try_variant_get(v, "$", "string"))))
    url = let(J.as_string(c("_u")), lambda text: F.when(text != "", text).otherwise(other_url))
    s6 = s5.select(
        "*",
        _whole_number(c("_id_raw")).alias("id"), url.alias("url"), J.as_string(c("_o.title")).alias("title"),
        _coerce_amount(c("_p_src")).alias("price_value"),
        F.when(c("_has_price"), c("_cur_v")).when(c("_found"), c("_hn.currency")).alias("_used_cur"))
    cur_ok = c("_used_cur").isNull() | F.is_variant_null("_used_cur") | J.as_string(c("_used_cur")).isNotNull()
    params_ok = c("_o.params").isNull() | F.coalesce(F.forall(c("_params"), lambda e: ~e["odd"] & e["name"].isNotNull()), F.lit(False))
    reason = (
        F.when(~c("_obj"), F.lit("not_an_object"))
        .when(c("id").isNull(), F.lit("bad_id"))
        .when(c("url").isNull(), F.lit("bad_url"))
        .when(c("title").isNull(), F.lit("bad_title"))
        .when(c("_has_price") & (c("_pk") == "array"), F.lit("price_is_list"))
        .when(~cur_ok, F.lit("bad_currency"))
        .when(~params_ok, F.lit("bad_params"))
    )
    nested = F.exists(c("_params"), lambda e: e["shown"]["nested"])
    return s6.select(
        *df.columns, "id", "url", "title", "price_value",
        J.as_string(c("_cur_v")).alias("price_currency"),
        F.when(c("_has_price"), c("price_value")).when(c("_found"), _coerce_amount(c("_h_src"))).alias("fb_value"),
        J.as_string(c("_used_cur")).alias("fb_currency"),
        F.when(c("_has_price"), F.lit("price")).when(c("_found"), F.lit("param")).otherwise(F.lit("none")).alias("price_source"),
        F.transform(c("_params"), lambda e: F.struct(e["name"].alias("name"), e["shown"]["text"].alias("value"))).alias("params"),
        F.when(nested, c("_o.params")).alias("nested"),
        reason.alias("reason"),
    )


def with_identity(exploded: DataFrame) -> DataFrame:
    """Exploded offers with their integer id (a small projection, for jobs that need only ids)."""
    return exploded.withColumn("_id_raw", F.coalesce(J.get(F.col("offer"), "id"), J.get(F.col("offer"), "sku"))) \
        .withColumn("id", _whole_number(F.col("_id_raw"))).drop("_id_raw")


def validate_offers(offers: DataFrame) -> DataFrame:
    """Offers with ``page_valid``: no offer of their page has a reason to be rejected."""
    pages = offers.groupBy("crawl_id", "page").agg(F.bool_and(F.col("reason").isNull()).alias("page_valid"))
    return offers.join(pages, ["crawl_id", "page"]).withColumn("valid", F.col("reason").isNull())


# ---------------------------------------------------------------- de-duplication and cut-off

def dedupe_offers(offers_with_id: DataFrame) -> DataFrame:
    """First sighting (smallest page, pos) of each id within each crawl."""
    first = (offers_with_id.where(F.col("id").isNotNull())
             .groupBy("crawl_id", "id").agg(F.min(F.struct("page", "pos")).alias("f")))
    return first.select("crawl_id", "id", F.col("f.page").alias("page"), F.col("f.pos").alias("pos"))


def crawl_cutoff(pages: DataFrame, page_valid: DataFrame, first_sightings: DataFrame,
                 crawl_runs: DataFrame) -> DataFrame:
    """Per crawl: the stop page (first missing/failed/empty/invalid/no-new-id page) and page limit.

    The first missing page is found without ordering a crawl's pages: it is 1 when page 1 did not
    land, else the smallest p + 1 whose successor did not land (an equi-join on (crawl, page)).
    """
    landed = pages.select("crawl_id", "page").where(F.col("page") >= 1)
    succ = landed.select("crawl_id", (F.col("page") - 1).alias("page"), F.lit(True).alias("has_next"))
    gaps = (landed.join(succ, ["crawl_id", "page"], "left")
            .where(F.col("has_next").isNull())
            .groupBy("crawl_id").agg((F.min("page") + 1).alias("first_gap")))
    has_first = landed.where(F.col("page") == 1).select("crawl_id", F.lit(True).alias("has_page_1"))
    new_ids = first_sightings.groupBy("crawl_id", "page").agg(F.count(F.lit(1)).alias("new_ids"))
    bad = (pages.where(F.col("page") >= 1)
           .join(page_valid, ["crawl_id", "page"], "left")
           .join(new_ids, ["crawl_id", "page"], "left")
           .where((F.col("state") != "ok") | ~F.coalesce(F.col("page_valid"), F.lit(True))
                  | (F.coalesce(F.col("new_ids"), F.lit(0)) == 0))
           .groupBy("crawl_id").agg(F.min("page").alias("first_bad")))
    crawls = pages.select("crawl_id").distinct()
    runs = crawl_runs.select("crawl_id", "max_pages")
    return (crawls.join(gaps, "crawl_id", "left").join(has_first, "crawl_id", "left")
            .join(bad, "crawl_id", "left").join(runs, "crawl_id", "left")
            .select("crawl_id",
                    F.least(F.when(F.col("has_page_1").isNull(), F.lit(1)).otherwise(F.col("first_gap")),
                            F.col("first_bad")).alias("stop_page"),
                    F.coalesce(F.col("max_pages"), F.lit(DEFAULT_MAX_PAGES)).alias("max_pages")))


def kept_pages(pages: DataFrame, cutoff: DataFrame) -> DataFrame:
    """Pages before each crawl's stop page and within its page limit."""
    return (pages.join(cutoff, "crawl_id")
            .where((F.col("page") >= 1) & (F.col("page") < F.col("stop_page")) & (F.col("page") <= F.col("max_pages"))))


#: Columns of an ingested offer beside its place.
OFFER = ["id", "url", "title", "fb_value", "fb_currency", "params", "nested", "reason", "rejected"]


def parse_offers(offer_pages: DataFrame, batch: int = 0) -> DataFrame:
    """All that ingesting needs of landed pages; an offer keeps its JSON (``rejected``) only if it is invalid."""
    fields = offer_fields(parse_pages(offer_pages, batch))
    return fields.withColumn("rejected", F.when(F.col("reason").isNotNull(), F.to_json("offer"))).select(
        *FETCH, *OFFER[:-2], F.when(F.col("pos").isNotNull(), F.col("reason")).alias("reason"), "rejected")


def decide(parsed: DataFrame, crawl_runs: DataFrame) -> dict[str, DataFrame]:
    """What ingesting keeps of parsed and written pages: pages, cutoff, kept pages, offers, sightings, rejects."""
    pages = latest_pages(parsed)
    found = offers_of(parsed, pages)
    page_valid = found.groupBy("crawl_id", "page").agg(F.bool_and(F.col("reason").isNull()).alias("page_valid"))
    cutoff = crawl_cutoff(pages, page_valid, dedupe_offers(found), crawl_runs)
    kept = kept_pages(pages, cutoff)
    sightings = offers_of(with_nested_values(parsed), kept)
    payload = F.struct("page", "pos", "fetched_at", "url", "title", F.col("fb_value").alias("price_value"),
                       F.col("fb_currency").alias("price_currency"),
                       F.coalesce("params", F.array().cast("array<struct<name:string,value:string>>")).alias("params"))
    firsts = sightings.groupBy("crawl_id", "id").agg(F.min_by(payload, F.struct("page", "pos")).alias("f"))
    return {"pages": pages, "page_valid": page_valid, "cutoff": cutoff, "kept": kept,
            "offers": firsts.select("crawl_id", "id", "f.*"),
            "sightings": offers_of(parsed, kept).select("crawl_id", "id", "fetched_at"),
            "rejects": found.where("reason is not null").select("crawl_id", "page", "pos", "reason", F.col("rejected").alias("offer_json"))}


def ingest(offer_pages: DataFrame, crawl_runs: DataFrame) -> dict[str, DataFrame]:
    """:func:`decide` over all landed pages. They are parsed and written once; bodies are neither sorted nor shuffled."""
    return decide(write_table(parse_offers(offer_pages), new_path(offer_pages.sparkSession, "parsed")), crawl_runs)
