"""Metro-station exports → the station dimension.

An export is a JSON object with an ``elements`` list. A valid element is a ``node`` whose tags
carry a non-blank name and whose id, lon and lat read as numbers. Exports apply in ``fetch_seq``
order and elements in list order; the last valid version of a station wins and stations are
never deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.functions import json as J
from kvartal.functions.numbers import read_int_text
from kvartal.functions.text import strip_ws
from kvartal.operators.geocode import read_number

_LONG_MIN, _LONG_MAX = -9.223372036854776e18, 9.223372036854776e18


def read_integer(v: Column) -> Column:
    """An integer, a number cut toward zero, or integer text, as a bigint."""
    d = J.as_double(v)
    return (F.when(J.kind(v) == "integer", F.try_variant_get(v, "$", "bigint"))
            .when(J.is_number(v) & (d > _LONG_MIN) & (d < _LONG_MAX), d.try_cast("bigint"))
            .when(J.is_string(v), read_int_text(J.as_string(v))))


def extract_stations(responses: DataFrame) -> DataFrame:
    """Valid station nodes of every export, with their place in the element list."""
    elements = J.as_array(J.get(J.parse(F.col("body")), "elements"))
    e = F.col("e")
    tags = J.get(e, "tags")
    name = J.as_string(J.get(tags, "name"))
    sid, lon, lat = read_integer(J.get(e, "id")), read_number(J.get(e, "lon")), read_number(J.get(e, "lat"))
    valid = (J.is_object(e) & F.coalesce(J.as_string(J.get(e, "type")) == "node", F.lit(False)) & J.is_object(tags)
             & F.coalesce(strip_ws(name) != "", F.lit(False)) & sid.isNotNull() & lon.isNotNull() & lat.isNotNull())
    return (responses.select("fetch_seq", F.posexplode(elements).alias("pos", "e"))
            .where(valid)
            .select("fetch_seq", F.col("pos").cast("int").alias("pos"), sid.alias("station_id"),
                    strip_ws(name).alias("name"), lon.alias("lon"), lat.alias("lat")))


def dedupe_stations(extracted: DataFrame) -> DataFrame:
    """Last valid element per (export, station id)."""
    last = F.max_by(F.struct("name", "lon", "lat"), F.col("pos")).alias("s")
    return (extracted.groupBy("fetch_seq", "station_id").agg(last)
            .select("fetch_seq", "station_id", "s.name", "s.lon", "s.lat"))


def ingest_stations(extracted: DataFrame) -> DataFrame:
    """The station dimension: last valid version of each station over all exports."""
    last = F.max_by(F.struct("name", "lon", "lat"), F.struct("fetch_seq", "pos")).alias("s")
    return (extracted.groupBy("station_id").agg(last)
            .select("station_id", "s.name", "s.lon", "s.lat"))


def upsert_latest_export(responses: DataFrame) -> DataFrame:
    """Merge the newest export into the dimension built from all earlier ones."""
    latest_seq = responses.select(F.max("fetch_seq")).scalar()
    extracted = extract_stations(responses)
    existing = ingest_stations(extracted.where(F.col("fetch_seq") < latest_seq)).select(
        "station_id", *[F.col(c).alias("o_" + c) for c in ("name", "lon", "lat")], F.lit(True).alias("_old"))
    batch = dedupe_stations(extracted.where(F.col("fetch_seq") == latest_seq)).select(
        "station_id", *[F.col(c).alias("b_" + c) for c in ("name", "lon", "lat")], F.lit(True).alias("_new"))
    j = existing.join(batch, "station_id", "full_outer")
    new, old = F.coalesce(F.col("_new"), F.lit(False)), F.coalesce(F.col("_old"), F.lit(False))
    return j.select(
        "station_id",
        *[F.when(new, F.col("b_" + c)).otherwise(F.col("o_" + c)).alias(c) for c in ("name", "lon", "lat")],
        F.when(new & old, F.lit("update")).when(new, F.lit("insert")).otherwise(F.lit("keep")).alias("change"),
    )
