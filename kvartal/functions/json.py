"""Helpers over ``VARIANT`` values parsed from landed JSON.

An untyped ``try_variant_get`` gives SQL NULL for an absent key and a variant null for a key
holding JSON ``null``; these helpers keep that distinction, which the marketplace rules depend on.
Typed gets coerce between kinds ("12" reads as 12), so values are only read with a type after
their kind has been checked.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, StringType, VariantVal

from kvartal.functions.numbers import python_float_text
from kvartal.functions.text import let


def parse(text: Column) -> Column:
    """Parse JSON text to a variant; NULL when it is not valid JSON."""
    return F.try_parse_json(text)


def key_path(key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def get(v: Column, key: str) -> Column:
    """Value under ``key`` of an object; SQL NULL when ``v`` is not an object or lacks the key."""
    return F.try_variant_get(v, key_path(key), "variant")


def _all_variant(names: list[str]) -> str:
    return f"struct<{','.join(f'{n}:variant' for n in names)}>"


def fields(v: Column, names: list[str]) -> Column:
    """Several keys of an object at once, each as by :func:`get`; SQL NULL when ``v`` is not an object."""
    return F.try_variant_get(v, "$", _all_variant(names))


def list_of_fields(v: Column, names: list[str]) -> Column:
    """:func:`fields` of each item of a list; SQL NULL when ``v`` is not a list."""
    return F.try_variant_get(v, "$", f"array<{_all_variant(names)}>")


def kind(v: Column) -> Column:
    """JSON kind of a variant: object, array, string, integer, number (any other), boolean or null (SQL NULL if absent)."""
    return let(F.schema_of_variant(v), lambda s: (
        F.when(s.startswith("OBJECT"), F.lit("object"))
        .when(s.startswith("ARRAY"), F.lit("array"))
        .when(s == "STRING", F.lit("string"))
        .when(s == "BOOLEAN", F.lit("boolean"))
        .when(s == "VOID", F.lit("null"))
        .when(_is_integer(s), F.lit("integer"))
        .when(s.isNotNull(), F.lit("number"))))


def by_kind(v: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of a value and its kind, each worked out once; SQL NULL for an absent value."""
    return let(F.struct(v.alias("v"), kind(v).alias("kind")), lambda e: use(e["v"], e["kind"]))


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "STRING", F.lit(False))


def is_json_null(v: Column) -> Column:
    """True only for a present JSON null (not for an absent key)."""
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_present(v: Column) -> Column:
    return v.isNotNull()


def _is_integer(s: Column) -> Column:
    # JSON integers that overflow a long arrive as DECIMAL(p,0) with p >= 19; smaller decimals
    # always come from literals written with a fraction or exponent.
    return s.isin("TINYINT", "SMALLINT", "INT", "BIGINT") | s.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def is_number(v: Column) -> Column:
    return F.coalesce(kind(v).isin("integer", "number"), F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v) == "BOOLEAN", F.lit(False))


def as_string(v: Column) -> Column:
    """The text of a JSON string, NULL for every other kind (strings alone can be read as binary)."""
    return F.try_variant_get(v, "$", "binary").cast("string")


def as_double(v: Column) -> Column:
    """A JSON number as a double, NULL for every other kind."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


def as_array(v: Column) -> Column:
    """A JSON list as ``array<variant>``, NULL for every other kind."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """A JSON object as ``map<string, variant>``, NULL for every other kind."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def scalar_text(v: Column, kind_of_v: Column) -> Column:
    """Display text of a JSON scalar: strings as is, integers as digits, other numbers in
    shortest round-trip form ('.0' when whole), booleans as True/False; NULL for null."""
    return (
        F.when(kind_of_v == "string", F.try_variant_get(v, "$", "string"))
        .when(kind_of_v == "boolean", F.when(F.try_variant_get(v, "$", "boolean"), F.lit("True")).otherwise(F.lit("False")))
        .when(kind_of_v == "integer", F.try_variant_get(v, "$", "decimal(38,0)").cast("string"))
        .when(kind_of_v == "number", python_float_text(F.try_variant_get(v, "$", "double")))
    )


def shown_value(v: Column) -> Column:
    """What a parameter value shows: an object's ``label`` if present, else its ``value``, else itself."""
    return F.coalesce(get(v, "label"), get(v, "value"), v)


def shown_text(value: Column) -> Column:
    """What a parameter value shows, as ``text``; ``nested`` marks values that need :func:`nested_texts` instead."""
    def of(text: Column, nested: Column) -> Column:
        return F.struct(text.alias("text"), nested.alias("nested"))

    def other(v: Column, kind_of_v: Column) -> Column:
        texts = is_text_list(v)
        return (F.when(kind_of_v == "array", of(F.when(texts, text_list(v)), ~texts))
                .otherwise(of(scalar_text(v, kind_of_v), F.coalesce(kind_of_v == "object", F.lit(False)))))

    def text_or(v: Column, otherwise: Callable[[Column], Column]) -> Column:
        return let(as_string(v), lambda text: F.when(text.isNotNull(), of(text, F.lit(False))).otherwise(otherwise(v)))

    return text_or(value, lambda v: let(shown_value(v), lambda shown: text_or(shown, lambda s: by_kind(s, other))))


def is_text_list(v: Column) -> Column:
    """True for a list that holds nothing but strings and nulls."""
    return F.coalesce(F.schema_of_variant(v).isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(False))


def text_list(v: Column) -> Column:
    """Display text of a list of strings: the non-empty ones, joined with ', '."""
    return F.array_join(F.array_remove(F.try_variant_get(v, "$", "array<string>"), ""), ", ")


def display_text(value: object) -> str | None:
    """Display text of a parsed JSON value of any depth, by the rules of :func:`scalar_text`.

    An object shows its label if present, else its value, else itself as JSON; a list shows the
    non-empty texts of its items, joined with ', '; null has no text.
    """
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, dict):
        shown = [value[key] for key in ("label", "value") if key in value]
        return display_text(shown[0]) if shown else json.dumps(value, ensure_ascii=False, separators=(",", ":"), default=float)
    if isinstance(value, list):
        return ", ".join(filter(None, map(display_text, value)))
    if isinstance(value, Decimal):  # how variants hold numbers with a fraction, and integers beyond 64 bits
        return str(int(value)) if value == value.to_integral_value() and abs(value) >= 10**18 else str(float(value))
    return str(value)


@arrow_udf(ArrayType(StringType()))
def nested_texts(params: pa.Array) -> pa.Array:
    """Display texts of the ``value`` of each parameter in a list; NULL for NULL.

    Meant for the few lists with nested values: native expressions can't follow any depth. A few hundred
    lists are held as Python objects at a time, however many come in a batch.
    """
    def texts(variant: dict | None) -> list[str | None] | None:
        items = variant and VariantVal(variant["value"], variant["metadata"]).toPython()
        return items and [display_text(i.get("value")) if isinstance(i, dict) else None for i in items]

    # The JSON parser takes up to 1,000 levels, at each of which reading a variant calls a few functions.
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 20_000))
    parts = [pa.array([texts(v) for v in params.slice(at, 500).to_pylist()], pa.list_(pa.string())) for at in range(0, len(params), 500)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.string()))
