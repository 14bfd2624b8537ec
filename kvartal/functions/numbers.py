"""Number reading and printing as native column expressions.

* ``parse_separated_number`` reads digits with mixed thousands and decimal marks.
* ``parse_float_text`` reads a decimal float literal the way a lenient price field does.
* ``python_float_text`` / ``plain_float_text`` print a double the way the marketplace
  pipeline turns numbers back into text (shortest round-trip digits).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvartal.functions.text import ascii_digits, let

_PLAIN_NUMBER = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"
#: A number that reads the same by all rules: digits, or two decimals at most after a point.
_CLEAR_NUMBER = r"^[0-9]+(\.[0-9]{1,2})?\z"
#: A float literal that needs no further care.
_PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
_FLOAT_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INF_LITERAL = r"^[+-]?(inf|infinity)$"
_NAN_LITERAL = r"^[+-]?nan$"


def parse_separated_number(text: Column) -> Column:
    """Read a number written with '.'/',' as thousands or decimal marks.

    Only Unicode digits, '.' and ',' are kept. With both marks present the last one is the
    decimal mark and the other kind is dropped. A single mark followed by exactly three digits
    is a thousands mark; otherwise it is the decimal mark. Anything else (a repeated mark, a lone
    mark) is unreadable and gives NULL.
    """
    return let(text, lambda t: F.when(t.rlike(_CLEAR_NUMBER), t.try_cast("double")).otherwise(
        let(ascii_digits(F.regexp_replace(t, r"(?U)[^\d.,]", "")), _read_marks)))


def _read_marks(c: Column) -> Column:
    n_dot = F.length(c) - F.length(F.replace(c, F.lit("."), F.lit("")))
    n_comma = F.length(c) - F.length(F.replace(c, F.lit(","), F.lit("")))
    last_mark = F.regexp_extract(c, r"([.,])[^.,]*$", 1)
    after_single = F.regexp_extract(c, r"[.,]([0-9]*)$", 1)
    no_dot = F.replace(c, F.lit("."), F.lit(""))
    no_comma = F.replace(c, F.lit(","), F.lit(""))
    normalized = (
        F.when((n_dot > 0) & (n_comma > 0),
               F.when(last_mark == ".", no_comma).otherwise(F.replace(no_dot, F.lit(","), F.lit("."))))
        .when(n_dot == 1, F.when(F.length(after_single) == 3, no_dot).otherwise(c))
        .when(n_comma == 1,
              F.when(F.length(after_single) == 3, no_comma).otherwise(F.replace(c, F.lit(","), F.lit("."))))
        .otherwise(c)
    )
    return let(normalized, lambda n: F.when(n.rlike(_PLAIN_NUMBER), n.try_cast("double")))


def parse_float_text(text: Column) -> Column:
    """Read text as a float literal after dropping ASCII spaces and turning ',' into '.'.

    Exponents, ``inf``/``infinity`` and ``nan`` (any case, optional sign) are accepted and surrounding
    white space is ignored; anything else, including hex and type suffixes that a plain cast would
    take, gives NULL.
    """
    plain = F.replace(F.replace(text, F.lit(" "), F.lit("")), F.lit(","), F.lit("."))
    return let(plain, lambda t: F.when(t.rlike(_PLAIN_DECIMAL), t.try_cast("double")).otherwise(
        let(ascii_digits(F.regexp_replace(t, r"(?U)^\s+|\s+$", "")), _float_literal)))


def _float_literal(t: Column) -> Column:
    lt = F.lower(t)
    return (
        F.when(t.rlike(_FLOAT_LITERAL), t.try_cast("double"))
        .when(lt.rlike(_INF_LITERAL),
              F.when(lt.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
        .when(lt.rlike(_NAN_LITERAL), F.lit(float("nan")))
    )


def _with_digits(x: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use`` of the shortest significant digits D and point position P of |x|, so |x| = 0.D x 10^P."""
    def parts(s: Column) -> Column:
        int_part = F.regexp_extract(s, r"^([0-9]+)", 1)
        exp = F.coalesce(F.regexp_extract(s, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
        return F.struct(F.concat(int_part, F.regexp_extract(s, r"^[0-9]+\.([0-9]*)", 1)).alias("all"), (F.length(int_part) + exp).alias("point"))

    def trimmed(p: Column) -> Column:
        led = F.ltrim(p["all"], F.lit("0"))
        return F.struct(F.rtrim(led, F.lit("0")).alias("digits"), (p["point"] - F.length(p["all"]) + F.length(led)).alias("point"))

    return let(let(let(F.abs(x).cast("string"), parts), trimmed), lambda p: use(p["digits"], p["point"]))


def _plain(digits: Column, point: Column) -> Column:
    return (
        F.when(digits == "", F.lit("0.0"))
        .when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= F.length(digits),
              F.concat(digits, F.repeat(F.lit("0"), point - F.length(digits)), F.lit(".0")))
        .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                            F.substring(digits, point + 1, F.length(digits))))
    )


def _special(x: Column) -> Column:
    return (
        F.when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
    )


def _sign(x: Column) -> Column:
    # Spark prints negative zero as "-0.0", so the sign is read from the text.
    return F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))


def _whole_or(x: Column, text: Column) -> Column:
    """``text``, but the digits of whole amounts at once: up to 15 of them are exact."""
    whole = (x >= 1) & (x < 1e15) & (x % 1 == 0)
    return F.when(x.isNull(), F.lit(None).cast("string")).when(whole, F.concat(x.cast("bigint").cast("string"), F.lit(".0"))).otherwise(text)


def plain_float_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, '.0' when whole, never an exponent."""
    return _whole_or(x, F.coalesce(_special(x), F.concat(_sign(x), _with_digits(x, _plain))))


def python_float_text(x: Column) -> Column:
    """Text of a double in the repr style: plain between 1e-4 and 1e16, else ``d.ddde+XX``."""
    return _whole_or(x, F.coalesce(_special(x), F.concat(_sign(x), _with_digits(x, _plain_or_exponent))))


def _plain_or_exponent(digits: Column, point: Column) -> Column:
    sci_exp = point - 1
    rest = F.substring(digits, F.lit(2), F.length(digits))
    sci = F.concat(F.substring(digits, 1, 1), F.when(rest != "", F.lit(".")).otherwise(F.lit("")), rest, F.lit("e"),
                   F.when(sci_exp < 0, F.lit("-")).otherwise(F.lit("+")), F.lpad(F.abs(sci_exp).cast("string"), 2, "0"))
    return F.when((digits != "") & ((sci_exp < -4) | (sci_exp >= 16)), sci).otherwise(_plain(digits, point))


def read_float_text(text: Column) -> Column:
    """Read text as a float literal (surrounding white space ignored; exponent, inf and nan allowed); NULL when it is not one."""
    return let(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), _float_literal)


def read_int_text(text: Column) -> Column:
    """Read integer text (optional sign, surrounding white space ignored); NULL otherwise."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))
