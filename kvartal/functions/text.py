"""Text expressions: Unicode-aware patterns, stripping, case folding and tokens.

Java regexes only treat ``\\s``, ``\\d``, ``\\b`` and case-insensitivity in a Unicode way under
``(?U)``, so every pattern that reads marketplace text carries that flag.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-text patterns for prices and areas (numbers with separators, unit words, "thousand" words).
NUMBER = r"\d+(?:[\s.,]\d+)*"
SOTIX = r"(?iU)(" + NUMBER + r")\s*(?:sotix|sotka|sot|сотка|соток|сотки)\b"
M2 = r"(?iU)(" + NUMBER + r")\s*(?:kv\.?\s*m|кв\.?\s*м|m2|м2)\b"
THOUSAND = r"(?iU)\b(?:ming|тыс\.?)\b"
# Currency markers; the first у and е of the USD pattern are Cyrillic.
USD = r"(?U)(у\.?е\.?|\$|\bye\b|\busd\b)"
UZS = r"(?U)(sum|so['’`]?m|сум|\buzs\b)"
# Letters and digits that make up a place token (Latin, Cyrillic and Uzbek Cyrillic letters).
TOKEN = r"[0-9A-Za-zА-Яа-яЁёЎўҚқҒғҲҳ]+"

NUMBER_U = "(?U)" + NUMBER


def _unicode_digit_table() -> tuple[str, str]:
    """Every Unicode decimal digit outside ASCII, and the ASCII digit it stands for."""
    src, dst = [], []
    for code in range(0x80, 0x110000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_table()


def ascii_digits(col: Column) -> Column:
    """Map every Unicode decimal digit to its ASCII digit."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def casefold(col: Column) -> Column:
    """Lower-case text for comparison; characters keep their number."""
    return F.lower(col)


#: Characters that case folding spells out in several, like the German sharp s.
SPELLED_OUT = {chr(c): chr(c).casefold() for c in range(0x80, 0x10000) if len(chr(c).casefold()) > 1}


def full_casefold(col: Column) -> Column:
    """Full Unicode case folding, for searches.

    The dotless i has no other case in folding, so it steps aside while letters change theirs.
    """
    spelled = reduce(lambda text, c: F.replace(text, F.lit(c), F.lit(SPELLED_OUT[c])), SPELLED_OUT, col)
    text = F.when(col.rlike(f"[{''.join(SPELLED_OUT)}]"), spelled).otherwise(col)
    folded = F.lower(F.upper(F.translate(text, "\u0131", "\ue000")))
    return F.translate(folded, "\u03c2\ue000", "\u03c3\u0131")


def collapse_ws(col: Column) -> Column:
    """Case-fold, collapse runs of Unicode white space to one space and trim."""
    return strip_ws(F.regexp_replace(casefold(col), r"(?U)\s+", " "))


def first_match(col: Column, pattern: str, group: int = 1) -> Column:
    """Text of the first match of ``pattern`` (the given group), NULL when there is none."""
    return F.nullif(F.regexp_extract(col, pattern, group), F.lit(""))  # no pattern here matches empty text


def contains_any(col: Column, needles: list[str]) -> Column:
    """True when ``col`` contains any of the literal ``needles``."""
    cond = F.lit(False)
    for n in needles:
        cond = cond | F.contains(col, F.lit(n))
    return cond
