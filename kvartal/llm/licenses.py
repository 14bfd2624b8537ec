"""Licence notices and identifier tags in texts.

One Aho-Corasick automaton over the normalised words finds all notice phrases and the words of the
tag "SPDX-License-Identifier"; after a tag, a shunting-yard parser reads the licence expression and
evaluates it: a choice (OR) is as free as its freest part, a sum (AND) as its strictest, and an
exception (WITH) belongs to its licence. Words are runs of ASCII letters and digits and of all
characters beyond ASCII, in lower case.

Null and blank texts have no words and no labels. Overlapping phrases all count.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Phrases whose places are counted, with their labels.
BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Further notices, with their labels.
NOTICES = {
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by nd": "cc-by-nd", "mit license": "mit", "apache license": "apache",
    "bsd license": "bsd", "lesser general public license": "lgpl", "affero general public license": "agpl",
    "mozilla public license": "mpl", "creative commons zero": "cc0", "public domain": "public-domain",
}
TAG = "spdx license identifier"
#: How free works under a licence are to use, by the beginning of its label; others count as 0.5.
FREEDOM = {
    "cc-by-nc": 0.2, "cc-by-nd": 0.2, "cc-by-sa": 0.6, "cc-by": 0.9, "cc0": 1.0, "public-domain": 1.0, "mit": 0.9, "apache": 0.9,
    "bsd": 0.9, "isc": 0.9, "mpl": 0.6, "lgpl": 0.6, "gpl": 0.4, "agpl": 0.3, "reserved": 0.0,
}
STRENGTH = {"or": 1, "and": 2, "with": 3}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"\s*(\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
#: Bytes of a text with letters in lower case and a space for what no word holds.
PLAIN = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256))


def freedom(label: str) -> float:
    return next((FREEDOM[k] for k in sorted(FREEDOM, key=len, reverse=True) if label.startswith(k)), 0.5)


def parse(text: str) -> list[str]:
    """The licence expression at the start of ``text`` in postfix order; it ends where none can go on."""
    out, stack, operand = [], [], False
    for m in iter(lambda at=[0]: _next(text, at), None):
        token = m.lower()
        if operand and token in STRENGTH:
            while stack and stack[-1] != "(" and STRENGTH[stack[-1]] >= STRENGTH[token]:
                out.append(stack.pop())
            stack.append(token)
            operand = False
        elif operand and token == ")" and "(" in stack:
            while stack[-1] != "(":
                out.append(stack.pop())
            stack.pop()
        elif not operand and token == "(":
            stack.append(token)
        elif not operand and token != ")" and token not in STRENGTH:
            out.append(token.rstrip("."))
            operand = True
        else:
            break
    if not operand:  # an operator or bracket that nothing followed
        while stack and stack[-1] == "(":
            stack.pop()
        stack = stack[:-1]
    return out + [s for s in reversed(stack) if s != "("]


def _next(text: str, at: list[int]) -> str | None:
    found = TOKEN.match(text, at[0])
    if found:
        at[0] = found.end()
        return found[1]
    return None


def evaluate(postfix: list[str]) -> tuple[set[str], float]:
    """The licences of an expression, and how free it leaves the work."""
    stack: list[tuple[set[str], float]] = []
    for token in postfix:
        if token not in STRENGTH:
            stack.append(({token}, freedom(token)))
            continue
        (more, b), (names, a) = stack.pop(), stack.pop()
        if token != "with":
            names |= more
            a = (max if token == "or" else min)(a, b)
        stack.append((names, a))
    return stack[-1] if stack else (set(), 1.0)


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*BASE, *NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str) -> dict:
    """Counts, places and labels of all notices in a text."""
    words = b" ".join(text.encode().translate(PLAIN).split()).decode("latin-1")
    places, labels, base, free, expressions = [], set(), set(), 1.0, []
    at = passed = 0
    padded = f" {words} "
    for end, phrase in _automaton().iter(padded):
        start = end - len(phrase) - 1
        passed, at = (passed + padded.count(" ", at, start), start) if start >= at else (passed - padded.count(" ", start, at), start)
        if phrase == TAG:
            last = next(islice(WORD.finditer(text), passed + 2, None))
            names, own = evaluate(expression := parse(text[last.end():].split("\n", 1)[0].lstrip(" \t:")))
            expressions.append(" ".join(expression))
        elif phrase in BASE:
            places.append(passed)
            base.add(BASE[phrase])
            names, own = {BASE[phrase]}, freedom(BASE[phrase])
        else:
            names, own = {NOTICES[phrase]}, freedom(NOTICES[phrase])
        labels |= names
        free = min(free, own)
    return {
        "n_words": words.count(" ") + 1 if words else 0, "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(labels)), "score": free if labels else 0.0, "expressions": [e for e in expressions if e],
    }


def scanned(text: str = "text") -> Column:
    """Struct of what :func:`scan` finds; ``score`` says how free the strictest notice leaves a text (0 without any)."""
    kind = pa.struct([*[(c, pa.int64()) for c in ("n_words", "n_base", "first_word", "last_word")], ("base_labels", pa.string()),
                      ("labels", pa.string()), ("score", pa.float64()), ("expressions", pa.list_(pa.string()))])

    @arrow_udf("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double, expressions array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t or "") for t in texts.to_pylist()], kind)

    return found(F.col(text))
