"""Credentials in texts: known patterns, and strings of the formats that these have.

Three patterns find credentials for certain: values assigned to a name such as "token", access keys, and
long hexadecimal numbers. The strings that they find are examples of credentials; other strings of letters
and digits are examples of none. For each of the two a probabilistic automaton is inferred: the tree of the
examples' beginnings, in which states are merged whose continuations don't differ significantly. A
string that no pattern finds is taken for a credential when the first automaton gives it a far higher
probability than the second.

Texts in which nothing stands out give no spans; null texts count as empty. Repeated rows are read each.
Without examples of either kind only the patterns count. An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from math import inf, log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Kinds of certain finds: the pattern, the group that is the credential, and its least length.
PATTERNS = {
    "assign": (re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
FORMAT = "format"
#: Strings that may be credentials of an unknown kind.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Digits, letters of hexadecimal numbers, and other letters count as one symbol each; marks stand for themselves.
SYMBOLS = str.maketrans({c: s for chars, s in (("0123456789", "0"), ("abcdef", "f"), ("ghijklmnopqrstuvwxyz", "z"), ("ABCDEF", "F"), ("GHIJKLMNOPQRSTUVWXYZ", "Z")) for c in chars})
END = ""
#: Documents, and strings of each kind, that the automata are inferred from.
DOCUMENTS, EXAMPLES = 50_000, 1_000
#: How much likelier, as a natural logarithm, a credential must be.
MARGIN = log(1000)

Span = tuple[int, int, str]


def certain(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, credential) of all that the patterns find, by start and then in the order of kinds."""
    found = [(m.start(), m.end(), kind, m.group(group)) for kind, (pattern, group, least) in PATTERNS.items()
             for m in pattern.finditer(text) if len(m.group(group)) >= least]
    return sorted(found, key=lambda s: s[0])


def others(text: str, spans: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str]]:
    """(start, end, string) of the candidates that no span touches."""
    left, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][0] < m.end():
            reach, at = max(reach, spans[at][1]), at + 1
        if reach <= m.start():
            left.append((m.start(), m.end(), m.group()))
    return left


class Automaton:
    """A probabilistic automaton that is inferred from examples by merging the states of their prefix tree."""

    def __init__(self, examples: list[str], alpha: float = 0.05) -> None:
        #: Of each state, how often each symbol follows and where it leads.
        self.counts: list[Counter] = [Counter()]
        self.next: list[dict[str, int]] = [{}]
        for example in examples:
            state = 0
            for symbol in example.translate(SYMBOLS):
                self.counts[state][symbol] += 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.counts.append(Counter())
                state = self.next[state][symbol]
            self.counts[state][END] += 1
        self.bound = sqrt(log(2 / alpha) / 2)
        self._merge_states()
        self.symbols = len({s for c in self.counts for s in c} | {END})

    def _differ(self, a: int, b: int) -> bool:
        """Whether two states, or any that the same string leads to from them, go on too differently (Hoeffding's bound)."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self.counts[a].total(), self.counts[b].total()
            most = self.bound * (1 / sqrt(n) + 1 / sqrt(m))
            if most < 1:
                if any(abs(self.counts[a][s] / n - self.counts[b][s] / m) > most for s in self.counts[a].keys() | self.counts[b].keys()):
                    return True
                todo += [(self.next[a][s], self.next[b][s]) for s in self.next[a].keys() & self.next[b].keys()]
        return False

    def _merge_states(self) -> None:
        kept, edge = [0], [(0, s) for s in sorted(self.next[0])]
        while edge:
            # The state that most examples pass comes first: its continuation is known best.
            edge.sort(key=lambda e: -self.counts[e[0]][e[1]])
            source, symbol = edge.pop(0)
            state = self.next[source][symbol]
            same = next((k for k in kept if not self._differ(k, state)), None)
            if same is None:
                kept.append(state)
                edge += [(state, s) for s in sorted(self.next[state])]
                continue
            self.next[source][symbol] = same
            self._fold(same, state)
            known, waiting = set(kept), set(edge)
            edge += [(k, s) for k in kept for s, to in sorted(self.next[k].items()) if to not in known and (k, s) not in waiting]

    def _fold(self, into: int, state: int) -> None:
        """Add the tree below ``state`` to the automaton from ``into`` on."""
        todo = [(into, state)]
        while todo:
            into, state = todo.pop()
            self.counts[into] += self.counts[state]
            for symbol, below in self.next[state].items():
                if symbol in self.next[into]:
                    todo.append((self.next[into][symbol], below))
                else:
                    self.next[into][symbol] = below

    def log_probability(self, text: str) -> float:
        """Of the string's format; what no example showed has a small probability."""
        state, total = 0, 0.0
        for symbol in [*text.translate(SYMBOLS), END]:
            seen = self.counts[state]
            total += log((seen[symbol] + 0.1) / (seen.total() + 0.1 * self.symbols))
            state = self.next[state].get(symbol, 0)
        return total


class Formats:
    """Tells credentials from other strings by their format."""

    def __init__(self, credentials: list[str], ordinary: list[str]) -> None:
        self.models = (Automaton(credentials), Automaton(ordinary)) if credentials and ordinary else None

    def score(self, text: str) -> float:
        """The logarithm of how much likelier the string's format is among credentials."""
        return self.models[0].log_probability(text) - self.models[1].log_probability(text) if self.models else -inf


def examples(docs: DataFrame, documents: int = DOCUMENTS, most: int = EXAMPLES) -> tuple[list[str], list[str]]:
    """Credentials and other strings of about ``documents`` documents, at most ``most`` of each, chosen by hash."""
    @arrow_udf("struct<credentials:array<string>,ordinary:array<string>>")
    def strings(texts: pa.Array) -> pa.Array:
        found = []
        for text in texts.to_pylist():
            spans = certain(text)
            found.append({"credentials": [s[3] for s in spans], "ordinary": [o[2] for o in others(text, spans)]})
        return pa.array(found, pa.struct([("credentials", pa.list_(pa.string())), ("ordinary", pa.list_(pa.string()))]))

    share = min(1.0, documents / max(docs.count(), 1))
    sample = docs.where("text is not null").where(F.pmod(F.xxhash64("text", F.lit(3)), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = sample.select(strings.asNondeterministic()("text").alias("s"))
    rows = rows.select(F.explode(F.array(F.struct(F.lit(True).alias("secret"), F.col("s.credentials").alias("all")),
                                         F.struct(F.lit(False).alias("secret"), F.col("s.ordinary").alias("all")))).alias("s"))
    # Long strings tell no more than their beginning does of a format.
    each = rows.select("s.secret", F.explode("s.all").alias("text")).select("secret", F.substring("text", 1, 200).alias("text")).distinct().persist()
    try:
        return tuple([r.text for r in each.where(F.col("secret") == kind).orderBy(F.xxhash64("text"), "text").limit(most).collect()] for kind in (True, False))
    finally:
        each.unpersist()


def found(formats: Formats, text: str = "text") -> Column:
    """The spans of each text by start (in characters, the end exclusive), with their kind: those of the patterns, then ``format``."""
    @arrow_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts.to_pylist():
            sure = certain(value or "")
            more = [(a, b, FORMAT) for a, b, string in others(value or "", sure) if formats.score(string) > MARGIN]
            rows.append([{"kind": s[2], "start": s[0], "end": s[1]} for s in sorted([*sure, *more], key=lambda s: s[0])])
        return pa.array(rows, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))

    return spans.asNondeterministic()(F.col(text))
