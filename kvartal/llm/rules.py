"""Quality rules that vote, weighed by how well they agree.

Each rule votes good (1) or bad (0) on a document, or abstains where it has nothing to say. No rule is
trusted outright: expectation-maximisation over the patterns of votes estimates how often each rule
is right about good and about bad documents, and how many documents are good. A document's posterior
probability of being good follows from its votes. Only the table of vote patterns matters for that,
and rules, not documents, bound its size.

All of it is DataFrame expressions: measuring a document is one pass without a shuffle, and each round
of the estimation is one aggregate over the patterns.

Null and blank texts have no words and fail the base rules; repeated rows get equal verdicts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvartal.llm.frames import BLANK, nested, written

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
#: Words in the windows whose repetition counts.
WINDOW = 8
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
ROUNDS = 12


def _repeated_words(n: Column) -> Column:
    """Words in windows found twice or more: sorted by hash, equal windows are neighbours."""
    windows = F.transform(F.sequence(F.lit(1), n - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, F.lit(WINDOW))))
    return F.when(n > WINDOW, windows)


def measured(rows: DataFrame) -> DataFrame:
    """``rows`` (row, text) with the measures of each text."""
    text = F.col("text")
    words = F.array_remove(F.split(text, f"{BLANK}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = (rows.withColumn("_words", words).withColumn("_lines", lines).withColumn("n_words", F.size("_words").cast("long"))
            .withColumn("word_chars", F.length(F.translate(text, SPACE, "")).cast("long"))
            .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
            .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
            .withColumn("_windows", _repeated_words(F.size("_words"))))
    # Places of windows that occur again, in order; each covers WINDOW words or up to the next place.
    placed = F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    rows = rows.withColumn("_placed", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), placed))
    same = lambda p, i, step: F.coalesce(F.get("_placed", i + step)["h"] == p["h"], F.lit(False))
    rows = rows.withColumn("_again", F.array_sort(F.transform(
        F.filter("_placed", lambda p, i: same(p, i, -1) | same(p, i, 1)), lambda p: p["i"])))
    covered = F.aggregate("_again", F.struct(F.lit(0).cast("long").alias("n"), F.lit(-WINDOW).alias("last")), lambda a, i: F.struct(
        (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")))
    return (rows.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0).cast("long")))
            .drop("_words", "_lines", "_windows", "_placed", "_again"))


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


def votes() -> Column:
    """The rules' votes as text, one of 1 (good), 0 (bad) and - (no opinion) for each."""
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    rule = lambda bad, good: F.when(bad, "0").when(good, "1").otherwise("-")
    symbols, length, repeats = F.col("n_symbols") / chars, chars / words, F.col("n_repeat_words") / words
    return F.concat(
        rule(symbols > 0.05, symbols < 0.01),
        rule(F.col("n_symbols") > 0.3 * words, F.col("n_symbols") < 0.05 * words),
        rule(repeats > 0.3, repeats < 0.1),
        rule(F.col("n_dup_lines") > 0.05 * words, F.col("n_dup_lines") == 0),
        rule(F.col("n_words") < 20, F.col("n_words") >= 50),
        rule((length < 2.5) | (length > 12), length.between(3.5, 9)),
    )


RULES = 6


def _vote(i: int, value: str) -> Column:
    return (F.substring("votes", i + 1, 1) == value).cast("double")


def log_odds(share: float, right: list[tuple[float, float]]) -> Column:
    """Log-odds of a good document: ``right[i]`` says how often rule i votes 1 on good, and on bad ones."""
    terms = [F.log(F.lit(share / (1 - share)))]
    for i, (good, bad) in enumerate(right):
        terms += [_vote(i, "1") * F.log(F.lit(good / bad)), _vote(i, "0") * F.log(F.lit((1 - good) / (1 - bad)))]
    return reduce(lambda a, b: a + b, terms)


def estimate(voted: DataFrame) -> tuple[float, list[tuple[float, float]]]:
    """The share of good documents and each rule's reliability, from the ``votes`` of all."""
    patterns = written(voted.groupBy("votes").agg(F.count("*").alias("n")), "vote_patterns").coalesce(1)
    share, right = 0.8, [(0.9, 0.3)] * RULES
    for _ in range(ROUNDS):
        good = 1 / (1 + F.exp(-log_odds(share, right)))
        p = patterns.select("votes", (F.col("n") * good).alias("good"), (F.col("n") * (1 - good)).alias("bad"))
        sums = [F.sum("good"), F.sum("bad")]
        for i in range(RULES):
            sums += [F.sum(F.col(of) * _vote(i, v)) for of in ("good", "bad") for v in "10"]
        good, bad, *each = [float(x or 0) for x in p.agg(*sums).first()]
        share = (good + 8) / (good + bad + 10)
        right = [((a + 9) / (a + b + 10), (c + 3) / (c + d + 10)) for a, b, c, d in zip(*[iter(each)] * 4, strict=True)]
    return share, right


def judged(docs: DataFrame) -> DataFrame:
    """``row`` (all columns of ``docs``), the measures, ``base_failed``, ``quality`` and ``kept``.

    ``quality`` is the posterior probability that a document is good; from 0.5 on it is kept, unless
    the base rules fail it.
    """
    rows = written(measured(nested(docs)).drop("text").withColumn("votes", votes()), "measures")
    quality = 1 / (1 + F.exp(-log_odds(*estimate(rows))))
    return (rows.withColumn("base_failed", base_failed()).withColumn("quality", quality)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("votes"))
