"""Document quality by a factorisation machine.

A document is a sparse vector of hashed words, of one-hot bins of structure statistics (symbols,
capitals, repetition, word and line lengths) and of binned metadata. The model adds low-rank
interactions of all pairs of features to a linear score; the sum-of-squares identity

    sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f [(sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2]

makes that linear in the number of features of a document. Scoring is one pass over the texts
without a shuffle; each occurrence of a word counts as a feature of its own.

Null and empty texts get a score from their bins alone; repeated rows get equal scores. Without
labelled documents of both classes there is nothing to learn and every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from kvartal.llm import words
from kvartal.llm.frames import training_rows

WORD_FEATURES = 4096
BINS = 24
#: The model is fitted on about this many labelled documents at most.
TRAINING_DOCUMENTS = 10_000
#: What all words of a document weigh together against one bin.
WORD_WEIGHT = 6.0
SYMBOLS = r"[#*$%&|<>{}\[\]\\^~=_+@!]"


def _structure(texts: pa.Array, found: words.Words) -> np.ndarray:
    """A row of bin numbers for each text."""
    n = np.maximum(np.diff(found.starts), 1)
    of_word = lambda column: found.per_text(column.to_numpy(zero_copy_only=False).astype(np.int64)[found.ids])
    chars = np.maximum(of_word(pc.utf8_length(found.distinct)), 1)
    count = lambda pattern: of_word(pc.count_substring_regex(found.distinct, pattern))
    again = np.zeros(len(found.ids), np.int64)
    again[1:] = found.ids[1:] == found.ids[:-1]
    again[found.starts[:-1][found.starts[:-1] < len(again)]] = 0
    kinds = np.unique(found.text_of_word() * (len(found.distinct) + 1) + found.ids) // (len(found.distinct) + 1)
    lines = pc.count_substring(pc.fill_null(texts, ""), "\n").to_numpy(zero_copy_only=False)
    values = [
        np.log2(n), chars / n, 20 * np.bincount(kinds, minlength=len(n)) / n, 20 * found.per_text(again) / n,
        60 * count(SYMBOLS) / chars, 20 * of_word(pc.match_substring_regex(found.distinct, f"{SYMBOLS}$")) / n,
        20 * count("[A-Z]") / chars, 40 * count("[0-9]") / chars, 40 * count(r"[.?]$") / n, 60 * lines / n,
    ]
    return np.stack([np.minimum(np.ceil(v), BINS - 1).astype(np.int64) for v in values], 1)


STATISTICS = 10


def _features(texts: pa.Array, metadata: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words, the first word of each text, and the bins of each text as feature numbers."""
    found = words.split(texts)
    hashed = (found.hashes() % np.uint64(WORD_FEATURES)).astype(np.int32)[found.ids]
    known = np.asarray(metadata.flatten().to_numpy(zero_copy_only=False), float).reshape(len(texts), -1)
    known = np.where(np.isfinite(known) & (known >= 0), np.minimum(np.log2(np.abs(known) + 1), BINS - 2), BINS - 1)
    bins = np.concatenate([_structure(texts, found), np.nan_to_num(known).astype(np.int64)], 1)
    return hashed, found.starts, WORD_FEATURES + bins + BINS * np.arange(bins.shape[1])


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    @classmethod
    def new(cls, size: int, rank: int) -> FactorisationMachine:
        return cls(0.0, np.zeros(size), np.random.default_rng(7).normal(0, 0.05, (size, rank)))

    def sums(self, x: np.ndarray, text: np.ndarray, feature: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of ``n`` texts, and the sums of each factor, in time linear in the features."""
        add = lambda v: np.bincount(text, v, n)
        total = np.stack([add(x * f[feature]) for f in self.factors.T], 1)
        squares = add(x * x * (self.factors ** 2).sum(1)[feature])
        return self.bias + add(x * self.linear[feature]) + 0.5 * ((total ** 2).sum(1) - squares), total


def _flat(hashed: np.ndarray, starts: np.ndarray, bins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(value, text, feature) of all features of some texts."""
    n = np.diff(starts)
    text = np.repeat(np.arange(len(n)), n)
    return (np.concatenate([(WORD_WEIGHT / np.maximum(n, 1))[text], np.ones(bins.size)]),
            np.concatenate([text, np.repeat(np.arange(len(n)), bins.shape[1])]), np.concatenate([hashed, bins.ravel()]))


def _learn(rows: pa.Table, metadata: int, rank: int = 4, rounds: int = 12, rate: float = 0.1, shrink: float = 1e-4,
           at_once: int = 64) -> FactorisationMachine:
    """Stochastic gradient descent on the log loss, with AdaGrad's step sizes."""
    model = FactorisationMachine.new(WORD_FEATURES + BINS * (STATISTICS + metadata), rank)
    label = rows["label"].to_numpy().astype(float)
    lists = rows["hashed"].combine_chunks()
    hashed, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
    bins = rows["bins"].combine_chunks().flatten().to_numpy().reshape(len(label), -1)
    seen = [1e-6, np.full_like(model.linear, 1e-6), np.full_like(model.factors, 1e-6)]
    order = np.random.default_rng(11)
    for _ in range(rounds):
        mixed = order.permutation(len(label))
        for some in np.split(mixed, range(at_once, len(mixed), at_once)):
            parts = [hashed[ends[i]:ends[i + 1]] for i in some]
            x, text, feature = _flat(np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])]), bins[some])
            odds, total = model.sums(x, text, feature, len(some))
            wrong = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label[some]) / len(some)
            slope, size = wrong[text] * x, len(model.linear)
            own = np.bincount(feature, slope * x, size)
            steps = [wrong.sum(), np.bincount(feature, slope, size) + shrink * model.linear,
                     np.stack([np.bincount(feature, slope * t[text], size) for t in total.T], 1)
                     - own[:, None] * model.factors + shrink * model.factors]
            seen = [s + g * g for s, g in zip(seen, steps, strict=True)]
            model.bias -= rate * steps[0] / seen[0] ** 0.5
            model.linear -= rate * steps[1] / seen[1] ** 0.5
            model.factors -= rate * steps[2] / seen[2] ** 0.5
    return model


def _metadata(names: list[str]) -> Column:
    return F.array(*[F.col(f"`{m}`").cast("double") for m in names]) if names else F.array().cast("array<double>")


@arrow_udf(T.StructType([T.StructField("hashed", T.ArrayType(T.IntegerType())), T.StructField("bins", T.ArrayType(T.LongType()))]))
def _sampled(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    """Features of each text. Work arrays take many times the texts' size, so they are made for a few MB at a time."""
    kind, parts, at = pa.struct({"hashed": pa.list_(pa.int32()), "bins": pa.list_(pa.int64())}), [], 0
    for part in words.groups(texts):
        hashed, starts, bins = _features(part, metadata.slice(at, len(part)))
        parts.append(pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(starts.astype(np.int32), hashed),
             pa.ListArray.from_arrays(np.arange(len(bins) + 1, dtype=np.int32) * bins.shape[1], bins.ravel())], ["hashed", "bins"]))
        at += len(part)
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def fit(docs: DataFrame, labels: DataFrame, metadata: list[str],
        most: int = TRAINING_DOCUMENTS) -> FactorisationMachine | None:
    """The model of ``labels.quality``, learned outside fold 0; None if a class has no document.

    ``metadata`` names numeric columns of ``docs``. Features are made where the texts are; only
    those of the bounded sample come to the driver.
    """
    sample = training_rows(docs, labels, "quality", most, metadata)
    rows = sample.select("label", _sampled("text", _metadata(metadata)).alias("f")).select("label", "f.*").toArrow()
    if len(pc.unique(rows["label"])) < 2:
        return None
    return _learn(rows, len(metadata))


def score(model: FactorisationMachine | None, text: str, metadata: list[str]) -> Column:
    """The probability that a document is of good quality, from its text and metadata columns."""
    if model is None:
        return F.lit(0.5)

    @arrow_udf("double")
    def probability(texts: pa.Array, known: pa.Array) -> pa.Array:
        out, at = [np.zeros(0)], 0
        for part in words.groups(texts):
            hashed, starts, bins = _features(part, known.slice(at, len(part)))
            odds, _ = model.sums(*_flat(hashed, starts, bins), len(part))
            out.append(1 / (1 + np.exp(-np.clip(odds, -500, 500))))
            at += len(part)
        return pa.array(np.concatenate(out))

    return probability(F.col(text), _metadata(metadata))
