"""Toxic documents and sentences, learned from labels of whole documents.

Multiple-instance learning: a document is a bag of sentences and is toxic if one of them is. A
sentence's score is the noisy-or of its traits' probabilities, a document's the noisy-or of its
sentences' scores; the traits of a word are itself and its first letters, so that unseen forms of an
insult count as well:

    P(toxic) = 1 - (1 - leak) * prod_sentences (1 - score),  score = 1 - prod_traits (1 - p)

Expectation-maximisation shares the blame for each toxic document among its sentences' traits, so a
harmless word that merely stands beside an offending one is explained away. The scores then locate
the offending sentences of a document.

Null and empty texts hold no sentence and get the leak probability; repeated rows get equal scores.
Without a toxic labelled document every score is 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from itertools import chain
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvartal.llm.frames import training_rows, written

#: The model is fitted on about this many labelled documents at most.
TRAINING_DOCUMENTS = 10_000
#: Traits of fewer toxic training documents than this aren't held against a text.
LEAST_DOCUMENTS = 3
#: From this score on, a sentence counts as offending.
OFFENDING = 0.5
#: Lengths of the beginnings of words that count as traits.
BEGINNINGS = (3, 4, 5, 6, 7)
#: Distinct words that a task remembers before it starts afresh.
REMEMBERED = 500_000
WORD = re.compile(r"\w+")
SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")


def traits(word: str) -> list[str]:
    return [word, *[f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n]]


class Known(dict):
    """For each word those of its traits that count against a text."""

    def __init__(self, weights: dict[str, float]) -> None:
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = own = tuple(t for t in traits(word) if t in self.weights)
        return own


def _distinct(text: str) -> set[str]:
    return set(WORD.findall(text.lower()))


@dataclass
class ToxicTraits:
    """The probability that a document without a bad trait is toxic, and log(1 - p) of each trait."""

    leak: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)


def _learn(label: np.ndarray, size: np.ndarray, trait: np.ndarray, documents: int, toxic: int) -> tuple[float, np.ndarray]:
    """The leak and each trait's probability. Document i has ``size[i]`` places in ``trait``.

    The first rounds add a harmless document to each trait, which removes those that others
    explain; the later ones settle the rest.
    """
    bag, traits_ = np.repeat(np.arange(len(label)), size), int(trait.max()) + 1
    seen, blamed = np.bincount(trait), label[bag]
    p, leak = 0.5 * np.bincount(trait[blamed], minlength=traits_) / seen, 0.5 * toxic / documents
    for harmless in [1.0] * 150 + [0.02] * 150:
        if harmless < 1:
            p[p < 0.05] = 0
        clear = (1 - leak) * np.exp(np.bincount(bag, np.log1p(-p[trait]), len(label)))
        share = 1 / np.maximum(1 - clear, 1e-12)
        leak = min((leak * share[label].sum() + toxic - label.sum()) / (documents + 1), 0.3)
        p = np.minimum(np.bincount(trait[blamed], (p[trait] * share[bag])[blamed], traits_) / (seen + harmless), 0.999)
    return float(leak), p


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicTraits:
    """The model of ``labels.toxic``, learned outside fold 0.

    Only traits that are at least three times as common in toxic documents as in all can be to
    blame; Spark counts them, and the bounded sample's places of those alone come to the driver.
    """
    sample = written(training_rows(docs, labels, "toxic", most).dropDuplicates(["text"]), "toxicity_training")
    documents, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not toxic:
        return ToxicTraits()

    @arrow_udf("array<string>")
    def present(texts: pa.Array) -> pa.Array:
        return pa.array([list({t for w in _distinct(text) for t in traits(w)}) for text in texts.to_pylist()], pa.list_(pa.string()))

    counts = (sample.select("label", F.explode(present("text")).alias("trait"))
              .groupBy("trait").agg(F.count("*").alias("n"), F.sum("label").alias("toxic")))
    able = counts.where((F.col("toxic") >= LEAST_DOCUMENTS) & (F.col("toxic") * documents >= F.least(F.lit(3 * toxic), F.lit(documents)) * F.col("n")))
    place = {r.trait: i for i, r in enumerate(able.select("trait").orderBy("trait").toLocalIterator())}
    if not place:
        return ToxicTraits(toxic / documents)

    @arrow_udf("array<int>")
    def places(texts: pa.Array) -> pa.Array:
        return pa.array([[place[t] for s in SENTENCE.findall(text) for t in {t for w in _distinct(s) for t in traits(w)} & place.keys()]
                         for text in texts.to_pylist()], pa.list_(pa.int32()))

    bags = sample.select("label", places("text").alias("places")).where(F.size("places") > 0).toPandas()
    leak, p = _learn(bags.label.to_numpy(bool), bags.places.map(len).to_numpy(), np.concatenate(bags.places).astype(int), documents, toxic)
    return ToxicTraits(leak, {t: float(np.log1p(-p[i])) for t, i in place.items() if p[i] > 0.01})


def score(model: ToxicTraits, text: str = "text") -> Column:
    """Struct of ``score``, the probability that a text is toxic, and its offending ``sentences``."""
    @arrow_udf("struct<score:double,sentences:array<struct<start:int,end:int,score:double>>>")
    def located(texts: pa.Array) -> pa.Array:
        scores, spans, known = [], [], Known(model.weights)
        for t in texts.to_pylist():
            doubt, found = 0.0, []
            if t and any(map(known.__getitem__, _distinct(t))):
                for m in SENTENCE.finditer(t):
                    # A trait counts once, however many words of the sentence have it.
                    own = fsum(model.weights[x] for x in set(chain.from_iterable(map(known.__getitem__, _distinct(m[0])))))
                    doubt += own
                    if -np.expm1(own) >= OFFENDING:
                        found.append({"start": m.start(), "end": m.end(), "score": float(-np.expm1(own))})
            scores.append(1 - (1 - model.leak) * float(np.exp(doubt)))
            spans.append(found)
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(spans, kind)], ["score", "sentences"])

    return located(F.col(text))
