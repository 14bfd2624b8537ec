"""Scores against direct calculations, on texts made up for these tests."""

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kvartal.llm import quality, toxicity, words

#: Made-up traits: "grim" and all words that begin with it.
TRAITS = {"grim*": 0.3, "grimble": 0.5, "vex": 0.4}


@pytest.mark.parametrize("text, sentences", [
    ("Grim grimly grimmer.", [{"grim*"}]), ("A grimble! Vex? vex vex\nnothing", [{"grim*", "grimble"}, {"vex"}, {"vex"}]), ("nothing", []), ("", []), (None, []),
    ("vex grimble grimbles. " * 3000, [{"vex", "grim*", "grimble"}] * 3000)])
def test_toxicity_is_the_noisy_or_of_distinct_traits(spark, text, sentences):
    model = toxicity.ToxicTraits(0.01, {t: math.log1p(-p) for t, p in TRAITS.items()})
    found = spark.createDataFrame([(text,)], "text string").select(toxicity.score(model).alias("f")).first().f
    clear = [math.prod(1 - TRAITS[t] for t in own) for own in sentences]
    assert found.score == pytest.approx(1 - 0.99 * math.prod(clear))
    assert [s.score for s in found.sentences] == pytest.approx([1 - c for c in clear if 1 - c >= toxicity.OFFENDING])


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_pipeline_keeps_one_of_each_clean_text(spark, tables_root):
    """All stages on the small tables, with each stage's work done on what the one before kept."""
    folder = os.path.join(tables_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    kept = packed.select("doc_id").distinct()
    n, all_ = kept.count(), docs.select("doc_id").distinct().count()
    assert 0.3 * all_ < n <= all_ and kept.join(docs, "doc_id", "left_anti").isEmpty()
    texts = docs.join(kept, "doc_id").where("text != ''").select("doc_id", F.col("text"))
    assert texts.select("text").distinct().count() == texts.select("doc_id").distinct().count()
    for own in packed.groupBy("sequence_id").agg(F.collect_list(F.struct("offset", "length")).alias("p")).collect():
        places = sorted(own.p)
        ends = np.cumsum([p.length for p in places])
        assert [p.offset for p in places] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_quality_features_are_made_for_a_few_texts_at_a_time(monkeypatch):
    sizes, make = [], quality._features
    monkeypatch.setattr(quality, "_features", lambda texts, known: sizes.append(texts.nbytes) or make(texts, known))
    texts = pa.array([f"{i} made up " * 100_000 for i in range(20)])
    features = quality._sampled.func(texts, pa.array([[float(i)] for i in range(20)]))
    assert len(features) == 20 and features[19]["bins"].as_py()[-1] == features[17]["bins"].as_py()[-1]
    assert len(sizes) > 1 and max(sizes) < 1.1 * words.GROUP_BYTES
