"""Log-probabilities of texts under a subword model that sums over all segmentations.

The pieces are those of an existing vocabulary; how probable each is, the corpus tells: the training
documents' words are segmented with the vocabulary's own model, and pieces counted. A word's
probability is the sum over all its segmentations, a text's the product over its words and its end.

A word scores alike wherever it stands, so each distinct word of the corpus is scored once. The most
common words, of bounded number and length, go to all tasks; the others meet their texts in a join.
Next to the model's score stands that of smoothed word counts.

Null and blank texts consist of their end alone; repeated rows are scored each.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvartal.llm import words
from kvartal.llm.frames import fold, written
from kvartal.llm.pieces import MARKER, Segmenter, Trie, Vocabulary

#: The fold that training leaves out.
HELD_OUT = 1
#: Common words that every task holds, and the most bytes of one.
COMMON, COMMON_BYTES = 100_000, 64
#: The same for longer words, such as the ruler lines that many texts hold.
LONG, LONG_BYTES = 1_000, 16_384
SMOOTHING = 0.5
GROUP = 32 << 20


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each batch with their number in training texts."""
    for batch in batches:
        at = 0
        for part in words.groups(batch["text"], GROUP):
            found = words.split(pc.ascii_lower(part))
            train = batch["train"].slice(at, len(part)).to_numpy(zero_copy_only=False)
            at += len(part)
            n = np.bincount(found.ids, train[found.text_of_word()], len(found.distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([found.distinct, pa.array(n)], ["word", "n"])


def _piece_scores(counts: DataFrame, model: str, vocabulary: Vocabulary, ends: int) -> tuple[np.ndarray, float]:
    """Log-probabilities of all pieces and of the end of a text, from the words' counts."""
    proto = Path(model).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, total = sentencepiece.SentencePieceProcessor(model_proto=proto), np.zeros(len(vocabulary.pieces), np.int64)
        for batch in batches:
            ids = processor.encode(batch["word"].to_pylist(), num_threads=1)
            times = np.repeat(batch["n"].to_numpy(), [len(i) for i in ids])
            total += np.bincount(np.concatenate([np.array(i, int) for i in ids] or [np.zeros(0, int)]), times, len(total)).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["piece", "n"])

    total = np.where(vocabulary.scores > -np.inf, SMOOTHING, 0.0)
    total[vocabulary.bytes] = SMOOTHING
    for row in counts.where("n > 0").mapInArrow(count, "piece bigint, n bigint").groupBy("piece").agg(F.sum("n").alias("n")).toLocalIterator():
        total[row.piece] += row.n
    everything = total.sum() + ends + SMOOTHING
    with np.errstate(divide="ignore"):
        return np.log(total / everything), float(np.log((ends + SMOOTHING) / everything))


def text_likelihoods(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10) of each text."""
    held = F.coalesce(fold("doc_id") == HELD_OUT, F.lit(False))
    texts = docs.select(F.col("doc_id").cast("bigint"), "text", held.alias("held_out"), (~held).cast("double").alias("train"))
    counts = written(texts.select("text", "train").mapInArrow(_counted, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    ends = texts.where("not held_out").count()
    tokens, kinds = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)
    vocabulary = Vocabulary.load(model)
    trie = Trie(vocabulary)
    scores, end = _piece_scores(counts, model, vocabulary, ends)

    @arrow_udf("double")
    def likelihood(column: pa.Array) -> pa.Array:
        whole = np.where(vocabulary.scores > -np.inf, scores, -np.inf)
        segmenter = Segmenter(trie, whole, vocabulary.bytes, scores[vocabulary.bytes])
        return pa.array([segmenter.likelihood((MARKER + w).encode()) / np.log(10) for w in column.to_pylist()], pa.float64())

    base = lambda n: np.log10((n + SMOOTHING) / (tokens + SMOOTHING * (kinds + 1)))
    known = written(counts.select("word", "n", likelihood("word").alias("score")), "word_scores")
    size = F.octet_length("word")
    most = lambda some, limit: known.where((F.col("n") > 0) & some).orderBy(F.desc("n"), "word").limit(limit)
    common = most(size <= COMMON_BYTES, COMMON).unionAll(most((size > COMMON_BYTES) & (size <= LONG_BYTES), LONG)).toArrow()
    lexicon, common_n, common_score = common["word"].combine_chunks(), common["n"].to_numpy(), common["score"].to_numpy()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row a text: sums over its common words, and its other words with their numbers."""
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for part in words.groups(batch["text"]):
                found = words.split(pc.ascii_lower(part))
                place = pc.fill_null(pc.index_in(found.distinct, lexicon), -1).to_numpy(zero_copy_only=False)
                rare, own = place < 0, place[found.ids]
                add = lambda value: found.per_text(np.where(own >= 0, np.append(value, 0.0)[own], 0.0))
                lone = rare[found.ids]
                key, n = np.unique(found.text_of_word()[lone] * len(found.distinct) + found.ids[lone], return_counts=True)
                size = np.bincount(key // max(len(found.distinct), 1), minlength=len(part))
                starts = np.append(0, np.cumsum(size)).astype(np.int32)
                others = pa.StructArray.from_arrays([found.distinct.take(pa.array(key % max(len(found.distinct), 1))), pa.array(n)], ["word", "times"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + len(part))), batch["doc_id"].slice(at, len(part)), batch["held_out"].slice(at, len(part)),
                    pa.array(np.diff(found.starts) + 1), pa.array(found.per_text((own >= 0).astype(np.int64)) + (ends > 0)),
                    pa.array(add(base(common_n)) + base(ends)), pa.array(add(common_score) + end / np.log(10)),
                    pa.ListArray.from_arrays(starts, others)], ["row", "doc_id", "held_out", "n_tokens", "n_known", "base_score", "score", "others"])
                at, row = at + len(part), row + len(part)

    kind = "row bigint, doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double, others array<struct<word:string,times:bigint>>"
    rows = written(texts.drop("train").mapInArrow(sums, kind), "text_scores")
    unit = F.log10((F.col("n") + SMOOTHING) / F.lit(float(tokens + SMOOTHING * (kinds + 1))))
    rest = (rows.select("row", F.explode("others").alias("o")).select("row", "o.*").join(known, "word").groupBy("row")
            .agg(F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("k"), F.sum(F.col("times") * unit).alias("b"), F.sum(F.col("times") * F.col("score")).alias("s")))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    return (rows.drop("others").join(rest, "row", "left")
            .select("doc_id", "held_out", "n_tokens", plus("n_known", F.col("k")), F.lit(tokens).cast("bigint").alias("train_tokens"), plus("base_score", F.col("b")), plus("score", F.col("s"))))
