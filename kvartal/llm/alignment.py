"""Alignment of two tokenizers' tokens over the same texts.

Both cut the bytes of a text, so what matters is where tokens end. The ends of each tokenizer are the
keys of a dictionary that leads to the token's index; the keys that both share cut the two lists of ids
into groups that cover the same bytes. In a group, each stretch between neighbouring ends lies in one
token of each side: such a pair is linked. The links of all texts are counted by pair of ids.

How often a pair is linked in the whole corpus then goes back to each text. The most common pairs, a
number with a bound, go to every task; the others are joined, so no pair is lost however many there are.

Null and empty texts, and texts that a tokenizer changes, have no tokens. Repeated rows count each. An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvartal.llm.frames import written
from kvartal.llm.merges import merges

#: Pairs of ids whose counts go to every task: 16 bytes each.
COMMON_PAIRS = 1_000_000
#: Characters of text that are worked on at a time, few enough to stay in a processor's cache, and whose links are summed up together.
SLICE, SUMMED = 1 << 17, 8 << 20
SPACE = "▁"
SHIFT = 1 << 32


def _concatenated(values: pa.Array, places: np.ndarray) -> bytes:
    """The values at these places, one after the other: an array's buffer holds them so."""
    taken = values.take(pa.array(places))
    ends, data = taken.buffers()[1:]
    return data.to_pybytes()[:np.frombuffer(ends, np.int32)[len(taken)]] if data else b""


class Aligner:
    def __init__(self, definition: str, model: bytes) -> None:
        self.merges = merges(definition, plain=True)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self.model.get_piece_size())
        pieces = [self.model.id_to_piece(i) for i in ids]
        self.a = self.merges.bytes
        self.b = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in zip(ids, pieces, strict=True)]
        self.lengths = [np.array([len(b) for b in raw], np.int64) for raw in (self.a, self.b)]
        self.spelled = [pa.array(raw, pa.binary()) for raw in (self.a, self.b)]
        #: Each id as text, with what follows it inside its side of a group and at the end of that.
        self.names = pa.array([f"{i}{mark}".encode() for raw, end in ((self.a, "|"), (self.b, ";")) for i in range(len(raw)) for mark in (",", end)], pa.binary())

    def align(self, text: str, pieces: list[int]) -> tuple[int, int, int, np.ndarray, bytes]:
        """(tokens of each side, groups, linked pairs of ids as b * SHIFT + a, the groups as text)."""
        a, b = self.merges.encode(f" {text}"), np.array(pieces, np.int64)
        wanted = f" {text}".encode()
        if any(_concatenated(spelled, ids) != wanted for spelled, ids in zip(self.spelled, (a, b), strict=True)):
            return 0, 0, 0, np.empty(0, np.int64), b""
        a_ends, b_ends = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        a_index, b_index = dict(zip(a_ends.tolist(), range(1, len(a) + 1))), dict(zip(b_ends.tolist(), range(1, len(b) + 1)))
        common = list(filter(a_index.__contains__, b_index))  # sorted, as the ends were put in from first to last
        groups = self._shown(a, b, *(np.fromiter(map(index.__getitem__, common), np.int64, len(common)) for index in (a_index, b_index)))
        ends = np.concatenate([a_ends, b_ends])
        ends.sort(kind="stable")
        ends = ends[np.append(ends[1:] != ends[:-1], True)]  # the groups' ends are among them, so each stretch lies in one group
        links = b[np.searchsorted(b_ends, ends)] * SHIFT + a[np.searchsorted(a_ends, ends)]
        return len(a), len(b), len(common), links, groups

    def _shown(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> bytes:
        """The groups that end before the cuts, each as the ids of one side and then of the other."""
        a_last, b_last = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        a_last[a_cuts - 1] = b_last[b_cuts - 1] = 1
        # An id's place is behind its own side's earlier ids and the other side's of all groups shown before it.
        shown = np.empty(len(a) + len(b), np.int64)
        shown[np.arange(len(a)) + np.append(0, b_cuts)[np.cumsum(a_last) - a_last]] = 2 * a + a_last
        shown[np.arange(len(b)) + a_cuts[np.cumsum(b_last) - b_last]] = 2 * (len(self.a) + b) + b_last
        return _concatenated(self.names, shown)[:-1]


@cache
def _aligner(definition: str, model: bytes) -> Aligner:
    """One for each worker process."""
    return Aligner(definition, model)


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a batch, a few at a time."""
    ids, texts, size = [], [], 0
    for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
        ids.append(doc)
        texts.append(text or "")
        size += len(texts[-1])
        if size > SLICE:
            yield ids, texts
            ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _summed(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several lists of distinct pairs and their counts as one."""
    every, place = np.unique(np.concatenate([p for p, _ in pairs]), return_inverse=True)
    return every, np.bincount(place, np.concatenate([n for _, n in pairs]), len(every)).astype(np.int64)


NO_LINKS = np.empty(0, np.int64)
NO_TEXT = (None, False, 0, 0, 0, 0, "")


def _batch(rows: list[tuple], pairs: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    ends = np.append(0, np.cumsum([len(p) for p, _ in pairs])).astype(np.int32)
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c).astype(np.int64))) for c in zip(*pairs, strict=True)]
    kinds = [pa.int64(), pa.bool_(), *[pa.int64()] * 4, pa.string()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays([*columns, *lists], names=["doc_id", "text_row", *COUNTS, "groups_sha256", "pairs", "times"])


def linked(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each text's groups, and its linked pairs with how often it has them.

    Rows without a ``row`` number sum up the pairs of many texts. The paths are those of the two tokenizers'
    files; only the driver needs to reach them.
    """
    definition, model = Path(byte_level).read_text(), Path(pieces).read_bytes()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, sums, size = _aligner(definition, model), [], 0
        for ids, texts in (part for batch in batches for part in _slices(batch)):
            rows, pairs = [], []
            for doc, text, own in zip(ids, texts, aligner.model.encode(texts, num_threads=1), strict=True):
                n_a, n_b, n_groups, links, groups = aligner.align(text, own) if text else (0, 0, 0, NO_LINKS, b"")
                pairs.append(np.unique(links, return_counts=True))
                rows.append((doc, True, n_a, n_b, n_groups, len(links), hashlib.sha256(groups).hexdigest() if n_a else ""))
            yield _batch(rows, pairs)
            sums.append(_summed(pairs))
            size += sum(map(len, texts))
            if size > SUMMED:
                yield _batch([NO_TEXT], [_summed(sums)])
                sums, size = [], 0
        if sums:
            yield _batch([NO_TEXT], [_summed(sums)])

    kind = f"doc_id bigint, text_row boolean, {', '.join(f'{c} bigint' for c in COUNTS)}, groups_sha256 string, pairs array<bigint>, times array<bigint>"
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(read, kind)


def aligned(docs: DataFrame, byte_level: str, pieces: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """One row a text: tokens, groups and links, with how common its links are in the corpus.

    ``n_best`` counts the links to the id that the piece is linked to most often in the corpus (ties
    included), ``count_sum`` adds up how often each link's pair is linked.
    """
    parts = written(linked(docs, byte_level, pieces).withColumn("row", F.monotonically_increasing_id()), "links")
    each = parts.where("not text_row").select(F.explode(F.arrays_zip("pairs", "times")).alias("p"))
    totals = written(each.groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("total")), "pair_counts")
    most = totals.groupBy(F.shiftright("pair", 32).alias("piece")).agg(F.max("total").alias("most"))  # at most one row a piece of the vocabulary
    rated = totals.withColumn("piece", F.shiftright("pair", 32)).join(F.broadcast(most), "piece").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))
    top = rated.orderBy(F.desc("total"), "pair").limit(common_pairs).orderBy("pair").toArrow()
    pair, total, best = (top[c].to_numpy() for c in ("pair", "total", "best"))

    @arrow_udf("struct<n_best:bigint,count_sum:bigint,pairs:array<bigint>,times:array<bigint>>")
    def looked_up(pairs: pa.Array, times: pa.Array) -> pa.Array:
        """What the common pairs add, and the pairs that are left."""
        starts = np.append(0, np.cumsum(pairs.value_lengths().to_numpy(zero_copy_only=False)))
        own, n = pairs.flatten().to_numpy(), times.flatten().to_numpy()
        at = np.minimum(np.searchsorted(pair, own), max(len(pair) - 1, 0))
        known = pair[at] == own if len(pair) else np.zeros(len(own), bool)
        def per_text(values):
            sums = np.append(0, np.cumsum(values))[starts]
            return sums[1:] - sums[:-1]
        if not len(pair):
            return pa.StructArray.from_arrays([pa.array(per_text(0 * n)), pa.array(per_text(0 * n)), pairs, times], ["n_best", "count_sum", "pairs", "times"])
        left = np.append(0, np.cumsum(~known))[starts].astype(np.int32)
        rest = [pa.ListArray.from_arrays(left, pa.array(v[~known])) for v in (own, n)]
        sums = [pa.array(per_text(np.where(known, v, 0))) for v in (n * best[at], n * total[at])]
        return pa.StructArray.from_arrays([*sums, *rest], ["n_best", "count_sum", "pairs", "times"])

    texts = written(parts.where("text_row").select("row", "doc_id", *COUNTS, "groups_sha256", looked_up.asNondeterministic()("pairs", "times").alias("x"))
                    .select("row", "doc_id", *COUNTS, "groups_sha256", "x.*"), "linked_texts")
    rare = texts.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("n"))
    more = rare.join(rated, "pair").groupBy("row").agg(F.sum(F.col("n") * F.col("best").cast("int")).alias("_best"), F.sum(F.col("n") * F.col("total")).alias("_sum"))
    whole = texts.join(more, "row", "left")
    return whole.select("doc_id", *COUNTS, (F.col("n_best") + F.coalesce("_best", F.lit(0))).alias("n_best"),
                        (F.col("count_sum") + F.coalesce("_sum", F.lit(0))).alias("count_sum"), "groups_sha256")
