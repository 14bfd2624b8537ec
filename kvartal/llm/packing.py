"""Packing of tokenised documents into training sequences of a fixed capacity.

A document is its token ids and an end id. Only a document longer than a sequence is cut, into
pieces of full length and a rest. How pieces combine depends on their lengths alone, of which there
are as many as a sequence has tokens. So one pass over the texts makes the pieces, Spark counts them
by length, and the plan is made from that table of bounded size:

1. Exact complements: from the longest length down, sums of one, two and three available lengths
   that fill the gap exactly are looked up and consumed as often as their counts allow.
2. Best fit: what is left goes, longest first, to the sequences with the smallest gap that holds it.

Pieces then take their places by their rank within their length, without a sort or a large group.

Null and empty texts are a piece of one end id. Repeated rows are packed each. An empty table gives
no pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvartal.llm.frames import written
from kvartal.llm.merges import merges

CAPACITY = 2048
END = 0
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED = 800_000


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins what it separates, so each distinct word is
    encoded once and texts are put together from those. Texts with special tokens go through it whole.
    """

    def __init__(self, definition: str) -> None:
        self.merges = merges(definition)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        whole = {i for i, t in enumerate(texts) if any(s in t for s in self.merges.special)}
        split = [[] if i in whole else t.encode().split() for i, t in enumerate(texts)]
        if len(self.known) > REMEMBERED:
            self.known = {}
        new = list(set().union(*split) - self.known.keys())
        self.known.update(zip(new, self.merges.encode_words(b" ".join(new).decode().split(" ") if new else []), strict=True))
        return (self.merges.encode(t).astype("<u4").tobytes() if i in whole else b"".join(map(self.known.__getitem__, words))
                for i, (t, words) in enumerate(zip(texts, split, strict=True)))


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents: doc_id, piece, start, length, ids_crc32, and their ids if asked for.

    ``task`` and ``rank`` number the pieces of each length; they hold once the rows are written.
    ``tokenizer`` is the path of a definition that only the driver needs to reach.
    """
    definition, end = Path(tokenizer).read_text(), np.array([END], "<u4").tobytes()
    kind = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, rank bigint"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What it remembers goes when the task ends: worker processes live on, and several take turns.
        encoder, seen, task = WordEncoder(definition), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part, rows, held = batch.slice(at, 500), [], []
                for doc, ids in zip(part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()]), strict=True):
                    ids += end
                    held.append(ids)
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start:start + 4 * capacity]
                        n = len(own) // 4
                        rows.append((doc, k, start // 4, n, zlib.crc32(own), task, seen[n]))
                        seen[n] += 1
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=False)]
                if with_ids:
                    ends = np.append(0, np.cumsum(columns[3].to_numpy())).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(held), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, schema=schema)

    whole = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    schema = pa.schema([(c.split()[0], t) for c, t in zip(kind.split(", "), whole, strict=True)] + [("ids", pa.list_(pa.int32()))] * with_ids)
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, kind + ", ids array<int>" * with_ids)


class Complements:
    """Available lengths, with lookups of one, two or three that add up to a gap."""

    def __init__(self, counts: np.ndarray) -> None:
        self.counts = counts.copy()

    def _pair(self, gap: int, least: int = 1) -> tuple[int, int] | None:
        """The two lengths of sum ``gap`` that are furthest apart; each at least ``least``."""
        low = np.arange(least, gap // 2 + 1)
        fits = low[(self.counts[low] > 0) & (self.counts[gap - low] > (low == gap - low))]
        return (int(gap - fits[0]), int(fits[0])) if len(fits) else None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        if gap and self.counts[gap]:
            return (gap,)
        if pair := self._pair(gap):
            return pair
        for long in np.flatnonzero(self.counts[:max(gap - 1, 0)])[::-1]:
            self.counts[long] -= 1
            pair = self._pair(gap - int(long))
            self.counts[long] += 1
            if pair:
                return (int(long), *pair)
        return None


def plan(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths of their pieces) for ``counts[n]`` pieces of each length n."""
    capacity, pool, made = len(counts) - 1, Complements(counts), []
    left = np.zeros_like(counts)
    made.append((int(counts[capacity]), [capacity]))
    pool.counts[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while pool.counts[length]:
            pool.counts[length] -= 1
            rest = pool.filling(capacity - length)
            pool.counts[length] += 1
            if not rest:
                left[length], pool.counts[length] = pool.counts[length], 0
                break
            used = Counter([length, *rest])
            times = min(int(pool.counts[n]) // k for n, k in used.items())
            for n, k in used.items():
                pool.counts[n] -= times * k
            made.append((times, [length, *rest]))
    return [m for m in made if m[0]] + _best_fit(left, capacity)


def _best_fit(left: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Groups of equal sequences, filled with the longest pieces first, each in the smallest gap."""
    by_gap: dict[int, list[tuple[int, list[int]]]] = {}
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g, groups in by_gap.items() if g >= length and groups), default=capacity)
            times, held = by_gap[gap].pop() if gap < capacity else (n, [])
            fit = min(gap // length, max(1, n // times) if gap < capacity else n)
            use = min(times, n // fit)
            if times > use and gap < capacity:
                by_gap[gap].append((times - use, held))
            by_gap.setdefault(gap - fit * length, []).append((use, held + [length] * fit))
            n -= use * fit
    return [group for groups in by_gap.values() for group in groups]


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """All pieces with their place: ``sequence_id``, and the ``offset`` there in tokens."""
    cut = written(pieces(docs, tokenizer, capacity, with_ids), "pieces")
    by_task = written(cut.groupBy("length", "task").agg(F.count("*").alias("n")), "piece_counts")
    counts = np.zeros(capacity + 1, np.int64)
    for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[r.length] = r.n
    slots, sequence = [], 0
    taken = np.zeros(capacity + 1, np.int64)
    for times, lengths in plan(counts):
        offset = 0
        for n in lengths:
            slots.append((n, taken[n], sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    slots.sort()
    place = np.array(slots, np.int64).reshape(-1, 4).T

    @arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def placed(length: pa.Array, rank: pa.Array) -> pa.Array:
        n, r = length.to_numpy(), rank.to_numpy()
        k = np.searchsorted((place[0] << 48) + place[1], (n << 48) + r, "right") - 1
        return pa.StructArray.from_arrays([pa.array(place[2][k] + r - place[1][k]), pa.array(place[3][k])], ["sequence_id", "offset"])

    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = cut.join(by_task.select("length", "task", before.alias("before")), ["length", "task"])
    return (ranked.withColumn("place", placed("length", F.col("before") + F.col("rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids, "place.*"))
