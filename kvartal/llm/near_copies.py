"""Groups of documents with nearly the same text.

1. Documents with equal texts are one node; only distinct texts are compared.
2. ProbMinHash: each shingle of five words arrives at random registers after exponential times whose
   rate is its count in the text, and a register keeps the shingle that comes first. A shingle stops
   as soon as its next arrival is later than all registers' values. The share of registers in which
   two texts agree estimates the probability Jaccard similarity of their weighted shingles. A second
   signature gives all shingles the rate 1 and so estimates the plain Jaccard similarity, however
   often a text repeats a passage. For a text that repeats none, the two are the same.
3. Banding: texts that agree in all registers of a band are candidates. Each is linked to the smallest
   of its bucket only, so a bucket of any size gives one link a text.
4. Verification: within each group of candidates, a breadth-first search compares a text with those
   not reached so far, on the exact Jaccard similarity of their shingle sets. It finds every pair
   that joins two parts, and stops when all are joined. Groups over ``BLOCK`` shingles are compared
   block by block.

Texts without a word are in no group with others. A null id can't name a group as long as another
document of the group has one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from kvartal.llm import words
from kvartal.llm.frames import written
from kvartal.llm.shingles import distinct, mixed, shingles
from kvartal.operators.components import components

SIMILARITY = 0.8
#: Registers in a band, and bands of a signature: a pair of similarity 0.8 shares none with a chance of 3 in a million.
ROWS, BANDS = 5, 32
#: Shingles that one task compares at a time.
BLOCK = 4_000_000


def _draw(element: np.ndarray, arrival: int, stream: int) -> np.ndarray:
    return mixed(element + np.uint64((2 * arrival + stream + 1) * 0x9E3779B97F4A7C15 % 2**64))


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, a row of element hashes for each text; rows without an element stay 0."""
    first, kept = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    time, arrival = np.zeros(len(text)), 0
    while len(text):
        time = time - np.log((_draw(element, arrival, 0) >> np.uint64(11)).astype(float) / 2**53 + 2**-54) / weight
        at = text * registers + (_draw(element, arrival, 1) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = time == first[at]
        kept[at[won]] = element[won]
        open_, place = np.unique(text, return_inverse=True)
        last = first.reshape(texts, registers)[open_].max(1)
        on = time < last[place]
        text, element, weight, time, arrival = text[on], element[on], weight[on], time[on], arrival + 1
    return kept.reshape(texts, registers)


@arrow_udf(ArrayType(LongType()))
def _bands(texts: pa.Array) -> pa.Array:
    """The different hashes of each text's bands in both signatures; none for a text without a word."""
    def make(part: pa.Array) -> pa.Array:
        text, element, count = distinct(*shingles(part))
        plain = signatures(text, element, np.ones(len(text)), len(part), ROWS * BANDS)
        repeats = np.bincount(text[count > 1], minlength=len(part)) > 0
        some, weighted = repeats[text], plain.copy()
        weighted[repeats] = signatures((np.cumsum(repeats) - 1)[text[some]], element[some], count[some].astype(float), int(repeats.sum()), ROWS * BANDS)
        kept = np.stack([plain, weighted], 1).reshape(-1, 2, BANDS, ROWS)
        band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), kept.shape[:3])
        for row in range(ROWS):
            band = mixed(band * np.uint64(3) + kept[..., row])
        new = np.broadcast_to((np.bincount(text, minlength=len(part)) > 0)[:, None, None], band.shape).copy()
        new[:, 1] &= band[:, 1] != band[:, 0]
        return pa.ListArray.from_arrays(np.append(0, np.cumsum(new.sum((1, 2)))).astype(np.int32), band[new].view(np.int64))

    return words.by_group(make, texts, pa.list_(pa.int64()))


@arrow_udf(ArrayType(LongType()))
def _shingle_sets(texts: pa.Array) -> pa.Array:
    def make(part: pa.Array) -> pa.Array:
        text, element, _ = distinct(*shingles(part))
        ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(part)))).astype(np.int32)
        return pa.ListArray.from_arrays(ends, element.view(np.int64))

    return words.by_group(make, texts, pa.list_(pa.int64()))


def joined(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """For each set the first one of its group: sets are linked directly or over others."""
    size, group = np.array([len(s) for s in sets]), np.full(len(sets), -1)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.append(0, np.cumsum(size))
    rest, held = np.repeat(np.arange(len(sets)), size), codes  # of the sets not reached so far
    member = np.zeros(int(codes.max()) + 1, bool)
    for start in range(len(sets)):
        if group[start] >= 0:
            continue
        group[start], ahead = start, [start]
        while ahead:
            own = codes[ends[at := ahead.pop()]:ends[at + 1]]
            left = group[rest] < 0
            if left.mean() < 0.7:
                rest, held = rest[left], held[left]
            if not left.any():
                return group
            member[own] = True
            common = np.bincount(rest[member[held]], minlength=len(sets))
            member[own] = False
            near = np.flatnonzero((common >= similarity * (size[at] + size - common)) & (group < 0))
            group[near] = start
            ahead.extend(near)
    return group


def _verified(candidates: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) between texts of similar ``shingles`` within each group of ``candidates``."""
    size = candidates.groupBy("component").agg(F.ceil(F.sum(F.size("shingles")) / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pair = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda b: F.struct(F.least(b, own).alias("low"), F.greatest(b, own).alias("high")))

    def link(group: pa.Table) -> pa.Table:
        node = group["node"].to_numpy()
        first = joined([s.values.to_numpy() for s in group["shingles"]], similarity)
        return pa.table({"a": node, "b": node[first]})

    return (candidates.join(size, "component").withColumn("pair", F.explode(pair))
            .groupBy("component", "pair").applyInArrow(link, "a bigint, b bigint"))


def near_copies(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, node, group, group_id) of each document.

    ``node`` and ``group`` stand for a text and a group of them (null for blank texts); ``group_id`` is
    the smallest id in the group.
    """
    text = docs.select("doc_id", "text").where(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    node = F.xxhash64("text").alias("node")
    signed = written(text.select("doc_id", node, _bands("text").alias("bands")), "signatures")
    buckets = signed.groupBy("node").agg(F.min("bands").alias("bands")).select("node", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("node").alias("b"), F.max("node").alias("most")).where("b < most")
    near = written(components(buckets.join(shared, "band").select(F.col("node").alias("a"), "b")), "candidates")
    first = signed.join(near, "node", "left_semi").groupBy(F.col("node").alias("_node")).agg(F.min("doc_id").alias("_id"))
    chosen = (text.select("doc_id", "text", node).join(first, (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
              .dropDuplicates(["node"]))
    sets = written(chosen.select("node", _shingle_sets("text").alias("shingles")).join(near, "node"), "shingle_sets")
    group = components(_verified(sets, similarity))
    named = signed.select("doc_id", "node").join(group, "node", "left").select("doc_id", "node", F.coalesce("component", "node").alias("group"))
    named = written(named, "grouped")
    ids = named.groupBy("group").agg(F.min("doc_id").alias("group_id"))
    blank = docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)))
    none = F.lit(None).cast("bigint")
    return (named.join(ids, "group").select("doc_id", "node", "group", "group_id")
            .unionByName(blank.select("doc_id", none.alias("node"), none.alias("group"), F.col("doc_id").alias("group_id"))))


def one_of_each(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` with one row of each group: that of the smallest id; blank texts all stay."""
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64("text").alias("node"))
    known = near_copies(docs, similarity).where("node is not null")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "node")).alias("best")
    first = written(known.groupBy("group").agg(best).select("best.doc_id", "best.node")
                    .join(known.groupBy(F.col("node").alias("_node"), F.col("doc_id").alias("_id")).count(),
                          (F.col("node") == F.col("_node")) & F.col("doc_id").eqNullSafe(F.col("_id")))
                    .select("node", F.col("doc_id").alias("_id"), "count"), "first_copies")
    mine = lambda some: rows.join(some.withColumnRenamed("node", "_node"), (F.col("node") == F.col("_node")) & F.col("row.doc_id").eqNullSafe(F.col("_id")), "left_semi")
    blank = ~F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    once, again = mine(first.where("count = 1")), mine(first.where("count > 1")).withColumn("_id", F.col("row.doc_id"))
    return once.select("row.*").unionByName(again.dropDuplicates(["node", "_id"]).select("row.*")).unionByName(rows.where(blank).select("row.*"))
