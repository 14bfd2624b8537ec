"""Groups of nearly equal embedding vectors within a label.

Equal vectors of a label are one node. Nodes fall into buckets by Euclidean p-stable hashing: in each
of several tables, random projections of the unit vector are cut into steps of fixed width, and vectors
with equal steps share a bucket. Within a bucket exact cosines in double precision decide. A pair that
meets in several tables counts in the first of them alone, so the number of links is exact for all
pairs found. Buckets are compared in blocks, and a task returns counts and one link a vector, never
pairs.

With the steps below, a pair of cosine 0.98 is missed with a chance of about 1 in 20,000, a closer one
far less often. Only vectors of the same length link. Vectors that are null, empty, zero, or hold a
null or non-finite component, and vectors without a label, link with nothing.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, LongType

from kvartal.llm.frames import written
from kvartal.operators.components import components

COSINE = 0.98
TABLES, PROJECTIONS, STEP = 14, 8, 2.0
#: Vectors of a bucket that one task compares with as many others.
BLOCK = 4096
#: About as many bucket members go to a task.
MEMBERS = 20_000


@lru_cache(4)
def _projections(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    draw = np.random.default_rng(size)
    axes, shift = draw.normal(size=(size, TABLES * PROJECTIONS)), draw.uniform(0, STEP, TABLES * PROJECTIONS)
    return axes, shift, draw.integers(1, 2**62, (TABLES, PROJECTIONS)) * 2 + 1


@arrow_udf(ArrayType(LongType()))
def _buckets(vectors: pa.Array) -> pa.Array:
    """A bucket number for each table, among vectors of the same length; none for vectors that can't link."""
    sizes = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    hashes, able = np.zeros((len(vectors), TABLES), np.int64), np.zeros(len(vectors), bool)
    for size in np.unique(sizes[sizes > 0]).tolist():
        axes, shift, mix = _projections(size)
        at = np.flatnonzero(sizes == size)
        x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
        with np.errstate(all="ignore"):
            unit = x / np.abs(x).max(1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        finite = np.isfinite(unit).all(1)
        steps = np.floor((unit[finite] @ axes + shift) / STEP).astype(np.int64).reshape(-1, TABLES, PROJECTIONS)
        hashes[at[finite]], able[at[finite]] = (steps * mix).sum(2), True
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(able * TABLES)).astype(np.int32), hashes[able].ravel())


def _join(group: np.ndarray, i: np.ndarray, j: np.ndarray) -> None:
    """Join the groups of each i and j in place; every member holds the first place of its group."""
    while len(i):
        a, b = group[i], group[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(group, np.maximum(a, b), np.minimum(a, b))
        while (group[group] != group).any():
            group[:] = group[group]


def _compare(bucket: pa.Table, cosine: float) -> pa.Table:
    """(a, b, links): for vector a its number of new links, and the first vector b that they lead to, directly or over others."""
    bucket = bucket.sort_by([("table", "ascending"), ("label", "ascending"), ("bucket", "ascending"), ("low", "ascending"), ("high", "ascending")])
    node, weight, block = (bucket[c].to_numpy() for c in ("node", "weight", "block"))
    x = bucket["embedding"].combine_chunks().flatten().to_numpy().astype(float).reshape(len(node), -1)
    x /= np.abs(x).max(1, keepdims=True)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    hashes = bucket["buckets"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    keys = np.stack([bucket[c].to_numpy() for c in ("table", "label", "bucket", "low", "high")], 1)
    ends = np.append(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1, len(keys))
    found, start = [], 0
    for end in ends:
        table, _, _, low, high = keys[start]
        group, links = np.arange(end - start), np.zeros(end - start, np.int64)
        for at in range(start, end, 1024):  # a strip of the bucket against the whole bucket
            i, j = np.nonzero(x[at:min(at + 1024, end)] @ x[start:end].T >= cosine)
            i, j = i + at, j + start
            once = (i != j) & ~(hashes[i, :table] == hashes[j, :table]).any(1)
            if low != high:
                once &= block[i] != block[j]
            i, j = i[once], j[once]
            if len(i):
                near, first = np.unique(i, return_index=True)
                links[near - start] = np.add.reduceat(weight[j], first)
                _join(group, i - start, j - start)
        near = np.flatnonzero(links)
        found.append((node[start + near], node[start + group[near]], links[near]))
        start = end
    a, b, links = (np.concatenate(c) for c in zip(*found, strict=True)) if found else [np.zeros(0, np.int64)] * 3
    return pa.table({"a": a, "b": b, "links": links})


def near_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """vec_id, n_links, component_id (the smallest id reachable by links) and kept, for each vector."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), F.col("embedding").cast("array<float>"))
    node = F.when(F.col("label").isNotNull() & F.col("embedding").isNotNull(), F.xxhash64("label", "embedding")).alias("node")
    own = rows.withColumn("node", node)
    nodes = written(own.where("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("weight"))
                    .withColumn("size", F.size("embedding")).withColumn("buckets", _buckets("embedding")).where("size(buckets) > 0"), "vectors")
    members = nodes.select("node", "label", "size", F.posexplode("buckets").alias("table", "bucket"))
    full = members.groupBy("table", "label", "size", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = max(1, nodes.count() * TABLES // MEMBERS)
    blocks = F.ceil(F.col("n") / BLOCK)
    block = F.pmod(F.xxhash64("node"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("bigint"), blocks - 1), lambda k: F.struct(F.least(k, block).alias("low"), F.greatest(k, block).alias("high")))
    dealt = (members.join(full, ["table", "label", "size", "bucket"]).select("node", "table", "bucket", block.alias("block"), F.explode(pairs).alias("pair"))
             .select("*", "pair.*").join(nodes, "node")
             .withColumn("part", F.pmod(F.xxhash64("table", "label", "bucket", "pair"), F.lit(parts))).drop("pair"))
    found = written(dealt.groupBy("size", "part").applyInArrow(lambda t: _compare(t, cosine), "a bigint, b bigint, links bigint"), "vector_links")
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    group = components(found)
    known = written(own.drop("embedding", "label").join(nodes.select("node", "weight"), "node", "left")
                    .join(links, "node", "left").join(group, "node", "left")
                    .select("vec_id", F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                            F.when(F.col("weight").isNotNull(), F.coalesce("component", "node")).alias("group")), "vector_groups")
    ids = known.where("group is not null").groupBy("group").agg(F.min("vec_id").alias("least"))
    return (known.join(ids, "group", "left").withColumn("component_id", F.coalesce("least", "vec_id"))
            .select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept")))
