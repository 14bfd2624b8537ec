"""Places in a total order, and exact medians, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kvartal.operators.common import null_safe_join
from kvartal.sources.sinks import new_path, write_table

#: Bits of a written row number that count within its partition.
_WITHIN = (1 << 33) - 1


def with_rank(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place from 0 (``rank``) in the order, which must tell all rows apart.

    Rows are sorted in ranges, and the sizes of the ranges before a row's own are added to its place there.
    """
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id())
    written = write_table(ranged, new_path(rows.sparkSession, "ranked"))
    sizes = written.groupBy(F.shiftright("_at", 33).alias("_range")).agg(F.count("*").alias("_n"))  # one row a partition
    before = F.coalesce(F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = F.broadcast(sizes.select("_range", before.alias("_before")))
    return (written.join(ranges, F.shiftright("_at", 33) == F.col("_range"))
            .withColumn("rank", F.col("_before") + F.col("_at").bitwiseAND(_WITHIN)).drop("_at", "_range", "_before"))


def exact_median(rows: DataFrame, keys: list[str], value: str, tie: str = "id") -> DataFrame:
    """The exact ``median`` of ``value`` per group (the mean of the two middle ones for even counts), and its size ``n``.

    ``tie`` is a column that tells rows with equal values apart.
    """
    ranked = with_rank(rows.select(*keys, value, tie), [F.col(c) for c in (*keys, value, tie)])
    groups = ranked.groupBy(*keys).agg(F.min("rank").alias("_first"), F.count("*").alias("n"))
    place = F.col("rank") - F.col("_first")
    middle = null_safe_join(ranked, groups, keys).where((place == F.floor((F.col("n") - 1) / 2)) | (place == F.floor(F.col("n") / 2)))
    return middle.groupBy(*keys).agg(F.avg(value).alias("median"), F.first("n").alias("n"))
