"""Liveness probes → deleted offers → deactivated listings.

A probe run retries an offer page up to three times; throttling (429), server errors (5xx) and
transport errors (NULL status) are not answers. The first real answer decides: 404 means the
offer was deleted, anything else that it is alive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ATTEMPTS = 3
DELETED_STATUS = 404


def _decisive(status: Column, attempt: Column) -> Column:
    return ((attempt >= 1) & (attempt <= MAX_ATTEMPTS) & status.isNotNull() & (status != 429)
            & ~((status >= 500) & (status <= 599)))


def detect_deleted(probes: DataFrame) -> DataFrame:
    """One verdict per (run_id, source_id): deleted, alive or inconclusive, and the deciding attempt.

    The deciding attempt is the lowest real answer; among its rows, any non-404 makes the offer
    alive. A single ``max`` over (-attempt, is_not_404) finds both, so the aggregate is partial
    and copies of a row never matter.
    """
    s, a = F.col("http_status"), F.col("attempt")
    pick = F.max(F.when(_decisive(s, a), F.struct((-a).alias("neg_attempt"), (s != DELETED_STATUS).alias("other"))))
    agg = probes.groupBy("run_id", "source_id").agg(pick.alias("_d"))
    verdict = (F.when(F.col("_d").isNull(), F.lit("inconclusive"))
               .when(F.col("_d.other"), F.lit("alive"))
               .otherwise(F.lit("deleted")))
    return agg.select("run_id", "source_id", verdict.alias("verdict"),
                      (-F.col("_d.neg_attempt")).cast("int").alias("decided_attempt"))


def deleted_ids(probes: DataFrame) -> DataFrame:
    """Distinct source ids that at least one run found deleted."""
    return detect_deleted(probes).where(F.col("verdict") == "deleted").select("source_id").distinct()


def active_marketplace(listings: DataFrame) -> Column:
    return (F.col("source") == "olx") & (F.col("status") == "active")


def select_active(listings: DataFrame) -> DataFrame:
    return listings.where(active_marketplace(listings)).select("source_id")


def reconcile(listings: DataFrame, probes: DataFrame, run_ts: Column) -> DataFrame:
    """Every listing; active marketplace listings whose id was found deleted become inactive."""
    gone = deleted_ids(probes).withColumn("_gone", F.lit(True))
    j = listings.join(gone, "source_id", "left")
    hit = active_marketplace(j) & F.coalesce(F.col("_gone"), F.lit(False))
    return (j.withColumn("_deactivated", hit)  # first, as it reads the status before the change
             .withColumn("status", F.when(F.col("_deactivated"), F.lit("inactive")).otherwise(F.col("status")))
             .withColumn("updated_at", F.when(F.col("_deactivated"), run_ts).otherwise(F.col("updated_at")))
             .drop("_gone"))


def deactivated_rows(listings: DataFrame, probes: DataFrame, run_ts: Column) -> DataFrame:
    """Only the listings a deletion check changes."""
    return (listings.where(active_marketplace(listings))
            .join(deleted_ids(probes), "source_id", "left_semi")
            .select("id", "source_id", F.lit("inactive").alias("status"), run_ts.alias("updated_at")))


def probe_run_summary(probes: DataFrame) -> DataFrame:
    """Per probing run: ids, verdict counts, rows, retried ids and the probing time span."""
    s, a = F.col("http_status"), F.col("attempt")
    pick = F.max(F.when(_decisive(s, a), F.struct((-a).alias("neg_attempt"), (s != DELETED_STATUS).alias("other"))))
    per_id = probes.groupBy("run_id", "source_id").agg(
        pick.alias("_d"), F.count(F.lit(1)).alias("_rows"), F.count_distinct("attempt").alias("_attempts"),
        F.min("probed_at").alias("_first"), F.max("probed_at").alias("_last"))
    deleted = F.col("_d").isNotNull() & ~F.col("_d.other")
    alive = F.col("_d").isNotNull() & F.col("_d.other")
    return per_id.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(deleted).alias("deleted"),
        F.count_if(alive).alias("alive"),
        F.count_if(F.col("_d").isNull()).alias("inconclusive"),
        F.sum("_rows").alias("rows"),
        F.count_if(F.col("_attempts") > 1).alias("retried_ids"),
        F.min("_first").alias("first_probe"),
        F.max("_last").alias("last_probe"),
    )


# Reference statement of the probe verdicts, for checking the job with DuckDB.
PROBE_VERDICTS_SQL = """
WITH d AS (
  SELECT run_id, source_id, attempt, http_status,
         attempt BETWEEN 1 AND 3 AND http_status IS NOT NULL AND http_status <> 429
           AND NOT (http_status BETWEEN 500 AND 599) AS decisive
  FROM liveness_probes
), k AS (
  SELECT run_id, source_id, min(CASE WHEN decisive THEN attempt END) AS decided_attempt
  FROM d GROUP BY run_id, source_id
)
SELECT k.run_id, k.source_id,
       CASE WHEN k.decided_attempt IS NULL THEN 'inconclusive'
            WHEN bool_and(d.http_status = 404) THEN 'deleted' ELSE 'alive' END AS verdict,
       k.decided_attempt
FROM k LEFT JOIN d ON d.run_id = k.run_id AND d.source_id = k.source_id
  AND d.attempt = k.decided_attempt AND d.decisive
GROUP BY k.run_id, k.source_id, k.decided_attempt
"""

# Reference statement of the active marketplace ids.
ACTIVE_IDS_SQL = "SELECT source_id FROM listings WHERE source = 'olx' AND status = 'active'"
