"""DuckDB statements that state what some jobs return, over the landed tables as views."""

from __future__ import annotations
from kvartal.operators.deletions import ACTIVE_IDS_SQL, PROBE_VERDICTS_SQL
from kvartal.operators.rates import DEDUPED_RATES_SQL

ORACLE_SQL: dict[str, str] = {
    "detect_deleted_listings": PROBE_VERDICTS_SQL,
    "select_active_listings": ACTIVE_IDS_SQL,
    "dedupe_exchange_rates": DEDUPED_RATES_SQL,
}
