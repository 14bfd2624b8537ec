"""Row identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uuid_v7(ts: Column, *key: Column) -> Column:
    """Lower-case hyphenated UUIDv7 text.

    The first 48 bits are the milliseconds of ``ts``; the version nibble is 7 and the variant bits
    are ``10``. The remaining 74 bits come from SHA-256 of the natural key (length-prefixed parts),
    so a replay of the same key at the same time gives the same id and distinct keys get
    distinct ids.
    """
    parts = []
    for k in key:
        parts += [F.length(k).cast("string"), F.lit(":"), k]
    h = F.sha2(F.concat(*parts), 256)
    millis = F.lpad(F.lower(F.hex(F.unix_millis(ts))), 12, "0")
    variant_nibble = F.lower(F.hex(F.conv(F.substring(h, 4, 1), 16, 10).cast("int") % 4 + 8))
    return F.concat(
        F.substring(millis, 1, 8), F.lit("-"),
        F.substring(millis, 9, 4), F.lit("-"),
        F.lit("7"), F.substring(h, 1, 3), F.lit("-"),
        variant_nibble, F.substring(h, 5, 3), F.lit("-"),
        F.substring(h, 8, 12),
    )
