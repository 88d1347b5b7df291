"""Deterministic surrogate keys.

A key is the lower-case hex SHA-256 of the key columns rendered as text. With one
column the key is NULL when the value is NULL. With several, the parts are joined by
``||`` and a NULL part is left out together with its separator, so the key is never
NULL (all parts NULL hashes the empty string). Timestamps render in the session zone
(pinned to UTC) as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = "||"


def surrogate_key(*cols: Column | str) -> Column:
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    if not parts:
        raise ValueError("surrogate_key needs at least one column")
    if len(parts) == 1:
        return F.sha2(parts[0], 256)
    return F.sha2(F.concat_ws(SEPARATOR, *parts), 256)
