"""Join helpers that keep the broadcast decision tied to a proven size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in source rows, that is shipped whole to every task. A
# lookup derived by grouping a table never has more rows than that table,
# and its rows are a few short strings, so this bounds the broadcast to tens
# of megabytes. Larger lookups fall back to a shuffle join, where adaptive
# execution splits skewed partitions of the large side.
BROADCAST_ROW_LIMIT = 500_000


def bounded_broadcast(lookup: DataFrame, source_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``lookup`` for broadcast when its source table has at most ``limit`` rows."""
    return F.broadcast(lookup) if source_rows <= limit else lookup
