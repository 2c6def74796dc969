"""Size checks that decide whether a table is small enough to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads no more than ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows

