"""Bounded lookups: collect a small dimension table only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound for any word list or lexicon pulled to the driver and shipped
# inside an expression. The tables in question are fixed-size dictionaries.
MAX_LOOKUP_ROWS = 200_000
# Row bound under which a table is broadcast into a join.
BROADCAST_ROWS = 2_000_000


class TooLargeError(ValueError):
    pass


def collect_bounded(df: DataFrame, limit: int = MAX_LOOKUP_ROWS):
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise TooLargeError(f"lookup table has more than {limit} rows; refusing to collect it")
    return rows


def word_list(df: DataFrame, column: str, where=None) -> list[str]:
    if where is not None:
        df = df.filter(where)
    return [r[0] for r in collect_bounded(df.select(column).where(F.col(column).isNotNull()).distinct())]


def join_dimension(big: DataFrame, dim: DataFrame, on, how: str = "inner",
                   max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join a fact table to a dimension, broadcasting the dimension only when
    a count proves it small; otherwise a shuffle join, with adaptive
    execution splitting skewed keys."""
    small = dim.limit(max_rows + 1).count() <= max_rows
    return big.join(F.broadcast(dim) if small else dim, on, how)
