"""Small-side lookups: broadcast a side only after its size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a lookup side may have to be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Return ``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when
    the side turns out to be large; a large side is returned unhinted and the
    join falls back to a shuffle join chosen by adaptive execution.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def apart(key: str, *row: str) -> F.Column:
    """A text key to join on in which rows without one get values of their own.

    Equal keys go to one task of a join, null included; rows that cannot
    match are spread by a hash of the columns ``row`` instead.
    """
    return F.coalesce(F.col(key), F.concat(F.lit("\0"), F.xxhash64(*row).cast("string")))


def listed_codes(codes: DataFrame, code_col: str = "code") -> DataFrame:
    """Distinct trimmed, non-blank codes of an allow-list, as column ``code``."""
    from payerlake.functions.text import clean

    return (codes.select(clean(code_col).alias("code"))
            .where(F.col("code").isNotNull())
            .distinct())
