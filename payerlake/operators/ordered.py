"""Order-dependent scans over files: the last value seen so far, per file, in file order.

A window partitioned by file would put a whole file into one task.  Instead
each file is cut into fixed-size blocks of positions: the last value inside
each block is found by a small aggregate, carried forward across blocks by a
window over the (far fewer) block rows, and combined with a running value
inside each block.  Task size is bounded by the block size whatever the file
size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_last_position(df: DataFrame, keys: Sequence[str], pos: str,
                          marks: dict[str, F.Column], inclusive: bool = True,
                          block: int = DEFAULT_BLOCK) -> DataFrame:
    """For each row, the greatest marked position at or before it (``inclusive``) or before it.

    ``marks`` maps an output column name to a boolean column; the output
    column holds the position (``pos``) of the latest row, in ``pos`` order
    within ``keys``, for which that mark is true, or null if there is none.
    Positions must be unique within ``keys``.
    """
    blk = "_blk"
    marked = df.withColumn(blk, F.floor(F.col(pos) / F.lit(block)))
    marked = marked.withColumns({f"_m_{n}": F.when(m, F.col(pos)) for n, m in marks.items()})
    per_block = marked.groupBy(*keys, blk).agg(*[F.max(f"_m_{n}").alias(f"_b_{n}") for n in marks])
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select(*keys, blk, *[F.max(f"_b_{n}").over(before).alias(f"_c_{n}") for n in marks])
    end = 0 if inclusive else -1
    within = Window.partitionBy(*keys, blk).orderBy(pos).rowsBetween(Window.unboundedPreceding, end)
    scanned = marked.withColumns({f"_r_{n}": F.max(f"_m_{n}").over(within) for n in marks})
    joined = scanned.join(carry, [*keys, blk], "left")
    result = joined.withColumns({n: F.greatest(f"_r_{n}", f"_c_{n}") for n in marks})
    helper = [blk] + [f"_{p}_{n}" for n in marks for p in ("m", "r", "c")]
    return result.drop(*helper)


def gapless_reach(df: DataFrame, keys: Sequence[str], pos: str, start: str,
                  block: int = DEFAULT_BLOCK) -> DataFrame:
    """Per key, the greatest position p such that every position ``start + 1 .. p`` is present.

    ``start`` is a per-key column (the positions already settled); the result
    is ``start`` itself when ``start + 1`` is missing.  Positions must be
    unique within ``keys``.  Counted per block of positions: a window over
    the (few) block rows finds the first block that is missing or has a gap,
    and only that block is ranked row by row, so no task holds more than one
    block of a key's rows.  Returns ``keys`` and ``reach`` for the keys that
    have rows after ``start``.
    """
    rows = df.where(F.col(pos) > F.col(start)).withColumn("_blk", F.floor(F.col(pos) / F.lit(block)))
    blocks = rows.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"), F.min(start).alias("_start"))
    lo = F.greatest(F.col("_start") + 1, F.col("_blk") * block)
    first_blk = F.floor((F.col("_start") + 1) / F.lit(block))
    order = Window.partitionBy(*keys).orderBy("_blk")
    blocks = blocks.withColumns({
        "_full": F.col("_n") == (F.col("_blk") + 1) * block - lo,
        "_expected": first_blk + F.row_number().over(order) - 1,
    }).withColumn("_in_run", F.col("_blk") == F.col("_expected"))
    bad = ~(F.col("_in_run") & F.col("_full"))
    per_key = blocks.groupBy(*keys).agg(
        F.min("_start").alias("_start"),
        F.max("_blk").alias("_last"),
        F.min_by(F.struct("_in_run", "_expected", "_blk"), F.when(bad, F.col("_blk"))).alias("_break"),
        F.max(bad.cast("int")).alias("_has_break"))
    gap_block = per_key.where((F.col("_has_break") == 1) & F.col("_break._in_run")).select(
        *keys, F.col("_break._blk").alias("_blk"))
    inside = rows.join(gap_block, [*keys, "_blk"])
    within = Window.partitionBy(*keys, "_blk").orderBy(pos)
    lo_row = F.greatest(F.col(start) + 1, F.col("_blk") * block)
    inside = inside.withColumn("_ok", F.col(pos) - lo_row + 1 == F.row_number().over(within))
    partial = inside.groupBy(*keys).agg(F.max(F.when(F.col("_ok"), F.col(pos))).alias("_partial"))
    joined = per_key.join(partial, list(keys), "left")
    before = F.greatest(F.col("_start"), F.col("_break._expected") * block - 1)
    reach = (F.when(F.col("_has_break") == 0, (F.col("_last") + 1) * block - 1)
             .when(F.col("_break._in_run"), F.coalesce("_partial", before))
             .otherwise(before))
    return joined.select(*keys, reach.cast("bigint").alias("reach"))
