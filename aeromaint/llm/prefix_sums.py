"""Running totals over groups of any size.

An ordinary window puts a whole group into one task.  Here each group is cut
into slices by a hash of its rows, the slices' totals are summed first, and
each row then needs only its own slice: two short steps instead of a long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, group: list[str], order: Column, amount: Column,
                  name: str, slices: int) -> DataFrame:
    """Adds ``name``: the sum of ``amount`` over the rows before each row of its group.

    Rows of a group come in the order of their slice, a hash of ``order``, and
    within it of ``order``: a fixed permutation.  ``df`` should be a stored
    table, since it is read twice; rows that are equal in ``order`` may swap.
    """
    cut = df.withColumns({
        "_slice": F.pmod(F.xxhash64(order, F.lit(7)), F.lit(slices)),
        "_order": order,
        "_amount": amount,
    })
    slice_key = [*group, "_slice"]
    sums = cut.groupBy(*slice_key).agg(F.sum("_amount").alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*slice_key, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = (Window.partitionBy(*slice_key).orderBy("_order")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        cut.join(before, slice_key)
        .withColumn(name, F.col("_before") + F.coalesce(F.sum("_amount").over(within), F.lit(0)))
        .select(*df.columns, name)
    )


def slices_for(rows: int, rows_per_slice: int = 20_000, least: int = 64) -> int:
    """Slices that keep a slice of the largest possible group near ``rows_per_slice``."""
    return max(least, -(-rows // rows_per_slice))
