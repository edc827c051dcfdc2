"""Running sums over ordered rows that scale past one task per group.

A plain window ``partitionBy(group).orderBy(pos)`` sends a whole group to one task;
a file holding a third of all lines would then run in one task.  ``running_sum``
splits each group into blocks of consecutive positions, sums the blocks in
parallel, turns the (few) block totals into offsets, and adds each row's running
sum within its block to the offset of its block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def running_sum(
    df: DataFrame,
    by: list[str],
    order: str,
    value: Column | str,
    out: str,
    *,
    inclusive: bool = True,
    block: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``by`` group ordered by ``order``.

    ``order`` must be a non-negative integer column, unique within a group.  With
    ``inclusive=False`` a row's own value is left out.
    """
    block = block or DEFAULT_BLOCK
    value = F.col(value) if isinstance(value, str) else value
    d = df.withColumn("_rs_value", value.cast("long")).withColumn(
        "_rs_block", F.floor(F.col(order) / F.lit(block)).cast("long")
    )
    totals = d.groupBy(*by, "_rs_block").agg(F.sum("_rs_value").alias("_rs_total"))
    before = Window.partitionBy(*by).orderBy("_rs_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_rs_block", F.coalesce(F.sum("_rs_total").over(before), F.lit(0)).alias("_rs_offset")
    )
    end = 0 if inclusive else -1
    within = Window.partitionBy(*by, "_rs_block").orderBy(order).rowsBetween(Window.unboundedPreceding, end)
    local = d.withColumn("_rs_local", F.coalesce(F.sum("_rs_value").over(within), F.lit(0)))
    return (
        local.join(offsets, [*by, "_rs_block"])
        .withColumn(out, (F.col("_rs_local") + F.col("_rs_offset")).cast("long"))
        .drop("_rs_value", "_rs_block", "_rs_local", "_rs_offset")
    )


def running_state(
    df: DataFrame, by: list[str], order: str, from_0: str, from_1: str, out: str, *, block: int | None = None
) -> DataFrame:
    """Add ``out``: the state (0 or 1) in which each row is met, walking a group in ``order`` from state 0.

    The columns ``from_0`` and ``from_1`` hold the state after the row when it is met in
    state 0 and 1.  A row so keeps the state, flips it, or fixes it whatever it was; a
    block of rows does one of the three too, so blocks are summed up in parallel as in
    ``running_sum``, under the same conditions on ``order``.
    """

    def walked(d: DataFrame, groups: list[str], position: str) -> DataFrame:
        """Add ``_flips`` since the start (parity) and ``_fixed_before``: the last fixed state less its flips."""
        before = Window.partitionBy(*groups).orderBy(position).rowsBetween(Window.unboundedPreceding, -1)
        d = d.withColumn("_flips", F.coalesce(F.sum("_flip").over(before), F.lit(0)) % 2)
        d = d.withColumn("_base", F.col("_fixed").bitwiseXOR(F.col("_flips")))
        return d.withColumn("_fixed_before", F.last("_base", ignorenulls=True).over(before))

    def state(start: Column) -> Column:
        return F.coalesce("_fixed_before", start).bitwiseXOR(F.col("_flips"))

    after_0, after_1 = F.col(from_0).cast("long"), F.col(from_1).cast("long")
    d = df.withColumn("_block", F.floor(F.col(order) / F.lit(block or DEFAULT_BLOCK)).cast("long"))
    d = d.withColumn("_flip", (after_0 > after_1).cast("long")).withColumn("_fixed", F.when(after_0 == after_1, after_0))
    rows = walked(d, [*by, "_block"], order)
    blocks = rows.groupBy(*by, "_block").agg(
        (F.sum("_flip") % 2).alias("_odd"), F.max_by("_base", F.when(F.col("_base").isNotNull(), F.col(order))).alias("_last")
    )
    blocks = blocks.select(
        *by, "_block", F.when(F.col("_last").isNull(), F.col("_odd")).otherwise(0).alias("_flip"),
        F.col("_last").bitwiseXOR(F.col("_odd")).alias("_fixed"),
    )
    starts = walked(blocks, by, "_block").select(*by, "_block", state(F.lit(0).cast("long")).alias("_start"))
    return rows.join(starts, [*by, "_block"]).withColumn(out, state(F.col("_start"))).select(*df.columns, out)
