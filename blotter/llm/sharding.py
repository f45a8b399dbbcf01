"""Contiguous shards of nearly equal size, cut from global prefix sums."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.tables import running_totals


def balanced_shards(df: DataFrame, size: Column, order: Sequence[Column | str], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in its shard.

    Rows keep the given order: shards are contiguous ranges of it, cut wherever
    the running size passes another equal part of the total. A row belongs to
    the shard that its middle falls into, so a shard's size is off by at most
    one row at either end. Slots are gapless from 0. ``order`` should be total
    over distinct rows. Null sizes count as 0; if all sizes are 0, all rows are
    in shard 0. An empty table stays empty. Earlier columns named ``shard`` or
    ``slot`` are replaced.
    """
    row = F.struct(*[c for c in df.columns if c not in ("shard", "slot")]).alias("_row")
    ordered = [(F.col(c) if isinstance(c, str) else c).alias(f"_order_{k}") for k, c in enumerate(order)]
    sized = df.select(row, F.coalesce(size, F.lit(0)).cast("long").alias("_size"), *ordered)
    by = [F.col(f"_order_{k}") for k in range(len(order))]
    placed = running_totals(sized, by, {"_before": F.col("_size")}, "_position")
    middle = F.col("_before") + F.col("_size") / 2
    shard = F.when(F.col("_before_total") > 0, F.floor(middle * shards / F.col("_before_total"))).otherwise(0)
    cut = placed.withColumn("shard", F.least(shard, F.lit(shards - 1)).cast("int"))
    starts = cut.groupBy("shard").agg(F.min("_position").alias("_start"))
    return cut.join(F.broadcast(starts), "shard").select(
        "_row.*", "shard", (F.col("_position") - F.col("_start")).alias("slot")
    )
