"""Mixing of sources to target sizes by entropy balancing.

Every document gets a rate, the number of times that the mix repeats it on
average. Of all rates that meet the targets, entropy balancing takes those
closest to 1 in relative entropy, with every word counting alike. They have
the form exp(sum of one multiplier per category of the document), and the
multipliers solve a convex dual problem. Newton steps find them: the gradient
and the curvature of each category come from one aggregation over the table of
category combinations, into which the documents are summed once. Rates are
then rounded into whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from blotter.llm.tables import checkpointed, keeps_columns, running_totals

# Relative error of a category's total at which the Newton steps end, and their highest number.
TOLERANCE = 1e-9
MAX_STEPS = 60

# Lots into which the documents of each size class are drawn for rounding.
LOTS = 64


def weighted_targets(sizes: DataFrame, name: str, weights: Sequence[float], max_rate: float) -> DataFrame:
    """Return (name, size, target) for each source of ``sizes`` (name, size).

    Sources in code-point order, null last, get the weights in turn and share
    the size of all in that proportion. No target passes ``max_rate`` times its
    source's size; what lies above is shared out again by weight.
    """
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), F.expr(f"cast(_turn % {len(weights)} + 1 as int)"))
    weighed = running_totals(sizes, [F.col(name).asc_nulls_last()], {}, "_turn").withColumn("_weight", turn)
    limit = F.col("size") * max_rate
    filled = running_totals(
        weighed, [limit / F.col("_weight"), F.col(name)],
        {"_full": limit, "_weights": F.col("_weight"), "_sizes": F.col("size")},
        exact=False,
    )
    # With the sources before this one at their limits, the others get this much for each unit of weight.
    # It is highest where exactly those sources are at their limits that should be.
    share = (F.col("_sizes_total") - F.col("_full")) / (F.col("_weights_total") - F.col("_weights"))
    level = filled.agg(F.max(share)).first()[0] or 0.0
    return weighed.select(name, "size", F.least(limit, F.col("_weight") * level).cast("double").alias("target"))


def _same(left: str, right: str) -> Column:
    return F.col(left).eqNullSafe(F.col(right))


def balanced_rates(cells: DataFrame, size: str, targets: Mapping[str, DataFrame], max_rate: float) -> DataFrame:
    """Add ``rate`` to ``cells``, sizes by combination of categories, so that the targets are met.

    ``targets`` has for each category column a table (category, target). Where
    the targets can't all be met, the last steps come as near as they can.
    """
    rated = cells.withColumn("_log", F.lit(0.0))
    for _ in range(MAX_STEPS):
        worst = 0.0
        for column, wanted in targets.items():
            now = rated.groupBy(F.col(column).alias("_category")).agg(F.sum(F.col(size) * F.exp("_log")).alias("_now"))
            goal = wanted.select(F.col(wanted.columns[0]).alias("_goal_of"), F.col("target").alias("_target"))
            # The curvature of the dual equals the present total, so this is the Newton step.
            step = F.when(F.col("_now") > 0, (F.col("_target") - F.col("_now")) / F.col("_now")).otherwise(0.0)
            steps = now.join(goal, _same("_category", "_goal_of"), "left").select(
                "_category", F.coalesce(step, F.lit(0.0)).alias("_step")
            )
            moved = rated.join(steps, _same(column, "_category"))
            log = F.least(F.col("_log") + F.col("_step"), F.lit(math.log(max_rate)))
            moved = moved.withColumn("_moved", F.abs(log - F.col("_log"))).withColumn("_log", log)
            moved = checkpointed(moved.select(*cells.columns, "_log", "_moved"))
            worst = max(worst, moved.agg(F.max("_moved")).first()[0] or 0.0)
            rated = moved.drop("_moved")
        if worst < TOLERANCE:
            break
    return rated.select(*cells.columns, F.exp("_log").alias("rate"))


def _copies(lots: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for the lots of one combination of categories, largest documents first.

    Each lot gets the number of copies next to its rate, up or down, that keeps
    the running size nearest to the wanted one. What large documents leave open
    is so made up for by smaller ones.
    """
    lots = lots.sort_values(["_class", "_lot"], ascending=[False, True], ignore_index=True)
    open_size, copies = 0.0, []
    for size, rate in zip(lots["_size"].tolist(), lots["rate"].tolist()):
        least = max(math.ceil(round(rate, 6)) - 1, 0)
        open_size += (rate - least) * size
        extra = int(size > 0 and open_size >= size / 2)
        open_size -= extra * size
        copies.append(least + extra)
    return lots.assign(copies=copies)


@keeps_columns("key", "size", "targets")
def mix_to_targets(
    docs: DataFrame, key: str, size: str, targets: Mapping[str, DataFrame], max_rate: float = 3.0
) -> DataFrame:
    """Add ``copies``, how often the mix repeats each document, so that sizes near their targets.

    ``targets`` maps category columns of ``docs`` to tables of categories (their
    first column) and ``target`` sizes. A null category is one like any other,
    and one without a target keeps its size where other columns allow. No
    document gets more than ``max_rate`` copies, rounded up. A hash of the key
    deals the documents of each size class into lots, and a lot's documents are
    copied alike, so reruns agree. Null sizes count as 0. An empty table stays
    empty. An earlier column ``copies`` is replaced.
    """
    columns = list(targets)
    drawn = docs.withColumns({
        "_class": F.length(F.bin(F.coalesce(size, F.lit(0)))), "_lot": F.pmod(F.xxhash64(key), F.lit(LOTS))
    })
    lots = checkpointed(
        drawn.groupBy(*columns, "_class", "_lot").agg(F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("_size"))
    )
    rated = balanced_rates(lots.groupBy(*columns).agg(F.sum("_size").alias("_size")), "_size", targets, max_rate)
    rated = rated.select(*[F.col(c).alias(f"_{c}") for c in columns], "rate")
    of_cell = [_same(c, f"_{c}") for c in columns]
    priced = lots.join(rated, of_cell).select(*lots.columns, "rate")
    schema = StructType([*priced.schema.fields, StructField("copies", IntegerType())])
    # A group holds at most one row for each size class and lot.
    rounded = priced.groupBy(*columns).applyInPandas(_copies, schema)
    rounded = rounded.select([F.col(c).alias(f"_{c}") for c in [*columns, "_class", "_lot"]] + ["copies"])
    return drawn.join(F.broadcast(rounded), [*of_cell, _same("_class", "__class"), _same("_lot", "__lot")]).select(
        *docs.columns, "copies"
    )
