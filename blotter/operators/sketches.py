"""Approximate aggregates built on small, mergeable sketches.

Distinct counts (HyperLogLog) and quantiles (KLL) are Spark's built-in sketch
aggregates with map-side partial aggregation: each task folds its rows into
one sketch per group and only sketches cross the shuffle, so a group holding a
third of the rows still ships one small sketch per task. Frequent items use a
Misra-Gries summary per partition (``mapInPandas``), and only the summaries
are shuffled. All three are mergeable, so results for separate loads can be
combined without rereading rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# HyperLogLog precision: 2^14 buckets, about 0.8% relative standard error.
HLL_LG_K = 14

# KLL sketch size parameter; k = 400 keeps rank error near 0.5%.
KLL_K = 400


def distinct_sketch(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    """A mergeable HyperLogLog sketch (binary) of the distinct values of ``col``."""
    return F.hll_sketch_agg(col, lg_k)


def approx_distinct(df: DataFrame, keys: Sequence[str | Column], col: str, name: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct ``col`` values per group; groups themselves are exact."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(distinct_sketch(col, lg_k)).alias(name))


def merge_distinct_sketches(df: DataFrame, keys: Sequence[str], sketch: str, name: str) -> DataFrame:
    """Combine stored sketches (e.g. one per load) into one estimate per group."""
    return df.groupBy(*keys).agg(F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias(name))


def approx_quantiles(
    df: DataFrame, keys: Sequence[str], col: str, probs: Sequence[float], names: Sequence[str], k: int = KLL_K
) -> DataFrame:
    """Exact count ``n`` and KLL-sketch quantiles of an integer column per group.

    Each quantile is an actual value of the group whose rank is within the
    sketch's rank error of the requested one.
    """
    sketch = F.kll_sketch_agg_bigint(F.col(col).cast("bigint"), F.lit(k))
    agg = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), sketch.alias("_sketch")
    )
    return agg.select(
        *keys,
        "n",
        *[
            F.kll_sketch_get_quantile_bigint("_sketch", F.lit(p)).cast("bigint").alias(nm)
            for p, nm in zip(probs, names)
        ],
    )


FREQUENT_SCHEMA = T.StructType(
    [
        T.StructField("item", T.StringType()),
        T.StructField("weight", T.LongType()),
        T.StructField("is_total", T.BooleanType()),
    ]
)


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with ``capacity`` counters.

    Each batch is counted with pandas, merged into the running summary, and the
    summary is pruned back to ``capacity`` counters by subtracting the
    (capacity+1)-th largest count: the mergeable-summary rule, so every kept
    count underestimates the true partition count by at most n / (capacity + 1).
    The total number of items is emitted alongside.
    """
    import pandas as pd

    def summarize(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            items = batch["item"].dropna()
            total += len(items)
            counts = counts.add(items.value_counts(), fill_value=0).astype("int64")
            if len(counts) > capacity:
                ordered = counts.sort_values(ascending=False, kind="stable")
                cut = int(ordered.iloc[capacity])
                kept = ordered.iloc[:capacity] - cut
                counts = kept[kept > 0]
        out = pd.DataFrame({"item": counts.index.astype(object), "weight": counts.values.astype("int64")})
        out["is_total"] = False
        totals = pd.DataFrame({"item": [None], "weight": [total], "is_total": [True]})
        yield pd.concat([out, totals], ignore_index=True)

    return summarize


def frequent_items(df: DataFrame, col: Column, support: float, error: float) -> DataFrame:
    """Items holding at least ``support`` of the non-NULL values, with approximate counts.

    A Misra-Gries summary of ``ceil(1/error)`` counters per partition runs in
    ``mapInPandas``; only the summaries are shuffled and summed. Each estimate
    is below the true count by at most ``error * N``, so keeping estimates of at
    least ``(support - error) * N`` returns every item at or above ``support``
    and none below ``support - error``. Returns ``item, count_est``.
    """
    import math

    capacity = math.ceil(1.0 / error)
    summaries = df.select(col.alias("item")).mapInPandas(_misra_gries(capacity), FREQUENT_SCHEMA)
    merged = summaries.where(~F.col("is_total")).groupBy("item").agg(F.sum("weight").alias("weight"))
    # N is a plain count: a native scan of one column, not a second Python pass.
    total = df.agg(F.count(col)).scalar()
    threshold = (F.lit(support) - F.lit(error)) * total
    return merged.where(F.col("weight") >= threshold).select(
        F.col("item"), F.col("weight").cast("bigint").alias("count_est")
    )
