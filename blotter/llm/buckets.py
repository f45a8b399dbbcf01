"""Links between the members of buckets, without emitting all pairs of a bucket.

Near-duplicate searches place rows into buckets such that close rows share
one. Within a bucket only enough links are emitted to keep everything
connected that all close pairs would connect: at most one per member of a
large bucket. Buckets too large for one task are split into blocks, and each
pair of blocks is compared as a group of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Members of a bucket that a single task compares. A bucket with more is split
# into blocks of half this number.
BUCKET_ROWS = 20_000

# Buckets up to this size are compared pair by pair, many at a time.
FEW = 8

Closeness = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _spanning_links(nodes: np.ndarray, values: np.ndarray, close: Closeness) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links found by walking from member to close member until no other is in reach."""
    left = np.arange(len(nodes))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            hit = close(values[left], values[at])
            if hit.any():
                found, left = left[hit], left[~hit]
                yield np.full(len(found), nodes[at]), nodes[found]
                reached.extend(found)


def link_groups(
    groups: np.ndarray, nodes: np.ndarray, values: np.ndarray, close: Closeness
) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) within groups; equal ids in ``groups`` stand side by side."""
    if not len(groups):
        return nodes, nodes
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    sizes = np.diff(np.r_[starts, len(groups)])
    few = np.repeat(sizes <= FEW, sizes)
    found = [(nodes[:0], nodes[:0])]
    for step in range(1, FEW):
        at = np.flatnonzero(few[step:] & (groups[step:] == groups[:-step]))
        at = at[close(values[at], values[at + step])]
        found.append((nodes[at], nodes[at + step]))
    for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW]):
        members = slice(start, start + size)
        found.extend(_spanning_links(nodes[members], values[members], close))
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def bucket_links(placed: DataFrame, decode: Callable[[pd.Series], np.ndarray], close: Closeness) -> DataFrame:
    """Links (a, b) between nodes that share a bucket and are close.

    ``placed`` has the columns bucket (long), node (long) and value. ``decode``
    turns a series of values into an array with one row per value, and
    ``close`` compares two such arrays row by row, or one with a single row.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = rest[["bucket", "first", "second"]].to_numpy()
            ids = np.r_[0, np.cumsum((keys[1:] != keys[:-1]).any(axis=1))] if len(keys) else np.arange(0)
            ended = int(np.searchsorted(ids, ids[-1])) if len(ids) else 0
            yield linked(ids[:ended], rest.iloc[:ended])
            rest = rest.iloc[ended:]
        if rest is not None:
            yield linked(np.zeros(len(rest), np.int64), rest)

    def linked(ids: np.ndarray, rows: pd.DataFrame) -> pd.DataFrame:
        if len(rows) < 2:
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        a, b = link_groups(ids, rows["node"].to_numpy(np.int64), decode(rows["value"]), close)
        return pd.DataFrame({"a": a, "b": b})

    crowded = (
        placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET_ROWS)
        .select("bucket", F.ceil(F.col("n") / (BUCKET_ROWS // 2)).cast("int").alias("blocks"))
    )
    pairs = F.when(F.col("blocks").isNull(), F.expr("array(struct(0 as first, 0 as second))")).otherwise(
        F.expr(
            "transform(filter(sequence(0, blocks - 1), k -> k != own),"
            " k -> struct(least(k, own) as first, greatest(k, own) as second))"
        )
    )
    dealt = (
        placed.join(crowded, "bucket", "left").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)"))
        .select("bucket", "node", "value", F.explode(pairs).alias("pair"))
        .select("bucket", "pair.*", "node", "value")
    )
    keys = ["bucket", "first", "second"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "a long, b long")
