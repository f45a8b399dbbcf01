"""Hard negatives for contrastive training: near vectors of another label, found exactly.

A vector is cut into segments, and each segment's mean and deviation are stored
with it. The product of two segments lies between the product of their means
plus and minus that of their deviations, times the segment's length. These
bounds, first over long segments and then over their parts, rule out rows and
anchors before exact scores are computed.

Anchors and rows are dealt into blocks of bounded size. Each pair of blocks is
one group, which keeps only the best few rows of each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.tables import checkpointed

# The most vectors of a block, of anchors or of rows.
BLOCK = 50_000

# Components of the smallest segments; a larger one joins so many smaller ones.
SEGMENT = 8
JOINED = 4

# Anchors and rows that are scored at once. A block's first rows, which set the first limits, are fewer.
ANCHORS_AT_ONCE = 1_024
ROWS_AT_ONCE = 4_096
FIRST_ROWS = 64

ANY_SCORE = 2**62


def _with_segments(width: int, kind: type) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Store vectors of up to ``width`` components compactly, with the means and deviations of their segments."""

    def store(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            exact = np.zeros((len(batch), width), kind)
            for row, vector in zip(exact, batch["vector"]):
                row[: len(vector)] = vector
            parts = exact.reshape(len(batch), -1, SEGMENT).astype(float)
            segments = np.stack([parts.mean(2), parts.std(2)], 1).astype(np.float32)
            yield batch.assign(vector=[x.tobytes() for x in exact], segments=[x.tobytes() for x in segments])

    return store


class _Vectors:
    """A block's vectors and the summaries of their segments, from the longest segments to the shortest."""

    def __init__(self, table: pd.DataFrame, kind: type, exact: type):
        self.vectors = np.frombuffer(b"".join(table["vector"]), kind).reshape(len(table), -1).astype(exact)
        stored = np.frombuffer(b"".join(table["segments"]), np.float32).reshape(len(table), 2, -1)
        length, means, deviations = SEGMENT, stored[:, 0], stored[:, 1]
        self.levels = [(length, means, deviations)]
        while means.shape[1] > 1:
            more = ((0, 0), (0, -means.shape[1] % JOINED))
            parts = [np.pad(x, more).reshape(len(table), -1, JOINED) for x in (means, deviations)]
            length, means = length * JOINED, parts[0].mean(2)
            deviations = np.sqrt(np.maximum((parts[0] ** 2 + parts[1] ** 2).mean(2) - means**2, 0))
            self.levels.insert(0, (length, means, deviations))
        # Far above what rounding can take from a bound.
        self.slack = 1e-3 * np.linalg.norm(self.vectors.astype(float), axis=1).max() + 1e-3


def _scores_between(
    anchors: _Vectors, rows: _Vectors, a: np.ndarray, r: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of the pairs of ``a`` and ``r`` that score from ``low`` to ``high`` (one of each per anchor)."""
    for (length, means, spread), (_, row_means, row_spread) in zip(anchors.levels, rows.levels):
        middle = length * (means[a] @ row_means[r].T)
        reach = length * (spread[a] @ row_spread[r].T) + anchors.slack * rows.slack
        possible = (middle + reach >= low[a, None]) & (middle - reach <= high[a, None])
        a, r = a[possible.any(1)], r[possible.any(0)]
        if not len(a):
            return a, a, a
    scores = anchors.vectors[a] @ rows.vectors[r].T
    i, j = np.nonzero((scores >= low[a, None]) & (scores <= high[a, None]))
    return a[i], r[j], scores[i, j].astype(np.int64)


def _first_of_each(window: np.ndarray, row: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """The ``count`` best pairs of each window, higher scores and then earlier rows first."""
    order = np.lexsort((row, -score, window))
    window, row, score = window[order], row[order], score[order]
    place = np.arange(len(window)) - np.searchsorted(window, window)
    return window[place < count], row[place < count], score[place < count]


def _best_rows(kind: type, exact: type, same_label: bool, count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The best rows of a block for each anchor and each of its windows of scores."""

    def best(table: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(table) or not len(queries):
            return pd.DataFrame({"anchor_id": [], "window": [], "id": [], "score": []})
        table = table.sort_values("id", ignore_index=True)
        rows, anchors = _Vectors(table, kind, exact), _Vectors(queries, kind, exact)
        row_id, row_label = table["id"].to_numpy(), table["label"].to_numpy()
        anchor_id, anchor_label = queries["id"].to_numpy(), queries["label"].to_numpy()
        windows = queries["lows"].map(len).to_numpy()
        first = np.cumsum(windows) - windows
        low, high = np.concatenate(queries["lows"].to_list()), np.concatenate(queries["highs"].to_list())
        found = []
        for begin in range(0, len(queries), ANCHORS_AT_ONCE):
            mine = np.arange(begin, min(begin + ANCHORS_AT_ONCE, len(queries)))
            kept = (np.zeros(0, np.int64),) * 3
            start, size = 0, FIRST_ROWS
            while start < len(table):
                lowest, highest = np.minimum.reduceat(low, first), np.maximum.reduceat(high, first)
                chunk = np.arange(start, min(start + size, len(table)))
                a, r, score = _scores_between(anchors, rows, mine, chunk, lowest, highest)
                right = ((anchor_label[a] == row_label[r]) == same_label) & (anchor_id[a] != row_id[r])
                a, r, score = a[right], r[right], score[right]
                # Each pair once for every window of its anchor.
                pair = np.repeat(np.arange(len(a)), windows[a])
                window = first[a][pair] + np.arange(len(pair)) - np.searchsorted(pair, pair)
                inside = (score[pair] >= low[window]) & (score[pair] <= high[window])
                new = window[inside], r[pair[inside]], score[pair[inside]]
                kept = _first_of_each(*map(np.concatenate, zip(kept, new)), count)
                # A full window takes only rows that score as high as its last one.
                last = np.flatnonzero(np.arange(len(kept[0])) - np.searchsorted(kept[0], kept[0]) == count - 1)
                low[kept[0][last]] = kept[2][last]
                start, size = start + size, min(2 * size, ROWS_AT_ONCE)
            found.append(kept)
        window, row, score = map(np.concatenate, zip(*found))
        owner = np.repeat(np.arange(len(queries)), windows)[window]
        return pd.DataFrame(
            {"anchor_id": anchor_id[owner], "window": window - first[owner], "id": row_id[row], "score": score}
        )

    return best


def hard_negatives(
    df: DataFrame, key: str, label: str, vector: str, is_anchor: Column, positives: int, negatives: int,
    lowest_percent: int, highest_percent: int,
) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of another label in reach.

    ``vector`` holds arrays of whole numbers; a score is the inner product of
    two of them, and shorter vectors count as ending in zeros. Scores may wrap
    beyond 64 bits. The positives of an anchor are the ``positives`` other rows
    of its label that score highest. A negative scores from ``lowest_percent``
    to ``highest_percent`` of its positive, and the first ``negatives`` of them
    are returned: ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores go
    by the smaller key.

    Rows with a null in the key, label, vector or one of its components take no
    part. Of rows that share a key, the one with the smallest label and vector
    counts. Other columns are ignored. An empty table has no negatives.
    """
    taken = df.select(
        F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<long>").alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    ).where("id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)")
    size = taken.agg(
        F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("width"),
        F.max(F.expr("greatest(array_max(vector), -array_min(vector))")).alias("largest"),
    ).first()
    width = max(1, math.ceil((size["width"] or 0) / SEGMENT)) * SEGMENT
    largest = size["largest"] or 0
    kind = next(t for t in (np.int16, np.int32, np.int64) if largest <= np.iinfo(t).max)
    # The smallest type in which every sum of products is exact.
    exact = next((t for t, bits in ((np.float32, 24), (np.float64, 53)) if width * largest**2 < 2**bits), np.int64)

    spark = df.sparkSession
    row_blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(size["rows"] / BLOCK))
    anchor_blocks = max(1, math.ceil(size["anchors"] / BLOCK))
    id_type, label_type = (taken.schema[c].dataType.simpleString() for c in ("id", "label"))
    stored = checkpointed(
        taken.mapInPandas(
            _with_segments(width, kind),
            f"id {id_type}, label {label_type}, vector binary, is_anchor boolean, segments binary",
        )
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector", "is_anchor", "segments")).alias("_row"))
        .select("id", "_row.*")
    )
    anchors = stored.where("is_anchor")

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Put each vector into one of its own blocks, once for every block of the other side."""
        return table.withColumns({
            own: F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))),
        }).groupBy("row_block", "anchor_block")

    def search(queries: DataFrame, same_label: bool, count: int) -> DataFrame:
        # New names for the columns that both sides share, which Spark couldn't tell apart.
        queries = queries.select("id", "label", "vector", "segments", "lows", "highs").toDF(
            "id", "label", "vector", "segments", "lows", "highs"
        )
        rows = dealt(stored, "row_block", row_blocks, "anchor_block", anchor_blocks)
        by_block = rows.cogroup(dealt(queries, "anchor_block", anchor_blocks, "row_block", row_blocks)).applyInPandas(
            _best_rows(kind, exact, same_label, count),
            f"anchor_id {id_type}, window int, id {id_type}, score long",
        )
        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
        return by_block.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)

    every = anchors.withColumns({"lows": F.array(F.lit(-ANY_SCORE)), "highs": F.array(F.lit(ANY_SCORE))})
    nearest = search(every, True, positives).select("anchor_id", F.struct("rank", "id", "score").alias("positive"))
    nearest = checkpointed(nearest.groupBy("anchor_id").agg(F.sort_array(F.collect_list("positive")).alias("positives")))
    # Percents of scores, rounded up and down to whole ones; whole hundreds apart, as large scores would overflow.
    hundreds, rest = "((p.score - pmod(p.score, 100L)) div 100)", "pmod(p.score, 100L)"
    in_reach = anchors.join(nearest, F.col("id") == F.col("anchor_id")).withColumns({
        "lows": F.expr(f"transform(positives, p -> {lowest_percent} * {hundreds} + ({lowest_percent} * {rest} + 99) div 100)"),
        "highs": F.expr(f"transform(positives, p -> {highest_percent} * {hundreds} + ({highest_percent} * {rest}) div 100)"),
    })
    return (
        search(in_reach, False, negatives)
        .join(nearest, "anchor_id")
        .withColumn("positive", F.expr("positives[window]"))
        .select(
            "anchor_id", F.col("positive.id").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
            F.col("positive.score").alias("positive_score"), F.col("score").alias("negative_score"),
        )
    )
