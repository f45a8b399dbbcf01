"""Document fingerprints whose digits differ as often as the texts are edited.

A random walk over the characters embeds a text into a longer string: at each
step it writes the character it stands on, and a random bit, shared by all
texts for that step and character, tells whether it moves on to the next one.
Two texts take the same walk up to an edit and soon fall into step again after
it, so their edit distance becomes a Hamming distance between the embeddings.

The fingerprint samples the embedding at shared random places, spread evenly
over its whole length. Groups of sampled digits serve as bands: documents that
agree in one are compared by their whole fingerprints. The more documents there
are, the more digits a band has, so that few unrelated ones agree in it by chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import ceil, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.buckets import bucket_links
from blotter.llm.components import connected_groups
from blotter.llm.tables import checkpointed, keeps_columns

SAMPLES = 256
SEED = 20_240_229

# The shared random bits repeat after this many steps, and for characters equal in this many low bits of a hash.
PERIOD = 1 << 14
CLASSES = 64

# Characters whose walks are taken side by side, which bounds the memory of a task.
CHARACTERS_AT_ONCE = 2_000_000

# With fewer texts than this, a step of all at once takes longer than a step of each. A text that
# walks alone is taken in parts of so many characters.
SIDE_BY_SIDE = 32
CHARACTERS_ALONE = 500_000

# Two digits of unrelated texts still agree by chance, as hashes do and because letters repeat.
CHANCE = 1 / 16

# A band has at least so many digits, and as many more as keep unrelated texts apart: letters repeat, so
# with every further digit about one in eight of them still agrees.
BAND_DIGITS = 6
AGREE_BY_CHANCE = 8

# There are so many bands that this share of the pairs of the least likeness agrees in none of them.
MISSED = 0.0045


def _shared_randomness() -> tuple[np.ndarray, np.ndarray]:
    """How long a walk stays on a character by (class, step), and the sampled places.

    The places of one digit form an increasing row. A text of any length uses
    the last of them that lies within its embedding: that place is uniform over
    the embedding, and texts of nearly the same length nearly always share it.
    """
    random = np.random.default_rng(SEED)
    stay = random.geometric(0.5, (CLASSES, PERIOD)).astype(np.uint8)
    places = [np.zeros(SAMPLES)]
    while places[-1].min() < 2**48:
        places.append(np.floor(np.maximum(places[-1], 1) / random.random(SAMPLES)) + 1)
    return stay.ravel(), np.stack(places, axis=1)


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread whole numbers over 64 bits."""
    values = (values ^ values >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return (values ^ values >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _walks(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray, stay: np.ndarray) -> np.ndarray:
    """The step at which each character's stay ends, for texts laid end to end in ``codes``.

    Texts walk side by side until only the longest are left; these go on one by one.
    """
    rows = np.empty(len(codes), np.int32)
    for first in range(0, len(codes), CHARACTERS_ALONE):
        part = codes[first : first + CHARACTERS_ALONE].astype(np.uint64)
        rows[first : first + CHARACTERS_ALONE] = (_mix(part) >> np.uint64(58)).astype(np.int32) * PERIOD
    order = np.argsort(-lengths, kind="stable")
    starts, falling = starts[order], -lengths[order]
    ends = np.zeros(len(codes), np.int64)
    step = np.zeros(len(order), np.int64)
    together = -int(falling[SIDE_BY_SIDE]) if len(order) > SIDE_BY_SIDE else 0
    for place in range(together):
        going = int(np.searchsorted(falling, -place))
        at = starts[:going] + place
        step = step[:going]
        step = step + stay[rows[at] + (step & (PERIOD - 1))]
        ends[at] = step
    stays, last = stay.tobytes(), PERIOD - 1
    for start, length, reached in zip(starts, -falling[falling < -together], step.tolist()):
        for first in range(start + together, start + length, CHARACTERS_ALONE):
            part = rows[first : min(first + CHARACTERS_ALONE, start + length)]
            walk = accumulate(part.tolist(), lambda at, row: at + stays[row | at & last], initial=reached)
            ends[first : first + len(part)] = np.fromiter(walk, np.int64, len(part) + 1)[1:]
            reached = int(ends[first + len(part) - 1])
    return ends


def edit_fingerprints(texts: Sequence[str | None]) -> np.ndarray:
    """One row of ``SAMPLES`` digits from 0 to 15 for each text; null and empty texts have only zeros."""
    stay, places = _shared_randomness()
    digits = np.zeros((len(texts), SAMPLES), np.uint8)
    row = 0
    while row < len(texts):
        first, size, part = row, 0, []
        while row < len(texts) and (not part or size + len(texts[row] or "") <= CHARACTERS_AT_ONCE):
            part.append(texts[row] or "")
            size, row = size + len(part[-1]), row + 1
        codes = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(t) for t in part])
        starts = np.cumsum(lengths) - lengths
        ends = _walks(codes, starts, lengths, stay)
        for k in np.flatnonzero(lengths):
            own = ends[starts[k] : starts[k] + lengths[k]]
            used = np.take_along_axis(places, (places < own[-1]).sum(axis=1, keepdims=True) - 1, axis=1)[:, 0]
            stood_on = codes[starts[k] + np.searchsorted(own, used, side="right")]
            digits[first + k] = _mix(used.astype(np.uint64) << np.uint64(21) ^ stood_on) >> np.uint64(60)
    return digits


def packed(digits: np.ndarray) -> list[bytes]:
    """Fingerprints as bytes with two digits each."""
    return [row.tobytes() for row in digits[:, ::2] << 4 | digits[:, 1::2]]


def unpacked(values: Sequence[bytes]) -> np.ndarray:
    pairs = np.frombuffer(b"".join(values), np.uint8).reshape(-1, SAMPLES // 2)
    return np.stack([pairs >> 4, pairs & 15], axis=2).reshape(-1, SAMPLES)


def edit_fingerprint_column(text: str):
    """Column with the fingerprint of a text, as bytes of two digits each."""

    @F.pandas_udf("binary")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(packed(edit_fingerprints(list(texts.where(texts.notna(), None)))))

    return of(F.col(text))


def likeness_column(one: str, other: str):
    """Column with the likeness of two fingerprints."""

    @F.pandas_udf("double")
    def of(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(likeness(unpacked(left), unpacked(right)))

    return of(F.col(one), F.col(other))


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal digits beyond chance, from 0 (unrelated) to 1 (equal)."""
    return np.clip(((one == other).mean(axis=-1) - CHANCE) / (1 - CHANCE), 0, 1)


def _bands(texts: int, least_likeness: float) -> np.ndarray:
    """The digits of each band, one row per band, for so many different fingerprints."""
    size = min(max(BAND_DIGITS, ceil(log(max(texts, 1), AGREE_BY_CHANCE)) + 2), SAMPLES)
    agree = (least_likeness + (1 - least_likeness) * CHANCE) ** size
    count = ceil(log(MISSED) / log1p(-agree)) if agree < 1 else 1
    random = np.random.default_rng(SEED)
    # Bands share no digit as long as there are enough of them.
    rounds = [random.permutation(SAMPLES)[: SAMPLES // size * size] for _ in range(0, count, SAMPLES // size)]
    return np.concatenate(rounds)[: count * size].reshape(count, size)


def band_column(column: str, bands: np.ndarray):
    """Column with one number for each band of a fingerprint, equal if all of the band's digits are."""

    @F.pandas_udf("array<long>")
    def of(values: pd.Series) -> pd.Series:
        digits = unpacked(values)
        found = np.tile(np.arange(len(bands), dtype=np.int64), (len(values), 1))
        for place in bands.T:
            found = found * 16 + digits[:, place]
        return pd.Series(list(found))

    return of(F.col(column))


def edit_duplicates(prints: DataFrame, key: str, column: str, least_likeness: float = 0.8) -> DataFrame:
    """Add ``group_id`` to each row of ``prints``: the lowest key in reach over links.

    Two fingerprints are linked if they agree in one of the bands and are at
    least so much alike as a whole. Equal fingerprints always share a group.
    """
    known = checkpointed(prints.groupBy(F.col(column).alias("value")).agg(F.min(key).alias("_first")))
    bands = band_column("value", _bands(known.count(), least_likeness))
    node = F.xxhash64("value").alias("node")
    placed = known.select(node, F.explode(bands).alias("bucket"))
    shared = placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    met = placed.join(shared, "bucket").join(known.select(node, "value"), "node").select("bucket", "node", "value")
    links = bucket_links(met, unpacked, lambda one, other: likeness(one, other) >= least_likeness)
    roots = connected_groups(links, "a", "b")
    rooted = known.select("value", "_first", node).join(roots, "node", "left").select(
        "value", "_first", F.coalesce("root", "node").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("_first").alias("group_id"))
    named = rooted.join(lowest, "root").select(F.col("value").alias(column), "group_id")
    return prints.join(named, column).select(*prints.columns, "group_id")


@keeps_columns("key", "text")
def next_in_order(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Add ``next_text``, the text of the document with the next lower key.

    After the lowest key comes the highest. Null keys count as the lowest. The
    documents are dealt into ranges of keys; each range also gets the highest
    document of the one below, so texts are shuffled once and no task sees
    more than its range. An earlier column of that name is replaced.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = F.coalesce(F.col(key).cast("long"), F.lit(-(2**63)))
    shares = [k / parts for k in range(1, parts)] or [0.5]
    cuts = np.unique(docs.agg(F.percentile_approx(own, shares, 10_000)).first()[0] or [0])

    @F.pandas_udf("long")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, keys.to_numpy(np.int64)))

    ranges = docs.select(own.alias("_order")).groupBy(range_of("_order").alias("_range"))
    tops = sorted(tuple(row) for row in ranges.agg(F.max("_order")).collect())
    above = {top: tops[(k + 1) % len(tops)][0] for k, (_, top) in enumerate(tops)}

    @F.pandas_udf("array<long>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        found = np.searchsorted(cuts, keys.to_numpy(np.int64))
        return pd.Series([[r, above[k]] if k in above else [r] for r, k in zip(found, keys)])

    dealt = docs.withColumn("_order", own).select(
        "*", F.posexplode(ranges_of("_order")).alias("_lent", "_range")
    )
    order = Window.partitionBy("_range").orderBy("_lent", F.desc("_order"), F.xxhash64(text))
    return dealt.withColumn("next_text", F.lead(text).over(order)).where("_lent = 0").select(*docs.columns, "next_text")
