"""SimHash fingerprints of texts, and near-duplicate groups found through covering-code anchors.

Two texts are linked if their 64-bit fingerprints differ in few bits. To find
the links without comparing all pairs, fingerprints meet at anchors, the
codewords of a covering code:

* The fingerprint is cut into blocks, so many that a linked pair differs in at
  most one bit of some block.
* In each block the anchors are the words of a Hamming code. Every block value
  lies within one bit of exactly one anchor (covering radius 1), so two values
  one bit apart are both within 2 bits (radius plus threshold) of an anchor.
* Each fingerprint is copied to all anchors of that distance, at most 16 for a
  block of 32 bits, and whole fingerprints are compared anchor by anchor.

This finds every link within the maximum bit distance; nothing is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.llm.buckets import bucket_links
from blotter.llm.components import connected_groups
from blotter.llm.tables import checkpointed

BITS = 64
HASH_SEED = 42

# Shingles hashed at a time, which bounds the memory that a very long text takes.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's lower-cased word shingles; 0 for a text without words or a null."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, SHINGLES_AT_ONCE):
        part = words[start : start + SHINGLES_AT_ONCE + width - 1]
        shingles = zip(*(part[k:] for k in range(width)))
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), HASH_SEED) for s in shingles])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def simhash_column(text: str, shingle_words: int):
    """Column with the fingerprint as a signed 64-bit integer."""

    @F.pandas_udf(T.LongType())
    def of(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return of(F.col(text))


def _anchor_flips(width: int) -> tuple[np.ndarray, np.ndarray]:
    """For a Hamming code in ``width`` bits: its parity masks, and by syndrome the flips that lead to near anchors.

    Bit i - 1 is position i. The syndrome of a value is the XOR of the positions
    of its set bits; it is 0 for an anchor. An anchor has no other anchor within
    2 bits. Any other value has one for each pair {i, j} with i XOR j equal to
    the syndrome, where position 0 stands for no flip.
    """
    checks = (width + 1).bit_length() - 1
    length = (1 << checks) - 1
    masks = np.array([sum(1 << (i - 1) for i in range(1, length + 1) if i >> k & 1) for k in range(checks)], np.uint64)
    flip = [0] + [1 << (i - 1) for i in range(1, length + 1)]
    near = [[flip[i] ^ flip[i ^ s] for i in range(length + 1) if i < i ^ s] for s in range(1, length + 1)]
    return masks, np.array([[0] * len(near[0]), *near], np.uint64)


def anchors(fingerprints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors of each fingerprint: (index of the fingerprint, anchor id)."""
    blocks = max_bits // 2 + 1
    width = BITS // blocks
    masks, flips = _anchor_flips(width)
    within = np.uint64((1 << ((1 << len(masks)) - 1)) - 1)
    rows, ids = [], []
    for block in range(blocks):
        value = (fingerprints >> np.uint64(block * width)) & within
        syndrome = sum((np.bitwise_count(value & m) & 1).astype(np.int64) << k for k, m in enumerate(masks))
        found = value[:, None] ^ flips[syndrome]
        kept = np.ones(found.shape, bool)
        kept[syndrome == 0, 1:] = False
        rows.append(np.nonzero(kept)[0])
        ids.append(found[kept] * np.uint64(blocks) + np.uint64(block))
    return np.concatenate(rows), np.concatenate(ids)


def fingerprint_links(fingerprints: DataFrame, column: str, max_bits: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most ``max_bits`` apart.

    A dense group yields at most one link per member and anchor, not all pairs.
    """

    def copies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[column].to_numpy(np.int64)
            for start in range(0, len(values), 50_000):
                part = values[start : start + 50_000]
                row, anchor = anchors(part.view(np.uint64), max_bits)
                yield pd.DataFrame({"bucket": anchor.view(np.int64), "node": part[row]})

    def close(one: np.ndarray, other: np.ndarray) -> np.ndarray:
        return np.bitwise_count(one ^ other) <= max_bits

    placed = fingerprints.select(column).distinct().mapInPandas(copies, "bucket long, node long")
    return bucket_links(
        placed.withColumn("value", F.col("node")), lambda values: values.to_numpy(np.int64).view(np.uint64), close
    )


def near_duplicates(docs: DataFrame, key: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """Return (key, fingerprint, component_id) for every row of ``docs``.

    ``fingerprint`` is a signed 64-bit integer. ``component_id`` is the lowest
    key that can be reached over links, the row's own included. Null, empty and
    blank texts have fingerprint 0 and are linked like any other. Repeated rows
    stay repeated. A null key joins its group without ever naming it, unless
    the group has no other key. An empty table gives an empty result.
    """
    marked = checkpointed(docs.select(F.col(key).alias("_key"), simhash_column(text, shingle_words).alias("_print")))
    prints = checkpointed(marked.groupBy("_print").agg(F.min("_key").alias("_first")))
    roots = connected_groups(fingerprint_links(prints, "_print", max_bits), "a", "b")
    grouped = prints.join(roots.withColumnRenamed("node", "_print"), "_print", "left").select(
        "_print", "_first", F.coalesce("root", "_print").alias("_root")
    )
    lowest = grouped.groupBy("_root").agg(F.min("_first").alias("component_id"))
    named = grouped.join(lowest, "_root").select("_print", "component_id")
    return marked.join(named, "_print").select(
        F.col("_key").alias(key), F.col("_print").alias("fingerprint"), "component_id"
    )
