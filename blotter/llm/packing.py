"""Packing of documents into training sequences together with their lexical neighbours.

Each task reads its part of the documents in shards of bounded size. A shard
gets an inverted index with BM25 weights over its token ids. A window starts
with a seed document; the index names the unused documents most like it, which
fill the window one after another. What doesn't fit starts the next window, so
only a task's last window is padded. Equal documents share a window only if no
others are left. No document leaves its task: nothing is
shuffled, and a lost task is repeated from its own input alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from blotter.llm.tokens import TextEncoder

# The id that ends every document.
END_OF_DOCUMENT = 0

# Tokens that one inverted index covers; the memory of a task is bounded by this and its longest text.
SHARD_TOKENS = 4_000_000

# The seed's terms that a search looks up at a time, rarest first, and the neighbours that it returns at a time.
QUERY_TERMS = 24
NEIGHBOURS = 32

# The usual BM25 parameters: saturation of repeated terms, and weight of a document's length.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


class NeighbourIndex:
    """BM25 inverted index over documents given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray]):
        counted = [np.unique(ids, return_counts=True) for ids in docs]
        terms = np.concatenate([t for t, _ in counted]).astype(np.int64)
        counts = np.concatenate([c for _, c in counted])
        owner = np.repeat(np.arange(len(docs)), [len(t) for t, _ in counted])
        length = np.array([len(ids) for ids in docs], float)
        having = np.bincount(terms)
        self._idf = np.log1p((len(docs) - having + 0.5) / (having + 0.5))
        norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * length / length.mean())
        weight = self._idf[terms] * counts * (SATURATION + 1) / (counts + norm[owner])
        order = np.argsort(terms, kind="stable")
        self._owner, self._weight = owner[order], weight[order]
        self._start = np.r_[0, np.cumsum(having)]
        self._having = having
        self._terms = [t for t, _ in counted]
        self.unused = np.ones(len(docs), bool)

    def neighbours(self, seed: int) -> np.ndarray:
        """The unused documents most like ``seed``, best first; empty if none shares a term with it."""
        terms = self._terms[seed]
        terms = terms[self._having[terms] > 1]
        terms = terms[np.argsort(self._having[terms], kind="stable")]
        for start in range(0, len(terms), QUERY_TERMS):
            best = self._best(terms[start : start + QUERY_TERMS])
            if len(best):
                return best
        return np.arange(0)

    def _best(self, terms: np.ndarray) -> np.ndarray:
        """The unused documents with the highest scores for some terms, best first."""
        spans = [slice(self._start[t], self._start[t + 1]) for t in terms]
        owners = np.concatenate([self._owner[s] for s in spans])
        scores = np.bincount(owners, np.concatenate([self._weight[s] for s in spans]), len(self.unused))
        scores[~self.unused] = 0
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        best = best[scores[best] > 0]
        return best[np.argsort(-scores[best], kind="stable")]


class _Windows:
    """The open window of a task, and the pieces placed so far."""

    def __init__(self, length: int, first_id: int):
        self.length, self.sequence, self.offset = length, first_id, 0
        self.pieces: list[tuple] = []
        self.held: set[np.uint64] = set()  # hashes of the documents in the open window

    def place(self, key, ids: np.ndarray) -> bool:
        """Put a document into the open window and as many more as it needs; tells if it opened another one."""
        start, opened = 0, self.offset == 0
        while start < len(ids):
            size = min(self.length - self.offset, len(ids) - start)
            part = ids[start : start + size].astype("<u4").tobytes()
            self.pieces.append((key, start, size, part, len(ids), self.sequence, self.offset))
            start, self.offset = start + size, self.offset + size
            if self.offset == self.length:
                self.sequence, self.offset, opened = self.sequence + 1, 0, True
        return opened


def _pack_shard(keys: list, docs: list[np.ndarray], windows: _Windows) -> None:
    index = NeighbourIndex(docs)
    text = np.array([xxh3_64_intdigest(ids.tobytes()) for ids in docs], np.uint64)
    seed, following, waiting = None, 0, []
    for _ in docs:
        waiting = [d for d in waiting if index.unused[d] and text[d] not in windows.held]
        if not waiting and seed is not None and windows.offset:
            waiting = [d for d in index.neighbours(seed) if text[d] not in windows.held]
        if waiting:
            chosen = waiting.pop(0)
        else:
            while not index.unused[following]:
                following += 1
            chosen = following
            if text[chosen] in windows.held:
                others = index.unused[following:] & ~np.isin(text[following:], [*windows.held])
                chosen += int(others.argmax()) if others.any() else 0
        index.unused[chosen] = False
        if windows.place(keys[chosen], docs[chosen]) or seed is None:
            seed, waiting = chosen, []
            windows.held.clear()
        windows.held.add(text[chosen])


def pack_documents(docs: DataFrame, key: str, text: str, vocabulary: str, length: int = 1024) -> DataFrame:
    """Return the pieces of all documents: which part of which document lies where in which sequence.

    Columns: the key, ``start`` and ``length`` of the piece in its document's
    ids, ``ids`` (binary, little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` there. Every document ends with id 0; a null
    or empty text is that id alone. Every id lies in exactly one piece. Equal
    rows are packed as often as they occur. Only the last sequence of each task
    is shorter than ``length``. An empty table has no pieces.
    """
    kind = docs.schema[key].dataType.simpleString()
    columns = ["key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = TextEncoder(vocabulary)
        windows = _Windows(length, TaskContext.get().partitionId() << 32)
        keys, shard, tokens = [], [], 0

        def pieces() -> pd.DataFrame:
            _pack_shard(keys, shard, windows)
            found, windows.pieces = pd.DataFrame(windows.pieces, columns=columns), []
            keys.clear()
            shard.clear()
            return found.astype({"key": "Int64"}) if kind in ("bigint", "int") else found

        for batch in batches:
            for name, value in zip(batch["key"].astype(object).where(batch["key"].notna(), None), batch["text"]):
                keys.append(name)
                shard.append(np.append(encode(value), np.uint16(END_OF_DOCUMENT)))
                tokens += len(shard[-1])
                if tokens >= SHARD_TOKENS:
                    yield pieces()
                    tokens = 0
        if shard:
            yield pieces()

    packed = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        pack,
        f"key {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
    return packed.withColumnRenamed("key", key)
