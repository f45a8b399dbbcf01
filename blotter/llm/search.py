"""Ranked lexical search of a batch of items over all documents, by BM25 in whole numbers.

Each document's terms are hashed into a short sketch that keeps the largest
impact of every place. Looking up an item's terms there gives at least the
document's score. One product of matrices does this for many documents and all
items; then each item's documents are scored exactly, highest bound first,
until no bound reaches the last score of its list.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters and digits of ASCII and every byte beyond it belong to terms, with A to Z lower-cased; the rest separates them.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

# Places of a sketch.
PLACES = 4_096

# Characters and documents that a task holds as counted terms at once, and terms that it remembers the places of.
CHARACTERS_AT_ONCE = 2_000_000
DOCUMENTS_AT_ONCE = 512
KEPT_TERMS = 500_000

# Documents scored between two looks at an item's limit.
SCORED_AT_ONCE = 32

# A batch of items ends with the one that brings it to so many terms.
BATCH_TERMS = 20_000


def count_terms(text: str | None) -> Counter:
    """How often each term, in UTF-8, occurs in a text."""
    return Counter((text or "").encode().translate(LETTERS).split())


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[list, list[Counter]]]:
    """Documents with their terms, a bounded amount of text at a time."""
    for batch in batches:
        keys, counted, characters = [], [], 0
        for key, text in zip(batch["key"].astype(object).where(batch["key"].notna(), None), batch["text"]):
            if counts := count_terms(text):
                keys.append(key)
                counted.append(counts)
                characters += len(text)
            if characters >= CHARACTERS_AT_ONCE or len(keys) == DOCUMENTS_AT_ONCE:
                yield keys, counted
                keys, counted, characters = [], [], 0
        if keys:
            yield keys, counted


def _impact(occurrences, length_factor):
    """A term's share of a score before its weight; works on numbers and on arrays."""
    return 1_000_000_000 * occurrences // (1_000 * occurrences + 20 * length_factor)


class _Places(dict):
    """Where each term is kept in a sketch."""

    def __missing__(self, term: bytes) -> int:
        self[term] = place = crc32(term) % PLACES
        return place


class _Search:
    """The best documents so far of each item, and what it takes to look for better ones."""

    def __init__(self, items: list[set[bytes]], weights: dict[bytes, int], documents: int, terms: int, limit: int):
        self.documents, self.terms, self.limit = documents, terms, limit
        self.column = {term: k for k, term in enumerate(weights)}
        self.weights = np.array([*weights.values()], np.int64)
        self.items = [np.array([self.column[t] for t in item], np.int64) for item in items]
        self.places = _Places()
        self.lookup = np.zeros((PLACES, len(items)), np.float32)
        for k, item in enumerate(items):
            for term in item:
                self.lookup[self.places[term], k] += weights[term]
        self.best: list[list] = [[] for _ in items]
        self.least = np.ones(len(items))

    def add(self, keys: list, counted: list[Counter]) -> None:
        if len(self.places) > KEPT_TERMS:
            self.places.clear()
        sketches = np.zeros((len(keys), PLACES), np.float32)
        exact = np.zeros((len(keys), len(self.weights)), np.int64)
        for sketch, scores, counts in zip(sketches, exact, counted):
            factor = 50 + 50 * counts.total() * self.documents // self.terms
            impacts = _impact(np.fromiter(counts.values(), np.int64, len(counts)), factor)
            np.maximum.at(sketch, list(map(self.places.__getitem__, counts)), impacts.astype(np.float32))
            shared = [*(self.column.keys() & counts.keys())]
            columns = list(map(self.column.__getitem__, shared))
            occurrences = np.fromiter(map(counts.__getitem__, shared), np.int64, len(shared))
            scores[columns] = self.weights[columns] * _impact(occurrences, factor)
        # Rounding takes far less than this from a bound.
        bounds = (sketches @ self.lookup).T * (1 + 1e-4)
        for k in np.flatnonzero((bounds >= self.least[:, None]).any(1)):
            reached = np.flatnonzero(bounds[k] >= self.least[k])
            reached = reached[np.argsort(-bounds[k][reached], kind="stable")]
            for start in range(0, len(reached), SCORED_AT_ONCE):
                next_few = reached[start : start + SCORED_AT_ONCE]
                if bounds[k][next_few[0]] < self.least[k]:
                    break
                scores = exact[next_few[:, None], self.items[k]].sum(1)
                good = np.flatnonzero(scores >= self.least[k])
                found = [(-int(scores[d]), keys[next_few[d]] is None, keys[next_few[d]]) for d in good]
                if found:
                    self.best[k] = heapq.nsmallest(self.limit, self.best[k] + found)
                    if len(self.best[k]) == self.limit:
                        self.least[k] = max(1, -self.best[k][-1][0])


def _search_batch(docs: DataFrame, items: list[tuple], limit: int, key_type: str) -> DataFrame:
    """The best documents of the items, given as (number, terms)."""
    wanted = set().union(*(terms for _, terms in items))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        holding, documents, terms = Counter(), 0, 0
        for keys, counted in _counted(batches):
            documents += len(keys)
            for counts in counted:
                terms += counts.total()
                holding.update(wanted & counts.keys())
        yield pd.DataFrame([(None, documents, terms), *((t, n, 0) for t, n in holding.items())], columns=["term", "n", "terms"])

    totals = docs.mapInPandas(count, "term binary, n long, terms long").groupBy("term").agg(F.sum("n"), F.sum("terms"))
    holding = {term and bytes(term): (n, terms) for term, n, terms in totals.collect()}
    documents, terms = holding.pop(None, (0, 0))
    weights = {t: math.floor(1_000 * math.log((2 * documents + 2) / (2 * n + 1))) for t, (n, _) in holding.items()}
    numbers, found = [n for n, _ in items], [terms & weights.keys() for _, terms in items]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = _Search(found, weights, documents, terms, limit)
        for keys, counted in _counted(batches):
            state.add(keys, counted)
        rows = [(number, key, -score) for number, best in zip(numbers, state.best) for score, _, key in best]
        result = pd.DataFrame(rows, columns=["item", "key", "score"])
        yield result.astype({"key": "Int64"}) if key_type in ("bigint", "int") else result

    return docs.mapInPandas(search, f"item long, key {key_type}, score long")


def rank_documents(
    docs: DataFrame, key: str, text: str, items: DataFrame, item_key: str, item_text: str, limit: int = 50
) -> DataFrame:
    """The ``limit`` documents that score highest for each item: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    Only scores above 0 count, and equal ones go by the smaller document key,
    null last. Terms are runs of letters and digits, where every character
    beyond ASCII counts as a letter; A to Z are lower-cased. A null or empty text
    has no terms. Equal rows of ``items`` count once; rows that share a key but
    not a text have a list each. Repeated documents each take a rank. Other columns are ignored.

    Items are searched in batches with a bounded number of terms, each batch in two scans of the documents.
    """
    spark = docs.sparkSession
    key_type = docs.schema[key].dataType.simpleString()
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    distinct = items.select(F.col(item_key).alias("item_id"), F.col(item_text).alias("text")).distinct()
    schema = f"item long, item_id {distinct.schema['item_id'].dataType.simpleString()}"

    lists, names, batch, size = [], [], [], 0

    def search() -> None:
        named = spark.createDataFrame(names, schema)
        lists.append(_search_batch(docs, batch, limit, key_type).join(F.broadcast(named), "item"))

    for number, row in enumerate(distinct.toLocalIterator()):
        batch.append((number, set(count_terms(row["text"]))))
        names.append((number, row["item_id"]))
        size += len(batch[-1][1])
        if size >= BATCH_TERMS:
            search()
            names, batch, size = [], [], 0
    if batch or not lists:
        search()

    found = lists[0]
    for more in lists[1:]:
        found = found.union(more)
    order = [F.desc("score"), F.col("key").asc_nulls_last()]
    # In two steps, so that no task ranks what all tasks have found for an item.
    part = F.pmod(F.spark_partition_id(), F.lit(64))
    for within in (["item", "part"], ["item"]):
        found = found.withColumn("part", part) if "part" in within else found
        rank = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
        found = found.withColumn("rank", rank).where(F.col("rank") <= limit)
    return found.select("item_id", "rank", F.col("key").alias("doc_id"), "score")
