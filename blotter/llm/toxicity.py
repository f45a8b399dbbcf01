"""Toxicity scores of whole texts that see through disguised spelling.

A writer who hides an insult sends it through a noisy channel: letters become
similar digits or signs, are repeated, or are set apart by spaces and dots.
Each suspicious token, or run of very short ones, spans a lattice of the letters
and word boundaries that may be meant. A Viterbi search finds the most likely path under a character language model
counted over the whole corpus, and the restored words are scored.

The score rests on words and word beginnings that mark toxic documents. They
are learned from a bounded sample of labelled rows: one part finds the markers
by a likelihood-ratio test, the other turns a document's strongest marker into
a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled rows that the classifier is fitted on, and the most markers that it keeps.
MAX_TRAINING_ROWS = 20_000
MAX_MARKERS = 50_000

# Signs that stand for letters in disguised words.
DISGUISES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c",
}

# Costs in the channel, as negative log-probabilities: a sign for a letter, a digit
# that means itself, and a sign that means nothing, inside a word or at its end.
SIGN_FOR_LETTER = 1.0
PLAIN_DIGIT = 6.0
STRAY_SIGN = 5.0
CLOSING_SIGN = 1.0

# What it costs to take a separator for the end of a word, not for a part of the disguise.
WORD_BOUNDARY = 1.0

# Letters a to z are 1 to 26, any other letter is 27, and all else is a word boundary, 0.
ALPHABET = 28

LETTERS = re.compile(r"[^\W\d_]+")
# Runs of pieces of one or two characters, and the single characters in a row by which a run shows that letters are set apart.
SPACED = re.compile(r"(?<!\S)\S{1,2}(?:\s+\S{1,2})+(?!\S)")
SET_APART = re.compile(r"(?<!\S)\S(?:\s+\S)+(?!\S)")
CLOSING_SIGNS = ".,;:!?\"')"
REPEATED = re.compile(r"([^\W\d_])\1{2,}")
PREFIXES = range(3, 9)

# Tokens whose weights a task remembers, which bounds its memory.
KEPT_TOKENS = 300_000


def _letter_codes(text: str) -> np.ndarray:
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    small = np.arange(0x250)
    known = np.where((small >= 0xC0) & (small != 0xD7) & (small != 0xF7), 27, 0).astype(np.int64)
    known[ord("a") : ord("z") + 1] = known[ord("A") : ord("Z") + 1] = np.arange(1, 27)
    return known[np.minimum(points, len(small) - 1)]


def character_model(docs: DataFrame, text: str) -> np.ndarray:
    """Costs (negative log-probabilities) of a character after the two before it, counted over all texts.

    Each task counts its own rows; what comes together is bounded by the alphabet.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(ALPHABET**3, np.int64)
        for batch in batches:
            for value in batch["text"].dropna():
                for start in range(0, len(value), 1_000_000):
                    c = _letter_codes(f" {value[max(0, start - 1) : start + 1_000_000]} ")
                    total += np.bincount((c[:-2] * ALPHABET + c[1:-1]) * ALPHABET + c[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"gram": seen, "n": total[seen]})

    grams = docs.select(F.col(text).alias("text")).mapInPandas(count, "gram long, n long")
    counts = np.zeros(ALPHABET**3)
    for gram, n in grams.groupBy("gram").agg(F.sum("n")).collect():
        counts[gram] = n
    triples = counts.reshape(ALPHABET, ALPHABET, ALPHABET)
    pairs = triples.sum(axis=0) + 1
    backed = pairs / pairs.sum(axis=1, keepdims=True)
    return -np.log((triples + 5 * backed) / (triples.sum(axis=2, keepdims=True) + 5))


def _lattice(token: str) -> list[list[tuple[str, float]]]:
    """For each place of a lower-case token, the strings that may be meant and their costs."""
    places = []
    end = len(token.rstrip("".join(sign for sign in DISGUISES if not sign.isdigit()) + ".,;:?*#%&-_'\")"))
    for run in re.finditer(r"(.)\1*", token, re.DOTALL):
        sign, times = run[1], len(run[0])
        if sign.isalpha():
            single = [(sign * times, 0.0)] if times < 3 else [(sign, 1.0), (sign * 2, 1.0)]
            places.append(single)
            continue
        if sign not in DISGUISES and run.start() < end:
            # A separator of any length parts two words or stands inside one.
            places.append([("", 0.0), (" ", WORD_BOUNDARY)])
            continue
        stray = CLOSING_SIGN if run.start() >= end else STRAY_SIGN
        for _ in range(times):
            meant = [(letter, SIGN_FOR_LETTER) for letter in DISGUISES.get(sign, "")]
            places.append([*meant, (" ", PLAIN_DIGIT) if sign.isdigit() else ("", stray)])
    return places


def restore(token: str, model: np.ndarray) -> str:
    """The most likely words behind a lower-case token or run; blanks part words or stand for plain digits."""
    best: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for place in [*_lattice(token), [(" ", 0.0)]]:
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (before, last), (cost, path) in best.items():
            for meant, extra in place:
                state, total = (before, last), cost + extra
                for code in _letter_codes(meant).tolist() if meant else ():
                    if code or state[1]:
                        total += model[state[0], state[1], code]
                        state = (state[1], code)
                if state not in following or total < following[state][0]:
                    following[state] = (total, (meant, path))
        best = following
    path, restored = min(best.values(), key=lambda found: found[0])[1], []
    while path:
        meant, path = path
        restored.append(meant)
    return "".join(reversed(restored)).strip()


def _disguised(token: str) -> bool:
    """Whether a token mixes letters with signs that may stand for letters or set letters apart."""
    return any(map(str.isalpha, token)) and not token.isalpha()


def _tokens(text: str) -> set[str]:
    """Distinct lower-case tokens of a text, and its runs of very short ones, which may be words set apart."""
    text = text.lower()
    tokens = set(text.split())
    for found in SPACED.finditer(text):
        apart = SET_APART.findall(found[0])
        if apart and sum(map(str.isalpha, found[0])) > 1:
            tokens.update([" ".join(found[0].split()), *("".join(single.split()) for single in apart)])
    return tokens


def _words(token: str, model: np.ndarray) -> list[str]:
    """The words of a lower-case token, as written and, where it looks disguised, as restored."""
    plain = token.rstrip(CLOSING_SIGNS)
    if plain.isalpha():
        return [plain, *restore(plain, model).split()] if REPEATED.search(plain) else [plain]
    if len(plain) > 3 and plain[-1] == plain[-2] == plain[-3]:
        plain = plain.rstrip(plain[-1])
    written = LETTERS.findall(plain)
    return written + restore(plain, model).split() if len(plain) > 1 and _disguised(plain) else written


def _markers(word: str) -> list[str]:
    """The word itself and its beginnings, as names of markers."""
    return [f"={word}", *(word[:n] for n in PREFIXES if n < len(word))]


@dataclass
class ToxicityModel:
    """Markers with the log-odds of toxicity that they signal, and how log-odds become a score."""

    characters: np.ndarray
    markers: dict[str, float]
    steps: np.ndarray
    scores: np.ndarray

    def strongest(self, texts: pd.Series) -> np.ndarray:
        """The log-odds of each text's strongest marker; 0 without any."""
        shortest = min(PREFIXES)
        beginnings = {marker.lstrip("=")[:shortest] for marker in self.markers}

        def weigh(token: str) -> float:
            words = [w for w in _words(token, self.characters) if w[:shortest] in beginnings]
            return max((self.markers.get(m, 0.0) for w in words for m in _markers(w)), default=0.0)

        weights: dict[str, float] = {}
        found = np.zeros(len(texts))
        for row, text in enumerate(texts):
            tokens = _tokens(text) if text else ()
            for token in [t for t in tokens if t not in weights]:
                weights[token] = weigh(token)
            found[row] = max(map(weights.__getitem__, tokens), default=0.0)
            if len(weights) > KEPT_TOKENS:
                weights.clear()
        return found

    def score(self, texts: pd.Series) -> np.ndarray:
        return np.interp(self.strongest(texts), self.steps, self.scores)


def _rising(good: np.ndarray, total: np.ndarray) -> np.ndarray:
    """The closest never-falling shares to good / total, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for g, t in zip(good, total):
        pools.append([g, t, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(n), g / t) for g, t, n in pools])


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str) -> ToxicityModel:
    """Fit on the rows of ``labels`` (key, label 0 or 1), or on a sample of ``MAX_TRAINING_ROWS`` of them.

    The character model is counted over all of ``docs``. Null labels and
    documents without a label are not learned from. Without any label, every
    text scores 0.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull()).select(
        F.col(key).alias("key"), (F.col(label) > 0).cast("int").alias("toxic")
    )
    share = MAX_TRAINING_ROWS / max(usable.count(), 1)
    lot = F.pmod(F.xxhash64("key"), F.lit(1_000_000))
    sample = F.broadcast(usable.where(lot < int(share * 1_000_000)).distinct())
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(sample, "key")
    rows = rows.select("text", "toxic", (F.pmod(F.xxhash64("key", F.lit(1)), F.lit(3)) == 0).alias("kept"))
    characters = character_model(docs, text)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = (Counter(), Counter())
        for batch in batches:
            for value, toxic in zip(batch["text"], batch["toxic"]):
                words = {w for token in _tokens(value or "") for w in _words(token, characters)}
                seen[toxic].update({m for w in words for m in _markers(w)} | {""})
        names = list(seen[0] | seen[1])
        for start in range(0, len(names), 50_000):
            part = names[start : start + 50_000]
            yield pd.DataFrame(
                {"marker": part, "toxic": [seen[1][n] for n in part], "clean": [seen[0][n] for n in part]}
            )

    counted = rows.where("not kept").select("text", "toxic").mapInPandas(count, "marker string, toxic long, clean long")
    counted = counted.groupBy("marker").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Only a marker in three toxic documents or more can pass the test below.
    frequent = counted.where("toxic >= 3").orderBy(F.col("toxic").desc(), "clean", "marker").limit(4 * MAX_MARKERS)
    found = {marker: (toxic, clean) for marker, toxic, clean in frequent.collect()}
    toxic_docs, clean_docs = found.pop("", (0, 0))
    markers = _significant(found, toxic_docs, clean_docs) if toxic_docs and clean_docs else {}

    model = ToxicityModel(characters, markers, np.zeros(1), np.zeros(1))
    steps = np.r_[0, np.arange(0.25, 16.25, 0.25)]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            step = np.round(model.strongest(batch["text"]) * 4).clip(0, len(steps) - 1)
            yield pd.DataFrame({"step": step.astype(int), "toxic": batch["toxic"]})

    placed = rows.where("kept").select("text", "toxic").mapInPandas(place, "step int, toxic int")
    good, total = np.zeros(len(steps)), np.zeros(len(steps))
    for step, toxic, n in placed.groupBy("step").agg(F.sum("toxic"), F.count("toxic")).collect():
        good[step], total[step] = toxic, n
    if markers and total.sum():
        # A little prior weight, from clean below to toxic above, settles steps that no document reached.
        prior = 0.2 * steps / steps[-1]
        model.steps, model.scores = steps, _rising(good + prior, total + 0.2)
    return model


def _significant(found: dict[str, tuple[int, int]], toxic_docs: int, clean_docs: int) -> dict[str, float]:
    """Log-odds of the markers that toxic documents have more often than chance explains."""
    docs = toxic_docs + clean_docs
    # The more candidates, the stronger the evidence that each one needs.
    needed = 2 * math.log(len(found) + 1) + 8
    kept = []
    for marker, (toxic, clean) in found.items():
        having = toxic + clean
        ratio = toxic * math.log(toxic * docs / (having * toxic_docs))
        ratio += clean * math.log(clean * docs / (having * clean_docs)) if clean else 0
        if 2 * ratio > needed and toxic * clean_docs > clean * toxic_docs:
            odds = (toxic + 0.5) / (clean + 0.5) * (clean_docs + 1) / (toxic_docs + 1)
            kept.append((ratio, marker, math.log(odds)))
    return {marker: odds for _, marker, odds in sorted(kept, reverse=True)[:MAX_MARKERS]}


def toxicity_column(text: str, model: ToxicityModel):
    """Column with the score of a text, from 0 to 1; null and empty texts score like texts without markers."""

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(texts))

    return of(F.col(text))
