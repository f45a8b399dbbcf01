"""Byte-pair encoding of whole texts, split where no token can reach across, and decoding.

Most pairs of neighbouring bytes stand inside no token of a vocabulary. No merge
can ever join such a pair, so a text may be cut there and its fragments encoded
on their own. Fragments are short and return often, which is why a task looks
most of them up, and a text of any length takes time in proportion to it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.tokens import vocabulary_path

# Fragments whose ids a task keeps, and the longest of them in bytes.
KEPT_FRAGMENTS = 300_000
LONGEST_KEPT = 64

# Texts that a task hands on at once. Spark sends it thousands at a time, whose results would take much memory.
HANDED_ON = 128


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Visible Latin-1 letters stand for themselves, the other bytes in turn for
    the letters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(others)}


def token_bytes(tokenizer) -> dict[int, bytes]:
    """What each id of a byte-level vocabulary stands for, special tokens included."""
    letters = _byte_letters()
    special = {k: token.content.encode() for k, token in tokenizer.get_added_tokens_decoder().items()}
    ordinary = tokenizer.get_vocab(with_added_tokens=False)
    return {k: bytes(map(letters.__getitem__, token)) for token, k in ordinary.items() if k not in special} | special


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """Mark the pairs of bytes (first * 256 + second) between which every text may be cut.

    A pair that any token contains isn't marked. Before merging, this family of
    vocabularies splits texts by a pattern that looks ahead from white space and
    takes an apostrophe with the letters after it, so no cut follows white space
    or precedes an apostrophe. None falls inside a character.
    """
    cut = np.ones((256, 256), bool)
    for token in tokens:
        found = np.frombuffer(token, np.uint8)
        cut[found[:-1], found[1:]] = False
    cut[:, 0x80:0xC0] = False
    cut[:, ord("'")] = False
    spaces = {chr(c).encode()[-1] for c in range(sys.maxunicode + 1) if chr(c).isspace()}
    cut[list(spaces)] = False
    return cut.ravel()


class FragmentEncoder(dict):
    """Encodes texts fragment by fragment; as a dictionary, it holds the ids of fragments met before."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(vocabulary_path(vocabulary))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cut = certain_cuts([*token_bytes(self._tokenizer).values()])

    def __missing__(self, fragment: bytes) -> bytes:
        ids = np.array(self._tokenizer.encode(fragment.decode(), add_special_tokens=False).ids, np.int32).tobytes()
        if len(fragment) <= LONGEST_KEPT:
            self[fragment] = ids
        return ids

    def fragments(self, text: str) -> list[bytes]:
        data = text.encode()
        found = np.frombuffer(data, np.uint8)
        places = np.flatnonzero(self._cut[found[:-1].astype(np.uint16) << 8 | found[1:]]) + 1
        bounds = [0, *places.tolist(), len(data)]
        return [data[a:b] for a, b in zip(bounds, bounds[1:])]

    def encode(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.int32)
        if len(self) > KEPT_FRAGMENTS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, self.fragments(text))), np.int32)


def encode_column(text: Column | str, vocabulary: str) -> Column:
    """The token ids of a text, as an array of integers; a null or empty text has none.

    ``vocabulary`` is a byte-level BPE file of the tokenizers library: a path, or
    a name in the folder that TOKENIZER_DIR names. The ids are those that the
    library gives for the whole text without added, cut or padding tokens. The
    spelling of a special token in a text becomes that token.
    """

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = FragmentEncoder(vocabulary)
        for texts in batches:
            for start in range(0, len(texts), HANDED_ON):
                yield pd.Series([encoder.encode(x) for x in texts[start : start + HANDED_ON]], dtype=object)

    return encode(text)


def decode_column(ids: Column | str, vocabulary: str) -> Column:
    """The text that token ids stand for, special tokens included; null or no ids give an empty text.

    Ids that the vocabulary lacks stand for nothing, and bytes that form no
    character become U+FFFD.
    """

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from tokenizers import Tokenizer

        known = token_bytes(Tokenizer.from_file(vocabulary_path(vocabulary)))
        table = [known.get(k, b"") for k in range(max(known) + 1)]

        def text(found: np.ndarray | None) -> str:
            found = np.zeros(0, np.int32) if found is None else np.asarray(found)
            found = found[(found >= 0) & (found < len(table))].tolist()
            return b"".join(map(table.__getitem__, found)).decode(errors="replace")

        for arrays in batches:
            for start in range(0, len(arrays), HANDED_ON):
                yield pd.Series([text(x) for x in arrays[start : start + HANDED_ON]], dtype=object)

    return decode(ids)
