"""Token ids of whole texts, from public vocabulary files."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable

import numpy as np

# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What marks the end of a text in this family; where a text spells it out, it becomes that one id, after all others.
SPECIAL = "<|endoftext|>"

# Pieces whose ids are kept at once, which bounds a task's memory.
KEPT_PIECES = 300_000


def vocabulary_path(name: str) -> str:
    """``name`` itself if it is a path, or else that file in the folder that TOKENIZER_DIR names."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def _encoder(path: str) -> Callable[[str], list[int]]:
    if path.endswith(".tiktoken"):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={SPECIAL: len(ranks)}
        )
        return lambda text: encoding.encode(text, allowed_special="all")
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    return lambda text: loaded.encode(text, add_special_tokens=False).ids


class TextEncoder:
    """Encodes texts with a byte-level BPE vocabulary of up to 65,536 ids, remembering frequent words.

    A single space before a visible character always starts a new piece in
    this family of vocabularies, so the parts between spaces can be encoded on
    their own and looked up when they return. Texts with other runs of white
    space after a space are encoded as a whole. ``name`` is a path, or a file
    in the folder that TOKENIZER_DIR names.
    """

    def __init__(self, name: str):
        self._encode = _encoder(vocabulary_path(name))
        self._pieces = _Pieces(self._encode)

    def __call__(self, text: str | None) -> np.ndarray:
        if not text:
            return np.zeros(0, np.uint16)
        if SPECIAL in text:
            return np.array(self._encode(text), np.uint16)
        first, *parts = text.split(" ")
        if len(self._pieces) > KEPT_PIECES:
            self._pieces.clear()
        try:
            rest = b"".join(map(self._pieces.__getitem__, parts))
        except _Whole:
            return np.array(self._encode(text), np.uint16)
        return np.concatenate([np.array(self._encode(first), np.uint16), np.frombuffer(rest, np.uint16)])


class _Whole(Exception):
    """The text can't be encoded part by part."""


class _Pieces(dict):
    def __init__(self, encode: Callable[[str], list[int]]):
        self._encode = encode

    def __missing__(self, part: str) -> bytes:
        if not part or part[0].isspace():
            raise _Whole
        ids = np.array(self._encode(" " + part), np.uint16).tobytes()
        self[part] = ids
        return ids
