"""Encode whole texts with a byte-level vocabulary file of ``tokenizers``.

``tiktoken`` gives the same ids from the same vocabulary in a fifth of the
time.  It can't split texts with very long runs of blanks; those go to
``tokenizers``.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

from .word_bpe import byte_of_character

#: How byte-level vocabularies split text: English contractions, letters, digits, other signs, blanks.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TextEncoder:
    """Ids of texts.  The vocabulary's special tokens are ordinary text here."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        to_byte = byte_of_character()
        ranks = {bytes(map(to_byte.__getitem__, t)): rank for t, rank in spec["model"]["vocab"].items() if t not in special}
        self._path = path
        self._ranked = tiktoken.Encoding(path, pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._exact = None

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self._ranked.encode_to_numpy(text)
        except ValueError:
            return np.array(self._exactly(text), np.uint32)

    def _exactly(self, text: str) -> list[int]:
        if self._exact is None:
            from tokenizers import Tokenizer

            self._exact = Tokenizer.from_file(self._path)
            self._exact.encode_special_tokens = True
        return self._exact.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, kept for the life of the process."""
    return TextEncoder(path)
