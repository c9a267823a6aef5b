"""Encode words with a byte-pair vocabulary that marks word ends.

``tokenizers`` takes about 20 microseconds for a word it has not seen.  Such
a vocabulary can also be written as merge ranks for ``tiktoken``, which gives
the same ids several times faster: the mark of a word's end becomes the byte
0, which text hardly ever holds.  Words that do hold it go to ``tokenizers``.
"""

from __future__ import annotations

import json
import unicodedata
from functools import lru_cache

import numpy as np

END_MARK = "\x00"


def byte_of_character() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary stands for: printable bytes are themselves."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of words by a vocabulary file of ``tokenizers``."""

    def __init__(self, path: str):
        import regex
        import tiktoken

        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        suffix = spec["model"]["end_of_word_suffix"]
        special = {t["content"] for t in spec["added_tokens"]}
        to_byte = byte_of_character()
        ranks = {}
        for token, rank in spec["model"]["vocab"].items():
            if token not in special:
                body = token.removesuffix(suffix)
                ranks[bytes(map(to_byte.__getitem__, body)) + (b"\0" if body != token else b"")] = rank
        split = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._pieces = regex.compile(split)
        self._other_blanks = regex.compile(r"[^\S\n]+")
        self._line = ranks[b"\n"]
        self._ranked = tiktoken.Encoding(path, pat_str=r"[^\x00\n]+\x00|\n", mergeable_ranks=ranks, special_tokens={})
        self._path = path
        self._exact = None

    def _exactly(self, word: bytes) -> list[int]:
        """A word's ids by ``tokenizers``, which is loaded only for such words."""
        if self._exact is None:
            from tokenizers import Tokenizer

            self._exact = Tokenizer.from_file(self._path)
            self._exact.encode_special_tokens = True
        return self._exact.encode(word.decode(), add_special_tokens=False).ids

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids in one array, and where each word's ids end in it."""
        odd = [i for i, w in enumerate(words) if b"\0" in w]
        if odd:
            words = list(words)
            exact = [self._exactly(words[i]) for i in odd]
            for i in odd:
                words[i] = b""
        if not words:
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        text = unicodedata.normalize("NFC", b"\n".join(words).decode())
        # str.lower() treats a final capital sigma by context, the vocabulary's normaliser does not.
        text = text.replace("Σ", "σ").lower() + "\n"
        marked = self._pieces.sub(r"\g<0>" + END_MARK, text)
        ids = self._ranked.encode_to_numpy(self._other_blanks.sub("", marked))
        line = ids == self._line
        ends = np.flatnonzero(line) - np.arange(len(words))
        ids = ids[~line]
        if odd:
            ids = np.insert(ids, np.repeat(ends[odd], [*map(len, exact)]), [i for own in exact for i in own])
            more = np.zeros(len(words), np.int64)
            more[odd] = [*map(len, exact)]
            ends = ends + np.cumsum(more)
        return ids, ends


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a vocabulary file, kept for the life of the process."""
    return WordEncoder(path)
