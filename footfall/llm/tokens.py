"""Byte-level BPE token ids of whole texts, fast enough for a corpus: frequent words are encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 1 << 17

#: How a text falls into pieces before merging, as byte-level BPE vocabularies of this family define it.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SPACE = r"[^\S\x1c-\x1f]"
_UNEVEN = re.compile(rf"{_SPACE} (?:{_SPACE}|\Z)")
_SPACED_WORD = re.compile(rf"{_SPACE}*(?:\S|[\x1c-\x1f])+|{_SPACE}+")


def tokenizer_path() -> str:
    """The default vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once in each Python process."""
    return Encoder(path)


class Encoder:
    """Token ids as ``tokenizers`` gives them for a byte-level BPE file, without special tokens added.

    No piece reaches over the start of white space that follows a word, so a text is encoded
    word by word, and the ids of recently used words come from a cache of fixed size.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in printable}
        letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
        self._special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in self._special}
        self._words = tiktoken.Encoding("corpus", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self._path = path
        self._word = lru_cache(maxsize=CACHED_WORDS)(lambda word: array("I", self._words.encode_ordinary(word)).tobytes())

    @lru_cache(maxsize=1)
    def _whole(self) -> Tokenizer:
        """The tokenizer itself, loaded for the few texts that name special tokens."""
        return Tokenizer.from_file(self._path)

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        if any(s in text for s in self._special):  # their strings stand for one id each
            return np.array(self._whole().encode(text, add_special_tokens=False).ids, np.uint32)
        if _UNEVEN.search(text):  # runs of white space, where a blank doesn't always begin a piece
            words = _SPACED_WORD.findall(text)
        else:
            first, *rest = text.split(" ")
            words = [first, *[" " + w for w in rest]]
        return np.frombuffer(b"".join(map(self._word, words)), np.uint32)
