"""Token ids of whole texts for a byte-level BPE file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Beyond these letters the two libraries may know different versions of Unicode.
_NOT_LATIN = re.compile("[^\x00-ɏ]")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Encodes texts as ``tokenizers`` does, without added special tokens.

    Texts in Latin letters go through ``tiktoken`` with the file's own vocabulary, which
    gives the same ids several times faster; all others through ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            loaded = json.load(file)
        special = {t["content"] for t in loaded["added_tokens"]}
        byte_of = {c: b for b, c in byte_characters().items()}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in loaded["model"]["vocab"].items() if t not in special}
        self.special = tuple(special)
        self.latin = tiktoken.Encoding("latin", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> np.ndarray:
        if _NOT_LATIN.search(text) or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.latin.encode_to_numpy(text)


_ENCODERS: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file; kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(path)
    return _ENCODERS[path]
