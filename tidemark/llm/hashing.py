"""Hashes of all words of many texts at once, as NumPy arrays.

Words are hashed straight from the bytes of an Arrow batch: no Python object is
made per word.  A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed in one go; bounds the memory, about 40 bytes for each.
SLICE = 1 << 20

WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits of the result depend on all bits given."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_CODES[65:91] = _CODES[97:123]
_POWERS = np.full(SLICE, 0x5851F42D4C957F2D, np.uint64)
_POWERS[0] = 1
_POWERS = np.multiply.accumulate(_POWERS)


class WordHasher:
    """Splits texts at the given separator bytes and hashes the words between them."""

    def __init__(self, separators: bytes = WHITE_SPACE):
        self.separator = np.zeros(256, bool)
        self.separator[list(separators)] = True

    def _slice(self, data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word hashes of up to SLICE bytes, and where they start; ``first``: starts of texts."""
        inside = ~self.separator[data]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[first] = inside[first]
        starts = np.flatnonzero(opens)
        if not len(starts):
            return np.empty(0, np.uint64), starts
        lengths = np.diff(starts, append=len(data))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
        values = _CODES[data[starts[0] :]] * _POWERS[place]
        values[~inside[starts[0] :]] = 0
        return mix(np.add.reduceat(values, starts - starts[0])), starts

    def _long(self, data: np.ndarray) -> np.ndarray:
        """Word hashes of one text longer than SLICE; a word that fills a slice counts as several."""
        out, at = [], 0
        while at < len(data):
            end = min(at + SLICE, len(data))
            if end < len(data):
                gaps = np.flatnonzero(self.separator[data[at:end]])
                end = at + int(gaps[-1]) + 1 if len(gaps) else end
            out.append(self._slice(data[at:end], np.zeros(1, np.int64))[0])
            at = end
        return np.concatenate(out)

    def texts(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (number of the first text, word hashes, bounds) for runs of consecutive texts.

        The words of the i-th text of a run are ``hashes[bounds[i]:bounds[i + 1]]``.
        A null text has none.
        """
        texts = texts.cast(pa.large_binary())
        if texts.null_count:
            texts = texts.fill_null(b"")
        if not len(texts):
            return
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        buffer = texts.buffers()[2]
        data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
        at = 0
        while at < len(texts):
            end = int(np.searchsorted(offsets, offsets[at] + SLICE, "right")) - 1
            if end <= at:
                words = self._long(data[offsets[at] : offsets[at + 1]])
                yield at, words, np.array([0, len(words)])
                at += 1
                continue
            bounds = offsets[at : end + 1] - offsets[at]
            first = bounds[:-1][bounds[:-1] < bounds[-1]]
            words, starts = self._slice(data[offsets[at] : offsets[end]], first)
            yield at, words, np.searchsorted(starts, bounds)
            at = end


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` consecutive words; of all words if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        total = (total ^ words[i : i + len(total)]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total
