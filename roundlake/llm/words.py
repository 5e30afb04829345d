"""Split many texts into words and hash them, a whole batch at a time in numpy.

A word is a run of characters other than space and the ASCII controls 9 to 13; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
HASHED_AT_ONCE = 1 << 20  # bytes

_powers = np.ones(1, dtype=np.uint64)
_inverse_powers = np.ones(1, dtype=np.uint64)


def _grow_powers(size: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < size:
        steps = np.full(size, BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.multiply.accumulate(steps)
        steps[1:] = INVERSE
        _inverse_powers = np.multiply.accumulate(steps)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


@dataclass
class Words:
    """Words of a batch of texts, in order.

    ``hashes``, ``starts`` and ``ends`` (byte positions in ``data``) have one item per word.
    Text ``i`` owns the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].decode("utf-8", "surrogatepass")

    def owners(self) -> np.ndarray:
        """Number of the text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def split_words(texts: Iterable[str | None]) -> Words:
    """Words of each text; NULL counts as empty."""
    encoded = [text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b"" for text in texts]
    data = b"\n".join(encoded).translate(LOWER)
    codes = np.frombuffer(data, dtype=np.uint8)
    edges = np.diff(IS_SPACE[codes], prepend=True, append=True).nonzero()[0]
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(e) + 1 for e in encoded], dtype=np.int64)
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return Words(data, starts, ends, _hash_spans(codes, starts, ends), bounds)


def _hash_spans(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte spans from running sums, in slices of limited size."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        begin = starts[done]
        upto = max(done + 1, int(np.searchsorted(ends, begin + HASHED_AT_ONCE, side="right")))
        size = int(ends[upto - 1] - begin)
        _grow_powers(size + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((codes[begin : begin + size].astype(np.uint64) + np.uint64(1)) * _powers[:size], out=sums[1:])
        first, last = starts[done:upto] - begin, ends[done:upto] - begin
        hashes[done:upto] = (sums[last] - sums[first]) * _inverse_powers[first]
        done = upto
    return mix(hashes)


def runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive items, by its first item."""
    if len(hashes) < length:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(len(hashes) - length + 1, dtype=np.uint64)
    for at in range(length):
        total = total * np.uint64(BASE) + hashes[at : at + len(total)]
    return mix(total)


def shingle_sets(words: Words, length: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``length`` words.

    A shorter text has its whole sequence as its only shingle; a text without words has none.
    """
    every = runs(words.hashes, length)
    for begin, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - begin >= length:
            yield np.unique(every[begin : end - length + 1])
        elif end > begin:
            yield runs(words.hashes[begin:end], end - begin)
        else:
            yield np.zeros(0, dtype=np.uint64)


def text_chunks(batch: pd.DataFrame, column: str = "text", most_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut a batch into runs of rows with about ``most_chars`` characters at most, one row at least."""
    sizes = np.fromiter((len(t) if isinstance(t, str) else 0 for t in batch[column]), dtype=np.int64, count=len(batch))
    group = np.cumsum(sizes) // most_chars
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(batch)]
    for begin, end in zip(cuts, cuts[1:]):
        if end > begin:
            yield batch.iloc[begin:end]
