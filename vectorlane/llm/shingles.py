"""Word shingles of texts as NumPy arrays, for use inside Python tasks."""

from __future__ import annotations

import re

import numpy as np

#: Bytes that are hashed at once, so that a very long text needs little memory.
BLOCK = 1 << 20

SPACE = re.compile(rb"[\x20\x09-\x0D]")

_MIX = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    values = values * _MIX
    return values ^ (values >> _HALF)


#: A fixed random-looking number for each byte, and powers for its place in the word.
_BYTES = mixed(mixed(np.arange(1, 257, dtype=np.uint64)))
_POWERS = np.cumprod(np.full(BLOCK, 0xD6E8FEB86659FD93, np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word between ASCII white space begins and ends, and a 64-bit hash of it."""
    parts, at = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))], 0
    while at < len(text):
        end = len(text)
        if end - at > BLOCK:
            found = SPACE.search(text, at + BLOCK)
            end = found.end() if found else end
        data = np.frombuffer(text, np.uint8, end - at, at)
        space = _IS_SPACE[data]
        edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
        begins, ends = edges[::2], edges[1::2]
        if len(begins):
            inner = np.flatnonzero(~space)
            lengths = ends - begins
            first = np.cumsum(lengths) - lengths
            place = np.arange(len(inner)) - np.repeat(first, lengths)
            longest = lengths.max()
            powers = _POWERS if longest <= BLOCK else np.cumprod(np.full(longest, _POWERS[0], np.uint64))
            parts.append((begins + at, ends + at, mixed(np.add.reduceat(_BYTES[data[inner]] * powers[place], first))))
        at = end
    return tuple(np.concatenate(column) for column in zip(*parts))


def shingle_set(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``length`` words, with A-Z in lower case.

    A text of fewer words gives one hash of them all; one without words gives none.
    """
    words = hashed_words((text or b"").lower())[2]
    if not len(words):
        return words
    length = min(length, len(words))
    count = len(words) - length + 1
    runs = np.full(count, length, np.uint64)
    for i in range(length):
        runs = mixed(runs ^ words[i : i + count])
    return distinct(runs)
