"""Words, word windows and their hashes for the text operators.

A word is a maximal run of characters other than the space and the ASCII
control characters tab to carriage return, which is exactly how
``bytes.split`` cuts UTF-8 text.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multiplier of the rolling window hash (the 64-bit golden ratio).
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    """UTF-8 words of a text in order; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    """A 64-bit hash per word."""
    hashed = xxhash.xxh3_64_intdigest
    return np.fromiter((hashed(word, seed) for word in words), np.uint64, len(words))


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection of the 64-bit integers that spreads every input bit."""
    x = values + np.uint64(seed)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int,
                  multiplier: np.uint64 = MULTIPLIER) -> np.ndarray:
    """Rabin-Karp hash of every window of ``size`` consecutive words.

    The hash is the polynomial ``sum(h[i + k] * B ** (size - 1 - k))`` over
    the word hashes modulo 2**64, built by doubling, so that a window of any
    size costs a few passes over the words.  Empty when the text is shorter.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    result, done, left = None, 0, size
    # `power` holds the hashes of windows of `width` words and `factor` is
    # B ** width; widths that make up `size` in binary are chained.
    power, width, factor = hashes, 1, multiplier
    with np.errstate(over="ignore"):
        while left:
            if left & 1:
                tail = power[done:done + n]
                result = tail.copy() if result is None else result * factor + tail
                done += width
            left >>= 1
            if left:
                power = power[:-width] * factor + power[width:]
                width, factor = width * 2, factor * factor
    return result
