"""Codewords of the binary Golay code near a 23-bit word.

The code has 4,096 words of 23 bits, any two of them seven or more bits apart, and every
23-bit word lies within three bits of exactly one: its home.  So words one bit
apart have a home of one within four bits of the other, and words two bits
apart within five.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

BITS = 23
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1, which divides x^23 + 1.
GENERATOR = 0b110001110101


def _remainder(word: int) -> int:
    for bit in range(BITS - 1, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


@cache
def _error_tables() -> tuple[np.ndarray, np.ndarray]:
    """By remainder: the errors of up to five bits that have it, by weight and padded with -1; the remainders of words by halves."""
    single = [_remainder(1 << i) for i in range(BITS)]
    errors: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(6):
        for bits in combinations(range(BITS), weight):
            remainder = 0
            for i in bits:
                remainder ^= single[i]
            errors[remainder].append(sum(1 << i for i in bits))
    width = max(map(len, errors))
    table = np.array([e + [-1] * (width - len(e)) for e in errors], dtype=np.int32)
    low, high = np.zeros(1 << 12, np.int32), np.zeros(1 << 12, np.int32)
    for i in range(12):
        low[1 << i : 2 << i] = low[: 1 << i] ^ single[i]
        if i < BITS - 12:
            high[1 << i : 2 << i] = high[: 1 << i] ^ single[i + 12]
    return table, np.stack([low, high])


def nearby_codewords(words: np.ndarray) -> np.ndarray:
    """For each word, the indices (0 to 4,095) of the codewords within five bits; -1 where there are no more.

    Column 0 is the home, columns 1 to 5 hold those four bits off, the rest those five bits off.
    """
    table, remainders = _error_tables()
    words = words.astype(np.int32)
    errors = table[remainders[0][words & 0xFFF] ^ remainders[1][words >> 12]]
    found = np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)
    # A word with no codeword four bits off has its next ones at five.
    far = np.bitwise_count(errors[:, 1].astype(np.uint32)) == 5
    out = np.full((len(words), 22 + 5), -1, np.int32)
    out[:, : found.shape[1]] = found
    out[far, 6:27] = found[far, 1:22]
    out[far, 1:6] = -1
    return out
