"""The binary Golay code of length 23, for finding words that differ in few bits.

The code is perfect: every 23-bit word lies within three bits of exactly one of the 4096
codewords. A word and another one that differs from it in a single bit therefore share a
codeword: it lies within three bits of the one and within four of the other.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

LENGTH = 23
#: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
GENERATOR = 0b110001110101


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all words, and for each remainder the errors of up to four bits that leave it.

    The first error is the one of up to three bits; -1 fills rows that have no others.
    """
    of_bit = []
    for k in range(LENGTH):
        r = 1 << k
        for top in range(k, 10, -1):
            if r >> top & 1:
                r ^= GENERATOR << (top - 11)
        of_bit.append(r)
    remainder = np.zeros(1, np.int16)
    for r in of_bit:
        remainder = np.concatenate([remainder, remainder ^ r])
    errors = np.full((2048, 6), -1, np.int64)
    filled = np.zeros(2048, int)
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            e = sum(1 << b for b in bits)
            r = remainder[e]
            errors[r, filled[r]] = e
            filled[r] += 1
    return remainder, errors


def near_codewords(words: np.ndarray) -> np.ndarray:
    """For each word the 12-bit indices of the codewords within four bits, -1 where there are fewer than six.

    The first column has the only codeword within three bits.
    """
    remainder, errors = _tables()
    e = errors[remainder[words]]
    return np.where(e < 0, -1, (words[:, None] ^ e) >> 11)
