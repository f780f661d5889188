"""Letter n-grams over a small alphabet, as integers."""

from __future__ import annotations

import numpy as np

#: Bits of a symbol: the alphabet has at most 64 symbols, so there are 64 ** n n-grams at most.
BITS = 6


def _alphabet() -> np.ndarray:
    """Symbol of each byte: blank, digit, other sign, letters without case, frequent signs, parts of other letters."""
    symbol = np.full(256, 2, np.uint32)
    symbol[[9, 10, 11, 12, 13, 32]] = 0
    symbol[48:58] = 1
    symbol[97:123] = symbol[65:91] = np.arange(3, 29)
    for k, sign in enumerate(b".,;:!?'\"()-|*"):
        symbol[sign] = 29 + k
    symbol[128:192] = 42 + np.arange(64) % 16
    symbol[192:224], symbol[224:] = 58, 59
    return symbol


SYMBOL = _alphabet()


def grams(data: np.ndarray, n: int, symbol: np.ndarray = SYMBOL, bits: int = BITS) -> np.ndarray:
    """The n symbols that end at each byte, first symbol highest; blanks stand before the first byte."""
    symbols = symbol[data].astype(np.int64)
    out = symbols.copy()
    for back in range(1, n):
        out[back:] |= symbols[:-back] << (bits * back)
    return out
