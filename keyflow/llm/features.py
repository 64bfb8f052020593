"""Hashed n-gram features of whole texts, computed with numpy."""

from __future__ import annotations

import numpy as np


def gram_slots(data: bytes, size: int, bits: int) -> np.ndarray:
    """The hash slot (0 to 2**bits - 1) of each ``size``-byte gram of ``data``."""
    raw = np.frombuffer(data, np.uint8)
    n = len(raw) - size + 1
    if n <= 0:
        return np.empty(0, np.uint32)
    grams = raw[:n].astype(np.uint32)
    for i in range(1, size):
        grams = grams * np.uint32(257) + raw[i : i + n]
    grams *= np.uint32(0x9E3779B1)
    return grams >> np.uint32(32 - bits)
