"""Lookup tables from code points to Unicode properties, for vectorized use on arrays."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import regex


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def class_table(*classes: str) -> np.ndarray:
    """Map every code point to the 1-based index of the last character class it matches, or 0 if it matches none."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    table = np.zeros(len(all_chars), np.uint8)
    for class_id, char_class in enumerate(classes, 1):
        for match in regex.finditer(f"{char_class}+", all_chars):
            table[match.start() : match.end()] = class_id
    return table
