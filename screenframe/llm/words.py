"""Words of a text as numbers, for operators that compare stretches of words."""

from __future__ import annotations

import numpy as np


def words_of(text: str | None) -> list[bytes]:
    """The UTF-8 words of a text, cut at ASCII white space only (``bytes.split``); null has none."""
    return (text or "").encode().split()


def numbered(words: list[bytes]) -> np.ndarray:
    """For each word a number that equal words share, from 0 in the order of their first use."""
    known: dict[bytes, int] = {}
    return np.fromiter((known.setdefault(word, len(known)) for word in words), np.int64, len(words))


def joined(names: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A number for each pair of numbers (from 0), equal where both are equal."""
    return np.unique(names * (other.max(initial=0) + 1) + other, return_inverse=True)[1]
