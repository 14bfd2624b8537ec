"""Hashed runs of consecutive words of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from kvartal.llm import words

WORDS = 5


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers from any, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(texts: pa.Array, size: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each run of ``size`` words; a shorter text is one run, a blank text none."""
    found = words.split(texts)
    n = np.diff(found.starts)
    hashed = mixed(found.hashes())[found.ids] if len(found.ids) else np.zeros(0, np.uint64)
    filled = np.concatenate([hashed, np.zeros(size, np.uint64)])
    text = found.text_of_word()
    left = found.starts[1:][text] - np.arange(len(text))  # words of the text from here on
    first = (left >= size) | ((n < size)[text] & (left == n[text]))
    at, run = np.flatnonzero(first), np.zeros(int(first.sum()), np.uint64)
    for k in range(size):
        run = mixed(run * np.uint64(3) + np.where(left[at] > k, filled[at + k], np.uint64(k)))
    return text[at], run


def distinct(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, count) of the distinct shingles, by text."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    at = np.flatnonzero(new)
    return text[at], hashes[at], np.diff(np.append(at, len(text)))
