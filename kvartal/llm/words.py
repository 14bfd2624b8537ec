"""Words of many texts at once, as numpy arrays over an Arrow column."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts are taken in groups of about this many bytes, so that work arrays stay small.
GROUP_BYTES = 8 << 20


@dataclass
class Words:
    """The words of several texts, one text after another."""

    ids: np.ndarray  #: for each word its place in ``distinct``
    starts: np.ndarray  #: the first word of each text, then the end of the last
    distinct: pa.Array

    def per_text(self, value: np.ndarray) -> np.ndarray:
        """Sums for each text of a value that each word has."""
        total = np.concatenate([np.zeros(1, value.dtype), np.cumsum(value)])
        return total[self.starts[1:]] - total[self.starts[:-1]]

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def hashes(self) -> np.ndarray:
        """64-bit hashes of the distinct words."""
        return np.fromiter(map(xxhash.xxh64_intdigest, self.distinct.to_pylist()), np.uint64, len(self.distinct))


def split(texts: pa.Array) -> Words:
    """Words are runs of characters other than ASCII white space; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words, counts = lists.flatten(), pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)
    if not real.all():  # white space at an end of a text leaves an empty word there
        counts = np.bincount(np.repeat(np.arange(len(counts)), counts)[real], minlength=len(counts))
        words = words.filter(pa.array(real))
    coded = words.dictionary_encode()
    starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
    return Words(coded.indices.to_numpy(zero_copy_only=False), starts, coded.dictionary)


def groups(texts: pa.Array, most: int = GROUP_BYTES) -> Iterator[pa.Array]:
    """``texts`` in slices of about ``most`` bytes; a longer text is a slice of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        base = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, base + most, "right")))
        yield texts.slice(at, to - at)
        at = to


def by_group(make: Callable[[pa.Array], pa.Array], texts: pa.Array, kind: pa.DataType) -> pa.Array:
    """``make`` applied to each slice of :func:`groups`, as one array."""
    made = [make(part) for part in groups(texts)]
    return pa.concat_arrays(made) if made else pa.array([], kind)
