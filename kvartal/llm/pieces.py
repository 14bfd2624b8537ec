"""Subword pieces with log scores in a double-array trie: encoding, decoding and likelihoods of words.

Encoding finds the segmentation of the highest total score (Viterbi); the likelihood sums over all
segmentations (forward recursion in log space). A character that no piece covers alone falls back to
the pieces of its bytes. White space is a marker at the start of words, so that decoding restores a
text exactly.
"""

from __future__ import annotations

import pickle
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, inf, log

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvartal.llm.words import by_group

MARKER = "▁"
#: Below every piece's score by this much lies that of a character without one.
FALLBACK = 10.0
#: Distinct words whose ids a task remembers before it starts afresh.
REMEMBERED = 400_000


@dataclass
class Vocabulary:
    """Pieces by id; ``scores`` are natural logarithms and -inf for pieces that texts don't use."""

    pieces: list[str]
    scores: np.ndarray
    bytes: list[int]  #: ids of the 256 byte pieces

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        """From a model file. Merge ranks, which some files have for scores, become Zipf's log frequencies."""
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces, raw = [model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids])
        usable = np.array([not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in ids])
        raw = np.maximum(raw, raw[raw > -1e8].min())  # runs of white space carry a far lower mark instead of a rank
        scores = np.full(len(raw), -inf)
        ranked = (raw[usable] == np.round(raw[usable])).all()
        own = -np.log(2 - raw[usable]) if ranked else raw[usable]
        scores[usable] = own - np.log(np.exp(own).sum()) if ranked else own
        if any(MARKER in p.lstrip(MARKER) for p, u in zip(pieces, usable, strict=True) if u):
            raise ValueError("a piece goes on over white space")
        return cls(pieces, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class Trie:
    """A double array over UTF-8 bytes: from node s, byte c leads to t = base[s] + c if check[t] = s."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        entries = sorted((p.encode(), i) for i, p in enumerate(vocabulary.pieces) if vocabulary.scores[i] > -inf)
        base, check, value = [0] * 512, [-1] * 512, [-1] * 512
        check[0], start, todo = 0, 1, [(0, 0, len(entries), 0)]
        while todo:
            node, low, high, depth = todo.pop()
            if len(entries[low][0]) == depth:
                value[node], low = entries[low][1], low + 1
            below: dict[int, list[int]] = defaultdict(list)
            for k in range(low, high):
                below[entries[k][0][depth]].append(k)
            if not below:
                continue
            at = start
            while any(check[at + c] >= 0 for c in below):
                at += 1
                if at + 512 > len(check):
                    base, check, value = base + [0] * len(base), check + [-1] * len(check), value + [-1] * len(value)
            if at > start + 64:
                start += 16  # the places before are nearly full
            base[node] = at
            for c, own in below.items():
                check[at + c] = node
                todo.append((at + c, own[0], own[-1] + 1, depth + 1))
        self.base, self.check, self.value = (np.array(a, np.int32) for a in (base, check, value))


class Segmenter:
    """Works on single words: runs of characters that no piece leaves."""

    def __init__(self, trie: Trie, scores: np.ndarray, byte_ids: list[int], byte_scores: np.ndarray | None = None) -> None:
        self.base, self.check, self.value = trie.base.tolist(), trie.check.tolist(), trie.value.tolist()
        self.scores, self.byte_ids = scores.tolist(), byte_ids
        self.lowest = float(scores[scores > -inf].min()) - FALLBACK
        self.byte_scores = None if byte_scores is None else byte_scores.tolist()

    def arcs(self, data: bytes, at: int):
        """(end, id) of all pieces that start at ``at``; id -1 for a character without a piece."""
        lead = data[at]
        width = at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
        node, alone, base, check, value = 0, False, self.base, self.check, self.value
        for end in range(at, len(data)):
            below = base[node] + data[end]
            if check[below] != node or not below:
                break
            node = below
            if value[node] >= 0:
                alone = alone or end + 1 == width
                yield end + 1, value[node]
        if not alone:
            yield width, -1

    def encode(self, data: bytes) -> list[int]:
        """The best segmentation. Follows the trie as :meth:`arcs` does, without a generator in its inner loop."""
        base, check, value, scores, size = self.base, self.check, self.value, self.scores, len(data)
        best, origin, chosen = [-inf] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        best[0] = 0.0
        for at, lead in enumerate(data):
            here = best[at]
            if here == -inf:
                continue
            width = at + (1 if lead < 0x80 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4)
            node = 0
            for end in range(at, size):
                below = base[node] + data[end]
                if check[below] != node:
                    break
                node = below
                piece = value[node]
                if piece >= 0 and here + scores[piece] > best[end + 1]:
                    best[end + 1], origin[end + 1], chosen[end + 1] = here + scores[piece], at, piece
            if here + self.lowest > best[width]:
                best[width], origin[width], chosen[width] = here + self.lowest, at, -1
        ids, end = [], size
        while end:
            at, piece = origin[end], chosen[end]
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(data[at:end])]
            end = at
        return ids[::-1]

    def likelihood(self, data: bytes) -> float:
        """The logarithm of the summed probability of all segmentations."""
        arriving: list[list[float]] = [[] for _ in range(len(data) + 1)]
        arriving[0].append(0.0)
        for at, paths in enumerate(arriving):
            if not paths:
                continue
            top = paths[0] if len(paths) == 1 else max(paths)
            total = top if len(paths) == 1 else top + log(sum([exp(p - top) for p in paths]))
            if at == len(data):
                return total
            for end, piece in self.arcs(data, at):
                arriving[end].append(total + (self.scores[piece] if piece >= 0 else sum(self.byte_scores[b] for b in data[at:end])))
        return -inf


#: Parts of a marked text that no piece joins.
PART = re.compile(f"\\n|{MARKER}*[^{MARKER}\\n]+|{MARKER}+")


class Encoder(dict):
    """Ids of the parts of texts, as little-endian 32-bit numbers; remembers them."""

    def __init__(self, segmenter: Segmenter) -> None:
        super().__init__()
        self.segmenter = segmenter

    def __missing__(self, part: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        self[part] = ids = np.array(self.segmenter.encode(part.encode()), "<i4").tobytes()
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, PART.findall(MARKER + text.replace(" ", MARKER)))) if text else b""

    def lists(self, texts: pa.Array) -> pa.Array:
        """The ids of each text; none for null."""
        found = [self.encode(t or "") for t in texts.to_pylist()]
        ends = np.append(0, np.cumsum([len(f) // 4 for f in found])).astype(np.int32)
        return pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))


def encoded(vocabulary: Vocabulary, text: str = "text") -> Column:
    """Ids of each text. A null text counts as empty, and an empty text has none.

    Spark would repeat the work for each further column made from the ids; it doesn't for a function
    that counts as nondeterministic. What a task remembers goes when it ends: its worker process lives on,
    and may be one of several that take turns.
    """
    segmenter = pickle.dumps(Segmenter(Trie(vocabulary), vocabulary.scores, vocabulary.bytes))

    @arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(pickle.loads(segmenter))
        for texts in batches:
            yield by_group(encoder.lists, texts, pa.list_(pa.int32()))

    return ids.asNondeterministic()(F.col(text))


def decoded(vocabulary: Vocabulary, ids: str = "ids") -> Column:
    """The text of each list of ids; the marker in front of the first word goes.

    The marker character itself can't be told from white space: texts that hold it come back with spaces.
    """
    raw = [p.replace(MARKER, " ").encode() for p in vocabulary.pieces]
    for byte, piece in enumerate(vocabulary.bytes):
        raw[piece] = bytes([byte])

    @arrow_udf("string")
    def texts(lists: pa.Array) -> pa.Array:
        parts = [restored(lists.slice(at, 1000)) for at in range(0, len(lists), 1000)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    def restored(lists: pa.Array) -> pa.Array:
        flat, ends = lists.flatten().to_numpy(), np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))
        return pa.array([b"".join(map(raw.__getitem__, flat[a:b].tolist())).decode(errors="replace")[1:] for a, b in zip(ends, ends[1:])], pa.string())

    return texts(F.col(ids))
