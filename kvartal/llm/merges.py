"""Byte-pair tokenizers at the speed of tiktoken, from the definition files of the tokenizers library.

Both libraries apply the same merges in the same order. A definition that marks the ends of words gets a
character of its own for that mark, whose merges with a word's last byte come before all others. What this
way can't be sure to match goes through the tokenizer itself: texts with special tokens or with that
character, other scripts than Latin, Greek and Cyrillic where the definition changes texts, and endless
white space.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

#: The split of byte-level definitions that name none of their own.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MARK = "\ue000"
#: Stands between words that are encoded together.
GAP = "\ue001"
UNSURE = regex.compile(r"[^\x00-\u052F\u2010-\u2027\u20AC]")
ENDLESS = 100_000


def _bytes_by_letter() -> dict[str, int]:
    """Letters that stand for bytes in a vocabulary: printable ones for themselves, the rest from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Merges:
    """Token ids of whole texts; ``plain`` takes the strings of special tokens for ordinary text."""

    def __init__(self, definition: str, plain: bool = False) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        known = json.loads(definition)
        model, letters = known["model"], _bytes_by_letter()
        self.end = model.get("end_of_word_suffix") or ""
        #: The bytes of each token id, without the mark of a word's end.
        self.bytes = [b""] * (max([*model["vocab"].values(), *(t["id"] for t in known["added_tokens"])]) + 1)
        for token, i in model["vocab"].items():
            self.bytes[i] = bytes(letters[c] for c in token.removesuffix(self.end))
        self.special = [] if plain else [t["content"] for t in known["added_tokens"]]
        if not self.end and self.special:
            raise ValueError("special tokens are only found by definitions that mark the ends of words")

        order = [bytes([b]) for b in range(256)]
        ids = [-1] * 256
        if self.end:
            mark = MARK.encode()
            gap = GAP.encode()
            order += [mark[:2], mark] + [bytes([b]) + mark for b in range(256)] + [gap + mark]
            ids += [-1] * 259
        place = {token: i for i, token in enumerate(order)}
        for merge in model["merges"]:
            token = "".join(merge.split(" ") if isinstance(merge, str) else merge)
            place.setdefault(self._raw(token, letters), len(place))
        ids += [-1] * (len(place) - len(ids))
        for token, i in model["vocab"].items():
            ids[place[self._raw(token, letters)]] = i
        self.ids, self.gap = np.array(ids, np.int64), place.get((GAP + MARK).encode())
        pattern = f"[^{MARK}]*{MARK}" if self.end else BYTE_LEVEL
        self.coder = tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks=place, special_tokens={})
        self.words = regex.compile(known["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]) if self.end else None

    def _raw(self, token: str, letters: dict[str, int]) -> bytes:
        raw = bytes(letters[c] for c in token.removesuffix(self.end)) if self.end else bytes(letters[c] for c in token)
        return raw + MARK.encode() if self.end and token.endswith(self.end) else raw

    def encode(self, text: str) -> np.ndarray:
        if self._unsure(text) if self.end else len(text) > ENDLESS and regex.search(rf"\s{{{ENDLESS}}}", text):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int64)
        if self.end:
            text = self._marked(text)
        return self.ids[self.coder.encode_to_numpy(text, disallowed_special=())] if text else np.empty(0, np.int64)

    def _marked(self, text: str) -> str:
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()  # letter by letter, so a sigma at a word's end stays as it is
        return "".join([w + MARK for w in self.words.findall(text)])

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of many words without white space, as little-endian 32-bit numbers.

        For definitions that mark the ends of words.
        """
        text = f" {GAP} ".join(words)
        if self._unsure(text.replace(f" {GAP} ", "")):
            own = [self.encode(w).astype("<u4").tobytes() if self._unsure(w) else None for w in words]
            rest = iter(self.encode_words([w for w, ids in zip(words, own, strict=True) if ids is None]))
            return [next(rest) if ids is None else ids for ids in own]
        found = self.coder.encode_to_numpy(self._marked(text), disallowed_special=())
        gaps, ids = (4 * np.flatnonzero(found == self.gap)).tolist(), self.ids[found].astype("<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *(g + 4 for g in gaps)], [*gaps, len(ids)], strict=True)][:len(words)]

    def _unsure(self, text: str) -> bool:
        return any(s in text for s in self.special) or UNSURE.search(text) is not None


@cache
def merges(definition: str, plain: bool = False) -> Merges:
    """One for each worker process."""
    return Merges(definition, plain)
