"""Alignments against a comparison of every two tokens, with both tokenizers unchanged."""

import hashlib
import os
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
from tokenizers import Tokenizer

from kvartal.llm.alignment import aligned
from kvartal.llm.merges import merges

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no folder")
TEXTS = [None, "", " ", "The weather turned, and the harvest with it.", "naïve façade — ½ 日本 🙂", "<|endoftext|> </s> <0x41>", "two  spaces\n\n\tand tabs ", "▁marked",
         "the the the", "the the the", "x" * 3000, "1234567 The weather", "don't'll'S"]


def letters():
    """The byte-level alphabet, read off the tokenizer: the byte of each letter."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}


def test_alignment_equals_brute_force(spark):
    a, b = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    a.encode_special_tokens, bytes_of = True, letters()
    links, shown = [], []
    for text in TEXTS:
        left = [(i, bytes(bytes_of[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in (b.encode(text) if text else []) for p in [b.id_to_piece(i)]]
        if {b"".join(t for _, t in side) for side in (left, right)} != {f" {text}".encode()}:
            left = right = []
        spans = []
        for side in (left, right):
            at, own = 0, []
            for i, t in side:
                own.append((at, at := at + len(t), i))
            spans.append(own)
        links.append([(i, j) for s, e, i in spans[0] for s2, e2, j in spans[1] if s < e2 and s2 < e])
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = ["|".join(",".join(str(i) for s, e, i in side if low <= s < high) for side in spans) for low, high in zip([0, *cuts], cuts, strict=False)]
        shown.append((len(left), len(right), len(groups), len(links[-1]), hashlib.sha256(";".join(groups).encode()).hexdigest() if left else ""))
    total = Counter(p for own in links for p in own)
    most = Counter()
    for (_, j), n in total.items():
        most[j] = max(most[j], n)
    wanted = [(*s[:4], sum(total[p] == most[p[1]] for p in own), sum(total[p] for p in own), s[4]) for s, own in zip(shown, links, strict=True)]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, pairs string")
    for common in (10, 1_000_000):  # most pairs joined, then all at hand
        found = aligned(docs, f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model", common).orderBy("doc_id").collect()
        assert [tuple(r)[1:] for r in found] == wanted
    assert wanted[3][0] and wanted[4][0] and not wanted[7][0]
    assert aligned(docs.where("false"), f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model").isEmpty()


@pytest.mark.parametrize("file,plain", [("word_bpe_49k.json", False), ("byte_bpe_50k.json", True)])
def test_merges_equal_the_tokenizer(file, plain):
    definition = Path(FOLDER, file).read_text()
    own, tokenizer = merges(definition, plain), Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = plain
    texts = [*filter(None, TEXTS), "ΑΣ ΟΔΟΣ", "İ ǅ ẞ ſ", "a\x1cb\x1f\x85c", "ạ̈ é", " ", "Привет, мир", " " * 120_000 + "a", "’tis “so” €5"]
    assert [own.encode(t).tolist() for t in texts] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
