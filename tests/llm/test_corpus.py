"""The corpus operators against direct computations, on small texts made up for these tests."""

import gc
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kvartal.llm import embeddings, licenses, near_copies, packing, pages, pieces, quality, rules, toxicity
from kvartal.llm.likelihood import text_likelihoods

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")
DOCS = "doc_id bigint, text string, score string, words int"  # the last two clash with names of results
draw = random.Random(5)
TERMS = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]


def prose(words, seed):
    return " ".join(random.Random(seed).choices(TERMS, k=words))


def table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "a b c d", "x" * 5000, "é " * 3000, prose(40, 1), prose(40, 1)]


def jaccard(a, b):
    runs = lambda t: {tuple(w[i:i + 5]) for w in [t.split()] for i in range(max(1, len(w) - 4))}
    a, b = runs(a), runs(b)
    return len(a & b) / len(a | b)


def test_near_copies_equal_brute_force(spark):
    base = prose(120, 2)
    texts = [*ODD, base]
    for k in range(12):  # a chain of edits: neighbours are alike, the ends are not
        words = texts[-1].split()
        words[k * 9 + 3] = f"edit{k}"
        texts.append(" ".join(words))
    group = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if (texts[i] or "").strip() and (texts[j] or "").strip() and jaccard(texts[i], texts[j]) >= 0.8:
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    found = {r.doc_id: r.group_id for r in near_copies.near_copies(table(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group
    kept = near_copies.one_of_each(table(spark, texts).unionAll(table(spark, texts)))
    assert Counter(r.doc_id for r in kept.collect() if (r.text or "").strip()) == Counter({g for g in group if (texts[g] or "").strip()})
    assert kept.columns == ["doc_id", "text", "score", "words"]


def test_near_copies_that_repeat_a_passage_more_often(spark):
    texts = []
    for k in range(12):
        body, footer = prose(300, 100 + k), prose(10, 200 + k)
        texts += [f"{body} {footer} {footer}", " ".join([body, *[footer] * 60])]
    assert all(jaccard(*texts[i:i + 2]) == 1 for i in range(0, 24, 2))
    found = near_copies.near_copies(table(spark, texts)).collect()
    assert all(r.group_id == r.doc_id // 2 * 2 for r in found)


def test_near_copies_without_ids(spark):
    text = prose(200, 30)
    docs = spark.createDataFrame([(None, text, "x", 1), (None, text, "x", 1), (7, text + " end", "x", 1), (None, prose(200, 31), "x", 1)], DOCS)
    found = near_copies.near_copies(docs).collect()
    assert Counter(r.group_id for r in found) == {7: 3, None: 1}
    assert near_copies.one_of_each(docs).count() == 2


def test_no_documents(spark):
    none = table(spark, ["x"]).where("false")
    assert near_copies.near_copies(none).isEmpty()
    assert rules.judged(none).isEmpty()


def test_vectors_equal_brute_force(spark):
    source = np.random.default_rng(3)
    centre = source.normal(size=(4, 16))
    x = np.repeat(centre, 12, 0) + source.normal(size=(48, 16)) * 0.1
    x = x.astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(60, x[0].tolist(), 0), (61, None, 0), (62, [0.0] * 16, 1), (63, [float("nan")] * 16, 1), (64, x[0].tolist(), None), (65, [None] + [1.0] * 15, 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    found = {r.vec_id: r for r in embeddings.near_vectors(df).collect()}
    able = {i: (np.array(v, float) / np.linalg.norm(np.array(v, float)), y) for i, v, y in rows if i <= 60}
    links = {i: {j for j in able if i != j and able[i][1] == able[j][1] and able[i][0] @ able[j][0] >= 0.98} for i in able}
    assert len(found) == len(rows) and sum(map(len, links.values())) > 0
    for i in found:
        reached, ahead = {i}, [i]
        while ahead:
            more = links.get(ahead.pop(), set()) - reached
            reached |= more
            ahead += more
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (len(links.get(i, ())), min(reached), i == min(reached))


def test_chains_of_vectors_stay_whole(spark):
    source = np.random.default_rng(11)
    rows = []
    for chain in range(20):  # neighbours are 8 degrees apart, others at least 16; ids in mixed order
        a, b = np.linalg.qr(source.normal(size=(16, 2)))[0].T
        for k, place in enumerate(source.permutation(12)):
            angle = math.radians(8 * k)
            rows.append((chain * 12 + int(place), (a * math.cos(angle) + b * math.sin(angle)).tolist(), chain))
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    assert all(r.component_id == r.vec_id // 12 * 12 for r in found) and sum(r.n_links for r in found) == 20 * 22


def test_vectors_of_several_lengths(spark):
    source, rows = np.random.default_rng(12), []
    for k, (size, label) in enumerate([(3, 0), (16, 0), (16, 1), (24, 1), (24, 2)]):
        x = source.normal(size=size)
        rows += [(2 * k, x.tolist(), label), (2 * k + 1, (x + 0.001).tolist(), label)]
    found = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()
    assert len(found) == 10 and all((r.n_links, r.component_id) == (1, r.vec_id // 2 * 2) for r in found)


def fewest(counts):
    """Martello and Toth's lower bound of bins: pieces over half a bin never share one."""
    size, best = len(counts) - 1, 0
    total = lambda a, b: (int(counts[a:b + 1].sum()), int(counts[a:b + 1] @ np.arange(a, b + 1)))
    for small in range(1, size // 2 + 1):
        full, (half, length) = total(size - small + 1, size)[0], total(size // 2 + 1, size - small)
        best = max(best, full + half + max(0, math.ceil((total(small, size // 2)[1] - (half * size - length)) / size)))
    return best


def test_packing_plan_uses_all_pieces_and_wastes_little():
    for seed in range(4):
        counts = np.bincount(np.random.default_rng(seed).integers(1, 65, 3000), minlength=65)
        plan = packing.plan(counts)
        used = Counter()
        for times, lengths in plan:
            assert times > 0 and sum(lengths) <= 64
            for n in lengths:
                used[n] += times
        assert used == Counter({n: int(c) for n, c in enumerate(counts) if c})
        assert sum(t for t, _ in plan) <= fewest(counts) * 1.01
    assert packing.plan(np.zeros(9, int)) == []


@needs_tokenizers
def test_packed_ids_are_those_of_the_tokenizer(spark):
    from tokenizers import Tokenizer
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    texts = [*ODD, "İstanbul\x1cé́ ́x y\x85z it's 42 <|endoftext|>", prose(300, 4)]
    rows = packing.pack(table(spark, texts), path, capacity=64, with_ids=True).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [t for r in own for t in r.ids] == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 64 for r in own[:-1])
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in own:
            assert r.offset == end
            end += r.length
        assert end <= 64


def test_rules_measures_equal_a_direct_count(spark):
    texts = [*ODD, "\n".join([prose(9, 6)] * 3 + [prose(30, 7)]), prose(12, 8) + " " + prose(60, 9) + " " + prose(12, 8), "# | a\n \na\na $", "a " * 50]
    for r in rules.judged(table(spark, texts)).select("row.doc_id", *rules.MEASURES, "base_failed", "kept").collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        seen = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if seen[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words)) and not (r.base_failed and r.kept)


def test_classifiers_on_held_out_texts(spark):
    good = [prose(60, k) for k in range(300)]
    junk = [" ".join(f"{w}%%" for w in prose(60, k).split()) for k in range(100)]
    rude = [re.sub(r"^(\S+ ){9}", r"\g<0>zounds ", t) for t in good[:60]]  # "zounds" stands for an insult
    texts = [*good, *junk, *rude, *ODD]
    labels = spark.createDataFrame([(i, int(not 300 <= i < 400), int(400 <= i < 460)) for i in range(460)], "doc_id bigint, quality int, toxic int")
    docs = table(spark, texts)
    model = quality.fit(docs, labels, [])
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.score(model, "text", []).alias("s")).collect()}
    assert all((scores[i] >= 0.3) == (not 300 <= i < 400) for i in range(460)) and all(0 <= s <= 1 for s in scores.values())
    found = {r.doc_id: r.f for r in docs.select("doc_id", toxicity.score(toxicity.fit(docs, labels)).alias("f")).collect()}
    assert all((found[i].score >= 0.5) == (400 <= i < 460) for i in range(460))
    assert all("zounds" in texts[i][s.start:s.end] for i in range(400, 460) for s in found[i].sentences)


def test_license_expressions_and_places():
    found = licenses.scan("SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC\nCC-BY cc by. All Rights Reserved")
    assert found["expressions"] == ["mit gpl-2.0-only classpath-exception-2.0 with or isc and"]
    assert found["base_labels"] == "cc-by,reserved" and found["n_base"] == 3
    words = licenses.WORD.findall("SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND ISC\nCC-BY cc by. All Rights Reserved")
    assert (found["first_word"], found["last_word"]) == (words.index("CC"), words.index("All"))
    assert licenses.parse("MIT OR (") == ["mit"] and licenses.parse(") x") == [] and licenses.scan("")["n_words"] == 0


def test_license_expression_of_any_length():
    names = [*(f"made-up-{k}" for k in range(1000)), "gpl-3.0-only"]
    found = licenses.scan(f"SPDX-License-Identifier: {' AND '.join(names)}\nor mit")
    assert found["labels"] == ",".join(sorted(names)) and found["score"] == 0.4


@needs_tokenizers
def test_pieces_round_trip_and_best_segmentation(spark):
    vocabulary = pieces.Vocabulary.load(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    rows = table(spark, [*ODD, " lead  two\n\nlines\t😀 é\u0000 ", "\n"]).withColumn("ids", pieces.encoded(vocabulary))
    assert all(r.back == (r.text or "") for r in rows.withColumn("back", pieces.decoded(vocabulary)).collect())
    segmenter = pieces.Segmenter(pieces.Trie(vocabulary), vocabulary.scores, vocabulary.bytes)
    place = {p: s for p, s in zip(vocabulary.pieces, vocabulary.scores, strict=True) if s > -math.inf}
    word = "▁unseen"
    cuts = [[word[a:b] for a, b in itertools.pairwise([0, *c, len(word)])] for n in range(len(word)) for c in itertools.combinations(range(1, len(word)), n)]
    scores = [sum(place[p] for p in cut) for cut in cuts if all(p in place for p in cut)]
    assert math.isclose(sum(vocabulary.scores[segmenter.encode(word.encode())]), max(scores))
    assert math.isclose(segmenter.likelihood(word.encode()), math.log(sum(map(math.exp, scores))))


@needs_tokenizers
def test_likelihoods_equal_direct_word_counts(spark):
    texts = [*ODD, *(prose(50, k) for k in range(30))]
    found = {r.doc_id: r for r in text_likelihoods(table(spark, texts), os.path.join(TOKENIZERS, "piece_bpe_32k.model")).collect()}
    words = {i: [*(t or "").split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i in words if not found[i].held_out for w in words[i])
    total, kinds = sum(counts.values()), len(counts)
    for i, r in found.items():
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[i]), sum(w in counts for w in words[i]), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words[i]), rel_tol=1e-9)
        assert r.score < 0


def test_main_text_leaves_out_what_surrounds_it():
    # a page made up for this test
    page = """<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies, ok?</div><div><div class="x">
    <h2>Title</h2><p>First, a long paragraph, with commas, and more words than the others have.<p>Second <b>one</b>,&nbsp;also&#32;long, really, <a href=x>link</a>
    end.<ul><li>a<li>b</ul><div class="ad">Buy!</div></div><div id="comments"><p>Nice, very nice, very, very nice</div></div><form>Name</form><footer>(c)</footer>"""
    assert pages.main_text(page) == "Title\nFirst, a long paragraph, with commas, and more words than the others have.\nSecond one, also long, really, link end.\na\nb"
    assert pages.main_text("") == "" and pages.main_text("plain") == "plain" and pages.main_text("<p>a &amp; b &lt") == "a & b <"


def test_main_text_spread_over_rows():
    # a page made up for this test
    rows = [prose(80, 50), prose(80, 51), "A short closing remark.", prose(80, 52)]
    page = ("<body><div><div><h1>Title</h1></div></div><div><a href=a>Home</a> <a href=b>News</a></div><div>"
            + "".join(f"<div class=row><div><p>{row}</p></div></div>" for row in rows) + "</div><table><tr><td><a href=c>Archive</a></table>")
    assert pages.main_text(page) == "\n".join(["Title", *rows])
    assert pages.main_text(f"<div><div><p>{rows[0]}</div><section>{rows[2]}</section></div>") == f"{rows[0]}\n{rows[2]}"


def test_main_text_keeps_lists_of_links_in_an_article():
    # a page made up for this test
    parts = '<p>A paragraph, with commas, and some words.</p><div><a href=a>A linked sentence.</a></div><ul><li><a href=b>Source one</a><li><a href=c>Source two</a></ul>'
    text = "A paragraph, with commas, and some words.\nA linked sentence.\nSource one\nSource two"
    for tag in ("article", "main"):
        assert pages.main_text(f"<body><div><a href=d>Home</a></div><{tag}>{parts}<nav><a href=e>Next</a></nav></{tag}>") == text


@needs_tokenizers
def test_worker_processes_keep_no_encoder_after_a_task(spark):
    """They live on for other work, and what each encoder remembers takes a lot of memory."""
    vocabulary = pieces.Vocabulary.load(os.path.join(TOKENIZERS, "piece_bpe_32k.model"))
    docs = table(spark, [prose(30, i) for i in range(40)]).repartition(4)
    assert docs.select(pieces.encoded(vocabulary).alias("ids")).where("size(ids) > 0").count() == 40
    assert packing.pieces(docs, os.path.join(TOKENIZERS, "word_bpe_49k.json")).where("length > 1").count() == 40

    def held(batches):
        for batch in batches:
            kinds = Counter(type(o).__name__ for o in gc.get_objects())
            yield pa.RecordBatch.from_pydict({"n": [kinds["Encoder"] + kinds["WordEncoder"]] * len(batch)})

    assert {r.n for r in spark.range(0, 16, 1, 8).mapInArrow(held, "n bigint").collect()} == {0}
