"""Repairs of conversations against a plain search over all edits. The turns are made up for these tests."""

import hashlib
import random
from math import inf

import pytest

from kvartal.llm import conversations

TURNS = "conv_id bigint, turn bigint, role string, text string"
SPACE = " \t\n\v\f\r"


def by_hand(rows):
    """All results of one conversation: role and text of its rows, in order, with their turns."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.strip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else "")
        seen.add((role, text))

    def grow(sound):
        """Also with inserted turns; more than two in a row never pay."""
        for _ in range(2):
            for said, (cost, edits) in list(sound.items()):
                for role in ("user", "assistant"):
                    offer(sound, (*said, (role, "")), cost + 5, edits + "I")
        return sound

    def offer(sound, said, cost, edits):
        letters = "".join(r[0][:1] or "?" for r in said)
        pairs = letters.removeprefix("s")
        if all(c == "ua"[i % 2] for i, c in enumerate(pairs)) and (cost, edits) < sound.get(said, (inf, "")):
            sound[said] = (cost, edits)

    sound = grow({(): (0, "")})
    for (_, role, text), fault in zip(rows, faults, strict=True):
        after = {}
        for said, (cost, edits) in sound.items():
            offer(after, said, cost + 2, edits + "D")
            if fault in ("", "truncated"):
                price = cost + 5 * bool(fault)
                offer(after, (*said, (role, text)), price, edits + "K")
                for new in ("user", "assistant"):
                    offer(after, (*said, (new, text)), price + 1, edits + "R")
        sound = grow(after)
    ends = {said: way for said, way in sound.items() if not said or said[-1][0][:1] == "a"}
    said, (cost, edits) = min(ends.items(), key=lambda e: e[1])
    turns = {t for t, *_ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False)]
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    text = "\n".join(f"{r}:{t}" for r, t in said)
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), sum(pairs), cost, edits, hashlib.sha256(text.encode()).hexdigest())


@pytest.mark.parametrize("stretch", [2, 1000])
def test_repairs_are_cheapest(spark, monkeypatch, stretch):
    monkeypatch.setattr(conversations, "STRETCH", stretch)
    draw, rows = random.Random(stretch), []
    for conv in range(60):
        for turn in range(draw.randint(1, 5)):
            rows.append((conv, turn + draw.choice([0, 0, 3]) * (conv % 2) if turn else None, draw.choice(["user", "assistant", "user", "assistant", "system", "", "tool"]),
                         draw.choice(["So?", "Yes.\n", "yes", " \n", "", "No", "Ha!"])))
    if stretch == 2:  # in a task of its own each stretch is the same, so plain calls are enough here
        found = {}
        for conv in range(60):
            repair, seen = conversations.Repair(), set()
            for _, turn, role, text in own(rows, conv):
                repair.take(turn, role, text, (role, text) in seen)
                seen.add((role, text))
            found[conv] = repair.result()
    else:
        found = {r.conv_id: tuple(r)[1:] for r in conversations.repaired(spark.createDataFrame(rows, TURNS)).collect()}
    assert found == {conv: by_hand([r[1:] for r in own(rows, conv)]) for conv in range(60)}


def own(rows, conv):
    return sorted((r for r in rows if r[0] == conv), key=lambda r: (r[1] is not None, r[1] or 0, r[2], r[3]))


def test_odd_conversations(spark):
    rows = [(None, 1, None, None), (1, None, None, "Lost?"), (2, 5, "user", "Eh?"), (2, 5, "user", "Eh?"), (3, 1, "user", "word " * 300_000 + "."), (3, 2, "assistant", "Ok.")]
    frame = spark.createDataFrame([(*r, "own") for r in rows], TURNS + ", audit string")
    found = {r.conv_id: r for r in conversations.repaired(frame).collect()}
    assert {k: (r.audit, r.cost) for k, r in found.items()} == {None: ("D", 2), 1: ("D", 2), 2: ("DD", 4), 3: ("KK", 0)}
    assert (found[2].duplicate, found[None].blank) == (1, 1)
    assert conversations.repaired(frame.where("false")).isEmpty()


def test_faults_that_are_put_in(spark):
    """Every conversation is still there, also one that loses all its rows."""
    rows = [(i, 0, "user", "So?") for i in range(200)]
    kept = conversations.damaged(spark.createDataFrame(rows, TURNS))
    gone = {r.conv_id for r in kept.where("gone").collect()}
    found = {r.conv_id: r for r in conversations.repaired(kept).collect()}
    assert gone and len(found) == 200
    assert {(r.cost, r.audit, r.repaired_sha256) for i, r in found.items() if i in gone} == {(0, "", hashlib.sha256().hexdigest())}
    assert kept.where("text = 'So'").count() > 0 and kept.where("text = ''").count() > 0 and kept.count() > 200
