"""Repair of the turn structure of conversations, by the cheapest edits.

A sound conversation is an optional system turn and then turns of user and assistant in pairs, or
nothing. Its rows are read in the order of their turns, those without a turn first. Rows without text and repeated ones
must go; a turn that breaks off may stay at a price. Edits are steps through a lattice of places in the
conversation and roles so far:

    K keep (0)   R give it the role user or assistant (1)   D delete (2)   I insert an empty turn (5)

Two searches (Dijkstra's) run towards each other, one from each end. Once their next costs together exceed the
cheapest meeting found, all meetings of that cost are known, and the one whose edits read least is taken.
A conversation longer than a stretch is searched stretch by stretch, for all roles that it may have at
the border. Of edits that cost the same and lead to the same place none begins with another, so the
least whole is made of least parts, and the result is the same.

Conversations are shuffled by id and then read as a stream: of a long one, a task holds one stretch of
texts and the letters of its edits. Null roles and texts count as one space. A null id is a conversation
too. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK = "\t\n\v\f\r "
KEEP, REROLE, DELETE, INSERT, BROKEN = 0, 1, 2, 5, 5
#: From each kind of last role (none, system, user, assistant), the roles that may follow.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
NONE, ASSISTANT = 0, 3
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}
#: Rows, and characters, of a stretch.
STRETCH, STRETCH_SIZE = 1000, 8 << 20

Row = tuple[str, str, bool, bool]  # role, text, must go, breaks off
Path = tuple[int, str]  # cost and letters of edits


def steps(rows: list[Row], at: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """(cost, letter, place, state) of each edit that is possible at a place of the lattice."""
    follows = FOLLOWS[state]
    for role in "ua":
        if role in follows:
            yield INSERT, "I", at, follows[role]
    if at == len(rows):
        return
    role, _, must_go, broken = rows[at]
    yield DELETE, "D", at + 1, state
    if not must_go:
        price = BROKEN if broken else 0
        if role[:1] in follows:
            yield KEEP + price, "K", at + 1, follows[role[:1]]
        for new in "ua":
            if new in follows:
                yield REROLE + price, "R", at + 1, follows[new]


def cheapest(rows: list[Row], start: int, ends: tuple[int, ...]) -> Path | None:
    """The cheapest edits from one state before the rows to one of ``ends`` after them; None if there are none."""
    back: dict[tuple[int, int], list[tuple[int, str, int, int]]] = {}
    ahead: dict[tuple[int, int], list[tuple[int, str, int, int]]] = {}
    for at in range(len(rows) + 1):
        for state in range(4):
            ahead[at, state] = list(steps(rows, at, state))
            for cost, letter, to, then in ahead[at, state]:
                back.setdefault((to, then), []).append((cost, letter, at, state))
    found = ({(0, start): (0, "")}, {(len(rows), e): (0, "") for e in ends})
    settled: tuple[set, set] = (set(), set())
    heaps: tuple[list, list] = ([(0, 0, start)], [(0, -len(rows), e) for e in ends])
    best: Path = (inf, "")
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best[0]:
        side = heaps[0][0][0] > heaps[1][0][0]
        # Of equal costs the place nearest to the side's own end comes first: steps that cost nothing lead away from it.
        _, at, state = heappop(heaps[side])
        node = (-at if side else at, state)
        if node in settled[side]:
            continue
        settled[side].add(node)
        cost, letters = found[side][node]
        if node in found[not side]:
            best = min(best, _joined(found, node, node, 0, ""))
        for price, letter, to, then in (back if side else ahead).get(node, ()):
            new, next_node = (cost + price, letter + letters if side else letters + letter), (to, then)
            if new < found[side].get(next_node, (inf, "")):
                found[side][next_node] = new
                heappush(heaps[side], (new[0], -to if side else to, then))
            if next_node in settled[not side]:
                ends_of_step = (next_node, node) if side else (node, next_node)
                best = min(best, _joined(found, *ends_of_step, price, letter))
    return best if best[0] < inf else None


def _joined(found: tuple[dict, dict], before: tuple[int, int], after: tuple[int, int], price: int, letter: str) -> Path:
    (one, first), (two, last) = found[0][before], found[1][after]
    return one + price + two, first + letter + last


class Repair:
    """One conversation, taken in row by row."""

    def __init__(self) -> None:
        self.turns, self.last_turn, self.first_turn, self.last_role = 0, None, None, None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
        self.rows: list[Row] = []
        self.size = 0
        #: For each state so far: cost, parts of the edits, digest of the repaired rows.
        self.ways = {NONE: (0, [], hashlib.sha256())}
        self.empty = True

    def take(self, turn: int | None, role: str, text: str, repeated: bool) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns, self.last_turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        if self.last_role is not None:
            self.counts["illegal"] += self.last_role[:1] + role[:1] not in LEGAL
        self.last_role = role
        end = text.rstrip(BLANK)[-1:]
        fault = "blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None
        if fault:
            self.counts[fault] += 1
        self.rows.append((role, text, fault in ("blank", "duplicate"), fault == "truncated"))
        self.size += len(text)
        if len(self.rows) == STRETCH or self.size > STRETCH_SIZE:
            self.pass_stretch([(s,) for s in range(4)])

    def pass_stretch(self, ends: list[tuple[int, ...]]) -> None:
        ways: dict[int, tuple] = {}
        for goal in ends:
            options = [(cost + path[0], parts + [path[1]], state) for state, (cost, parts, _) in self.ways.items() if (path := cheapest(self.rows, state, goal))]
            if options:
                cost, parts, state = min(options, key=lambda o: (o[0], "".join(o[1])))
                digest, last = self._written(state, parts[-1])
                ways[last] = (cost, ["".join(parts)], digest)
        self.ways, self.rows, self.size = ways, [], 0

    def _written(self, state: int, letters: str):
        """The digest after a stretch, and its last state."""
        digest, at = self.ways[state][2].copy(), 0
        for letter in letters:
            role, text = ("", "") if letter == "I" else self.rows[at][:2]
            at += letter != "I"
            if letter == "D":
                continue
            follows = FOLLOWS[state]
            initial = role[:1] if letter == "K" else "a" if "a" in follows else "u"
            role = role if letter == "K" else ROLES[initial]
            digest.update(f"{'' if state == NONE else chr(10)}{role}:{text}".encode())
            state = follows[initial]
        return digest, state

    def result(self) -> tuple:
        self.pass_stretch([(NONE, ASSISTANT)])
        [(cost, parts, digest)] = self.ways.values()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return gaps, *self.counts.values(), cost, "".join(parts), digest.hexdigest()


RESULTS = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string"


def repaired(turns: DataFrame) -> DataFrame:
    """One row a conversation: its faults, and the edits that repair it.

    ``turns`` has conv_id, turn, role and text. With a column ``gone``, rows marked there only tell that
    their conversation exists.
    """
    gone = F.col("gone") if "gone" in turns.columns else F.lit(False)
    space = F.lit(" ")
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", space).alias("role"),
                        F.coalesce("text", space).alias("text"), gone.alias("gone"))
    # Rows that say the same are found apart, so that no task has to remember what a conversation said.
    same = Window.partitionBy("conv_id", "gone", "role", F.xxhash64("text"), F.md5("text")).orderBy(F.col("turn").asc_nulls_first())
    rows = rows.withColumn("repeated", F.row_number().over(same) > 1)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "repeated")
    kind = turns.select("conv_id").schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repair, done = None, None, []

        def packed(made: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)], names=names)

        types, names = [], []
        for batch in batches:
            types = [batch.schema.field("conv_id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
            names = ["conv_id", *[c.split()[0] for c in RESULTS.split(", ")]]
            for conv, turn, role, text, away, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if repair is None or conv != current:
                    if repair:
                        done.append((current, *repair.result()))
                    current, repair = conv, Repair()
                if not away:
                    repair.take(turn, role, text, repeated)
            if done:
                yield packed(done)
                done = []
        if repair:
            yield packed([(current, *repair.result())])

    return rows.mapInArrow(read, f"conv_id {kind}, {RESULTS}")


def damaged(turns: DataFrame) -> DataFrame:
    """Rows with faults put in, to try :func:`repaired` on: a hash of each row's id and turn says which.

    Of twenty rows about one each is marked as gone, loses its text, loses its closing marks, stands twice, or is given to the user.
    """
    space = F.lit(" ")
    key = F.concat(F.coalesce(F.col("conv_id").cast("string"), space), F.lit(":"), F.coalesce(F.col("turn").cast("string"), space))
    fault = F.crc32(key.cast("binary")) % 20
    text = F.coalesce("text", space)
    rows = turns.select(
        "conv_id", "turn", F.when(fault == 4, F.lit("user")).otherwise(F.coalesce("role", space)).alias("role"),
        F.when(fault == 1, F.lit("")).when(fault == 2, F.translate(text, ".!?", "")).otherwise(text).alias("text"),
        (fault == 0).alias("gone"), F.explode(F.when(fault == 3, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))).alias("copy"))
    return rows.drop("copy")
