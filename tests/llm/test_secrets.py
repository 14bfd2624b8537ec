"""Scans for credentials. All credentials here are random strings made up for these tests."""

import random
import re

from kvartal.llm import secrets

draw = random.Random(11)
HEX, CAPITALS = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"


def some(alphabet, length):
    return "".join(draw.choices(alphabet, k=length))


def scan(spark, formats, texts):
    frame = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "i int, text string, kind string")
    return [[(s.kind, s.start, s.end) for s in r[0]] for r in frame.orderBy("i").select(secrets.found(formats)).collect()]


def test_patterns(spark):
    key, number = "AKIA" + some(CAPITALS, 16), some(HEX, 24)
    cases = {f"é Token = '{number}'": [("assign", 2, 35), ("hex", 11, 35)], f"{key} x": [("access", 0, 20)], "password: short": [], "passwd=longer": [("assign", 0, 13)],
             "API_KEY:=x12345": [("assign", 0, 15)], 'apikey":"a.b-c_d': [("assign", 0, 16)], "to\u212aen=abcdef": [], f"{number}{number} {number[:23]}": [("hex", 0, 48)],
             'secret=token"=abcdef': [], None: [], "": [], "word " * 200_000: []}  # the sign for kelvin is no k
    assert scan(spark, secrets.Formats([], []), cases) == list(cases.values())


def test_automaton_learns_a_language():
    """Examples of (ab)+ give a loop of two states; what it can't produce is unlikely."""
    learned = secrets.Automaton([("-+" * draw.choice([1, 1, 1, 2, 2, 3, 4, 5])) for _ in range(2000)])
    assert learned.log_probability("-+" * 9) > learned.log_probability("-+" * 8 + "-") + 3
    assert learned.log_probability("-+-+") > learned.log_probability("--++") + 5


def test_formats_found_on_held_out_strings(spark):
    """Unmarked keys like those that were assigned to names are found; ordinary numbers and words aren't."""
    keys = [f"zk-{some(CAPITALS, 8)}-{some('0123456789', 12)}" for _ in range(400)]
    plain = [draw.choice([some("0123456789", 16), some("abcdefghijklmnopqrstuvwxyz", draw.randint(16, 30))]) for _ in range(400)]
    texts = [f"token = {k} and {p}" for k, p in zip(keys[:300], plain[:300], strict=True)] + [None, "", "words alone"]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    credentials, ordinary = secrets.examples(docs)
    assert set(credentials) == set(keys[:300]) and set(ordinary) == set(plain[:300])
    formats = secrets.Formats(credentials, ordinary)
    found = scan(spark, formats, [f"see {s} here" for s in keys[300:] + plain[300:]])
    assert sum(f == [("format", 4, 28)] for f in found[:100]) >= 95
    assert sum(map(bool, found[100:])) <= 2
    assert secrets.examples(docs.where("false")) == ([], [])


def test_candidates_keep_clear_of_spans():
    text = f"token={some(HEX, 30)} {some('xyz', 20)}"
    assert [o[2] for o in secrets.others(text, secrets.certain(text))] == re.findall("[xyz]{20}", text)
