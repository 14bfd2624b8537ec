"""Groups, searches and models on inputs made up for these tests."""

from pyspark.sql import functions as F

from kvartal.functions.text import full_casefold
from kvartal.operators.components import components


def test_long_chains_and_single_nodes(spark):
    chain = [(i * 7919 % 1009, (i + 1) * 7919 % 1009) for i in range(400)]
    links = spark.createDataFrame([*chain, (2000, 2000), (3000, None), (3001, 3002)], "a bigint, b bigint")
    found = {r.node: r.component for r in components(links).collect()}
    nodes = {n for link in chain for n in link}
    assert {found[n] for n in nodes} == {min(nodes)}
    assert found[2000] == 2000 and found[3002] == 3001 and 3000 not in found


def test_full_case_folding(spark):
    words = ["Hauptstraße", "STRASSE", "ΟΔΟΣ", "ısı", "ﬁn"]
    rows = spark.createDataFrame([(w,) for w in words], "w string").select("w", full_casefold(F.col("w")).alias("f")).collect()
    assert all(r.f == r.w.casefold() for r in rows)
