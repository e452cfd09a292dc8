from starforge.operators.components import connected_components
from starforge.plans.matching import numeric_core


def test_long_chain_and_separate_nodes(spark):
    chain = [(i, i + 1) for i in range(1, 1000)]
    links = spark.createDataFrame([*chain, (2001, 2000), (2001, 2001), (5, None)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links, "a", "b").collect()}
    assert found == {i: 1 for i in range(1, 1001)} | {2000: 2000, 2001: 2000}


def test_digits_around_punctuation_are_one_number(spark):
    rows = spark.createDataFrame([("CX000.00010643",), ("none",), (None,)], "cid string")
    assert [r[0] for r in rows.select(numeric_core("cid")).collect()] == [10643, None, None]
