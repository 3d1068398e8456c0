"""Connected components against hand-known graphs."""

from tillroll.operators.graph import connected_components


def components(spark, edges, kind="bigint"):
    df = spark.createDataFrame(edges, f"a {kind}, b {kind}")
    return {r["node"]: r["component"] for r in connected_components(df, "a", "b").collect()}


def test_long_chain_star_and_ring_resolve(spark):
    chain = [(i, i + 1) for i in range(1000)]
    star = [(5000, 5000 + i) for i in range(1, 50)]
    ring = [(9000 + i, 9000 + (i + 1) % 7) for i in range(7)]
    found = components(spark, chain + star + ring)
    assert all(found[i] == 0 for i in range(1001))
    assert all(found[5000 + i] == 5000 for i in range(50))
    assert all(found[9000 + i] == 9000 for i in range(7))
    assert len(found) == 1001 + 50 + 7


def test_odd_edges(spark):
    assert components(spark, []) == {}
    found = components(spark, [("b", "a"), ("a", "b"), ("c", "c"), ("d", None)], "string")
    assert found == {"a": "a", "b": "a"}
