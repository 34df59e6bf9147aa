"""Connected components against graphs whose components are known."""

from starledger.llm.components import connected_components


def test_chain_star_ring_and_lone_node(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(1000, i) for i in range(500, 560)]
    ring = [(i, 2000 + (i - 1999) % 9) for i in range(2000, 2009)]
    edges = spark.createDataFrame([*chain, *star, *ring, *star[:5], (7, 7)], "x long, y long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    expected = {i: 100 for i in range(100, 161)} | {i: 500 for i in [*range(500, 560), 1000]}
    assert found == expected | {i: 2000 for i in range(2000, 2009)} | {7: 7}


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).isEmpty()
