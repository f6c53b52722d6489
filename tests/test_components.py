"""Connected components against expected groups, chains included."""

from __future__ import annotations

from shopwave.operators.components import connected_components


def _groups(spark, edges, kind="long"):
    rows = connected_components(spark.createDataFrame(edges, f"a {kind}, b {kind}")).collect()
    assert len({r.node for r in rows}) == len(rows)
    return {r.node: r.component for r in rows}


def test_chain_of_a_thousand_nodes_is_one_component(spark):
    order = [(i * 389) % 1000 for i in range(1000)]
    got = _groups(spark, list(zip(order, order[1:])))
    assert got == dict.fromkeys(range(1000), 0)


def test_odd_edges(spark):
    got = _groups(spark, [("b", "a"), ("a", "b"), ("c", "c"), ("d", None), ("a", "a"), ("z", "y"), ("x", "y")], "string")
    assert got == {"a": "a", "b": "a", "c": "c", "x": "x", "y": "x", "z": "x"}


def test_no_edges(spark):
    assert _groups(spark, []) == {}
