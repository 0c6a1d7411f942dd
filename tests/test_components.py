"""Connected components against a plain union-find."""

import random

from tidyframe.operators.components import components


def _groups(links):
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {node: root(node) for node in parent}


def test_equal_to_union_find(spark):
    chosen = random.Random(4)
    names = [f"{n}" for n in range(300)]
    links = [(chosen.choice(names), chosen.choice(names)) for _ in range(140)]
    links += [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(60)] + [("hub", f"spoke{n}") for n in range(80)] + links[:20]
    expected = _groups([(a, b) for a, b in links if a != b])
    table = spark.createDataFrame([*links, (None, "x"), ("alone", "alone")], "a string, b string")
    found = components(table).collect()
    assert len(found) == len(expected)
    assert {row["node"]: row["component"] for row in found} == expected
    assert components(table.where("false")).count() == 0
