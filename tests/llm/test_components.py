"""Connected components against a walk through the graph."""

from __future__ import annotations

import random

import pytest

from webmart.llm.components import connected_components


@pytest.mark.parametrize("last_links", [0, 20, 10_000])
def test_components_of_chains_stars_and_chance_links(spark, last_links):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)]
    links += [(b, a) for a, b in links[:10]]
    near: dict[int, set[int]] = {}
    for a, b in links:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    expected, seen = set(), set()
    for start in near:
        group, stack = set(), [start]
        while stack and start not in seen:
            node = stack.pop()
            if node not in group:
                group.add(node)
                stack.extend(near[node])
        seen |= group
        if group:
            expected.add(frozenset(group))
    groups: dict[int, set[int]] = {}
    for node, root in connected_components(spark.createDataFrame(links, "a long, b long"), last_links).collect():
        groups.setdefault(root, set()).add(node)
    assert {frozenset(g) for g in groups.values()} == expected


def test_no_links_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a binary, b binary")).isEmpty()
