"""Components and cycles against versions that search from every node."""

import random

import pytest

from linewise.operators.closure import ancestors
from linewise.operators.graphs import connected_components, cycle_groups
from linewise.plans import kin
from tests.helpers import write_table


def reachable(edges):
    after = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
        after.setdefault(b, set())
    found = {}
    for start in after:
        seen, todo = set(), [start]
        while todo:
            todo += [b for b in after[todo.pop()] if b not in seen and not seen.add(b)]
        found[start] = seen
    return found


def plain_components(edges):
    reach = reachable([*edges, *[(b, a) for a, b in edges]])
    return {(node, min(others)) for node, others in reach.items()}


def plain_cycles(edges):
    reach = reachable(edges)
    return {(node, min(o for o in others if node in reach[o])) for node, others in reach.items() if node in others}


@pytest.mark.parametrize("seed, nodes, count", [(1, 40, 30), (2, 60, 70), (3, 9, 30)])
def test_random_graphs(spark, seed, nodes, count):
    rng = random.Random(seed)
    edges = [(f"n{rng.randrange(nodes)}", f"n{rng.randrange(nodes)}") for _ in range(count)]
    table = spark.createDataFrame(edges + edges[:5], "child string, parent string")
    assert sorted(map(tuple, connected_components(table, "child", "parent").collect())) == sorted(plain_components(edges))
    assert sorted(map(tuple, cycle_groups(table, "child", "parent").collect())) == sorted(plain_cycles(edges))


def test_long_chain_takes_few_rounds(spark, monkeypatch):
    from linewise.operators import graphs

    names = list(range(10_000))
    random.Random(4).shuffle(names)
    rounds = []
    state = graphs._state
    monkeypatch.setattr(graphs, "_state", lambda links: rounds.append(1) or state(links))
    found = connected_components(spark.createDataFrame([*zip(names, names[1:])], "child long, parent long"), "child", "parent")
    assert found.where("component = 0").count() == 10_000 and len(rounds) <= 16


def count_steps(monkeypatch):
    """Everything that the search for ancestors writes from here on."""
    from linewise.operators import closure

    steps, write = [], closure.checkpointed
    monkeypatch.setattr(closure, "checkpointed", lambda df: steps.append(1) or write(df))
    return steps


def test_ancestors_of_a_long_line_take_few_steps(spark, monkeypatch):
    steps = count_steps(monkeypatch)
    table = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(3, 0), (7, None)], "child int, parent int")
    found = {(r.person, r.ancestor): r.depth for r in ancestors(table).collect()}
    expected = {(a, b): b - a for a in range(41) for b in range(a + 1, 41)} | {(a, b): 4 - a + b for a in range(4) for b in range(a + 1)}
    assert found == expected | {(7, None): 1} and len(steps) <= 10
    limited = ancestors(table, max_depth=5, people=spark.createDataFrame([(2,), (7,)], "person int")).collect()
    assert {(r.person, r.ancestor): r.depth for r in limited} == {(a, b): d for (a, b), d in found.items() if a in (2, 7) and d <= 5}


def test_couples_related_far_back_take_few_steps(spark, monkeypatch, tmp_path):
    steps = count_steps(monkeypatch)
    lines = ["a0 root", "b0 root", *(f"{side}{k + 1} {side}{k}" for side in "ab" for k in range(20)), "child a20", "child b18", "child b20"]
    folder = write_table(spark, str(tmp_path), "kin_edges", {"t.txt": lines})
    found = {tuple(r) for r in kin.related_couples(spark, folder).collect()}
    assert found == {("a20", "b18", "root", 21, 19), ("a20", "b20", "root", 21, 21), ("b18", "b20", "b18", 0, 2)} and len(steps) <= 10


def test_families_and_cycles_of_lines(spark, tmp_path):
    lines = ["child parent", "a b", "b c ", "c b", "d d", "e a", "x  y", "", "only", "f g h", "child x"]
    folder = write_table(spark, str(tmp_path), "kin_edges", {"t.txt": lines})
    families = {tuple(r) for r in kin.family_groups(spark, folder).collect()}
    assert families == {(p, "a", 4) for p in "abce"} | {("d", "d", 1), ("f", "f", 2), ("g", "f", 2), ("child", "child", 2), ("x", "child", 2)}
    assert {tuple(r) for r in kin.kin_cycles(spark, folder).collect()} == {("b", "b", 2), ("c", "b", 2), ("d", "d", 1)}
    assert {(r.child, r.parent, r.cycle_group) for r in kin.kin_cycle_lines(spark, folder).collect()} == {("b", "c", "b"), ("c", "b", "b"), ("d", "d", "d")}
