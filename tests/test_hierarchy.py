"""Tests for hierarchy traversal, cycle detection and rollups against a per-node reference BFS."""

import random

import pytest

from sealframe.defaults import READER
from sealframe.operators.graph import breadth_first_search
from sealframe.operators.rings import find_cycles
from sealframe.operators.rollup import sum_descendants
from sealframe.plans import hierarchy
from tests.support.books import assert_same_rows, bfs_distances, group_by_key


def tangle(seed):
    rng = random.Random(seed)
    return [(rng.randrange(120), rng.randrange(120)) for _ in range(150)]


GRAPHS = {
    "tangle": tangle(1),
    "long_chain_into_long_ring": [(n, n + 1) for n in range(400)] + [(400, 250)],
    "hub": [(0, n) for n in range(1, 200)] + [(n, 0) for n in range(100, 300)],
    "ladder_of_rings": [(n, n + 1) for n in range(30)]
    + [(n + 1, n) for n in range(0, 30, 2)],
    "diamonds": [(n, n + step) for n in range(40) for step in (1, 2)],
}


def onward(edges):
    valid_edges = [edge for edge in edges if None not in edge[:2]]
    return {
        source: {edge[1] for edge in outgoing}
        for source, outgoing in group_by_key(valid_edges, lambda edge: edge[0]).items()
    }


def create_edges_df(spark, edges):
    return spark.createDataFrame(edges, "source bigint, target bigint")


@pytest.mark.parametrize("name", GRAPHS)
def test_breadth_first_search(spark, name):
    start_nodes = [("a", 0), ("a", 7), ("b", 20), ("c", -1)]
    expected = [
        (origin, node, hops)
        for origin, nodes in onward(start_nodes).items()
        for node, hops in bfs_distances(nodes, onward(GRAPHS[name])).items()
    ]
    start_df = spark.createDataFrame(start_nodes, "origin string, node bigint")
    assert_same_rows(
        breadth_first_search(start_df, create_edges_df(spark, GRAPHS[name])), expected
    )


@pytest.mark.parametrize("name", GRAPHS)
def test_find_cycles(spark, name):
    adjacency = onward(GRAPHS[name])
    reachable = {
        node: bfs_distances(targets, adjacency) for node, targets in adjacency.items()
    }
    components = {
        a: [b for b in reachable[a] if a in reachable.get(b, ())] for a in reachable
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if members
    ]
    assert_same_rows(find_cycles(create_edges_df(spark, GRAPHS[name])), expected)


def test_repeated_pruning_preserves_cycle_in_wide_tree(spark):
    tree_df = spark.range(2, 60_000).selectExpr("id div 2 AS source", "id AS target")
    edges_df = tree_df.union(create_edges_df(spark, [(20, 5)]))
    assert_same_rows(find_cycles(edges_df), [(5, 5, 3), (10, 5, 3), (20, 5, 3)])


@pytest.mark.parametrize("name", GRAPHS)
def test_sum_descendants(spark, name):
    adjacency = onward(GRAPHS[name])
    amounts = {node: node**2 - 50 for node in range(-5, 390)}
    expected = []
    for node in adjacency:
        descendants = bfs_distances([node], adjacency).keys() - {node}
        expected.append(
            (
                node,
                len(descendants),
                sum(amounts.get(descendant, 0) for descendant in descendants),
            )
        )
    amounts_df = spark.createDataFrame(amounts.items(), "node bigint, amount bigint")
    totals_df = sum_descendants(create_edges_df(spark, GRAPHS[name]), amounts_df)
    assert_same_rows(totals_df, expected)
    if name == "long_chain_into_long_ring":
        # Materializing every (node, ancestor) pair for this graph would take 31,000 rows.
        assert (
            spark.read.schema("source bigint").parquet(*totals_df.inputFiles()).count()
            < 3000
        )


def test_hierarchy_scope_read(spark, books):
    direct_reports = [
        employee for employee in books.mappings if books.manages(READER, employee)
    ]
    records_by_employee = group_by_key(books.payroll_archive, lambda r: r.employee_id)
    expected = []
    for employee, hops in bfs_distances(
        direct_reports, onward(books.employee_upn)
    ).items():
        records = records_by_employee.get(employee, [])
        amounts = books.amounts(records)
        expected.append(
            (employee, hops + 1, len(records), sum(amounts) if amounts else None)
        )
    assert_same_rows(hierarchy.hierarchy_scope_read(spark, books.folder), expected)


def test_hierarchy_salary_rollup(spark, books):
    adjacency = onward(books.employee_upn)
    expected = []
    records_by_employee = group_by_key(books.payroll_archive, lambda r: r.employee_id)
    salary_totals = {
        employee: sum(books.amounts(records))
        for employee, records in records_by_employee.items()
    }
    for manager, direct_reports in adjacency.items():
        descendants = bfs_distances([manager], adjacency).keys() - {manager}
        total = sum(salary_totals.get(descendant, 0) for descendant in descendants)
        expected.append(
            (manager, len(direct_reports - {manager}), len(descendants), total)
        )
    assert_same_rows(hierarchy.hierarchy_salary_rollup(spark, books.folder), expected)
