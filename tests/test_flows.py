"""Tests that compare the graph reports with naive reference implementations."""

from collections import Counter, defaultdict
from random import Random
from unittest.mock import Mock

import pytest

from ledgermill.operators import circles, graph, reach, skew
from ledgermill.reports import flows
from ledgermill.schemas import ACCOUNTS, POSTINGS
from tests.helpers import make_df, jan, collect_sorted_rows, settings, write_extract

# Account -1 has only incoming payments.
UNREGISTERED_ACCOUNTS = {-1, 0, 1, 100}


@pytest.fixture(scope="module")
def payments():
    """Return (day, debit account, credit account, amount) tuples."""
    rng = Random(11)
    random_payments = [
        (
            jan(rng.randrange(1, 5)),
            rng.choice([rng.randrange(40)] * 3 + [7]),
            rng.randrange(-2, 40),
            amount,
        )
        for amount in rng.choices([5.0] * 6 + [0.0, -1.0, None], k=260)
    ]
    ring = [100, *rng.sample(range(101, 124), 23)]
    long_cycle = [
        (jan(9), debit, credit, 1.0)
        for debit, credit in zip(ring, [*ring[1:], ring[0]])
    ]
    chained_cycles = [
        (jan(9), a, b, 1.0)
        for n in range(200, 212, 2)
        for a, b in ((n, n + 1), (n + 1, n), (n, n + 2))
    ]
    late_shortcut = (jan(20), 100, ring[9], 1.0)
    too_early = (jan(8), ring[3], 300, 1.0)
    self_loop = (jan(1), 400, 400, 1.0)
    return [
        *random_payments,
        *long_cycle,
        *long_cycle[:2],
        *chained_cycles,
        late_shortcut,
        too_early,
        self_loop,
    ]


def write_payments_extract(folder, payments):
    registered = {
        account for _, *accounts, _ in payments for account in accounts
    } - UNREGISTERED_ACCOUNTS
    postings = [
        (n, day, credit, debit, 1.0, amount)
        for n, (day, debit, credit, amount) in enumerate(payments)
    ]
    return write_extract(
        folder,
        {
            POSTINGS: postings,
            ACCOUNTS: [(jan(1), jan(1), account) for account in registered],
        },
    )


@pytest.fixture(scope="module")
def books(tmp_path_factory, payments):
    return write_payments_extract(tmp_path_factory.mktemp("flows"), payments)


def reachable(edges, start) -> set:
    visited = {start}
    while frontier := {dst for src, dst in edges if src in visited} - visited:
        visited |= frontier
    return visited


def test_linked_groups_match_connected_components(spark, books, payments):
    edges = {
        edge
        for _, debit, credit, _ in payments
        for edge in ((debit, credit), (credit, debit))
    }
    components = {account: reachable(edges, account) for account, _ in edges}
    expected = [
        (
            account,
            min(component),
            len(component),
            sum(debit in component for _, debit, _, _ in payments),
        )
        for account, component in sorted(components.items())
    ]
    assert collect_sorted_rows(flows.linked_account_groups(spark, books)) == expected


def test_circular_flows_match_daily_strongly_connected_components(
    spark, books, payments
):
    expected = []
    for day in {row[0] for row in payments}:
        edges = {
            (debit, credit)
            for oper_date, debit, credit, amount in payments
            if oper_date == day and (amount or 0) > 0
        }
        reachable_from = {
            account: reachable(edges, account) for edge in edges for account in edge
        }
        for account in reachable_from:
            component = {
                other
                for other in reachable_from[account]
                if account in reachable_from[other]
            }
            expected += [(day, account, min(component), len(component))] * (
                len(component) > 1
            )
    assert collect_sorted_rows(flows.circular_flows(spark, books)) == sorted(expected)


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_components_found_in_different_passes_are_not_merged(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    # Each hub has edges to and from its spokes. Its edge to the next hub delays that hub's component by one pass.
    stars = {100: range(100, 109), 200: range(200, 204), 300: range(300, 302)}
    spoke_edges = [
        (1, *edge)
        for hub, star in stars.items()
        for node in star
        for edge in ((hub, node), (node, hub))
    ]
    edges_df = make_df(
        spark,
        "graph int, src long, dst long",
        [*spoke_edges, (1, 100, 200), (1, 200, 300)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        actual = collect_sorted_rows(circles.strongly_connected_components(edges_df))
    assert actual == [
        (1, node, hub, len(star)) for hub, star in stars.items() for node in star
    ]


def test_component_of_high_degree_node_is_resolved_in_first_pass(spark):
    star = [edge for spoke in range(1, 6) for edge in ((0, spoke), (spoke, 0))]
    chains = [(node, node + 1) for node in (*range(-50, 0), *range(5, 55))]
    edges_df = make_df(
        spark,
        "graph int, src long, dst long",
        [(day, *edge) for day in range(20) for edge in star + chains],
    )
    nodes_df, core_df = circles._rank_nodes(edges_df, seed=0)
    resolved_df = nodes_df.join(
        circles._propagate_labels(core_df).where("upstream = downstream"), "rank"
    )
    assert collect_sorted_rows(resolved_df, "graph", "node") == [
        (day, node) for day in range(20) for node in range(6)
    ]


def test_long_cycle_converges_in_few_iterations(spark, tmp_path, monkeypatch):
    materialize_spy = Mock(wraps=circles.materialize_and_measure)
    monkeypatch.setattr(circles, "materialize_and_measure", materialize_spy)
    extract = write_payments_extract(
        tmp_path,
        [(jan(1), account, (account + 1) % 1000, 1.0) for account in range(1000)],
    )
    assert collect_sorted_rows(flows.circular_flows(spark, extract)) == [
        (jan(1), account, 0, 1000) for account in range(1000)
    ]
    assert materialize_spy.call_count < 50


def test_long_chain_converges_in_few_iterations(spark, tmp_path, monkeypatch):
    spies = [
        Mock(wraps=getattr(reach, name))
        for name in ("materialize_and_count", "materialize_and_measure")
    ]
    monkeypatch.setattr(reach, "materialize_and_count", spies[0])
    monkeypatch.setattr(reach, "materialize_and_measure", spies[1])
    chain = [(jan(1 + hop // 100), 100 + hop, 101 + hop, 1.0) for hop in range(1000)]
    too_early = [(jan(2), 1100, 2000, 1.0), (jan(20), 2000, 2001, 1.0)]
    unreachable_cycle = [
        (jan(1), 3000 + offset, 3000 + (offset + 1) % 5, 1.0) for offset in range(5)
    ]
    extract = write_payments_extract(tmp_path, [*chain, *too_early, *unreachable_cycle])
    assert collect_sorted_rows(flows.trace_funds(spark, extract)) == [
        (credit, day, credit - 100) for day, _, credit, _ in chain
    ]
    assert sum(spy.call_count for spy in spies) < 20


def test_trace_funds_matches_temporal_bfs(spark, books, payments):
    unvisited = {row[:3] for row in payments if (row[3] or 0) > 0}
    arrivals, hops = defaultdict(list), 1
    frontier = {payment for payment in unvisited if payment[1] in UNREGISTERED_ACCOUNTS}
    while frontier:
        unvisited -= frontier
        for day, _, credit in frontier:
            arrivals[credit].append((day, hops))
        frontier = {
            payment
            for payment in unvisited
            for day, _, credit in frontier
            if payment[1] == credit and payment[0] >= day
        }
        hops += 1
    expected = [
        (account, *map(min, zip(*visits)))
        for account, visits in arrivals.items()
        if account not in UNREGISTERED_ACCOUNTS
    ]
    assert max(row[2] for row in expected) > 20 and -1 in arrivals
    assert collect_sorted_rows(flows.trace_funds(spark, books)) == sorted(expected)


@pytest.mark.parametrize(
    "links_per_task, iterations", [(graph.LINKS_PER_TASK, 20), (3, 4)]
)
def test_flow_rank_matches_reference_pagerank(
    spark, books, payments, monkeypatch, links_per_task, iterations
):
    monkeypatch.setattr(graph, "LINKS_PER_TASK", links_per_task)
    accounts = {account for _, *pair, _ in payments for account in pair}
    targets = {
        a: [credit for _, debit, credit, _ in payments if debit == a != credit]
        or accounts
        for a in accounts
    }
    scores = dict.fromkeys(accounts, 1 / len(accounts))
    for _ in range(iterations):
        contributions = Counter()
        for account, score in scores.items():
            for target in targets[account]:
                contributions[target] += score / len(targets[account])
        scores = {
            account: 0.15 / len(accounts) + 0.85 * contributions[account]
            for account in accounts
        }
    assert dict(
        collect_sorted_rows(flows.account_flow_rank(spark, books, iterations))
    ) == pytest.approx(scores, rel=1e-12)


@pytest.mark.parametrize(
    "report",
    [
        flows.linked_account_groups,
        flows.circular_flows,
        flows.trace_funds,
        flows.account_flow_rank,
    ],
)
def test_report_is_empty_without_postings(spark, tmp_path, report):
    assert report(spark, write_payments_extract(tmp_path, [])).count() == 0
