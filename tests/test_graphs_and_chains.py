"""Tests for clusters, Markov models and bundles, using brute-force Python since SQL cannot express them."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from funnelworks import Tables
from funnelworks.operators.chains import MAX_STATES, compute_expected_visits
from funnelworks.operators.graphs import connected_components
from funnelworks.plans.attribution import credit
from funnelworks.plans.attribution.journeys import account_steps
from funnelworks.plans.attribution.milestones import latest_enrollment
from funnelworks.plans.attribution.queries import markov_attribution
from funnelworks.plans.subscriptions.queries import tier_lifetime_value
from funnelworks.plans.upkeep.queries import identity_clusters
from funnelworks.plans.upsell.queries import feature_bundles
from tests.comparison import query_definition
from tests.inputs import at, day, read_rows, touch, values


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def flood_fill(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_by_node = {}
    for start in neighbours:
        if start not in component_by_node:
            members, frontier = set(), {start}
            while frontier:
                members |= frontier
                frontier = set().union(*map(neighbours.get, frontier)) - members
            component_by_node |= dict.fromkeys(members, (min(members), len(members)))
    return sorted((node, *component) for node, component in component_by_node.items())


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    path_nodes = [f"c{index}" for index in random.Random(1).sample(range(60), 60)]
    edges = [
        *pairwise(path_nodes),
        *[("hub", f"s{index}") for index in range(200)],
        ("alone", "alone"),
        ("s1", "hub"),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a string, b string")
    )
    assert values(components_df, "node", "component", "size") == flood_fill(edges)


def test_identity_clusters(spark, data_dir):
    edges, last_party_by_org = [], {}
    for party in read_rows(data_dir, "crm_parties"):
        edges.append(
            (
                party["party_id"],
                last_party_by_org.get(party["org_id"], party["party_id"]),
            )
        )
        if party["org_id"] is not None:
            last_party_by_org[party["org_id"]] = party["party_id"]
    for row in read_rows(data_dir, "touches"):
        ids = [
            row[column]
            for column in ("lead_id", "account_id")
            if row[column] is not None
        ]
        if ids and row["is_deleted"] is False:
            edges.append((ids[0], ids[-1]))
    assert values(identity_clusters(spark, data_dir)) == flood_fill(edges)


def test_compute_expected_visits_is_exact_and_rejects_too_many_states(spark):
    transitions = [
        ("a", "a", 2),
        ("a", "b", 1),
        ("b", "a", 1),
        ("b", "end", 3),
        ("c", "b", 5),
        ("c", "a", 0),
    ]
    df = spark.createDataFrame(transitions, "source string, target string, moves long")
    visits = {
        (source, target): visits
        for source, target, visits in compute_expected_visits(df, 0.9).collect()
    }
    assert visits["b", "end"] == pytest.approx(0.675 / (1 - 0.225 * 0.3 / 0.4))
    assert visits["c", "end"] == pytest.approx(0.9 * visits["b", "end"])
    with pytest.raises(ValueError, match="states"):
        compute_expected_visits(
            spark.range(MAX_STATES).selectExpr(
                "string(id) AS source", "'end' AS target", "1 AS moves"
            )
        )


def compute_win_probability(transitions, removed_channel=None):
    outgoing_counts = Counter()
    for transition in transitions:
        outgoing_counts[transition["source"]] += transition["moves"]
    states = list(outgoing_counts)
    coefficients = np.eye(len(states))
    direct_win_probs = np.zeros(len(states))
    for transition in transitions:
        row = states.index(transition["source"])
        prob = transition["moves"] / outgoing_counts[transition["source"]]
        if transition["target"] == "WON":
            direct_win_probs[row] += prob
        elif transition["target"] not in ("LOST", removed_channel):
            coefficients[row, states.index(transition["target"])] -= prob
    return np.linalg.solve(coefficients, direct_win_probs)[states.index("START")]


def test_removal_effects_match_solving_chain_without_each_channel(spark, data_dir):
    transitions = query_definition(data_dir, "channel_transitions")
    channels = {transition["source"] for transition in transitions} - {"START"}
    effects = {
        channel: 1
        - compute_win_probability(transitions, channel)
        / compute_win_probability(transitions)
        for channel in channels
    }
    conversions = sum(
        transition["moves"]
        for transition in transitions
        if transition["target"] == "WON"
    )
    result = markov_attribution(spark, data_dir).collect()
    assert {row.channel: row.removal_effect for row in result} == pytest.approx(
        effects, abs=1e-12
    )
    credits = {
        channel: conversions * effect / sum(effects.values())
        for channel, effect in effects.items()
    }
    assert {row.channel: row.credited_enrollments for row in result} == pytest.approx(
        credits, abs=1e-9
    )


def test_markov_attribution_assigns_no_credit_without_conversions(spark, make_tables):
    parties = [{"party_id": "A", "kind": "account"}]
    input_dir = make_tables(
        touches=[touch(1, "2024-01-01", account="A")], crm_parties=parties
    )
    assert values(markov_attribution(spark, input_dir)) == [("email", 0.0, 0.0)]


@pytest.mark.parametrize("count", [3, 37])
def test_top_n_conversion_paths_are_a_prefix_of_reference_ranking(
    spark, sample_dir, count
):
    tables = Tables(spark, sample_dir)
    steps_df = account_steps(
        tables.touches, tables.crm_parties, latest_enrollment(tables.opportunities)
    )
    expected = query_definition(
        sample_dir, "top_conversion_paths", "FROM defined ORDER BY position"
    )[:count]
    assert values(credit.top_conversion_paths(steps_df, count)) == [
        tuple(row.values()) for row in expected
    ]


def test_paths_with_different_channel_order_are_counted_separately(spark):
    journeys = {"A": "xyx", "B": "xxyx", "C": "yxy", "D": "xy", "E": "yx"}
    rows = [
        (
            account,
            account != "B",
            at("2024-01-01"),
            10 * ord(account) + position,
            channel,
        )
        for account, channels in journeys.items()
        for position, channel in enumerate(channels)
    ]
    schema = (
        "entity_id string, won boolean, ts timestamp_ntz, touch_id long, channel string"
    )
    steps_df = spark.createDataFrame(rows, schema)
    assert values(credit.top_conversion_paths(steps_df, 3)) == [
        (1, "x > y > x", 2, 1, 0.5),
        (2, "x > y", 1, 1, 1.0),
        (3, "y > x", 1, 1, 1.0),
    ]


def test_lifetime_values_satisfy_recurrence_relation(spark, data_dir):
    states = query_definition(
        data_dir,
        "month_end_states",
        "SELECT *, lead(tier) OVER (PARTITION BY org_id ORDER BY month) AS following FROM defined",
    )
    states_by_tier = defaultdict(list)
    for state in states:
        if state["month"] >= day("2023-01-01"):
            states_by_tier[state["tier"]].append(state)
    result = {row.tier: row for row in tier_lifetime_value(spark, data_dir).collect()}
    assert result.keys() == states_by_tier.keys()
    for tier, tier_states in states_by_tier.items():
        mean = float(sum(state["revenue"] for state in tier_states)) / len(tier_states)
        next_ltvs = [
            result[state["following"]].lifetime_value
            for state in tier_states
            if state["following"]
        ]
        assert result[tier][1:] == pytest.approx(
            (len(tier_states), mean, mean + 0.99 * np.mean(next_ltvs or [0]))
        )


def test_feature_bundles_match_brute_force_itemset_counts(spark, data_dir):
    baskets_sql = """
        SELECT list(feature ORDER BY feature) AS basket FROM defined
        WHERE flag <> '0' AND history_id IN (
            SELECT DISTINCT ON (org_id) history_id FROM plan_history
            WHERE org_id IS NOT NULL AND ts IS NOT NULL ORDER BY ts DESC, history_id DESC)
        GROUP BY history_id
    """
    baskets = [
        row["basket"]
        for row in query_definition(data_dir, "feature_flags", baskets_sql)
    ]
    total = len(baskets)
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(basket, size)
    )
    expected = sorted(
        (
            ",".join(items),
            len(items),
            n,
            pytest.approx(n / total / math.prod(counts[(x,)] / total for x in items)),
        )
        for items, n in counts.items()
        if len(items) > 1 and n >= 3 and 200 * n >= total
    )
    assert values(feature_bundles(spark, data_dir)) == expected
