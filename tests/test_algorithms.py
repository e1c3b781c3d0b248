"""Tests for the distributed algorithms against brute-force reference implementations."""

from __future__ import annotations

import math
from collections import defaultdict
from itertools import pairwise
from random import Random

from tests.support import make_df, values
from tillhouse.operators import graphs, running


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(1)
    chain = list(pairwise(rng.sample(range(1000, 1400), 400)))
    star = [(-1, leaf) for leaf in range(2000, 2300)]
    edges = [
        *chain,
        *star,
        (5000, 5000),
        *(rng.choices(range(300), k=2) for _ in range(200)),
    ]
    expected = {}
    for edge in edges:
        component = frozenset().union(
            *(expected.get(endpoint, {endpoint}) for endpoint in edge)
        )
        expected.update(dict.fromkeys(component, component))

    actual = defaultdict(set)
    for node, label in values(
        graphs.connected_components(make_df(spark, "a long, b long", edges))
    ):
        actual[label].add(node)
    assert set(map(frozenset, actual.values())) == set(expected.values())


def test_ranks_and_percentiles_are_correct_across_blocks(spark):
    rng = Random(2)
    groups = {"few": [5], "many": sorted(rng.randint(-60, 60) for _ in range(333))}
    rows = [(name, value) for name, members in groups.items() for value in members]
    ranks_df = running.rank_values(
        make_df(spark, "name string, v long", rows), ["name"], "v", 7
    )

    for name, value, tie_count, count_below, total in values(ranks_df):
        members = groups[name]
        assert (tie_count, count_below, total) == (
            members.count(value),
            members.index(value),
            len(members),
        )
    percentiles = (1, 50, 95, 100)
    actual_df = ranks_df.groupBy("name").agg(
        *(
            running.exact_percentile("v", percentile).alias(f"p{percentile}")
            for percentile in percentiles
        )
    )
    assert values(actual_df) == [
        (
            name,
            *(
                members[math.ceil(percentile * len(members) / 100) - 1]
                for percentile in percentiles
            ),
        )
        for name, members in groups.items()
    ]


def test_running_max_is_correct_across_blocks(spark):
    rng = Random(3)
    rows = [
        ("g", position, rng.randint(0, 999))
        for position in rng.sample(range(-99, 99), 60)
    ]
    df = make_df(spark, "name string, place long, v long", rows)
    for _, position, _, preceding_max in values(
        running.max_before(df, ["name"], "place", "v", 10)
    ):
        assert preceding_max == max(
            (value for _, other_position, value in rows if other_position < position),
            default=None,
        )
