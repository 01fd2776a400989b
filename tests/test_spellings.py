"""Test fuzzy matching of place names against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from loadbay.queries.transaction_reports import (
    place_spelling_clusters,
    recode_suggestions,
)
from tests.brute_force import cleaned, connected_components, edit_distance
from tests.comparing import assert_rows
from tests.odd_tables import write_tables


@pytest.fixture(scope="module")
def rows():
    """Generate places with synthetic typos, including long names, short codes and many one-letter variants."""
    rng = random.Random(7)
    names = ["jakarta", "jakarta", "bandung", "bandang", "Straße", "solo"]
    names += ["kota/📦-ask-at-the-side-counter,behind-the-mill"]

    def add_typos(name):
        while rng.random() < 0.25:
            index = rng.randrange(len(name) + 1)
            name = (
                name[:index]
                + rng.choice(["", "a", " ", "🐢"])
                + name[index + rng.randrange(2) :]
            )
        return name

    places = (
        [add_typos(rng.choice(names)) for _ in range(500)]
        + [None, "", "jkt", "unknowx"]
        + [None] * 10
    )
    places += [f"depot{letter}" for letter in "abcdefghijkl" + "x" * 10 + "y" * 10]
    return [
        (key, 1, None, *route)
        for key, route in enumerate(zip(places[::2], places[1::2]))
    ]


@pytest.fixture(scope="module")
def tables(rows, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("spellings"), {"source_transactions": rows}
    )


@pytest.fixture(scope="module")
def uses(rows):
    return Counter(place for row in rows for place in cleaned(row)[3:])


def test_recode_suggestions_map_rare_spellings_to_nearest_frequent_spelling(
    spark, tables, uses
):
    spellings = [spelling for spelling in uses if len(spelling) >= 5]
    expected = []
    for rare_spelling in spellings:
        frequent_spellings = [
            other for other in spellings if uses[other] >= 10 * uses[rare_spelling]
        ]
        candidates = [
            (edit_distance(rare_spelling, other), -uses[other], other)
            for other in frequent_spellings
        ]
        distance, _, best_match = min(candidates, default=(9, 0, ""))
        if distance <= 2:
            expected.append(
                (
                    rare_spelling,
                    uses[rare_spelling],
                    best_match,
                    uses[best_match],
                    distance,
                )
            )
    assert {row[-1] for row in expected} == {1, 2}
    assert_rows(recode_suggestions(spark, tables), expected)


def test_clusters_are_connected_components_at_edit_distance_one(spark, tables, uses):
    edges = [
        pair
        for pair in combinations(uses, 2)
        if min(map(len, pair)) >= 5 and edit_distance(*pair) == 1
    ]
    expected = [
        (
            spelling,
            uses[spelling],
            min(cluster, key=lambda name: (-uses[name], name)),
            len(cluster),
        )
        for cluster in connected_components(uses, edges)
        for spelling in cluster
    ]
    assert_rows(place_spelling_clusters(spark, tables), expected)
