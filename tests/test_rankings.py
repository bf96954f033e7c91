"""Check graph metrics and ratings against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from plyflow import schemas
from plyflow.models import pools, rankings
from plyflow.plans.sql import get_equivalent_sql
from plyflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_df,
    record,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def records(spark, awkward_dir, tiny_blocks):
    return read_table(spark, awkward_dir, "game_records")


def read_player_games(data_dir):
    player_games = run_sql(data_dir, get_equivalent_sql("game_sides")).to_pylist()
    return [row for row in player_games if row["opponent"] not in (None, row["player"])]


@pytest.fixture(scope="module")
def victories(awkward_dir):
    return [
        (row["player"], row["opponent"])
        for row in read_player_games(awkward_dir)
        if row["points"] == 1
    ]


def make_games_from_pairs(spark, pairs):
    """Build a DataFrame of game records from (winner, loser) pairs."""
    return make_df(
        spark,
        schemas.GAME_RECORDS,
        [record(n, *pair, "white") for n, pair in enumerate(pairs)],
    )


def test_pagerank_matches_reference(spark, records, victories):
    unbeaten_df = make_df(
        spark, schemas.GAME_RECORDS, [record(9000, "unbeaten", "hub", "white")]
    )
    victories = [*victories, ("unbeaten", "hub")]
    wins = Counter(winner for winner, _ in victories)
    losses = Counter(loser for _, loser in victories)
    players = set(wins) | set(losses)
    scores = dict.fromkeys(players, 1 / len(players))
    for _ in range(20):
        contributions = dict.fromkeys(
            players, sum(scores[p] for p in players if not losses[p]) / len(players)
        )
        for winner, loser in victories:
            contributions[winner] += scores[loser] / losses[loser]
        scores = {p: 0.15 / len(players) + 0.85 * contributions[p] for p in players}
    actual = collect_sorted_rows(
        rankings.compute_player_pagerank(records.unionByName(unbeaten_df))
    )
    assert_same_rows(actual, [(p, wins[p], losses[p], scores[p]) for p in players])


def assert_strengths_fit(fitted_rows, victories):
    strengths = {player: strength for player, _, _, strength in fitted_rows}
    expected_wins = {
        player: 2 * strength / (strength + 1) for player, strength in strengths.items()
    }
    for pair in victories:
        for player in pair:
            expected_wins[player] += strengths[player] / (
                strengths[pair[0]] + strengths[pair[1]]
            )
    games = Counter(p for pair in victories for p in pair)
    wins = Counter(winner for winner, _ in victories)
    assert_same_rows(
        [row[:3] for row in fitted_rows], [(p, games[p], wins[p]) for p in games]
    )
    assert expected_wins == pytest.approx({p: wins[p] + 1 for p in games}, rel=0.02)


def test_strengths_fit_observed_wins(records, victories):
    assert_strengths_fit(
        collect_sorted_rows(rankings.fit_player_strength(records)), victories
    )


def test_strengths_converge_on_imbalanced_matchups(spark):
    victories = (
        [("a", "b")] * 300
        + [("b", "c")] * 200
        + [("c", "b")]
        + [("x", "y")] * 90
        + [("y", "x")] * 30
    )
    assert_strengths_fit(
        collect_sorted_rows(
            rankings.fit_player_strength(make_games_from_pairs(spark, victories))
        ),
        victories,
    )


def find_win_chains_reference(victories):
    wins = Counter(winner for winner, _ in victories)
    visited = {min(wins, key=lambda p: (-wins[p], p)): (0, None)}
    for distance in range(len(victories)):
        frontier = {player for player, (hops, _) in visited.items() if hops == distance}
        for winner, loser in sorted(victories):
            if loser in frontier:
                visited.setdefault(winner, (distance + 1, loser))
    return [
        (p, *visited.get(p, (None, None)))
        for p in {p for pair in victories for p in pair}
    ]


def test_win_chain_distance_matches_reference(records, victories):
    assert_same_rows(
        collect_sorted_rows(rankings.compute_win_chain_distance(records)),
        find_win_chains_reference(victories),
    )


def test_win_chain_distance_handles_long_chains_and_unreachable_players(spark):
    victories = (
        [(f"p{n + 1}", f"p{n}") for n in range(12)]
        + [("p0", "victim")] * 2
        + [("x", "y")]
    )
    chains = collect_sorted_rows(
        rankings.compute_win_chain_distance(make_games_from_pairs(spark, victories))
    )
    assert_same_rows(chains, find_win_chains_reference(victories))


def test_weekly_elo_matches_reference(records, awkward_dir):
    games_by_week = defaultdict(list)
    for row in read_player_games(awkward_dir):
        if row["points"] is not None and row["created_at"]:
            day = row["created_at"].date()
            games_by_week[day - timedelta(days=day.weekday())].append(row)
    ratings = defaultdict(lambda: 1500.0)
    expected = []
    for week in sorted(games_by_week):
        residuals_by_player = defaultdict(list)
        for row in games_by_week[week]:
            expected_score = 1 / (
                1 + 10 ** ((ratings[row["opponent"]] - ratings[row["player"]]) / 400)
            )
            residuals_by_player[row["player"]].append(row["points"] - expected_score)
        for player, residuals in residuals_by_player.items():
            ratings[player] += 200 * sum(residuals) / (len(residuals) + 9)
            expected.append((player, week, len(residuals), ratings[player]))
    assert len(games_by_week) >= 3
    assert_same_rows(
        collect_sorted_rows(rankings.compute_weekly_elo_ratings(records)), expected
    )


def test_long_chain_forms_one_connected_component(spark):
    pairs = [(f"p{n:03d}", f"p{n + 1:03d}") for n in range(300)] + [
        ("solo", None),
        ("twin", "twin"),
    ]
    actual = Counter(
        collect_sorted_rows(
            pools.find_opponent_components(make_games_from_pairs(spark, pairs)),
            "pool",
            "pool_size",
        )
    )
    assert actual == {("p000", 301): 301, ("solo", 1): 1, ("twin", 1): 1}


def test_recovers_planted_communities(spark, tiny_blocks):
    rng = random.Random(1)
    communities = [[f"{prefix}{n:02d}" for n in range(20)] for prefix in "abcd"]
    pairs = [
        pair
        for members in communities
        for pair in combinations(members, 2)
        if rng.random() < 0.5
    ]
    pairs += [
        tuple(rng.choice(members) for members in rng.sample(communities, 2))
        for _ in range(25)
    ]
    actual = collect_sorted_rows(
        pools.detect_player_communities(
            make_games_from_pairs(spark, [*pairs, ("solo", None)])
        )
    )
    games = Counter(player for pair in pairs for player in pair)
    internal_games = Counter(
        player for pair in pairs for player in pair if pair[0][0] == pair[1][0]
    )
    expected = [
        (p, members[0], 20, games[p], internal_games[p])
        for members in communities
        for p in members
    ]
    assert actual == [*expected, ("solo", "solo", 1, 0, 0)]


def run_reference_louvain(edges: Counter) -> dict:
    """Return each node's Louvain community. Each level moves one node at a time until modularity stops improving."""
    total_weight = sum(edges.values())
    adjacency = defaultdict(Counter)
    for (source, target), weight in sorted(edges.items()):
        adjacency[source][target] = weight
    labels = {node: node for node in adjacency}
    volume = {node: nbrs.total() for node, nbrs in adjacency.items()}
    previous_labels = None
    while labels != previous_labels:
        previous_labels = dict(labels)
        for node, nbrs in adjacency.items():
            volume[labels[node]] -= nbrs.total()
            weight = Counter({labels[node]: 1e-9})
            for nbr in sorted(nbrs.keys() - {node}):
                weight[labels[nbr]] += nbrs[nbr]
            labels[node] = max(
                weight,
                key=lambda label: weight[label]
                - nbrs.total() * volume[label] / total_weight,
            )
            volume[labels[node]] += nbrs.total()
    if len(set(labels.values())) == len(labels):
        return labels
    community_edges = Counter()
    for (source, target), weight in edges.items():
        community_edges[labels[source], labels[target]] += weight
    next_level_labels = run_reference_louvain(community_edges)
    return {node: next_level_labels[label] for node, label in labels.items()}


def modularity(edges: Counter, labels: dict) -> float:
    volume = Counter()
    for (source, _), weight in edges.items():
        volume[labels[source]] += weight / edges.total()
    internal_weight = sum(
        weight
        for (source, target), weight in edges.items()
        if labels[source] == labels[target]
    )
    return internal_weight / edges.total() - sum(
        fraction**2 for fraction in volume.values()
    )


def test_community_modularity_is_comparable_to_reference_louvain(spark, data_root):
    edges = Counter(
        (row["player"], row["opponent"])
        for row in read_player_games(f"{data_root}/sf0.1")
    )
    communities_df = pools.detect_player_communities(
        read_table(spark, f"{data_root}/sf0.1", "game_records")
    )
    baseline = modularity(edges, run_reference_louvain(edges))
    assert (
        modularity(
            edges, dict(collect_sorted_rows(communities_df, "player", "community"))
        )
        >= baseline - 0.01
    )
