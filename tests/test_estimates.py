"""Validate approximate aggregations, similarity search and models against exact results and held-out games."""

import math
import random
import statistics
from collections import defaultdict
from datetime import date, datetime

import numpy as np
import pytest

from plyflow import schemas
from plyflow.analytics.fair_play import score_clock_anomalies
from plyflow.analytics.repertoires import similar_repertoires
from plyflow.models import forecasts
from plyflow.plans import analysis, fitted
from plyflow.plans.sql import get_equivalent_sql
from plyflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    measure_io_bytes,
    make_df,
    record,
    collect_sorted_rows,
    run_sql,
    to_tuples,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def select(data_dir, query, source=None):
    """Run a SQL query, optionally exposing the SQL file named by ``source`` as a CTE called ``source``."""
    return to_tuples(
        run_sql(
            data_dir,
            (
                f"WITH source AS ({get_equivalent_sql(source)}) {query}"
                if source
                else query
            ),
        )
    )


MOVER_CLOCKS_SQL = "(SELECT *, CASE color WHEN 'white' THEN wc WHEN 'black' THEN bc END AS clock FROM move_history)"


def test_active_players(spark, data_dir):
    exact_rows = select(
        data_dir,
        """
        WITH log AS (SELECT ingest_ts::DATE AS day, game_id, player, count(*) AS n FROM move_history GROUP BY ALL)
        SELECT today, sum(n) FILTER (day = today), count(DISTINCT game_id) FILTER (day = today),
               count(DISTINCT player) FILTER (day = today), count(DISTINCT player) FILTER (day > today - 7),
               count(DISTINCT player)
        FROM (SELECT DISTINCT day AS today FROM log) JOIN log ON day <= today
        GROUP BY today ORDER BY today
        """,
    )
    for estimated, exact in zip(
        collect_sorted_rows(analysis.approx_active_players(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.03)


def test_clock_quantiles(spark, data_dir):
    groups = select(
        data_dir,
        f"""SELECT floor(rating / 200)::BIGINT * 200, color, list(clock) FROM {MOVER_CLOCKS_SQL}
            WHERE rating IS NOT NULL AND isfinite(clock) GROUP BY ALL ORDER BY 1, 2""",
    )
    estimates = collect_sorted_rows(analysis.approx_clock_quantiles(spark, data_dir))
    for row, (band, color, clocks) in zip(estimates, groups, strict=True):
        assert row[:3] == (band, color, len(clocks))
        for quantile, value in zip((0.1, 0.5, 0.9), row[3:], strict=True):
            assert value in clocks
            assert np.mean(np.array(clocks) < value) <= quantile + 0.01
            assert np.mean(np.array(clocks) <= value) >= quantile - 0.01


def test_frequent_positions(spark, data_dir):
    query = "SELECT split_part(fen, ' ', 1) AS b, count(*) FROM source WHERE kind = 'move' AND b <> '' GROUP BY b"
    counts = dict(select(data_dir, query, "decode_messages"))
    total = sum(counts.values())
    estimates = collect_sorted_rows(analysis.approx_frequent_positions(spark, data_dir))
    assert {board for board, n in counts.items() if n >= 0.0005 * total} <= {
        row[0] for row in estimates
    }
    for board, estimate, n_total in estimates:
        assert n_total == total
        assert counts[board] >= 0.00025 * total >= abs(estimate - counts[board])


def compute_jaccard_similarities(data_dir):
    query = "SELECT player, color, move_list[:6] FROM source WHERE len(move_list) >= 6"
    repertoires = defaultdict(set)
    for player, color, opening in select(data_dir, query, "game_sides"):
        repertoires[player].add((color, *opening))
    repertoires = {
        player: openings
        for player, openings in repertoires.items()
        if len(openings) >= 5
    }
    return {
        player: {
            other: len(openings & other_openings) / len(openings | other_openings)
            for other, other_openings in repertoires.items()
            if other != player
        }
        for player, openings in repertoires.items()
    }


def get_top_five_similar(similarities):
    return [
        (player, other, rank, scores[other])
        for player, scores in similarities.items()
        for rank, other in enumerate(
            sorted(scores, key=lambda name: (-scores[name], name))[:5], start=1
        )
        if scores[other] > 0
    ]


def test_similar_repertoires_approximates_exact_top_five(spark, data_dir):
    exact_scores = compute_jaccard_similarities(data_dir)
    actual = collect_sorted_rows(analysis.similar_repertoires(spark, data_dir))
    neighbour_scores = defaultdict(dict)
    for player, other, _, _ in actual:
        neighbour_scores[player][other] = exact_scores[player][other]
    assert_same_rows(actual, get_top_five_similar(neighbour_scores))
    assert (
        sum(row[3] for row in actual)
        >= 0.95 * sum(row[3] for row in get_top_five_similar(exact_scores))
        > 0
    )


def test_similar_repertoires_approximates_exact_top_five_with_high_overlap(
    spark, tmp_path
):
    rng = random.Random(2)
    player_openings = [
        (f"p{player}", opening)
        for player in range(1000)
        for opening in rng.sample(range(20), rng.randint(5, 18))
    ]
    games = [
        record(n, player, None, moves=f"o{opening} b c d e f")
        for n, (player, opening) in enumerate(player_openings)
    ]
    data_dir = write_tables(tmp_path, game_records=games)
    actual = collect_sorted_rows(analysis.similar_repertoires(spark, data_dir))
    exact = get_top_five_similar(compute_jaccard_similarities(data_dir))
    assert sum(row[3] for row in actual) >= 0.95 * sum(row[3] for row in exact)


def test_exhaustive_search_returns_exact_nearest_neighbours(
    spark, data_root, tiny_blocks
):
    data_dir = f"{data_root}/sf0.01"
    neighbours_df = similar_repertoires(
        read_table(spark, data_dir, "game_records"), branching=None
    )
    assert_same_rows(
        collect_sorted_rows(neighbours_df),
        get_top_five_similar(compute_jaccard_similarities(data_dir)),
    )


def make_games_from_openings(repertoires):
    """Build one synthetic game record per (player, opening) pair."""
    player_openings = [
        (player, opening)
        for player, openings in repertoires.items()
        for opening in openings
    ]
    return [
        record(n, player, None, moves=f"o{opening} b c d e f")
        for n, (player, opening) in enumerate(player_openings)
    ]


def test_repertoire_pairs_are_not_shuffled_per_opening(spark, tmp_path):
    rng = random.Random(3)
    games = make_games_from_openings(
        {f"p{player}": rng.sample(range(400), 30) for player in range(400)}
    )
    data_dir = write_tables(tmp_path, game_records=games)
    assert (
        0
        < measure_io_bytes(spark, lambda: analysis.similar_repertoires(spark, data_dir))
        / len(games)
        < 800
    )


def test_large_repertoires_are_scored_exactly(spark, tmp_path, tiny_blocks):
    rng = random.Random(4)
    repertoires = {
        f"p{player}": rng.sample(range(150), rng.randint(5, 7)) for player in range(120)
    }
    repertoires |= {
        "long": range(600),
        "as long": range(100, 700),
        "longer": range(50, 750),
        "niche": range(595, 600),
    }
    data_dir = write_tables(
        tmp_path, game_records=make_games_from_openings(repertoires)
    )
    neighbours_df = similar_repertoires(
        read_table(spark, data_dir, "game_records"), branching=None
    )
    assert_same_rows(
        collect_sorted_rows(neighbours_df),
        get_top_five_similar(compute_jaccard_similarities(data_dir)),
    )


def log_loss(predictions):
    return -statistics.mean(
        math.log(probability if won else 1 - probability)
        for won, probability in predictions
    )


def assert_beats_base_rate(predictions, games, max_loss_ratio):
    """Compare log loss with the base-rate baseline, given enough training data. ``games`` holds (id, white_won, is_test)."""
    assert_same_rows(
        [row[:2] for row in predictions], [game[:2] for game in games if game[2]]
    )
    assert all(0 < probability < 1 for _, _, probability in predictions)
    train_labels = [won for _, won, is_test in games if not is_test and won is not None]
    if len(train_labels) >= 400:
        labelled_predictions = [
            (won, probability) for _, won, probability in predictions if won is not None
        ]
        base_rate = statistics.mean(train_labels)
        assert log_loss(labelled_predictions) <= max_loss_ratio * log_loss(
            (won, base_rate) for won, _ in labelled_predictions
        )


def test_winner_forecast(spark, data_dir):
    query = """
        SELECT id, nullif(outcome, 'draw') = 'white', created_at >= '2025-03-03' FROM source
        WHERE created_at IS NOT NULL AND players.white.rating IS NOT NULL AND players.black.rating IS NOT NULL"""
    predictions = collect_sorted_rows(fitted.predict_winner(spark, data_dir))
    assert_beats_base_rate(predictions, select(data_dir, query, "current_games"), 0.93)


def test_live_forecast(spark, data_dir):
    query = """
        SELECT game_id, CASE s.winner WHEN 'white' THEN true WHEN 'black' THEN false END, ingest_ts >= '2025-02-17'
        FROM move_history JOIN source s USING (game_id) WHERE last_move IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY feed_id, seq) = 40"""
    predictions = collect_sorted_rows(fitted.live_win_probability(spark, data_dir))
    assert_beats_base_rate(predictions, select(data_dir, query, "game_stats"), 0.95)


def test_live_features_do_not_leak_data_after_cutoff(spark):
    base_row = {
        "feed_id": "f",
        "timestamp": timestamp_at(0),
        "game_id": "g",
        "color": "white",
        "rating": 1500,
        "wc": 9.0,
        "bc": 8.0,
    }
    before_cutoff = [base_row | {"seq": n, "last_move": "e2e4"} for n in range(40)]
    after_cutoff = [
        base_row | {"seq": 40 + n, "last_move": lm, "rating": 2900, "wc": 0.0}
        for n, lm in enumerate([None, "d1d8"])
    ]
    features_df = forecasts.games_at_cutoff(
        make_df(spark, schemas.RAW_DATA, before_cutoff + after_cutoff)
    )
    assert collect_sorted_rows(
        features_df, "white_rating", "clocks.wc", "material_lead"
    ) == [(1500, 9.0, -1)]


def test_predictions_use_defaults_without_training_data(spark):
    records_df = make_df(spark, schemas.GAME_RECORDS, [record(1, "a", "b", "white")])
    assert collect_sorted_rows(
        forecasts.predict_winner(records_df, date(2025, 1, 1))
    ) == [("g1", True, 0.5)]
    assert collect_sorted_rows(
        forecasts.predict_game_duration(records_df, date(2025, 1, 1))
    ) == [("g1", None, 0.0)]


def test_duration_forecast(spark, data_dir):
    query = """
        SELECT id, CASE WHEN status <> 'started' AND last_move_at >= created_at
                        THEN (epoch_us(last_move_at) - epoch_us(created_at)) / 1e6 END, created_at
        FROM source WHERE created_at IS NOT NULL"""
    games = select(data_dir, query, "current_games")
    split_date = datetime(2025, 3, 3)
    predictions = collect_sorted_rows(fitted.predict_game_duration(spark, data_dir))
    assert_same_rows(
        [row[:2] for row in predictions],
        [game[:2] for game in games if game[2] >= split_date],
    )
    assert all(0 <= predicted < math.inf for _, _, predicted in predictions)
    train_durations = [
        seconds
        for _, seconds, created_at in games
        if created_at < split_date and seconds is not None
    ]
    if len(train_durations) >= 1000:
        actual, predicted = np.array(
            [row[1:] for row in predictions if row[1] is not None]
        ).T
        assert (
            np.abs(actual - predicted).mean()
            <= 0.6 * np.abs(actual - np.median(train_durations)).mean()
        )


def inertia(points, labels):
    return sum(
        ((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum()
        for k in set(labels)
    )


def run_lloyd_kmeans(points, rng):
    centroids = rng.choice(points, 4, replace=False)
    for _ in range(40):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array([points[labels == k].mean(axis=0) for k in set(labels)])
    return labels


def test_player_clusters(spark, data_dir):
    clustered = collect_sorted_rows(fitted.player_clusters(spark, data_dir))
    features_query = f"""
        SELECT player, count(*) / count(DISTINCT game_id), avg(ln(1 + clock)), avg(rating) FROM {MOVER_CLOCKS_SQL}
        WHERE game_id || player || rating || last_move IS NOT NULL AND isfinite(clock) AND clock >= 0 GROUP BY player"""
    assert_same_rows([row[:4] for row in clustered], select(data_dir, features_query))
    points, labels = np.array([row[1:4] for row in clustered]), np.array(
        [row[4] for row in clustered]
    )
    assert set(labels) <= {0, 1, 2, 3}
    if len(points) >= 100:
        points, rng = (points - points.mean(axis=0)) / points.std(
            axis=0
        ), np.random.default_rng(0)
        assert inertia(points, labels) <= 1.1 * min(
            inertia(points, run_lloyd_kmeans(points, rng)) for _ in range(30)
        )


def test_clock_anomalies_rank_constant_and_fast_move_times_highest(spark):
    rng, rows = random.Random(5), []
    think_time_samplers = {
        "metronome": lambda: 5.0,
        "sprinter": lambda: rng.expovariate(1.0),
    }
    players = [*think_time_samplers, *(f"p{n}" for n in range(28))]
    for game in range(90):
        clocks = [300.0, 300.0]
        for ply in range(50):
            player = players[(game + ply % 2 * (1 + game // 30)) % 30]
            clocks[ply % 2] -= think_time_samplers.get(
                player, lambda: rng.expovariate(0.2)
            )()
            color = ("white", "black")[ply % 2]
            rows.append(
                (
                    "f",
                    len(rows),
                    timestamp_at(0),
                    f"g{game}",
                    player,
                    1500,
                    "e2e4",
                    color,
                    *clocks,
                    None,
                    None,
                )
            )
    scores_by_player = {
        row.player: row
        for row in score_clock_anomalies(
            make_df(spark, schemas.RAW_DATA, rows)
        ).collect()
    }
    assert sorted(row.place for row in scores_by_player.values()) == list(range(1, 31))
    assert {
        scores_by_player["metronome"].place,
        scores_by_player["sprinter"].place,
    } == {1, 2}
    assert (
        scores_by_player["metronome"].evenness_score
        > 3
        < scores_by_player["sprinter"].speed_score
    )


def test_every_player_with_a_timed_move_is_ranked(spark, data_root):
    query = "SELECT DISTINCT player FROM source WHERE player IS NOT NULL AND clock_used IS NOT NULL ORDER BY ALL"
    ranked = collect_sorted_rows(
        analysis.clock_anomalies(spark, f"{data_root}/sf0.001"),
        "player",
        "anomaly_score",
    )
    assert [row[:1] for row in ranked] == select(
        f"{data_root}/sf0.001", query, "move_think_times"
    )
    assert all(0 <= score < math.inf for _, score in ranked)
