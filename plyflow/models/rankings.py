"""Player rankings based only on game results: PageRank, Bradley-Terry strength, win-chain distance and weekly Elo."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    exp,
    lit,
    log,
    unix_date,
    when,
)

from plyflow.functions.chess import expected_score
from plyflow.functions.dates import week_start
from plyflow.models.links import (
    win_loss_totals,
    build_matchup_edges,
    sender,
    join_endpoint_values,
)
from plyflow.operators.exports import unpivot_players, get_head_to_head_games, points
from plyflow.operators.rows import drop_incomplete_rows, empty_table
from plyflow.operators.skew import find_heavy_groups, salted_join
from plyflow.scratch import (
    Iteration,
    materialize,
    materialize_and_measure,
    materialize_by,
)

DAMPING = 0.85

# Step size and momentum for the Bradley-Terry fit. This combination is stable on bipartite graphs such as rivalries.
STRENGTH_STEP = 0.85
STRENGTH_MOMENTUM = 0.35

INITIAL_RATING = 1500.0
# Weekly rating change = WEEKLY_GAIN * (actual points - expected points) / (games + PRIOR_GAMES).
WEEKLY_GAIN = 200
PRIOR_GAMES = 9

# Number of BFS levels to expand before compacting them into one table and pruning edges into visited nodes.
BFS_LEVELS_PER_BATCH = 8


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def compute_player_pagerank(records: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over loser-to-winner edges weighted by games lost. Scores sum to 1.

    Unbeaten players are dangling nodes, so their score is redistributed uniformly.
    """
    matchups = build_matchup_edges(records)
    players, counts = materialize_and_measure(
        win_loss_totals(matchups),
        players=count("*"),
        unbeaten=count_if(col("losses") == 0),
    )
    n_players = max(counts["players"], 1)
    scores = players.withColumn("score", lit(1 / n_players))
    dangling_mass = counts["unbeaten"] / n_players
    loss_edges = matchups.filter(col("losses") > 0).select(
        "source", "target", col("losses").alias("games")
    )
    checkpoints = Iteration()
    with sender(loss_edges) as join_source_state:
        for _ in range(iterations):
            share = col("score") * col("games") / col("losses")
            contributions = join_source_state(scores).select(
                col("target").alias("player"), share.alias("share")
            )
            incoming_mass = (
                coalesce(F.sum("share"), lit(0.0)) + dangling_mass / n_players
            )
            scores, metrics = checkpoints.advance(
                _union([players, contributions])
                .groupBy("player")
                .agg(
                    F.max("wins").alias("wins"),
                    F.max("losses").alias("losses"),
                    ((1 - DAMPING) / n_players + DAMPING * incoming_mass).alias(
                        "score"
                    ),
                ),
                spare=F.sum(when(col("losses") == 0, col("score"))),
            )
            dangling_mass = metrics["spare"] or 0.0
    return scores


def fit_player_strength(
    records: DataFrame, tolerance: float = 0.015, max_iterations: int = 500
) -> DataFrame:
    """Fit Bradley-Terry strengths with a prior of one win and one loss against an opponent of strength 1.

    Each iteration scales a strength by the ratio of unexpected wins to unexpected losses (Newman, 2023). The
    fit converges when the relative error of every player's expected wins is within ``tolerance``.
    """
    matchups = build_matchup_edges(records)
    skewed = find_heavy_groups(matchups, ["source"])
    wins, losses, strength, opponent_strength = map(
        col, ("wins", "losses", "strength", "other")
    )
    state = materialize(win_loss_totals(matchups)).withColumns(
        {"strength": F.pow((wins + 1) / (losses + 1), 0.7), "velocity": lit(0.0)}
    )
    checkpoints = Iteration()
    step_size = STRENGTH_STEP
    best_error = float("inf")
    with sender(matchups) as join_source_state:
        for _ in range(max_iterations):
            # Terms are computed for the target, so the source is the opponent and its losses are the target's wins.
            edges = join_source_state(
                state.select("player", strength.alias("other"))
            ).select(*matchups.columns, "other")
            targets = state.select(col("player").alias("target"), strength)
            observed_terms = salted_join(
                edges, targets, ["target"], ["source"], heavy=skewed
            ).select(
                col("target").alias("player"),
                (losses * opponent_strength / (strength + opponent_strength)).alias(
                    "lucky"
                ),
                (wins * strength / (strength + opponent_strength)).alias("unlucky"),
            )
            prior_terms = state.withColumns(
                {"lucky": 1 / (strength + 1), "unlucky": strength / (strength + 1)}
            )
            totals, metrics = checkpoints.advance(
                _union([prior_terms, observed_terms])
                .groupBy("player")
                .agg(
                    *[
                        F.max(name).alias(name)
                        for name in ("wins", "losses", "strength", "velocity")
                    ],
                    *[F.sum(name).alias(name) for name in ("lucky", "unlucky")],
                ),
                error=F.max(F.abs(col("lucky") - col("unlucky")) / (wins + 1)),
            )
            error = metrics["error"] or 0.0
            if error <= tolerance:
                return totals.select(
                    "player", (wins + losses).alias("games"), "wins", "strength"
                )
            if error > 2 * best_error:
                step_size, best_error = step_size / 2, error
            best_error = min(best_error, error)
            velocity = STRENGTH_MOMENTUM * col("velocity") + step_size * log(
                col("lucky") / col("unlucky")
            )
            state = totals.withColumns(
                {"strength": strength * exp(velocity), "velocity": velocity}
            )
    raise ArithmeticError(
        f"The strengths did not settle in {max_iterations} iterations"
    )


def compute_win_chain_distance(records: DataFrame) -> DataFrame:
    """Return the length and first hop of each player's shortest path of wins to the player with the most wins."""
    matchups = build_matchup_edges(records)
    players = win_loss_totals(matchups)
    top_player = players.orderBy(desc("wins"), "player").limit(1).select("player")
    frontier = materialize(
        top_player.withColumns({"distance": lit(0), "via": lit(None).cast("string")})
    )
    visited, checkpoints = [frontier], Iteration()
    edges = matchups.filter(col("losses") > 0).select("source", "target")
    while frontier is not None:
        visited_targets = visited[-1].select(col("player").alias("target"))
        edges, _ = checkpoints.advance(
            salted_join(edges, visited_targets, ["target"], ["source"], "left_anti"),
            links=count("*"),
        )
        levels, frontier = _expand_frontier(edges, frontier)
        visited.append(levels)
    return players.select("player").join(_union(visited), "player", "left")


def _expand_frontier(
    edges: DataFrame, frontier: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Return the next batch of BFS levels and the new frontier, which is None once the search is complete."""
    levels: list[DataFrame] = []
    with sender(edges) as join_source_state:
        for _ in range(BFS_LEVELS_PER_BATCH):
            edges_by_winner = join_source_state(frontier).groupBy(
                col("target").alias("player")
            )
            frontier = edges_by_winner.agg(
                (F.min("distance") + 1).alias("distance"), F.min("source").alias("via")
            )
            if levels:
                frontier = frontier.join(_union(levels), "player", "left_anti")
            frontier, metrics = materialize_and_measure(frontier, players=count("*"))
            levels.append(frontier)
            if not metrics["players"]:
                return _union(levels), None
    return materialize(_union(levels)), frontier


def compute_weekly_elo_ratings(records: DataFrame) -> DataFrame:
    """Compute each player's Elo rating after every active week, using start-of-week ratings for all its games."""
    games = get_head_to_head_games(
        records, unix_date(week_start(col("created_at"))).alias("week")
    )
    pairings = materialize_by(
        unpivot_players(drop_incomplete_rows(games, "week", "outcome"))
        .groupBy(col("player").alias("source"), col("opponent").alias("target"), "week")
        .agg(count("*").alias("games"), F.sum(points(col("color"))).alias("points")),
        "week",
    )
    ratings = empty_table(records.sparkSession, "player string, rating double")
    history = [
        empty_table(
            records.sparkSession,
            "player string, week_start date, games bigint, rating double",
        )
    ]
    rating, opponent_rating = (
        coalesce(f"{endpoint}_rating", lit(INITIAL_RATING))
        for endpoint in ("source", "target")
    )
    residual = col("points") - col("games") * expected_score(rating - opponent_rating)
    rating_change = coalesce(
        WEEKLY_GAIN * F.sum("surprise") / (F.sum("games") + PRIOR_GAMES), lit(0.0)
    )
    # Only one row per calendar week is collected to the driver, regardless of the number of games.
    for (week,) in sorted(pairings.select("week").distinct().collect()):
        with_ratings = join_endpoint_values(
            pairings.filter(col("week") == week), ratings, "rating"
        )
        residuals = with_ratings.select(
            col("source").alias("player"), "week", "games", residual.alias("surprise")
        )
        updated_ratings = materialize(
            _union([ratings, residuals])
            .groupBy("player")
            .agg(
                date_from_unix_date(F.max("week")).alias("week_start"),
                F.sum("games").alias("games"),
                (coalesce(F.max("rating"), lit(INITIAL_RATING)) + rating_change).alias(
                    "rating"
                ),
            )
        )
        ratings = updated_ratings.select("player", "rating")
        history.append(drop_incomplete_rows(updated_ratings, "games"))
    return _union(history)
