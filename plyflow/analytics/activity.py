"""Activity metrics: exact totals, peak concurrency and sketch-based estimates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from plyflow.functions.chess import band_from
from plyflow.functions.clocks import mover_clock
from plyflow.functions.dates import hour_start
from plyflow.operators.exports import current_games
from plyflow.operators.ordered import RunningTotal, scan
from plyflow.scratch import materialize

# 2**14 registers give distinct counts a standard error below 1%, in a few kilobytes per day.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
CLOCK_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def _activity_date() -> Column:
    return col("timestamp").cast("date").alias("activity_date")


def daily_rollup(move_log: DataFrame) -> DataFrame:
    """Compute exact totals by day and feed, with subtotals and a grand total. A null key means "all"."""
    # The cube and distinct counts expand their input 12x, so pre-aggregate by game and player first.
    player_games = move_log.groupBy(
        _activity_date(), "feed_id", "game_id", "player"
    ).agg(
        count("*").alias("n_rows"),
        count("last_move").alias("total_moves"),
        F.sum("rating").alias("rating_sum"),
        count("rating").alias("n_rated"),
    )
    # A cube over empty input has no grand total. This placeholder row forces one; its subtotals are filtered out.
    placeholder = move_log.sparkSession.range(1, numPartitions=1).selectExpr(
        "0L AS n_rows", "0L AS total_moves"
    )
    totals = (
        player_games.unionByName(placeholder, allowMissingColumns=True)
        .cube("activity_date", "feed_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("total_moves").alias("total_moves"),
            count_distinct("game_id").alias("n_games"),
            count_distinct("player").alias("n_players"),
            try_divide(F.sum("rating_sum"), F.sum("n_rated")).alias("avg_rating"),
            (grouping("activity_date") + grouping("feed_id") == 2).alias("is_overall"),
        )
    )
    return totals.filter(col("is_overall") | (col("n_rows") > 0)).drop("is_overall")


def concurrent_games(records: DataFrame) -> DataFrame:
    """Return the peak concurrent game count and when it was first reached, for each hour in which a game starts."""
    games = current_games(records, "created_at", "last_move_at").filter(
        col("last_move_at") > col("created_at")
    )
    start_event = struct(col("created_at").alias("at"), lit(1).alias("change"))
    end_event = struct(col("last_move_at").alias("at"), lit(-1).alias("change"))
    # A zero-delta event at the start of the hour ensures that games already in progress are counted.
    hour_start_event = struct(
        hour_start(col("created_at")).alias("at"), lit(0).alias("change")
    )
    deltas = materialize(
        games.select(inline(array(start_event, end_event, hour_start_event)))
        .groupBy("at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") == 1).alias("n_started"),
        )
    )
    peak = F.min(struct((-col("live")).alias("minus_live"), "at"))
    return (
        scan(deltas, [], ["at"], {"live": RunningTotal(col("change"))})
        .groupBy(hour_start(col("at")).alias("hour_start"))
        .agg(
            F.sum("n_started").alias("n_started"),
            F.max("live").alias("peak_live"),
            peak["at"].alias("peak_at"),
        )
        .filter(col("n_started") > 0)
    )


def approx_active_players(move_log: DataFrame) -> DataFrame:
    """Estimate distinct games and players per day, plus rolling seven-day and cumulative distinct players."""

    def build_hll_sketch(col_name: str) -> Column:
        # HLL sketches ignore empty strings, so hash the values to include them.
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), HLL_PRECISION
        )

    daily_sketches = move_log.groupBy(_activity_date()).agg(
        count("*").alias("n_rows"),
        build_hll_sketch("game_id").alias("games"),
        build_hll_sketch("player").alias("players"),
    )
    # The unpartitioned window holds only one sketch per calendar day, regardless of log size.
    date_window = Window.orderBy(unix_date("activity_date"))
    frame_starts = {"players_7d": -6, "players_to_date": Window.unboundedPreceding}
    return daily_sketches.select(
        "activity_date",
        "n_rows",
        hll_sketch_estimate("games").alias("games_day"),
        hll_sketch_estimate("players").alias("players_day"),
        *[
            hll_sketch_estimate(
                hll_union_agg("players").over(date_window.rangeBetween(start, 0))
            ).alias(name)
            for name, start in frame_starts.items()
        ],
    )


def approx_clock_quantiles(move_log: DataFrame) -> DataFrame:
    """Estimate quantiles of the moving player's remaining time, by 200-point rating band and colour."""
    quantiles = percentile_approx(
        "clock", list(CLOCK_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        move_log.select(
            band_from(col("rating"), 200).alias("rating_from"),
            "color",
            mover_clock().alias("clock"),
        )
        .filter(col("rating_from").isNotNull() & col("clock").isNotNull())
        .groupBy("rating_from", "color")
        .agg(
            count("*").alias("n_moves"),
            *[quantiles[i].alias(name) for i, name in enumerate(CLOCK_QUANTILES)],
        )
    )
