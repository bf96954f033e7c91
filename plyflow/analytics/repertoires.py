"""Find each player's nearest neighbours by Jaccard similarity of their opening repertoires.

A self-join on opening is quadratic in that opening's popularity. Instead, players are grouped into
*buckets*, each keyed by a set of shared entries. For two players who share exactly those entries,
similarity increases as repertoire size decreases, so each member only needs to be compared with the
bucket's smallest repertoires, its *leaders*. Oversized buckets are split on one additional entry until
none remain, so members with a larger overlap are compared in the child buckets.

Candidate pairs far outnumber members, so each pair is scored in the task that generates it and is only
shuffled if it could be in a player's top k. Players use integer IDs, assigned in name order, until the
final step.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    arrays_zip,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from plyflow.functions.text import first_tokens
from plyflow.operators.exports import (
    unpivot_players,
    current_games,
    player_name_columns,
)
from plyflow.operators.ordered import RowNumber, scan
from plyflow.operators.skew import SALT_COLUMN, find_heavy_groups, salted_join
from plyflow.scratch import materialize, materialize_and_measure

OPENING_MOVES = 6
MIN_ENTRIES = 5
SIGNATURE_WORDS = 4
# Repertoires larger than this multiple of the mean size are looked up instead of replicated to all their buckets.
LONG_REPERTOIRE_THRESHOLD = 16


def build_repertoires(records: DataFrame) -> DataFrame:
    """Return each player's distinct (colour, opening) pairs, hashed as ``entry``."""
    moves = first_tokens(col("moves"), OPENING_MOVES)
    games = current_games(records, *player_name_columns(), moves.alias("opening"))
    player_games = unpivot_players(games.filter(array_size("opening") == OPENING_MOVES))
    return player_games.select(
        "player", xxhash64("color", array_join("opening", " ")).alias("entry")
    ).distinct()


def _successor_indices(shuffle: int) -> Column:
    """Return the index of each entry's successor in a permutation seeded by ``shuffle`` and shared by all players."""
    sort_keys = transform(
        "entries",
        lambda entry, index: struct(xxhash64(lit(shuffle), entry), index.alias("at")),
    )
    permutation = sort_array(sort_keys)["at"]
    successor_pairs = arrays_zip(
        permutation.alias("at"), F.slice(permutation, 2, col("size")).alias("next")
    )
    return sort_array(successor_pairs)["next"]


def _build_profiles(repertoires: DataFrame, branching: int | None) -> DataFrame:
    """Build one profile per repertoire with at least ``MIN_ENTRIES`` entries, keyed by an integer ``player`` ID.

    A profile holds the sorted ``entries``, their ``successors`` in each permutation, and a bitmap
    ``signature`` with one bit set per entry.
    """
    word_index = pmod(shiftright("entry", 6), lit(SIGNATURE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("entry", lit(64)).cast("int")
    )
    signature = array(
        *[
            bit_or(when(word_index == i, bit_mask).otherwise(0))
            for i in range(SIGNATURE_WORDS)
        ]
    )
    profiles = (
        repertoires.groupBy(col("player").alias("name"))
        .agg(
            sort_array(collect_list("entry")).alias("entries"),
            signature.alias("signature"),
        )
        .withColumn("size", array_size("entries"))
        .filter(col("size") >= MIN_ENTRIES)
    )
    if branching:
        profiles = profiles.withColumn(
            "successors", array(*map(_successor_indices, range(branching)))
        )
    return scan(materialize(profiles), [], ["name"], {"player": RowNumber()})


def _jaccard(intersection_size: Column, size_sum: Column) -> Column:
    return intersection_size / (size_sum - intersection_size)


def _find_bucket_leaders(members: DataFrame, n_leaders: int) -> DataFrame:
    """Drop singleton buckets and flag the leaders of the remaining ones in ``leads``.

    For oversized buckets, ``last_size`` is the repertoire size of the last leader.
    """
    skewed_buckets = find_heavy_groups(members, ["bucket"])
    salted_members = skewed_buckets.scatter(members, ["bucket"], spread_by=["player"])
    rank = col("place")

    def rank_by_size(df: DataFrame, *keys: str) -> DataFrame:
        return df.withColumn(
            "place",
            dense_rank().over(Window.partitionBy(*keys).orderBy("size", "player")),
        )

    if skewed_buckets:
        # Replicate a skewed bucket's overall leaders so that each salted partition is ranked against them.
        skewed_members = skewed_buckets.mark(members, ["bucket"], "is_heavy").filter(
            "is_heavy"
        )
        leaders = rank_by_size(skewed_members, "bucket").filter(rank <= n_leaders)
        replicated_leaders = skewed_buckets.replicate(leaders, ["bucket"]).select(
            "bucket", SALT_COLUMN, "player", "size"
        )
        salted_members = salted_members.unionByName(
            replicated_leaders, allowMissingColumns=True
        )
    salted_window = Window.partitionBy("bucket", SALT_COLUMN)
    last_leader_size = F.max(when(rank == n_leaders, col("size"))).over(salted_window)
    return (
        rank_by_size(salted_members, "bucket", SALT_COLUMN)
        .withColumns(
            {
                "leads": rank <= n_leaders,
                "last_size": last_leader_size,
                "n_players": F.max(rank).over(salted_window),
            }
        )
        .filter(col("at").isNotNull() & (col("n_players") > 1))
        .select(*members.columns, "leads", "last_size")
    )


def _split(
    members: DataFrame, profiles: DataFrame, depth: int, branching: int | None
) -> DataFrame:
    """Split oversized buckets of ``depth`` entries on the successor of each member's current entry (index ``at``).

    The probability that two players get the same successor is roughly their similarity. The first split
    emits each member once per permutation, and later splits reuse the permutation recorded in ``follows``,
    so deeper levels never have more members than the second. ``floor`` is a lower bound on the member's
    similarity to every leader of the parent bucket.
    """
    entry_index = col("at")
    current_permutation = col("follows")

    def build_step(permutation: Column, next_index: Column) -> Column:
        return struct(
            permutation.alias("order"),
            next_index.alias("to"),
            get("entries", next_index).alias("added"),
        )

    if branching is None:
        steps = transform(
            sequence(entry_index + 1, "size"),
            lambda next_index: build_step(current_permutation, next_index),
        )
    else:
        permutations = (
            map(lit, range(branching)) if depth == 1 else [current_permutation]
        )
        steps = array(
            *[
                build_step(perm, get(get("successors", perm), entry_index))
                for perm in permutations
            ]
        )
    return (
        salted_join(members.drop("size"), profiles, ["player"], spread_by=["bucket"])
        .select("player", "size", "bucket", "last_size", inline(steps))
        .filter(col("added").isNotNull())
        .select(
            "player",
            "size",
            col("order").alias("follows"),
            col("to").alias("at"),
            col("bucket").bitwiseXOR(col("added")).alias("bucket"),
            _jaccard(lit(depth), col("size") + col("last_size")).alias("floor"),
        )
    )


def _assign_buckets(
    profiles: DataFrame, n_leaders: int, branching: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the members of all non-singleton buckets and each player's highest similarity lower bound (``floor``)."""
    assignments = profiles.select(
        "player",
        "size",
        lit(0).alias("follows"),
        posexplode("entries").alias("at", "bucket"),
    ).withColumn("floor", lit(0.0))
    members, lower_bounds = [], []
    while True:
        level, metrics = materialize_and_measure(
            _find_bucket_leaders(assignments.drop("floor"), n_leaders),
            crowded=count("last_size"),
        )
        members.append(level.select("bucket", "player", "leads"))
        lower_bounds.append(assignments.select("player", "floor"))
        if not metrics["crowded"] or branching == 0:
            max_lower_bounds = (
                reduce(DataFrame.unionByName, lower_bounds)
                .groupBy("player")
                .agg(F.max("floor").alias("floor"))
            )
            return reduce(DataFrame.unionByName, members), max_lower_bounds
        assignments = materialize(
            _split(
                level.filter(col("last_size").isNotNull()),
                profiles,
                len(members),
                branching,
            )
        )


def _generate_candidate_pairs(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """Pair ``member`` and ``leader`` profiles, pruning pairs whose similarity upper bound is below the member's ``floor``."""
    skewed_buckets = find_heavy_groups(members, ["bucket"])
    columns = [*members.columns, col(SALT_COLUMN).alias("part")]
    replicated_leaders = skewed_buckets.replicate(
        members.filter(col("leads")), ["bucket"]
    ).select(columns)
    non_leaders = skewed_buckets.scatter(
        members.filter(~col("leads")), ["bucket"], spread_by=["player"]
    ).select(columns)
    skewed_players = find_heavy_groups(members, ["player"])
    member_profiles = salted_join(
        replicated_leaders.unionByName(non_leaders),
        profiles,
        ["player"],
        ["bucket"],
        heavy=skewed_players,
    )
    profile = struct(*profiles.columns)
    leaders = collect_list(when(col("leads"), profile)).over(
        Window.partitionBy("bucket", "part")
    )
    member, leader = col("member"), col("leader")
    size_sum = member["size"] + leader["size"]
    # Each differing signature bit implies at least one entry in the symmetric difference of the repertoires.
    signature_xor = [
        member["signature"][i].bitwiseXOR(leader["signature"][i])
        for i in range(SIGNATURE_WORDS)
    ]
    upper_bound = _jaccard(
        floor((size_sum - sum(map(bit_count, signature_xor))) / 2), size_sum
    )
    return (
        # Repartition first; the window's implicit shuffle would send each leader's profile twice.
        member_profiles.repartition("bucket", "part")
        .select(profile.alias("member"), leaders.alias("leaders"))
        .select("member", explode("leaders").alias("leader"))
        .filter(
            (member["player"] != leader["player"]) & (upper_bound >= member["floor"])
        )
    )


def _score_pairs(pairs: DataFrame) -> DataFrame:
    """Compute each pair's exact ``similarity`` and emit a row for each ``player`` whose ``floor`` it meets.

    If either profile omits its entries, the pair is emitted unscored for the player with the smaller
    repertoire, with the sum of both repertoire sizes in ``sizes``.
    """
    member = col("member")
    leader = col("leader")
    similarity = col("similarity")
    size_sum = member["size"] + leader["size"]
    intersection_size = array_size(
        array_intersect(member["entries"], leader["entries"])
    )

    def build_directed_pair(source: Column, target: Column) -> Column:
        is_smaller = struct(source["size"], source["player"]) < struct(
            target["size"], target["player"]
        )
        is_candidate = coalesce(similarity >= source["floor"], is_smaller)
        return struct(
            source["player"].alias("player"),
            target["player"].alias("neighbour"),
            is_candidate.alias("is_wanted"),
        )

    return (
        pairs.withColumn("similarity", _jaccard(intersection_size, size_sum))
        .withColumn("sizes", when(similarity.isNull(), size_sum))
        .select(
            inline(
                array(
                    build_directed_pair(member, leader),
                    build_directed_pair(leader, member),
                )
            ),
            "similarity",
            "sizes",
        )
        .filter("is_wanted")
        .drop("is_wanted")
    )


def _select_top_pairs(pairs: DataFrame, top_k: int) -> DataFrame:
    """Return each player's ``top_k`` pairs, ranked in ``place``, and all unscored pairs, without duplicates."""
    unscored_neighbour = when(col("similarity").isNull(), col("neighbour"))
    rank = dense_rank().over(
        Window.partitionBy("player", "unscored").orderBy(
            desc("similarity"), "neighbour"
        )
    )
    ranked_pairs = pairs.withColumn("unscored", unscored_neighbour).withColumn(
        "place", rank
    )
    return ranked_pairs.filter(col("place") <= top_k).distinct().drop("unscored")


def _score_pairs_by_lookup(
    pairs: DataFrame, profiles: DataFrame, max_replicated_size: float
) -> DataFrame:
    """Score pairs in both directions by semi-joining each ``player``'s entries to the ``neighbour``'s large repertoire."""
    entry = explode("entries").alias("entry")
    neighbour_entries = profiles.filter(col("size") > max_replicated_size).select(
        col("player").alias("neighbour"), entry
    )
    reversed_pair = struct(
        col("neighbour").alias("player"), col("player").alias("neighbour")
    )
    return (
        salted_join(
            pairs,
            profiles.select("player", "entries"),
            ["player"],
            spread_by=["neighbour"],
        )
        .select(*pairs.columns, entry)
        .join(neighbour_entries, ["neighbour", "entry"], "left_semi")
        .groupBy(*pairs.columns)
        .agg(_jaccard(count("*"), col("sizes")).alias("similarity"))
        .select(
            inline(array(struct("player", "neighbour"), reversed_pair)), "similarity"
        )
    )


def _with_player_names(top_pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Replace the ``player`` and ``neighbour`` IDs with player names."""
    names = profiles.select("player", "name")
    return (
        salted_join(
            materialize(top_pairs),
            names.toDF("neighbour", "their_name"),
            ["neighbour"],
            spread_by=["player"],
        )
        .join(names, "player")
        .select(
            col("name").alias("player"),
            col("their_name").alias("neighbour"),
            "place",
            "similarity",
        )
    )


def similar_repertoires(
    records: DataFrame, top_k: int = 5, branching: int | None = 4
) -> DataFrame:
    """Return the ``top_k`` nearest neighbours of each player with at least five entries. Similarities are exact.

    Splitting oversized buckets along ``branching`` permutations gives high recall at near-linear cost.
    ``None`` splits them exhaustively, which finds the exact nearest neighbours but is only practical
    for small datasets.
    """
    profiles, metrics = materialize_and_measure(
        _build_profiles(build_repertoires(records), branching), mean_size=avg("size")
    )
    # Use two extra leaders: one may be the member itself, and the other detects that the bucket has more members.
    members, lower_bounds = _assign_buckets(profiles, top_k + 2, branching)
    max_replicated_size = LONG_REPERTOIRE_THRESHOLD * (metrics["mean_size"] or 0)
    entries = when(col("size") <= max_replicated_size, col("entries")).alias("entries")
    compact_profiles = profiles.select("player", "size", "signature", entries).join(
        lower_bounds, "player"
    )
    pairs = materialize(
        _select_top_pairs(
            _score_pairs(_generate_candidate_pairs(members, compact_profiles)), top_k
        ).drop("place")
    )
    is_scored = col("similarity").isNotNull()
    lookup_scores = _score_pairs_by_lookup(
        pairs.filter(~is_scored).drop("similarity"), profiles, max_replicated_size
    )
    return _with_player_names(
        _select_top_pairs(
            pairs.filter(is_scored).drop("sizes").unionByName(lookup_scores), top_k
        ),
        profiles,
    )
