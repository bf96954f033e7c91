"""Test that block-wise windows and salted joins match reference results and spread skewed keys across partitions."""

import random
import statistics
from itertools import accumulate, groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from plyflow.operators import ordered
from plyflow.operators.sequences import exact_median, add_row_numbers
from plyflow.operators.skew import find_heavy_groups, salted_join
from plyflow.scratch import materialize
from tests.support import assert_same_rows, make_df, collect_sorted_rows, settings

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def readings():
    """Generate (key, place, value) rows. Values are sparse in some ranges so that entire blocks are null."""
    rng = random.Random(3)
    return [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            position * 2**40,
            (
                rng.randrange(-5, 9)
                if rng.random() < (0.6 if position % 1000 < 500 else 0.01)
                else None
            ),
        )
        for position in rng.sample(range(-1500, 1500), 3000)
    ]


@pytest.fixture(scope="module")
def table(spark, readings):
    return materialize(
        make_df(spark, "key string, place bigint, value bigint", readings).repartition(
            4
        )
    )


def scan_brute_force(values, i):
    prefix, suffix = (
        [v for v in frame if v is not None] for frame in (values[: i + 1], values[i:])
    )
    reset_index = max((j for j in range(i + 1) if values[j] == 8), default=0)
    return (
        prefix[-1] if prefix else None,
        suffix[0] if suffix else None,
        (values[i - 1],) if i else None,
        (values[i + 1],) if i + 1 < len(values) else None,
        max((v for v in values[:i] if v is not None), default=None),
        sum(prefix),
        sum(suffix),
        i + 1,
        sum(v or 0 for v in values[reset_index : i + 1]),
        values[max(0, i - 19) : i + 1],
        (i + 1) * (i + 2) // 2,
    )


def scan_with_all_aggregates(df):
    value = col("value")
    aggregates = {
        "latest": ordered.ForwardFill(value),
        "upcoming": ordered.BackwardFill(value),
        "previous": ordered.Lag("value"),
        "following": ordered.Lead("value"),
        "greatest": ordered.PrecedingMax(value),
        "total": ordered.RunningTotal(value),
        "remaining": ordered.ReverseRunningTotal(value),
        "row_no": ordered.RowNumber(),
        "since": ordered.RunningTotalWithReset(value, restart=value == 8),
        "trailing": ordered.TrailingValues(value, 20),
    }
    return ordered.scan(
        df,
        ["key"],
        ["place"],
        aggregates,
        {"second_pass": ordered.RunningTotal(col("row_no"))},
    )


@pytest.mark.parametrize("split", [False, True])
def test_all_aggregates_match_brute_force(request, table, readings, split):
    if split:
        request.getfixturevalue("tiny_blocks")
    flagged_df = find_heavy_groups(table, ["key"]).mark(table, ["key"], "is_heavy")
    assert set(collect_sorted_rows(flagged_df.where("is_heavy"), "key")) == (
        {("hot",), (None,)} if split else set()
    )
    expected = []
    for _, group in groupby(
        sorted(readings, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        rows = list(group)
        values = [row[2] for row in rows]
        expected += [row + scan_brute_force(values, i) for i, row in enumerate(rows)]
    assert_same_rows(collect_sorted_rows(scan_with_all_aggregates(table)), expected)


@pytest.mark.parametrize("split", [False, True])
def test_scan_passes_can_overwrite_columns_and_compute_group_totals(
    request, table, readings, split
):
    if split:
        request.getfixturevalue("tiny_blocks")
    value = col("value")
    passes = (
        {"value": ordered.RunningTotal(value)},
        {"value": ordered.GroupTotal(value)},
        {"n": ordered.RowNumber()},
    )
    expected = []
    for _, group in groupby(
        sorted(readings, key=lambda row: (str(row[0]), row[1])), lambda row: row[0]
    ):
        rows = list(group)
        total = sum(accumulate(row[2] or 0 for row in rows))
        expected += [
            (key, position, total, n)
            for n, (key, position, _) in enumerate(rows, start=1)
        ]
    assert_same_rows(
        collect_sorted_rows(ordered.scan(table, ["key"], ["place"], *passes)), expected
    )


def test_only_skewed_groups_are_rematerialized_between_passes(
    table, readings, tiny_blocks, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        ordered,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    scan_with_all_aggregates(table)
    assert [df.count() for df in materialized_dfs] == [
        len(readings),
        sum(row[0] in ("hot", None) for row in readings),
    ]


def get_max_hot_key_share(df):
    counts = (
        df.withColumn("task", spark_partition_id())
        .toPandas()
        .query("key == 'hot'")
        .task.value_counts()
    )
    return counts.max() / counts.sum()


def test_hot_key_is_spread_across_partitions(spark, table, tiny_blocks):
    with settings(spark, NO_COALESCE_CONF):
        scanned_df = ordered.scan(
            table, ["key"], ["place"], {"row_no": ordered.RowNumber()}
        )
        assert get_max_hot_key_share(scanned_df) < 0.3
        joined_df = salted_join(table, table.groupBy("key").count(), ["key"], ["place"])
        assert get_max_hot_key_share(joined_df) < 0.3


def test_block_size_decreases_as_shuffle_partitions_increase(spark, tiny_blocks):
    df = materialize(
        spark.range(1_500_000).selectExpr(
            "if(id % 3 = 0, -1, id) AS key", "id AS place"
        )
    )
    max_block_sizes = []
    for num_partitions in (250, 1000, 4000, 16_000):
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            heavy_groups = find_heavy_groups(df, ["key"], ["place"])
        blocks = (
            ordered._assign_block_ids(df, ["key"], ["place"], heavy_groups)
            .where("key = -1")
            .groupBy("_block")
        )
        block_stats = (
            blocks.agg(count("*"), F.min("place"), F.max("place"))
            .orderBy("_block")
            .toPandas()
            .to_numpy()
        )
        assert (block_stats[:-1, 3] < block_stats[1:, 2]).all()
        max_block_sizes.append(block_stats[:, 1].max())
    assert all(
        before > 2 * after
        for before, after in zip(max_block_sizes, max_block_sizes[1:])
    )


@pytest.mark.parametrize("how", ["inner", "left", "right", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, table, tiny_blocks, how):
    lookup_df = make_df(
        spark,
        "key string, label string",
        [("hot", "a"), ("hot", "b"), ("k1", "c"), ("absent", "d")],
    )
    assert collect_sorted_rows(
        salted_join(table, lookup_df, ["key"], ["value"], how)
    ) == collect_sorted_rows(table.join(lookup_df, "key", how))


def test_duplicate_rows_get_consecutive_row_numbers(table, readings, tiny_blocks):
    keys = sorted((key for key, _, _ in readings), key=lambda key: key or "")
    assert collect_sorted_rows(add_row_numbers(table.select("key"), ["key"])) == list(
        enumerate(keys, start=1)
    )


@pytest.mark.parametrize("column", [1, 2])
def test_exact_median(table, readings, tiny_blocks, column):
    values_by_key = {}
    for row in readings:
        if row[column] is not None:
            values_by_key.setdefault(row[0], []).append(row[column])
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    assert_same_rows(
        collect_sorted_rows(exact_median(table, ["key"], table.columns[column])),
        expected,
    )
