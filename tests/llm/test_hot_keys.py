"""Skew tests: a hot key with a third of all rows is never shuffled to one task, even without broadcast joins."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyflow.llm import frames, near_duplicates, overlaps
from plyflow.llm.substrings import remove_repeated_passages
from plyflow.llm.url_rules import index_rules, create_rule_table
from plyflow.llm.warc import write_warc
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted_rows, settings

LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
}


@pytest.fixture
def stored_steps(spark, monkeypatch):
    """Capture an operator's intermediate DataFrames in the order they are materialized."""
    steps = []
    materialize = frames.materialize_and_measure
    monkeypatch.setattr(
        frames,
        "materialize_and_measure",
        lambda df, **kwargs: steps.append(df) or materialize(df, **kwargs),
    )
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield steps


@pytest.fixture
def repeated_row(spark) -> DataFrame:
    """Return a 100-word document and 300 identical rows containing a near duplicate of it."""
    text = generate_text(random.Random(0), 100)
    return create_documents_df(spark, [(1, text), *[(2, f"{text} end")] * 300])


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def max_group_size(df: DataFrame, keys) -> int:
    return df.groupBy(keys).count().agg(F.max("count")).first()[0]


def test_tokens_are_aggregated_before_joining_rules(spark, stored_steps):
    index_rules(
        create_rule_table(spark, [("block", "shop.com/")]),
        spark.range(100).selectExpr("string(id % 3) AS token"),
    )
    plan = get_final_plan(
        next(step for step in stored_steps if "count" in step.columns)
    )
    assert plan.index("Join") < plan.index("partial_count")


def test_duplicate_payloads_use_skew_join(spark, stored_steps, tmp_path):
    pages = spark.range(0, 6000, 1, 8).selectExpr(
        "id AS page_id", "'x://a/' AS url", "repeat('h', 100) AS html"
    )
    write_warc(pages, str(tmp_path / "out"))
    assert "skew=true" in get_final_plan(stored_steps[-1])


def test_duplicate_rows_appear_once_per_tile(repeated_row, monkeypatch):
    group_sizes = []
    original_map_groups = near_duplicates.map_small_groups

    def record_group_size(df, keys, *args):
        group_sizes.append(max_group_size(df, keys))
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(near_duplicates, "map_small_groups", record_group_size)
    grouped = near_duplicates.group_near_duplicates(repeated_row)
    assert collect_sorted_rows(grouped, "doc_id", "component_id") == [
        (1, 1),
        *[(2, 1)] * 300,
    ]
    assert max(group_sizes) == 2


def test_rows_are_deduplicated_before_passage_search(repeated_row, monkeypatch):
    inputs, group_evenly = [], overlaps.group_evenly
    monkeypatch.setattr(
        overlaps,
        "group_evenly",
        lambda df, number: inputs.append(df) or group_evenly(df, number),
    )
    cleaned = remove_repeated_passages(repeated_row)
    assert collect_sorted_rows(cleaned, "doc_id", "n_removed") == [
        (1, 0),
        *[(2, 100)] * 300,
    ]
    assert inputs[0].count() == 2
