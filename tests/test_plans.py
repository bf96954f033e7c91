"""Query plan checks for the jobs that process the most data."""

import re

import pytest

from plyflow import scratch
from plyflow.analytics.reconstruction import reconstruct_games
from plyflow.operators import ordered
from plyflow.operators.enrich import attach_game_context, extract_rows
from plyflow.operators.skew import SkewedGroups
from plyflow.plans import analysis, ingest, statistics
from plyflow.plans.report import game_card
from plyflow.sources.tables import read_table
from tests.support import settings


def explain_plan(df, mode: str) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def get_physical_plan(df) -> str:
    return explain_plan(df, "simple")


def test_messages_are_parsed_once_and_window_shuffle_excludes_payload(spark, data_root):
    moves_df = ingest.project_move_rows(spark, f"{data_root}/sf0.001")
    plan = explain_plan(moves_df, "formatted")
    assert plan.count("parseJson") == 1
    plan_after_parse = plan[plan.index("parseJson") :]
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput (.*)", plan_after_parse)
    assert "payload" not in shuffled_columns


@pytest.mark.parametrize("job", [extract_rows, reconstruct_games])
def test_skewed_feed_is_parsed_once_across_passes(
    spark, awkward_dir, tiny_blocks, monkeypatch, job
):
    step_dfs, original_write = [], scratch._write
    monkeypatch.setattr(
        scratch,
        "_write",
        lambda df, folder: step_dfs.append(df) or original_write(df, folder),
    )
    step_dfs.append(job(read_table(spark, awkward_dir, "feed_messages")))
    all_plans = "".join(explain_plan(df, "formatted") for df in step_dfs)
    assert "_carried_" in all_plans
    assert (
        all_plans.count("parseJson")
        == len(re.findall(r"ReadSchema: .*payload", all_plans))
        == 1
    )


def test_codegen_stays_under_jit_method_size_limit_with_a_million_blocks(
    spark, data_root, monkeypatch
):
    samples_df = spark.range(10**6).selectExpr(
        "1L AS key_hash", "struct(id AS seq) AS place", "int(id + 1) AS rank"
    )
    skewed_groups, step_dfs = (
        SkewedGroups(samples_df.selectExpr("*", "rank AS weight"), 10**6),
        [],
    )
    monkeypatch.setattr(ordered, "find_heavy_groups", lambda *_: skewed_groups)
    monkeypatch.setattr(ordered, "materialize", lambda df: step_dfs.append(df) or df)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        messages_df = read_table(spark, f"{data_root}/sf0.001", "feed_messages")
        step_dfs += [extract_rows(messages_df), attach_game_context(messages_df)]
        generated_code = "".join(explain_plan(df, "codegen") for df in step_dfs)
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000


def test_header_projection_pushes_down_filter_and_avoids_shuffle(spark, data_root):
    plan = get_physical_plan(ingest.project_header_rows(spark, f"{data_root}/sf0.001"))
    assert re.search(r"PushedFilters: \[.*StringContains\(payload", plan)
    assert "Exchange" not in plan


def test_player_stats_prunes_columns_and_pushes_down_filter(spark, data_root):
    plan = get_physical_plan(statistics.player_stats(spark, f"{data_root}/sf0.001"))
    assert (
        "ReadSchema: struct<game_id:string,player:string,last_move:string,wc:double,bc:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(player)]" in plan


def test_game_card_scans_each_input_once(spark, data_root):
    assert (
        get_physical_plan(game_card(spark, f"{data_root}/sf0.001")).count("FileScan")
        == 2
    )


def test_leaderboard_applies_window_group_limit_before_shuffle(spark, data_root):
    plan = get_physical_plan(analysis.weekly_leaderboard(spark, f"{data_root}/sf0.001"))
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
