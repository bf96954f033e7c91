"""Test that streaming results match batch results across micro-batch boundaries, restarts and replays."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plyflow import schemas
from plyflow.jobs.archive import MESSAGE_ARCHIVE, read_game_files
from plyflow.jobs.statistics import GAME_STATS, PLAYER_STATS
from plyflow.operators.archive import collect_records
from plyflow.sources.log import RAW_DATA
from plyflow.sources.table_set import TableSet
from plyflow.sources.tables import stream_parquet
from plyflow.streaming import headers, landing, latency, moves, statuses, traffic
from plyflow.streaming.sink import AVAILABLE_NOW
from tests.support import (
    make_arrow_table,
    timestamp_at,
    feed,
    make_header,
    make_move,
    record,
    collect_sorted_rows,
)

MESSAGES = ["feed_messages"]
# Query name -> (job, input tables, whether feeds must arrive in order, result reader).
JOBS = {
    "stream_refresh_stats": (
        moves.stream_refresh_stats,
        MESSAGES,
        True,
        lambda t: t.read(GAME_STATS),
    ),
    "stream_enrich_moves": (
        moves.stream_enrich_moves,
        MESSAGES,
        True,
        lambda t: t.read(RAW_DATA),
    ),
    "stream_live_scoreboard": (
        moves.stream_live_scoreboard,
        MESSAGES,
        True,
        lambda t: t.read(moves.SCOREBOARD),
    ),
    "stream_game_results": (
        headers.stream_game_results,
        MESSAGES,
        True,
        lambda t: t.read(headers.ANNOUNCEMENTS),
    ),
    "stream_archive_games": (
        landing.stream_archive_games,
        MESSAGES,
        True,
        lambda t: collect_records(t.read(MESSAGE_ARCHIVE)),
    ),
    "stream_player_profiles": (
        headers.stream_player_profiles,
        MESSAGES,
        False,
        lambda t: t.read(headers.PLAYER_PROFILES),
    ),
    "stream_feed_throughput": (
        traffic.stream_feed_throughput,
        MESSAGES,
        False,
        lambda t: t.read(traffic.FEED_THROUGHPUT),
    ),
    "stream_feed_sessions": (
        traffic.stream_feed_sessions,
        MESSAGES,
        False,
        lambda t: t.read(traffic.FEED_SESSIONS),
    ),
    "stream_featured_latency": (
        latency.stream_featured_latency,
        ["channel_snapshots", "feed_messages"],
        False,
        lambda t: t.read(latency.FEATURED_LATENCY).drop("arrived_ts"),
    ),
    "stream_status_counts": (
        statuses.stream_status_counts,
        ["game_records"],
        False,
        lambda t: t.read(statuses.STATUS_COUNTS),
    ),
    "stream_game_files": (
        landing.stream_game_files,
        ["topic_records"],
        False,
        lambda t: read_game_files(t.spark, t.root),
    ),
    "read_topic": (
        landing.land_topic,
        ["topic_records"],
        False,
        lambda t: t.read(landing.LANDED_MESSAGES),
    ),
}


class StreamHarness:
    """Write one input file per micro-batch and restart a streaming job on the same directories for each run."""

    def __init__(self, spark, folder, job, inputs=tuple(MESSAGES), **options):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.inputs = inputs
        self.options = options
        self.root = folder / "root"
        self.n_files = 0
        for name in inputs:
            (folder / name).mkdir()

    def send(self, rows, table_name="feed_messages"):
        self.n_files += 1
        staging_path = self.folder / "draft.parquet"
        pq.write_table(make_arrow_table(schemas.TABLES[table_name], rows), staging_path)
        os.utime(staging_path, (1e9 + self.n_files, 1e9 + self.n_files))
        staging_path.rename(self.folder / table_name / f"{self.n_files}.parquet")

    def run(self) -> TableSet:
        streams = [
            stream_parquet(self.spark, str(self.folder / name), schemas.TABLES[name], 1)
            for name in self.inputs
        ]
        self.job(
            *streams, str(self.root), AVAILABLE_NOW, **self.options
        ).awaitTermination()
        return TableSet(self.spark, self.root)

    def forget_that_batch_finished(self, batch_id):
        """Delete the batch's checkpoint commit files to simulate a crash right after the table commit."""
        for name in (f"{batch_id}", f".{batch_id}.crc"):
            (self.root / "_checkpoint" / "commits" / name).unlink(missing_ok=True)


def test_failed_batch_commits_nothing_and_restart_preserves_turn_state(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, moves.stream_refresh_stats)
    harness.send(feed([make_header("g", "ana", "bo"), make_move("e2e4")]))
    harness.send(feed(["{}"], first_seq=2))
    assert harness.run().version == 1

    harness.send(feed([make_move("e7e5")], first_seq=3))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            "plyflow.operators.stats.game_totals", lambda df, condensed: 1 / 0
        )
        harness.run()
    assert TableSet(spark, harness.root).read(RAW_DATA).count() == 2

    tables = harness.run()
    assert collect_sorted_rows(tables.read(RAW_DATA), "seq", "player") == [
        (0, None),
        (1, "ana"),
        (3, "bo"),
    ]
    assert collect_sorted_rows(tables.read(GAME_STATS)) == [("g", 2, "started", None)]


def test_game_result_is_emitted_exactly_once_after_batch_retry(
    spark, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, headers.stream_game_results)
    harness.send(feed([make_header("g", "ana", "bo", status="mate", winner="black")]))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(TableSet, "_commit", lambda tables, batch_id: 1 / 0)
        harness.run()
    harness.send(feed([make_header("g", status="cheat", winner="white")], first_seq=1))
    assert collect_sorted_rows(
        harness.run().read(headers.ANNOUNCEMENTS), "seq", "status", "winner_name"
    ) == [(0, "mate", "bo")]


@pytest.fixture
def share_read(monkeypatch):
    """Shrink buckets and return a function giving the fraction of bucket files read by a table's last lookup."""
    monkeypatch.setattr("plyflow.sources.table_set.BUCKET_ROWS", 10)
    original_lookup = TableSet.lookup
    read_fractions = {}

    def lookup_spy(tables, table, keys):
        matched_df = original_lookup(tables, table, keys)
        bucket_files = {
            path for path in tables.read(table).inputFiles() if "/bucket=" in path
        }
        read_fractions[table.name] = len(
            bucket_files & set(matched_df.inputFiles())
        ) / max(len(bucket_files), 1)
        return matched_df

    monkeypatch.setattr(TableSet, "lookup", lookup_spy)
    return read_fractions.get


def test_small_batch_prunes_status_buckets(spark, tmp_path, share_read):
    harness = StreamHarness(
        spark, tmp_path, statuses.stream_status_counts, ["game_records"]
    )
    harness.send([record(n, "ana", "bo") for n in range(200)], "game_records")
    harness.send([record(200, "ana", "bo", "white", id="g7")], "game_records")
    assert collect_sorted_rows(
        harness.run().read(statuses.STATUS_COUNTS), "status", "nb_games"
    ) == [("draw", 199), ("resign", 1)]
    assert 0 < share_read("game_statuses") < 0.1


def test_small_batch_prunes_archive_buckets(spark, tmp_path, share_read):
    harness = StreamHarness(
        spark, tmp_path, landing.stream_archive_games, game_files=True
    )
    harness.send(feed([make_header(f"g{n % 50}") for n in range(200)]))
    harness.send(feed([make_move("e2e4", game_id="g7")], first_seq=200))
    harness.run()
    (path,) = (harness.root / "game_files").glob("game_id=g7/part-*")
    assert json.loads(path.read_text()) == [
        *[make_header("g7")] * 4,
        make_move("e2e4", game_id="g7"),
    ]
    assert 0 < share_read("message_archive") < 0.1


def test_small_batch_reads_only_hours_in_join_range(spark, tmp_path, share_read):
    def make_arrival(seq, game_id, seconds):
        return "f", seq, timestamp_at(seconds), json.dumps(make_header(game_id))

    def make_snapshot(snapshot_id, game_id, seconds):
        return (
            snapshot_id,
            "f",
            timestamp_at(seconds),
            json.dumps({"tv": {"gameId": game_id}}),
        )

    harness = StreamHarness(
        spark,
        tmp_path,
        latency.stream_featured_latency,
        ["channel_snapshots", "feed_messages"],
    )
    harness.send(
        [make_snapshot(n, f"p{n}", 3600 * n + 3000) for n in range(300)],
        "channel_snapshots",
    )
    harness.send([make_arrival(n, f"a{n}", 3600 * n) for n in range(300)])
    harness.send([make_snapshot(300, "a9", 3600 * 8)], "channel_snapshots")
    harness.send([make_arrival(300, "p7", 3600 * 8)])
    matched_df = (
        harness.run().read(latency.FEATURED_LATENCY).filter("latency_ms IS NOT NULL")
    )
    assert collect_sorted_rows(matched_df, "game_id", "latency_ms") == [
        ("a9", 3_600_000),
        ("p7", 600_000),
    ]
    assert 0 < share_read("picks") < 0.1 > share_read("arrivals") > 0


def test_dashboard_backfills_then_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def read_dashboard_rows(table_name):
        return sorted(
            tuple(row.values())
            for row in pq.read_table(tmp_path / "plain" / table_name).to_pylist()
        )

    monkeypatch.setattr("plyflow.sources.dashboard.PART_ROWS", 5)
    harness = StreamHarness(spark, tmp_path, moves.stream_refresh_stats)
    harness.send(feed([make_header(f"old{n}") for n in range(40)]))
    harness.run()
    harness.options["dashboard"] = str(tmp_path / "plain")
    harness.send(
        feed([make_header("g", "ana", "bo"), make_move("e2e4", 60, 60)], first_seq=40)
    )
    harness.run()
    files_before = set(tmp_path.glob("plain/game_stats/*/*.parquet"))
    harness.send(feed([make_move("e7e5"), make_move("g1f3", 50, 40)], first_seq=42))
    harness.run()
    assert [row[1] for row in read_dashboard_rows("raw_data")] == list(range(44))
    assert [row[:5] for row in read_dashboard_rows("player_stats")] == [
        ("ana", 1, 2, 55.0, 50.0),
        ("bo", 1, 1, None, None),
    ]
    assert [row[1] for row in read_dashboard_rows("game_stats")] == [3, *[0] * 40]
    assert (
        len(files_before) > 5
        and len([path for path in files_before if not path.exists()]) == 1
    )


def test_game_file_preserves_line_breaks_and_is_not_rewritten_for_duplicates(
    spark, tmp_path
):
    payloads = [
        '{"id":"g",\r\n"a":[\n[1]\n,"]}"]\n}',
        '{"game_id":"g"}',
        json.dumps({"id": "long/" * 99}),
    ]
    rows = [
        (0, offset, timestamp_at(0), None, f" {payload}\n".encode())
        for offset, payload in enumerate(payloads)
    ]
    harness = StreamHarness(
        spark, tmp_path, landing.stream_game_files, ["topic_records"]
    )
    harness.send(rows, "topic_records")
    harness.run()
    (path,) = (harness.root / "game_files").glob("game_id=g/part-*")
    harness.send(rows[:1], "topic_records")
    actual = collect_sorted_rows(read_game_files(spark, harness.run().root))
    assert json.loads(path.read_text()) == list(map(json.loads, payloads[:2]))
    assert actual == [
        ("g", 1, payloads[0], 2),
        ("g", 2, payloads[1], 2),
        ("long/" * 99, 1, payloads[2], 1),
    ]


def test_late_message_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, traffic.stream_feed_sessions)
    harness.send([("f", 0, timestamp_at(0), None), ("f", 1, timestamp_at(3600), None)])
    assert harness.run().read(traffic.FEED_SESSIONS).count() == 2
    harness.send([("f", 2, timestamp_at(1800), None)])
    assert collect_sorted_rows(harness.run().read(traffic.FEED_SESSIONS)) == [
        ("f", timestamp_at(0), timestamp_at(3600), 3)
    ]


def test_rejects_streamed_tables_with_missing_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, landing.stream_archive_games)
    tables = TableSet(spark, harness.root)
    with tables.update(batch_id=5):
        tables.add(MESSAGE_ARCHIVE, spark.range(1))
    with pytest.raises(ValueError, match="no checkpoint"):
        harness.run()


def test_running_stream_updates_only_affected_game_files(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, landing.stream_archive_games)
    messages_df = stream_parquet(
        spark, str(tmp_path / "feed_messages"), schemas.MESSAGES
    )

    def get_game_file(game_id):
        (path,) = (harness.root / "game_files").glob(f"game_id={game_id}/part-*")
        return path

    harness.send(feed([make_header("a"), make_header("b")]))
    query = landing.stream_archive_games(
        messages_df, str(harness.root), "100 milliseconds", game_files=True
    )
    try:
        query.processAllAvailable()
        unchanged_path = get_game_file("b")
        harness.send(feed([make_move("e2e4", game_id="a")], first_seq=2))
        query.processAllAvailable()
    finally:
        query.stop()
    assert json.loads(get_game_file("a").read_text()) == [
        make_header("a"),
        make_move("e2e4", game_id="a"),
    ]
    assert get_game_file("b") == unchanged_path
