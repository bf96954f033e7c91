"""Run a job, a stream or a ready-made query. Locations are paths or URIs that the whole cluster can reach."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from plyflow import schemas
from plyflow.jobs import archive, collect, extract, records, report, statistics, summary
from plyflow.operators.captures import captures_to_messages, build_featured_messages
from plyflow.operators.report import build_game_report
from plyflow.operators.search import find_games
from plyflow.plans.catalog import QUERIES
from plyflow.session import build_session
from plyflow.sources import files, topic
from plyflow.sources.log import RAW_DATA, load_history
from plyflow.sources.table_set import TableSet
from plyflow.sources.tables import repartition_messages, stream_parquet
from plyflow.sources.workbook import load_report_tables
from plyflow.streaming import headers, landing, latency, moves, statuses, traffic
from plyflow.streaming.sink import AVAILABLE_NOW, DEFAULT_INTERVAL

MESSAGE_STREAMS = {
    "moves": moves.stream_enrich_moves,
    "scoreboard": moves.stream_live_scoreboard,
    "results": headers.stream_game_results,
    "profiles": headers.stream_player_profiles,
    "throughput": traffic.stream_feed_throughput,
    "sessions": traffic.stream_feed_sessions,
}
STORED_TABLES = {
    table.name: table
    for table in (
        RAW_DATA,
        statistics.PLAYER_STATS,
        statistics.GAME_STATS,
        archive.MESSAGE_ARCHIVE,
        archive.CAPTURE_ARCHIVE,
        records.CURRENT_RECORDS,
        records.UNIDENTIFIED_RECORDS,
        landing.LANDED_MESSAGES,
        moves.SCOREBOARD,
        headers.ANNOUNCEMENTS,
        headers.PLAYER_PROFILES,
        traffic.FEED_THROUGHPUT,
        traffic.FEED_SESSIONS,
        latency.FEATURED_LATENCY,
        statuses.STATUS_COUNTS,
    )
}


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _read_captures(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.capture_files:
        return files.read_capture_files(spark, args.captures)
    return _read_parquet(spark, args.captures, schemas.GAME_CAPTURES)


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.capture_files:
        return captures_to_messages(files.read_capture_files(spark, args.messages))
    return repartition_messages(_read_parquet(spark, args.messages, schemas.MESSAGES))


def _read_report_tables(
    spark: SparkSession, location: str
) -> tuple[DataFrame, DataFrame | None]:
    published = TableSet(spark, location)
    if published.has(RAW_DATA):
        return published.read(RAW_DATA), published.read(statistics.GAME_STATS)
    return load_report_tables(spark, location)


def _collect(spark: SparkSession, args: Namespace) -> None:
    """Publish each featured game's captured messages to a folder or a Kafka topic."""
    snapshots = _read_parquet(spark, args.snapshots, schemas.CHANNEL_SNAPSHOTS)
    captures = _read_captures(spark, args)
    if args.kafka:
        topic.publish_to_kafka(
            build_featured_messages(snapshots, captures), args.kafka, args.output
        )
    else:
        collect.publish_featured_feeds(snapshots, captures, args.output)


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Turn messages into the move log and quarantine the unreadable ones."""
    extract.extract_raw_data(_read_messages(spark, args), args.output)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Add messages to the stored log and publish it with player and game statistics."""
    history = load_history(spark, args.history) if args.history else None
    statistics.refresh_stats_tables(
        _read_messages(spark, args), args.root, history, args.dashboard
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive messages per game, deliver the games as JSON arrays and count their records by status."""
    store = (
        archive.archive_whole_games if args.whole_games else archive.archive_messages
    )
    stored = store(_read_messages(spark, args), args.output)
    archive.summarize_archive(
        archive.write_game_arrays(stored, args.output), args.output
    )


def _archive_captures(spark: SparkSession, args: Namespace) -> None:
    """Add a load of captures to a per-game archive."""
    archive.extend_capture_archive(_read_captures(spark, args), args.root, args.load)


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Write archived games as one JSON array each, in shared files or in a file per game."""
    write = archive.write_game_files if args.game_files else archive.write_game_arrays
    write(archive.read_archive(spark, args.root, args.game), args.output)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge a load of exported game records into the table of current ones."""
    records.upsert_game_records(
        _read_parquet(spark, args.records, schemas.GAME_RECORDS), args.root
    )


def _export_records(spark: SparkSession, args: Namespace) -> None:
    """Write a move log as JSON Lines game records."""
    records.export_game_records(load_history(spark, args.history), args.output)


def _summarize(spark: SparkSession, args: Namespace) -> None:
    """Count JSON Lines game records by status and average their moves."""
    schema = StructType.fromDDL(args.schema) if args.schema else None
    summary.summarize_records(
        files.read_lines(spark, args.records), args.output, schema
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the game report and its JSON cards from a workbook or from published statistics."""
    written = report.write_game_report(
        *_read_report_tables(spark, args.workbook), args.output
    )
    report.write_game_cards(written, args.output)


def _feed_to_report(spark: SparkSession, args: Namespace) -> None:
    """Take messages through published statistics to the game report."""
    report.feed_to_report(_read_messages(spark, args), args.output)


def _search(spark: SparkSession, args: Namespace) -> None:
    """Answer a table of searches with game cards."""
    searches = _read_parquet(spark, args.searches, schemas.SEARCH_TERMS)
    files.write_table(
        find_games(
            build_game_report(*_read_report_tables(spark, args.workbook)), searches
        ),
        args.output,
        "answers",
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the tables under a root folder current from a Parquet folder or a Kafka topic."""
    interval = AVAILABLE_NOW if args.once else args.interval

    def parquet(path: str, schema: str) -> DataFrame:
        return stream_parquet(spark, path, schema, args.batch_limit)

    def topic_records() -> DataFrame:
        if args.kafka:
            return topic.stream_kafka(spark, args.kafka, args.input, args.batch_limit)
        return parquet(args.input, schemas.TOPIC_RECORDS)

    def messages() -> DataFrame:
        return (
            topic.decode_records(topic_records())
            if args.kafka
            else parquet(args.input, schemas.MESSAGES)
        )

    if args.job == "land":
        query = landing.land_topic(topic_records(), args.root, interval)
    elif args.job == "archive":
        query = landing.stream_archive_games(
            messages(), args.root, interval, args.game_files
        )
    elif args.job == "game-files":
        query = landing.stream_game_files(topic_records(), args.root, interval)
    elif args.job == "statuses":
        query = statuses.stream_status_counts(
            parquet(args.input, schemas.GAME_RECORDS), args.root, interval
        )
    elif args.job == "latency":
        snapshots = parquet(args.snapshots, schemas.CHANNEL_SNAPSHOTS)
        query = latency.stream_featured_latency(
            snapshots, messages(), args.root, interval
        )
    elif args.job == "stats":
        history = load_history(spark, args.history) if args.history else None
        query = moves.stream_refresh_stats(
            messages(), args.root, interval, history, args.dashboard
        )
    else:
        query = MESSAGE_STREAMS[args.job](messages(), args.root, interval)
    query.awaitTermination()


def _export(spark: SparkSession, args: Namespace) -> None:
    """Copy the tables that a job or stream keeps under a root folder to plain Parquet or CSV folders."""
    tables = TableSet(spark, args.root)
    wanted = [
        STORED_TABLES[name]
        for name in args.table or STORED_TABLES
        if tables.has(STORED_TABLES[name])
    ]
    if not wanted:
        raise SystemExit(f"No such tables under {args.root}")
    files.export_tables(
        {table.name: tables.read(table) for table in wanted}, args.output, args.csv
    )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of the standard tables; write its result, or show the first rows."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        files.write_table(result, args.output, args.name)
    else:
        result.show(truncate=False)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plyflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *locations: str
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for location in locations:
            options.add_argument(location)
            if location in ("captures", "messages"):
                options.add_argument(
                    "--capture-files",
                    action="store_true",
                    help=f"read {location} from text files",
                )
        return options

    game_files = {"action": "store_true", "help": "write one file per game"}
    history = {
        "metavar": "PATH",
        "help": "a move log with which to start, if the root has none yet",
    }
    dashboard = {
        "metavar": "FOLDER",
        "help": "also keep the log and both statistics here, as plain Parquet",
    }

    options = command(_collect, "snapshots", "captures", "output")
    options.add_argument(
        "--kafka", metavar="SERVERS", help="the output is a topic on these servers"
    )

    command(_extract, "messages", "output")
    options = command(_refresh, "messages", "root")
    options.add_argument("--history", **history)
    options.add_argument("--dashboard", **dashboard)

    options = command(_archive, "messages", "output")
    options.add_argument(
        "--whole-games",
        action="store_true",
        help="also keep the moves that don't name their game",
    )

    options = command(_archive_captures, "captures", "root")
    options.add_argument(
        "--load", type=int, required=True, help="the load's number; each is added once"
    )

    options = command(_deliver, "root", "output")
    options.add_argument("--game", action="append", help="only this game; repeatable")
    options.add_argument("--game-files", **game_files)

    command(_upsert, "records", "root")
    command(_export_records, "history", "output")
    command(_summarize, "records", "output").add_argument(
        "--schema", help="columns in DDL, instead of inferring them"
    )
    command(_report, "workbook", "output")
    command(_feed_to_report, "messages", "output")
    command(_search, "workbook", "searches", "output")

    options = command(_stream)
    streams = [
        "land",
        "stats",
        "archive",
        "game-files",
        *MESSAGE_STREAMS,
        "latency",
        "statuses",
    ]
    options.add_argument("job", choices=streams)
    options.add_argument("input")
    options.add_argument("root")
    options.add_argument(
        "--kafka", metavar="SERVERS", help="the input is a topic on these servers"
    )
    options.add_argument(
        "--interval",
        default=DEFAULT_INTERVAL,
        help="time between batches (default: %(default)s)",
    )
    options.add_argument(
        "--once", action="store_true", help="catch up with the input, then stop"
    )
    options.add_argument(
        "--batch-limit", type=int, help="the most files, or Kafka records, in one batch"
    )
    options.add_argument("--history", **history)
    options.add_argument("--dashboard", **dashboard)
    options.add_argument("--game-files", **game_files)
    options.add_argument(
        "--snapshots", metavar="PATH", help="the channel snapshots, for the latency job"
    )

    options = command(_export, "root", "output")
    options.add_argument(
        "--table",
        action="append",
        choices=STORED_TABLES,
        help="only this table; repeatable",
    )
    options.add_argument("--csv", action="store_true")

    options = command(_query)
    options.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    options.add_argument("data_dir")
    options.add_argument("output", nargs="?")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.run is _stream and args.job == "latency" and not args.snapshots:
        parser.error("the latency job needs --snapshots")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("plyflow").setLevel(logging.INFO)
    args.run(build_session(), args)
