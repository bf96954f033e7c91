"""Schemas for the input tables and the move log.

A feed is an independently ordered sequence of messages. Spark does not guarantee row order, so
every message and log row includes an ordering key: ``(feed_id, seq)``.
"""

FEED_ORDER = ("feed_id", "seq")

MESSAGES = "feed_id string, seq bigint, ingest_ts timestamp_ntz, payload string"

_LOG_FIELDS = (
    "game_id string, player string, rating int, last_move string, color string, "
    "wc double, bc double, status string, winner string"
)
RAW_DATA = f"feed_id string, seq bigint, timestamp timestamp_ntz, {_LOG_FIELDS}"
MOVE_HISTORY = f"feed_id string, seq bigint, ingest_ts timestamp_ntz, {_LOG_FIELDS}"

TOPIC_RECORDS = "partition_no bigint, msg_offset bigint, broker_ts timestamp_ntz, msg_key binary, msg_value binary"
CHANNEL_SNAPSHOTS = (
    "snapshot_id bigint, feed_id string, polled_ts timestamp_ntz, payload string"
)
GAME_CAPTURES = (
    "capture_id bigint, game_id string, fetched_ts timestamp_ntz, body string"
)

SHEET_ROWS = (
    "row_no bigint, ingest_ts timestamp_ntz, game_id string, player string, rating int, last_move string, "
    "color string, wc string, bc string, status string, winner string"
)
SHEET_RESULTS = (
    "game_id string, moves_noted bigint, end_status string, winner_side string"
)
SEARCH_TERMS = "search_id bigint, searched_ts timestamp_ntz, term string"
RECORD_LINES = "line_no bigint, line_text string"

_SIDE_TYPE = "struct<user:struct<name:string>,rating:int>"
GAME_RECORDS = (
    "record_id bigint, id string, created_at timestamp_ntz, last_move_at timestamp_ntz, speed string, "
    f"clock struct<initial:int,increment:int>, players struct<white:{_SIDE_TYPE},black:{_SIDE_TYPE}>, "
    "status string, winner string, moves string"
)

TABLES = {
    "feed_messages": MESSAGES,
    "topic_records": TOPIC_RECORDS,
    "channel_snapshots": CHANNEL_SNAPSHOTS,
    "game_captures": GAME_CAPTURES,
    "move_history": MOVE_HISTORY,
    "sheet_rows": SHEET_ROWS,
    "sheet_results": SHEET_RESULTS,
    "search_terms": SEARCH_TERMS,
    "record_lines": RECORD_LINES,
    "game_records": GAME_RECORDS,
}
