"""Backfill job: build the move log from all messages and quarantine malformed ones."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from plyflow.operators.enrich import forward_fill_headers, project_log_rows
from plyflow.operators.messages import decode_messages, is_kind, stamp_ingest_time
from plyflow.scratch import materialize, scratch_scope
from plyflow.session import run_concurrently
from plyflow.sources.files import write_table


def extract_raw_data(messages: DataFrame, output: str) -> DataFrame:
    """Write ``raw_data`` and ``quarantine`` under ``output``, and return ``raw_data``.

    Parsing dominates the cost, so its result is materialized once as a narrow typed table that both outputs read.
    """
    with scratch_scope():
        decoded = materialize(
            decode_messages(stamp_ingest_time(messages))
            .withColumn("payload", when(is_kind("malformed"), col("payload")))
            .drop("fen", "game_id")
        )
        malformed = decoded.filter(is_kind("malformed")).select(
            "feed_id", "seq", "ingest_ts", "payload"
        )
        move_log = project_log_rows(
            forward_fill_headers(
                decoded.filter(is_kind("header", "move")), like=decoded
            )
        )
        raw_data, _ = run_concurrently(
            messages.sparkSession,
            lambda: write_table(move_log, output, "raw_data"),
            lambda: write_table(malformed, output, "quarantine"),
        )
    return raw_data
