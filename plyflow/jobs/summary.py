"""Summary job: count JSON Lines game records by status and compute average move counts."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, try_divide
from pyspark.sql.types import StructType

from plyflow.filesystem import Location
from plyflow.operators import records
from plyflow.operators.rows import literal_table
from plyflow.scratch import materialize_and_measure, scratch_scope
from plyflow.session import run_concurrently
from plyflow.sources.files import write_table

log = logging.getLogger(__name__)

# Maps each output column to the per-record count column that it averages.
_AVERAGES = {"avg_moves": "nb_moves", "avg_move_count": "move_count"}


@dataclass(frozen=True)
class Summary:
    """Results of the summary job. ``avg_moves`` is None if no record has moves."""

    columns: DataFrame
    first_records: list[str | None]
    games_by_status: DataFrame
    avg_moves: DataFrame | None

    def as_one_table(self) -> DataFrame:
        """Return the status counts with both overall averages added to every row."""
        averages = {} if self.avg_moves is None else self.avg_moves.first().asDict()
        return self.games_by_status.withColumns(
            {name: lit(averages.get(name)).cast("double") for name in _AVERAGES}
        )


def _describe_records(
    lines: DataFrame, schema: StructType | None, output: str
) -> tuple[DataFrame, list[str | None]]:
    if schema is None:
        columns = records.infer_columns(lines)
    else:
        column_types = [(field.name, field.dataType.simpleString()) for field in schema]
        columns = literal_table(
            lines.sparkSession, column_types, "name: string, type: string"
        )
    columns = write_table(columns, output, "columns", "json")
    first_records = [row.record for row in records.preview_records(lines).collect()]
    log.info("The columns are listed in %s/columns", output)
    for record in first_records:
        log.info("Record: %s", record)
    return columns, first_records


def _write_results(
    fields: DataFrame, output: str
) -> tuple[DataFrame, DataFrame | None]:
    sum_exprs = [F.sum(count_col).alias(count_col) for count_col in _AVERAGES.values()]
    by_status, metrics = materialize_and_measure(
        records.games_by_status(
            records.with_move_counts(fields),
            count("moves").alias("with_moves"),
            *sum_exprs,
        ),
        with_moves=F.sum("with_moves"),
    )
    counts = write_table(
        by_status.select("status", "nb_games"), output, "games_by_status", "json"
    )
    averages = by_status.agg(
        *[
            try_divide(F.sum(count_col), F.sum("with_moves")).alias(name)
            for name, count_col in _AVERAGES.items()
        ]
    )
    if metrics["with_moves"]:
        return counts, write_table(averages, output, "avg_moves", "json")
    if Location(fields.sparkSession, f"{output}/avg_moves").exists():
        # Clear stale averages from a previous run so they aren't mistaken for this run's output.
        write_table(averages.limit(0), output, "avg_moves", "json")
    return counts, None


def summarize_records(
    lines: DataFrame, output: str, schema: StructType | None = None
) -> Summary:
    """Log the first records and overwrite the JSON outputs ``columns``, ``games_by_status`` and ``avg_moves``.

    The last two are computed in a single pass. Providing ``schema`` skips the schema inference pass;
    fields are then read with its types, and fields not in the schema are treated as missing.
    """
    fields = records.extract_status_and_moves(lines, schema)
    with scratch_scope():
        description, results = run_concurrently(
            lines.sparkSession,
            lambda: _describe_records(lines, schema, output),
            lambda: _write_results(fields, output),
        )
    return Summary(*description, *results)
