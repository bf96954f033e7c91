"""Game record jobs: export records from the move log and maintain the latest record for each game."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from plyflow import schemas
from plyflow.operators.exports import newest_per_game
from plyflow.operators.games import game_records
from plyflow.sources.files import write_table
from plyflow.sources.table_set import Table, TableSet

CURRENT_RECORDS = Table("current_records", schemas.GAME_RECORDS, newest_per_game)
UNIDENTIFIED_RECORDS = Table(
    "unidentified_records", schemas.GAME_RECORDS, lambda df: df.distinct()
)


def export_game_records(move_log: DataFrame, output: str) -> DataFrame:
    """Overwrite ``<output>/game_records`` with one JSON line per logged game, as input for the summary job."""
    return write_table(game_records(move_log), output, "game_records", "json")


def upsert_game_records(batch: DataFrame, root: str) -> TableSet:
    """Upsert a batch into the tables under ``root``, keeping each game's highest ``record_id``.

    Batches may arrive out of order. Records without an ID are quarantined. Only the incoming batch is written,
    and it is committed atomically.
    """
    tables = TableSet(batch.sparkSession, root)
    with tables.update():
        tables.add(CURRENT_RECORDS, batch.filter(col("id").isNotNull()))
        tables.add(UNIDENTIFIED_RECORDS, batch.filter(col("id").isNull()))
    return tables
