"""Append-only tables that deduplicate redelivered rows by position (source and sequence number)."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count

from plyflow import schemas
from plyflow.filesystem import Location
from plyflow.operators.rows import conform_to_schema, empty_table
from plyflow.scratch import materialize_and_measure
from plyflow.sources.table_set import Table, TableSet

MAX_BROADCAST_SPANS = 200_000
MAX_BROADCAST_REPEATS = 200_000


@dataclass(frozen=True)
class PositionLog:
    """A table keyed by a ``source`` column and ``seq``, with a high-water mark (maximum ``seq``) per source.

    Rows above the high-water mark must be new, so a typical append doesn't scan the stored rows.
    """

    table: Table
    source: str
    source_type: str

    @property
    def marks(self) -> Table:
        return Table(
            f"{self.table.name}_marks",
            f"{self.source} {self.source_type}, seq bigint",
            lambda df: df.groupBy(self.source).agg(F.max("seq").alias("seq")),
        )

    def unseen(
        self, tables: TableSet, df: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Return rows whose key is not yet stored. ``like`` is a cheaper proxy that must cover ``df``'s key ranges."""
        if not tables.has(self.table):
            return df
        ranges_df = self._spans(df if like is None else like).join(
            tables.read(self.marks), self.source
        )
        overlaps_df = ranges_df.filter(col("from_seq") <= col("seq")).drop("seq")
        return self._drop_stored(df, tables.read(self.table), overlaps_df)

    def not_in(
        self, stored_df: DataFrame, df: DataFrame, like: DataFrame | None = None
    ) -> DataFrame:
        """Deduplicate as in ``unseen``, against externally stored rows that have no high-water marks."""
        return self._drop_stored(
            df, stored_df, self._spans(df if like is None else like)
        )

    def append(self, tables: TableSet, new_df: DataFrame) -> DataFrame | None:
        """Append rows known to be new, within ``TableSet.update``. Return them as stored, or None if empty."""
        added_df = tables.add(self.table, new_df)
        if added_df is not None:
            tables.add(self.marks, added_df)
        return added_df

    def _spans(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.source).agg(
            F.min("seq").alias("from_seq"), F.max("seq").alias("to_seq")
        )

    def _drop_stored(
        self, df: DataFrame, stored_df: DataFrame, ranges_df: DataFrame
    ) -> DataFrame:
        """Anti-join against the stored keys within ``ranges_df``, broadcasting small key sets to avoid a shuffle."""
        ranges_df, range_metrics = materialize_and_measure(
            ranges_df,
            sources=count("*"),
            from_seq=F.min("from_seq"),
            to_seq=F.max("to_seq"),
        )
        if not range_metrics["sources"]:
            return df
        join_keys = [self.source, "seq"]
        seq = col("seq")
        stored_df = stored_df.select(join_keys).filter(
            seq.between(range_metrics["from_seq"], range_metrics["to_seq"])
        )
        if range_metrics["sources"] <= MAX_BROADCAST_SPANS:
            stored_df = stored_df.join(broadcast(ranges_df), self.source).filter(
                seq.between(col("from_seq"), col("to_seq"))
            )
        # Count the keys up front: adaptive query execution would only choose a broadcast after shuffling the rows.
        stored_keys_df, key_metrics = materialize_and_measure(
            stored_df.select(join_keys), n_rows=count("*")
        )
        if not key_metrics["n_rows"]:
            return df
        strategy = (
            "broadcast" if key_metrics["n_rows"] <= MAX_BROADCAST_REPEATS else "merge"
        )
        return df.join(stored_keys_df.hint(strategy), join_keys, "left_anti")


RAW_DATA = Table("raw_data", schemas.RAW_DATA)
MOVE_LOG = PositionLog(RAW_DATA, "feed_id", "string")


def to_log_rows(df: DataFrame) -> DataFrame:
    """Conform columns to the ``raw_data`` schema by name, using ``ingest_ts`` if ``timestamp`` is absent."""
    if "timestamp" not in df.columns:
        df = df.withColumnRenamed("ingest_ts", "timestamp")
    return conform_to_schema(df, schemas.RAW_DATA)


def load_history(spark: SparkSession, path: str) -> DataFrame:
    """Load the move log from a table set or plain Parquet, or return an empty DataFrame if ``path`` has no data."""
    tables = TableSet(spark, path)
    if tables.version:
        return tables.read(RAW_DATA)
    location = Location(spark, path)
    if not location.exists() or not location.names():
        return empty_table(spark, schemas.RAW_DATA)
    return to_log_rows(spark.read.parquet(path))
