"""Read Parquet inputs with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from plyflow import schemas
from plyflow.filesystem import Location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table from the file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``move_history`` table and convert it to the ``raw_data`` schema."""
    return read_table(spark, data_dir, "move_history").withColumnRenamed(
        "ingest_ts", "timestamp"
    )


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``feed_messages`` table, repartitioning it if needed for parallel parsing."""
    return repartition_messages(read_table(spark, data_dir, "feed_messages"))


def repartition_messages(messages_df: DataFrame) -> DataFrame:
    """Repartition newly read messages if their input splits would use at most half the cores."""
    n_cores = messages_df.sparkSession.sparkContext.defaultParallelism
    if 2 * messages_df.rdd.getNumPartitions() > n_cores:
        return messages_df
    return messages_df.repartition(n_cores, *schemas.FEED_ORDER)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet file or a growing folder of Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a folder or glob pattern, but not a single file path.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Location(spark, path).is_file() else path
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table as a stream."""
    return stream_parquet(spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name])
