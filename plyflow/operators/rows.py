"""General-purpose DataFrame helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, spark_partition_id, struct
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns by name to match the schema, filling missing columns with nulls."""
    existing_columns = set(df.columns)
    columns = [
        (col(field.name) if field.name in existing_columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return df.select(columns)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return conform_to_schema(spark.range(0).select(), schema).limit(0)


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], fields_ddl: str
) -> DataFrame:
    """Create a small DataFrame of config literals. Unlike ``createDataFrame``, reading it starts no Python workers."""
    values = array(*[struct(*map(lit, row)) for row in rows]).cast(
        f"array<struct<{fields_ddl}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(values))


def drop_incomplete_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of these columns. Unlike ``dropna``, this is pushed down to the file scan."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort globally, breaking ties by source partition id so that equal sort keys can span multiple tasks."""
    return (
        df.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
