"""Shared vector search utilities for building size-bounded index shards and running query blocks against each shard.

Vector DataFrames must have ``vec_id`` and ``embedding`` columns; other columns are ignored. Rows are deduplicated, and
shorter vectors are treated as zero-padded.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from plyflow.llm.frames import shuffle_partitions, materialize, materialize_with_metrics
from plyflow.llm.workers import flatten, build_list_array, prepare_workers


class ShardedIndex(NamedTuple):
    """An index stored as a DataFrame with a ``shard`` column, which can be written and read like any other table."""

    rows: DataFrame
    shards: int


class Hits(NamedTuple):
    """Search results from one shard for a block of queries. ``query`` is the row index within the block."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray


def is_finite_vector(vector: Column) -> Column:
    return forall(
        vector,
        lambda value: coalesce(F.abs(value.cast("double")) < math.inf, lit(False)),
    )


def build_shards(
    vectors: DataFrame,
    shard_rows: int,
    build_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> ShardedIndex:
    """Hash-partition vectors by id, which also distributes duplicate embeddings, and index each shard in id order."""
    sharded_df, num_shards = _deal(vectors, "shard", shard_rows)

    def build_shard(shard: pa.Table) -> pa.Table:
        shard_index = build_fn(shard.sort_by("vec_id"))
        return shard_index.add_column(0, "shard", shard["shard"][: len(shard_index)])

    partitioned_df = sharded_df.repartition(
        _task_count(sharded_df, num_shards), "shard"
    )
    return ShardedIndex(
        materialize(
            partitioned_df.groupBy("shard").applyInArrow(
                build_shard, f"shard long, {schema}"
            )
        ),
        num_shards,
    )


def search_shards(
    index: ShardedIndex,
    queries: DataFrame,
    k: int,
    block_rows: int,
    search_fn: Callable[[pa.Table, pa.Table], Hits],
    score_type: str,
) -> DataFrame:
    """Run every block of queries against every shard and return the top ``k`` results per query.

    Spark applies the per-query limit of ``k`` within each task before shuffling the results.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, num_blocks = _deal(queries, "block", block_rows)

    def replicate_and_group(df: DataFrame, replica_col: str, num_replicas: int):
        replicated_df = df.withColumn(
            replica_col, explode(sequence(lit(0), lit(num_replicas - 1).cast("long")))
        )
        return replicated_df.repartition(
            _task_count(df, num_blocks * index.shards), "shard", "block"
        ).groupBy("shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return pa.table({})
        query_indices, vec_ids, scores = search_fn(shard, block)
        return pa.table(
            {
                "query_id": block["vec_id"].to_numpy()[query_indices],
                "vec_id": vec_ids,
                "score": scores,
            }
        )

    cogrouped = replicate_and_group(index.rows, "block", num_blocks).cogroup(
        replicate_and_group(queries, "shard", index.shards)
    )
    hits_df = cogrouped.applyInArrow(
        search_shard, f"query_id long, vec_id long, score {score_type}"
    )
    rank = expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def as_matrix(vectors: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padded or truncated to ``width`` (default: the longest vector's length)."""
    values, lengths = flatten(vectors)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def as_list_array(matrix: np.ndarray) -> pa.Array:
    return build_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def _deal(
    vectors: DataFrame, bucket_col: str, bucket_rows: int
) -> tuple[DataFrame, int]:
    """Deduplicate by id, keeping the smallest vector, and hash into buckets of about ``bucket_rows`` rows or fewer."""
    prepare_workers(vectors.sparkSession)
    grouped = vectors.filter(col("vec_id").isNotNull()).groupBy(
        col("vec_id").cast("long").alias("vec_id")
    )
    distinct_df, metrics = materialize_with_metrics(
        grouped.agg(F.min("embedding").alias("embedding"))
    )
    num_buckets = max(1, math.ceil(metrics["count"] / bucket_rows))
    return (
        distinct_df.withColumn(bucket_col, pmod(xxhash64("vec_id"), num_buckets)),
        num_buckets,
    )


def _task_count(df: DataFrame, num_groups: int) -> int:
    """Return a partition count that aims to give each group its own task, since groups are small but compute-heavy."""
    return min(4 * num_groups - 3, 4 * shuffle_partitions(df.sparkSession))
