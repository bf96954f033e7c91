"""Exact maximum inner product search over integer vectors with vector-approximation files (Weber et al., 1998).

Each dimension of a shard is split into equal-frequency cells, and a vector is approximated by its cell indices.
A query scans all approximations to bound its scores, then evaluates exact vectors in descending order of upper bound
until no remaining candidate can enter the top k. This is equivalent to ordering by distance lower bound, with the
negated score as the distance.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, floor, lit, transform

from plyflow.llm.vectors import (
    Hits,
    ShardedIndex,
    as_list_array,
    as_matrix,
    build_shards,
    is_finite_vector,
    search_shards,
)

_INDEX_SCHEMA = (
    "vec_id long, embedding array<long>, cells array<tinyint>, marks array<long>"
)
_SCORES_PER_BATCH = 1 << 20
# Allows for rounding error in the bounds, which are computed in double precision.
_RELATIVE_TOLERANCE = 1e-9


def quantize(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """Return ``(vec_id, embedding)`` with each component x quantized to floor(``scale`` * x), as the search expects.

    Drops vectors that are null or contain a null or non-finite value. Also drops vectors whose scaled norm is at least
    2 ** 31, since their scores could overflow 64 bits.
    """
    scaled = transform("embedding", lambda x: x.cast("double") * scale)
    fits_int64 = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < 2.0**62
    valid_df = embeddings.filter(is_finite_vector(col("embedding")) & fits_int64)
    return valid_df.select(
        "vec_id", transform(scaled, lambda x: floor(x)).alias("embedding")
    )


def build_approximation_file(
    vectors: DataFrame, bits: int = 6, shard_rows: int = 16384
) -> ShardedIndex:
    """Index integer vectors as ``(shard, vec_id, embedding, cells, marks)``, with 2 ** ``bits`` cells per dimension.

    One row per shard stores ``marks``, the minimum and maximum value of every cell. Rows with a null id are dropped.
    If an id has multiple vectors, the smallest is kept.
    """
    if not 1 <= bits <= 7:
        raise ValueError("A cell number has 1 to 7 bits")
    return build_shards(vectors, shard_rows, partial(_build_shard, bits), _INDEX_SCHEMA)


def search_approximation_file(
    index: ShardedIndex,
    queries: DataFrame,
    k: int = 20,
    skip_own: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the exact top ``k`` inner products for each query as ``(query_id, rank, vec_id, score)``.

    Ties are broken by ascending id. ``skip_own`` excludes the vector with the same id as the query. Zero and empty
    vectors score 0 against all others. The result is empty if there are no queries or the index is empty.
    """
    return search_shards(
        index, queries, k, block_rows, partial(_search_shard, k, skip_own), "long"
    )


def assign_cells(vectors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each component's cell index, and the cell bounds indexed as ``[min or max, cell, dimension]``."""
    num_vectors, num_dims = vectors.shape
    cells = np.empty(vectors.shape, np.int8)
    bounds = np.zeros((2, 1 << bits, num_dims), np.int64)
    for dim in range(num_dims):
        values, inverse, counts = np.unique(
            vectors[:, dim], return_inverse=True, return_counts=True
        )
        cell_ids = ((np.cumsum(counts) - counts) << bits) // num_vectors
        cells[:, dim] = cell_ids[inverse]
        bounds[0, cell_ids, dim] = values[np.searchsorted(cell_ids, cell_ids)]
        bounds[1, cell_ids, dim] = values[
            np.searchsorted(cell_ids, cell_ids, "right") - 1
        ]
    return cells, bounds


def _build_shard(bits: int, shard: pa.Table) -> pa.Table:
    cells, bounds = assign_cells(as_matrix(shard["embedding"]), bits)
    return pa.table(
        {
            "vec_id": shard["vec_id"],
            "embedding": shard["embedding"].cast(pa.list_(pa.int64())),
            "cells": as_list_array(cells),
            "marks": pa.array([bounds.ravel()] + [None] * (len(shard) - 1)),
        }
    )


def _search_shard(k: int, skip_own: bool, shard: pa.Table, block: pa.Table) -> Hits:
    shard = shard.sort_by("vec_id")
    vec_ids = shard["vec_id"].to_numpy()
    vectors = as_matrix(shard["embedding"])
    cells = as_matrix(shard["cells"])
    cell_min, cell_max = (
        shard["marks"][0].values.to_numpy().reshape(2, -1, cells.shape[1])
    )
    tolerance = _RELATIVE_TOLERANCE * np.maximum(-cell_min, cell_max)
    centres = np.take_along_axis((cell_min + cell_max) / 2, cells, axis=0)
    radii = np.take_along_axis((cell_max - cell_min) / 2 + tolerance, cells, axis=0)
    queries = as_matrix(block["embedding"], cells.shape[1]).astype(np.int64)
    query_ids = block["vec_id"].to_numpy()

    results = []
    batch_size = max(1, _SCORES_PER_BATCH // len(shard))
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(float)
        for query_idx, (estimates, errors) in enumerate(
            zip(batch @ centres.T, np.abs(batch) @ radii.T), start
        ):
            rows = (
                np.flatnonzero(vec_ids != query_ids[query_idx])
                if skip_own
                else np.arange(len(shard))
            )
            top_rows, scores = rerank_top_k(
                queries[query_idx], vectors, rows, estimates[rows], errors[rows], k
            )
            results.append(
                (np.full(len(top_rows), query_idx), vec_ids[top_rows], scores)
            )
    return Hits(*map(np.concatenate, zip(*results)))


def rerank_top_k(
    query: np.ndarray,
    vectors: np.ndarray,
    rows: np.ndarray,
    estimates: np.ndarray,
    errors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` candidate rows and their exact scores.

    ``rows`` must be in ascending order, and each exact score must be within its error bound of the estimate.
    """
    upper_bounds = np.floor(estimates + errors)
    if len(rows) > k:
        is_candidate = upper_bounds >= np.partition(estimates - errors, -k)[-k]
        rows = rows[is_candidate]
        upper_bounds = upper_bounds[is_candidate]
    order = np.argsort(-upper_bounds, kind="stable")
    best, scores = rows[:0], np.empty(0, np.int64)
    for start in range(0, len(order), k):
        if len(best) == k and (int(upper_bounds[order[start]]), -rows[order[start]]) < (
            int(scores[-1]),
            -best[-1],
        ):
            break
        batch_rows = rows[order[start : start + k]]
        best = np.concatenate([best, batch_rows])
        scores = np.concatenate([scores, vectors[batch_rows] @ query])
        top_k = np.lexsort((best, -scores))[:k]
        best, scores = best[top_k], scores[top_k]
    return best, scores
