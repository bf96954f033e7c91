"""Approximate maximum inner product search on robust-pruned graphs (Subramanya et al., 2019).

Each shard is a directed graph of bounded degree. Nodes are inserted in batches of increasing size: a greedy search
finds candidate neighbours for each new node, and pruning drops those already covered by a closer selected neighbour.
Queries run in batches, using beam search on every shard.

Edges are built on cosine similarity, ignoring vector norms, while queries traverse them by raw inner product.
Pruning by Euclidean distance would link high-norm vectors to ones near the origin, although most results are high-norm.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists

from plyflow.llm.vectors import (
    Hits,
    ShardedIndex,
    as_list_array,
    as_matrix,
    build_shards,
    is_finite_vector,
    search_shards,
)
from plyflow.llm.workers import flatten, build_list_array, lengths_to_offsets

_NODE_SCHEMA = (
    "node int, vec_ids array<long>, embedding array<double>, neighbours array<int>"
)
# Searches start from the first few nodes. Node ids are random so that the entry points don't all fall in one cluster.
_NUM_ENTRY_POINTS = 16
_SEARCH_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 6
_NO_NODE = -1


def build_graph_index(
    embeddings: DataFrame,
    degree: int = 32,
    beam: int = 48,
    alpha: float = 1.2,
    shard_rows: int = 8192,
) -> ShardedIndex:
    """Index vectors as ``(shard, node, vec_ids, embedding, neighbours)``. Duplicate vectors in a shard share a node.

    An edge is pruned when a selected neighbour is ``alpha`` times closer to its target. Drops rows with a null id and
    vectors that are null, zero, or contain a null or non-finite value. If an id has multiple vectors, the smallest
    is kept.
    """
    return build_shards(
        _filter_valid_embeddings(embeddings),
        shard_rows,
        partial(_build_shard, degree, beam, alpha),
        _NODE_SCHEMA,
    )


def search_graph_index(
    index: ShardedIndex,
    queries: DataFrame,
    k: int = 20,
    beam: int = 128,
    skip_own: bool = True,
    block_rows: int = 8192,
) -> DataFrame:
    """Return the approximate top ``k`` inner products for each query as ``(query_id, rank, vec_id, score)``.

    Scores are exact, in double precision, and ties are broken by ascending id. ``skip_own`` excludes the vector with
    the same id as the query. Queries are filtered by the same rules as indexed vectors. The result is empty if there
    are no queries or the index is empty.
    """
    search_fn = partial(_search_shard, k, max(beam, 2 * k), skip_own)
    return search_shards(
        index, _filter_valid_embeddings(queries), k, block_rows, search_fn, "double"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_valid = is_finite_vector(vector) & exists(vector, lambda x: x != 0)
    return embeddings.filter(is_valid).select("vec_id", vector.alias("embedding"))


def _build_shard(degree: int, beam: int, alpha: float, shard: pa.Table) -> pa.Table:
    vectors, row_to_node = np.unique(
        as_matrix(shard["embedding"]), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(vectors))
    vectors = vectors[permutation]
    row_to_node = np.argsort(permutation)[row_to_node]
    vec_ids = shard["vec_id"].to_numpy()[np.argsort(row_to_node, kind="stable")]
    return pa.table(
        {
            "node": np.arange(len(vectors), dtype=np.int32),
            "vec_ids": build_list_array(
                vec_ids, lengths_to_offsets(np.bincount(row_to_node))
            ),
            "embedding": as_list_array(vectors),
            "neighbours": as_list_array(
                build_graph(_normalize_vectors(vectors), degree, beam, alpha)
            ),
        }
    )


def _search_shard(
    k: int, beam: int, skip_own: bool, shard: pa.Table, block: pa.Table
) -> Hits:
    shard = shard.sort_by("node")
    vectors = as_matrix(shard["embedding"])
    edges = as_matrix(shard["neighbours"])
    vec_ids, id_counts = flatten(shard["vec_ids"])
    points = (vectors / np.abs(vectors).max()).astype(np.float32)
    id_offsets = lengths_to_offsets(id_counts)
    high_norm_nodes = np.argsort(-np.linalg.norm(points, axis=1), kind="stable")[:beam]
    entry_points = np.union1d(
        np.arange(len(points))[:_NUM_ENTRY_POINTS], high_norm_nodes
    )
    queries = as_matrix(block["embedding"], vectors.shape[1])
    query_ids = block["vec_id"].to_numpy()
    results = []
    for start in range(0, len(queries), _SEARCH_BATCH_SIZE):
        candidates = beam_search(
            points,
            edges,
            entry_points,
            _normalize_vectors(queries[start : start + _SEARCH_BATCH_SIZE]),
            beam,
        )[0]
        query_idx, node = (
            start + np.nonzero(candidates != _NO_NODE)[0],
            candidates[candidates != _NO_NODE],
        )
        # Sum in a fixed order so that identical vectors get identical scores in every shard.
        score = sum(
            queries[query_idx, dim] * vectors[node, dim]
            for dim in range(vectors.shape[1])
        )
        hit, duplicate_idx = np.nonzero(np.arange(k + 1) < id_counts[node, None])
        query_idx, vec_id, score = (
            query_idx[hit],
            vec_ids[id_offsets[node[hit]] + duplicate_idx],
            score[hit],
        )
        order = np.lexsort((vec_id, -score, query_idx))
        if skip_own:
            order = order[vec_id[order] != query_ids[query_idx[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < k
        ]
        results.append((query_idx[top_k], vec_id[top_k], score[top_k]))
    return Hits(*map(np.concatenate, zip(*results)))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize vectors, rescaling first to avoid overflow when squaring. Zero vectors stay zero."""
    scaled = vectors / np.abs(vectors).max(
        axis=1, keepdims=True, initial=np.finfo(float).smallest_subnormal
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Return each point's ``degree`` out-neighbours, padded with -1, plus the next point to ensure connectivity."""
    # The second half of each row buffers reverse edges, so that nodes only need occasional pruning.
    edges = np.full((len(points), 2 * degree), _NO_NODE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        new_nodes = np.arange(
            num_inserted,
            min(num_inserted + min(num_inserted, _SEARCH_BATCH_SIZE), len(points)),
        )
        candidates = beam_search(
            points[:num_inserted],
            edges,
            np.arange(min(num_inserted, _NUM_ENTRY_POINTS)),
            points[new_nodes],
            beam,
        )[1]
        edges[new_nodes, :degree] = robust_prune(
            points, new_nodes, candidates, degree, alpha
        )
        _add_reverse_edges(points, edges, new_nodes, degree, alpha)
        num_inserted += len(new_nodes)
    for start in range(0, len(points), _SEARCH_BATCH_SIZE):
        nodes = start + np.flatnonzero(
            edges[start : start + _SEARCH_BATCH_SIZE, degree] != _NO_NODE
        )
        edges[nodes, :degree] = robust_prune(points, nodes, edges[nodes], degree, alpha)
    next_nodes = np.roll(np.arange(len(points)), -1)
    edges[:, degree] = np.where(
        (edges[:, :degree] == next_nodes[:, None]).any(axis=1), _NO_NODE, next_nodes
    )
    return edges[:, : degree + 1]


def _add_reverse_edges(
    points: np.ndarray,
    edges: np.ndarray,
    new_nodes: np.ndarray,
    degree: int,
    alpha: float,
) -> None:
    """Add the reverse of the new nodes' edges, pruning nodes whose adjacency lists are full."""
    targets = edges[new_nodes, :degree].ravel()
    sources = np.repeat(new_nodes, degree)[targets != _NO_NODE]
    targets = targets[targets != _NO_NODE]
    while len(targets):
        nodes, first_idx = np.unique(targets, return_index=True)
        if len(full_nodes := nodes[edges[nodes, -1] != _NO_NODE]):
            edges[full_nodes, :degree] = robust_prune(
                points, full_nodes, edges[full_nodes], degree, alpha
            )
            edges[full_nodes, degree:] = _NO_NODE
        edges[nodes, (edges[nodes] != _NO_NODE).sum(axis=1)] = sources[first_idx]
        sources = np.delete(sources, first_idx)
        targets = np.delete(targets, first_idx)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node.

    Repeatedly select the nearest candidate and drop those that are ``alpha`` times closer to it than to the node.
    """
    vectors = points[candidates]
    row_idx = np.arange(len(nodes))
    sq_dists = np.where(
        candidates == _NO_NODE,
        np.inf,
        2 - 2 * (vectors @ points[nodes, :, None])[..., 0],
    )
    # For unit vectors, the squared distance is 2 - 2 * inner product.
    covers = (
        vectors @ vectors.transpose(0, 2, 1).copy()
        >= (1 - sq_dists / (2 * alpha**2))[:, None]
    )
    neighbours = np.full((len(nodes), degree), _NO_NODE, np.int32)
    for slot in range(degree):
        nearest = sq_dists.argmin(axis=1)
        neighbours[:, slot] = np.where(
            sq_dists[row_idx, nearest] < np.inf, candidates[row_idx, nearest], _NO_NODE
        )
        sq_dists[covers[row_idx, nearest]] = np.inf
        sq_dists[row_idx, nearest] = np.inf
    return neighbours


def beam_search(
    points: np.ndarray,
    edges: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search from the entry points for each query, keeping a beam of the ``width`` best visited nodes.

    Each step expands the best few unexpanded nodes in the beam. Returns the final beam and the expanded nodes, each
    with one row per query and padded with -1.
    """
    row_idx = np.arange(len(queries))[:, None]
    num_expansions = min(width, _EXPANSIONS_PER_STEP)
    # Column 0 represents the -1 sentinel, so padding always counts as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, 0] = True
    beam = np.full((len(queries), width), _NO_NODE, np.int32)
    costs = np.full(beam.shape, np.inf, np.float32)
    pending = np.zeros(beam.shape, bool)
    frontier = np.tile(entry_points.astype(np.int32), (len(queries), 1))
    expanded = []
    while True:
        flat_idx = frontier + (row_idx * visited.shape[1] + 1)
        is_new = ~visited.take(flat_idx)
        # Deduplicate neighbours shared by several expanded nodes. Rows are sorted, so duplicates are adjacent.
        is_new[:, 1:] &= frontier[:, 1:] != frontier[:, :-1]
        visited.put(flat_idx, True)
        beam = np.hstack([beam, np.where(is_new, frontier, _NO_NODE)])
        costs = np.hstack(
            [
                costs,
                np.where(is_new, -_inner_products(points, frontier, queries), np.inf),
            ]
        )
        top_idx = (
            np.argpartition(costs, width - 1, axis=1)[:, :width]
            + row_idx * costs.shape[1]
        )
        beam = beam.take(top_idx)
        costs = costs.take(top_idx)
        pending = np.hstack([pending, is_new]).take(top_idx)
        if not pending.any():
            return beam, np.hstack(expanded)
        slots = (
            np.argsort(np.where(pending, costs, np.inf), axis=1)[:, :num_expansions]
            + row_idx * width
        )
        expanded.append(np.where(pending.take(slots), beam.take(slots), _NO_NODE))
        pending.put(slots, False)
        neighbours = np.where(
            expanded[-1][:, :, None] == _NO_NODE, _NO_NODE, edges[expanded[-1]]
        )
        frontier = np.sort(neighbours.reshape(len(queries), -1), axis=1)
        frontier = frontier[:, (frontier != _NO_NODE).any(axis=0)]


def _inner_products(
    points: np.ndarray, frontier: np.ndarray, queries: np.ndarray
) -> np.ndarray:
    """Compute each query's inner products with its frontier points, one query at a time for CPU cache locality."""
    products = np.zeros(frontier.shape, np.float32)
    for query_idx in np.flatnonzero((frontier != _NO_NODE).any(axis=1)):
        points.take(frontier[query_idx], axis=0).dot(
            queries[query_idx], out=products[query_idx]
        )
    return products
