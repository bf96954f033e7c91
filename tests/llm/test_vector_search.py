import math

import numpy as np
import pytest

from plyflow.llm import queries
from plyflow.llm.approximation_files import (
    assign_cells,
    build_approximation_file,
    quantize,
    rerank_top_k,
    search_approximation_file,
)
from plyflow.llm.graph_search import build_graph_index, robust_prune, search_graph_index
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTOR_ROWS = [
    (-20, None),
    (-40, [1.0, None]),
    (-60, [math.nan, 1.0]),
    (-80, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def find_neighbors_brute_force(rows: list[tuple], k: int = 20) -> list[tuple]:
    ids = np.array([vec_id for vec_id, _ in rows])
    num_dims = max(len(vector) for _, vector in rows)
    matrix = np.array(
        [[*vector, *[0] * (num_dims - len(vector))] for _, vector in rows]
    )
    neighbors = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (matrix * matrix[query_idx]).cumsum(axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if idx != query_idx][:k]
        neighbors += [
            (ids[query_idx], rank, ids[idx], scores[idx])
            for rank, idx in enumerate(top_k, 1)
        ]
    return sorted(neighbors)


def make_skewed_vectors(count: int) -> list[tuple]:
    """Generate vectors with varying norms, where a sixth are duplicates of one vector and a sixth are near-duplicates of another."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(count, 32)) * rng.uniform(0.05, 0.3, (count, 1))
    matrix[1::6], matrix[2::6] = matrix[0], matrix[3] + rng.normal(
        0, 0.01, matrix[2::6].shape
    )
    return list(enumerate(matrix.tolist()))


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def test_graph_search_meets_recall_target_on_sample_data(spark, data_root):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, f"{data_root}/sf0.1", "embeddings")
    )
    assert (
        recall(
            collect_sorted_rows(
                queries.approximate_neighbours(spark, f"{data_root}/sf0.1")
            ),
            find_neighbors_brute_force(rows),
        )
        >= 0.97
    )


def test_graph_search_meets_recall_target_with_duplicates_and_varying_norms(spark):
    rows = make_skewed_vectors(6000)
    vectors_df = make_df(spark, VECTOR_SCHEMA, rows)
    index = build_graph_index(vectors_df, shard_rows=2000)
    neighbors_df = search_graph_index(
        index, vectors_df.filter("vec_id % 20 = 0"), block_rows=100
    )
    assert (
        recall(collect_sorted_rows(neighbors_df), find_neighbors_brute_force(rows))
        >= 0.95
    )


@pytest.mark.parametrize("count", [1, 2, 6])
def test_small_graph_returns_all_valid_candidates(spark, count):
    vectors = {
        0: [1.0, 2.0],
        20: [1.0, 2.0],
        3: [1.0, 2.0],
        40: [-1e100],
        5: [0.0, 0.0, 3.0],
        6: [1e-300],
    }
    rows = list(vectors.items())[:count]
    zero_vector_rows = [(60, [0.0, 0.0]), (80, [])]
    vectors_df = with_conflicting_columns(
        make_df(
            spark,
            VECTOR_SCHEMA,
            [*rows, rows[0], *zero_vector_rows, *INVALID_VECTOR_ROWS],
        ),
        "score",
    )
    assert collect_sorted_rows(
        search_graph_index(
            build_graph_index(vectors_df), vectors_df.filter("vec_id % 20 = 0")
        )
    ) == find_neighbors_brute_force(rows)


def test_robust_prune_drops_candidates_close_to_selected_neighbor():
    angles = np.array([0.0, 0.3, 0.35, -0.6])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    candidates = np.array([[3, 2, -1, 1]])
    assert robust_prune(points, np.array([0]), candidates, 3, alpha=1.2).tolist() == [
        [1, 3, -1]
    ]
    assert robust_prune(points, np.array([0]), candidates, 3, alpha=10).tolist() == [
        [1, 2, 3]
    ]


@pytest.mark.parametrize(
    ("count", "bits", "shard_rows"), [(1500, 6, 400), (600, 1, 10_000), (12, 4, 2)]
)
def test_approximation_file_search_matches_brute_force(spark, count, bits, shard_rows):
    rows = [
        *make_skewed_vectors(count),
        (2000, [0.0] * 32),
        (2020, []),
        (2040, [3e7 + 0.02, -1.0]),
        (2041, [3e7 + 0.02]),
    ]
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [*rows, rows[0], (2060, [1e30]), *INVALID_VECTOR_ROWS]
    )
    quantized_df = quantize(with_conflicting_columns(vectors_df, "score", "rank"))
    index = build_approximation_file(quantized_df, bits, shard_rows)
    neighbors_df = search_approximation_file(
        index, quantized_df.filter("vec_id % 20 = 0"), block_rows=30
    )
    assert collect_sorted_rows(neighbors_df) == find_neighbors_brute_force(
        [(vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in rows]
    )


def test_score_bounds_avoid_most_full_vector_reads():
    class ReadTracker(list):
        def __getitem__(self, indices):
            self.extend(indices)
            return vectors[indices]

    vectors = np.random.default_rng(1).normal(0, 8, (5000, 32)).astype(np.int64)
    reads = ReadTracker()
    cells, cell_bounds = assign_cells(vectors, 6)
    lower, upper = (np.take_along_axis(bound, cells, axis=0) for bound in cell_bounds)
    assert (lower <= vectors).all() and (vectors <= upper).all()
    query = vectors[0]
    estimates_and_margins = (lower + upper) @ query / 2, (upper - lower) @ np.abs(
        query
    ) / 2
    assert (
        rerank_top_k(query, reads, np.arange(5000), *estimates_and_margins, 10)[
            1
        ].tolist()
        == sorted(vectors @ query)[:-11:-1]
    )
    assert len(reads) < 150
