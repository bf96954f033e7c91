import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from plyflow.llm.components import connected_components
from plyflow.llm.minhash import MinHash
from plyflow.llm.near_duplicates import group_near_duplicates
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_repetitive_corpus,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows


def brute_force_duplicate_groups(rows: list[tuple], shingle_words: int) -> list[tuple]:
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[start : start + shingle_words])
                    for start in range(max(1, len(words) - shingle_words + 1))
                }
                - {()},
            )
        )
    component_ids = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        if 100 * len(left & right) >= 80 * len(left | right):
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                node: min_label if label == max_label else label
                for node, label in component_ids.items()
            }
    return [
        (doc_id, len(shingles), component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    ]


def numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.mark.parametrize(("length", "chunk_members"), [(2, 256), (2, 4), (5, 4)])
def test_duplicate_groups_match_brute_force(spark, length, chunk_members):
    rows = generate_repetitive_corpus(seed=length)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "component_id"
    )
    result_rows = group_near_duplicates(
        docs_df, MinHash(length), chunk_members
    ).collect()
    actual = [
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in result_rows
    ]
    assert Counter(actual) == Counter(brute_force_duplicate_groups(rows, length))
    assert_input_columns_preserved(result_rows)


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    rows = [(9 - step, numbered_words(10 * step, 90)) for step in range(6)] + [
        (20, numbered_words(61, 90))
    ]
    grouped_df = group_near_duplicates(
        create_documents_df(spark, rows), MinHash(shingle_words=1)
    )
    assert collect_sorted_rows(grouped_df, "doc_id", "component_id") == [
        *((doc_id, 4) for doc_id in range(4, 10)),
        (20, 20),
    ]


def measure_candidate_recall(minhash: MinHash, num_words: int, shift: int) -> float:
    """Return the fraction of text pairs that share an LSH band and pass pruning.

    Each text has ``num_words`` words, ``shift`` of which are absent from the other text in its pair.
    """
    texts = [
        numbered_words(1000 * pair + offset, num_words).encode()
        for pair in range(1000)
        for offset in (0, shift)
    ]
    signatures = minhash.sign(texts)[1]
    candidate_pairs = [
        pair
        for pair in np.arange(2000).reshape(-1, 2)
        if minhash.share_band(signatures[pair])[0, 1]
    ]
    return len(minhash.survivors(signatures, np.array(candidate_pairs))) / 1000


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    assert measure_candidate_recall(MinHash(shingle_words=1), 90, 10) == 1
    assert measure_candidate_recall(MinHash(shingle_words=1), 90, 30) < 0.01


def test_recall_reflects_configured_miss_probability():
    assert (
        0.85
        <= measure_candidate_recall(
            MinHash(shingle_words=1, miss_probability=0.1), 90, 10
        )
        < 1
    )


def test_connected_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    actual = collect_sorted_rows(
        connected_components(make_df(spark, "one long, other long", edges))
    )
    assert actual == [
        *((node, 0) for node in range(1, 100)),
        *((node, 500) for node in [*range(501, 600), 900]),
    ]
