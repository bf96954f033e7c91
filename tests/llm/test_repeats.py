"""Test byte-level and word-level substring deduplication against a brute-force index of all windows."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plyflow.llm import queries, substrings, suffix_arrays
from plyflow.llm.overlaps import OverlapSearch
from plyflow.llm.substrings import ReferenceIndex, remove_repeated_passages
from plyflow.llm.suffix_arrays import longest_previous_factors, remove_repeated_bytes
from plyflow.llm.units import Bytes, Words, find_true_runs
from tests.llm.corpora import (
    assert_input_columns_preserved,
    create_documents_df,
    generate_repetitive_corpus,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def remove_repeats_brute_force(rows: list[tuple], split_fn, window: int) -> list[tuple]:
    """Return the document ID, unit count, removed spans and remaining units (bytes or words) for each row."""
    split_rows = [(doc_id, split_fn((text or "").encode())) for doc_id, text in rows]
    min_doc_id_by_window = {}
    for doc_id, units in sorted(
        (row for row in split_rows if row[0] is not None), reverse=True
    ):
        min_doc_id_by_window.update(
            (units[start : start + window], doc_id)
            for start in range(len(units) - window + 1)
        )
    results = []
    for doc_id, units in split_rows:
        removed_mask = np.zeros(len(units), bool)
        for start in range(len(units) - window + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[units[start : start + window]] < doc_id
            ):
                removed_mask[start : start + window] = True
        remaining_units = type(units)(
            unit
            for unit, is_removed in zip(units, removed_mask.tolist())
            if not is_removed
        )
        results.append(
            (
                doc_id,
                len(units),
                tuple(zip(*find_true_runs(removed_mask))),
                remaining_units,
            )
        )
    return results


def words_of(text: bytes) -> tuple:
    return tuple(text.split())


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 1500, "batch_bytes": 9000}], ids=["whole", "split"]
)
def test_byte_dedup_matches_brute_force(spark, sizes):
    rows = generate_repetitive_corpus()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept", "removed_spans", "N_BYTES"
    )
    result_rows = remove_repeated_bytes(docs_df, **sizes).collect()
    actual = [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed_spans)), row.kept)
        for row in result_rows
    ]
    assert Counter(actual) == Counter(remove_repeats_brute_force(rows, bytes, 50))
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in result_rows)
    assert_input_columns_preserved(result_rows)


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_words": 400, "batch_bytes": 9000}], ids=["whole", "split"]
)
def test_passage_dedup_matches_brute_force(spark, sizes):
    rows = generate_repetitive_corpus()
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "kept_text", "removed_spans", "n_words"
    )
    result_rows = remove_repeated_passages(docs_df, **sizes).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.removed_spans)),
            words_of(row.kept_text.encode()),
        )
        for row in result_rows
    ]
    assert Counter(actual) == Counter(remove_repeats_brute_force(rows, words_of, 50))
    assert all(
        row.kept_text == (row.text or "") for row in result_rows if not row.n_removed
    )
    assert_input_columns_preserved(result_rows)


def test_passage_dedup_preserves_unrelated_whitespace(spark):
    deduped_df = remove_repeated_passages(
        create_documents_df(spark, [(1, "a b c"), (2, " x\n\na  b c\ty \n")]),
        min_words=3,
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "kept_text") == [
        (1, "a b c"),
        (2, " x\n\ny \n"),
    ]


def test_passage_shared_by_all_documents_does_not_skew_shards(spark):
    passage = "a line that every single document here repeats word for word, to the end"
    rows = [
        (doc_id, f"{doc_id * 7919} {passage} {doc_id * 104729}")
        for doc_id in range(2000)
    ]

    def match_with_size_check(texts, doc_ids, window):
        assert len(texts.data) < 20_000
        return suffix_arrays.longest_previous_factors(texts, doc_ids, window) >= window

    search = OverlapSearch(
        Bytes,
        match_with_size_check,
        window=50,
        anchor=25,
        shard_units=4000,
        batch_bytes=100_000,
    )
    assert collect_sorted_rows(
        search.with_spans(create_documents_df(spark, rows), "spans").filter(
            "spans IS NULL"
        ),
        "doc_id",
    ) == [(0,)]


def test_suffix_array_dedup_matches_brute_force_on_sample_data(spark, data_root):
    rows = collect_sorted_rows(
        queries.read_corpus_table(spark, f"{data_root}/sf0.001", "documents"),
        "doc_id",
        "text",
    )
    assert collect_sorted_rows(
        queries.suffix_array_dedup(spark, f"{data_root}/sf0.001")
    ) == [
        (
            doc_id,
            num_bytes,
            num_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, num_bytes, spans, remaining_bytes in remove_repeats_brute_force(
            rows, bytes, 50
        )
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.text("aaab\0", max_size=60)), min_size=1),
    st.integers(2, 40),
)
def test_longest_previous_factors_match_brute_force(rows, depth):
    rows = sorted(rows)
    suffixes = [
        (doc_id, text[start : start + depth])
        for doc_id, text in rows
        for start in range(len(text))
    ]
    full_depth_suffixes = [suffix for suffix in suffixes if len(suffix[1]) == depth]
    expected = [
        max(
            (
                len(os.path.commonprefix([suffix, other_suffix]))
                for other_id, other_suffix in full_depth_suffixes
                if other_id < doc_id
            ),
            default=0,
        )
        * (len(suffix) == depth)
        for doc_id, suffix in suffixes
    ]
    texts = Bytes([text.encode() for _, text in rows])
    doc_ids = np.array([doc_id for doc_id, _ in rows])
    assert longest_previous_factors(texts, doc_ids, depth).tolist() == expected


def test_finds_repeat_across_factor_boundary():
    blocks = Words([b"a b c d", b"c d e", b"a b c d e f"])
    assert list(ReferenceIndex(blocks, np.arange(3), 3).long_factors()) == [
        (7, 4),
        (9, 3),
    ]


def test_seed_hash_collisions_do_not_affect_factors(monkeypatch):
    monkeypatch.setattr(
        substrings, "run_hashes", lambda codes, length: np.zeros(len(codes), np.uint64)
    )
    blocks = Words([b"x y z", b"a b c", b"q a b c"])
    assert list(ReferenceIndex(blocks, np.arange(3), 3).long_factors()) == [(7, 3)]


@settings(max_examples=100, deadline=None, database=None)
@given(
    st.lists(
        st.text("aaaaaaaaaaaabé\0 \t\x0b\x1c", max_size=120).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_word_codes_map_one_to_one_to_distinct_words(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert [
        words.cut(index, index + 1) for index in range(words.offsets[-1])
    ] == expected
    assert (
        len(set(zip(words.codes(), expected)))
        == len(set(words.codes()))
        == len(set(expected))
    )
