"""Byte-level substring deduplication using suffix arrays and longest previous factors (Crochemore and Ilie, 2008).

Among the suffixes of earlier documents, a suffix shares its longest common prefix (LCP) with one of its two nearest
neighbors in sorted order. These are its previous and next smaller positions, and the longer of the two matches is its
longest previous factor.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from plyflow.llm.frames import text_bytes, with_struct_fields
from plyflow.llm.overlaps import SPANS_TYPE, OverlapSearch, merge_spans
from plyflow.llm.units import Bytes, doubling_steps, sliding_int64_view

_RESULT_TYPE = pa.struct(
    {
        "n_bytes": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": SPANS_TYPE,
        "kept": pa.binary(),
    }
)
_POWERS_OF_256 = np.array([1 << 8 * exponent for exponent in range(8)], np.uint64)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 1 << 18,
    batch_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal ``(start, end)`` byte ranges) and ``kept``, overwriting
    existing columns with those names. ``kept`` is binary because a span may split a multi-byte character. Duplicates
    are detected on the original input and never cross document boundaries. ``shard_bytes`` and ``batch_bytes`` control
    the amount of work per task.

    Returns one row per input row. Null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Very long texts are matched in blocks, but a task
    still needs about 30 times the text size in memory. Empty input produces empty output.
    """
    search = OverlapSearch(
        Bytes,
        _find_repeated_substrings,
        min_bytes,
        min_bytes // 2,
        shard_bytes,
        batch_bytes,
    )
    result_col = arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))(
        text_bytes(), "removed_spans"
    )
    return with_struct_fields(
        search.with_spans(documents, "removed_spans"), result_col, _RESULT_TYPE.names
    )


def longest_previous_factors(
    texts: Bytes, doc_ids: np.ndarray, depth: int
) -> np.ndarray:
    """Return the length of each position's longest match in a text with a smaller id, capped at ``depth`` bytes.

    Only positions with at least ``depth`` bytes left in their text are considered, so matches never cross texts.
    """
    factors = np.zeros(len(texts.data), np.int32)
    suffix_array, lcp = _sort_suffixes(
        texts.data, np.flatnonzero(texts.begins_run(depth)), depth
    )
    # All positions in a document share one rank, so "smaller" means "in an earlier document".
    doc_ranks = texts.spread(
        np.unique(doc_ids, return_inverse=True)[1].astype(np.int32)
    )[suffix_array]
    previous_lcp = _match_with_previous_smaller(doc_ranks, lcp)
    next_lcp = _match_with_previous_smaller(doc_ranks[::-1], np.roll(lcp, -1)[::-1])[
        ::-1
    ]
    factors[suffix_array] = np.maximum(previous_lcp, next_lcp)
    return factors


def _find_repeated_substrings(
    texts: Bytes, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    return longest_previous_factors(texts, doc_ids, length) >= length


def _sort_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes using prefix doubling, and return the suffix and LCP arrays."""
    width = min(depth, 8)
    prefixes = sliding_int64_view(data + bytes(depth + 8), ">u8") >> np.uint64(
        64 - 8 * width
    )
    keys, levels = prefixes, []
    for step in doubling_steps(depth, width):
        ranks = np.unique(keys, return_inverse=True)[1]
        levels.append((width, ranks))
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        width += step
    suffix_array = starts[np.argsort(keys[starts])]

    lcp = np.full(len(suffix_array), depth, np.int32)
    lcp[:1] = 0
    boundaries = np.flatnonzero(np.diff(keys[suffix_array])) + 1
    left = suffix_array[boundaries - 1]
    right = suffix_array[boundaries]
    lengths = np.zeros(len(boundaries), np.int64)
    for width, ranks in reversed(levels):
        lengths += width * (ranks[left + lengths] == ranks[right + lengths])
    unmatched_bytes = np.searchsorted(
        _POWERS_OF_256, prefixes[left + lengths] ^ prefixes[right + lengths], "right"
    )
    lcp[boundaries] = lengths + min(depth, 8) - unmatched_bytes
    return suffix_array, lcp


def _match_with_previous_smaller(doc_ranks: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix of smaller document rank, using pointer jumping."""
    previous = np.arange(len(doc_ranks)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths)
    while len(
        active := active[
            (doc_ranks[previous[active]] >= doc_ranks[active])
            & (match_lengths[active] > 0)
        ]
    ):
        skipped = previous[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        previous[active] = previous[skipped]
    return match_lengths


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    results = []
    for text, spans in zip(texts.to_pylist(), map(merge_spans, found.to_pylist())):
        boundaries = [0, *(offset for span in spans for offset in span), len(text)]
        cleaned_text = b"".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        )
        results.append((len(text), len(text) - len(cleaned_text), spans, cleaned_text))
    return pa.array(results, _RESULT_TYPE)
