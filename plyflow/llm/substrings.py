"""Passage-level deduplication using relative Lempel-Ziv parsing (Kuruppu, Puglisi and Zobel, 2010).

Each document is greedily factorized against the blocks of all earlier documents. A block is skipped only if it
provably shares no long factor with the document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import from_arrow_type

from plyflow.llm.frames import text_bytes, with_struct_fields
from plyflow.llm.overlaps import SPANS_TYPE, OverlapSearch, merge_spans
from plyflow.llm.units import Words, run_hashes, mix64
from plyflow.llm.workers import batch_by_size

_RESULT_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": SPANS_TYPE,
        "kept_text": pa.binary(),
    }
)


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = 1 << 18,
    batch_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Adds ``n_words``, ``n_removed``, ``removed_spans``
    (maximal ``(start, end)`` word ranges) and ``kept_text``, overwriting existing columns with those names. Each span
    is removed with its trailing whitespace; all other whitespace is preserved. Duplicates are detected on the original
    input, before any removal. ``shard_words`` and ``batch_bytes`` control the amount of work per task.

    Returns one row per input row. Null text is treated as empty. Rows with the same id are not deduplicated against
    each other, and rows with a null id are excluded from matching. Very long texts are parsed in blocks, but a task
    still needs about 15 times the text size in memory. Empty input produces empty output.
    """
    search = OverlapSearch(
        Words,
        _find_repeated_runs,
        min_words,
        max(1, min_words // 4),
        shard_words,
        batch_bytes,
    )
    result_col = arrow_udf(_remove_spans, from_arrow_type(_RESULT_TYPE))(
        text_bytes(), "removed_spans"
    )
    cleaned_df = with_struct_fields(
        search.with_spans(documents, "removed_spans"), result_col, _RESULT_TYPE.names
    )
    return cleaned_df.withColumn("kept_text", col("kept_text").cast("string"))


class ReferenceIndex:
    """Index of word blocks in ``doc_id`` order, keyed by n-grams of ``min_words`` words to look up earlier matches."""

    def __init__(self, blocks: Words, doc_ids: np.ndarray, min_words: int):
        self.min_words = min_words
        self.words = (
            pa.array(blocks.data.split(), pa.binary())
            .dictionary_encode()
            .indices.to_numpy()
        )
        self.doc_ids = blocks.spread(doc_ids)
        self.block_ends = blocks.spread(blocks.offsets[1:])
        starts = np.flatnonzero(blocks.begins_run(min_words))
        self.seeds = run_hashes(mix64(self.words), min_words)
        self.entries = starts[np.argsort(self.seeds[starts], kind="stable")]
        self.entry_seeds = self.seeds[self.entries]

    def long_factors(self) -> Iterator[tuple[int, int]]:
        """Parse all blocks left to right, yielding ``(start, length)`` for factors of at least ``min_words`` words.

        Positions with no earlier index entry are literals. A purely greedy parse would resume at the end of a factor
        and miss a match in another reference block that starts just before that boundary. N-grams that cross the
        boundary are therefore looked up first, so consecutive factors may overlap.
        """
        first_occurrences = self.entries[
            np.searchsorted(self.entry_seeds, self.entry_seeds)
        ]
        candidate_starts = np.sort(
            self.entries[self.doc_ids[first_occurrences] < self.doc_ids[self.entries]]
        )
        i = 0
        while i < len(candidate_starts):
            start = int(candidate_starts[i])
            if length := self._factor_at(start):
                yield start, length
            next_start = start + length - self.min_words + 1
            i = max(i + 1, candidate_starts.searchsorted(next_start))

    def _factor_at(self, start: int) -> int:
        """Return the match length against the earliest reference containing the n-gram at ``start``, or 0 if none."""
        for source in self.entries[self.entry_seeds.searchsorted(self.seeds[start]) :]:
            if (
                self.seeds[source] != self.seeds[start]
                or self.doc_ids[source] >= self.doc_ids[start]
            ):
                break
            max_length = min(
                self.block_ends[start] - start, self.block_ends[source] - source
            )
            mismatches = (
                self.words[start : start + max_length]
                != self.words[source : source + max_length]
            )
            length = int(mismatches.argmax() if mismatches.any() else max_length)
            if length >= self.min_words:
                return length
        return 0


def _find_repeated_runs(
    blocks: Words, doc_ids: np.ndarray, min_words: int
) -> np.ndarray:
    is_repeated = np.zeros(blocks.offsets[-1], bool)
    for start, length in ReferenceIndex(blocks, doc_ids, min_words).long_factors():
        is_repeated[start : start + length - min_words + 1] = True
    return is_repeated


def _remove_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    results = []
    spans_per_text = map(merge_spans, found.to_pylist())
    for batch in batch_by_size(texts.to_pylist()):
        words = Words(batch)
        for i, (text, spans) in enumerate(zip(batch, spans_per_text)):
            starts = words.starts[words.offsets[i] : words.offsets[i + 1]]
            if spans:
                byte_offsets = np.append(starts - words.text_starts[i], len(text))
                boundaries = [0, *byte_offsets[np.ravel(spans)], len(text)]
                text = b"".join(
                    text[start:end]
                    for start, end in zip(boundaries[::2], boundaries[1::2])
                )
            results.append(
                (len(starts), sum(end - start for start, end in spans), spans, text)
            )
    return pa.array(results, _RESULT_TYPE)
