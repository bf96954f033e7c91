"""Co-locate potentially duplicated passages in the same task, where a matcher finds the actual overlaps.

A *window* is a fixed-length sequence of units (bytes or words). Its *anchor* (minimizer) is the smallest hash among its
shorter n-grams, so identical windows have the same anchor and adjacent windows usually share one. The *owner* of an
anchor is the first block of the first document that contains it.

1. Each batch of documents emits its distinct anchors and receives the owners of those found in multiple documents.
   Windows with any other anchor are unique and are filtered out.
2. Consecutive windows with the same owner are extracted as one *passage*. Passages are sharded by owner, so all
   occurrences of a window land in one shard, where the matcher runs.
3. A skewed owner (one with too many passages) is salted across several shards, and its own passages are replicated to
   each. Anything left unmatched there goes through steps 1 and 2 again with whole windows as anchors. An owner then
   contains the first occurrence of each of its windows, so each of its shards can be matched independently.

No task holds more than a batch, a shard or one document, regardless of how many documents share a passage.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    greatest,
    least,
    length,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from plyflow.llm.frames import (
    enrich_from_lookup,
    document_key,
    replicate_rows,
    group_count,
    group_evenly,
    keyed_texts,
    materialize,
    materialize_with_metrics,
)
from plyflow.llm.units import Units, doubling_steps, run_hashes, mix64, find_true_runs
from plyflow.llm.workers import (
    flatten,
    build_list_array,
    prepare_workers,
    batch_by_size,
)

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_OCCURRENCE_SCHEMA = "bucket int, batch int, anchor array<long>, doc_id array<long>, block array<int>, shared array<boolean>"
_OWNER_SCHEMA = "batch int, anchor array<long>, owner array<long>"
_PASSAGE_SCHEMA = "owner long, owned boolean, doc_id long, variant long, start long, size long, data binary"
_MATCH_RESULT_SCHEMA = "doc_id long, variant long, start long, end long, data binary"
# Memory cost of one anchor in a task, in equivalent bytes of text.
_ANCHOR_BYTES = 16


class _Segments(NamedTuple):
    """Runs of consecutive windows with the same anchor. ``first`` and ``stop`` bound their start offsets in ``Units``."""

    anchor: np.ndarray
    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    start_in_document: np.ndarray


@dataclass(frozen=True)
class OverlapSearch:
    """Finds the windows of ``window`` units that also occur in a document with a smaller id.

    ``matcher(units, doc_ids, window)`` receives a shard's passages in id order and returns a mask of the units at which
    such a window starts. The other settings only tune performance and never change the result.
    """

    units: Callable[[list[bytes]], Units]
    matcher: Callable[[Units, np.ndarray, int], np.ndarray]
    window: int
    anchor: int
    shard_units: int
    batch_bytes: int

    def __post_init__(self):
        if self.window < 2 or not 1 <= self.anchor <= self.window:
            raise ValueError(
                "A repeat must be at least two units long, and no shorter than its anchor"
            )

    @property
    def block_units(self) -> int:
        return max(1, self.shard_units // 16)

    def with_spans(self, documents: DataFrame, column: str) -> DataFrame:
        """Add an array column of the ``(start, end)`` unit ranges covered by duplicate windows. Ranges may overlap."""
        prepare_workers(documents.sparkSession)
        texts = (
            keyed_texts(documents, "data")
            .filter(col("doc_id").isNotNull())
            .withColumn("start", lit(0))
        )
        results, unresolved_bytes = self._search(
            texts, texts.agg(F.sum(length("data"))).first()[0]
        )
        if unresolved_bytes:
            unresolved = results.filter(col("data").isNotNull()).select(texts.columns)
            results = results.union(
                replace(self, anchor=self.window)._search(unresolved, unresolved_bytes)[
                    0
                ]
            )
        duplicates = results.filter(col("data").isNull())
        spans = duplicates.groupBy("doc_id", "variant").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        # The spans grow with the corpus, so they are never broadcast and the plan is the same at every size.
        return enrich_from_lookup(
            documents,
            spans.hint("merge"),
            document_key(),
            lambda lookup: {column: lookup["spans"]},
        )

    def _search(
        self, texts: DataFrame, load: int | None
    ) -> tuple[DataFrame, int | None]:
        """Return duplicate ranges (null ``data``) and unresolved ones (with ``data``), plus the latter's cost in bytes."""
        spark = texts.sparkSession
        n_batches = group_count(spark, load, self.batch_bytes)
        batch_id = pmod(xxhash64("doc_id", "variant", "start"), n_batches).cast("int")
        batched = group_evenly(texts.withColumn("batch", batch_id), "batch")
        occurrences = batched.applyInArrow(
            lambda batch: self._report_anchors(batch, n_batches), _OCCURRENCE_SCHEMA
        )
        owners = group_evenly(occurrences, "bucket").applyInArrow(
            _assign_anchor_owners, _OWNER_SCHEMA
        )
        passages, metrics = materialize_with_metrics(
            batched.cogroup(group_evenly(owners, "batch")).applyInArrow(
                lambda batch, known: self._cut_passages(batch, known), _PASSAGE_SCHEMA
            ),
            units=F.sum("size"),
        )
        shards = self._deal(passages, metrics["units"] or 0)
        n_windows = col("end") - col("start") - self.window + 1
        results, metrics = materialize_with_metrics(
            shards.groupBy("shard").applyInArrow(
                lambda shard: self._match(shard), _MATCH_RESULT_SCHEMA
            ),
            unsettled=F.sum(length("data") + _ANCHOR_BYTES * n_windows),
        )
        return results, metrics["unsettled"]

    def _deal(self, passages: DataFrame, total_units: int) -> DataFrame:
        """Assign each passage a ``shard``, flagging as ``partial`` those not co-located with all their owner's passages."""
        parts = col("parts")
        part = col("part")
        owned = col("owned")
        n_shards = group_count(passages.sparkSession, total_units, self.shard_units)
        # Size each part like an average shard, or larger if the owner's replicated passages would take up much of it.
        target_units = greatest(
            lit(total_units / n_shards), 4 * F.sum(when(owned, col("size")))
        )
        part_units = least(target_units, lit(self.shard_units / 2))
        part_counts = passages.groupBy("owner").agg(
            ceil(F.sum("size") / part_units).alias("parts")
        )
        skewed_owners = materialize(part_counts.filter(parts > 1))
        salt = when(~owned, pmod(xxhash64("doc_id", "variant", "start"), parts))
        salted = passages.join(skewed_owners, "owner", "left").withColumn(
            "part", coalesce(salt, lit(0))
        )
        replicated = replicate_rows(
            passages.filter(owned).join(skewed_owners, "owner"), parts, "part"
        ).filter(part > 0)
        return (
            salted.unionByName(replicated)
            .withColumn("shard", (pmod("owner", n_shards) + part) % n_shards)
            .withColumn("partial", parts.isNotNull() & (~owned | (part == 0)))
            .select("shard", "partial", "doc_id", "variant", "start", "data")
        )

    def _segments(self, batch: pa.Table) -> Iterator[tuple[Units, _Segments]]:
        base_offsets = batch["start"].to_numpy()
        row_offset = 0
        for texts in batch_by_size(text.as_py() for text in batch["data"]):
            units = self.units(texts)
            min_hashes = run_hashes(units.codes(), self.anchor)
            for step in doubling_steps(self.window - self.anchor + 1):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            stops = np.maximum(units.offsets[:-1], units.offsets[1:] - self.window + 1)
            is_boundary = np.zeros(units.offsets[-1] + 1, bool)
            is_boundary[1 : len(min_hashes)] = min_hashes[1:] != min_hashes[:-1]
            is_boundary[units.offsets] = is_boundary[stops] = is_boundary[
                :: self.block_units
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            text_index = units.text_at(boundaries[:-1])
            has_full_window = boundaries[:-1] < stops[text_index]
            text_index = text_index[has_full_window]
            first = boundaries[:-1][has_full_window]
            stop = boundaries[1:][has_full_window]
            start = (
                base_offsets[row_offset + text_index]
                + first
                - units.offsets[text_index]
            )
            yield units, _Segments(
                mix64(min_hashes[first]).view(np.int64),
                row_offset + text_index,
                first,
                stop,
                start,
            )
            row_offset += len(texts)

    def _report_anchors(self, batch: pa.Table, n_buckets: int) -> pa.Table:
        """Return a batch's distinct anchors and their first occurrences, as one row per anchor bucket."""
        occurrences = [
            (segments.anchor, segments.row, segments.start_in_document)
            for _, segments in self._segments(batch)
        ]
        anchor, row, start = map(np.concatenate, zip(*occurrences))
        doc_id = batch["doc_id"].to_numpy()[row]
        block = (start // self.block_units).astype(np.int32)
        first, shared = _find_first_occurrences(
            anchor, doc_id, block, np.zeros(len(anchor), bool)
        )
        distinct_indices = np.flatnonzero(first == np.arange(len(first)))
        bucket, list_columns = _group_by_key(
            anchor[distinct_indices] % n_buckets,
            distinct_indices,
            anchor=anchor,
            doc_id=doc_id,
            block=block,
            shared=shared,
        )
        return pa.table(
            {
                "bucket": bucket,
                "batch": pa.repeat(batch["batch"][0], len(bucket)),
                **list_columns,
            }
        )

    def _cut_passages(self, batch: pa.Table, known: pa.Table) -> pa.Table:
        anchors = flatten(known["anchor"])[0]
        owners = flatten(known["owner"])[0]
        order = np.argsort(anchors)
        anchors, owners = anchors[order], owners[order]
        doc_ids = batch["doc_id"].to_numpy()
        variants = batch["variant"].to_numpy()
        tables = []
        for units, segments in self._segments(batch):
            anchor_index = np.searchsorted(anchors, segments.anchor)
            shared = np.flatnonzero(anchor_index < len(anchors))
            shared = shared[anchors[anchor_index[shared]] == segments.anchor[shared]]
            _, row, first, stop, start = (values[shared] for values in segments)
            owner = owners[anchor_index[shared]]
            source_block = _block_key(doc_ids[row], start // self.block_units)
            starts_passage = (
                _change_mask(owner)
                | _change_mask(source_block)
                | (first != np.roll(stop, 1))
            )
            first = first[starts_passage]
            end = stop[np.roll(starts_passage, -1)] + self.window - 1
            passages = {
                "owner": owner[starts_passage],
                "owned": (owner == source_block)[starts_passage],
                "doc_id": doc_ids[row[starts_passage]],
                "variant": variants[row[starts_passage]],
                "start": start[starts_passage],
                "size": end - first,
                "data": pa.array(
                    map(units.cut, first.tolist(), end.tolist()), pa.binary()
                ),
            }
            tables.append(pa.table(passages))
        return pa.concat_tables(tables).combine_chunks()

    def _match(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("doc_id")
        units = self.units(shard["data"].to_pylist())
        doc_ids = shard["doc_id"].to_numpy()
        is_duplicate = self.matcher(units, doc_ids, self.window)
        is_unresolved = (
            units.spread(shard["partial"].to_numpy())
            & units.begins_run(self.window)
            & ~is_duplicate
        )
        first, stop = map(
            np.concatenate,
            zip(find_true_runs(is_duplicate), find_true_runs(is_unresolved)),
        )
        text_index = units.text_at(first)
        end = stop + self.window - 1
        shift = shard["start"].to_numpy()[text_index] - units.offsets[text_index]
        data = [
            units.cut(*bounds) if is_unresolved[bounds[0]] else None
            for bounds in zip(first.tolist(), end.tolist())
        ]
        return pa.table(
            {
                "doc_id": doc_ids[text_index],
                "variant": shard["variant"].to_numpy()[text_index],
                "start": first + shift,
                "end": end + shift,
                "data": pa.array(data, pa.binary()),
            }
        )


def merge_spans(spans: list[dict] | None) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted((span["start"], span["end"]) for span in spans or ()):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _assign_anchor_owners(bucket: pa.Table) -> pa.Table:
    """Return the owners of this bucket's anchors that occur in multiple documents, grouped by batch."""
    anchor, lengths = flatten(bucket["anchor"])
    doc_id, block, shared = (
        flatten(bucket[name])[0] for name in ("doc_id", "block", "shared")
    )
    first, shared = _find_first_occurrences(anchor, doc_id, block, shared)
    batch = np.repeat(bucket["batch"].to_numpy(), lengths)
    shared_indices = np.flatnonzero(shared)
    batch, list_columns = _group_by_key(
        batch[shared_indices],
        shared_indices,
        anchor=anchor,
        owner=_block_key(doc_id, block)[first],
    )
    return pa.table({"batch": batch, **list_columns})


def _find_first_occurrences(
    anchor: np.ndarray, doc_id: np.ndarray, block: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each row, return the index of its anchor's first occurrence and whether multiple documents share the anchor."""
    order = np.argsort(anchor)
    starts_group = _change_mask(anchor[order])
    duplicate_indices = order[~(starts_group & np.roll(starts_group, -1))]
    duplicate_indices = duplicate_indices[
        np.lexsort(
            (
                block[duplicate_indices],
                doc_id[duplicate_indices],
                anchor[duplicate_indices],
            )
        )
    ]
    starts_group = _change_mask(anchor[duplicate_indices])
    first = np.arange(len(anchor))
    first[duplicate_indices] = duplicate_indices[starts_group][
        np.cumsum(starts_group) - 1
    ]
    in_multiple_docs = np.zeros(len(anchor), bool)
    in_multiple_docs[first[shared | (doc_id != doc_id[first])]] = True
    return first, in_multiple_docs[first]


def _group_by_key(
    keys: np.ndarray, row_indices: np.ndarray, **columns: np.ndarray
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return the distinct keys and each column as one list per key, which is far cheaper to shuffle than separate rows."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(_change_mask(keys[order]))
    offsets, row_indices = np.append(starts, len(keys)), row_indices[order]
    return keys[order[starts]].astype(np.int32), {
        name: build_list_array(values[row_indices], offsets)
        for name, values in columns.items()
    }


def _change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def _block_key(doc_id: np.ndarray, block: np.ndarray) -> np.ndarray:
    return mix64(mix64(doc_id) + block.astype(np.uint64)).view(np.int64)
