"""Near-duplicate detection with MinHash LSH over word shingles.

1. Documents with identical words are linked directly, and only the one with the smallest id is processed further.
2. The smallest id in each LSH bucket is its *leader*. Buckets with the same leader are merged into a *group*, so that
   near duplicates are compared once instead of once per band.
3. Groups are split into *tiles* of bounded size. Within a tile, candidate pairs (members that share a band) are
   compared by signature, a batch of hashes at a time, and pruned as soon as they are too unlikely to meet the threshold.
4. The remaining candidates are joined to their texts and verified on their full shingle sets. Pairs that are already
   connected are skipped, so a tile of n near duplicates produces n - 1 edges.
5. In a group with several tiles, each tile first holds the leader and one chunk of members, which connects nearly all
   true duplicates. A second pass compares only the members outside the group's largest component with the other chunks.

Every candidate pair is therefore either compared or already connected, and the cost of a very large group of
duplicates is linear in its size. The only more expensive case is many documents that share bands without being
connected: their signatures must all be compared, though never in a single task.
"""

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import cache, partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from plyflow.llm.components import connected_components
from plyflow.llm.frames import (
    enrich_from_lookup,
    document_key,
    replicate_rows,
    keyed_texts,
    materialize,
    materialize_with_metrics,
)
from plyflow.llm.minhash import MinHash, shingle_set
from plyflow.llm.workers import map_rows, map_small_groups, batch_by_size

_SKETCH_SCHEMA = "doc_id long, variant long, n_bytes long, n_shingles long, content binary, signature binary"
_DOCUMENT_KEY = ["doc_id", "variant"]
_TILE_KEY = ["leader", "row", "column"]
_CANDIDATE_SCHEMA = "leader long, row long, column long, doc_id long, variant long, component long, seat int, partners array<int>"


def group_near_duplicates(
    documents: DataFrame,
    minhash: MinHash | None = None,
    chunk_members: int = 256,
    chunk_bytes: int = 1 << 20,
) -> DataFrame:
    """Link documents whose shingle sets meet the Jaccard similarity threshold, and label the connected components.

    ``minhash`` sets the shingle length, threshold and false negative probability: five words, 0.8 and one in a million
    by default. Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the component) and ``kept`` (whether
    that is the document's own id), replacing input columns of those names. The chunk sizes only bound memory per task.

    Returns one row per input row. A text that is null or has no words is never linked, and long texts are not
    truncated. Rows that share an id form a single node with the edges of all their texts. A row with a null
    id is kept, with a null component. Empty input produces empty output.
    """
    minhash = minhash or MinHash()
    texts = keyed_texts(documents, "text")
    sketches = materialize(
        map_rows(texts, partial(_compute_sketches, minhash), _SKETCH_SCHEMA)
    )
    valid_sketches = sketches.filter(
        col("doc_id").isNotNull() & (col("n_shingles") > 0)
    )
    exact_duplicates = materialize(
        _with_leader(valid_sketches, "content")
        .filter("doc_id != leader")
        .select("doc_id", "variant", "leader")
    )
    deduplicated = valid_sketches.join(exact_duplicates, _DOCUMENT_KEY, "left_anti")

    # Each member's share of a chunk, rounded up to whole members so that sums don't depend on aggregation order.
    load = least(
        ceil(col("n_bytes") * chunk_members / chunk_bytes), lit(chunk_members)
    ).alias("load")
    bands = deduplicated.select(
        "doc_id", "variant", load, explode(_band_keys(minhash)).alias("band")
    )
    members = materialize(
        _with_leader(bands, "band")
        .select("leader", "doc_id", "variant", "load")
        .distinct()
    )
    oversized_groups, metrics = materialize_with_metrics(
        members.groupBy("leader")
        .agg(ceil(F.sum("load") / chunk_members).alias("chunks"))
        .filter("chunks > 1")
    )

    def find_candidates(tiles: DataFrame) -> DataFrame:
        with_signatures = tiles.join(
            valid_sketches.select(*_DOCUMENT_KEY, "signature"), _DOCUMENT_KEY
        )
        return materialize(
            map_small_groups(
                with_signatures,
                _TILE_KEY,
                partial(_prune_candidates, minhash),
                _CANDIDATE_SCHEMA,
            )
        )

    # Fetch the texts for both passes in a single shuffle of the corpus. There are too many ids to broadcast.
    first_pass_candidates = find_candidates(
        _build_leader_tiles(members, oversized_groups)
    )
    required_keys = (
        first_pass_candidates.select(_DOCUMENT_KEY)
        .union(
            members.join(oversized_groups, "leader", "left_semi").select(_DOCUMENT_KEY)
        )
        .distinct()
    )
    candidate_texts = materialize(
        texts.join(required_keys.hint("merge"), _DOCUMENT_KEY, "left_semi")
    )

    def build_edges(candidates: DataFrame) -> DataFrame:
        with_texts = candidates.join(candidate_texts, _DOCUMENT_KEY).drop(
            *_DOCUMENT_KEY
        )
        return map_small_groups(
            with_texts,
            _TILE_KEY,
            partial(_verify_candidates, minhash),
            "node long, component long",
        )

    components = connected_components(
        materialize(build_edges(first_pass_candidates)).union(
            exact_duplicates.drop("variant")
        )
    )
    if metrics["count"]:
        cross_chunk_edges, metrics = materialize_with_metrics(
            build_edges(
                find_candidates(
                    _build_unmatched_tiles(
                        members, oversized_groups, components, chunk_members
                    )
                )
            )
        )
        if metrics["count"]:
            components = connected_components(components.union(cross_chunk_edges))

    doc_id = document_key()["doc_id"]
    shingle_counts = sketches.select("doc_id", "variant", "n_shingles").distinct()
    return enrich_from_lookup(
        documents,
        shingle_counts.join(
            components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ),
        document_key(),
        lambda lookup: {
            "n_shingles": lookup["n_shingles"],
            "component_id": coalesce(lookup["component"], doc_id),
            "kept": lookup["component"].isNull(),
        },
    )


def _band_keys(minhash: MinHash) -> Column:
    starts = range(1, minhash.hashes + 1, minhash.band_rows)
    return array(
        *[
            xxhash64(lit(start), substring("signature", start, minhash.band_rows))
            for start in starts
        ]
    )


def _with_leader(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is shared by multiple documents, adding the smallest id per key as ``leader``."""
    id_bounds = df.groupBy(key).agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    return df.join(materialize(id_bounds.filter("leader < last").drop("last")), key)


def _build_leader_tiles(members: DataFrame, crowded: DataFrame) -> DataFrame:
    """Build one tile per chunk of a group, replicating the leader to each of them."""
    salt = when(
        col("doc_id") != col("leader"), pmod(xxhash64("doc_id", "variant"), "chunks")
    )
    leaders = replicate_rows(
        members.filter("doc_id = leader").join(crowded, "leader"), col("chunks"), "row"
    )
    salted = members.join(crowded, "leader", "left").withColumn(
        "row", coalesce(salt, lit(0))
    )
    salted = salted.unionByName(leaders.filter("row > 0"))
    return salted.selectExpr(
        "leader", "row", "row AS column", "doc_id", "variant", "doc_id AS component"
    )


def _build_unmatched_tiles(
    members: DataFrame, crowded: DataFrame, components: DataFrame, chunk_members: int
) -> DataFrame:
    """Build tiles that pair each chunk of an oversized group's unmatched members with itself and all later chunks.

    Unmatched members are those outside the group's largest component. Their chunks are numbered first.
    """
    members = materialize(
        members.join(crowded, "leader", "left_semi")
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", coalesce("component", "doc_id"))
    )
    layout = (
        members.groupBy("leader", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            F.max(struct("load", "component"))["component"].alias("largest"),
            ceil((F.sum("load") - F.max("load")) / chunk_members).alias("stray_chunks"),
            ceil(F.max("load") / chunk_members).alias("other_chunks"),
        )
    )
    is_unmatched = col("component") != col("largest")
    doc_hash = xxhash64("doc_id", "variant")
    unmatched_chunks = col("stray_chunks")
    other_chunks = col("other_chunks")
    return (
        members.join(materialize(layout.filter(unmatched_chunks > 0)), "leader")
        .withColumn(
            "own",
            when(is_unmatched, pmod(doc_hash, unmatched_chunks)).otherwise(
                unmatched_chunks + pmod(doc_hash, other_chunks)
            ),
        )
        .withColumn(
            "met",
            explode(
                sequence(
                    lit(0),
                    when(is_unmatched, unmatched_chunks + other_chunks).otherwise(
                        unmatched_chunks
                    )
                    - 1,
                )
            ),
        )
        .withColumns({"row": least("own", "met"), "column": greatest("own", "met")})
        .select(*_TILE_KEY, "doc_id", "variant", "component")
    )


def _compute_sketches(minhash: MinHash, documents: Iterator[tuple]) -> Iterator[tuple]:
    for batch in batch_by_size(
        documents, lambda document: len(document[2]) + minhash.hashes
    ):
        shingle_counts, signatures = minhash.sign([text for _, _, text in batch])
        for (doc_id, variant, text), n_shingles, signature in zip(
            batch, shingle_counts.tolist(), signatures
        ):
            content_hash = xxhash.xxh3_128_digest(b" ".join(text.lower().split()))
            yield doc_id, variant, len(
                text
            ), n_shingles, content_hash, signature.tobytes()


def _prune_candidates(
    minhash: MinHash, tile: tuple, members: list[tuple]
) -> Iterator[tuple]:
    """Yield the tile members still in a candidate pair after pruning, each with the indices of its earlier candidates."""
    members = sorted(set(members))
    component_ids = np.array([member[2] for member in members])
    signatures = np.frombuffer(
        b"".join(member[3] for member in members), np.uint8
    ).reshape(len(members), -1)
    candidate_mask = np.tril(
        minhash.share_band(signatures) & (component_ids[:, None] != component_ids)
    )
    candidates = defaultdict(list)
    for later, earlier in minhash.survivors(
        signatures, np.argwhere(candidate_mask)
    ).tolist():
        candidates[later].append(earlier)
        candidates.setdefault(earlier, [])
    for index, candidate_indices in candidates.items():
        yield *tile, *members[index][:3], index, candidate_indices


def _verify_candidates(
    minhash: MinHash, tile: tuple, members: list[tuple]
) -> Iterator[tuple]:
    """Yield edges between components confirmed by exact Jaccard similarity, skipping any that would create a cycle."""
    threshold = Fraction(str(minhash.threshold))
    members_by_index = {
        index: (component, candidates, text)
        for component, index, candidates, text in members
    }
    get_shingles = cache(
        lambda index: shingle_set(members_by_index[index][2], minhash.shingle_words)
    )
    parents: dict[int, int] = {}

    def find_root(index: int) -> int:
        component = members_by_index[index][0]
        while component in parents:
            component = parents[component]
        return component

    for index in sorted(members_by_index):
        for candidate in members_by_index[index][1]:
            min_root, max_root = sorted((find_root(index), find_root(candidate)))
            if min_root != max_root:
                intersection_size = len(get_shingles(index) & get_shingles(candidate))
                union_size = (
                    len(get_shingles(index))
                    + len(get_shingles(candidate))
                    - intersection_size
                )
                if (
                    intersection_size * threshold.denominator
                    >= union_size * threshold.numerator
                ):
                    parents[max_root] = min_root
                    yield max_root, min_root
