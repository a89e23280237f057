"""Near-duplicate detection with SimHash fingerprints and covering locality-sensitive hashing.

See Pagh, "Locality-sensitive hashing without false negatives" (SODA 2016). For radius r, each bit
position is assigned a non-zero vector of r + 1 bits. Each non-zero vector v defines a mask: the
positions whose vector has an odd dot product with v. The vectors of any r positions span a proper
subspace, so some v is orthogonal to them all, and its mask excludes every bit in which a pair
within the radius differs. There are therefore no false negatives.

Fingerprints in a bucket agree on the bits selected by its mask. Oversized buckets are split
recursively with a new covering family over the remaining bits, until they are small enough for
pairwise comparison.

Tables with a row per fingerprint use sort-merge joins, so none has to fit in one process's memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, struct
from xxhash import xxh64_digest

from grantbook.llm.arrays import (
    chunked_udf,
    iter_chunk_slices,
    sizes_to_group_ids,
    concat_ranges,
)
from grantbook.llm.documents import DOCUMENT_KEY, key_columns, keyed_rows, text_or_empty
from grantbook.operators.components import connected_components
from grantbook.operators.joins import skew_join, union_all
from grantbook.sources.scratch import TemporaryTables, materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
SEED = 42
BUCKET_CAPACITY = 256

_SHINGLE_BATCH_SIZE = 1 << 15
_FINGERPRINT_BATCH_SIZE = 1 << 11


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority vote over the shingle hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLE_BATCH_SIZE):
        stop = min(start + _SHINGLE_BATCH_SIZE, n_shingles)
        shingles = zip(*(words[start + shift : stop + shift] for shift in range(width)))
        hashes = b"".join(
            [xxh64_digest(shingle, SEED) for shingle in map(b" ".join, shingles)]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


@functools.lru_cache(maxsize=1 << 12)
def covering_masks(base_mask: int, radius: int) -> np.ndarray:
    """Build a covering family of masks that extend ``base_mask``.

    For any ``radius`` bits outside ``base_mask``, at least one mask excludes all of them.
    """
    free_bits = [bit for bit in range(64) if not base_mask >> bit & 1]
    vectors = range(1, 2 ** (radius + 1))
    # Assign unit vectors first, so every mask gains a bit when more than `radius` bits are free.
    by_weight = sorted(vectors, key=int.bit_count)
    masks = [base_mask] * len(vectors)
    for i, bit in enumerate(free_bits):
        for j, vector in enumerate(vectors):
            masks[j] |= (
                (by_weight[i % len(by_weight)] & vector).bit_count() & 1
            ) << bit
    return np.unique(np.array(masks, np.uint64))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints within Hamming distance ``radius`` are connected. ``component_id`` is the smallest
    ``doc_id`` in the connected component, and is null only if all its ids are null. Null and empty
    texts have fingerprint zero, which is matched like any other. Duplicate rows are preserved.
    """
    doc_hashes, canonical = _find_fingerprint_components(
        documents, shingle_words, radius, bucket_capacity
    )
    component_id = col("leader.doc_id").alias("component_id")
    joined = skew_join(doc_hashes, canonical.hint("merge"), "fingerprint")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = HAMMING_RADIUS,
    bucket_capacity: int = BUCKET_CAPACITY,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from :func:`near_duplicate_groups`."""
    _, canonical = _find_fingerprint_components(
        documents, shingle_words, radius, bucket_capacity
    )
    keys = (
        canonical.where("fingerprint = leader.fingerprint")
        .select("leader.*")
        .select(*DOCUMENT_KEY)
    )
    matched = skew_join(
        keyed_rows(documents), keys.hint("merge"), DOCUMENT_KEY, "left_semi"
    )
    return matched.dropDuplicates(list(DOCUMENT_KEY)).select("row.*")


def _find_fingerprint_components(
    documents: DataFrame, shingle_words: int, radius: int, bucket_capacity: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint and each distinct fingerprint's canonical document.

    The canonical document (``leader``) is the one with the smallest key in the connected component.
    """
    if shingle_words < 1 or radius < 0 or bucket_capacity < 2**radius:
        raise ValueError(
            "Needs shingle_words >= 1, radius >= 0 and bucket_capacity >= 2 ** radius"
        )

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return pa.array(values, pa.int64())

    fingerprint_udf = chunked_udf(documents.sparkSession, compute_fingerprints, "long")
    hash_col = fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint")
    doc_hashes = materialize(
        documents.select(*key_columns(), "doc_id", hash_col), "fingerprints"
    )

    with TemporaryTables(documents.sparkSession) as scratch:
        first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id", "fingerprint")).alias("first")
        distinct = scratch.write(doc_hashes.groupBy("fingerprint").agg(first_doc))
        edges = find_spanning_edges(
            distinct.select("fingerprint"), radius, bucket_capacity, scratch
        )
        components = connected_components(edges).withColumnRenamed(
            "node", "fingerprint"
        )
        connected = distinct.join(components, "fingerprint")
        first_per_component = connected.groupBy("component").agg(
            F.min("first").alias("least")
        )
        canonical_lookup = skew_join(components, first_per_component, "component")
        canonical = distinct.join(canonical_lookup, "fingerprint", "left").select(
            "fingerprint", coalesce("least", "first").alias("leader")
        )
        return doc_hashes, materialize(canonical, "leaders")


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_capacity: int, scratch: TemporaryTables
) -> DataFrame:
    """Return edges ``(a, b)`` that span the near-duplicate groups of distinct ``fingerprints``.

    The edges give the same connected components as all pairs within ``radius`` would. Each bucket
    emits fewer edges than it has members, regardless of how many of its pairs match.
    """
    bucket_key = ["mask", "bits"]
    pending = fingerprints.withColumn("mask", lit(0).cast("long"))
    n_pending = 1
    small_buckets = []
    while n_pending:
        masked = pending.mapInArrow(
            functools.partial(_apply_masks, radius=radius),
            "fingerprint long, mask long",
        ).withColumn("bits", expr("fingerprint & mask"))
        bucket_sizes = masked.groupBy(*bucket_key).count().where("count > 1")
        # Force a sort-merge join: Spark's size estimate ignores the fan-out from masking, so it
        # would otherwise choose a broadcast join.
        candidates = scratch.write(
            skew_join(masked, bucket_sizes.hint("merge"), bucket_key)
        )
        within_capacity = col("count") <= bucket_capacity
        small_buckets.append(candidates.where(within_capacity))
        pending = (
            candidates.where(~within_capacity).select("fingerprint", "mask").distinct()
        )
        n_pending = pending.count()
    buckets = (
        union_all(small_buckets)
        .groupBy(*bucket_key)
        .agg(collect_set("fingerprint").alias("members"))
    )
    build_edges = functools.partial(_link_within_buckets, radius=radius)
    return buckets.select("members").mapInArrow(build_edges, "a long, b long")


def _apply_masks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Explode each fingerprint into one row per covering mask that extends its current mask."""
    for batch in batches:
        for start in range(0, len(batch), _FINGERPRINT_BATCH_SIZE):
            rows = batch.slice(start, _FINGERPRINT_BATCH_SIZE)
            base_masks = rows["mask"].to_numpy().view(np.uint64).tolist()
            families = [covering_masks(mask, radius) for mask in base_masks]
            repeated = np.repeat(
                rows["fingerprint"].to_numpy(), list(map(len, families))
            )
            masks = np.concatenate(families).view(np.int64)
            yield pa.record_batch({"fingerprint": repeated, "mask": masks})


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Find each bucket's connected components and emit an edge from the root to each other node."""
    for batch in batches:
        bucket_sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in iter_chunk_slices(bucket_sizes**2):
            sizes = bucket_sizes[chunk]
            values = batch["members"][chunk].flatten().to_numpy()
            values = values[np.lexsort((values, sizes_to_group_ids(sizes)))]
            indices = np.arange(len(values))
            n_following = np.repeat(np.cumsum(sizes), sizes) - indices - 1
            left = sizes_to_group_ids(n_following)
            right = concat_ranges(indices + 1, n_following)
            is_match = (
                np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                <= radius
            )
            roots = _find_component_roots(len(values), left[is_match], right[is_match])
            is_child = roots != indices
            yield pa.record_batch({"a": values[roots[is_child]], "b": values[is_child]})


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, using union-find with path compression."""
    roots = np.arange(n_nodes)
    while (roots_differ := roots[left] != roots[right]).any():
        left = left[roots_differ]
        right = right[roots_differ]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
