"""Near-duplicate detection using SimHash and the pigeonring principle.

A fingerprint is treated as a ring of segments. If two fingerprints are within Hamming distance
`max_distance`, there is a chain of consecutive segments in which every prefix stays within its
proportional share of that distance (Qin and Xiao 2018, "Pigeonring: a principle for faster
thresholded similarity search"). A chain's first few distance budgets require whole segments to
match exactly, which provides the grouping keys for Spark. The budgets then prune each group's
candidate pairs before the full Hamming distance is computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lower,
    lpad,
    row_number,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from reeltide.llm.batches import iter_batch_slices
from reeltide.llm.buckets import with_blocks
from reeltide.llm.documents import wrap_rows, document_key, unwrap_rows, sanitize_text
from reeltide.models.tiles import task_count
from reeltide.operators.connectivity import connected_components
from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import ScratchDir, materialize

_SEGMENTS = 8
_CHAIN_LENGTH = 5
_HASH_SEED = 42
_KEYS_PER_TASK = 1_000_000
_MEMBERS_PER_FOREST = 250_000


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters: words per shingle, the maximum Hamming distance between near duplicates,
    and the number of fingerprints per block when splitting a hot key."""

    shingle_words: int = 3
    max_distance: int = 3
    block_size: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < _SEGMENTS:
            raise ValueError(f"max_distance must be from 0 to {_SEGMENTS - 1}")

    def budgets(self) -> list[int]:
        """Return the maximum Hamming distance for each prefix of a viable chain."""
        return [
            length * self.max_distance // _SEGMENTS
            for length in range(1, _CHAIN_LENGTH + 1)
        ]

    def key_masks(self) -> list[int]:
        """Return bitmasks such that every viable chain matches exactly under at least one."""
        budgets = self.budgets()
        return [
            sum(
                0xFF << 8 * segment
                for segment in range(_CHAIN_LENGTH)
                if segment not in mismatches
            )
            for mismatches in combinations(range(_CHAIN_LENGTH), budgets[-1])
            if all(
                distance <= budgets[segment]
                for distance, segment in enumerate(mismatches, 1)
            )
        ]


def compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `document` key and signed 64-bit SimHash `fingerprint`.

    Only ASCII letters are lowercased. Text shorter than a shingle is treated as a single shingle,
    and null or blank text has fingerprint zero. A bit is set if it is set in more than half of the
    shingle hashes, so ties resolve to zero.
    """

    @arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _fingerprint(text.as_py(), settings.shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    text = sanitize_text().cast("binary")
    return docs.select(document_key(), fingerprint_udf(text).alias("fingerprint"))


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's `doc_id`, hex `fingerprint` and `component_id`.

    `component_id` is the smallest id in the row's connected component, or null if all its ids are
    null. Blank texts are matched like any others and long texts are hashed in full. Duplicate rows
    are preserved, extra columns are ignored, and empty input returns no rows.
    """
    return _with_group_representative(docs, settings).select(
        "document.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep the row with the smallest document key in each near-duplicate group.

    Exactly one row is kept, even if it has exact duplicates. Null and blank texts form one group,
    null ids sort last, and all columns are preserved.
    """
    representatives = _with_group_representative(docs, settings).filter(
        col("document") == col("first")
    )
    window = Window.partitionBy("document").orderBy(xxhash64(col("row").cast("string")))
    deduped = (
        wrap_rows(docs)
        .withColumn("copy", row_number().over(window))
        .filter(col("copy") == 1)
    )
    return unwrap_rows(
        deduped.join(
            representatives.select("document").distinct(), "document", "left_semi"
        )
    )


def find_spanning_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return (node, other) edges that span each connected component of near-duplicate fingerprints.

    Each task emits a spanning forest of the pairs it finds, so dense groups produce few rows. A
    retried task may produce a different forest, so materialize the edges before shuffling them.
    """
    keys = []
    for start in range(_SEGMENTS):
        chain = shiftrightunsigned("fingerprint", 8 * start)
        chain = chain.bitwiseOR(shiftleft("fingerprint", -8 * start % 64))
        for mask_index, mask in enumerate(settings.key_masks()):
            # Encode the start segment and mask index in the bits above the chain.
            tag = (mask_index * _SEGMENTS + start) << 8 * _CHAIN_LENGTH
            keys.append(chain.bitwiseAND(mask).bitwiseOR(tag))
    # Size the partitions for the row count after the keys are exploded.
    num_partitions = task_count(fingerprints.count() * len(keys), _KEYS_PER_TASK)
    deduped = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
    )
    keyed = deduped.withColumn("key", explode(array(*keys)))
    blocks = with_blocks(keyed, "key", col("fingerprint"), settings.block_size)
    tiles = blocks.groupBy(
        "key", least("block", "other_block"), greatest("block", "other_block")
    ).agg(collect_list("fingerprint").alias("members"))
    build_forests = partial(_iter_spanning_forests, settings=settings)
    return tiles.select("key", "members").mapInArrow(
        build_forests, "node long, other long"
    )


def _with_group_representative(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    with ScratchDir(docs.sparkSession) as scratch:
        fingerprints = scratch.store(compute_fingerprints(docs, settings))
        labels = connected_components(
            find_spanning_edges(fingerprints, settings), scratch
        )
        labelled = join_lookup(
            fingerprints, labels.toDF("fingerprint", "label"), "fingerprint"
        )
        labelled = scratch.store(
            labelled.withColumn("label", coalesce("label", "fingerprint"))
        )
        representatives = labelled.groupBy("label").agg(
            F.min("document").alias("first")
        )
        return materialize(
            join_lookup(labelled, representatives, "label").drop("label")
        )


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, np.uint64).view(np.uint8)).reshape(-1, 64)
    return np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes()


def _iter_spanning_forests(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    for tiles in batches:
        for batch_slice in iter_batch_slices(
            tiles["members"].value_lengths(), _MEMBERS_PER_FOREST
        ):
            yield _build_spanning_forest(tiles[batch_slice], settings)


def _build_spanning_forest(
    tiles: pa.RecordBatch, settings: SimHashSettings
) -> pa.RecordBatch:
    members = np.asarray(tiles["members"].flatten())
    sizes = np.asarray(tiles["members"].value_lengths())
    chain_starts = (np.asarray(tiles["key"]) >> 8 * _CHAIN_LENGTH) % _SEGMENTS
    nodes, node_indices = np.unique(members, return_inverse=True)
    parents = np.arange(len(nodes))
    for left, right in _iter_near_pairs(
        members.view(np.uint64), sizes, chain_starts, settings
    ):
        _union_sets(parents, node_indices[left], node_indices[right])
    roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
    return pa.record_batch(
        {"node": nodes[roots != nodes], "other": roots[roots != nodes]}
    )


def _iter_near_pairs(
    members: np.ndarray,
    sizes: np.ndarray,
    chain_starts: np.ndarray,
    settings: SimHashSettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices of near-duplicate pairs at offsets 1, 2, ... within a tile, vectorized across tiles."""
    tile_ends = np.repeat(np.cumsum(sizes), sizes)
    chain_starts = np.repeat(chain_starts.astype(np.uint64), sizes)
    indices = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = indices = indices[indices + offset < tile_ends[indices]]
        diff_bits = members[left] ^ members[left + offset]
        prefix_distance = np.zeros(len(left), np.uint8)
        for step, budget in enumerate(settings.budgets()):
            prefix_distance += np.bitwise_count(
                diff_bits >> 8 * ((chain_starts[left] + step) % _SEGMENTS) & 0xFF
            )
            viable = prefix_distance <= budget
            left = left[viable]
            diff_bits = diff_bits[viable]
            prefix_distance = prefix_distance[viable]
        matches = left[np.bitwise_count(diff_bits) <= settings.max_distance]
        yield matches, matches + offset


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while ((grandparents := parents[parents[nodes]]) != parents[nodes]).any():
        parents[nodes] = grandparents
    return grandparents
