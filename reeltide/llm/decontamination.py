"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed hashes the words at a mask's 1 positions and ignores those at its 0 positions. The
masks are lossless: for any placement of substitutions in a window, some mask avoids them all
(Kucherov, Noé and Roytberg 2005, "Multiseed lossless filtration"). Joining both sides on their
seeds and verifying the context of each hit therefore finds every overlap. Only built-in Spark
functions are used.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    floor,
    get,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    struct,
    transform,
    when,
    xxhash64,
)

from reeltide.functions.numbers import null_to_zero
from reeltide.llm.buckets import apply_bloom_filter
from reeltide.llm.documents import wrap_rows, document_key, unwrap_rows, sanitize_text
from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import materialize

_LOG = logging.getLogger(__name__)

# Kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{3040}-\x{30FF}\x{3400}-\x{9FFF}"
_WORD_PATTERN = rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]+|[{_UNSPACED_SCRIPT_RANGES}]"


def _set_bit_positions(mask: str) -> list[int]:
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapSettings:
    """Overlap criteria: `window` aligned words with at most `substitutions` mismatches.

    An item shorter than the window must match over its full length, with the substitution limit
    scaled proportionally and rounded down. Items with fewer than `min_words` words are too short
    to indicate contamination and never match; their count is logged as a warning.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1101111", "110010111")
    min_words: int = 3

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.window:
            raise ValueError("min_words must be from 1 to the size of the window")
        placements = [
            {start + offset for offset in _set_bit_positions(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatch_positions}"
                )

    @property
    def reach(self) -> int:
        """Maximum offset, in words, of a seed from the start of a window that contains it."""
        short_item_offsets = (
            size - len(self.short_mask(size))
            for size in range(self.min_words, self.window)
        )
        return max([self.window - min(map(len, self.masks)), *short_item_offsets])

    def short_mask(self, size: int) -> str:
        """Return a contiguous mask that is lossless for an item shorter than the window."""
        return "1" * (size // (size * self.substitutions // self.window + 1))


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return all matching windows: `doc_id`, `item_id`, `doc_start`, `item_start`, `substitutions`.

    `benchmark` must have `item_id` and `text` columns. Words are lowercased runs of letters and
    digits, and start positions are zero-based word offsets. Windows from duplicate rows on either
    side are deduplicated.
    """
    windows = _find_verified_windows(docs, benchmark, settings).distinct()
    return windows.select("document.doc_id", *windows.drop("document").columns)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return `doc_id`, `contaminated` and the match counts `n_items` and `n_windows` for each row.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Each row is
    evaluated on its own full text, even if its id is null or duplicated. Extra columns are ignored,
    and empty input returns no rows.
    """
    overlap_counts = (
        _find_verified_windows(docs, benchmark, settings)
        .groupBy("document")
        .agg(
            count_distinct(struct("item_id")).alias("n_items"),
            count_distinct("doc_start").alias("n_windows"),
        )
    )
    return join_lookup(docs.select(document_key()), overlap_counts, "document").select(
        "document.doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        *(null_to_zero(name).alias(name) for name in ("n_items", "n_windows")),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings = OverlapSettings()
) -> DataFrame:
    """Return the rows not flagged by `flag_contaminated`, preserving all columns and duplicates."""
    contaminated_keys = (
        _find_verified_windows(docs, benchmark, settings).select("document").distinct()
    )
    return unwrap_rows(
        wrap_rows(docs).join(materialize(contaminated_keys), "document", "left_anti")
    )


def _find_verified_windows(
    docs: DataFrame, benchmark: DataFrame, settings: OverlapSettings
) -> DataFrame:
    masks = _select_seed_masks(benchmark, settings)
    item_seeds = _generate_seeds(benchmark, col("item_id"), masks)
    doc_seeds = _generate_seeds(docs, document_key(), dict.fromkeys(masks, lit(True)))
    doc_seeds = apply_bloom_filter(doc_seeds, item_seeds, "seed")
    # Project only each seed's context words before the join; out-of-range positions are null.
    position = col("position")
    context = array(
        *(get("words", position + k) for k in range(-settings.reach, settings.window))
    )
    candidates = doc_seeds.select(
        "document", "seed", "position", context.alias("around")
    ).join(
        item_seeds.select(
            "item_id",
            "seed",
            position.alias("item_position"),
            context.alias("item_around"),
            F.size("words").alias("item_words"),
        ),
        "seed",
    )
    window_offset = col("skipped")
    item_length = col("item_words")
    mismatches = (
        when(item_length <= k, 0).otherwise(
            (
                get("around", window_offset + k)
                != get("item_around", window_offset + k)
            ).cast("int")
        )
        for k in range(settings.window)
    )
    compared_length = least(item_length, lit(settings.window))
    max_substitutions = floor(
        compared_length * settings.substitutions / settings.window
    )
    return (
        candidates.withColumn("skipped", explode(lit(list(range(settings.reach + 1)))))
        .withColumn("substitutions", sum(mismatches))
        .filter(col("substitutions") <= max_substitutions)
        .select(
            "document",
            "item_id",
            (position + window_offset - settings.reach).alias("doc_start"),
            (col("item_position") + window_offset - settings.reach).alias("item_start"),
            "substitutions",
        )
    )


def _select_seed_masks(
    benchmark: DataFrame, settings: OverlapSettings
) -> dict[str, Column]:
    """Map each mask the benchmark needs to a predicate on `words` for the items it applies to.

    Every mask adds one seed per corpus word, so masks for short items are added only for lengths
    that occur in the benchmark.
    """
    short_sizes = benchmark.select(F.size(_tokenize_words()).alias("size")).filter(
        col("size") < settings.window
    )
    size_counts = dict(short_sizes.groupBy("size").count().collect())
    if too_short_count := sum(
        count for size, count in size_counts.items() if size < settings.min_words
    ):
        message = "%d benchmark items have fewer than %d words and are not searched"
        _LOG.warning(message, too_short_count, settings.min_words)
    masks = dict.fromkeys(settings.masks, F.size("words") >= settings.window)
    for size in sorted(size for size in size_counts if size >= settings.min_words):
        mask = settings.short_mask(size)
        masks[mask] = masks.get(mask, lit(False)) | (F.size("words") == size)
    return masks


def _tokenize_words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD_PATTERN), 0)


def _generate_seeds(
    texts: DataFrame, id_col: Column, masks: dict[str, Column]
) -> DataFrame:
    """Return one row per mask and valid `position`, with its `seed` and all hashed `words`."""
    word_hashes = transform(_tokenize_words(), lambda word: xxhash64(word))
    hashed = texts.select(id_col, word_hashes.alias("words"))
    position = col("position")
    seeds = (
        when(
            mask_applies & (position + len(mask) <= F.size("words")),
            xxhash64(
                lit(mask_index),
                *(get("words", position + k) for k in _set_bit_positions(mask)),
            ),
        )
        for mask_index, (mask, mask_applies) in enumerate(masks.items())
    )
    # An inner explode would make Spark tokenize every text a second time to filter out empty ones.
    exploded = hashed.select("*", posexplode_outer("words").alias("position", "word"))
    return exploded.withColumn("seed", explode(array(*seeds))).filter(
        col("seed").isNotNull()
    )
