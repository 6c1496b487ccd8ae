"""Column expressions for thresholded edit distance."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    bit_count,
    bitwise_not,
    call_function,
    coalesce,
    expr,
    get,
    instr,
    least,
    length,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    when,
)

from reeltide.llm.documents import single_bit_mask, let

_SIGNATURE_WORDS = 2
# Long texts are split into chunks at anchors: substrings that match within the search radius.
_CHUNK_CHARS = 96
_ANCHOR_CHARS = 12
_ANCHOR_SEARCH_RADIUS = 48
# Up to this many bytes, comparing the full text is cheaper than chunking it.
_WHOLE = 640


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two texts is at most `max_edits`.

    The common prefix and suffix need no edits, so they are stripped before comparing.
    """
    if not 0 <= max_edits <= 30:
        raise ValueError("max_edits must be from 0 to 30, for the band to fit a word")
    stripped = _strip_common_affixes(left, right)
    return let(
        stripped,
        lambda texts: _within_edits_bit_parallel(texts[0], texts[1], max_edits),
    )


def within_variable_edits(left: Column, right: Column, max_edits: Column) -> Column:
    """Like `within_edits`, but with a per-row threshold of any size.

    The band may not fit in a 64-bit word, so this uses Spark's built-in banded Levenshtein. Its
    runtime is quadratic in the text length, so long texts are compared in full only when the
    chunked upper bound is inconclusive.
    """

    def is_within_threshold(texts: Column) -> Column:
        args = texts[0], texts[1], max_edits
        upper_bound_passes = (octet_length(texts[0]) > _WHOLE) & (
            edit_distance_upper_bound(*args) <= max_edits
        )
        return upper_bound_passes | (_banded_edit_distance(*args) <= max_edits)

    return let(_strip_common_affixes(left, right), is_within_threshold)


def edit_distance_upper_bound(left: Column, right: Column, max_edits: Column) -> Column:
    """Return an upper bound on the edit distance, or a value above `max_edits` if inconclusive.

    Both texts are split at matching anchors and the per-chunk distances are summed. A misaligned
    split can only overestimate the true distance.
    """

    def make_state(left_offset: Column, right_offset: Column, edits: Column) -> Column:
        return struct(
            left_offset.alias("left"), right_offset.alias("right"), edits.alias("edits")
        )

    def advance(state: Column, left_end: Column, right_end: Column) -> Column:
        left_chunk = substring(left, state["left"] + 1, left_end - state["left"])
        right_chunk = substring(right, state["right"] + 1, right_end - state["right"])
        edits = when(left_chunk == right_chunk, 0).otherwise(
            _banded_edit_distance(left_chunk, right_chunk, max_edits)
        )
        return make_state(left_end, right_end, state["edits"] + edits)

    def step(state: Column, boundary: Column) -> Column:
        search_start = state["right"] + boundary - state["left"] - _ANCHOR_SEARCH_RADIUS
        search_window = substring(
            right, search_start + 1, 2 * _ANCHOR_SEARCH_RADIUS + _ANCHOR_CHARS
        )

        def split_at_anchor(anchor_pos: Column) -> Column:
            can_split = (
                (boundary > 0) & (anchor_pos > 0) & (state["edits"] <= max_edits)
            )
            return when(
                can_split, advance(state, boundary, search_start + anchor_pos - 1)
            ).otherwise(state)

        search_args = array(search_window, substring(left, boundary + 1, _ANCHOR_CHARS))
        return let(
            let(search_args, lambda texts: _find_anchor(texts[0], texts[1])),
            split_at_anchor,
        )

    def finalize(state: Column) -> Column:
        edits = advance(state, length(left), length(right))["edits"]
        has_aligned_prefix = (state["left"] > 0) & (state["edits"] <= max_edits)
        return when(has_aligned_prefix, edits).otherwise(max_edits + 1)

    zero = lit(0)
    boundaries = sequence(zero, length(left), lit(_CHUNK_CHARS))
    return aggregate(boundaries, make_state(zero, zero, zero), step, finalize)


def _find_anchor(search_window: Column, anchor: Column) -> Column:
    """Return the anchor's 1-based position, or 0 if it is not found.

    The unshifted position is preferred because it aligns best in repetitive text.
    """
    is_unshifted = (
        substring(search_window, _ANCHOR_SEARCH_RADIUS + 1, _ANCHOR_CHARS) == anchor
    )
    return when(is_unshifted, _ANCHOR_SEARCH_RADIUS + 1).otherwise(
        instr(search_window, anchor)
    )


def _banded_edit_distance(left: Column, right: Column, max_edits: Column) -> Column:
    """Return the edit distance, mapping Spark's -1 (threshold exceeded) to `max_edits + 1`."""
    return pmod(call_function("levenshtein", left, right, max_edits), max_edits + 2)


def _within_edits_bit_parallel(left: Column, right: Column, max_edits: int) -> Column:
    """Check the threshold with the banded bit-parallel algorithm (Hyyrö 2003, "A bit-vector
    algorithm for computing Levenshtein and Damerau edit distances").

    One word holds the vertical deltas of the band's `2 * max_edits + 1` cells and slides down one
    row for each character of `right`. The distance is tracked along the diagonal that ends in the
    last cell, where it is non-decreasing.
    """
    length_diff = length(left) - length(right)
    invariants = struct(
        _characters(left).alias("rows"),
        single_bit_mask(length_diff + max_edits).alias("goal"),
    )
    # In the initial column, vertical deltas are +1 below row 0 and, by symmetry, -1 down to row 0.
    vertical_neg = (1 << max_edits) - 1
    initial_state = _band_state(
        lit(_band_mask(max_edits) - vertical_neg), lit(vertical_neg), F.abs(length_diff)
    )

    def compute_distance(constants: Column) -> Column:
        def step(state: Column, column: Column) -> Column:
            matches = _match_mask(constants["rows"], column, max_edits)
            diagonal_zeros = let(
                matches, lambda mask: _diagonal_zeros(state, mask, max_edits)
            )
            next_state = let(
                diagonal_zeros,
                lambda bits: _next_column(state, bits, constants["goal"], max_edits),
            )
            return when(state["distance"] > max_edits, state).otherwise(next_state)

        columns = transform(
            _characters(right),
            lambda char, index: struct(char.alias("char"), index.alias("at")),
        )
        return aggregate(columns, initial_state, step)["distance"]

    return when(F.abs(length_diff) > max_edits, False).otherwise(
        let(invariants, compute_distance) <= max_edits
    )


def bigram_signature(text: Column) -> Column:
    """Compute a 128-bit signature in which each character bigram flips one bit."""

    def xor_fold(hashes: Column, word_index: int) -> Column:
        word_hashes = F.filter(
            hashes, lambda h: pmod(shiftright(h, 6), _SIGNATURE_WORDS) == word_index
        )
        return aggregate(
            word_hashes,
            lit(0).cast("long"),
            lambda acc, h: acc.bitwiseXOR(single_bit_mask(h)),
        )

    def hash_bigrams(chars: Column) -> Column:
        return transform(chars, lambda char, index: F.hash(char, get(chars, index + 1)))

    hashes = let(_characters(text), hash_bigrams)
    return let(
        hashes,
        lambda all_hashes: array(
            *(xor_fold(all_hashes, k) for k in range(_SIGNATURE_WORDS))
        ),
    )


def may_be_within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Return false only if the two signatures prove that the distance exceeds `max_edits`.

    A single edit flips at most four signature bits.
    """
    hamming_distance = sum(
        bit_count(left[k].bitwiseXOR(right[k])) for k in range(_SIGNATURE_WORDS)
    )
    return coalesce(hamming_distance <= 4 * max_edits, lit(True))


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix, in characters."""
    return _bisect_max_size(
        length(left), lambda size: right.startswith(substring(left, 1, size))
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return an array of the two texts with their common prefix and suffix removed."""

    def strip_affixes(prefix_len: Column) -> Column:
        def slice_texts(suffix_len: Column) -> Column:
            return array(
                *(
                    t.substr(prefix_len + 1, length(t) - prefix_len - suffix_len)
                    for t in (left, right)
                )
            )

        max_suffix_len = least(length(left), length(right)) - prefix_len
        return let(
            _bisect_max_size(
                max_suffix_len, lambda size: right.endswith(left.substr(-size, size))
            ),
            slice_texts,
        )

    return let(common_prefix_length(left, right), strip_affixes)


def _bisect_max_size(limit: Column, predicate: Callable[[Column], Column]) -> Column:
    """Binary search for the largest size up to `limit` that satisfies `predicate`.

    The predicate must be monotonic: if it holds for a size, it holds for all smaller sizes.
    """

    def bisect(max_size: Column) -> Column:
        def extend(size: Column, step: Column) -> Column:
            candidate = size + step
            return (
                when(candidate > max_size, size)
                .when(predicate(candidate), candidate)
                .otherwise(size)
            )

        steps = expr(f"array{tuple(1 << power for power in reversed(range(31)))}")
        return aggregate(steps, lit(0), extend)

    return let(limit, bisect)


def _characters(text: Column) -> Column:
    return array_remove(split(text, ""), "")


def _band_mask(max_edits: int) -> int:
    return (1 << 2 * max_edits + 1) - 1


def _band_state(vertical_pos: Column, vertical_neg: Column, distance: Column) -> Column:
    return struct(
        vertical_pos.cast("long").alias("rises"),
        vertical_neg.cast("long").alias("falls"),
        distance.alias("distance"),
    )


def _match_mask(row_chars: Column, column: Column, max_edits: int) -> Column:
    """Return a bitmask of the band's rows whose character matches the column's character."""
    bits = (
        when(
            get(row_chars, column["at"] + (k - max_edits)) == column["char"], 1 << k
        ).otherwise(0)
        for k in range(2 * max_edits + 1)
    )
    return reduce(Column.bitwiseOR, bits)


def _diagonal_zeros(state: Column, matches: Column, max_edits: int) -> Column:
    """Return a bitmask of the band's cells that equal their upper-left neighbour."""
    vertical_pos = state["rises"]
    carry_bits = (matches.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
        vertical_pos
    )
    return (
        carry_bits.bitwiseOR(matches)
        .bitwiseOR(state["falls"])
        .bitwiseAND(_band_mask(max_edits))
    )


def _next_column(
    state: Column, diagonal_zeros: Column, target_mask: Column, max_edits: int
) -> Column:
    horizontal_pos = state["falls"].bitwiseOR(
        bitwise_not(diagonal_zeros.bitwiseOR(state["rises"]))
    )
    horizontal_neg = diagonal_zeros.bitwiseAND(state["rises"])
    shifted_zeros = shiftright(diagonal_zeros, 1)
    vertical_pos = horizontal_neg.bitwiseOR(
        bitwise_not(shifted_zeros.bitwiseOR(horizontal_pos))
    ).bitwiseAND(_band_mask(max_edits))
    distance = state["distance"] + (diagonal_zeros.bitwiseAND(target_mask) == 0).cast(
        "int"
    )
    return _band_state(vertical_pos, shifted_zeros.bitwiseAND(horizontal_pos), distance)
