"""Blocking keys that guarantee a shared key for lines within a small edit distance.

A line with at most k edits is split into k + 1 segments, so at least one segment is unchanged and
is shifted by no more than the number of segments on either side of it (Li, Deng, Wang and Feng
2011, "Pass-Join"). A line is `indexed` by its segments and probes with the substrings at those
shifts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    encode,
    explode,
    greatest,
    least,
    lit,
    overlay,
    reverse,
    sequence,
    shiftright,
    substring,
    when,
    xxhash64,
)

from reeltide.llm.buckets import apply_bloom_filter
from reeltide.llm.edit_distance import common_prefix_length
from reeltide.operators.frames import union_by_name, with_columns_evaluated_once
from reeltide.sources.scratch import ScratchDir

_MAX_REFINEMENTS = 3
# With more edits, re-segmenting creates so many keys that it only helps if the remainder is short.
SMALL_EDIT_THRESHOLD = 3
# Number of segments at each end that get distinct labels. The middle segments share one label.
_OUTER_SEGMENTS = 9
_MIDDLE_SEGMENT_LABEL = -1


def build_segment_keys(
    lines: DataFrame,
    max_edits: int | Column,
    min_chars: int | Column,
    edit_percent: int = 0,
) -> DataFrame:
    """Return one row per `key`, with `at`, `width` and `rest`, for lines of at least `min_chars`.

    Two lines share a key if they are within `max_edits`, or within `edit_percent` of the longer
    line's length. Segments are as wide as the line's length class allows. Even segments are counted
    from the start of the line and odd ones from the end. In the middle of a long line, where the
    shifts of adjacent segments overlap, all segments share one label, so a line probes once per
    character and length class.
    """
    sized_lines = with_columns_evaluated_once(lines, length=F.length("line"))
    classified_lines = with_length_classes(
        sized_lines, max_edits, min_chars, edit_percent
    )
    keys = union_by_name(
        build_index_keys(classified_lines), build_probe_keys(classified_lines)
    )
    return keys.select(*lines.columns, "key", "indexed", "at", "width", rest_of_line())


def with_length_classes(
    lines: DataFrame,
    max_edits: int | Column,
    min_chars: int | Column,
    edit_percent: int = 0,
) -> DataFrame:
    """Explode each line by every `size_class` a match could have. `is_own` marks its own class."""
    length = col("length")
    edits = col("most_edits")
    size_class = col("size_class")
    eligible_lines = with_columns_evaluated_once(
        lines.filter(length >= min_chars),
        most_edits=max_allowed_edits(length, max_edits, edit_percent),
        own_class=_length_class(length, max_edits),
    )
    length_bounds = (greatest(length - edits, lit(min_chars)), length + edits)
    length_classes = explode(
        sequence(*(_length_class(bound, max_edits) for bound in length_bounds))
    )
    classified_lines = with_columns_evaluated_once(
        eligible_lines.withColumn("size_class", length_classes),
        width=_segment_width(size_class, max_edits, edit_percent),
        is_own=size_class == col("own_class"),
    )
    # The middle of a line is probed at every character anyway, so it gets all segments that fit.
    segment_count = when(edits < 2 * _OUTER_SEGMENTS, edits + 1).otherwise(
        _scale_length(length, 1, col("width"))
    )
    return with_columns_evaluated_once(classified_lines, segments=segment_count)


def probed_segment_count(
    length: Column, segment_count: Column, max_edits: int, edit_percent: int
) -> Column:
    """Return how many of a partner's segments a line of the given `length` probes for.

    Each edit between the two lines prevents at most one of these segments from matching.
    """
    edits = max_allowed_edits(length, max_edits, edit_percent)
    return when(edits < 2 * _OUTER_SEGMENTS, least(segment_count, edits + 1)).otherwise(
        segment_count
    )


def build_index_keys(classified_lines: DataFrame) -> DataFrame:
    """Build an index key for each segment of the lines returned by `with_length_classes`."""
    own_class_lines = _with_code_points(classified_lines.filter("is_own"))
    segments = own_class_lines.withColumn(
        "segment", explode(sequence(lit(0), col("segments") - 1))
    )
    return _with_segment_key(
        segments.withColumns({"label": _segment_label(), "at": _segment_offset() + 1}),
        indexed=True,
    )


def build_probe_keys(classified_lines: DataFrame) -> DataFrame:
    """Build probe keys for the shifted substrings of the lines returned by `with_length_classes`.

    A line's own segments are excluded.
    """
    length = col("length")
    edits = col("most_edits")
    width = col("width")
    segment = col("segment")
    position = col("at")
    edge_distance = shiftright(segment, 1)
    is_outer = edge_distance < _OUTER_SEGMENTS
    margin = _OUTER_SEGMENTS * (width - 1)
    # After the outer segments, each segment index refers to one region in the middle of the line.
    num_regions = _scale_length(length - 2 * margin, 1, width)
    last_segment = when(edits < 2 * _OUTER_SEGMENTS, edits).otherwise(
        2 * _OUTER_SEGMENTS + num_regions - 1
    )
    region_start = margin + (segment - 2 * _OUTER_SEGMENTS) * width
    min_offset = when(is_outer, _segment_offset() - edge_distance).otherwise(
        region_start
    )
    max_offset = when(is_outer, _segment_offset() + edge_distance).otherwise(
        region_start + width - 1
    )
    windows = with_columns_evaluated_once(
        _with_code_points(classified_lines).withColumn(
            "segment", explode(sequence(lit(0), last_segment))
        ),
        first=greatest(min_offset, lit(0)) + 1,
        final=least(max_offset, length - width) + 1,
        label=_segment_label(),
        home=when(is_outer, _segment_offset() + 1),
    ).filter("first <= final")

    def is_middle_segment(offset: Column, side: int) -> Column:
        inner_bound = (col("segments") - 1 - side) * width
        is_inner = (offset >= _OUTER_SEGMENTS * width) & (2 * offset <= inner_bound)
        return is_inner & (offset % width == 0)

    in_middle = is_middle_segment(position - 1, 0) | is_middle_segment(
        length - width - position + 1, 1
    )
    is_own_segment = col("is_own") & coalesce(position == col("home"), in_middle)
    substrings = windows.withColumn("at", explode(sequence("first", "final")))
    return _with_segment_key(substrings.filter(~is_own_segment), indexed=False)


def rest_of_line() -> Column:
    """Return the `rest` column: `line` with the key's substring removed."""
    return overlay("line", lit(""), "at", "width").alias("rest")


def hot_key_threshold(segment_count: Column, crowd: int) -> Column:
    """Return how many lines with `segment_count` segments can share a key before refining it helps.

    The threshold is `crowd` for short lines. It scales for longer ones because the number of
    refined keys is quadratic in the segment count.
    """
    return crowd * greatest(
        F.pow(segment_count / (SMALL_EDIT_THRESHOLD + 1), 2), lit(1)
    )


def thinned_out(
    keys: DataFrame, max_edits: int | Column, crowd: int, scratch: ScratchDir
) -> DataFrame:
    """Refine hot keys shared by more than `crowd` lines and return (place, key, indexed).

    Such lines usually come from one template. Near-duplicates still match after removing the shared
    segment and the group's common prefix and suffix, so the remainder is segmented again using the
    group's largest `max_edits`. Keys that remain hot are left as they are.
    """
    final_keys, keys, edits = [], keys.withColumn("edits", lit(max_edits)), col("edits")
    for _ in range(_MAX_REFINEMENTS):
        key_stats = keys.groupBy("key").agg(
            count("*").alias("size"),
            F.min(F.length("rest")).alias("shortest"),
            bool_or("indexed").alias("can_match"),
            F.max(edits).alias("edits"),
        )
        hot_keys = scratch.store(
            key_stats.filter((col("size") > crowd) & (col("shortest") > edits))
        )
        if hot_keys.isEmpty():
            break
        hot_rows = (
            apply_bloom_filter(keys, hot_keys, "key")
            .drop("line", "edits")
            .join(hot_keys, "key")
        )
        hot_rows = scratch.store(hot_rows.filter("can_match"))
        affixes = scratch.store(_find_common_affixes(hot_rows))
        final_keys += [
            keys.join(hot_keys, "key", "left_anti"),
            hot_rows.join(affixes, "key", "left_anti"),
        ]
        keys = build_segment_keys(
            scratch.store(_strip_group_affixes(hot_rows, affixes)), edits, edits + 1
        ).select(
            "place",
            xxhash64("parent", "key").alias("key"),
            (col("parent_indexed") & col("indexed")).alias("indexed"),
            "rest",
            "edits",
        )
    return union_by_name(
        *(df.select("place", "key", "indexed") for df in [*final_keys, keys])
    )


def _with_code_points(lines: DataFrame) -> DataFrame:
    """Add `codes`, the line in fixed-width UTF-32, so substrings can be located without a scan."""
    return with_columns_evaluated_once(lines, codes=encode("line", "UTF-32"))


def _with_segment_key(substrings: DataFrame, indexed: bool) -> DataFrame:
    key = xxhash64("label", substring("codes", 4 * col("at") - 3, 4 * col("width")))
    return substrings.withColumns({"key": key, "indexed": lit(indexed)}).drop("codes")


def _segment_label() -> Column:
    segment = col("segment")
    return xxhash64(
        "size_class",
        when(segment < 2 * _OUTER_SEGMENTS, segment).otherwise(_MIDDLE_SEGMENT_LABEL),
    )


def _segment_offset() -> Column:
    """Return the zero-based character offset of a `segment` within its line."""
    segment, width = col("segment"), col("width")
    offset = shiftright(segment, 1) * width
    return when(segment % 2 == 0, offset).otherwise(col("length") - offset - width)


def _find_common_affixes(hot_rows: DataFrame) -> DataFrame:
    """Find the common prefix (`head`) and suffix (`tail`) lengths for each hot key.

    The lengths are capped to leave at least one character per segment.
    """
    remainder = col("rest")
    min_length = F.min("shortest")
    edits = F.max("edits")
    max_affix_length = min_length - (edits + 1)
    prefix_length = least(
        common_prefix_length(F.min(remainder), F.max(remainder)), max_affix_length
    )
    reversed_text = reverse(remainder)
    suffix_length = least(
        common_prefix_length(F.min(reversed_text), F.max(reversed_text)),
        max_affix_length - prefix_length,
    )
    min_affix_length = (
        when(edits > SMALL_EDIT_THRESHOLD, min_length / 2).otherwise(0).alias("needed")
    )
    affixes = hot_rows.groupBy("key").agg(
        prefix_length.alias("head"), suffix_length.alias("tail"), min_affix_length
    )
    return affixes.filter("head + tail >= needed")


def _strip_group_affixes(hot_rows: DataFrame, affixes: DataFrame) -> DataFrame:
    """Strip each key group's common prefix and suffix from the `rest` of its rows."""
    remainder = col("rest")
    prefix_length = col("head")
    suffix_length = col("tail")
    return hot_rows.join(affixes, "key").select(
        "place",
        "edits",
        col("key").alias("parent"),
        col("indexed").alias("parent_indexed"),
        substring(
            remainder,
            prefix_length + 1,
            F.length(remainder) - prefix_length - suffix_length,
        ).alias("line"),
    )


def max_allowed_edits(
    length: Column, max_edits: int | Column, edit_percent: int
) -> Column:
    """Return the edit distance allowed between a line and its longest possible near-duplicate."""
    return greatest(
        lit(max_edits), _scale_length(length, edit_percent, 100 - edit_percent)
    )


def _length_class(length: Column, max_edits: int | Column) -> Column:
    """Bucket by characters per segment: one class per value up to 8, then two per doubling."""
    segment_length = _scale_length(length, 1, max_edits + 1)
    bit_length = F.length(F.bin(segment_length))
    leading_bits = call_function("shiftright", segment_length, bit_length - 2)
    return when(segment_length < 8, segment_length).otherwise(
        2 * bit_length + leading_bits - 2
    )


def _segment_width(
    size_class: Column, max_edits: int | Column, edit_percent: int
) -> Column:
    """Return a width at which every line in the class fits one more segment than its edit limit."""
    decoded_length = call_function(
        "shiftleft", 2 + size_class % 2, shiftright(size_class, 1) - 2
    )
    segment_length = when(size_class < 8, size_class).otherwise(decoded_length)
    min_length = segment_length.cast("long") * (max_edits + 1)
    return least(
        segment_length,
        _scale_length(
            min_length,
            100 - edit_percent,
            min_length * edit_percent + 100 - edit_percent,
        ),
    )


def _scale_length(length: Column, numerator: int, denominator: int | Column) -> Column:
    return (length.cast("long") * numerator / denominator).cast("int")
