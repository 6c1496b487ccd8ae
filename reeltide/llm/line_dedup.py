"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

The edit distance threshold grows with line length. Candidate pairs come from a join on line
segments and are verified with banded edit distance, using only built-in Spark functions. Documents
are sorted once; after that only hashes are shuffled, and text is fetched just for candidates. Exact
duplicates are removed before the join.

The first pass compares each line with the best candidates among the earliest lines for its keys,
which resolves a group of near duplicates without an all-pairs comparison. Unmatched lines are then
compared with all their remaining candidates, with hot keys split into finer keys and tiled. Text is
fetched for these pairs only if they share the minimum number of segments required for a match.
Large groups of variants of one line are collapsed into a single cluster (`family`) in that join.
Cluster members are compared in tiles with each other and with the cluster's candidate lines.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bit_or,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from reeltide.llm.buckets import (
    FILTER_KEYS,
    BlockedBloomFilter,
    apply_bloom_filter,
    sharing_a_key,
)
from reeltide.llm.documents import (
    WHITE_SPACE,
    wrap_rows,
    document_key,
    let,
    unwrap_rows,
    sanitize_text,
)
from reeltide.llm.edit_distance import (
    may_be_within_edits,
    bigram_signature,
    within_edits,
    within_variable_edits,
)
from reeltide.llm.line_families import (
    families_of,
    match_within_clusters,
    key_region_mask,
    add_cluster_candidates,
    with_char_histogram,
    drop_template_clusters,
)
from reeltide.llm.line_pairs import (
    join_across_clusters,
    with_spans,
    cluster_probe_key,
    centre_offset,
    collapse_cluster_keys,
    edit_distance_lower_bound,
    is_clustered,
    pair_grouping_columns,
    aggregate_spans,
)
from reeltide.llm.line_segments import (
    SMALL_EDIT_THRESHOLD,
    hot_key_threshold,
    build_index_keys,
    max_allowed_edits,
    build_probe_keys,
    rest_of_line,
    probed_segment_count,
    thinned_out,
    with_length_classes,
)
from reeltide.operators.frames import union_by_name, with_columns_evaluated_once
from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import ScratchDir, materialize, passing_shuffles

# Lines are stored sorted by length in small row groups, so scans can skip irrelevant lengths.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(2**21),
    "parquet.enable.dictionary": "false",
}
_DIGEST_COLUMNS = ["hash0", "hash1"]
_PARTNER_COLUMNS = ("offset", "length", "segments")
_PAIR_COLUMNS = ["rank", "partner", "allowed"]
# Candidates checked per line in the first pass. If none match, the rest are checked later.
_INITIAL_ATTEMPTS = 2


@dataclass(frozen=True)
class LineMatchSettings:
    """Settings for exact and near-duplicate line matching.

    Lines match if they are equal, or if both have at least `min_chars` characters and are within
    the edit distance threshold: the greater of `max_edits` and `edit_percent` of the longer line's
    length. `block_size` is the number of distinct lines per block for a hot key.
    """

    max_edits: int = 2
    min_chars: int = 20
    block_size: int = 512
    edit_percent: int = 5

    def __post_init__(self) -> None:
        if self.min_chars < 4 * (self.max_edits + 1):
            raise ValueError("min_chars must leave each segment four characters")
        if not 0 <= self.edit_percent <= 20:
            raise ValueError(
                "edit_percent must be from 0 to 20, for segments to tell lines apart"
            )

    def allowed_edits(self, length: Column) -> Column:
        """Return the edit distance threshold for a pair whose longer line has the given length."""
        proportional_edits = (length.cast("long") * self.edit_percent / 100).cast("int")
        return greatest(proportional_edits, lit(self.max_edits))


def dedup_lines(
    docs: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Return `doc_id`, `n_lines`, `n_removed_lines` and the deduplicated `text` for each row.

    Text is split on line feeds and lines are trimmed before comparison. A line is removed if it
    matches an earlier line in the same or an earlier document, even if that line is also removed.
    Blank lines and null text are preserved, and duplicate rows are not matched against each other.
    Lines are compared in full regardless of length, extra columns are ignored, and empty input
    returns no rows.
    """
    return _with_removed_lines(docs, match).select(
        "row.doc_id",
        coalesce(regexp_count("row.text", lit("\n")) + 1, lit(0)).alias("n_lines"),
        coalesce(array_size("removed"), lit(0)).alias("n_removed_lines"),
        _remaining_text().alias("text"),
    )


def drop_repeated_lines(
    docs: DataFrame, match: LineMatchSettings = LineMatchSettings()
) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines` and drop rows that become blank as a result.

    Rows whose text was already null or blank, duplicate rows and all columns are preserved.
    """
    rows = with_columns_evaluated_once(
        _with_removed_lines(docs, match), remaining=_remaining_text()
    )
    became_blank = col("removed").isNotNull() & ~col("remaining").rlike(
        f"[^{WHITE_SPACE}]"
    )
    return unwrap_rows(rows.filter(~became_blank), col("remaining"))


def _with_removed_lines(docs: DataFrame, match: LineMatchSettings) -> DataFrame:
    with ScratchDir(docs.sparkSession) as scratch, passing_shuffles(docs.sparkSession):
        lines = scratch.store(
            _explode_lines(docs).sortWithinPartitions("length"), _SMALL_ROW_GROUPS
        )
        first_occurrences = scratch.store(_get_first_occurrences(lines))
        retained_lines = first_occurrences.join(
            _find_near_duplicates(lines, first_occurrences, match, scratch),
            "rank",
            "left_anti",
        )
        duplicates_by_doc = lines.join(retained_lines, "rank", "left_anti").groupBy(
            "document"
        )
        removed_lines = materialize(
            duplicates_by_doc.agg(collect_list("number").alias("removed"))
        )
    return wrap_rows(docs).join(removed_lines, "document", "left")


def _remaining_text() -> Column:
    def join_retained_lines(lines: Column) -> Column:
        retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
        return array_join(transform(retained_indices, lambda index: lines[index]), "\n")

    text = col("row.text")
    deduped_text = let(split(text, "\n"), join_retained_lines)
    return when(col("removed").isNull(), text).otherwise(deduped_text)


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank `line`, with its `document`, `number`, `length` and digest.

    `rank` is a unique id that increases in corpus order. Input rows are deduplicated first.
    """
    row_number = F.row_number().over(Window.partitionBy("document").orderBy(lit(0)))
    sorted_docs = docs.select(document_key(), "text").repartitionByRange("document")
    sorted_docs = (
        sorted_docs.withColumn("copy", row_number)
        .filter("copy = 1")
        .sortWithinPartitions("document")
    )
    numbered_lines = posexplode(split("text", "\n")).alias("number", "padded")
    lines = sorted_docs.select("document", numbered_lines)
    lines = with_columns_evaluated_once(
        lines, trimmed=_trim_line(col("padded"))
    ).filter("trimmed != ''")
    return with_columns_evaluated_once(lines, line=sanitize_text("trimmed")).select(
        "document",
        "number",
        "line",
        F.length("line").alias("length"),
        *(
            xxhash64(lit(seed), "trimmed").alias(name)
            for seed, name in enumerate(_DIGEST_COLUMNS)
        ),
        monotonically_increasing_id().alias("rank"),
    )


def _trim_line(line: Column) -> Column:
    # Spark's trim indexes every character first, so only apply it to lines that need trimming.
    padding_checks = (
        line.startswith(space) | line.endswith(space) for space in WHITE_SPACE
    )
    return when(
        reduce(operator.or_, padding_checks), btrim(line, lit(WHITE_SPACE))
    ).otherwise(line)


def _get_first_occurrences(lines: DataFrame) -> DataFrame:
    """Deduplicate lines by 128-bit hash and return the (rank, length) of each first occurrence."""
    first_occurrences = lines.groupBy(_DIGEST_COLUMNS).agg(
        *(F.min(name).alias(name) for name in ("rank", "length"))
    )
    return first_occurrences.drop(*_DIGEST_COLUMNS)


def _find_near_duplicates(
    lines: DataFrame,
    first_occurrences: DataFrame,
    match: LineMatchSettings,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ranks of first occurrences that are near duplicates of an earlier line.

    The result may also include a few exact duplicates.
    """

    def fetch_texts(rows: DataFrame) -> DataFrame:
        ranks = scratch.store(rows.distinct())
        filtered_lines = apply_bloom_filter(
            _with_rank_hash(lines), _with_rank_hash(ranks), "spot"
        )
        return filtered_lines.join(ranks, "rank").select("rank", "line")

    keys = _find_shared_keys(lines, first_occurrences, match, scratch)
    is_near = _is_near_duplicate(match)
    earliest_pairs = scratch.store(_build_earliest_pairs(keys, match))
    initial_pairs = scratch.store(
        _likeliest(earliest_pairs.filter("found >= needed")).select(_PAIR_COLUMNS)
    )
    matched_ranks = scratch.store(
        _matched(initial_pairs, fetch_texts, is_near, match, scratch)
    )
    clusters = families_of(
        earliest_pairs.filter(
            col("allowed") > max(SMALL_EDIT_THRESHOLD, match.max_edits)
        ),
        scratch,
    )
    hot_threshold = hot_key_threshold(col("segments"), match.block_size)
    clusters = drop_template_clusters(
        scratch.store(clusters), hot_threshold, fetch_texts, scratch
    )

    keys = scratch.store(
        _get_active_keys(
            keys, _build_line_states(first_occurrences, clusters, matched_ranks)
        )
    )
    candidates = _open_pairs(keys, fetch_texts, match, scratch).filter(
        _is_feasible_segment(match)
    )
    candidates = candidates.groupBy(*pair_grouping_columns()).agg(
        *_segment_overlap(match)
    )
    candidates = scratch.store(candidates.filter("found >= needed"))
    if not clusters.isEmpty():
        clusters = add_cluster_candidates(clusters, candidates)
        texts = with_char_histogram(scratch.store(fetch_texts(clusters.select("rank"))))
        clusters = scratch.store(clusters.join(texts, "rank"))
        matched_ranks = match_within_clusters(
            clusters, matched_ranks, match.allowed_edits, scratch
        )
    remaining_pairs = candidates.filter(isnull("family")).select(_PAIR_COLUMNS)
    remaining_pairs = scratch.store(
        remaining_pairs.join(initial_pairs, _PAIR_COLUMNS, "left_anti")
    )
    return matched_ranks.union(
        _matched(remaining_pairs, fetch_texts, is_near, match, scratch)
    )


def _assign_length_classes(lines: DataFrame, match: LineMatchSettings) -> DataFrame:
    return with_length_classes(
        lines, match.max_edits, match.min_chars, match.edit_percent
    )


def _find_shared_keys(
    lines: DataFrame,
    first_occurrences: DataFrame,
    match: LineMatchSettings,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the join keys that a line may share with a different line.

    Rows include the columns added by `_with_earliest_partner`, but not the line text.
    """
    columns = ["rank", "key", "length", "segments", "width", "indexed", centre_offset()]
    batch_results = []
    for batch in _batch_length_classes(first_occurrences, match):
        with ScratchDir(scratch.spark) as batch_scratch:
            is_in_batch = col("length").between(batch.shortest, batch.longest)
            # False positives let a few exact duplicates through; the line state join drops them.
            bloom_filter = BlockedBloomFilter.of(
                _with_rank_hash(first_occurrences.filter(is_in_batch)), "spot"
            ).stored(batch_scratch)
            batch_lines = bloom_filter.sift(
                _with_rank_hash(lines.filter(is_in_batch)), "spot"
            )
            batch_lines = _assign_length_classes(batch_lines, match).filter(
                col("size_class").isin(batch.classes)
            )
            index_keys, probe_keys = build_index_keys(batch_lines).select(
                columns
            ), build_probe_keys(batch_lines).select(columns)
            keys = sharing_a_key(
                index_keys, probe_keys, "rank", batch.segments, batch_scratch
            )
            batch_results.append(scratch.store(_with_earliest_partner(keys, match)))
    return union_by_name(*batch_results)


@dataclass(frozen=True)
class _LengthClassBatch:
    """A batch of length classes, its segment count and the range of line lengths that probe it."""

    classes: list[int]
    segments: int
    shortest: int
    longest: int


def _batch_length_classes(
    first_occurrences: DataFrame, match: LineMatchSettings
) -> list[_LengthClassBatch]:
    """Group consecutive length classes into batches whose segments fit in one Bloom filter.

    Keys are never shared between classes, so each batch is searched independently. There are only
    a few dozen classes, so collecting them to the driver is safe.
    """
    length_counts = _assign_length_classes(
        first_occurrences.groupBy("length").count(), match
    )
    indexed_segments = F.sum(when(col("is_own"), col("count") * col("segments")))
    class_stats = length_counts.groupBy("size_class").agg(
        indexed_segments, F.min("length"), F.max("length")
    )
    batches = []
    for size_class, segment_count, min_length, max_length in sorted(
        class_stats.collect()
    ):
        if not segment_count:
            continue
        batch = _LengthClassBatch([size_class], segment_count, min_length, max_length)
        if batches and batches[-1].segments + segment_count <= FILTER_KEYS:
            previous = batches.pop()
            total_segments = previous.segments + segment_count
            batch = _LengthClassBatch(
                [*previous.classes, size_class],
                total_segments,
                previous.shortest,
                max_length,
            )
        batches.append(batch)
    return batches or [_LengthClassBatch([], 0, 0, 0)]


def _with_earliest_partner(keys: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Add each key's earliest indexed line as `partner`, and flag active probes in `asks`.

    A row is an active probe if it comes after that partner and could be within the edit distance
    threshold of the key's indexed rows. Other probe rows are dropped.
    """
    partner_columns = (
        min_by(name, "rank").alias(f"partner_{name}") for name in _PARTNER_COLUMNS
    )
    aggregations = (
        F.min("rank").alias("partner"),
        *partner_columns,
        *aggregate_spans("partner_"),
    )
    earliest_partners = (
        with_spans(keys.filter("indexed")).groupBy("key").agg(*aggregations)
    )
    keys = with_spans(join_lookup(keys, earliest_partners, "key", "inner"))
    keys = keys.withColumn(
        "asks", (col("partner") < col("rank")) & _is_feasible_segment(match)
    )
    pair_columns = (
        prefix + name for prefix in ("", "partner_") for name in _PARTNER_COLUMNS
    )
    keys = keys.select(
        "key", "rank", "partner", "width", "indexed", "asks", *pair_columns
    )
    return keys.filter("indexed OR asks")


def _build_earliest_pairs(keys: DataFrame, match: LineMatchSettings) -> DataFrame:
    """Pair each line with the earliest partner for each of its keys and aggregate their overlap.

    `keys` counts the shared keys and `stretches` is a bitmask of the regions they fall in.
    `aligned` counts keys at the same offset from the start, or from the end, in both lines.
    """
    offset_diff, length_diff = (
        F.abs(col(n) - col(f"partner_{n}")) for n in ("offset", "length")
    )
    pairs = with_spans(with_spans(keys.filter("asks")), "partner_")
    pairs = pairs.withColumn("partner_weight", lit(1))
    return pairs.groupBy("rank", "partner").agg(
        *_segment_overlap(match),
        count("*").alias("keys"),
        count_if(offset_diff == length_diff).alias("aligned"),
        bit_or(key_region_mask()).alias("stretches"),
        F.max("segments").alias("segments"),
    )


def _likeliest(pairs: DataFrame) -> DataFrame:
    """Return each line's top candidate pairs, ranked by shared segment count (`found`)."""
    window = Window.partitionBy("rank").orderBy(desc("found"), "partner")
    return pairs.withColumn("turn", F.row_number().over(window)).filter(
        col("turn") <= _INITIAL_ATTEMPTS
    )


def _build_line_states(
    first_occurrences: DataFrame, clusters: DataFrame, matched_ranks: DataFrame
) -> DataFrame:
    """Return each first occurrence's rank, cluster id (`family`) and matched flag (`settled`)."""
    rows = union_by_name(
        first_occurrences,
        clusters.select("rank", "family"),
        matched_ranks.withColumn("settled", lit(True)),
    )
    states = rows.groupBy("rank").agg(
        coalesce(F.max("family"), -1 - col("rank")).alias("family"),
        (count("settled") > 0).alias("settled"),
        (count("length") > 0).alias("is_first"),
    )
    return states.filter("is_first").drop("is_first")


def _get_active_keys(keys: DataFrame, states: DataFrame) -> DataFrame:
    """Return index keys and the active probe keys of unmatched lines, one row per line and key.

    `weight` is the number of the line's `segments` that the key represents.
    """
    keys = keys.join(states, "rank").withColumn("asks", col("asks") & ~col("settled"))
    grouped_keys = with_spans(keys.filter("indexed OR asks")).groupBy(
        "rank", "family", "key"
    )
    return grouped_keys.agg(
        *(F.max(name).alias(name) for name in ("asks", "indexed", "segments", "width")),
        count_if("indexed").alias("weight"),
        *aggregate_spans(),
    )


def _open_pairs(
    keys: DataFrame,
    texts_of: Callable[[DataFrame], DataFrame],
    match: LineMatchSettings,
    scratch: ScratchDir,
) -> DataFrame:
    """Join each unmatched line or cluster to every `partner` outside its cluster, per shared key."""
    hot_threshold = hot_key_threshold(F.max("segments"), match.block_size)
    is_hot_key = (count_if(~is_clustered()) > hot_threshold).alias("is_crowded")
    probe_keys = scratch.store(
        keys.filter("asks").groupBy(cluster_probe_key()).agg(is_hot_key)
    )
    hot_keys = probe_keys.filter("is_crowded")
    refined_keys = []
    if not hot_keys.isEmpty():
        # A key that repeats within a line leaves no unique remainder to split, so it is only tiled.
        repeated_keys = keys.filter("lowest != highest").select("key").distinct()
        hot_keys = scratch.store(hot_keys.join(repeated_keys, "key", "left_anti"))
        refined_keys = [
            _refine_hot_keys(
                keys.join(hot_keys, "key", "left_semi"), texts_of, match, scratch
            )
        ]
        keys = keys.join(hot_keys, "key", "left_anti")
    join_keys = union_by_name(
        apply_bloom_filter(collapse_cluster_keys(keys), probe_keys, "key"),
        *refined_keys,
    )
    return join_across_clusters(join_keys, match.block_size, scratch)


def _refine_hot_keys(
    keys: DataFrame,
    texts_of: Callable[[DataFrame], DataFrame],
    match: LineMatchSettings,
    scratch: ScratchDir,
) -> DataFrame:
    """Split hot keys into finer keys. Each hot key must be a single segment of its indexed lines."""
    members = keys.join(texts_of(keys.select("rank")), "rank")
    members = members.withColumn("at", shiftright(col("lowest") + col("longest"), 1))
    line_metadata = struct(
        "rank", "family", "asks", "shortest", "longest", "segments"
    ).alias("place")
    members = scratch.store(
        members.select(line_metadata, "key", "indexed", rest_of_line())
    )
    max_edits = match.allowed_edits(col("place.longest"))
    refined_keys = thinned_out(members, max_edits, match.block_size, scratch)
    refined_keys = refined_keys.groupBy("place", "key").agg(
        bool_or("indexed").alias("indexed")
    )
    return refined_keys.select("place.*", "key", "indexed", lit(1).alias("weight"))


def _max_pair_edits(match: LineMatchSettings) -> Column:
    """Return the maximum edit distance between near duplicates from the two sides of a pair."""
    lengths = col("longest"), col("partner_longest")
    shorter_side_limit = max_allowed_edits(
        least(*lengths), match.max_edits, match.edit_percent
    )
    return least(match.allowed_edits(greatest(*lengths)), shorter_side_limit)


def _is_feasible_segment(match: LineMatchSettings) -> Column:
    """Check whether a pair's key could be a segment left unchanged by the allowed edits."""
    return edit_distance_lower_bound() <= _max_pair_edits(match)


def _segment_overlap(match: LineMatchSettings) -> list[Column]:
    """Build per-pair aggregations for `allowed` edits and shared segments `needed` and `found`."""
    length = col("shortest")
    segments = col("partner_segments")
    probed_segments = probed_segment_count(
        length, segments, match.max_edits, match.edit_percent
    )
    return [
        F.max(_max_pair_edits(match)).alias("allowed"),
        F.min(probed_segments - _max_pair_edits(match)).alias("needed"),
        F.sum(when(_is_feasible_segment(match), col("partner_weight"))).alias("found"),
    ]


def _is_near_duplicate(match: LineMatchSettings) -> Column:
    """Check whether `line` is a near duplicate of `earlier`.

    Their bigram signatures are read from `signature` and `signed`, respectively.
    """
    line = col("line")
    earlier_line = col("earlier")
    allowed_edits = col("allowed")
    passes_prefilter = may_be_within_edits(
        col("signature"), col("signed"), match.max_edits
    )
    return when(
        allowed_edits > match.max_edits,
        within_variable_edits(earlier_line, line, allowed_edits),
    ).when(passes_prefilter, within_edits(earlier_line, line, match.max_edits))


def _matched(
    pairs: DataFrame,
    texts_of: Callable[[DataFrame], DataFrame],
    is_near: Column,
    match: LineMatchSettings,
    scratch: ScratchDir,
) -> DataFrame:
    """Verify candidate pairs and return the ranks of lines that match at least one partner."""
    texts = texts_of(pairs.select(explode(array("rank", "partner")).alias("rank")))
    is_short = match.allowed_edits(F.length("line")) == match.max_edits
    signature = when(is_short, bigram_signature(col("line")))
    texts = scratch.store(texts.withColumn("signature", signature))
    partners = pairs.withColumnRenamed("rank", "asker").join(
        texts.toDF("partner", "earlier", "signed"), "partner"
    )
    is_probe_line = col("rank") == col("asker")
    return texts.join(partners, is_probe_line & is_near, "left_semi").select("rank")


def _with_rank_hash(rows: DataFrame) -> DataFrame:
    return rows.withColumn("spot", xxhash64("rank"))
