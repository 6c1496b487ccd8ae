"""Match lines within clusters of variants or shared passages without materializing all pairs.

Such lines share many keys, so a join on keys would shuffle each pair once per key. Instead, a
cluster's texts are compared in a tiled semi-join that returns only the matching lines. Clustering
affects where two lines are compared, never whether: a non-member that shares keys with a cluster
is added to it as an external candidate (`is_guest`). The `family` column holds the cluster ID.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    reverse,
    sequence,
    split,
    when,
    zip_with,
)

from reeltide.llm.documents import array_sum, single_bit_mask
from reeltide.llm.edit_distance import common_prefix_length, within_variable_edits
from reeltide.models.tiles import spread_tiles, tile_count
from reeltide.operators.frames import union_by_name, with_columns_evaluated_once
from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import ScratchDir

_MIN_CLUSTER_SIZE = 16
_LINES_PER_BLOCK = 64
# Past this limit the block size grows instead, which bounds how often each text is replicated.
_MAX_BLOCKS = 16
_PAIRS_PER_TASK = 40_000
_CHAR_HISTOGRAM_BINS = 64


def key_region_mask() -> Column:
    """Return a single-bit mask for the line region containing a key. A line has up to 64 regions."""
    return single_bit_mask(
        ((col("offset") / col("length") + 1) / 2 * _region_count()).cast("int")
    )


def families_of(candidate_pairs: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Cluster the lines whose keys do not distinguish them from earlier lines.

    `candidate_pairs` has the number of `keys` and the region mask (`stretches`) that a line shares
    with a `partner`. A line qualifies if it is a variant, meaning it consists mostly of shared
    regions, or if its `found` or `aligned` segment count reaches `needed`. Its parent is its
    earliest partner with multiple shared keys, and its cluster ID is its grandparent, if any, or
    else its parent. Returns (rank, segments, is_variant, family, size).
    """
    variants = candidate_pairs.groupBy("rank").agg(
        F.max("segments").alias("segments"),
        F.min(when(col("keys") > 1, col("partner"))).alias("followed"),
        (2 * bit_count(bit_or("stretches")) >= F.max(_region_count())).alias(
            "is_variant"
        ),
        bool_or(greatest("found", "aligned") >= col("needed")).alias("is_candidate"),
    )
    variants = variants.filter("is_variant OR is_candidate").drop("is_candidate")
    variants = scratch.store(variants.dropna())
    grandparents = variants.select("rank", "followed").toDF("followed", "elder")
    parents = (
        variants.groupBy("followed").count().join(grandparents, "followed", "left")
    )
    parents = parents.withColumn("family", coalesce("elder", "followed"))
    cluster_size = F.sum("count").over(Window.partitionBy("family")).alias("size")
    large_clusters = parents.select("followed", "family", cluster_size).filter(
        col("size") >= _MIN_CLUSTER_SIZE
    )
    return join_lookup(
        variants, scratch.store(large_clusters), "followed", "inner"
    ).drop("followed")


def add_cluster_candidates(members: DataFrame, candidate_pairs: DataFrame) -> DataFrame:
    """Return (rank, family, asks, is_partner, is_guest) for members and external candidates.

    Members are on both the probe side (`asks`) and the partner side. An external candidate keeps
    the side it has in `candidate_pairs`, where it appears as either a `rank` or a `partner`.
    """
    external_candidates = candidate_pairs.filter(isnotnull("family")).select(
        coalesce("rank", "partner").alias("rank"),
        "family",
        isnull("partner").alias("asks"),
        isnotnull("partner").alias("is_partner"),
        lit(True).alias("is_guest"),
    )
    member_flags = {"asks": lit(True), "is_partner": lit(True), "is_guest": lit(False)}
    return union_by_name(
        members.select("rank", "family").withColumns(member_flags), external_candidates
    )


def with_char_histogram(members: DataFrame) -> DataFrame:
    """Add `letters`, a histogram of the characters in `line`, binned by character code."""
    characters = members.select("rank", explode(split("line", "")).alias("character"))
    char_bins = characters.filter("character != ''").select(
        "rank", pmod(F.ascii("character"), _CHAR_HISTOGRAM_BINS).alias("kind")
    )
    counts_sql = ", ".join(
        f"int(count(if(kind = {bin_id}, 1, null)))"
        for bin_id in range(_CHAR_HISTOGRAM_BINS)
    )
    return members.join(
        char_bins.groupBy("rank").agg(expr(f"array({counts_sql}) AS letters")), "rank"
    )


def drop_template_clusters(
    members: DataFrame,
    size_threshold: Column,
    load_texts: Callable[[DataFrame], DataFrame],
    scratch: ScratchDir,
) -> DataFrame:
    """Drop clusters of more than `size_threshold` lines whose variants share a template.

    Variants share a template if their common prefix and suffix cover at least half of the shortest
    one. Finer keys avoid most comparisons between such lines.
    """
    large_clusters = members.filter(col("is_variant") & (col("size") > size_threshold))
    if large_clusters.isEmpty():
        return members
    orientations = (col("line"), reverse("line"))
    affix_length = sum(
        common_prefix_length(F.min(text), F.max(text)) for text in orientations
    )
    is_template = (2 * affix_length >= F.min(F.length("line"))).alias("is_template")
    large_clusters = (
        large_clusters.join(load_texts(large_clusters.select("rank")), "rank")
        .groupBy("family")
        .agg(is_template)
    )
    templates = scratch.store(large_clusters.filter("is_template"))
    return scratch.store(join_lookup(members, templates, "family", "left_anti"))


def match_within_clusters(
    members: DataFrame,
    matched_ranks: DataFrame,
    allowed_edits: Callable[[Column], Column],
    scratch: ScratchDir,
) -> DataFrame:
    """Extend `matched_ranks` with near-duplicates of an earlier `line` in the same cluster.

    Most lines find a match in their cluster's first block, so only the unmatched lines are compared
    with the remaining blocks.
    """
    partners = members.filter("is_partner")
    is_near_duplicate = _is_near_duplicate(allowed_edits)
    for first_block, last_block in ((lit(0), lit(0)), (lit(1), col("blocks") - 1)):
        probes = members.filter("asks").join(matched_ranks, "rank", "left_anti")
        tile_plan = _plan_tiles(probes, partners).withColumns(
            {"first": first_block, "last": last_block}
        )
        tile_plan = scratch.store(tile_plan.filter("pairs > 0 AND first <= last"))
        block_fraction = (col("last") - col("first") + 1) / col("blocks")
        (num_pairs,) = tile_plan.agg(F.sum(col("pairs") * block_fraction)).first()
        if not num_pairs:
            break
        join_sides = (
            join_lookup(df, tile_plan, "family", "inner") for df in (probes, partners)
        )
        num_tasks = tile_count(scratch.spark, int(num_pairs), _PAIRS_PER_TASK)
        matched_ranks = matched_ranks.union(
            scratch.store(_match_in_tiles(*join_sides, is_near_duplicate, num_tasks))
        )
    return matched_ranks


def _plan_tiles(probes: DataFrame, partners: DataFrame) -> DataFrame:
    """Count probe blocks (`asking_blocks`), partner `blocks` and `pairs` for each cluster."""
    roles = union_by_name(
        probes.select("family", "asks"), partners.select("family", "is_partner")
    )
    probe_count = count("asks")
    partner_count = count("is_partner")
    return roles.groupBy("family").agg(
        _blocks(probe_count).alias("asking_blocks"),
        _blocks(partner_count).alias("blocks"),
        (probe_count * partner_count).alias("pairs"),
    )


def _match_in_tiles(
    probes: DataFrame, members: DataFrame, is_near_duplicate: Column, num_tasks: int
) -> DataFrame:
    """Return the ranks of probes that match an earlier member in blocks `first` to `last`."""
    num_probe_blocks = col("asking_blocks")
    block = col("block")
    probes = probes.withColumn("asking_block", pmod(F.hash("rank"), num_probe_blocks))
    probes = probes.withColumn("block", explode(sequence("first", "last")))
    members = members.withColumn("block", pmod(F.hash("rank"), col("blocks")))
    members = members.filter(block.between(col("first"), col("last")))
    members = members.withColumn(
        "asking_block", explode(sequence(lit(0), num_probe_blocks - 1))
    )
    # A tile ID collision between two clusters only causes extra comparisons.
    tile_id = (
        pmod(F.hash("family"), 2**30) + block * num_probe_blocks + col("asking_block")
    )

    def partition_by_tile(df: DataFrame) -> DataFrame:
        df = df.select(tile_id.alias("tile"), "rank", "is_guest", "letters", "line")
        tiles = spread_tiles(df, num_tasks)
        # This also stops Spark from pushing the semi-join below the shuffle that balances the work.
        return with_columns_evaluated_once(tiles, length=F.length("line"))

    partners = partition_by_tile(members)
    partners = partners.toDF(*(f"partner_{name}" for name in partners.columns))
    join_condition = (col("tile") == col("partner_tile")) & is_near_duplicate
    return (
        partition_by_tile(probes)
        .join(partners, join_condition, "left_semi")
        .select("rank")
        .distinct()
    )


def _is_near_duplicate(allowed_edits: Callable[[Column], Column]) -> Column:
    """Check whether a line's partner is an earlier near-duplicate, running cheaper tests first."""
    length = col("length")
    partner_length = col("partner_length")
    max_edits = allowed_edits(greatest(length, partner_length))
    length_diff = F.abs(length - partner_length)
    # An edit changes at most two histogram bins by one, or one bin and the length.
    histogram_distance = array_sum(
        zip_with("letters", "partner_letters", lambda a, b: F.abs(a - b))
    )
    return (
        when((col("partner_rank") >= col("rank")) | (length_diff > max_edits), False)
        .when(col("is_guest") & col("partner_is_guest"), False)
        .when(histogram_distance + length_diff > 2 * max_edits, False)
        .otherwise(within_variable_edits(col("partner_line"), col("line"), max_edits))
    )


def _blocks(line_count: Column) -> Column:
    return least(ceil(line_count / _LINES_PER_BLOCK), lit(_MAX_BLOCKS)).cast("int")


def _region_count() -> Column:
    return least("segments", lit(64))
