"""Generate candidate line pairs by joining on keys, treating each cluster as a single line.

Each side of a pair has a length span (`shortest` to `longest`) and a key offset span (`lowest` to
`highest`). A predicate on spans passes if it would pass for any pair of the lines they cover.
The `family` column holds the cluster ID, or a unique negative value for an unclustered line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from reeltide.operators.frames import union_by_name
from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import ScratchDir

_SPANS = {"length": ("shortest", "longest"), "offset": ("lowest", "highest")}
_BOUNDS = [bound for span in _SPANS.values() for bound in span]


def centre_offset() -> Column:
    """Return a key's `offset` from the line centre in half characters. An edit shifts it by one."""
    return (2 * col("at") - col("length")).alias("offset")


def with_spans(df: DataFrame, prefix: str = "") -> DataFrame:
    """Add single-value spans for `length` and `offset`. All column names start with `prefix`."""
    bounds = {
        prefix + bound: col(prefix + name)
        for name, span in _SPANS.items()
        for bound in span
    }
    return df.withColumns(bounds)


def aggregate_spans(prefix: str = "") -> list[Column]:
    """Return min/max aggregates that cover a group's spans, aliased with `prefix`."""
    return [
        agg_func(bound).alias(prefix + bound)
        for span in _SPANS.values()
        for agg_func, bound in zip((F.min, F.max), span)
    ]


def edit_distance_lower_bound() -> Column:
    """Return a lower bound on edit distance from the gaps between the spans of a pair."""
    prefix_pairs = ("", "partner_"), ("partner_", "")
    gaps = (
        col(a + low) - col(b + high)
        for low, high in _SPANS.values()
        for a, b in prefix_pairs
    )
    return greatest(*gaps)


def is_clustered(prefix: str = "") -> Column:
    return col(f"{prefix}family") >= 0


def cluster_probe_key() -> Column:
    """Return the `key` that a line probes with after `collapse_cluster_keys`."""
    return when(is_clustered(), _cluster_key()).otherwise(col("key")).alias("key")


def collapse_cluster_keys(keys: DataFrame) -> DataFrame:
    """Aggregate keys by cluster so a line joins a cluster once per key instead of once per member.

    Unclustered lines probe for unclustered lines and collapsed clusters. Collapsed clusters probe
    for all lines, using a separate key space.
    """
    false_lit = lit(False)
    members = keys.filter(is_clustered())
    member_keys = union_by_name(
        members.filter("indexed").withColumn("asks", false_lit),
        members.filter("asks").withColumns(
            {"key": _cluster_key(), "indexed": false_lit}
        ),
    )
    clusters = member_keys.groupBy("key", "family", "asks", "indexed").agg(
        when(col("asks"), F.max("rank")).otherwise(F.min("rank")).alias("rank"),
        F.min("segments").alias("segments"),
        F.max("weight").alias("weight"),
        *aggregate_spans(),
    )
    rekeyed_index = keys.filter("indexed").withColumns(
        {"key": _cluster_key(), "asks": false_lit}
    )
    return union_by_name(keys.filter(~is_clustered()), rekeyed_index, clusters).select(
        clusters.columns
    )


def join_across_clusters(
    keys: DataFrame, block_size: int, scratch: ScratchDir
) -> DataFrame:
    """Join probe rows (`asks`) to earlier `indexed` rows of other clusters, one tile per block pair."""
    block_counts = keys.groupBy("key").agg(
        ceil(count_if("asks") / block_size).cast("int").alias("asking_blocks"),
        ceil(count_if("indexed") / block_size).cast("int").alias("blocks"),
        (F.min("family") != F.max("family")).alias("is_mixed"),
    )
    block_counts = block_counts.filter(
        "is_mixed AND asking_blocks > 0 AND blocks > 0"
    ).drop("is_mixed")
    keys = scratch.store(join_lookup(keys, block_counts, "key", "inner"))

    def assign_tiles(df: DataFrame, hash_col: str, explode_col: str) -> DataFrame:
        df = df.withColumn(hash_col, pmod(F.hash("rank"), col(f"{hash_col}s")))
        return df.withColumn(
            explode_col, explode(sequence(lit(0), col(f"{explode_col}s") - 1))
        )

    join_keys = ["key", "block", "asking_block"]
    index_entries = assign_tiles(
        keys.filter("indexed"), "block", "asking_block"
    ).selectExpr(
        *join_keys,
        "rank AS partner",
        *(
            f"{name} AS partner_{name}"
            for name in (*_BOUNDS, "segments", "weight", "family")
        ),
    )
    pairs = assign_tiles(keys.filter("asks"), "asking_block", "block").join(
        index_entries, join_keys
    )
    return pairs.filter("partner < rank AND partner_family != family")


def pair_grouping_columns() -> list[Column]:
    """Return a pair's grouping keys: `rank` and `partner`, or one of them and the other's `family`."""
    cluster_id = when(is_clustered(), col("family"))
    return [
        when(~is_clustered(), col("rank")).alias("rank"),
        when(is_clustered() | ~is_clustered("partner_"), col("partner")).alias(
            "partner"
        ),
        cluster_id.when(is_clustered("partner_"), col("partner_family")).alias(
            "family"
        ),
    ]


def _cluster_key() -> Column:
    return bitwise_not("key")
