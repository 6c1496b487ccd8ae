"""Helpers for joins on hashed keys: Bloom filtering before a shuffle and splitting skewed keys."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from reeltide.llm.documents import single_bit_mask
from reeltide.models.tiles import task_count, tile_count
from reeltide.operators.frames import union_by_name
from reeltide.operators.joins import join_lookup
from reeltide.sources.scratch import ScratchDir

# A broadcast uses several times its size in driver memory, and far more if its rows are small, so
# the filter is packed into large pages. _MAX_BROADCAST_PAGES pages total just under 16 MB.
_PAGE_BITS = 12
_MAX_BROADCAST_PAGES = 500
_KEYS_PER_PAGE = 20_000
# Key capacity of one broadcast. Exceeding it adds false positives but does not change results.
FILTER_KEYS = _MAX_BROADCAST_PAGES * _KEYS_PER_PAGE
_KEY_BITS = 5
# Beyond this, recomputing the probes costs more than the false positives another pass would remove.
_MAX_PASSES = 8
_KEYS_PER_TASK = 400_000


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A blocked Bloom filter for 64-bit hashes, holding all or some of its `page_count` pages."""

    pages: DataFrame
    page_count: int

    @classmethod
    def of(cls, build_keys: DataFrame, key: str) -> BlockedBloomFilter:
        """Build a filter sized for the given keys, capped at a size that is safe to broadcast."""
        target_pages = task_count(2 * build_keys.count(), _KEYS_PER_PAGE)
        page_count = min(target_pages, _broadcast_pages(build_keys.sparkSession))
        return cls(
            _build_filter_pages(
                _assign_key_pages(build_keys, key, page_count), page_count
            ),
            page_count,
        )

    def stored(self, scratch: ScratchDir) -> BlockedBloomFilter:
        """Materialize the filter so it can be reused without recomputation."""
        return BlockedBloomFilter(scratch.store(self.pages), self.page_count)

    def sift(self, rows: DataFrame, key: str) -> DataFrame:
        """Return the rows whose `key` may be present in this filter's pages."""
        word_offset = (
            _word_index(key, self.page_count)
            .bitwiseAND((1 << _PAGE_BITS) - 1)
            .cast("int")
        )
        missing_bits = _key_bitmask(key).bitwiseAND(
            bitwise_not(get("_words", word_offset))
        )
        might_contain = (_page(key, self.page_count) == col("_page")) & (
            missing_bits == 0
        )
        # A semi-join would be pushed below the key's projection, recomputing the key for every bit.
        return rows.join(broadcast(self.pages), might_contain).drop("_page", "_words")


def apply_bloom_filter(rows: DataFrame, build_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose 64-bit hash `key` may be in `build_keys`, without shuffling them.

    The false positive rate is under 1% at ten million keys and rises once the filter reaches its
    size limit, so an exact join must follow.
    """
    return BlockedBloomFilter.of(build_keys, key).sift(rows, key)


def sharing_a_key(
    entries: DataFrame,
    probes: DataFrame,
    owner_col: str,
    entry_count: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Return entries and probes whose 64-bit `key` has an entry and at least two distinct owners.

    The result may include false positives. Entries are the `indexed` rows, and only their keys are
    shuffled. Probes, which may be far more numerous, are filtered map-side: in a single pass, or in
    one pass per page range if the Bloom filter is too large for one broadcast.
    """
    pages_per_pass = _broadcast_pages(scratch.spark)
    page_count = min(
        task_count(entry_count, _KEYS_PER_PAGE), _MAX_PASSES * pages_per_pass
    )
    num_partitions = task_count(
        tile_count(scratch.spark, entry_count, _KEYS_PER_TASK), 1
    )
    keys = _assign_key_pages(entries, "key", page_count, num_partitions)
    duplicate_keys = (
        keys.groupBy("_page", "key").count().filter("count > 1").select("key")
    )
    # Store the filter pages and duplicate keys as one table so both reuse the same shuffle.
    summary = scratch.store(
        union_by_name(_build_filter_pages(keys, page_count), duplicate_keys)
    )

    def filter_probes(first_page: int) -> DataFrame:
        pages = summary.filter(
            col("_page").between(first_page, first_page + pages_per_pass - 1)
        ).drop("key")
        return scratch.store(BlockedBloomFilter(pages, page_count).sift(probes, "key"))

    probe_hits = union_by_name(
        *map(filter_probes, range(0, page_count, pages_per_pass))
    )
    owner_bounds = F.min(owner_col).alias("first"), F.max(owner_col).alias("last")
    probe_owners = scratch.store(probe_hits.groupBy("key").agg(*owner_bounds))
    candidate_keys = probe_owners.select("key").union(summary.select("key").dropna())
    entry_hits = scratch.store(apply_bloom_filter(entries, candidate_keys, "key"))
    entry_owners = entry_hits.select(
        "key", "indexed", col(owner_col).alias("first"), col(owner_col).alias("last")
    )
    is_shared = bool_or("indexed") & (F.min("first") != F.max("last"))
    shared_keys = (
        union_by_name(entry_owners, probe_owners)
        .groupBy("key")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
    )
    return apply_bloom_filter(
        union_by_name(entry_hits, probe_hits),
        scratch.store(shared_keys.select("key")),
        "key",
    )


def with_blocks(
    rows: DataFrame, key: str, member_id: Column, block_size: int
) -> DataFrame:
    """Split each key's rows into blocks, dropping keys that have only one row.

    Each row is assigned a `block` by hashing `member_id` and is replicated for every `other_block`
    of its key. It can then be compared with each of the key's other rows (counted in `partners`)
    in a task that holds only two blocks.
    """
    key_counts = rows.groupBy(key).count().filter(col("count") > 1)
    block_count = ceil(col("count") / block_size).cast("int")
    return join_lookup(rows, key_counts, key, "inner").select(
        *rows.columns,
        (col("count") - 1).alias("partners"),
        pmod(F.hash(member_id), block_count).alias("block"),
        explode(sequence(lit(0), block_count - 1)).alias("other_block"),
    )


def _broadcast_pages(spark: SparkSession) -> int:
    """Return the page limit per broadcast: 16 MB per GB of driver heap, clamped to 16-128 MB."""
    driver_memory = spark.conf.get("spark.driver.memory", "1g").strip().lower()
    amount, unit = re.match(r"(\d+)([bkmgtp]?)", driver_memory).groups()
    gigabytes = int(amount) * 1024 ** "bkmgtp".index(unit or "m") >> 30
    return _MAX_BROADCAST_PAGES * min(max(gigabytes, 1), 8)


def _assign_key_pages(
    rows: DataFrame, key: str, page_count: int, num_partitions: int | None = None
) -> DataFrame:
    """Assign each `key` a `_page`, adding one padding key per word so that no page has gaps."""
    word_indices = rows.sparkSession.range(
        page_count << _PAGE_BITS, numPartitions=page_count // 100 + 1
    )
    keys = (
        rows.select(key)
        .union(word_indices.select(shiftleft("id", 6 * _KEY_BITS)))
        .toDF("key")
    )
    page = _page("key", page_count)
    return (
        keys.repartition(num_partitions, page) if num_partitions else keys
    ).withColumn("_page", page)


def _build_filter_pages(keys: DataFrame, page_count: int) -> DataFrame:
    slot = _word_index("key", page_count).alias("slot")
    words = keys.groupBy("_page", slot).agg(bit_or(_key_bitmask("key")).alias("word"))
    sorted_words = sort_array(collect_list(struct("slot", "word")))
    return words.groupBy("_page").agg(sorted_words["word"].alias("_words"))


def _page(key: str, page_count: int) -> Column:
    return shiftright(_word_index(key, page_count), _PAGE_BITS)


def _word_index(key: str, page_count: int) -> Column:
    return shiftrightunsigned(key, 6 * _KEY_BITS) % (page_count << _PAGE_BITS)


def _key_bitmask(key: str) -> Column:
    return reduce(
        Column.bitwiseOR,
        (single_bit_mask(shiftright(key, 6 * k)) for k in range(_KEY_BITS)),
    )
