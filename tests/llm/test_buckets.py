import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from reeltide.llm import buckets
from reeltide.llm.buckets import apply_bloom_filter, sharing_a_key
from reeltide.sources.scratch import ScratchDir
from tests.builders import collect_sorted_rows


@pytest.fixture
def broadcast_rows(monkeypatch):
    """Record the row count of each DataFrame broadcast during the test."""
    row_counts, original_broadcast = [], broadcast

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    return row_counts


def make_hashed_df(spark, start, end, *columns):
    return spark.range(start, end).selectExpr("id", "xxhash64(id) as key", *columns)


def test_bloom_filter_with_many_keys_broadcasts_few_rows(spark, broadcast_rows):
    filtered_df = apply_bloom_filter(
        make_hashed_df(spark, 0, 600_000), make_hashed_df(spark, 0, 300_000), "key"
    )
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id < 300000)", "count_if(id >= 300000)"
    ).first()
    assert true_positives == 300_000 and false_positives < 3_000
    assert sum(broadcast_rows) < 100


def test_oversized_bloom_filter_is_split_across_broadcasts(
    spark, broadcast_rows, monkeypatch
):
    monkeypatch.setattr(buckets, "_broadcast_pages", lambda _: 2)
    index_df = make_hashed_df(spark, 0, 100_000, "id as owner", "true as indexed")
    probe_df = make_hashed_df(
        spark, 99_900, 200_000, "-1L as owner", "false as indexed"
    )
    with ScratchDir(spark) as scratch:
        actual = collect_sorted_rows(
            sharing_a_key(index_df, probe_df, "owner", 100_000, scratch), "id"
        )
    assert actual == [(key,) for key in sorted([*range(99_900, 100_000)] * 2)]
    assert broadcast_rows[:3] == [2, 2, 1]
