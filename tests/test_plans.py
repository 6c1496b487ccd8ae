"""Tests for physical plan properties that determine whether a query scales."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from reeltide.jobs.explore import explore_ratings
from reeltide.jobs.ingest import load_by_header
from reeltide.jobs.inputs import InputFiles
from reeltide.operators.catalog import with_category
from reeltide.operators.exploration import dimension_reports
from reeltide.operators.joins import join_salted, physical_plan
from reeltide.operators.ratings import rating_cells
from reeltide.operators.store import lookup_outcomes, lookup_user
from reeltide.plans.registry import QUERIES
from reeltide.sources.csv_files import read_arrived_lines, stream_lines
from reeltide.sources.datasets import load
from tests.builders import collect_sorted_rows, settings

# Disable automatic broadcast joins and lower the skewed partition threshold to a few kilobytes.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture
def final_plan(capsys):
    def get_final_plan(df):
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.toArrow()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the physical plan of every Parquet write during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(writer, *args):
        plans.append(physical_plan(writer._df))
        original_parquet(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_and_write)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans


@pytest.fixture
def fetched_text_plans(spark, monkeypatch):
    """Capture the physical plan of every `collect()` call that scans text files."""
    df_class = type(spark.range(0))
    plans, original_collect = [], df_class.collect

    def capture_and_collect(df):
        if df.columns != ["plan"] and "FileScan text" in (plan := physical_plan(df)):
            plans.append(plan)
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", capture_and_collect)
    return plans


@pytest.fixture
def files(tmp_path):
    (tmp_path / "ratings").mkdir()
    (tmp_path / "ratings" / "a.csv").write_text("userId,movieId,rating\n1,7,4\n2,7,3\n")
    (tmp_path / "ratings" / "b c.csv").write_text("rating,movieId,userId\n5,7,3\n")
    (tmp_path / "movies.csv").write_text("movieId,title,category\n7,Seven,Drama\n")
    return InputFiles(str(tmp_path / "ratings"), str(tmp_path / "movies.csv"))


def test_header_detection_does_not_sort_lines(
    spark, tmp_path, files, fetched_text_plans
):
    loaded_df = load_by_header(
        spark, files, str(tmp_path / "good"), str(tmp_path / "bad")
    )
    assert collect_sorted_rows(loaded_df, "user_id", "rating") == [
        (1, 4.0),
        (2, 3.0),
        (3, 5.0),
    ]
    assert fetched_text_plans and "Sort" not in "".join(fetched_text_plans)


def test_explore_does_not_sort_lines(spark, tmp_path, files, fetched_text_plans):
    reports_df = explore_ratings(spark, files, str(tmp_path / "reports"))
    assert collect_sorted_rows(
        reports_df.filter("dimension = 'all'"), "rating_count", "mean_rating"
    ) == [(3, 4.0)]
    assert fetched_text_plans and "Sort" not in "".join(fetched_text_plans)


def test_catalog_join_splits_skewed_partition_when_broadcast_is_disabled(
    spark, final_plan
):
    movie_id = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("movie_id")
    ratings_df = spark.range(90_000).select(xxhash64("id").alias("user_id"), movie_id)
    movies_df = spark.range(5000).selectExpr(
        "id as movie_id", "'t' as title", "hex(id) as category"
    )
    with settings(spark, LARGE_TABLE_CONF):
        assert "skew=true" in final_plan(with_category(ratings_df, movies_df))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_distributes_duplicates_and_nulls_without_changing_results(
    spark, how
):
    join_key = (
        when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id")).alias("key")
    )
    skewed_df = spark.range(30_000, numPartitions=24).select(join_key)
    lookup_df = spark.range(20_000).selectExpr("int(id) as key", "-id as value")
    with settings(spark, LARGE_TABLE_CONF | {"spark.sql.adaptive.enabled": "false"}):
        joined_rows = collect_sorted_rows(
            join_salted(skewed_df, lookup_df, "key", how).select(
                "*", spark_partition_id()
            )
        )
    assert [row[:-1] for row in joined_rows] == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < 4000


@pytest.mark.parametrize(("known", "fewest_tasks"), [("lines", 12), ("nothing", 4)])
def test_streaming_salted_join_uses_more_partitions_for_known_hot_key(
    spark, tmp_path, known, fewest_tasks
):
    for dir_name in ("lines", "nothing"):
        (tmp_path / dir_name).mkdir()
    for file_index in range(32):
        (tmp_path / "lines" / f"{file_index}.csv").write_text("hot\n" * 100)
    lookup_df = spark.range(1).selectExpr("if(id = 0, 'hot', 'cold') as line_text")
    stream_df = stream_lines(spark, str(tmp_path / "lines"), {})
    existing_lines_df = read_arrived_lines(spark, str(tmp_path / known), {})
    scan_conf = {
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, LARGE_TABLE_CONF | scan_conf):
        joined_df = join_salted(
            stream_df, lookup_df, "line_text", keys_from=existing_lines_df
        )
        writer = joined_df.select(spark_partition_id()).writeStream.trigger(
            availableNow=True
        )
        writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
        writer.start(format="memory", queryName="joining_tasks").awaitTermination()
    partition_ids = collect_sorted_rows(spark.table("joining_tasks"))
    assert len(partition_ids) == 3200 and len(set(partition_ids)) >= fewest_tasks


def generate_ratings_df(spark, num_rows):
    columns = "id as user_id", "id % 9 as movie_id", "4d as rating", "id as rated_at"
    return spark.range(num_rows, numPartitions=2).selectExpr(*columns)


def test_rating_cells_bounds_partition_size_with_few_shuffle_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        cells_df = rating_cells(generate_ratings_df(spark, 1_500_000))
        partition_sizes = [
            size
            for _, size in collect_sorted_rows(
                cells_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 1_500_000 and max(partition_sizes) < 550_000


def test_reports_shuffle_by_user_only_with_explicit_partition_counts(
    spark, small_dir, written_plans
):
    dimension_reports(
        generate_ratings_df(spark, 300_000), load(spark, small_dir, "movies")
    )
    shuffles = re.findall(
        r"Exchange hashpartitioning\(user_id.*", "".join(written_plans)
    )
    assert len(shuffles) == 3 and all(
        "REPARTITION_BY_NUM" in shuffle for shuffle in shuffles
    )


def test_affinity_scans_ratings_once(spark, small_dir, written_plans):
    plan = physical_plan(QUERIES["user_category_affinity"](spark, small_dir))
    assert "".join([*written_plans, plan]).count("ratings.parquet") == 1


def test_recommender_parses_ratings_once(spark, small_dir, written_plans):
    QUERIES["recommend_batch_job"](spark, small_dir)
    assert "".join(written_plans).count("FileScan text") == 1


def test_each_payload_is_parsed_once(spark, small_dir, final_plan):
    plan = final_plan(QUERIES["topic_leaderboard"](spark, small_dir))
    assert plan.count("from_json") == 1
    assert "ReadSchema: struct<payload:binary>" in plan
    assert "TakeOrderedAndProject" in plan and "Expand" not in plan


def test_sparsity_scans_ratings_once(spark, small_dir, final_plan):
    assert (
        final_plan(QUERIES["rating_sparsity"](spark, small_dir)).count(
            "ratings.parquet"
        )
        == 1
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, final_plan):
    assert "row_number(), 10, Partial" in final_plan(
        QUERIES["window_top_movies"](spark, small_dir)
    )


def test_point_lookup_uses_predicate_pushdown(spark, odd_dir, final_plan):
    result_df = lookup_user(load(spark, odd_dir, "rec_store"), " 100")
    assert "EqualTo(row_key,100)" in final_plan(result_df)


def test_small_request_batch_filters_large_store_with_broadcast_semi_join(
    spark, odd_dir, final_plan
):
    store_df = spark.range(3_000_000).selectExpr(
        "string(id) as row_key", "'1:A:4.0' as packed"
    )
    plan = final_plan(lookup_outcomes(store_df, load(spark, odd_dir, "rec_requests")))
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)


def test_category_stats_pushes_down_rating_filter_and_prunes_columns(
    spark, small_dir, final_plan
):
    plan = final_plan(QUERIES["category_stats"](spark, small_dir))
    assert "LessThanOrEqual(rating,5.0)" in plan
    assert "rated_at" not in plan
