"""Queries over a scoring run's candidate lists and the recommendation store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltide.jobs import store as jobs
from reeltide.models.tiles import hash_block
from reeltide.operators import evaluation
from reeltide.operators.catalog import join_all_titles, with_title
from reeltide.operators.clicks import parse_clicks
from reeltide.operators.deliveries import parse_rating_lines
from reeltide.operators.ratings import valid_ratings
from reeltide.operators.recommendations import (
    fill_with_trending,
    flatten_lists,
    rank_lists,
)
from reeltide.operators.store import refresh_diff
from reeltide.sources.datasets import load, table_path
from reeltide.sources.scratch import materialize, scratch_path

EXPIRY_DAY = "2025-03-03"


def store_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize and upsert the run's top three per user, and return the updated store."""
    return jobs.publish_run(
        spark,
        source=table_path(data_dir, "candidate_lists"),
        catalog=table_path(data_dir, "movies"),
        store=scratch_path(spark),
        seed_from=table_path(data_dir, "rec_store"),
    )


def recommendation_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up recommendations for all requests, with rank, label, score and stars."""
    requests_path = table_path(data_dir, "rec_requests")
    return jobs.look_up(
        spark, table_path(data_dir, "rec_store"), requests=requests_path
    )


def store_keyed_get_put(spark: SparkSession, data_dir: str, puts: int = 3) -> DataFrame:
    """Read each request's cell from a keyed copy of the store before and after upserting the run."""
    store_path = scratch_path(spark)
    requests_path = table_path(data_dir, "rec_requests")

    def read_cells(output_col: str) -> DataFrame:
        cells = jobs.get_cells(spark, store_path, requests=requests_path)
        return cells.select("request_id", col("packed").alias(output_col))

    jobs.put_cells(spark, store_path, source=table_path(data_dir, "rec_store"))
    cells_before = read_cells("packed_before")
    recs = materialize(
        with_title(_load_top_three(spark, data_dir), load(spark, data_dir, "movies"))
    )
    for block_id in range(puts):
        jobs.publish_recommendations(
            recs.filter(hash_block("user_id", puts) == block_id), store_path
        )
    return cells_before.join(read_cells("packed_after"), "request_id")


def store_expire_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which keys expire from a copy of the store after 180 days without a rating."""
    ratings_path = table_path(data_dir, "ratings")
    seed_path = table_path(data_dir, "rec_store")
    return jobs.expire_users(
        spark, scratch_path(spark), ratings_path, EXPIRY_DAY, seed_from=seed_path
    )


def store_user_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every store key with its row number in lexicographic order."""
    return jobs.list_users(spark, table_path(data_dir, "rec_store"))


def store_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize the store's readable entries into typed rows."""
    store_path = table_path(data_dir, "rec_store")
    return jobs.import_store(
        spark, store_path, scratch_path(spark), scratch_path(spark)
    )


def store_title_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store's titles and recover entries skipped because of a colon in the title."""
    store_path = table_path(data_dir, "rec_store")
    catalog_path = table_path(data_dir, "movies")
    return jobs.repair_store(spark, store_path, catalog_path, scratch_path(spark))


def store_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each user's recommendations would change if the run were published."""
    candidate_lists = load(spark, data_dir, "candidate_lists")
    return refresh_diff(load(spark, data_dir, "rec_store"), candidate_lists)


def recs_flatten_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the lists to one row per candidate and matching catalog row, keeping positions."""
    entries = flatten_lists(load(spark, data_dir, "candidate_lists"))
    with_titles = join_all_titles(entries, load(spark, data_dir, "movies"))
    return with_titles.select("user_id", "entry_no", "movie_id", "title", "score")


def recs_nest_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed store with one record per user, holding their ranked top three with titles."""
    source = table_path(data_dir, "candidate_lists")
    catalog_path = table_path(data_dir, "movies")
    return jobs.build_typed_store(spark, source, catalog_path, scratch_path(spark))


def recs_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the run in one row: size, catalog coverage and active users not covered."""
    ratings = load(spark, data_dir, "ratings")
    movies = load(spark, data_dir, "movies")
    return evaluation.run_summary(
        _load_top_three(spark, data_dir), valid_ratings(ratings), movies
    )


def recs_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure popularity bias: how often each movie is recommended versus how widely it is rated."""
    ratings = valid_ratings(load(spark, data_dir, "ratings"))
    return evaluation.exposure(_load_top_three(spark, data_dir), ratings)


def recs_ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and NDCG of each user's top three against movies they later liked."""
    new_ratings = parse_rating_lines(load(spark, data_dir, "rating_lines"))
    return evaluation.ranking_quality(_load_top_three(spark, data_dir), new_ratings)


def recs_trending_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend three movies per known user, padding short lists with unrated trending movies."""
    return fill_with_trending(
        load(spark, data_dir, "candidate_lists"),
        load(spark, data_dir, "ratings"),
        parse_clicks(load(spark, data_dir, "click_messages")),
    )


def _load_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_lists(load(spark, data_dir, "candidate_lists"))
