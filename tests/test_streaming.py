"""Tests for streaming jobs under restarts, replayed batches, late data and failures."""

import random
from collections import Counter
from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from reeltide import schemas
from reeltide.operators.clicks import parse_clicks
from reeltide.plans.registry import QUERIES
from reeltide.plans.statements import get_query_sql
from reeltide.sources.datasets import load, table_path
from reeltide.sources.ranking_tables import FolderRankingTable
from reeltide.sources.topics import FolderTopic
from reeltide.streaming import clicks, lookups, ratings, trending
from reeltide.streaming.freshness import run_monitored_trending
from reeltide.streaming.runner import AVAILABLE_NOW, StreamConfig
from tests import brute_force
from tests.builders import (
    make_message_rows,
    timestamp_at,
    make_click_payload,
    make_df,
    collect_rows,
    collect_sorted_rows,
    settings,
    write_parquet,
)
from tests.comparison import assert_same_table, run_duckdb_query

TOPIC = "click_messages"
LINES = "rating_lines"
CATALOG = {"catalog": "movies"}
# Query name -> (source table, streaming job, output reader, additional input tables).
JOBS = {
    "trending_stream_job": (
        TOPIC,
        trending.start_trending,
        trending.read_latest_snapshot,
        {},
    ),
    "stream_window_upsert": (
        TOPIC,
        partial(trending.start_window_upsert, window="1 hour", slide="15 minutes"),
        trending.read_current_windows,
        {},
    ),
    "stream_category_windows": (
        TOPIC,
        trending.start_category_windows,
        trending.read_category_windows,
        CATALOG,
    ),
    "stream_leaderboard": (
        TOPIC,
        clicks.start_live_board,
        clicks.read_live_board,
        CATALOG,
    ),
    "stream_click_archive": (TOPIC, clicks.start_archive, clicks.read_archive, {}),
    "stream_hot_spells": (
        TOPIC,
        clicks.start_spell_tracking,
        clicks.read_hot_spells,
        {},
    ),
    "stream_movie_reputation": (
        LINES,
        ratings.start_reputation,
        ratings.read_reputation,
        {},
    ),
    "stream_lookup_outcomes": (
        "rec_requests",
        lookups.start_lookup_outcomes,
        lookups.read_lookup_outcomes,
        {"store": "rec_store"},
    ),
}


@pytest.fixture
def setup(tmp_path):
    paths = [
        str(tmp_path / name) for name in ("source.parquet", "target", "checkpoint")
    ]
    return StreamConfig(*paths, trigger=AVAILABLE_NOW)


def append_and_process(spark, job, config, rows, schema=schemas.MESSAGES):
    """Append a file to the source and run the job until all available data is processed."""
    source_dir = Path(config.source)
    write_parquet(
        source_dir / f"{len(list(source_dir.glob('*')))}.parquet", schema, rows
    )
    query = job(spark, config)
    query.awaitTermination()
    return query


def delete_last_commit(config):
    """Delete the last checkpoint commit to simulate a crash after the write and force a replay."""
    commits_dir = Path(config.checkpoint, "commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def process_with_simulated_crash(spark, job, config, data_dir, table_name):
    """Stream a table in two randomly ordered halves, processing the first half twice."""
    rows = collect_rows(load(spark, data_dir, table_name))
    random.Random(5).shuffle(rows)
    append_and_process(spark, job, config, rows[::2], schemas.TABLES[table_name])
    delete_last_commit(config)
    append_and_process(spark, job, config, rows[1::2], schemas.TABLES[table_name])


@pytest.mark.parametrize("name", JOBS)
def test_batch_replay_after_restart_is_idempotent(spark, odd_dir, setup, name):
    source_table, job, read_output, extra_inputs = JOBS[name]
    input_paths = {
        parameter: table_path(odd_dir, table_name)
        for parameter, table_name in extra_inputs.items()
    }
    process_with_simulated_crash(
        spark, partial(job, **input_paths), setup, odd_dir, source_table
    )
    expected = run_duckdb_query(get_query_sql(QUERIES[name]), odd_dir)
    assert_same_table(read_output(spark, setup.target).toArrow(), expected)


def test_trending_stores_only_new_and_non_empty_snapshots(spark, setup, capsys):
    table = FolderRankingTable(spark, setup.target)
    append_and_process(
        spark, trending.start_trending, setup, make_message_rows([b"no click"])
    )
    assert table.batch_ids() == []
    append_and_process(
        spark,
        trending.start_trending,
        setup,
        make_message_rows([make_click_payload(7, 0)] * 2),
    )
    assert "snapshot 1: 2 rows" in capsys.readouterr().err
    query = append_and_process(
        spark,
        trending.start_trending,
        setup,
        make_message_rows([make_click_payload(7, -1)]),
    )
    assert [progress.numInputRows for progress in query.recentProgress] == [1]
    trending.start_trending(spark, setup).awaitTermination()
    assert collect_sorted_rows(
        table.history(), "batch_id", "window_start", "click_count"
    ) == [
        *[(1, timestamp_at(-5), 2), (1, timestamp_at(0), 2)],
        *[(2, timestamp_at(-10), 1), (2, timestamp_at(-5), 3), (2, timestamp_at(0), 2)],
    ]
    with pytest.raises(ValueError, match="not written by"):
        trending.start_trending(
            spark, replace(setup, checkpoint=f"{setup.checkpoint}-new")
        )


def test_write_failure_stops_stream_without_data_loss(spark, setup, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(FolderRankingTable, "append", raise_disk_full)
        append_and_process(
            spark,
            trending.start_trending,
            setup,
            make_message_rows([make_click_payload(7, 0)]),
        )
    trending.start_trending(spark, setup).awaitTermination()
    assert collect_sorted_rows(
        FolderRankingTable(spark, setup.target).latest(), "click_count"
    ) == [(1,), (1,)]


def test_closed_windows_are_emitted_once_after_ten_minute_watermark(spark, setup):
    def process_clicks(*events):
        rows = [
            (0, 0, timestamp_at(arrival_time), make_click_payload(7, event_time))
            for arrival_time, event_time in events
        ]
        query = append_and_process(spark, trending.start_closed_windows, setup, rows)
        return query.lastProgress.stateOperators[0].numRowsTotal

    process_clicks((0, 0), (1, 9000), (500, 500))
    process_clicks((530, 1), (605, 605))
    delete_last_commit(setup)
    open_window_count = process_clicks((700, 2), (700, 610))
    closed_windows_df = spark.read.parquet(setup.target)
    assert collect_sorted_rows(closed_windows_df, "window_end", "click_count") == [
        (timestamp_at(5), 2),
        (timestamp_at(10), 3),
    ]
    assert open_window_count == 5


def test_replayed_closed_windows_include_all_on_time_clicks(spark, small_dir):
    total_counts, on_time_counts, max_event_time = Counter(), Counter(), 0
    clicks_df = parse_clicks(load(spark, small_dir, "click_messages"))
    for movie_id, event_time, arrival_time in collect_rows(
        clicks_df, "movie_id", "click_time", "arrived_at"
    ):
        if (delay := (arrival_time - event_time).total_seconds()) >= -60:
            max_event_time = max(max_event_time, event_time.timestamp())
            window_keys = [
                (event_time.timestamp() // 5 * 5 + end_offset, movie_id)
                for end_offset in (5, 10)
            ]
            total_counts.update(window_keys)
            on_time_counts.update(window_keys if delay <= 540 else [])
    result_df = QUERIES["stream_closed_windows"](spark, small_dir)
    rows = collect_rows(result_df, "window_end", "movie_id", "click_count")
    emitted_counts = Counter(
        {
            (window_end.timestamp(), movie_id): count
            for window_end, movie_id, count in rows
        }
    )
    closed_keys = {key for key in total_counts if key[0] <= max_event_time - 600}
    assert len(emitted_counts) == len(rows) and set(emitted_counts) <= closed_keys
    assert all(
        on_time_counts[key] <= emitted_counts[key] <= total_counts[key]
        for key in closed_keys
    )


def test_heavy_hitters_stay_within_error_bounds_when_sketch_is_full(spark, setup):
    job = partial(clicks.start_heavy_hitters, counters=20)
    exact_counts = Counter()
    for batch_id, frequent_counts in enumerate([{1: 90}, {2: 40, 3: 5}, {2: 50}]):
        batch_counts = Counter(
            {
                **frequent_counts,
                **{100 * batch_id + n: 1 + n % 4 for n in range(10, 70)},
            }
        )
        exact_counts.update(batch_counts)
        append_and_process(
            spark,
            job,
            setup,
            make_message_rows(
                make_click_payload(movie_id, 0) for movie_id in batch_counts.elements()
            ),
        )
        delete_last_commit(setup)
    assert clicks.read_heavy_hitters(spark, setup.target, share=0).count() <= 20
    heavy_hitters = collect_sorted_rows(
        clicks.read_heavy_hitters(spark, setup.target, share=0.1)
    )
    assert [movie_id for movie_id, *_ in heavy_hitters] == [1, 2]
    for movie_id, estimate, total in heavy_hitters:
        assert (
            total == exact_counts.total()
            and 0 < exact_counts[movie_id] - estimate <= total / 21
        )


def test_replayed_heavy_hitters_approximate_exact_counts(spark, medium_dir):
    clicks_df = parse_clicks(load(spark, medium_dir, "click_messages"))
    exact_counts = Counter(
        movie_id for (movie_id,) in collect_rows(clicks_df, "movie_id")
    )
    total = exact_counts.total()
    heavy_hitters = collect_sorted_rows(
        QUERIES["approx_heavy_hitters"](spark, medium_dir)
    )
    assert {
        movie_id for movie_id in exact_counts if exact_counts[movie_id] >= 0.01 * total
    } <= {row[0] for row in heavy_hitters}
    for movie_id, estimate, reported_total in heavy_hitters:
        assert reported_total == total and exact_counts[movie_id] >= 0.005 * total
        assert abs(estimate - exact_counts[movie_id]) <= 0.002 * total


def test_incremental_recommendation_refresh_matches_batch_fit(spark, odd_dir, setup):
    movie_factors = brute_force.load_vectors(odd_dir, "movie_vectors")
    user_factors = brute_force.solve_user_factors(
        brute_force.delivered_ratings(odd_dir), movie_factors
    )
    expected = brute_force.best_matches(user_factors, movie_factors, 3, decimals=9)
    vectors_path = table_path(odd_dir, "movie_vectors")
    job = partial(ratings.start_recommendation_refresh, movie_vectors=vectors_path)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        process_with_simulated_crash(spark, job, setup, odd_dir, "rating_lines")
    brute_force.assert_close(
        collect_sorted_rows(ratings.read_refreshed_lists(spark, setup.target)), expected
    )
    replayed_df = QUERIES["stream_recommendation_refresh"](spark, odd_dir)
    brute_force.assert_close(collect_sorted_rows(replayed_df), expected)


def test_rating_stream_ingests_csv_files(spark, setup, tmp_path):
    setup = replace(setup, source=str(tmp_path / "deliveries"))
    Path(setup.source).mkdir()
    for file_index, lines in enumerate(
        ["1,7,2,10\n2,7,4,10", "1,7,5,20\n2,7,1,5\nbroken"]
    ):
        Path(setup.source, f"{file_index}.csv").write_text(
            f"userId,movieId,rating,timestamp\n{lines}"
        )
        ratings.start_reputation(spark, setup).awaitTermination()
    assert collect_sorted_rows(ratings.read_reputation(spark, setup.target)) == [
        (7, 2, 4.5)
    ]


def test_watch_query_orders_windows_by_click_count_descending(spark, tmp_path):
    messages = make_message_rows(
        [make_click_payload(7, 0), make_click_payload(7, 5), make_click_payload(8, 0)]
    )
    write_parquet(tmp_path / "topic.parquet", schemas.MESSAGES, messages)
    query = trending.start_watching(
        spark, str(tmp_path), trigger=AVAILABLE_NOW, sink="memory"
    )
    query.awaitTermination()
    assert collect_rows(spark.table(query.name))[:2] == [
        (timestamp_at(0), timestamp_at(10), 7, 2),
        (timestamp_at(-5), timestamp_at(5), 7, 1),
    ]


def test_freshness_is_logged_for_every_batch(spark, setup, tmp_path):
    topic = FolderTopic(spark, setup.source)
    for payloads in ([make_click_payload(7, 0)] * 3, [make_click_payload(7, 5), b"{"]):
        topic.publish(
            make_df(
                spark, "message binary", [(payload,) for payload in payloads]
            ).coalesce(1)
        )
    single_file_config = replace(setup, source_options={"maxFilesPerTrigger": "1"})
    metrics_df = run_monitored_trending(
        spark, single_file_config, str(tmp_path / "log")
    )
    metric_columns = [
        "batch_id",
        "input_rows",
        "backlog_rows",
        "state_rows",
        "state_growth",
    ]
    assert collect_sorted_rows(metrics_df, *metric_columns) == [
        (0, 3, 2, 2, 2),
        (1, 2, 0, 3, 1),
    ]
    for batch_seconds, max_delay, within_goal in collect_sorted_rows(
        metrics_df, "batch_seconds", "max_delay", "within_goal"
    ):
        assert 0 < batch_seconds < max_delay and within_goal == (max_delay <= 5)


def test_backlog_is_exact_when_one_publish_spans_three_batches(spark, setup, tmp_path):
    def publish_clicks(event_time):
        message = lit(make_click_payload(7, event_time)).alias("message")
        FolderTopic(spark, setup.source).publish(
            spark.range(12, numPartitions=3).select(message)
        )

    single_file_config = replace(setup, source_options={"maxFilesPerTrigger": "1"})
    run_monitored = partial(run_monitored_trending, spark, log=str(tmp_path / "log"))
    publish_clicks(0)
    run_monitored(single_file_config)
    publish_clicks(100)
    trending.start_trending(spark, setup).awaitTermination()
    publish_clicks(200)
    assert collect_sorted_rows(
        run_monitored(setup), "batch_id", "backlog_rows", "state_growth"
    ) == [
        *[(0, 8, 2), (1, 4, 0), (2, 0, 0)],
        (4, 0, 4),
    ]
