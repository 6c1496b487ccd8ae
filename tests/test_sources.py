from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from reeltide import schemas
from reeltide.jobs.store import look_up
from reeltide.jobs.trending import explain_leaderboard, serve_leaderboard
from reeltide.sources.ranking_tables import open_ranking_table, read_ranking_rows
from reeltide.sources.scratch import ScratchDir
from reeltide.sources.tables import BucketedTable, KeyedTable, read_table, write_table
from reeltide.sources.topics import from_kafka, open_topic
from tests.builders import (
    WIDE_ID,
    timestamp_at,
    make_df,
    collect_sorted_rows,
    write_parquet,
)


def make_failing_counts_df(spark):
    """Build window counts whose last task fails after the other tasks have had time to write."""
    movie_id = when(col("id") == 4999, raise_error(lit("disk full"))).otherwise(
        col("id")
    )
    ids_df = spark.range(5000, numPartitions=2).filter(
        (col("id") == 0) | (col("id") >= 2500)
    )
    counts_df = ids_df.select(
        lit(timestamp_at(0)), lit(timestamp_at(10)), movie_id, "id"
    )
    return counts_df.toDF("window_start", "window_end", "movie_id", "click_count")


@pytest.fixture
def database(spark, tmp_path):
    """Return the JDBC URL of an embedded in-memory Derby database."""
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid4().hex};create=true"


@pytest.fixture(params=["folder", "database"])
def ranking_location(request, tmp_path):
    if request.param == "database":
        return request.getfixturevalue("database")
    return str(tmp_path / "ranking")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    path = str(tmp_path)
    original_rows = [(timestamp_at(0), timestamp_at(10), 1, 2)]
    write_table(make_df(spark, schemas.WINDOW_COUNTS, original_rows), path)
    with pytest.raises(Exception, match="disk full"):
        write_table(make_failing_counts_df(spark), path)
    assert collect_sorted_rows(read_table(spark, path)) == original_rows
    write_table(
        read_table(spark, path).withColumn("click_count", col("click_count") + 1), path
    )
    assert collect_sorted_rows(read_table(spark, path), "click_count") == [(3,)]


def test_write_table_rejects_directory_with_unmanaged_files(spark, tmp_path):
    spark.range(1).write.parquet(path := str(tmp_path / "plain"))
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), path)
    assert collect_sorted_rows(read_table(spark, path)) == [(0,)]


def make_cells_df(spark, start, end, packed_expr):
    return spark.range(start, end).selectExpr(
        "string(id) AS row_key", f"{packed_expr} AS packed"
    )


def test_lookup_reads_one_bucket_and_upsert_rewrites_only_affected_buckets(
    spark, tmp_path
):
    table = BucketedTable(spark, str(tmp_path))
    table.upsert(make_cells_df(spark, 1, 200, "'1:Old:1.0'"), "row_key")
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            make_cells_df(spark, 1, 200, "if(id < 199, '', raise_error('disk full'))"),
            "row_key",
        )
    upserted_df = table.upsert(make_cells_df(spark, 199, 201, "'2:New:2.0'"), "row_key")
    assert collect_sorted_rows(upserted_df.groupBy("outcome", "packed").count()) == [
        ("inserted", "2:New:2.0", 1),
        ("kept", "1:Old:1.0", 198),
        ("replaced", "2:New:2.0", 1),
    ]
    file_counts = [
        len(list(tmp_path.glob(f"version={version}/*/*.parquet"))) for version in (0, 1)
    ]
    assert file_counts[0] == 8 and file_counts[1] <= 2
    for user, label in (("5", "Old"), (" 199", "New")):
        result_df = look_up(spark, str(tmp_path), user=user)
        assert len(result_df.inputFiles()) == 1 and collect_sorted_rows(
            result_df, "label"
        ) == [(label,)]
    assert collect_sorted_rows(look_up(spark, str(tmp_path), user="no key")) == []


def test_growing_table_is_rebucketed_without_data_loss(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path), bucket_rows=10)
    assert table.upsert(make_cells_df(spark, 0, 0, "'a'"), "row_key").isEmpty()
    table.upsert(make_cells_df(spark, 0, 30, "string(null)"), "row_key")
    assert table.bucket_count() == 8
    rebucketed_df = table.upsert(make_cells_df(spark, 20, 200, "'b'"), "row_key")
    assert table.bucket_count() == 32
    assert collect_sorted_rows(rebucketed_df.groupBy("packed").count()) == [
        (None, 20),
        ("b", 180),
    ]


@pytest.mark.parametrize(
    ("additive", "before_last", "last"), [(False, 3, 4), (True, 6, 10)]
)
def test_keyed_table_handles_replayed_batches_and_compaction(
    spark, tmp_path, additive, before_last, last
):
    schema = "key string, value bigint"
    table = KeyedTable(
        spark, str(tmp_path), schema, ["key"], additive=additive, compact_every=2
    )
    assert collect_sorted_rows(table.read()) == []
    for batch_id in (0, 1, 2, 2, 3, 4):
        table.upsert(
            make_df(spark, schema, [(None, batch_id), (f"only {batch_id}", 7)]),
            batch_id,
        )
    assert collect_sorted_rows(table.read()) == [
        (None, last),
        *((f"only {batch_id}", 7) for batch_id in range(5)),
    ]
    assert collect_sorted_rows(table.read(before=4))[0] == (None, before_last)
    assert all("batch_id=4" in file for file in table.read().inputFiles())


def test_ranking_table_appends_are_atomic_and_idempotent(spark, ranking_location):
    table = open_ranking_table(spark, ranking_location)
    table.create()
    assert collect_sorted_rows(table.latest()) == []
    first_snapshot = [(timestamp_at(0), timestamp_at(10), 1, 2)]
    second_snapshot = [
        (timestamp_at(0), timestamp_at(10), 1, 3),
        (timestamp_at(500), timestamp_at(510), WIDE_ID, 4),
    ]
    table.append(make_df(spark, schemas.WINDOW_COUNTS, first_snapshot), 0)
    with pytest.raises(Exception, match="disk full"):
        table.append(make_failing_counts_df(spark), 2)
    assert collect_sorted_rows(
        read_ranking_rows(spark, ranking_location), "movie_id"
    ) == [(1,)]
    for _ in range(2):
        table.append(
            make_df(spark, schemas.WINDOW_COUNTS, second_snapshot), 2, tag="late"
        )
    assert (table.batch_ids(), table.batch_ids("late")) == ([0, 2], [2])
    assert collect_sorted_rows(table.latest()) == second_snapshot
    expected_leaderboards = {
        False: [(1, WIDE_ID, 4), (2, 1, 3)],
        True: [(1, 1, 5), (2, WIDE_ID, 4)],
    }
    for include_history, expected in expected_leaderboards.items():
        leaderboard_df = serve_leaderboard(
            spark, ranking_location, history=include_history
        )
        assert (
            collect_sorted_rows(leaderboard_df, "place", "movie_id", "click_count")
            == expected
        )


def test_leaderboard_reads_jdbc_table_without_batch_ids(spark, database):
    schema = (
        "window_start timestamp, window_end timestamp, movie_id int, click_count int"
    )
    make_df(spark, schema, [(timestamp_at(0), timestamp_at(10), 7, 2)] * 2).write.jdbc(
        database, "old_counts"
    )
    options = {"dbtable": "old_counts"}
    for include_history in (False, True):
        leaderboard_df = serve_leaderboard(
            spark, database, history=include_history, source_options=options
        )
        assert collect_sorted_rows(leaderboard_df) == [(1, 7, 4, "gold", "电影7")]
    assert collect_sorted_rows(
        explain_leaderboard(spark, database, source_options=options)
    ) == [(1, 7, 4, 2)]


def test_leaderboard_reads_parquet_directory_without_batch_ids(spark, tmp_path):
    write_parquet(
        tmp_path / "old.parquet",
        schemas.WINDOW_COUNTS,
        [(timestamp_at(0), timestamp_at(10), 7, 2)] * 2,
    )
    assert collect_sorted_rows(serve_leaderboard(spark, str(tmp_path))) == [
        (1, 7, 4, "gold", "电影7")
    ]
    assert collect_sorted_rows(explain_leaderboard(spark, str(tmp_path))) == [
        (1, 7, 4, 2)
    ]


def test_folder_topic_assigns_unique_partition_offset_pairs(spark, tmp_path):
    topic = open_topic(spark, str(tmp_path))
    messages_df = make_df(spark, "message string", [("a",), ("a",), ("灯",)])
    assert [topic.publish(messages_df), topic.publish(messages_df.coalesce(1))] == [
        3,
        3,
    ]
    assert (
        collect_sorted_rows(topic.read(), "payload")
        == [(b"a",)] * 4 + [("灯".encode(),)] * 2
    )
    assert (
        len(set(collect_sorted_rows(topic.read(), "partition_id", "msg_offset"))) == 6
    )


def test_kafka_topic_options_and_columns(spark):
    topic = open_topic(
        spark, "kafka://a.invalid:9092/clicks", {"maxOffsetsPerTrigger": "9"}
    )
    assert topic.consumer_options == {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "subscribe": "clicks",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "9",
    }
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    messages_df = from_kafka(
        make_df(spark, kafka_schema, [(None, b"x", 1, 2, timestamp_at(0))])
    )
    assert messages_df.dtypes == make_df(spark, schemas.MESSAGES, []).dtypes
    assert collect_sorted_rows(messages_df) == [(1, 2, timestamp_at(0), b"x")]
    with pytest.raises(ValueError, match="kafka://"):
        open_topic(spark, "kafka://a.invalid:9092")


def test_scratch_dir_cleans_up_only_its_own_directory(spark):
    with ScratchDir(spark) as outer:
        with ScratchDir(spark) as inner:
            assert inner.store(spark.range(3)).count() == 3
        assert outer.exists() and not inner.exists()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(urlparse(outer.path).path).parent == Path(urlparse(checkpoint_dir).path)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ScratchDir(SimpleNamespace(conf={}, sparkContext=spark_context))
