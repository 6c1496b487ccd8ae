import time
from pathlib import Path

from reeltide.sources.scratch import ScratchDir, passing_shuffles


def list_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )
    return {
        path
        for local_dir in local_dirs
        for path in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_shuffle_files_are_removed_and_conf_restored_after_materialization(spark):
    conf_before = spark.conf.getAll
    files_before = list_shuffle_files(spark)
    with ScratchDir(spark) as scratch, passing_shuffles(spark):
        scratch.store(spark.range(10_000).repartition(3, "id"))
    deadline = time.monotonic() + 10
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files(spark) - files_before
    assert spark.conf.getAll == conf_before
