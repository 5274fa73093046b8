"""Test shuffle file cleanup when materializing intermediate tables."""

import time
from pathlib import Path

from firmbook.sources.scratch import materialize_freeing_shuffles


def test_shuffle_files_are_deleted_after_materialization(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )

    def list_shuffle_files():
        return {
            file
            for folder in local_dirs
            for file in Path(str(folder)).rglob("shuffle_*.data")
        }

    initial_files = list_shuffle_files()
    initial_conf = spark.conf.getAll
    materialized_df = materialize_freeing_shuffles(
        spark.range(1000).repartition(3, "id")
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert sorted(row.id for row in materialized_df.collect()) == list(range(1000))
    assert materialized_df.sparkSession is spark and spark.conf.getAll == initial_conf
