from pathlib import Path

import pytest
from pyspark.sql import functions as F

from firmbook import StoredRegistry, TableStore
from firmbook.sources.files import escape_glob, exists
from firmbook.sources.scratch import materialize, scratch_path, scratch_scope
from firmbook.sources.store import MissingTableError
from tests.support import collect_sorted_tuples


def test_failed_replace_preserves_previous_version(spark, store):
    store.replace("numbers", spark.range(2))
    failing_df = spark.range(8).filter(F.assert_true(F.col("id") < 7).isNull())
    with pytest.raises(Exception, match="is not true"):
        store.replace("numbers", failing_df)
    assert collect_sorted_tuples(store.read("numbers")) == [(0,), (1,)]


def test_uncommitted_write_is_ignored(spark, store):
    store.replace("numbers", spark.range(1))
    store.replace("numbers", spark.range(5))
    Path(store.location("numbers").removeprefix("file:"), "_SUCCESS").unlink()
    assert store.read("numbers").count() == 1
    assert (
        store.replace("numbers", spark.range(3)).count()
        == store.read("numbers").count()
        == 3
    )


def test_replace_accepts_dataframe_derived_from_target_table(spark, store):
    store.replace("numbers", spark.range(2))
    store.replace("numbers", store.read("numbers").selectExpr("id + 10 AS id"))
    assert collect_sorted_tuples(store.read("numbers")) == [(10,), (11,)]


def test_upserts_rewrite_table_only_above_compaction_threshold(spark, store):
    def make_df(start: int, end: int, value: str):
        return materialize(
            spark.range(start, end, 1, 1).selectExpr("id", f"'{value}' AS value")
        )

    def count_by_value() -> dict:
        return dict(store.read("numbers").groupBy("value").count().collect())

    store.replace("numbers", make_df(0, 20_000, "old"))
    store.upsert("numbers", make_df(19_990, 20_010, "new"))
    store.upsert("numbers", make_df(20_005, 20_015, "newer"))
    assert count_by_value() == {"old": 19_990, "new": 15, "newer": 10}
    assert len(store.versions("numbers")) == 1

    store.upsert("numbers", make_df(0, 15_000, "newest"))
    assert count_by_value() == {"old": 4_990, "new": 15, "newer": 10, "newest": 15_000}
    assert spark.read.parquet(escape_glob(store.location("numbers"))).count() == 20_015

    store.upsert("numbers", make_df(0, 1, "patched"))
    store.replace("numbers", make_df(0, 3, "reloaded"))
    assert count_by_value() == {"reloaded": 3}


def test_upsert_can_add_column(spark, store):
    store.replace("numbers", spark.range(20_000))
    store.upsert(
        "numbers", materialize(spark.range(0, 1, 1, 1).withColumn("version", F.lit(7)))
    )
    assert dict(store.read("numbers").groupBy("version").count().collect()) == {
        7: 1,
        None: 19_999,
    }


def test_reading_missing_table_raises(store):
    with pytest.raises(MissingTableError):
        store.read("numbers")


def test_append_batch_is_idempotent(spark, store):
    assert store.read_batches("log", "id bigint").count() == 0
    for batch_id in (0, 1, 1):
        store.append_batch("log", batch_id, spark.range(2))
    assert store.read_batches("log", "id bigint").count() == 4


def test_compaction_preserves_rows_and_deletes_only_current_run_batches(
    spark, store, monkeypatch
):
    monkeypatch.setattr("firmbook.sources.store.MAX_LOOSE_BATCHES", 2)
    previous_run_path = f"{store.folder}/log/a/00000000-earlier"
    spark.range(1).write.parquet(previous_run_path)
    store.append_batch("log/b", 1, spark.range(9, 10))

    # Batches 2 and 4 are replayed immediately after compaction.
    for batch_id in (1, 2, 2, 3, 4, 4, 5, 6, 7, 8):
        store.append_batch("log/a", batch_id, spark.range(batch_id, batch_id + 1))
        pre_compaction_df = store.read_batches("log/a", "id bigint")
        store.merge_batches("log/a", "id bigint", lambda df: df)
        assert pre_compaction_df.count() == batch_id + 1

    assert collect_sorted_tuples(store.read_batches("log", "id bigint", ["*"])) == [
        (i,) for i in range(10)
    ]
    assert list(store.versions("log/a")) == [0, 6, 7, 8]


def test_prune_deletes_only_current_run_versions(spark, store):
    previous_run_path = f"{store.folder}/numbers/00000001-earlier"
    spark.range(1).write.parquet(previous_run_path)
    for size in (2, 3, 4):
        store.replace("numbers", spark.range(size))
    assert store.prune("numbers", spare=1) == [previous_run_path]
    assert list(store.versions("numbers")) == [1, 3, 4]
    store.prune("numbers")
    assert list(store.versions("numbers")) == [1, 4]


def test_opening_store_does_not_modify_session_config(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.streaming.stateStore.providerClass")
    initial_conf = session.conf.getAll
    StoredRegistry(TableStore(session, tmp_path))
    assert session.conf.getAll == initial_conf


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in path for path in materialize(session.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_intermediates(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = scratch_path(spark, "numbers")
        spark.range(3).write.parquet(scoped_path)
    assert not exists(spark, scoped_path)
    assert outer_df.count() == 3
