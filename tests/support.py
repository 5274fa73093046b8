"""Helpers for building small inputs and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from firmbook import registry
from firmbook.definitions import build_standalone_sql
from firmbook.operators import joins, lookups, similarity
from firmbook.plans.search import batch
from firmbook.sources.extracts import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_rows(path: Path, extract_name: str, rows: Iterable[Mapping]) -> None:
    """Write rows as a Parquet file with an extract's schema; omitted columns are null."""
    columns = (column.split() for column in SCHEMAS[extract_name].split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_extracts(data_dir: Path, **rows: Iterable[Mapping]) -> str:
    """Write every extract to `data_dir` and return its path; omitted extracts are empty."""
    for name in SCHEMAS:
        write_rows(data_dir / f"{name}.parquet", name, rows.get(name, ()))
    return str(data_dir)


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query that can reference the extracts in `data_dir` and the SQL definitions."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(build_standalone_sql(query))
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row, strict=True)) for row in result.fetchall()]


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that both sequences have the same rows, ignoring order and float rounding."""

    def non_float_key(row: dict) -> str:
        return repr([item for item in row.items() if not isinstance(item[1], float)])

    for actual_row, expected_row in zip(
        sorted(actual, key=non_float_key), sorted(expected, key=non_float_key)
    ):
        assert non_float_key(actual_row) == non_float_key(expected_row), (
            actual_row,
            expected_row,
        )
        for name, value in actual_row.items():
            if isinstance(value, float):
                assert math.isclose(value, expected_row[name], rel_tol=1e-9), (
                    actual_row,
                    expected_row,
                )
    assert len(actual) == len(expected)


def write_files(base_dir: Path, files: Mapping[str, bytes]) -> str:
    """Write each file to its relative path under `base_dir` and return the directory path."""
    base_dir.mkdir(parents=True, exist_ok=True)
    for relative_path, content in files.items():
        (base_dir / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / relative_path).write_bytes(content)
    return str(base_dir)


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples in a deterministic order."""
    return sorted(map(tuple, df.collect()), key=repr)


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[0]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def track_rows_written(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle-write plus output rows per stage. The list is populated on context exit."""
    return _track_stage_metric(
        spark, lambda stage: stage.shuffleWriteRecords() + stage.outputRecords()
    )


def track_input_rows(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track rows read from files per stage. The list is populated on context exit."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_shuffle_rows_read(spark: SparkSession) -> AbstractContextManager[list[int]]:
    """Track shuffle-read rows per stage. The list is populated on context exit."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleReadRecords())


@contextmanager
def _track_stage_metric(
    spark: SparkSession, measure: Callable[..., int]
) -> Iterator[list[int]]:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    # In a long session Spark evicts skipped stages first. They process no rows, so ignore them.
    for stage_id in filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    ):
        stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        counts.append(measure(stage))


def force_large_input_paths(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force small inputs through the large-input code paths (salting, no broadcast hints)."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr(joins, "SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 8)
    monkeypatch.setattr(joins, "ROWS_PER_BUCKET_SLICE", 1)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ENTRIES", 0)
    monkeypatch.setattr(similarity, "BLOCK_VALUES", 20_000)
    monkeypatch.setattr(batch, "MAX_BLOCK_MATCHES", 100)
    monkeypatch.setattr(batch, "MAX_PUSHED_DOWN_SEARCHES", 0)
    monkeypatch.setattr(registry, "MAX_PUSHED_DOWN_KEYS", 0)
