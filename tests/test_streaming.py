"""Test that streaming and batch results match despite out-of-order input, restarts and replays."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from firmbook import StoredRegistry
from firmbook.operators.joins import restrict_to
from firmbook.sources.extracts import DELIVERIES, REQUESTS, stream_extract
from firmbook.sources.store import MAX_LOOSE_BATCHES
from firmbook.streaming import alerts, dump_ingest, lookups, upserts
from firmbook.tables import ESTABLISHMENTS
from tests import awkward
from tests.rows import closed, cnpj, establishment
from tests.support import (
    assert_same_rows,
    collect_dicts,
    run_duckdb_query,
    write_files,
    write_rows,
)


def run_with_restarts(start_query, write_half, store) -> None:
    """Process half the input, delete its commit to simulate a crash, replay it, then finish."""
    write_half(0)
    start_query().awaitTermination()
    for commit in Path(store.folder.removeprefix("file:")).glob(
        "_checkpoints/*/commits/*0*"
    ):
        commit.unlink()
    start_query().awaitTermination()
    write_half(1)
    start_query().awaitTermination()


@pytest.fixture
def deliver_half(tmp_path):
    extracts = awkward.make_extracts()
    for rows in extracts.values():
        random.Random(1).shuffle(rows)

    def write_half(half: int) -> None:
        for name in (REQUESTS, DELIVERIES):
            write_rows(
                tmp_path / f"{name}.parquet/{half}.parquet",
                name,
                extracts[name][half::2],
            )

    return write_half


@pytest.fixture
def arriving(spark, tmp_path):
    return lambda name: stream_extract(spark, tmp_path, name)


def test_establishment_upsert(
    awkward_data, awkward_store, store, deliver_half, arriving
):
    store.replace(ESTABLISHMENTS.name, StoredRegistry(awkward_store).establishments())
    run_with_restarts(
        lambda: upserts.start_establishment_upsert(arriving(DELIVERIES), store),
        deliver_half,
        store,
    )
    expected = run_duckdb_query(awkward_data, "FROM stream_establishment_upsert")
    assert_same_rows(
        collect_dicts(upserts.summarize_delivered_establishments(store)), expected
    )
    table_sql = "SELECT * EXCLUDE (referencia, outcome) FROM establishment_upsert"
    assert_same_rows(
        collect_dicts(StoredRegistry(store).establishments()),
        run_duckdb_query(awkward_data, table_sql),
    )


def test_daily_usage(awkward_data, store, deliver_half, arriving):
    run_with_restarts(
        lambda: lookups.start_daily_usage(arriving(REQUESTS), store),
        deliver_half,
        store,
    )
    expected = run_duckdb_query(awkward_data, "FROM stream_lookup_daily_usage")
    assert_same_rows(collect_dicts(lookups.daily_usage(store)), expected)


@pytest.mark.parametrize("loose_batches", [0, MAX_LOOSE_BATCHES])
def test_watch_alerts(
    awkward_data, store, deliver_half, arriving, monkeypatch, loose_batches
):
    monkeypatch.setattr("firmbook.sources.store.MAX_LOOSE_BATCHES", loose_batches)

    def start_query():
        return alerts.start_watch_alerts(
            arriving(REQUESTS), arriving(DELIVERIES), store
        )

    run_with_restarts(start_query, deliver_half, store)
    expected = run_duckdb_query(awkward_data, "FROM stream_watch_alerts")
    assert_same_rows(collect_dicts(alerts.watch_alerts(store)), expected)


def test_late_arriving_lookup_reads_only_relevant_periods(
    store, tmp_path, arriving, monkeypatch
):
    def make_lookup(request_id: int, month: int) -> dict:
        base_request = {"cliente_id": 7, "rota": "cnpj", "chave": cnpj(1)}
        return base_request | {
            "requisicao_id": request_id,
            "momento": datetime(2025, month, 1),
        }

    def write_and_process(file_index: int, name: str, rows: list[dict]) -> None:
        write_rows(tmp_path / f"{name}.parquet/{file_index}.parquet", name, rows)
        streams = arriving(REQUESTS), arriving(DELIVERIES)
        alerts.start_watch_alerts(*streams, store).awaitTermination()

    def capture_and_restrict(events, ids):
        periods_read.update(Path(path).parents[1].name for path in events.inputFiles())
        return restrict_to(events, ids)

    closure_event = establishment(
        1, **closed(None), entrega_id=5, recebido_em=datetime(2025, 3, 31)
    )
    write_rows(
        tmp_path / f"{DELIVERIES}.parquet/0.parquet", DELIVERIES, [closure_event]
    )
    write_and_process(
        0, REQUESTS, [make_lookup(month, month) for month in range(1, 13)]
    )
    periods_read = set()
    monkeypatch.setattr(alerts, "restrict_to", capture_and_restrict)
    write_and_process(1, REQUESTS, [make_lookup(99, 3)])

    assert 0 < len(periods_read) <= 3
    assert alerts.watch_alerts(store).collect() == [(7, 5, cnpj(1), "08", 2, 99)]


def test_dump_files_with_special_names_are_staged_exactly_once_across_restarts(
    store, tmp_path
):
    def run_ingest() -> None:
        dump_ingest.start_dump_ingest(
            folder, store, files_per_batch=4
        ).awaitTermination()

    folder = write_files(
        tmp_path / "dump", awkward.SPECIAL_NAME_FILES | awkward.UNREADABLE_FILES
    )
    with pytest.raises(Exception, match="could not be read.*A.CNAECSV"):
        run_ingest()
    # Simulate a crash just before the job commits its last batch of files.
    Path(
        store.location(dump_ingest.ARRIVED_FILES).removeprefix("file:"), "_SUCCESS"
    ).unlink()
    Path(folder, ".A.CNAECSV.crc").unlink()
    run_ingest()

    staged = dict(dump_ingest.staged_files(store).select("caminho", "staged").collect())
    assert staged == dict.fromkeys([*awkward.SPECIAL_NAME_FILES, "A.CNAECSV"], 1)


def test_running_stream_discovers_new_files(store, tmp_path):
    folder = write_files(tmp_path / "dump", {".K.EMPRECSV": b"1;A"})
    query = dump_ingest.start_dump_ingest(folder, store, interval="200 milliseconds")
    try:
        query.awaitTermination(1)
        Path(folder, ".K.EMPRECSV").rename(Path(folder, "K.EMPRECSV"))
        for _ in range(120):
            if store.holds(dump_ingest.ARRIVED_FILES) or query.awaitTermination(1):
                break
    finally:
        query.stop()
    assert dump_ingest.staged_files(store).collect() == [
        ("K.EMPRECSV", "empresas", 1, 1, 0, 2)
    ]


def test_dump_ingest(awkward_data, store, tmp_path):
    files = list(awkward.make_dump_files().items())
    run_with_restarts(
        lambda: dump_ingest.start_dump_ingest(tmp_path / "dump", store),
        lambda half: write_files(tmp_path / "dump", dict(files[half::2])),
        store,
    )
    expected = run_duckdb_query(awkward_data, "FROM staged_files")
    assert_same_rows(collect_dicts(dump_ingest.staged_files(store)), expected)
