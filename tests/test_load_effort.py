"""Test that loading and profiling tables avoids redundant scans, shuffles and computation."""

from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmbook import RawRegistry
from firmbook.functions.money import parse_money
from firmbook.operators import joins, ordering
from firmbook.operators.frames import create_small_dataframe
from firmbook.plans.ingest.loading import load_table
from firmbook.plans.ingest.refresh import full_refresh
from firmbook.sources.scratch import materialize
from firmbook.tables import COMPANIES, MAIN_TABLES
from tests.support import (
    collect_by_key,
    track_rows_written,
    track_input_rows,
    collect_sorted_tuples,
    write_extracts,
    write_files,
)


def test_range_partitioning_by_key_sorts_output_in_one_shuffle(
    spark, tmp_path, store, monkeypatch
):
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 100)
    rows = [
        {"cnpj_basico": str(i * 7 % 500), "razao_social": str(i)} for i in range(1000)
    ]
    raw_df = RawRegistry(spark, write_extracts(tmp_path, empresas=[*rows, {}])).raw(
        COMPANIES
    )
    with track_rows_written(spark) as written_counts:
        assert load_table(raw_df, COMPANIES, store) == (1001, 1, 500, 500)
    assert sorted(count for count in written_counts if count > 100) == [500, 1001]

    files = sorted(
        Path(store.location(COMPANIES.name).removeprefix("file:")).glob("part-*")
    )
    roots = [
        root
        for file in files
        for root in pq.read_table(file)["cnpj_basico"].to_pylist()
    ]
    assert len(files) > 10 and roots == [f"{root:08d}" for root in range(500)]


@pytest.fixture
def sampling(monkeypatch) -> None:
    """Force small tables to derive hot keys and range boundaries from a materialized sample."""
    monkeypatch.setattr(joins, "SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 0.2)
    monkeypatch.setattr(ordering, "ROWS_PER_RANGE", 20)


def test_source_is_scanned_once_for_planning_and_once_for_loading(
    spark, tmp_path, store, sampling
):
    rows = [{"cnpj_basico": str(i % 200), "razao_social": str(i)} for i in range(400)]
    raw_df = RawRegistry(spark, write_extracts(tmp_path, empresas=[*rows, {}])).raw(
        COMPANIES
    )
    with track_input_rows(spark) as input_counts:
        assert load_table(raw_df, COMPANIES, store) == (401, 1, 200, 200)
    assert [count for count in input_counts if count > 200] == [401, 401]


@pytest.mark.parametrize("table", MAIN_TABLES, ids=lambda table: table.name)
def test_sampling_preserves_results_for_null_duplicate_and_malformed_rows(
    spark, awkward_data, awkward_store, store, sampling, table
):
    load_table(RawRegistry(spark, awkward_data).raw(table), table, store)
    assert collect_sorted_tuples(store.read(table.name)) == collect_sorted_tuples(
        awkward_store.read(table.name)
    )


def test_sampling_handles_tables_without_files_or_keys(
    spark, tmp_path, store, sampling
):
    folder = write_files(
        tmp_path / "dump", {"EMPRECSV": b"1;A\n1;B", "SOCIOCSV": b";;ANA\n" * 30}
    )
    report = collect_by_key(full_refresh(spark, folder, store.folder))
    assert report["empresas"][2:6] == (2, 0, 1, 1)
    assert report["socios"][2:6] == (30, 30, 0, 0)
    assert report["simples"][2:6] == (0, 0, 0, 0)


def test_empty_sample_falls_back_to_single_range(
    spark, tmp_path, store, sampling, monkeypatch
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1e-9)
    rows = [{"cnpj_basico": str(i)} for i in range(50)]
    raw_df = RawRegistry(spark, write_extracts(tmp_path, empresas=rows)).raw(COMPANIES)
    assert load_table(raw_df, COMPANIES, store) == (50, 0, 0, 50)


def test_parse_money_evaluates_regex_once(spark, capsys):
    text_df = materialize(
        create_small_dataframe(
            spark, [(" 1,50",), ("-2",), ("x",), (None,)], "text string"
        )
    )
    amounts_df = text_df.select("text", parse_money("text").alias("amount"))
    amounts_df.explain()
    assert capsys.readouterr().out.count("regexp_extract") == 1
    assert dict(amounts_df.collect()) == {
        " 1,50": Decimal("1.5"),
        "-2": None,
        "x": None,
        None: None,
    }
