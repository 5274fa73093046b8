import csv
import io
from pathlib import Path

import pytest

from firmbook import RawRegistry, StoredRegistry
from firmbook.plans.ingest import staging
from firmbook.plans.ingest.dump import Dump, sum_counts_by_table
from firmbook.plans.ingest.loading import LoadCounts, load_table, load_tables
from firmbook.plans.ingest.normalising import (
    export_delimited,
    normalise_records,
    with_normalised_text,
)
from firmbook.plans.ingest.reconciliation import (
    LoadVerificationError,
    reconcile,
    verify,
)
from firmbook.plans.ingest.refresh import (
    FILE_REPORT,
    LOAD_REPORT,
    full_refresh,
    reload_tables,
)
from firmbook.plans.ingest.rollover import roll_over
from firmbook.plans.ingest.strict import strict_import
from firmbook.plans.storage.statistics import COLUMN_STATISTICS, refresh_statistics
from firmbook.registry import UncleanedTableError
from firmbook.tables import COMPANIES, ESTABLISHMENTS, PARTNERS, TABLES, TAX_OPTIONS
from tests import awkward
from tests.rows import company
from tests.support import (
    collect_by_key,
    run_duckdb_query,
    collect_sorted_tuples,
    write_extracts,
    write_files,
)

LOAD_DEFINITIONS = {
    COMPANIES: "load_companies",
    ESTABLISHMENTS: "load_establishments",
    PARTNERS: "load_partners",
    TAX_OPTIONS: "load_tax_options",
}


@pytest.fixture(scope="module")
def dump_folder(tmp_path_factory) -> str:
    return write_files(tmp_path_factory.mktemp("dump"), awkward.make_dump_files())


def list_part_files(store, table_name: str) -> list[Path]:
    return sorted(
        Path(store.location(table_name).removeprefix("file:")).rglob("part-*")
    )


def test_load_counts_account_for_every_row(spark, tmp_path, store):
    rows = [{"cnpj_basico": root} for root in ("1", "01", " 1 ", "2", "", None)]
    registry = RawRegistry(spark, write_extracts(tmp_path, empresas=rows, socios=rows))
    assert load_table(registry.raw(COMPANIES), COMPANIES, store) == LoadCounts(
        6, 2, 2, 2
    )
    assert load_table(registry.raw(PARTNERS), PARTNERS, store) == LoadCounts(6, 2, 0, 4)
    assert load_table(registry.raw(TAX_OPTIONS), TAX_OPTIONS, store) == LoadCounts(
        0, 0, 0, 0
    )


def test_import_modes_handle_special_file_names(spark, tmp_path, store):
    folder = write_files(tmp_path / "dump", awkward.SPECIAL_NAME_FILES)
    file_count = len(awkward.SPECIAL_NAME_FILES)
    assert set(collect_by_key(strict_import(spark, folder, store.folder))) == set(
        awkward.SPECIAL_NAME_FILES
    )
    assert (
        collect_by_key(staging.repair_staging(spark, folder, store.folder))[
            "empresas"
        ].rows_after
        == file_count
    )
    assert (
        collect_by_key(full_refresh(spark, folder, store.folder))["empresas"].stored
        == file_count
    )
    assert "\ufeff5555555" in collect_by_key(store.read("empresas"))
    reloaded = collect_by_key(reload_tables(spark, folder, store.folder, ["empresas"]))[
        "empresas"
    ]
    assert (reloaded.files_read, reloaded.rows_after) == (file_count, file_count)


def test_unreadable_file_is_recorded_in_stored_reports(spark, tmp_path, store):
    folder = write_files(
        tmp_path / "dump", awkward.UNREADABLE_FILES | {"B.CNAECSV": b"1;one"}
    )

    assert collect_by_key(full_refresh(spark, folder, store.folder))["cnaes"][1:3] == (
        1,
        1,
    )

    decisions = dict(store.read(FILE_REPORT).select("caminho", "decision").collect())
    assert decisions == {"A.CNAECSV": "failed", "B.CNAECSV": "load"}
    assert collect_by_key(store.read(LOAD_REPORT))["cnaes"].failed_files == 1
    repair_report = collect_by_key(
        staging.repair_staging(spark, folder, store.folder, max_attempts=1)
    )
    assert (
        repair_report["cnaes"].status_after,
        repair_report["paises"].status_after,
    ) == ("DIVERGENTE", "OK")


def test_rollover_counts_changes_and_deletes_old_versions(spark, tmp_path, store):
    companies = [company(1, razao_social="A"), company(2, razao_social="b"), company(3)]
    partners = [company(1, nome_socio="ANA")] * 3 + [company(2)]
    old_folder = write_extracts(
        tmp_path, empresas=companies, socios=partners, simples=[company(1)]
    )
    load_tables(RawRegistry(spark, old_folder).raw, store)
    new_files = {"EMPRECSV": b"1;A\n2;B\n4\n5", "SOCIOCSV": b"1;;ANA\n1;;Ana\n2\n2"}

    report = roll_over(spark, write_files(tmp_path / "dump", new_files), store.folder)

    counts = collect_by_key(report)
    assert counts["empresas"][1:7] == (3, 4, 2, 1, 1, 22)
    assert counts["socios"][1:7] == (4, 4, 2, 2, 0, 38)
    assert counts["simples"][1:7] == (1, 0, 0, 1, 0, 0)
    assert len(counts) == 10 and counts["empresas"].size_bytes > 0
    assert all(len(store.versions(table.name)) == 1 for table in TABLES)


def test_reload_rewrites_only_selected_tables(spark, dump_folder, awkward_data, store):
    load_report = collect_by_key(
        load_tables(RawRegistry(spark, awkward_data).raw, store)
    )
    locations = {table.name: store.location(table.name) for table in TABLES}
    refresh_statistics(store)

    report = collect_by_key(
        reload_tables(spark, dump_folder, store.folder, ["cnaes", "motivos"])
    )

    rewritten = {
        name for name, location in locations.items() if store.location(name) != location
    }
    assert rewritten == {"cnaes", "motivos"}
    assert report["cnaes"][1:] == (
        True,
        1,
        load_report["cnaes"].stored,
        2,
        "0111301",
        "6201501",
    )
    assert report["motivos"][1:] == (
        True,
        0,
        load_report["motivos"].stored,
        0,
        None,
        None,
    )
    assert report["socios"][1:5] == (
        False,
        0,
        load_report["socios"].stored,
        load_report["socios"].stored,
    )
    row_counts = dict(
        store.read(COLUMN_STATISTICS).select("tabela", "row_count").collect()
    )
    assert row_counts == {name: table.rows_after for name, table in report.items()}


def test_repair_staging_reloads_only_mismatched_or_corrupt_tables(
    spark, dump_folder, store
):
    records = Dump.from_folder(spark, dump_folder).parsed().records
    staging.stage_tables(records.filter("caminho != 'K2.ESTABELE'"), store)
    list_part_files(store, "staging_socios")[0].write_bytes(b"damaged on purpose")

    report = staging.repair_staging(spark, dump_folder, store.folder).collect()

    repaired = {
        row.tabela: (row.status_before, row.reloads) for row in report if row.reloads
    }
    assert repaired == {"estabelecimentos": ("DIVERGENTE", 1), "socios": ("ERRO DB", 1)}
    assert all(
        row.status_after == "OK" and row.rows_after == row.records for row in report
    )


def test_repair_staging_stops_after_three_attempts(
    spark, dump_folder, store, monkeypatch
):
    monkeypatch.setattr(staging, "stage_tables", lambda *args: None)
    report = staging.repair_staging(spark, dump_folder, store.folder)
    assert {(row.reloads, row.status_after) for row in report.collect()} == {
        (3, "ERRO DB")
    }


def test_strict_import_is_atomic_per_file(spark, dump_folder, awkward_data, store):
    report = collect_by_key(strict_import(spark, dump_folder, store.folder))

    expected_counts = run_duckdb_query(awkward_data, "FROM dump_file_counts")
    first_bad_lines = {path: file.first_bad_line for path, file in report.items()}
    assert first_bad_lines == {
        file["caminho"]: file["first_bad_line"] for file in expected_counts
    }
    assert report["K3.EMPRECSV"][2:] == (2, True, None, 2, 11)
    assert report["K1.SIMPLES.CSV"].filled == 5
    stored_df = store.read("empresas").selectExpr(
        "cnpj_basico", "string(capital_social)", "caminho"
    )
    assert collect_sorted_tuples(stored_df) == [
        ("191", "19.99", "K3.EMPRECSV"),
        ("191", None, "K3.EMPRECSV"),
    ]
    assert store.holds(COLUMN_STATISTICS)
    with pytest.raises(UncleanedTableError):
        StoredRegistry(store).companies()


def test_reconcile_continues_after_missing_tables(spark, awkward_data, store):
    store.replace("cnaes", spark.range(2).selectExpr("string(id) AS codigo"))
    expected = sum_counts_by_table(
        Dump.from_extract(spark, awkward_data).counts_per_file()
    )
    report = collect_by_key(reconcile(expected, store))
    assert (report["cnaes"].stored, report["cnaes"].status) == (2, "OK")
    assert (report["socios"].stored, report["socios"].status) == (-1, "ERRO DB")


def test_verify_raises_when_a_row_fails_the_condition(spark):
    with pytest.raises(LoadVerificationError, match="id=2"):
        verify(spark.range(3), "id < 2")


def test_delimited_export_round_trips_normalised_fields(spark, awkward_data, store):
    records = Dump.from_extract(spark, awkward_data).parsed().records
    for _ in range(2):
        export_delimited(with_normalised_text(records), store, "export")

    assert len(store.versions("export")) == 1
    actual = [
        (file.parent.name.removeprefix("tabela="), fields)
        for file in list_part_files(store, "export")
        for fields in csv.reader(
            io.StringIO(file.read_bytes().decode(), ""), delimiter=";"
        )
    ]
    expected = collect_sorted_tuples(
        normalise_records(records).select("tabela", "fields")
    )
    assert sorted(actual, key=repr) == expected
