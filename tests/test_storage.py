import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmbook import RawRegistry, StoredRegistry
from firmbook.plans.storage import layout, migration, null_free, sizes, statistics
from firmbook.tables import COMPANIES, ESTABLISHMENTS, TABLES
from tests.rows import establishment
from tests.support import (
    collect_by_key,
    track_shuffle_rows_read,
    collect_sorted_tuples,
    write_extracts,
)


def list_data_files(store, name: str) -> list[Path]:
    folder = Path(store.location(name).removeprefix("file:"))
    return [*folder.glob("*.parquet"), *folder.glob("*=*/*.parquet")]


def test_partition_files_are_sorted_compressed_and_from_latest_write(
    awkward_store, store
):
    establishments = StoredRegistry(awkward_store).establishments()
    layout.write_by_opening_month(establishments, store)
    recent_df = establishments.filter("data_inicio >= '2020-01-01'")
    layout.write_by_opening_month(recent_df, store)

    ids = []
    for file in list_data_files(store, layout.BY_OPENING_MONTH):
        assert file.parent.name >= "inicio_mes=202001"
        assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
        rows = pq.ParquetFile(file).read().to_pylist()
        keys = [[row[name] or "" for name in layout.SORT_COLUMNS] for row in rows]
        assert keys == sorted(keys)
        ids += [row["cnpj"] for row in rows]
    assert sorted(ids) == sorted(collect_by_key(recent_df))


def test_skewed_month_is_split_in_sort_order_without_extra_shuffle_reads(
    spark, tmp_path, store
):
    states = [None, "SP", "É", 'a"', "\N{GRINNING FACE}"]
    rows = [
        establishment(
            i, uf=states[i % 5], municipio=str(i % 7 or ""), data_inicio="20200115"
        )
        for i in range(6000)
    ]
    registry = RawRegistry(spark, write_extracts(tmp_path, estabelecimentos=rows))
    with track_shuffle_rows_read(spark) as shuffle_read_counts:
        layout.write_by_opening_month(registry.establishments(), store)
    assert [count for count in shuffle_read_counts if count > 200] == [6000, 6000]

    paths = sorted(list_data_files(store, layout.BY_OPENING_MONTH))
    files = [pq.ParquetFile(path).read().to_pylist() for path in paths]
    keys = [
        [row[name] or "" for name in layout.SORT_COLUMNS]
        for file in files
        for row in file
    ]
    assert len(keys) == 6000 and keys == sorted(keys)
    assert len(files) == 8 and max(map(len, files)) < 2000
    assert list(files[0][0]) == ESTABLISHMENTS.columns


@pytest.mark.parametrize("count", [0, 1, 400])
def test_layout_writes_each_source_row_exactly_once(spark, tmp_path, store, count):
    opening_dates = [None, "00000000", "20191231", "20200101"]
    rows = [
        establishment(i // 2, data_inicio=opening_dates[i % 4])
        for i in range(2 * count)
    ]
    folder = write_extracts(tmp_path, estabelecimentos=[*rows, {}])
    source_df = RawRegistry(spark, folder).establishments()
    written_df = layout.write_by_opening_month(source_df, store)
    assert written_df.count() == count
    assert collect_sorted_tuples(
        written_df.select(source_df.columns)
    ) == collect_sorted_tuples(source_df)
    assert set(collect_by_key(layout.describe_partitions(written_df))) <= {
        197001,
        202001,
    }


def test_derived_cnpj_column_is_excluded_from_shuffle(
    awkward_store, store, monkeypatch, capsys
):
    monkeypatch.setattr(store, "export", lambda name, df, **options: df)
    source_df = StoredRegistry(awkward_store).establishments()
    partitioned_df = layout.write_by_opening_month(source_df, store)
    partitioned_df.explain("formatted")
    (exchange_input,) = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert "cnpj_basico#" in exchange_input and "cnpj#" not in exchange_input
    assert collect_sorted_tuples(
        partitioned_df.drop(layout.PARTITION_COLUMN)
    ) == collect_sorted_tuples(source_df)


def test_column_statistics_match_stored_values(awkward_store):
    column_stats = statistics.column_statistics(awkward_store).collect()
    assert len(column_stats) == sum(len(table.columns) for table in TABLES)
    for stats in column_stats:
        arrow_table = pq.read_table(list_data_files(awkward_store, stats.tabela))
        values = arrow_table[stats.column_name].to_pylist()
        distinct = set(values) - {None}
        lengths = [len(value) for value in distinct if isinstance(value, str)]
        assert (stats.row_count, stats.null_count) == (len(values), values.count(None))
        assert stats.max_length == max(lengths, default=None)
        assert abs(stats.distinct_estimate - len(distinct)) <= max(
            2, 0.05 * len(distinct)
        )


def test_catalog_registration_is_idempotent_and_tables_are_queryable(
    spark, awkward_store
):
    for _ in range(2):
        statistics.register_in_catalog(awkward_store, "registry")
    row_count = awkward_store.read("empresas").count()
    assert spark.table("registry.empresas").count() == row_count
    assert f"{row_count} rows" in str(
        spark.sql("DESCRIBE EXTENDED registry.empresas").collect()
    )


def test_storage_report_matches_data_files(awkward_store):
    report = collect_by_key(sizes.storage_report(awkward_store))
    total = report.pop("total")
    for name, table in report.items():
        files = list_data_files(awkward_store, name)
        assert table.size_bytes == sum(file.stat().st_size for file in files)
        assert table.row_count == sum(pq.read_metadata(file).num_rows for file in files)
    by_size = sorted(
        report.values(), key=lambda table: (-table.size_bytes, table.tabela)
    )
    assert [table.size_rank for table in by_size] == [1, 2, 3, 4, 5, *[None] * 5]
    assert total.size_bytes == sum(table.size_bytes for table in by_size)
    assert (total.size_text, total.size_rank) == (
        f"{total.size_bytes / 1024:.2f} KiB",
        None,
    )


def test_storage_report_handles_missing_tables(store):
    assert collect_by_key(sizes.storage_report(store))["total"] == (
        "total",
        0,
        0,
        "0.00 B",
        None,
    )


def test_type_migration_is_idempotent_and_preserves_columns(spark, tmp_path, store):
    legacy = {
        "data_inicio": "15/01/2020",
        "data_situacao": "31/02/2020",
        "email": " " + "x" * 200,
    }
    write_extracts(
        tmp_path, estabelecimentos=[legacy], empresas=[{"capital_social": "1,5"}]
    )
    read_raw = RawRegistry(spark, tmp_path).raw
    store.replace(ESTABLISHMENTS.name, read_raw(ESTABLISHMENTS))
    store.replace(COMPANIES.name, read_raw(COMPANIES))

    row = migration.migrate_column_types(store, ESTABLISHMENTS).first()
    assert list(row.asDict()) == ESTABLISHMENTS.field_names
    assert (row.data_inicio, row.data_situacao, row.email) == (
        date(2020, 1, 15),
        None,
        "x" * 150,
    )
    assert migration.migrate_column_types(store, ESTABLISHMENTS).first() == row
    assert len(store.versions(ESTABLISHMENTS.name)) == 2
    assert migration.migrate_column_types(
        store, COMPANIES
    ).first().capital_social == Decimal("1.50")


def test_null_free_companies_store_capital_in_cents(spark, tmp_path, store):
    folder = write_extracts(tmp_path, empresas=[{"capital_social": "19,99"}])
    written_df = null_free.write_null_free(
        RawRegistry(spark, folder).raw(COMPANIES), COMPANIES, store
    )
    assert written_df.collect() == [("00000000", "", "0000", "00", 1999, "00", "")]
