"""Test that the storage layout enables data skipping for lookups and searches."""

import itertools
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from firmbook import RawRegistry, StoredRegistry, TableStore
from firmbook.operators.frames import create_small_dataframe
from firmbook.plans.ingest.loading import load_table, load_tables
from firmbook.plans.search import general
from firmbook.plans.search.batch import create_single_search
from firmbook.plans.updates.deliveries import clean_deliveries
from firmbook.plans.updates.merge import merge_deliveries
from firmbook.registry import BY_PLACE
from firmbook.session import clone_session
from firmbook.sources.extracts import DELIVERIES, read_extract
from firmbook.tables import ESTABLISHMENTS, MAIN_TABLES, PARTNERS
from tests.rows import person, root
from tests.support import collect_sorted_tuples, write_extracts


@pytest.fixture(scope="module")
def many_tasks(spark):
    """Return a session that writes small tables as many files to simulate large tables."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    return clone_session(spark, settings)


@pytest.fixture(scope="module")
def registry(many_tasks, sample, tmp_path_factory) -> StoredRegistry:
    store = TableStore(many_tasks, tmp_path_factory.mktemp("store"))
    load_tables(RawRegistry(many_tasks, sample).raw, store, MAIN_TABLES)
    return StoredRegistry(store)


def read_keys_by_file(store: TableStore, table) -> list[list[str]]:
    files = sorted(
        Path(store.location(table.name).removeprefix("file:")).glob("*.parquet")
    )
    return [
        keys for file in files if (keys := pq.read_table(file)[table.key].to_pylist())
    ]


def count_scanned_rows(df) -> int:
    """Execute the DataFrame and return the number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        node
        for node in map(leaves.apply, range(leaves.size()))
        if "parquet" in node.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@pytest.mark.parametrize("table", MAIN_TABLES, ids=lambda table: table.name)
def test_files_have_sorted_disjoint_key_ranges(registry, table):
    keys_by_file = read_keys_by_file(registry.store, table)
    assert len(keys_by_file) > 10 and all(keys == sorted(keys) for keys in keys_by_file)
    assert all(
        previous[-1] < current[0]
        for previous, current in itertools.pairwise(keys_by_file)
    )


def test_key_lookup_skips_most_rows(registry):
    ids_df = registry.establishments("cnpj")
    lookup_df = create_small_dataframe(registry.spark, ids_df.take(1), "cnpj string")
    assert (
        0
        < count_scanned_rows(registry.establishments(among=lookup_df))
        < ids_df.count() / 10
    )


def test_search_by_state_skips_most_rows(registry):
    searches = create_single_search(registry.spark, general.ROUTE, uf="BA")
    scanned_rows = count_scanned_rows(general.general_search_totals(registry, searches))
    assert 0 < scanned_rows < registry.establishments().count() / 4


def test_partners_with_hot_key_are_written_by_multiple_tasks(
    many_tasks, tmp_path, as_if_large
):
    rows = [
        person(f"P{number}", number if number % 3 else 150) for number in range(300)
    ]
    raw_df = RawRegistry(many_tasks, write_extracts(tmp_path, socios=rows)).raw(
        PARTNERS
    )
    store = TableStore(many_tasks, tmp_path / "store")
    assert load_table(raw_df, PARTNERS, store).stored == 300

    keys_by_file = read_keys_by_file(store, PARTNERS)
    assert sum(keys_by_file, []) == sorted(row["cnpj_basico"] for row in rows)
    assert sum(root(150) in keys for keys in keys_by_file) > 3


@pytest.mark.parametrize("patch_share", [0, 100])
def test_by_place_layout_reflects_merged_deliveries(
    spark, awkward_data, store, monkeypatch, patch_share
):
    monkeypatch.setattr("firmbook.sources.store.MAX_PATCH_SHARE", patch_share)
    load_tables(RawRegistry(spark, awkward_data).raw, store, [ESTABLISHMENTS])
    deliveries = clean_deliveries(read_extract(spark, awkward_data, DELIVERIES))
    merged_df = merge_deliveries(store, deliveries)

    by_place_df = StoredRegistry(store).establishments_by_place(
        "cnpj", "situacao_cadastral"
    )
    assert any(BY_PLACE in path for path in by_place_df.inputFiles())
    assert collect_sorted_tuples(by_place_df) == collect_sorted_tuples(
        merged_df.select(by_place_df.columns)
    )
