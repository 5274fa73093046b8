import pytest

from firmbook import StoredRegistry
from firmbook.plans.dossiers.assembly import build_dossiers
from firmbook.plans.updates import dossiers
from firmbook.plans.updates.deliveries import clean_deliveries, get_latest_deliveries
from firmbook.plans.updates.merge import merge_deliveries, read_stored_establishments
from firmbook.sources.extracts import DELIVERIES, read_extract
from firmbook.sources.files import walk
from firmbook.sources.scratch import materialize
from firmbook.tables import ESTABLISHMENTS
from tests.support import assert_same_rows, collect_dicts, run_duckdb_query


@pytest.fixture(scope="module")
def deliveries(spark, awkward_data):
    return materialize(clean_deliveries(read_extract(spark, awkward_data, DELIVERIES)))


@pytest.fixture
def registry(awkward_store, store, monkeypatch):
    monkeypatch.setattr("firmbook.sources.store.MAX_PATCH_SHARE", 1.0)
    registry = StoredRegistry(awkward_store)
    store.replace(ESTABLISHMENTS.name, registry.establishments())
    return registry


def test_merge_is_idempotent_and_independent_of_batching(
    awkward_data, registry, deliveries, store
):
    for remainder in (2, 0, 1):
        merge_deliveries(store, deliveries.filter(f"entrega_id % 3 = {remainder}"))
    files = set(walk(store.spark, store.folder))
    merge_deliveries(store, deliveries)

    assert set(walk(store.spark, store.folder)) == files
    expected = run_duckdb_query(
        awkward_data, "SELECT * EXCLUDE (outcome) FROM establishment_upsert"
    )
    assert_same_rows(
        collect_dicts(read_stored_establishments(store).drop("entrega_id")), expected
    )


def test_incremental_dossier_refresh_matches_full_rebuild(
    awkward_data, registry, deliveries, store
):
    dossiers.store_dossiers(registry, store)
    refreshed_df = dossiers.refresh_dossiers(
        registry, store, get_latest_deliveries(deliveries)
    )

    changes_sql = (
        "SELECT cnpj, outcome FROM establishment_upsert WHERE outcome <> 'unchanged'"
    )
    assert_same_rows(
        collect_dicts(refreshed_df.select("cnpj", "outcome")),
        run_duckdb_query(awkward_data, changes_sql),
    )
    merged_df = merge_deliveries(store, deliveries)
    stored_df = store.read(dossiers.DOSSIERS).drop(dossiers.SOURCE_HASH_COLUMN)
    assert_same_rows(
        collect_dicts(stored_df), collect_dicts(build_dossiers(registry, merged_df))
    )
    files = set(walk(store.spark, store.folder))
    assert dossiers.refresh_dossiers(registry, store, merged_df).isEmpty()
    assert set(walk(store.spark, store.folder)) == files
