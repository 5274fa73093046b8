"""Ingest jobs that read a data folder and write to the application's scratch space."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.ingest.dump import Dump
from firmbook.plans.ingest.loading import load_table, load_tables
from firmbook.plans.ingest.normalising import export_delimited, with_normalised_text
from firmbook.plans.ingest.reconciliation import reconcile
from firmbook.plans.ingest.refresh import load_dump
from firmbook.registry import RawRegistry, StoredRegistry
from firmbook.sources.scratch import materialize
from firmbook.sources.store import TableStore
from firmbook.tables import (
    CODE_LISTS,
    COMPANIES,
    ESTABLISHMENTS,
    PARTNERS,
    TAX_OPTIONS,
    Table,
)


def dump_file_routing(spark: SparkSession, folder: str) -> DataFrame:
    """List each dump file with its target table or the reason it is skipped."""
    files = Dump.from_extract(spark, folder).files
    return files.select("caminho", "tabela", "size_bytes", "decision")


def dump_record_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the logical records of the dump files, decoded and split into fields.

    Records that exceed the row size limit are logged and returned without fields.
    """
    return Dump.from_extract(spark, folder).salvaged().records


def load_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the typed company table, with one row per CNPJ root."""
    return _load(spark, folder, COMPANIES)


def load_establishments(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the typed establishment table, with one row per 14-digit CNPJ."""
    return _load(spark, folder, ESTABLISHMENTS)


def load_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the typed partner table, without deduplication."""
    return _load(spark, folder, PARTNERS)


def load_tax_options(spark: SparkSession, folder: str) -> DataFrame:
    """Load and return the typed tax option table, with one row per CNPJ root."""
    return _load(spark, folder, TAX_OPTIONS)


def load_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six code lists as lookup tables and return the union of their rows."""
    store = TableStore.temporary(spark)
    load_tables(RawRegistry(spark, folder).raw, store, CODE_LISTS)
    return StoredRegistry(store).code_list_rows()


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Load the dump, then reconcile its record counts with the stored tables."""
    store = TableStore.temporary(spark)
    return reconcile(
        load_dump(Dump.from_extract(spark, folder), store).drop("stored"), store
    )


def normalised_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dump as UTF-8 delimited files for bulk loading and return the records written.

    Records that exceed the row size limit are skipped; their files and lines are logged as errors.
    """
    dump = Dump.from_extract(spark, folder).salvaged(mark_gaps=False)
    export_records = materialize(with_normalised_text(dump.records))
    export_delimited(export_records, TableStore.temporary(spark))
    return export_records


def _load(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    store = TableStore.temporary(spark)
    load_table(RawRegistry(spark, folder).raw(table), table, store)
    return store.read(table.name, table.schema)
