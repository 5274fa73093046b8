"""Strict import: each file is either loaded in full or rejected."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.functions.dates import parse_printed_date
from firmbook.functions.money import parse_money
from firmbook.functions.text import empty_to_null
from firmbook.operators.frames import run_concurrently, union_all
from firmbook.operators.joins import broadcast_if_small
from firmbook.plans.ingest.dump import Dump
from firmbook.plans.ingest.normalising import normalise_records
from firmbook.plans.ingest.reconciliation import verify
from firmbook.plans.ingest.records import to_raw_rows
from firmbook.plans.ingest.refresh import LOAD_REPORT, write_file_report
from firmbook.plans.ingest.routing import LOAD
from firmbook.plans.storage.statistics import refresh_statistics
from firmbook.registry import UNCLEANED_SUFFIX
from firmbook.sources.store import TableStore
from firmbook.tables import TABLES, Field, FieldKind, Table

logger = logging.getLogger(__name__)


def strict_import(
    spark: SparkSession, dump_folder: str, store_folder: str
) -> DataFrame:
    """Overwrite all ten tables from the files in which every record has the expected field count.

    Records are normalised, staged as strings and cast, but not cleaned: duplicates and records with
    missing keys are kept, each with its source ``caminho``. The tables are tagged as uncleaned, so
    jobs that require unique keys reject them. Returns one row per file, including unreadable files.
    """
    store = TableStore(spark, store_folder)
    staged = Dump.from_folder(spark, dump_folder).parsed(normalise_records)
    is_valid = (F.col("decision") == LOAD) & F.isnull("first_bad_line")
    files = write_file_report(staged, store).withColumn("accepted", is_valid)
    rejected = files.filter("NOT accepted")
    if count := rejected.count():
        logger.warning(
            "%d files are rejected; %s/%s names them", count, store.folder, LOAD_REPORT
        )
    accepted_records = staged.records.join(
        broadcast_if_small(rejected), "caminho", "left_anti"
    )

    def write_table(table: Table) -> DataFrame:
        written = store.replace(
            table.name, _to_typed_rows(accepted_records, table), tag=UNCLEANED_SUFFIX
        )
        non_null_count = " + ".join(
            f"int({name} IS NOT NULL)" for name in table.field_names
        )
        return written.selectExpr("caminho", f"{non_null_count} AS filled")

    stored_stats = (
        union_all(run_concurrently(spark, write_table, TABLES))
        .groupBy("caminho")
        .agg(F.count("*").alias("stored"), F.sum("filled").alias("filled"))
    )
    report = (
        files.join(stored_stats, "caminho", "left")
        .fillna(0, ["stored", "filled"])
        .select(
            "caminho",
            "tabela",
            "records",
            "accepted",
            "first_bad_line",
            "stored",
            "filled",
        )
    )
    verified = verify(
        store.replace(LOAD_REPORT, report), "stored = if(accepted, records, 0)"
    )
    refresh_statistics(store)
    return verified


def _to_typed_rows(records: DataFrame, table: Table) -> DataFrame:
    typed = to_raw_rows(records, table, "caminho").select(
        *map(_cast_field, table.fields), "caminho"
    )
    if table.key_parts:
        return typed.select(F.concat(*table.key_parts).alias(table.key), "*")
    return typed


def _cast_field(field: Field) -> Column:
    parse = {FieldKind.DATE: parse_printed_date, FieldKind.MONEY: parse_money}.get(
        field.kind, empty_to_null
    )
    return parse(field.name).alias(field.name)
