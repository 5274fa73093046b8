"""Entry points for running data quality reports on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from firmbook.plans.ingest.dump import Dump
from firmbook.plans.quality import (
    accents,
    contradictions,
    integrity,
    malformed,
    raw_rows,
)
from firmbook.registry import RawRegistry, open_registry


def line_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count valid and invalid records in the dump, per table and file."""
    dump = Dump.from_extract(spark, folder).salvaged()
    return malformed.line_count_report(dump.counts_per_file())


def malformed_row_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of records with a wrong field count per file, table and overall."""
    dump = Dump.from_extract(spark, folder).salvaged()
    return malformed.malformed_row_rates(dump.counts_per_file())


def malformed_row_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five malformed records of each dump file."""
    return malformed.malformed_row_examples(
        Dump.from_extract(spark, folder).salvaged().records
    )


def file_encoding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check which of four encodings can decode each dump file and preserve its accents."""
    return accents.file_encoding_audit(Dump.from_extract(spark, folder))


def table_accent_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count accented and corrupted values in the loaded tables' name and description columns."""
    return accents.table_accent_audit(open_registry(spark, folder))


def table_spot_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five names of each keyed table for a post-load spot check."""
    return accents.table_spot_sample(open_registry(spark, folder))


def row_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows of each main table by number of populated fields."""
    return raw_rows.row_completeness(RawRegistry(spark, folder))


def cleansing_loss_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw codes, dates and amounts that cleansing rejects, pads or truncates."""
    return raw_rows.cleansing_loss_report(RawRegistry(spark, folder))


def repeated_key_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in the raw rows and the columns with conflicting values."""
    return raw_rows.duplicate_key_report(RawRegistry(spark, folder))


def orphan_root_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report roots that lack a company row, an establishment or exactly one head office."""
    return integrity.orphan_root_report(open_registry(spark, folder))


def contradiction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the loaded rows with inconsistent dates or flags, per rule."""
    return contradictions.contradiction_report(open_registry(spark, folder))


def code_usage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the codes used in each column and flag those missing from the code lists."""
    return integrity.code_usage_report(open_registry(spark, folder))
