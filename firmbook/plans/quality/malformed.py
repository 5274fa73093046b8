"""Reports on records with the wrong number of fields."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmbook.functions.delimited import record_preview
from firmbook.operators.frames import top_n_per_group, union_all
from firmbook.operators.running import sum_before, with_running_aggregates
from firmbook.plans.ingest.dump import sum_counts_by_table
from firmbook.plans.ingest.records import LINES_PER_BLOCK, expected_field_count
from firmbook.sources.scratch import materialize

_OVERSIZED_PREVIEW = "(too large to read: a quote stays open)"


def line_count_report(file_counts: DataFrame) -> DataFrame:
    """Count valid and invalid records for each of the ten tables, with a per-file breakdown."""
    file_counts = materialize(file_counts)
    invalid_count = (F.col("records") - F.col("valid_records")).alias("problem_records")
    file_entries = file_counts.groupBy("tabela").agg(
        F.collect_list(F.struct("caminho", "valid_records", invalid_count)).alias(
            "entries"
        )
    )
    files = F.sort_array(F.coalesce("entries", F.array()))
    return (
        sum_counts_by_table(file_counts)
        .join(file_entries, "tabela", "left")
        .select("tabela", "valid_records", invalid_count, files.alias("files"))
    )


def malformed_row_rates(file_counts: DataFrame) -> DataFrame:
    """Compute the percentage of malformed records per file, per table and overall.

    Files with malformed records are also ranked by descending malformed record count.
    """
    file_counts = materialize(file_counts)
    count_columns = ("records", "ok", "too_few", "too_many")
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in count_columns]
    counts_by_scope = {
        "file": file_counts.withColumn("name", F.col("caminho")),
        "table": file_counts.groupBy("tabela")
        .agg(*sums)
        .withColumn("name", F.col("tabela")),
        "all": file_counts.agg(*sums).withColumn("name", F.lit("all")),
    }
    report = union_all(
        df.withColumn("scope", F.lit(scope)) for scope, df in counts_by_scope.items()
    )

    malformed_count = F.col("too_few") + F.col("too_many")
    rank = F.row_number().over(
        Window.partitionBy("scope").orderBy(malformed_count.desc(), "name")
    )
    return report.select(
        "scope",
        "name",
        "tabela",
        *count_columns,
        F.zeroifnull(F.try_divide(100 * malformed_count, "records")).alias(
            "malformed_pct"
        ),
        F.when((F.col("scope") == "file") & (malformed_count > 0), rank).alias(
            "worst_rank"
        ),
    )


def malformed_row_examples(records: DataFrame, max_per_file: int = 5) -> DataFrame:
    """Return the first malformed records of each file, with their record number and a preview."""
    is_malformed = F.col("fields_found") != F.col("fields_expected")
    is_oversized = F.col("fields_found") == 0
    preview = F.when(is_oversized, _OVERSIZED_PREVIEW).when(
        is_malformed, record_preview("fields")
    )
    with_field_counts = materialize(
        records.withColumn("fields_expected", expected_field_count())
        .withColumn("fields_found", F.size("fields"))
        .withColumn("preview", preview)
        .drop("fields")
    )
    numbered = with_running_aggregates(
        with_field_counts,
        keys=["caminho"],
        bucket=F.floor(F.col("linha") / LINES_PER_BLOCK),
        order=["linha"],
        records_before=sum_before(F.lit(1)),
    )
    return top_n_per_group(
        numbered.filter(is_malformed), ["caminho"], ["linha"], max_per_file
    ).select(
        "caminho",
        "linha",
        "tabela",
        (F.col("records_before") + 1).alias("record_number"),
        "fields_expected",
        "fields_found",
        "preview",
    )
