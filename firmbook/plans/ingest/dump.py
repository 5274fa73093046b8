"""A monthly dump: its file listing, routing decisions and parsed records."""

import logging
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbook.operators.frames import create_small_dataframe
from firmbook.operators.joins import broadcast_if_small
from firmbook.plans.ingest.records import RecordScan, expected_field_count, scan_records
from firmbook.plans.ingest.routing import FAILED, LOAD, route_files
from firmbook.sources.dumps import read_dump_lines
from firmbook.sources.extracts import (
    DUMP_LINES,
    read_extract,
    repartition_for_parallelism,
)
from firmbook.sources.files import FileInfo, qualify_path, walk
from firmbook.sources.scratch import materialize
from firmbook.tables import TABLES, Table

logger = logging.getLogger(__name__)

# Percentage by which a record may exceed its table's field count and still be valid.
EXTRA_FIELDS_PERCENT = 10

RECORD_COUNTS = ("records", "valid_records", "ok", "too_few", "too_many")

_FILES_SCHEMA = (
    "caminho string, tabela string, size_bytes long, line_count long, decision string"
)


class Dump:
    """The file listing and raw lines of a dump.

    ``files`` (caminho, tabela, size_bytes, line_count, decision) lists every file. ``lines``
    (caminho, linha, conteudo) contains at least the lines of the files to load.
    """

    def __init__(
        self, files: DataFrame, lines: DataFrame, scan: RecordScan | None = None
    ):
        self.files = files
        self.lines = lines
        self._scan = scan

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, tables: Sequence[Table] = TABLES
    ) -> "Dump":
        """Read a dump from a folder recursively, opening only the files for ``tables``."""
        return cls.from_files(spark, folder, walk(spark, str(folder)), tables)

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        folder: str,
        listing: Iterable[FileInfo],
        tables: Sequence[Table] = TABLES,
    ) -> "Dump":
        """Read the listed files under a folder. Unreadable files are logged and marked failed."""
        prefix = qualify_path(spark, str(folder)) + "/"
        relative_listing = ((path.removeprefix(prefix), size) for path, size in listing)
        routed = route_files(
            create_small_dataframe(
                spark, relative_listing, "caminho string, size_bytes bigint"
            )
        )
        included_tables = {None, *(table.name for table in tables)}
        selected_files = [
            file for file in routed.collect() if file.tabela in included_tables
        ]
        to_load = [
            FileInfo(prefix + path, size)
            for path, size, _, decision in selected_files
            if decision == LOAD
        ]
        lines, line_counts = read_dump_lines(spark, to_load)

        files = []
        for path, size_bytes, table_name, decision in selected_files:
            if decision == LOAD and prefix + path not in line_counts:
                logger.error("%s could not be read completely and is left out", path)
                decision = FAILED
            files.append(
                (path, table_name, size_bytes, line_counts.get(prefix + path), decision)
            )
        relative_path = F.substr("path", F.lit(len(prefix) + 1)).alias("caminho")
        lines = lines.select(relative_path, "linha", "conteudo")
        return cls(create_small_dataframe(spark, files, _FILES_SCHEMA), lines)

    @classmethod
    def from_lines(cls, lines: DataFrame) -> "Dump":
        """Build a dump from (caminho, linha, conteudo) rows. An empty file is one zero-byte row."""
        size_bytes = F.zeroifnull(F.sum(F.length("conteudo"))) + F.count("*") - 1
        file_stats = lines.groupBy("caminho").agg(
            size_bytes.alias("size_bytes"), F.count("*").alias("line_count")
        )
        return cls(route_files(file_stats), lines)

    @classmethod
    def from_extract(cls, spark: SparkSession, folder: str) -> "Dump":
        """Read a dump from a data folder's line-level extract."""
        return cls.from_lines(
            repartition_for_parallelism(read_extract(spark, folder, DUMP_LINES))
        )

    @property
    def scan(self) -> RecordScan:
        if self._scan is None:
            self._scan = scan_records(self.lines)
        return self._scan

    @property
    def records(self) -> DataFrame:
        """The (caminho, linha, tabela, fields) records of the files to load."""
        return self.scan.records

    def parsed(
        self, preprocess: Callable[[DataFrame], DataFrame] | None = None
    ) -> "Dump":
        """Return this dump with its records parsed once and materialized by table for reuse."""
        if self._scan is None and preprocess is None:
            return Dump(self.files, self.lines, scan_records(self.lines, stored=True))
        materialized = materialize(
            preprocess(self.records) if preprocess else self.records, "tabela"
        )
        return Dump(self.files, self.lines, self.scan._replace(records=materialized))

    def salvaged(self, mark_gaps: bool = True) -> "Dump":
        """Return a dump that skips oversized records instead of failing their entire files.

        Each skipped record is logged. With ``mark_gaps`` it also counts as a record with no fields.
        """
        records, oversized, salvage = self.scan
        gaps = oversized.select("caminho", "tabela", F.inline("gaps"))
        if not (gap_rows := gaps.drop("tabela").collect()):
            return self
        for gap in sorted(gap_rows):
            logger.error(
                "%s: lines %d to %d lie in an open quote and are too large to read",
                *gap,
            )
        records = records.unionByName(salvage())
        if mark_gaps:
            placeholders = gaps.selectExpr(
                "caminho", "first_line AS linha", "tabela", "array() AS fields"
            )
            records = records.unionByName(placeholders)
        return Dump(
            self.files, self.lines, RecordScan(records, oversized.limit(0), salvage)
        )

    def loaded_files(self) -> DataFrame:
        """Return the files whose lines were read."""
        return self.files.filter(F.col("decision") == LOAD)

    def outcomes(self) -> DataFrame:
        """Return ``files`` after parsing, also marking files with oversized records as failed."""
        oversized = broadcast_if_small(self.scan.oversized.select("caminho"))
        with_outcome = self.files.join(
            oversized.withColumn("outcome", F.lit(FAILED)), "caminho", "left"
        )
        return with_outcome.withColumn(
            "decision", F.coalesce("outcome", "decision")
        ).drop("outcome")

    def failed_files(self) -> DataFrame:
        return self.outcomes().filter(F.col("decision") == FAILED)

    def counts_per_file(self) -> DataFrame:
        """Return each loaded file with its ``RECORD_COUNTS`` and ``first_bad_line``.

        A record is ``ok`` if its field count matches its table's exactly. It is still valid with
        up to ``EXTRA_FIELDS_PERCENT`` percent more fields.
        """
        actual = F.col("found")
        expected = F.col("expected")
        max_fields = F.floor(expected * (100 + EXTRA_FIELDS_PERCENT) / 100)
        counts = (
            self.records.withColumn("found", F.size("fields"))
            .withColumn("expected", expected_field_count())
            .groupBy("caminho")
            .agg(
                F.count("*").alias("records"),
                F.count_if(actual.between(expected, max_fields)).alias("valid_records"),
                F.count_if(actual == expected).alias("ok"),
                F.count_if(actual < expected).alias("too_few"),
                F.count_if(actual > expected).alias("too_many"),
                F.min(F.when(actual != expected, F.col("linha"))).alias(
                    "first_bad_line"
                ),
            )
        )
        parsed_files = self.outcomes().filter(F.col("decision") == LOAD)
        return parsed_files.join(counts, "caminho", "left").fillna(0, RECORD_COUNTS)


def sum_counts_by_table(
    file_counts: DataFrame, tables: Sequence[Table] = TABLES
) -> DataFrame:
    """Sum per-file counts by table, filling in zeros for tables with no files."""
    totals = file_counts.groupBy("tabela").agg(
        F.count_if(F.col("decision") == LOAD).alias("files"),
        F.count_if(F.col("decision") == FAILED).alias("failed_files"),
        F.sum("line_count").alias("physical_lines"),
        *(F.sum(name).alias(name) for name in RECORD_COUNTS),
    )
    table_names = create_small_dataframe(
        file_counts.sparkSession, ([t.name] for t in tables), "tabela string"
    )
    return table_names.join(totals, "tabela", "left").fillna(0)
