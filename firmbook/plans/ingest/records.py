"""Parse the physical lines of dump files into logical records."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmbook.functions.delimited import count_quotes, split_fields
from firmbook.functions.encodings import decode_latin1, is_utf8
from firmbook.functions.labels import lookup_value
from firmbook.functions.text import remove_nul
from firmbook.operators.frames import run_concurrently
from firmbook.operators.joins import broadcast_if_small, lookup_join
from firmbook.operators.running import (
    max_before,
    max_overall,
    sum_before,
    with_running_aggregates,
)
from firmbook.plans.ingest.routing import table_of_file
from firmbook.sources.scratch import extend, materialize
from firmbook.tables import TABLES, Table

LINES_PER_BLOCK = 16_384

# A record must fit in a single row, including a per-line overhead on top of its text.
MAX_RECORD_BYTES = 256 * 1024 * 1024
_BYTES_PER_LINE = 64

# Matches a single whitespace-only field, parts of which may be quoted.
_BLANK_RECORD_PATTERN = r'\A(?:\p{IsWhite_Space}|"\p{IsWhite_Space}*+(?:"(?!")|\z))*+\z'


class RecordScan(NamedTuple):
    records: DataFrame
    # Files excluded for containing an oversized record: ``caminho``, ``tabela`` and ``gaps``,
    # which lists the line range (``first_line`` to ``end``) of each oversized record.
    oversized: DataFrame
    # Returns the records of the excluded files that fall outside those line ranges.
    salvage: Callable[[], DataFrame]


def scan_records(
    lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK, stored: bool = False
) -> RecordScan:
    """Parse (caminho, linha, conteudo) lines into (caminho, linha, tabela, fields) records.

    Files are decoded as UTF-8 if entirely valid, otherwise as Latin-1. NULs are dropped, quoted
    line breaks stay within their record, and blank records and unrelated files are skipped.
    ``linha`` is a record's first line, and ``fields`` are not trimmed, padded or truncated.
    If ``stored`` is true, the records are materialized eagerly, partitioned by table.

    Only a line with an odd number of quotes can start or end a multiline record. A first pass
    finds those lines. If they are few enough to broadcast, all other lines are parsed without a
    shuffle; otherwise, lines are shuffled once by line number. The first pass also detects quoted
    spans that would exceed the row size limit, estimated from the file's mean line length.
    """
    content = _line_content()
    odd_quote_line = F.when(
        count_quotes(content.cast("string")) % 2 == 1, F.col("linha")
    )
    line_stats = materialize(
        lines.groupBy("caminho", odd_quote_line.alias("odd_line"))
        .agg(
            F.max(~is_utf8(content)).alias("has_latin1"),
            F.max("linha").alias("last_line"),
            F.avg(F.length(content) + _BYTES_PER_LINE).alias("mean_bytes"),
        )
        .withColumn("tabela", table_of_file("caminho"))
    )
    spans = _find_multiline_spans(line_stats.dropna(subset="tabela"), lines_per_block)
    file_stats = spans.groupBy("caminho", "tabela", "is_latin1", "file_end").agg(
        (F.count_if("is_oversized") > 0).alias("fails"),
        F.collect_list(
            F.when(F.col("is_oversized"), F.struct("first_line", "end"))
        ).alias("gaps"),
    )
    span_lines = spans.filter("NOT is_oversized").select(
        "caminho",
        "first_line",
        F.explode(F.sequence("first_line", "end")).alias("linha"),
    )
    files, continued = run_concurrently(
        lines.sparkSession, materialize, [file_stats, span_lines]
    )
    continued = broadcast_if_small(continued)

    # Apply the inner join's implicit not-null filter up front so both joins can reuse one shuffle.
    numbered = lines.dropna(subset="linha")
    failed = files.filter("fails")

    def recover_records() -> DataFrame:
        in_gap = F.exists(
            "gaps", lambda gap: F.col("linha").between(gap.first_line, gap.end)
        )
        return _parse_records(
            lookup_join(numbered, failed, ["caminho"]).filter(~in_gap), continued
        )

    parse = _materialize_records if stored else _parse_records
    records = parse(
        lookup_join(numbered, files.filter("NOT fails"), ["caminho"]), continued
    )
    return RecordScan(
        records, failed.select("caminho", "tabela", "gaps"), recover_records
    )


def _line_content() -> Column:
    return F.coalesce("conteudo", F.lit(b""))


def _parse_records(lines: DataFrame, continued: DataFrame) -> DataFrame:
    """Parse records from lines annotated with their file's table, encoding and last line number."""
    decoded_lines = _decode_lines(lines)
    multiline_df = _merge_multiline_records(
        decoded_lines.join(continued, ["caminho", "linha"])
    )
    single_line_df = decoded_lines.join(continued, ["caminho", "linha"], "left_anti")
    records = single_line_df.withColumn("last_line", F.col("linha")).unionByName(
        multiline_df
    )
    return _split_record_fields(records.filter(~_is_blank()))


def _materialize_records(lines: DataFrame, continued: DataFrame) -> DataFrame:
    """Parse and materialize records partitioned by table, scanning the lines once, not twice.

    Fragments of multiline records are written to the null partition, then merged and appended.
    """
    is_fragment = F.col("first_line").isNotNull()
    tagged_lines = (
        _decode_lines(lines)
        .join(continued, ["caminho", "linha"], "left")
        .filter(is_fragment | ~_is_blank())
        .withColumn(
            "piece",
            F.when(is_fragment, F.struct("tabela", "first_line", "file_end", "text")),
        )
        .withColumns(
            {
                "tabela": F.when(~is_fragment, F.col("tabela")),
                "last_line": F.col("linha"),
            }
        )
    )
    stored = materialize(_split_record_fields(tagged_lines, "piece"), "tabela")
    fragments = stored.filter("tabela IS NULL").select("caminho", "linha", "piece.*")
    multiline_df = _split_record_fields(
        _merge_multiline_records(fragments).filter(~_is_blank())
    )
    return (
        extend(stored, multiline_df, "tabela")
        .filter("tabela IS NOT NULL")
        .drop("piece")
    )


def _decode_lines(lines: DataFrame) -> DataFrame:
    content = _line_content()
    decoded = F.when(F.col("is_latin1"), decode_latin1(content)).otherwise(
        content.cast("string")
    )
    return lines.select(
        "caminho", "linha", "tabela", "file_end", remove_nul(decoded).alias("text")
    )


def _merge_multiline_records(fragments: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("linha", "text")))["text"]
    return (
        fragments.groupBy("caminho", "first_line", "tabela", "file_end")
        .agg(
            F.array_join(sorted_lines, "\n").alias("text"),
            F.max("linha").alias("last_line"),
        )
        .withColumnRenamed("first_line", "linha")
    )


def _find_multiline_spans(line_stats: DataFrame, lines_per_block: int) -> DataFrame:
    """Find the line range, ``first_line`` to ``end``, of each multiline record.

    A span runs from one line with an odd quote count to the next, or to the end of the file. Rows
    that end no span have a null ``first_line`` but still carry the file's encoding and last line.
    """
    odd_quote_line = F.col("odd_line")
    running_stats = with_running_aggregates(
        line_stats,
        keys=["caminho"],
        bucket=F.floor(F.zeroifnull(odd_quote_line) / lines_per_block),
        order=[odd_quote_line],
        odd_lines_before=sum_before(odd_quote_line.isNotNull().cast("int")),
        previous_odd_line=max_before(odd_quote_line),
        last_odd_line=max_overall(odd_quote_line),
        file_end=max_overall(F.col("last_line")),
        is_latin1=max_overall(F.col("has_latin1")),
        line_bytes=max_overall(F.when(odd_quote_line.isNull(), F.col("mean_bytes"))),
    )
    closes_quote = F.col("odd_lines_before") % 2 == 1
    is_last = odd_quote_line == F.col("last_odd_line")
    start = F.when(closes_quote, F.col("previous_odd_line")).when(
        is_last, odd_quote_line
    )
    end = F.when(closes_quote, odd_quote_line).otherwise(F.col("file_end"))
    return running_stats.select(
        "caminho",
        "tabela",
        "is_latin1",
        "file_end",
        start.alias("first_line"),
        end.alias("end"),
        ((end - start) * F.zeroifnull("line_bytes") > MAX_RECORD_BYTES).alias(
            "is_oversized"
        ),
    )


def _is_blank() -> Column:
    return F.col("text").rlike(_BLANK_RECORD_PATTERN)


def _split_record_fields(records: DataFrame, *extra_cols: str) -> DataFrame:
    text = F.col("text")
    ends_with_crlf = text.endswith("\r") & (F.col("last_line") < F.col("file_end"))
    without_line_end = F.when(
        ends_with_crlf, F.left(text, F.length(text) - 1)
    ).otherwise(text)
    trimmed = records.withColumn("text", without_line_end)
    return trimmed.select(
        "caminho", "linha", "tabela", split_fields(text).alias("fields"), *extra_cols
    )


def expected_field_count() -> Column:
    """Return the expected number of fields for a record's ``tabela``."""
    return lookup_value("tabela", {table.name: len(table.fields) for table in TABLES})


def to_raw_rows(records: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Select a table's records as string columns; missing fields are null, extra fields dropped."""
    field_exprs = (
        f"get(fields, {index}) AS {name}"
        for index, name in enumerate(table.field_names)
    )
    return records.filter(F.col("tabela") == table.name).selectExpr(
        *extra_cols, *field_exprs
    )
