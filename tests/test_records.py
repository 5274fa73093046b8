"""Test dump file parsing against a character-by-character reference parser."""

import random
import re

import pytest

from firmbook.functions.text import WHITE_SPACE
from firmbook.operators import joins
from firmbook.plans.ingest import queries as ingest
from firmbook.plans.ingest.dump import Dump
from firmbook.plans.ingest.records import scan_records
from firmbook.plans.quality import queries as quality
from firmbook.session import clone_session
from firmbook.sources import dumps
from firmbook.sources.extracts import DUMP_LINES, read_extract
from firmbook.sources.files import FileInfo, walk
from firmbook.sources.scratch import materialize
from tests import awkward
from tests.support import (
    collect_by_key,
    track_input_rows,
    collect_sorted_tuples,
    write_extracts,
    write_files,
)


def parse(content: bytes) -> list[tuple[int, list[str]]]:
    try:
        text = content.decode("utf-8")
    except UnicodeDecodeError:
        text = content.decode("latin-1")
    text = text.replace("\0", "")
    records, in_quotes, pos = [(1, [""])], False, 0
    while pos < len(text):
        fields, step = records[-1][1], 1
        if in_quotes and text.startswith('""', pos):
            fields[-1] += '"'
            step = 2
        elif text[pos] == '"':
            in_quotes = not in_quotes
        elif not in_quotes and text[pos] == ";":
            fields.append("")
        elif not in_quotes and text.startswith(("\n", "\r\n"), pos):
            step = text.index("\n", pos) - pos + 1
            records.append((text.count("\n", 0, pos + step) + 1, [""]))
        else:
            fields[-1] += text[pos]
        pos += step
    return [
        (line, fields)
        for line, fields in records
        if ";".join(fields).strip(WHITE_SPACE)
    ]


def expected_records(files: dict[str, bytes]) -> list[tuple]:
    records = [
        (path, *record) for path, content in files.items() for record in parse(content)
    ]
    return sorted(records, key=repr)


@pytest.fixture(scope="module")
def noise() -> dict[str, bytes]:
    """Generate synthetic files with a random mix of quotes, delimiters, newlines and encodings."""
    rng = random.Random(3)
    tokens = [
        b'"',
        b'"',
        b";",
        b"\n",
        b"\n",
        b"\r",
        b"\r\n",
        b"\0",
        b" ",
        b"a",
        "é\xa0".encode(),
    ]
    return {
        f"{number}.ESTABELE": b"".join(
            rng.choices(tokens + [b"\xe7"] * (number % 2), k=rng.randint(1, 150))
        )
        for number in range(30)
    }


def test_multiline_records_are_reassembled_across_blocks(spark, tmp_path, noise):
    folder = write_extracts(tmp_path, arquivos=reversed(awkward.to_line_rows(noise)))
    records = scan_records(
        read_extract(spark, folder, DUMP_LINES), lines_per_block=3
    ).records
    assert collect_sorted_tuples(records.drop("tabela")) == expected_records(noise)


def test_single_line_and_multiline_records_are_materialized_in_one_pass(
    spark, tmp_path
):
    folder = write_files(tmp_path, {"A.CNAECSV": b"1;one\n" * 998 + b'2;"two\nlines"'})
    dump = Dump.from_folder(spark, folder)
    with track_input_rows(spark) as input_counts:
        records = dump.parsed().records
    # Expect two scans: one to find open quotes and one to parse the records.
    assert sum(count // 1000 for count in input_counts) == 2
    assert records.count() == 999


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_FILE_BYTES])
def test_materialization_preserves_records(
    spark, tmp_path, noise, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", broadcast_bytes)
    rows = awkward.to_line_rows(
        noise | {"A.CNAECSV": b"", "B.CNAECSV": b'1;"\n\n"', "other": b"x"}
    )
    rows = [
        row | {"conteudo": None} if i % 9 == 0 else row for i, row in enumerate(rows)
    ]
    folder = write_extracts(tmp_path, arquivos=[*rows, *rows[::7], {}])
    expected = Dump.from_extract(spark, folder).records
    actual = Dump.from_extract(spark, folder).parsed().records
    assert collect_sorted_tuples(
        actual.select(expected.columns)
    ) == collect_sorted_tuples(expected)


def test_files_are_read_in_splits(spark, tmp_path, noise):
    settings = {
        "spark.sql.files.maxPartitionBytes": "64",
        "spark.sql.files.openCostInBytes": "1",
    }
    small_split_session = clone_session(spark, settings)
    dump = Dump.from_folder(small_split_session, write_files(tmp_path, noise))
    for name in settings:
        small_split_session.conf.unset(name)
    assert collect_sorted_tuples(dump.records.drop("tabela")) == expected_records(noise)


def test_files_ignored_by_spark_are_read_by_byte_range(
    spark, tmp_path, noise, monkeypatch
):
    monkeypatch.setattr(dumps, "RANGE_BYTES", 50)
    files = {
        f"_{name}": content for name, content in noise.items()
    } | awkward.SPECIAL_NAME_FILES
    dump = Dump.from_folder(spark, write_files(tmp_path / "100% [new]", files))
    assert collect_sorted_tuples(dump.records.drop("tabela")) == expected_records(files)
    assert dump.failed_files().isEmpty()


def test_text_is_scanned_in_place_and_not_shuffled_by_path(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 20_000)
    no_broadcast_session = clone_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    folder = write_files(tmp_path, {"A.CNAECSV": b'1;"two\nlines"\n' * 30_000})
    records = Dump.from_folder(no_broadcast_session, folder).records
    records.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "FileScan text" in plan
    assert not re.search(r"SortMergeJoin \[(caminho|path)#\d+\]", plan)
    assert records.count() == 30_000


def test_unclosed_quote_exceeding_size_limit_fails_only_its_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("firmbook.plans.ingest.records.MAX_RECORD_BYTES", 1000)
    files = {
        "A.CNAECSV": b'1;"open\n' + b"2;more\n" * 500,
        "B.CNAECSV": b'3;"also\nopen',
    }
    dump = Dump.from_folder(spark, write_files(tmp_path, files))
    assert list(collect_by_key(dump.failed_files())) == ["A.CNAECSV"]
    assert list(collect_by_key(dump.counts_per_file())) == ["B.CNAECSV"]
    assert collect_sorted_tuples(dump.records) == [
        ("B.CNAECSV", 1, "cnaes", ["3", "also\nopen"])
    ]


@pytest.fixture
def stray_quotes(tmp_path, monkeypatch) -> str:
    """Write a deliberately malformed synthetic file: quotes span lines 4-505 and 507 to EOF."""
    monkeypatch.setattr("firmbook.plans.ingest.records.MAX_RECORD_BYTES", 1000)
    open_quote = b'3;"open\n' + b"4;more\n" * 500
    content = b'1;one\n2;"two\nlines"\n' + open_quote + b'shut"\n5;five\n' + open_quote
    return write_extracts(
        tmp_path, arquivos=awkward.to_line_rows({"A.CNAECSV": content})
    )


def test_scan_and_export_preserve_valid_records_around_oversized_ones(
    spark, stray_quotes, caplog
):
    scanned = (
        ingest.dump_record_scan(spark, stray_quotes).select("linha", "fields").collect()
    )
    valid_records = {1: ["1", "one"], 2: ["2", "two\nlines"], 506: ["5", "five"]}
    assert dict(scanned) == valid_records | {4: [], 507: []}
    caplog.clear()
    exported = ingest.normalised_csv_export(spark, stray_quotes).select(
        "linha", "record_text"
    )
    assert sorted(exported.collect()) == [
        (1, "1;one"),
        (2, '2;"two\nlines"'),
        (506, "5;five"),
    ]
    assert "A.CNAECSV: lines 4 to 505" in caplog.text


def test_reports_count_oversized_records_as_malformed(spark, stray_quotes):
    counts = (
        quality.line_count_report(spark, stray_quotes)
        .filter("tabela = 'cnaes'")
        .first()
    )
    assert (counts.valid_records, counts.problem_records) == (3, 2)
    rates = (
        quality.malformed_row_rates(spark, stray_quotes)
        .filter("scope = 'file'")
        .first()
    )
    assert (rates.name, rates.records, rates.malformed_pct) == ("A.CNAECSV", 5, 40)
    examples = quality.malformed_row_examples(spark, stray_quotes).collect()
    assert sorted((row.linha, row.record_number) for row in examples) == [
        (4, 3),
        (507, 5),
    ]
    assert all("quote" in row.preview for row in examples)


def test_from_folder_matches_from_extract(spark, tmp_path, awkward_data):
    from_folder = Dump.from_folder(
        spark, write_files(tmp_path / "dump*", awkward.make_dump_files())
    )
    from_extract = Dump.from_extract(spark, awkward_data)
    routing_cols = ("caminho", "tabela", "size_bytes", "decision")
    assert collect_sorted_tuples(
        from_folder.files.select(*routing_cols)
    ) == collect_sorted_tuples(from_extract.files[routing_cols])
    assert collect_sorted_tuples(from_folder.records) == collect_sorted_tuples(
        from_extract.records
    )


def test_unreadable_files_are_reported_and_skipped(spark, tmp_path, caplog):
    folder = write_files(tmp_path, awkward.UNREADABLE_FILES | {"B.CNAECSV": b"1;one"})
    missing_files = [
        FileInfo(f"file:{folder}/{name}", 5) for name in ("C.CNAECSV", "_D.CNAECSV")
    ]
    dump = Dump.from_files(spark, folder, [*walk(spark, folder), *missing_files])
    assert set(collect_by_key(dump.failed_files())) == {
        "A.CNAECSV",
        "C.CNAECSV",
        "_D.CNAECSV",
    }
    assert collect_sorted_tuples(dump.records) == [
        ("B.CNAECSV", 1, "cnaes", ["1", "one"])
    ]
    assert "A.CNAECSV could not be read" in caplog.text


def test_transient_read_error_does_not_drop_file(spark, tmp_path, monkeypatch):
    def materialize_and_remove_checksum(df):
        materialized_df = materialize(df)
        (tmp_path / ".A.CNAECSV.crc").unlink(missing_ok=True)
        return materialized_df

    monkeypatch.setattr(dumps, "materialize", materialize_and_remove_checksum)
    dump = Dump.from_folder(spark, write_files(tmp_path, awkward.UNREADABLE_FILES))
    assert collect_sorted_tuples(dump.records) == [
        ("A.CNAECSV", 1, "cnaes", ["2", "two"])
    ]
