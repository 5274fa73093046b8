"""Test the snapshot comparison that runs at the end of a rollover."""

from firmbook.operators.frames import create_small_dataframe
from firmbook.plans.ingest import rollover
from firmbook.tables import (
    ACTIVITIES,
    CITIES,
    COUNTRIES,
    ROLES,
    STATUS_REASONS,
    TABLES_BY_NAME,
)
from tests.support import collect_by_key, track_input_rows, write_files


def test_lookup_tables_are_compared_in_one_stage_with_per_table_counts(
    spark, tmp_path, store
):
    previous_snapshot = {
        STATUS_REASONS: [("01", "a"), ("02", None), ("03", "c")],
        ROLES: [("01", "a"), ("01", "a"), ("01", "b"), (None, "x"), (None, None)],
        CITIES: [(f"{code:04d}", "") for code in range(1000)],
        COUNTRIES: [(f"{code:03d}", "") for code in range(1000)],
        ACTIVITIES: [],
    }
    for table, rows in previous_snapshot.items():
        store.replace(table.name, create_small_dataframe(spark, rows, table.schema))
    new_files = {"MOTICSV": b"1;A\n2\n4;c", "QUALSCSV": b"1;a\n3;c", "NATJUCSV": b"1;a"}
    dump = write_files(tmp_path / "dump", new_files)

    with track_input_rows(spark) as input_counts:
        report = collect_by_key(rollover.roll_over(spark, dump, store.folder))

    assert {name: row[1:7] for name, row in report.items()} == {
        **dict.fromkeys(TABLES_BY_NAME, (0, 0, 0, 0, 0, 0)),
        "motivos": (3, 3, 1, 1, 1, 1),
        "qualificacoes": (5, 2, 1, 4, 0, 0),
        "municipios": (1000, 0, 0, 1000, 0, 0),
        "paises": (1000, 0, 0, 1000, 0, 0),
        "naturezas": (0, 1, 1, 0, 0, 0),
    }
    assert [count for count in input_counts if count >= 1000] == [2008 + 6]
