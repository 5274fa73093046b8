import json

import pytest

from firmbook.catalog import discover_queries
from firmbook.cli import main
from firmbook.sources.extracts import REQUESTS
from tests.support import write_files, write_rows

ESTABLISHMENT = ";".join(
    ["191", "1", "91", "1", "PÃO", "02", *[""] * 13, "SP", "3550", *[""] * 9]
)


@pytest.fixture
def firmbook(spark, capsys):
    def run_cli(*args) -> list[dict]:
        main([str(arg) for arg in args])
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_cli


def test_lists_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_logs_when_output_is_truncated(firmbook, awkward_data, caplog):
    assert len(firmbook("run", "dump_file_routing", awkward_data, "--rows", 2)) == 2
    assert "more than these 2 rows" in caplog.text


def test_ingests_and_queries_dump_end_to_end(spark, firmbook, tmp_path):
    files = {
        "K.ESTABELE": ESTABLISHMENT.encode("latin-1"),
        "K.EMPRECSV": b"191;ACME;;;10,5;01;\n",
    }
    dump_dir = write_files(tmp_path / "dump", files)
    store_dir = tmp_path / "store"

    assert (
        sum(table["stored"] for table in firmbook("refresh", dump_dir, store_dir)) == 2
    )
    assert {table["status"] for table in firmbook("verify", dump_dir, store_dir)} == {
        "OK"
    }

    (document,) = firmbook("dossier", store_dir, "00.000.191/0001-91", "123")
    assert document["empresa"]["capital"] == {"capital_social": 10.5}
    (hit,) = firmbook(
        "search", store_dir, "estabelecimentos", "uf=sp", "q=P_O", "--page-size", 5
    )
    assert (hit["nome_fantasia"], hit["total_count"]) == ("PÃO", 1)

    (response,) = firmbook("search", store_dir, "geral", "uf= sp", "opcao_mei=?")
    assert (response["total_count"], response["filters"]) == (
        1,
        {"mei": "?", "uf": " sp"},
    )

    requests = [{"requisicao_id": 1, "rota": "cnpj", "chave": "00.000.191/0001-91"}]
    write_rows(tmp_path / "requests.parquet", REQUESTS, requests)
    assert (
        firmbook("screen", store_dir, tmp_path / "requests.parquet")[0]["verdict"]
        == "active"
    )
    assert (
        sum(table["changed"] for table in firmbook("rollover", dump_dir, store_dir))
        == 0
    )
    assert (
        firmbook("superseded", store_dir)
        == firmbook("export-prospects", store_dir, store_dir)
        == []
    )

    firmbook("run", "market_size_rollup", store_dir, "--output", tmp_path / "rollup")
    assert spark.read.parquet(str(tmp_path / "rollup")).count() == 4
