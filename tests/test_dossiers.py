import gzip
import json
from datetime import date
from pathlib import Path

from firmbook import RawRegistry
from firmbook.operators import joins
from firmbook.operators.frames import create_small_dataframe
from firmbook.plans.dossiers.assembly import build_all_dossiers
from firmbook.plans.dossiers.documents import (
    DOSSIER_EXPORT,
    export_all_dossiers,
    export_documents,
)
from firmbook.plans.dossiers.partners import parse_partner_json
from firmbook.plans.dossiers.parts import CONTACT_FIELDS, PLACE_FIELDS, STREET_FIELDS
from firmbook.plans.dossiers.screening import QUARANTINE, screen_ids
from firmbook.plans.dossiers.serving import resolve_id_lookups, paginate_dossiers
from firmbook.session import clone_session
from firmbook.sources.extracts import REQUESTS, read_extract
from tests.rows import assert_rows, closed, cnpj, code, company, establishment, person
from tests.support import assert_same_rows, collect_dicts, write_extracts

UNKNOWN = {"codigo": None, "descricao": None}


def test_exported_document_is_nested_and_preserves_nulls(spark, tmp_path, store):
    root_key = {"cnpj_basico": "191"}
    establishment_fields = {
        "cnpj_ordem": "1",
        "cnpj_dv": "91",
        "uf": "SP",
        "data_inicio": "19660801",
    }
    partner_fields = {
        "nome_socio": "ANA",
        "faixa_etaria": "9",
        "qualificacao_representante": "5",
    }
    data_dir = write_extracts(
        tmp_path,
        estabelecimentos=[
            root_key
            | establishment_fields
            | {"cnae_fiscal_secundaria": "6202300,9999999"}
        ],
        empresas=[
            root_key
            | {"razao_social": "AÇÃO LTDA", "capital_social": "0,00", "porte": "5"}
        ],
        simples=[root_key | {"opcao_mei": "N"}],
        socios=[root_key | partner_fields],
        dominios=[
            {"tabela": "cnaes", "codigo": "6202300", "descricao": "Programas"},
            {"tabela": "qualificacoes", "codigo": "05", "descricao": "Diretor"},
        ],
    )

    export_documents(build_all_dossiers(RawRegistry(spark, data_dir)), store)

    location = store.location(DOSSIER_EXPORT)
    exported_json = b"".join(
        map(Path.read_bytes, Path(location.removeprefix("file:")).glob("*.json"))
    )
    assert "AÇÃO".encode() in exported_json
    assert json.loads(exported_json) == {
        "estabelecimento": {
            "identificacao": {
                "cnpj": "00000191000191",
                "matriz_filial": None,
                "nome_fantasia": None,
            },
            "situacao": {
                "situacao_cadastral": None,
                "situacao_motivo_desc": None,
                "data_situacao": None,
                "data_abertura": "01/08/1966",
                "situacao_especial": None,
                "data_situacao_especial": None,
            },
            "cnae": {
                "principal": UNKNOWN,
                "secundarios": [
                    {"codigo": "6202300", "descricao": "Programas"},
                    {"codigo": "9999999", "descricao": None},
                ],
            },
            "endereco": dict.fromkeys(STREET_FIELDS + PLACE_FIELDS) | {"uf": "SP"},
            "contato": dict.fromkeys(CONTACT_FIELDS),
        },
        "empresa": {
            "identificacao": {"razao_social": "AÇÃO LTDA"},
            "natureza_juridica": UNKNOWN,
            "qualificacao": UNKNOWN,
            "capital": {"capital_social": 0},
            "porte": {"codigo": "05", "descricao": "Demais"},
            "ente_federativo": None,
            "simples": {
                "simples": None,
                "mei": {
                    "opcao_mei": "N",
                    "data_opcao_mei": None,
                    "data_exclusao_mei": None,
                },
            },
            "socios": [
                {
                    "identificacao": {
                        "identificador_socio": None,
                        "nome_socio": "ANA",
                        "cnpj_cpf_socio": None,
                    },
                    "faixa_etaria": {"codigo": "9", "descricao": "Maior de 80 anos"},
                    "data_entrada_sociedade": None,
                    "qualificacao_socio": UNKNOWN,
                    "pais": UNKNOWN,
                    "representante_legal": {
                        "representante_legal": None,
                        "nome_representante": None,
                        "qualificacao_representante": {
                            "codigo": "05",
                            "descricao": "Diretor",
                        },
                    },
                }
            ],
        },
    }


def test_partner_arrays_are_not_truncated_for_skewed_root(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("firmbook.operators.joins.SINGLE_TASK_ROWS", 0)
    monkeypatch.setattr("firmbook.operators.joins.ROWS_PER_SLICE", 50)
    data_dir = write_extracts(
        tmp_path,
        estabelecimentos=[establishment(1, order) for order in range(1, 401)],
        socios=[person(f"P{i:04d}", 1, pais="1") for i in range(3000)],
        dominios=[code("paises", "1", "PERU")],
    )
    partner_summary_df = build_all_dossiers(RawRegistry(spark, data_dir)).selectExpr(
        "size(socios_pais)",
        "socios_pais[2999].descricao",
        "socios_identificacao[2999].nome_socio",
    )
    assert partner_summary_df.collect() == [(3000, "PERU", "P2999")] * 400


def test_screening_classifies_ids_and_quarantines_malformed_ones(
    spark, tmp_path, store
):
    raw_ids = [" 00.000.001/0002-00\xa0", cnpj(1, 2), cnpj(1), cnpj(1, 9), cnpj(7)]
    raw_ids += [f"nr {cnpj(1)}", "00000001 000100", None]
    requests = [
        {"requisicao_id": i, "rota": "cnpj", "chave": key}
        for i, key in enumerate(raw_ids)
    ]
    establishments = [
        establishment(1, **closed("20200101")),
        establishment(1, 2),
        establishment(1, 3),
    ]
    companies = [company(1, razao_social="UM")]
    write_extracts(
        tmp_path,
        estabelecimentos=establishments,
        empresas=companies,
        requisicoes=requests * 2,
    )

    result_df = screen_ids(
        RawRegistry(spark, tmp_path), read_extract(spark, tmp_path, REQUESTS), store
    )

    assert_rows(
        result_df,
        [
            (None, cnpj(1, 2), 2, "active", "02", None, "UM", None),
            (None, cnpj(1), 1, "not_active", "08", date(2020, 1, 1), "UM", cnpj(1, 2)),
            (None, cnpj(1, 9), 1, "unknown", None, None, None, cnpj(1, 2)),
            (None, cnpj(7), 1, "unknown", None, None, None, None),
            (None, None, 3, "malformed", None, None, None, None),
        ],
    )
    assert_rows(store.read(QUARANTINE).select("chave"), zip(raw_ids[5:]))


def test_malformed_partner_json_yields_empty_array(spark):
    partner = {
        "identificador_socio": "2",
        "nome_socio": 'J"OÃO\\\n',
        "cnpj_cpf_socio": None,
    }
    valid_json = json.dumps([partner, partner])
    # All but the first two payloads are deliberately invalid.
    payloads = [valid_json, "[]", valid_json[:-1], valid_json[:-2], "", None]
    input_df = create_small_dataframe(
        spark, enumerate(payloads), "number int, text string"
    )

    parsed = parse_partner_json(input_df, "text").orderBy("number").collect()

    assert [row.readable for row in parsed] == [True, True, False, False, False, False]
    assert [entry.asDict() for entry in parsed[0].socios] == [partner, partner]
    assert [row.socios for row in parsed[1:]] == [[]] * 5


def test_full_registry_is_exported_as_gzipped_documents(spark, awkward_data, store):
    def read_part_files(name):
        return [
            *map(
                Path.read_bytes,
                Path(store.location(name)[len("file:") :]).glob("part-*"),
            )
        ]

    registry = RawRegistry(spark, awkward_data)
    expected = collect_dicts(
        export_documents(build_all_dossiers(registry), store, "plain")
    )
    assert_same_rows(collect_dicts(export_all_dossiers(registry, store)), expected)
    compressed = b"".join(read_part_files(DOSSIER_EXPORT))
    uncompressed = b"".join(read_part_files("plain"))
    assert sorted(gzip.decompress(compressed).splitlines()) == sorted(
        uncompressed.splitlines()
    )
    assert len(compressed) < len(uncompressed) / 4


def test_pagination_shuffles_full_establishment_rows_once(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_FILE_BYTES", 0)
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    ids = [(root, order) for root in (30, 4, 200) for order in (11, 2, 1)]
    rows = [
        {"cnpj_basico": str(root), "cnpj_ordem": str(order), "cnpj_dv": "7"}
        for root, order in ids * 2
    ]
    registry = RawRegistry(session, write_extracts(tmp_path, estabelecimentos=rows))
    paginated_df = paginate_dossiers(registry, page_size=4)

    paginated_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    assert (
        sum(
            ") Exchange" in node and ("bairro" in node or "_rua" in node)
            for node in plan_nodes
        )
        == 1
    )
    assert sorted(row[:5] for row in paginated_df.collect()) == [
        (f"{root:08d}{order:04d}07", i // 4 + 1, i % 4 + 1, 9, 3)
        for i, (root, order) in enumerate(sorted(ids))
    ]
