"""A small test registry with ties, duplicates, dirty values and a hot root in a third of its rows.

All names, document numbers, contacts and malformed strings are synthetic test data.
"""

import datetime
import random

from firmbook.sources.extracts import SEARCH_PARAMETERS
from firmbook.tables import (
    CODE_LISTS,
    COMPANIES,
    ESTABLISHMENTS,
    PARTNERS,
    TAX_OPTIONS,
    FieldKind,
    Table,
)

HOT_ROOT = "11111111"
ROOTS = [HOT_ROOT, *(f"{i * 1_234_567:08d}" for i in range(1, 60))]
ACTIVITIES = ["6201501", "6202300", "0111301", "4711302", "4712100", "9999999"]

BLANKS = [None, "", " ", "\t\xa0", "\0"]
DATES = [
    *(
        "20200115",
        "2020-01-15",
        "20200116",
        "20200301",
        "20200713",
        "20200714",
        "20070701",
    ),
    *(
        "20151231",
        "20241231",
        "20250101",
        "19700101",
        "00000000",
        "20230231",
        "15/01/2020",
    ),
    "18991231",
]
TEXTS = [
    *(
        "PADARIA SÃO JOÃO",
        "padaria são joão",
        "JOÃO SÃO PADARIA LTDA",
        "AÇAÍ 100% & CIA",
        "A_B",
    ),
    *(
        'DIZ "OI"; TCHAU',
        "BARRA\\INVERTIDA",
        "DUAS\nLINHAS",
        "A\N{REPLACEMENT CHARACTER}AO",
        "---",
    ),
    "LONGO " * 60,
]
VALUES = {
    "cnpj_ordem": ["0001", "1", *(f"{i:04d}" for i in range(2, 25))],
    "cnpj_dv": ["00", "7"],
    "matriz_filial": ["1", "2", "2", "19"],
    "situacao_cadastral": ["02", "02", "2", "02", "08", "08", "8", "03", "04"],
    "cnae_fiscal": [*ACTIVITIES, "111301"],
    "cnae_fiscal_secundaria": [
        *(
            "6202300",
            "6202300,4711302,6202300",
            " 4711302 ,\t6201501",
            "12,16202300",
            ",",
        ),
        ",".join(ACTIVITIES),
    ],
    "uf": ["SP", "SP", "RJ", "sp"],
    "municipio": ["3550", "3550", "71", "9999"],
    "cep": ["01000000", "1000000", "20000000"],
    "numero": ["10", "010", "20", "S/N"],
    "telefone_1": ["5550001", "5550002"],
    "telefone_2": ["5550001", "5550003"],
    "email": ["A@EXAMPLE.ORG", "a@example.org", "b@example.org"],
    "capital_social": [
        *(
            "0,00",
            "19,99",
            "1000.50",
            "1000,505",
            "2,5E+06",
            "-1",
            "1.000,50",
            "N/D",
            "5000",
        ),
        *("123456789012345678,91", "1e19"),
    ],
    "porte": ["00", "01", "3", "05", "07"],
    "natureza_juridica": ["2062", "2135", "71"],
    "opcao_simples": ["S", "N", "s"],
    "opcao_mei": ["S", "N", None],
    "faixa_etaria": list("0123456789X"),
    "representante_legal": ["***000000**"],
}
PERSON_NAMES = [
    "ANA SILVA",
    "ANA SÍLVA",
    "ANNA SILVAS",
    "HANNAH SILVAS",
    "ana silva",
    "RUI",
    "?",
]
SEARCH_VALUES = {
    **VALUES,
    "q": [
        "SÃO",
        "são joão",
        "100%",
        "A_B",
        "\\",
        "S_LINHAS",
        "ltda, padaria",
        "1111",
        " ",
        "JOAO",
    ],
    "cnpj": ["11.111.111/0001-00", "111"],
    "cnpj_basico": [HOT_ROOT, "1234567"],
    "cnae_fiscal": ["6201501", " 6202300 ", "6202-3/00", "620", "47113029"],
    "cnae_secundario": ["6202300", "12"],
    "capital_social_min": ["0", "19.991", "1,5", "-1e40"],
    "capital_social_max": ["5000", "1e3", "1e40"],
    "qtd_socios_min": ["1", "+4", "dois"],
    "qtd_socios_max": ["0", "3", "99999999999999999999"],
    "cnae_sec": ["true", "ON", "no"],
}

# Company files that Spark's built-in readers skip, decompress or alter. Each contains one record.
BYTE_ORDER_MARK = "\ufeff".encode()
SPECIAL_NAME_FILES = {
    "_K.EMPRECSV": b"1;A;;;;;\n",
    "_in/K.EMPRECSV": b"2;B;;;;;",
    ".old/K.EMPRECSV": b"3;C;;;;;\n",
    "K.EMPRECSV.gz": b"4;D;;;;;",
    "marked.EMPRECSV": BYTE_ORDER_MARK + b"5555555;E;;;;;\n",
    "_marked.EMPRECSV": BYTE_ORDER_MARK + b"6666666;F;;;;;",
    "mark alone.EMPRECSV": BYTE_ORDER_MARK,
}

# A data file with a deliberately invalid checksum file.
UNREADABLE_FILES = {"A.CNAECSV": b"2;two", ".A.CNAECSV.crc": b"crc\0\0\0\x02\0\0\0\0\0"}


class _RowGenerator:
    def __init__(self):
        self.random = random.Random(7)

    def dirty(self, values: list) -> str | None:
        value = self.random.choice(values)
        draw = self.random.random()
        if draw < 0.05 or value is None:
            return self.random.choice(BLANKS)
        return f"\N{EM SPACE}{value[:1]}\0{value[1:]} \n" if draw < 0.1 else value

    def root(self) -> str:
        return HOT_ROOT if self.random.random() < 1 / 3 else self.random.choice(ROOTS)

    def moment(self) -> datetime.datetime:
        days = self.random.choice([0, 15, 30, 45, 60])
        hours = self.random.choice([0, 0, 23])
        return datetime.datetime(2025, 2, 1) + datetime.timedelta(
            days=days, hours=hours
        )

    def row(self, table: Table) -> dict:
        defaults = {
            FieldKind.DATE: DATES,
            FieldKind.TEXT: TEXTS,
            FieldKind.CODE: ["1", "01", "71", "12345"],
        }
        row = {
            field.name: self.dirty(VALUES.get(field.name) or defaults[field.kind])
            for field in table.fields
        }
        if "cnpj_basico" in row:
            row["cnpj_basico"] = self.dirty([self.root()])
        return row

    def partner(self) -> dict:
        partner_type = self.random.choice("1122223")
        cpf = f"***{self.random.randrange(40):06d}**"
        return self.row(PARTNERS) | {
            "identificador_socio": partner_type,
            "cnpj_cpf_socio": self.dirty(
                [self.root() + "000100" if partner_type == "1" else cpf]
            ),
            "nome_socio": self.dirty(PERSON_NAMES),
        }

    def delivery(self, delivery_id: int) -> dict:
        return self.row(ESTABLISHMENTS) | {
            "entrega_id": delivery_id,
            "referencia": datetime.date(2025, self.random.randint(2, 4), 1),
            "recebido_em": self.moment(),
            "cnpj_ordem": self.random.choice(["0001", "0002", "0099"]),
        }

    def request(self, request_id: int) -> dict:
        keys_by_route = {
            "cnpj": [
                f"{self.root()}/{unit}-00"
                for unit in ("0001", "0001", "0002", "0099", "1")
            ],
            "cnaes": ["0000071", "00000719", "71"],
            "municipios": ["0071", "3550"],
            "nome": TEXTS,
        }
        route = self.random.choice(["cnpj", "cnpj", "cnpj", *keys_by_route])
        return {
            "requisicao_id": request_id,
            "momento": self.moment(),
            "cliente_id": self.random.choice([1, 1, 2, 3, None]),
            "rota": route,
            "chave": self.dirty(keys_by_route[route]),
        }

    def search(self, search_id: int) -> dict:
        params_by_route = {
            "geral": self.random.sample(SEARCH_PARAMETERS, 2),
            "estabelecimentos": self.random.sample(
                ("q", "q", *SEARCH_PARAMETERS[:8]), 1
            ),
            "atividade": ["cnae_fiscal", "cnae_sec"],
            "nomes": ["q"],
            "cnaes": ["q", "uf"],
            "municipios": self.random.sample(["q", "uf"], 1),
        }
        route = self.random.choice(
            ["geral", "geral", "estabelecimentos", *params_by_route]
        )
        return {
            name: self.dirty(SEARCH_VALUES[name]) for name in params_by_route[route]
        } | {
            "busca_id": search_id,
            "rota": route,
            "page": self.random.choice([None, None, 1, 1, 1, 2, 2, 9, 0, 2**31 - 1]),
            "page_size": self.random.choice([None, 2, 2, 7, 7, 7, 5000, -1]),
        }

    def dump_file(
        self, table: Table, num_records: int, encoding: str, line_sep: str
    ) -> bytes:
        lines = []
        for _ in range(num_records):
            fields = [
                (value or "").replace('"', '""') for value in self.row(table).values()
            ]
            num_fields = len(fields) + self.random.choice([0] * 12 + [-1, 1, 4])
            lines.append(
                ";".join(f'"{field}"' for field in (fields + ["x"] * 4)[:num_fields])
            )
        return line_sep.join(lines).encode(encoding, "replace")

    def with_repeats(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.sample(rows, len(rows) // 10)


def make_dump_files() -> dict[str, bytes]:
    """Generate dump file contents, keyed by relative path."""
    gen = _RowGenerator()
    return {
        "a b/K1.EMPRECSV": gen.dump_file(COMPANIES, 40, "utf-8", "\n") + b"\n",
        "a b/[x]/k2.emprecsv": gen.dump_file(COMPANIES, 20, "latin-1", "\r\n")
        + b"\r\n",
        "K3.EMPRECSV": b'191;ACME;2062;49;"19,99";1;\n\n \n191;ACME;2062;49;junk;1; ',
        "K1+%20.ESTABELE": gen.dump_file(ESTABLISHMENTS, 40, "utf-8", "\n")
        + b'\n"cut\noff',
        "K2.ESTABELE": gen.dump_file(ESTABLISHMENTS, 10, "cp1252", "\n") + b"\x81",
        "K1.SOCIOCSV": gen.dump_file(PARTNERS, 30, "utf-8", "\n"),
        "K2.SOCIOCSV": b"",
        "K1.SIMPLES.CSV": b"191;S;20200115;00000000;N;2020-01-15; 20200116 \n",
        "F$Z.CNAECSV": "111301;Edição\n6201501;Programas".encode("latin-1"),
        "F$Z.PAISCSV": b"\n",
        ".K1.EMPRECSV": b"1;hidden",
        "EMPRE.CSV/notes.txt": b"unrelated",
    }


def to_line_rows(files: dict[str, bytes]) -> list[dict]:
    """Convert file contents to dump extract rows, one per line."""
    return [
        {"caminho": path, "linha": line_number, "conteudo": line}
        for path, content in files.items()
        for line_number, line in (
            enumerate(content.split(b"\n"), 1) if content else [(0, None)]
        )
    ]


def make_extracts() -> dict[str, list[dict]]:
    gen = _RowGenerator()
    code_lists = [gen.row(table) | {"tabela": table.name} for table in CODE_LISTS * 6]
    for code in ACTIVITIES[:4]:
        code_lists.append({"tabela": "cnaes", "codigo": code, "descricao": code})
    tables = {
        "empresas": gen.with_repeats([gen.row(COMPANIES) for _ in range(150)]),
        "estabelecimentos": gen.with_repeats(
            [gen.row(ESTABLISHMENTS) for _ in range(300)]
        ),
        "socios": gen.with_repeats([gen.partner() for _ in range(250)]),
        "simples": gen.with_repeats([gen.row(TAX_OPTIONS) for _ in range(100)]),
        "dominios": [*code_lists, {"tabela": "other", "codigo": "1", "descricao": "x"}],
        "arquivos": to_line_rows(make_dump_files()),
        "atualizacoes": gen.with_repeats([gen.delivery(i) for i in range(120)]),
        "requisicoes": gen.with_repeats([gen.request(i) for i in range(300)]),
        "buscas": [gen.search(i) for i in range(150)],
    }
    for i, row in enumerate(tables["estabelecimentos"][::7]):
        row["email" if i % 2 else "telefone_2"] = f"own{i}"
    return tables
