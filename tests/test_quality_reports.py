"""Test the quality reports against hand-computed results. Malformed input is intentional."""

from firmbook.plans.quality import queries
from tests.awkward import to_line_rows
from tests.rows import (
    assert_rows,
    closed,
    cnpj,
    code,
    company,
    establishment,
    make_ownership_row,
    person,
    root,
)

REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

DUMP = to_line_rows(
    {
        "b.CNAECSV": b'1;"two\nlines"\n\nalone\n'
        + b"x" * 101
        + b";b;c;d\n"
        + b"1;2;3\n" * 4,
        "a.CNAECSV": b"\n",
        "a.ESTABELE": b"\n".join(b";" * separators for separators in (29, 32, 33)),
        "B.ESTABELE": b"short\nshort",
        "notes.txt": b"not;part;of;it",
    }
)


def test_line_count_report_tolerates_a_few_extra_fields(run):
    report = run(queries.line_count_report, arquivos=DUMP)
    assert report.count() == 10
    assert_rows(
        report.filter("tabela IN ('cnaes', 'estabelecimentos', 'socios')"),
        [
            ("cnaes", 1, 6, [("a.CNAECSV", 0, 0), ("b.CNAECSV", 1, 6)]),
            ("estabelecimentos", 2, 3, [("B.ESTABELE", 0, 2), ("a.ESTABELE", 2, 1)]),
            ("socios", 0, 0, []),
        ],
    )


def test_malformed_row_rates_break_rank_ties_by_path(run):
    assert_rows(
        run(queries.malformed_row_rates, arquivos=DUMP),
        [
            ("file", "a.CNAECSV", "cnaes", 0, 0, 0, 0, 0.0, None),
            ("file", "b.CNAECSV", "cnaes", 7, 1, 1, 5, 600 / 7, 1),
            ("file", "B.ESTABELE", "estabelecimentos", 2, 0, 2, 0, 100.0, 2),
            ("file", "a.ESTABELE", "estabelecimentos", 3, 1, 0, 2, 200 / 3, 3),
            ("table", "cnaes", "cnaes", 7, 1, 1, 5, 600 / 7, None),
            ("table", "estabelecimentos", "estabelecimentos", 5, 1, 2, 2, 80.0, None),
            ("all", "all", None, 12, 2, 3, 7, 1000 / 12, None),
        ],
    )


def test_malformed_row_examples_return_first_five_records(run):
    examples = run(queries.malformed_row_examples, arquivos=DUMP).filter(
        "tabela = 'cnaes'"
    )
    malformed = [(4, 2, 1, "alone"), (5, 3, 4, "x" * 100 + "...")]
    malformed += [(line, line - 2, 3, "1;2;3") for line in (6, 7, 8)]
    expected = [
        ("b.CNAECSV", line, "cnaes", number, 2, *rest)
        for line, number, *rest in malformed
    ]
    assert_rows(examples, expected)


def test_file_encoding_audit_reports_each_candidate_encoding(run):
    files = {
        "u.PAISCSV": f"é\nÁ{REPLACEMENT_CHAR}".encode(),
        "l.PAISCSV": "ção\nplain\n".encode("latin-1"),
    }
    undecodable = (False, False, None, None, None, None)
    assert_rows(
        run(
            queries.file_encoding_audit,
            arquivos=to_line_rows(files | {"e.PAISCSV": b""}),
        ),
        [
            ("u.PAISCSV", "utf-8", True, True, 2, 2, 1, "Áé"),
            ("u.PAISCSV", "utf8-lossy", True, False, 2, 2, 1, "Áé"),
            ("u.PAISCSV", "latin-1", True, False, 2, 2, 0, "Ã"),
            ("u.PAISCSV", "cp1252", *undecodable),
            ("l.PAISCSV", "utf-8", *undecodable),
            ("l.PAISCSV", "utf8-lossy", True, False, 3, 0, 1, ""),
            ("l.PAISCSV", "latin-1", True, True, 3, 1, 0, "ãç"),
            ("l.PAISCSV", "cp1252", True, False, 3, 1, 0, "ãç"),
        ],
    )


NAMES = [
    "AÇÃO",
    "A\N{COMBINING TILDE}",
    f"é{REPLACEMENT_CHAR}",
    "Z" * 100 + REPLACEMENT_CHAR,
    None,
    "LAST",
]
NAMED_COMPANIES = [
    company(number, razao_social=name) for number, name in enumerate(NAMES)
]


def test_table_accent_audit_reports_accents_and_replacement_chars(run):
    audit = run(queries.table_accent_audit, empresas=NAMED_COMPANIES)
    assert audit.count() == 11
    assert_rows(
        audit.filter("tabela IN ('empresas', 'paises')"),
        [
            ("empresas", "razao_social", 5, 2, 2, "ÃÇé", "Z" * 100),
            ("paises", "descricao", 0, 0, 0, "", None),
        ],
    )


def test_table_spot_sample_computes_flags_before_truncation(run):
    assert_rows(
        run(
            queries.table_spot_sample,
            empresas=NAMED_COMPANIES,
            dominios=[code("paises", "1", "PERU")],
        ),
        [
            ("empresas", root(0), NAMES[0], True, False),
            ("empresas", root(1), NAMES[1], False, False),
            ("empresas", root(2), NAMES[2], True, True),
            ("empresas", root(3), "Z" * 100, False, True),
            ("empresas", root(4), None, False, False),
            ("paises", "001", "PERU", False, False),
        ],
    )


def test_row_completeness_treats_blank_fields_as_missing(run):
    prefixes = ("opcao", "data_opcao", "data_exclusao")
    populated = {
        f"{prefix}_{regime}": "00000000"
        for prefix in prefixes
        for regime in ("simples", "mei")
    }
    rows = [
        company(1, **populated),
        company(1, opcao_mei="\0\xa0"),
        company(1, opcao_mei=""),
        {},
    ]
    assert_rows(
        run(queries.row_completeness, simples=rows),
        [
            ("simples", 7, 1, 0.25, True),
            ("simples", 1, 2, 0.5, False),
            ("simples", 0, 1, 0.25, False),
        ],
    )


def test_cleansing_loss_report_counts_rejected_padded_and_truncated_values(run):
    values = [
        ("1", "1,5"),
        (" 01 ", "-1"),
        ("001", "1.000,50"),
        ("001", "0"),
        (" ", None),
    ]
    report = run(
        queries.cleansing_loss_report,
        empresas=[
            {"porte": size_code, "capital_social": capital}
            for size_code, capital in values
        ],
        simples=[
            {"data_opcao_mei": day}
            for day in ("2020-02-29", "20210229", "00000000", "")
        ],
    )
    assert_rows(
        report.filter(
            "column_name IN ('porte', 'capital_social', 'data_opcao_mei', 'cep')"
        ),
        [
            ("empresas", "porte", "code", 1, 0, 1, 2, 1),
            ("empresas", "capital_social", "money", 1, 2, 0, 0, 2),
            ("simples", "data_opcao_mei", "date", 1, 2, 0, 0, 1),
            ("estabelecimentos", "cep", "code", 0, 0, 0, 0, 0),
        ],
    )


def test_reports_duplicate_keys_and_conflicting_columns(run):
    rows = [
        company(1, porte="1"),
        company(1, porte="01"),
        company(1, razao_social="A", porte="3"),
    ]
    rows += [company(2), {"porte": "1"}, {"porte": "3"}]
    assert_rows(
        run(
            queries.repeated_key_report,
            empresas=rows,
            estabelecimentos=[establishment(1)] * 2,
        ),
        [
            ("empresas", root(1), 3, 2, ["razao_social", "porte"]),
            ("estabelecimentos", cnpj(1), 2, 1, []),
        ],
    )


def test_orphan_root_report_returns_first_violation_per_root(run):
    rows = [establishment(1), establishment(3, 2), establishment(4)]
    report = run(
        queries.orphan_root_report,
        empresas=map(company, (1, 2, 3, 4)),
        estabelecimentos=[*rows, establishment(4, 2, matriz_filial="1")],
        socios=[person("ANA", 5)] * 2,
        simples=[company(2), company(6)],
    )
    assert_rows(
        report,
        [
            (root(2), "no_establishment", True, True, 0, 0, 0),
            (root(3), "no_head_office", True, False, 1, 0, 0),
            (root(4), "several_head_offices", True, False, 2, 2, 0),
            (root(5), "no_company", False, False, 0, 0, 2),
            (root(6), "no_company", False, True, 0, 0, 0),
        ],
    )


def test_code_usage_report_counts_usage_and_flags_unknown_codes(run):
    secondary_activities = {"cnae_fiscal_secundaria": "1000001, 1000001,2000001,bad"}
    report = run(
        queries.code_usage_report,
        estabelecimentos=[establishment(1, **secondary_activities, pais="1")],
        socios=[person("ANA", 1, pais="1")] * 2,
        dominios=[code("paises", "1", None), code("cnaes", "1000001", "PÃO")],
    )
    assert_rows(
        report,
        [
            ("estabelecimentos", "cnae_fiscal_secundaria", "1000001", 1, True, "PÃO"),
            ("estabelecimentos", "cnae_fiscal_secundaria", "2000001", 1, False, None),
            ("estabelecimentos", "pais", "001", 1, True, None),
            ("socios", "pais", "001", 2, True, None),
        ],
    )


def test_contradiction_report_includes_first_violating_key(run):
    opened = {"data_inicio": "20200102"}
    rows = [establishment(number, **opened, **closed("20200101")) for number in (3, 2)]
    rows += [
        establishment(1, **opened, **closed("20200102")),
        establishment(4, **closed(None)),
    ]
    report = run(
        queries.contradiction_report,
        estabelecimentos=rows,
        socios=[make_ownership_row(5, 5)],
    )
    assert_rows(
        report.filter("violations > 0"),
        [
            ("estabelecimentos", "status_before_opening", 4, 2, cnpj(2)),
            ("estabelecimentos", "closed_without_date", 4, 1, cnpj(4)),
            ("socios", "owns_itself", 1, 1, root(5)),
        ],
    )
